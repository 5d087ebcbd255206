"""Detect PII in text: regexes find candidate spans, validators check them, and context words adjust their scores.

The scan is a single projection of built-in functions, with no shuffle or Python UDFs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.llm.expressions import bind, sigmoid, text_or_empty, total
from duesbook.llm.spans import find_matches, sort_spans

# Number of characters searched for cue words on each side of a span, and the log-odds adjustments for a match.
CONTEXT_CHARS = 40
CUE_BONUS = 2.5
NEGATIVE_CUE_PENALTY = 2.0
# Context words that suggest a number or address is not personal data.
NEGATIVE_CUES = "version|order|invoice|serial|isbn|sku|tracking|build|dummy|placeholder"

# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|ME|RS",
    23: "AE|GI|IL",
    24: "AD|CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
# Weights for the two mod-11 checksums of a Norwegian national identity number.
NATIONAL_ID_WEIGHTS = (
    [3, 7, 6, 1, 8, 9, 4, 5, 2, 1, 0],
    [5, 4, 3, 2, 7, 6, 5, 4, 3, 2, 1],
)


@dataclass(frozen=True)
class PiiDetector:
    """Detection rules for one kind of PII.

    ``pattern`` finds candidate spans and ``confirms`` validates their text. A valid span has a prior of ``log_odds``,
    which increases if one of the ``cues`` appears nearby. Spans of a ``base`` kind are reported regardless of score.
    ``needs`` is a prefilter regex: text that doesn't match it can't match ``pattern`` and is skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    log_odds: float
    cues: str
    base: bool = False
    needs: str = "[0-9]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _digit_count(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]"))


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in ``value`` have a valid Luhn (mod-10) checksum."""
    weighted_digits = F.transform(
        F.reverse(_extract_digits(value)),
        lambda digit, i: F.when(i % 2 == 0, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return total(weighted_digits) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and check mod 97 is 1."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def passes_mod_11(value: Column) -> Column:
    first_check, second_check = (
        total(
            F.zip_with(
                _extract_digits(value),
                F.lit(weights),
                lambda digit, weight: digit * weight,
            )
        )
        % 11
        == 0
        for weights in NATIONAL_ID_WEIGHTS
    )
    return first_check & second_check


# The lookbehinds and possessive quantifiers don't change the matches. They keep matching linear and avoid stack
# overflows on runs of many thousands of letters or digits.
DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        log_odds=2.0,
        cues="e-?mail|mailto|contact|write|reply|e-post|courriel|correo",
        base=True,
        needs="@",
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        log_odds=0.5,
        cues="ip|ipv4|address|host|server|client|login",
        base=True,
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: _digit_count(value).between(12, 19) & passes_luhn(value),
        log_odds=1.0,
        cues="card|credit|debit|visa|mastercard|amex|cvv|expires|kreditkarte|carte|tarjeta",
        base=True,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _digit_count(value).between(9, 15),
        log_odds=1.0,
        cues="phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
        base=True,
    ),
    PiiDetector(
        "iban",
        r"\b(?:"
        + "|".join(
            f"(?:{c})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}"
            for n, c in IBAN_LENGTHS.items()
        )
        + r")\b",
        passes_mod_97,
        log_odds=3.0,
        cues="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    PiiDetector(
        "national_id",
        r"(?<![\w.-])[0-7][0-9](?:0[1-9]|1[0-2])[0-9]{2} ?[0-9]{5}(?![\w-])",
        passes_mod_11,
        log_odds=1.0,
        cues="fødselsnummer|personnummer|fnr|national id|identity number",
    ),
    PiiDetector(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        log_odds=-0.5,
        cues="ssn|social security|taxpayer",
    ),
    PiiDetector(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda value: value.rlike(r"^\(?[2-9]"),
        log_odds=-1.0,
        cues="phone|tel|call|mobile|cell|fax",
    ),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)


def find_pii(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: structs of ``kind``, ``start``, ``end`` and ``score`` (0 to 1).

    Spans are sorted by start offset, then by detector order. Spans of different kinds may overlap. A candidate that
    fails validation is dropped, and its substrings are not rechecked. Kinds that aren't ``base`` must also score at
    least ``min_score``.

    Null or empty text has no spans, and long text is not truncated. Rows are scanned independently, so null and
    duplicate ids pass through. Other columns are ignored, and empty input produces an empty result.
    """
    text = F.col("text")
    flag_cols = {
        prefilter: f"needs_{i}"
        for i, prefilter in enumerate(dict.fromkeys(d.needs for d in detectors))
    }
    spans = [
        F.when(F.col(flag_cols[d.needs]), _detect_spans(text, d, min_score)).otherwise(
            F.array()
        )
        for d in detectors
    ]
    return (
        docs.select(
            F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
        )
        .withColumns(
            {
                flag_col: text.rlike(prefilter)
                for prefilter, flag_col in flag_cols.items()
            }
        )
        .select("doc_id", sort_spans(*spans).alias("spans"))
    )


def _detect_spans(text: Column, detector: PiiDetector, min_score: float) -> Column:
    def score_match(match: Column) -> Column:
        def has_cue(cues: str) -> Column:
            return (
                F.concat_ws(" ", match["before"], match["after"])
                .rlike(rf"(?iU)\b(?:{cues})\b")
                .cast("int")
            )

        score = sigmoid(
            detector.log_odds
            + CUE_BONUS * has_cue(detector.cues)
            - NEGATIVE_CUE_PENALTY * has_cue(NEGATIVE_CUES)
        )
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            match["start"],
            match["end"],
            score.alias("score"),
        )

    candidates = find_matches(text, detector.pattern, CONTEXT_CHARS)
    spans = F.transform(
        F.filter(candidates, lambda match: detector.confirms(match["value"])),
        score_match,
    )
    return (
        spans
        if detector.base
        else F.filter(spans, lambda span: span["score"] >= min_score)
    )
