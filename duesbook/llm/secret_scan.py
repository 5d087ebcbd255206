"""Detect secrets in text using known credential patterns and statistical randomness tests.

The scan is a single projection of built-in functions, with no shuffle or Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.llm.expressions import bind, text_or_empty
from duesbook.llm.randomness import (
    benjamini_hochberg_cutoff,
    infer_encoding,
    structure_p_value,
)
from duesbook.llm.spans import find_matches, sort_spans

_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
# (search pattern, validation pattern) for each kind of secret. Short assignments are matched first and then filtered
# out, so that nothing inside their values is mistaken for another assignment.
SECRET_PATTERNS = {
    "assign": (
        f"{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}++",
        f"^{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{12}}",
    ),
    "access": ("AKIA[A-Z0-9]{14,}+", ""),
    "hex": ("[0-9a-f]{16,}+", ""),
}
BASE_KINDS = tuple(SECRET_PATTERNS)
RANDOM_KIND = "random"


def find_secrets(
    docs: DataFrame,
    min_length: int = 20,
    false_discovery_rate: float = 0.05,
    structure_per_char: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its detected secrets.

    Spans are structs of ``kind``, ``start``, ``end``, ``encoding`` and ``p_value``, sorted by start offset and then by
    kind, with ``random`` last.

    Matches of ``SECRET_PATTERNS`` are always reported, and assignment spans include the key name. In addition, every
    token of at least ``min_length`` characters is tested for uniformity, runs and serial correlation in its inferred
    encoding. Tokens are reported as ``random`` after a per-document multiple-testing correction, which keeps the
    expected proportion of human-written ones within ``false_discovery_rate``. Only ``random`` spans have an encoding
    and a p-value, and they never duplicate the span of a pattern match.

    Null or empty text has no spans, and long text is not truncated. Rows are scanned independently, so null and
    duplicate ids pass through. Other columns are ignored, and empty input produces an empty result.
    """
    if min_length < 3:
        raise ValueError("the tests need tokens of at least three characters")
    text = F.col("text")
    spans = sort_spans(
        *[_find_pattern_spans(text, kind) for kind in SECRET_PATTERNS],
        _find_random_token_spans(
            text, min_length, false_discovery_rate, structure_per_char
        ),
    )
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    return texts.select("doc_id", bind(spans, _deduplicate_spans).alias("spans"))


def _build_span(kind: str, match: Column, encoding: Column, p_value: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        match["start"],
        match["end"],
        encoding.cast("string").alias("encoding"),
        p_value.cast("double").alias("p_value"),
    )


def _find_pattern_spans(text: Column, kind: str) -> Column:
    pattern, validation_pattern = SECRET_PATTERNS[kind]
    matches = F.filter(
        find_matches(text, pattern),
        lambda match: match["value"].rlike(validation_pattern),
    )
    return F.transform(
        matches, lambda match: _build_span(kind, match, F.lit(None), F.lit(None))
    )


def _find_random_token_spans(
    text: Column, min_length: int, fdr: float, structure_per_char: float
) -> Column:
    # An issuer prefix such as "sk_live_" is part of the key but isn't random, so strip it before testing.
    prefix_pattern = f"^(?:[a-z]{{2,8}}[_-]){{1,2}}(?=.{{{min_length}}})"

    def score_match(match: Column) -> Column:
        def to_span(token: Column, encoding: Column) -> Column:
            return _build_span(
                RANDOM_KIND,
                match,
                encoding["name"],
                structure_p_value(token, encoding, structure_per_char),
            )

        stripped = F.regexp_replace(match["value"], prefix_pattern, "")
        return bind(
            stripped,
            lambda token: bind(
                infer_encoding(token), lambda encoding: to_span(token, encoding)
            ),
        )

    def filter_significant(spans: Column) -> Column:
        cutoff = benjamini_hochberg_cutoff(
            F.transform(spans, lambda span: F.coalesce(span["p_value"], F.lit(1.0))),
            fdr,
        )
        return bind(
            cutoff,
            lambda cutoff: F.filter(spans, lambda span: span["p_value"] <= cutoff),
        )

    tokens = find_matches(
        text, f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}+"
    )
    return bind(F.transform(tokens, score_match), filter_significant)


def _deduplicate_spans(spans: Column) -> Column:
    def should_keep(span: Column, i: Column) -> Column:
        previous = F.get(spans, i - 1)
        same_offsets = previous["start"].eqNullSafe(span["start"]) & previous[
            "end"
        ].eqNullSafe(span["end"])
        return (span["kind"] != RANDOM_KIND) | ~same_offsets

    return F.filter(spans, should_keep)
