"""Statistical tests that tell a generated key from a word, a name or a path, in built-in functions.

Each test compares a token with symbols drawn uniformly and independently from the alphabet of its encoding.
"""

import math
import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from duesbook.llm.expressions import bind, sigmoid, total

_CLASS_CODES = "abc"


@dataclass(frozen=True)
class Encoding:
    """An alphabet, in two or three classes of symbols that people tend to write in runs."""

    name: str
    classes: tuple[str, ...]

    @property
    def alphabet(self) -> str:
        return "".join(self.classes)

    def literal(self) -> Column:
        shares = [len(symbols) / len(self.alphabet) for symbols in self.classes]
        fields = {
            "name": self.name,
            "alphabet": self.alphabet,
            "class_codes": "".join(
                code * len(symbols) for code, symbols in zip(_CLASS_CODES, self.classes)
            ),
            "class_shares": shares,
            "two_alike": sum(share**2 for share in shares),
            "three_alike": sum(share**3 for share in shares),
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


# From the smallest alphabet to the largest.
ENCODINGS = (
    Encoding("decimal", ("01234", "56789")),
    Encoding("hex", (digits, "abcdef")),
    Encoding("hex", (digits, "ABCDEF")),
    Encoding("base32", ("234567", ascii_uppercase)),
    Encoding("base36", (digits, ascii_lowercase)),
    Encoding("base36", (digits, ascii_uppercase)),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", ("+/" + digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64url", ("-_" + digits, ascii_uppercase, ascii_lowercase)),
)


def infer_encoding(token: Column) -> Column:
    """The smallest encoding that can write ``token``, or null.

    Any word fits an alphabet of one case and digits, so only a token with digits between letters counts as using one.
    """

    def fits(encoding: Encoding) -> Column:
        one_case = (ascii_lowercase in encoding.classes) != (
            ascii_uppercase in encoding.classes
        )
        written_in = token.rlike(f"^[{re.escape(encoding.alphabet)}]++$")
        return (
            written_in & token.rlike("[0-9][A-Za-z]++[0-9]") if one_case else written_in
        )

    return F.coalesce(
        *[F.when(fits(encoding), encoding.literal()) for encoding in ENCODINGS]
    )


def uniformity_z(token: Column, encoding: Column) -> Column:
    """Pearson's chi-squared over the symbols of the alphabet, as a normal deviate (Wilson and Hilferty)."""
    size = F.length(encoding["alphabet"])
    squares = total(
        F.transform(
            F.split(encoding["alphabet"], ""),
            lambda symbol: _count_occurrences(token, symbol) ** 2,
        )
    )
    chi_squared = squares * size / F.length(token) - F.length(token)
    variance = 2 / (9 * (size - 1))
    return (F.cbrt(chi_squared / (size - 1)) - 1 + variance) / F.sqrt(variance)


def class_chi_squared(classes: Column, encoding: Column) -> Column:
    """Pearson's chi-squared over the classes, which has power on tokens that are shorter than the alphabet."""

    def term(share: Column, i: Column) -> Column:
        expected = share * F.length(classes)
        return (
            _count_occurrences(classes, F.substr(F.lit(_CLASS_CODES), i + 1, F.lit(1)))
            - expected
        ) ** 2 / expected

    return total(F.transform(encoding["class_shares"], term))


def runs_z(classes: Column, encoding: Column) -> Column:
    """The number of runs of one class, as a normal deviate."""
    n = F.length(classes)
    two = encoding["two_alike"]
    three = encoding["three_alike"]
    changes = (
        F.regexp_count(classes, F.lit("|".join(f"{code}++" for code in _CLASS_CODES)))
        - 1
    )
    return (changes - (n - 1) * (1 - two)) / F.sqrt(
        (n - 1) * two * (1 - two) + 2 * (n - 2) * (three - two**2)
    )


def serial_z(token: Column, encoding: Column) -> Column:
    """The correlation between the alphabet ranks of neighbouring symbols, as a normal deviate."""
    size = F.length(encoding["alphabet"])
    pairs = F.length(token) - 1
    centred = F.transform(
        F.split(token, ""),
        lambda symbol: F.instr(encoding["alphabet"], symbol) - (size + 1) / 2,
    )
    products = bind(
        centred,
        lambda ranks: F.transform(
            F.slice(ranks, 2, pairs), lambda rank, i: rank * ranks[i]
        ),
    )
    return total(products) / ((size**2 - 1) / 12) / F.sqrt(pairs)


def structure_p_value(
    token: Column, encoding: Column, structure_per_char: float
) -> Column:
    """How likely a hand-written token of this length is to come through the whole battery as well as this one.

    For a random token the squared deviates add up to a chi-squared variable. Hand-written text departs further from
    that the longer it is, which is modelled as a non-centrality of ``structure_per_char`` for each character. A short
    token therefore can't get a small p-value, however random it looks.
    """
    by_class = bind(
        F.call_function(
            "translate", token, encoding["alphabet"], encoding["class_codes"]
        ),
        lambda classes: class_chi_squared(classes, encoding)
        + runs_z(classes, encoding) ** 2,
    )
    statistic = (
        uniformity_z(token, encoding) ** 2 + serial_z(token, encoding) ** 2 + by_class
    )
    # The square root of a non-central chi-squared variable is close to normal with variance 1.
    shift = (F.size(encoding["class_shares"]) + 1) / 2
    expected = F.sqrt(structure_per_char * F.length(token) + shift)
    return bind(
        F.sqrt(F.greatest(statistic - shift, F.lit(0.0))) - expected, _normal_cdf
    )


def benjamini_hochberg_cutoff(p_values: Column, rate: float) -> Column:
    """The largest p-value that counts as a discovery at a false discovery ``rate`` (Benjamini-Hochberg), or null."""
    return bind(
        F.array_sort(p_values),
        lambda ranked: F.array_max(
            F.filter(ranked, lambda p, i: p <= rate * (i + 1) / F.size(ranked))
        ),
    )


def _count_occurrences(text: Column, symbol: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, symbol))


def _normal_cdf(z: Column) -> Column:
    """Page's approximation, which is within 0.0002."""
    return sigmoid(math.sqrt(8 / math.pi) * (z + 0.044715 * z**3))
