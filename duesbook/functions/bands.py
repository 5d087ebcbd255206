"""Parsing and matching of fee schedule age bands, such as ``13-19`` and ``66+``."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from duesbook.functions.text import remove_spaces

_MAX_INT = 2**31 - 1


class AgeBand(NamedTuple):
    """Inclusive age bounds. ``max_age`` is null for an open-ended band, and both are null if parsing fails."""

    min_age: Column
    max_age: Column
    readable: Column


def parse_age_band(age_group: Column | str) -> AgeBand:
    """Parse an age group into its bounds, ignoring spaces.

    ``a-b`` covers a to b. Text with a plus sign and no hyphen covers the ages *above* its first number, so
    that ``66+`` follows ``26-66`` without overlap. Any other input sets ``readable`` to false.
    """
    text = remove_spaces(age_group)
    is_range = text.rlike(r"\A[0-9]+-[0-9]+\z")
    is_open_ended = text.contains("+") & ~text.contains("-") & text.rlike("[0-9]")
    lower_bound = F.regexp_extract(text, "[0-9]+", 0)
    upper_bound = F.substring_index(text, "-", -1)
    return AgeBand(
        min_age=F.when(is_range, _parse_bound(lower_bound)).when(
            is_open_ended, _parse_bound(lower_bound, plus=1)
        ),
        max_age=F.when(is_range, _parse_bound(upper_bound)),
        readable=F.coalesce(is_range | is_open_ended, F.lit(False)),
    )


def is_age_in_band(
    age: Column, min_col: str = "min_age", max_col: str = "max_age"
) -> Column:
    """Check whether ``age`` is within the inclusive bounds in ``min_col`` and ``max_col``."""
    return (age >= F.col(min_col)) & (F.col(max_col).isNull() | (age <= F.col(max_col)))


def _parse_bound(digits: Column, plus: int = 0) -> Column:
    """Cast ``digits`` to int and add ``plus``. Overflow is clamped to ``_MAX_INT``, which still exceeds any age."""
    return F.coalesce(F.try_add(digits.try_cast("int"), F.lit(plus)), F.lit(_MAX_INT))
