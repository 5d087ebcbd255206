"""Monetary totals and ratios. Amounts stay exact decimals throughout."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duesbook.schemas import TOTAL


def to_total_amount(amount: Column | str) -> Column:
    """Cast ``amount`` to the ``TOTAL`` type, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return to_total_amount(F.sum(amount))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
