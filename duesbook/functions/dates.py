"""Date parsing and age calculations."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date format of the member register: day.month.year, with 1-2, 1-2 and 4 digits.
DATE_FORMAT = "d.M.yyyy"
DATE_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"

# The association calculates age in fixed-length years, regardless of leap days.
DAYS_PER_YEAR = 365


def written_date(text: Column) -> Column:
    """Strictly parse ``text`` as a date, or return null. Spark's parser alone accepts signs and the year 0."""
    return F.when(
        text.rlike(DATE_PATTERN) & ~text.endswith("0000"),
        F.try_to_date(text, DATE_FORMAT),
    )


def is_valid_date(date_col: Column, as_of: date) -> Column:
    """Check whether ``date_col`` is non-null and on or before ``as_of``. Never returns null."""
    return F.coalesce(date_col <= as_of, F.lit(False))


def age_on(birth_date: Column | str, as_of: Column | date) -> Column:
    """Return the age on ``as_of`` in whole 365-day years. It increments a day early for every four years of age."""
    return F.floor(F.datediff(F.lit(as_of), birth_date) / DAYS_PER_YEAR).cast("int")


def calendar_age_on(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in calendar years, counting birthdays up to and including ``as_of``."""
    is_before_birthday = (
        F.month(birth_date) * 100 + F.day(birth_date) > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")


def period_start(period: Column) -> Column:
    """Return 1 January of the fee year, or null if the year does not have four digits."""
    return F.make_date(F.when(period.between(1000, 9999), period), F.lit(1), F.lit(1))


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def months_into_period(date_col: str, period_col: str) -> Column:
    """Return the zero-based month offset of ``date_col`` from January of the fee year, negative for earlier dates."""
    return (
        (F.year(date_col) - F.col(period_col).cast("long")) * 12 + F.month(date_col) - 1
    )
