"""Date column parsing and validation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from duesbook.functions.dates import DATE_FORMAT, age_on, is_valid_date, written_date
from duesbook.operators.split import Split
from duesbook.schemas import MISSING


def parse_date(df: DataFrame, col: str, fmt: str = DATE_FORMAT) -> DataFrame:
    """Convert ``col`` to a date. Strings that can't be parsed with ``fmt`` become null, and dates pass through."""
    return df.withColumn(col, _as_date(df, col, fmt))


def valid_date_rows(df: DataFrame, col: str, as_of: date) -> DataFrame:
    """Parse ``col`` and return the rows with a valid date on or before ``as_of``."""
    return parse_date(df, col).filter(is_valid_date(F.col(col), as_of))


def invalid_date_rows(df: DataFrame, col: str, as_of: date) -> DataFrame:
    """Parse ``col`` and return the rows whose date is missing, unparseable or after ``as_of``."""
    return parse_date(df, col).filter(~is_valid_date(F.col(col), as_of))


def split_invalid_dates(df: DataFrame, col: str, as_of: date) -> Split:
    """Split ``df`` into ``valid_date_rows`` and ``invalid_date_rows``. Every row is in exactly one output."""
    return Split(valid_date_rows(df, col, as_of), invalid_date_rows(df, col, as_of))


def with_age(df: DataFrame, col: str, out: str, as_of: date) -> DataFrame:
    """Add column ``out`` with the age on ``as_of`` for the birth date in ``col``, or -1 if it isn't a date."""
    return df.withColumn(
        out, F.coalesce(age_on(_as_date(df, col), as_of), F.lit(MISSING))
    )


def _as_date(df: DataFrame, col: str, fmt: str = DATE_FORMAT) -> Column:
    if not isinstance(df.schema[col].dataType, StringType):
        return F.col(col).cast("date")
    return written_date(F.col(col)) if fmt == DATE_FORMAT else F.try_to_date(col, fmt)
