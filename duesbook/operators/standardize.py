"""Normalize column names, strings and missing values. Only ``has_missing`` triggers a shuffle."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from duesbook.functions.text import clean_text, exact_column
from duesbook.schemas import MISSING


def has_missing(df: DataFrame) -> DataFrame:
    """Return a single row with ``has_missing`` set to true if any value is null or NaN."""
    is_missing = F.lit(False)
    for field in df.schema:
        is_missing |= exact_column(field.name).isNull()
        if isinstance(field.dataType, (FloatType, DoubleType)):
            is_missing |= F.isnan(exact_column(field.name))
    return df.agg((F.count_if(is_missing) > 0).alias("has_missing"))


def known_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all). Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(
        reduce(and_, [exact_column(name).isNotNull() for name in columns or df.columns])
    )


def fill_missing(df: DataFrame, value: int = MISSING) -> DataFrame:
    """Fill missing numeric values with the sentinel ``value``. Strings and dates stay null."""
    return df.fillna(value)


def standardize_header(name: str) -> str:
    return name.replace(" ", "").capitalize()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Remove spaces from column names and capitalize them. Raises ``ValueError`` on a name collision."""
    names = [standardize_header(name) for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"more than one column would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def normalize_strings(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize all string columns except those in ``keep``."""
    string_cols = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in keep
    ]
    return df.withColumns(
        {name: clean_text(exact_column(name)) for name in string_cols}
    )


def clean_table(df: DataFrame) -> DataFrame:
    """Fill missing numeric values and normalize column names and strings."""
    return (
        df.transform(fill_missing)
        .transform(normalize_headers)
        .transform(normalize_strings)
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, so names can be swapped. Names not in ``df`` are ignored."""
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def project_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` with the given order and casing."""
    return df.select(*[exact_column(name).alias(name) for name in columns])
