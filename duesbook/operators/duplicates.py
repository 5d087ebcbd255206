"""Duplicate key detection and deduplication.

There is no way to tell which of two rows with the same member number is correct, so *all* duplicates are rejected,
even identical ones. Null keys are treated as equal.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from duesbook.functions.text import exact_column
from duesbook.operators.joins import rows_with_keys
from duesbook.operators.keys import Key, key_columns
from duesbook.operators.split import Split

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def key_counts(df: DataFrame, key: Key, out: str = "row_count") -> DataFrame:
    """Count the rows for each key."""
    return df.groupBy(*key_columns(key)).agg(F.count("*").alias(out))


def repeated_keys(df: DataFrame, key: Key) -> DataFrame:
    """Return the distinct keys that occur more than once."""
    return key_counts(df, key, "_rows").filter(F.col("_rows") > 1).drop("_rows")


def one_row_per_key(df: DataFrame, key: Key, out: str = "row_count") -> DataFrame:
    """Deduplicate by key, keeping an arbitrary row and adding the key's row count.

    Unlike a window, an aggregation reduces a hot key on the map side, before the shuffle.
    """
    keys = key_columns(key)
    value_fields = [field for field in df.schema if field.name not in keys]
    values = [exact_column(field.name) for field in value_fields]
    row_count = F.count("*").alias(out)
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields):
        first_values = [
            F.first(value).alias(field.name)
            for field, value in zip(value_fields, values)
        ]
        deduplicated = df.groupBy(*keys).agg(row_count, *first_values)
    else:
        # Strings rule out hash aggregation, and sort aggregation is faster on one struct than on its fields.
        deduplicated = df.groupBy(*keys).agg(
            row_count, F.first(F.struct(*values)).alias("_row")
        )
        deduplicated = deduplicated.select(*keys, out, "_row.*")
    return deduplicated.select(*map(exact_column, df.columns), out)


def unique_rows(df: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key occurs exactly once."""
    return one_row_per_key(df, key, "_rows").filter(F.col("_rows") == 1).drop("_rows")


def duplicate_rows(df: DataFrame, key: Key) -> DataFrame:
    """Return all rows whose key occurs more than once."""
    return rows_with_keys(df, key, repeated_keys(df, key))


def duplicate_keys(df: DataFrame, key: Key) -> DataFrame:
    """Return the key columns of ``duplicate_rows``, with one row per occurrence."""
    return duplicate_rows(df.select(*key_columns(key)), key)


def split_duplicates(
    df: DataFrame, key: Key, keys_df: DataFrame | None = None
) -> Split:
    """Split ``df`` into ``unique_rows`` and ``duplicate_rows``.

    If ``keys_df`` is given, the rejected rows are those matching its keys instead. The outputs may then overlap,
    and a duplicate key missing from ``keys_df`` appears in neither.
    """
    rejected = (
        duplicate_rows(df, key) if keys_df is None else rows_with_keys(df, key, keys_df)
    )
    return Split(unique_rows(df, key), rejected)
