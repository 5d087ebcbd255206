"""Helpers to materialize intermediate tables in few files and join them back to the corpus."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duesbook.operators.joins import is_within_broadcast_limits, lookup_join
from duesbook.operators.keys import Key
from duesbook.runtime import (
    materialize,
    materialize_with_metrics,
    shuffle_partitions,
    source_bytes,
)

# Target number of input bytes per output partition, and therefore per output file.
SOURCE_BYTES_PER_PARTITION = 2**24


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count from ``df``'s input size: at least one per core, up to the shuffle partition count."""
    spark = df.sparkSession
    size_based_count = math.ceil(source_bytes(df) / SOURCE_BYTES_PER_PARTITION)
    return min(
        max(size_based_count, spark.sparkContext.defaultParallelism),
        shuffle_partitions(spark),
    )


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a shuffled DataFrame to ``estimate_num_partitions`` partitions without another shuffle.

    The session's partition count is sized for the document text. Unless adaptive query execution coalesces them, the
    much smaller derived tables would be written as that many small files.
    """
    return df.coalesce(estimate_num_partitions(df))


def store(df: DataFrame) -> DataFrame:
    """Materialize a shuffled DataFrame to shared storage, so it is computed once and survives executor loss."""
    return materialize(coalesce_partitions(df))


@dataclass(frozen=True)
class StoredLookup:
    """A lookup table with one row per ``key``, materialized to shared storage with its size measured on write.

    If it is within the broadcast limits, it is broadcast to avoid shuffling the corpus. Otherwise both
    sides are shuffled, with hot keys salted.
    """

    rows: DataFrame
    key: Key
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, key: Key) -> "StoredLookup":
        materialized_df, metrics = materialize_with_metrics(
            coalesce_partitions(df),
            is_small=is_within_broadcast_limits(df.sparkSession),
        )
        return cls(materialized_df, key, metrics["is_small"])

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to the lookup table using null-safe key equality."""
        return lookup_join(
            df, self.rows, self.key, how, nulls_match=True, broadcast=self.is_small
        )
