"""Key helpers and hot key detection.

The office's collective number, placeholders such as 12345 and missing numbers each account for a large share of the
ledger. Aggregations reduce these keys before the shuffle. Joins and windows don't, so they use this module to detect
skew.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.runtime import shuffle_partitions
from duesbook.settings import HOT_KEY_MIN_ROWS, HOT_KEY_SAMPLE_FRACTION

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def key_fingerprint(key: Sequence[Column | str]) -> Column:
    """Hash the key columns, which may contain nulls. A collision only causes unnecessary salting."""
    return F.xxhash64(F.lit(0), *key)


@dataclass(frozen=True)
class HotKeys:
    """Hot key fingerprints, grouped by the number of salt buckets each key needs."""

    by_spread: dict[int, list[int]]

    def __bool__(self) -> bool:
        return bool(self.by_spread)

    def spread(self, key: Sequence[Column | str]) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        cases = [
            F.when(key_fingerprint(key).isin(hashes), buckets)
            for buckets, hashes in self.by_spread.items()
        ]
        return F.coalesce(*cases, F.lit(1))


def find_hot_keys(
    df: DataFrame, key: Sequence[Column | str], partitions: int | None = None
) -> HotKeys:
    """Find the keys that would fill at least half a shuffle partition. There are at most two per partition.

    This runs a Spark job that samples the key columns. The estimate affects partitioning, never query results.
    """
    spark = df.sparkSession
    num_slots = 2 * (partitions or shuffle_partitions(spark))
    fraction = HOT_KEY_SAMPLE_FRACTION.of(spark)
    min_rows = HOT_KEY_MIN_ROWS.of(spark)
    sampled = df.select(key_fingerprint(key).alias("key")).sample(fraction, seed=0)
    counts = dict(
        sampled.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(num_slots + 1)
        .collect()
    )
    total_rows = counts.pop(None, 0)
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, row_count in counts.items():
        slots_filled = num_slots * row_count / total_rows
        if slots_filled >= 1 and row_count >= min_rows * fraction:
            hashes_by_bucket_count[2 ** math.ceil(math.log2(2 * slots_filled))].append(
                key_hash
            )
    return HotKeys(dict(hashes_by_bucket_count))
