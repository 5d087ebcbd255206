"""Performance tuning settings, read from the session's configuration. None of them affects results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    name: str
    default: float

    def of(self, spark: SparkSession) -> float:
        return float(spark.conf.get(self.name, str(self.default)))


# Fraction of a table's keys that is sampled to detect hot keys.
HOT_KEY_SAMPLE_FRACTION = Setting("spark.duesbook.hotKeys.sampleFraction", 0.01)
# Minimum row count for a hot key. Fewer rows can't overload a task, regardless of their share of the table.
HOT_KEY_MIN_ROWS = Setting("spark.duesbook.hotKeys.minRows", 20_000)
# Target rows per task when sorting, so that the sort doesn't spill to disk.
SORT_ROWS_PER_TASK = Setting("spark.duesbook.sort.rowsPerTask", 1_000_000)
# A fee schedule that exceeds either limit is shuffled instead of broadcast.
BROADCAST_MAX_ROWS = Setting("spark.duesbook.broadcast.maxRows", 100_000)
BROADCAST_MAX_BYTES = Setting("spark.duesbook.broadcast.maxBytes", 16 * 2**20)
# Target rows per export task, and therefore per workbook. An export uses at most one task per input split.
EXPORT_ROWS_PER_TASK = Setting("spark.duesbook.export.rowsPerTask", 10_000)
# Target bucket size for stored tables. A batch reads only the buckets that contain its keys.
STORED_BUCKET_BYTES = Setting("spark.duesbook.stored.bucketBytes", 32 * 2**20)
