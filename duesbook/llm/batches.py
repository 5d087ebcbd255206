"""Arrow batch size defaults for Python tasks that process text."""

from pyspark.sql import SparkSession

from duesbook.runtime import apply_conf_defaults

BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def apply_batch_defaults(spark: SparkSession) -> None:
    """Apply ``BATCH_DEFAULTS`` unless the session overrides them. They do not affect results.

    Each batch is copied several times off-heap, and idle workers retain the memory used by their largest batch.
    With Spark's default batch size, text data would use hundreds of megabytes per executor core.
    """
    apply_conf_defaults(spark, BATCH_DEFAULTS)
