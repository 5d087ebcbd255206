"""Base class for streaming jobs: checkpointing, state store configuration and exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duesbook.runtime import (
    create_scratch_folder,
    scratch_scope,
    apply_conf_defaults,
    single_machine_defaults,
)

# Late data is never dropped, so there is no watermark and state is unbounded. Use RocksDB to keep it on disk.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from them on restart.

    After a failure, Spark replays the last micro-batch with the same batch ID. ``store`` versions every write by
    that ID and reads as of that ID, so a replay is idempotent: it completes missing writes without duplicating rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan, including any stateful operations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: int) -> None:
        """Apply one micro-batch of ``transform`` output to the stored tables. Batch IDs start at 1."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` by default."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _temporary_conf_defaults(
            self.spark, STATE_DEFAULTS | single_machine_defaults(self.spark)
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging the batch runs the stateful plan exactly once. Reading it back in the job's own session gives
        # downstream queries accurate size statistics and adaptive execution, which a streaming session disables.
        with scratch_scope():
            path = f"{create_scratch_folder(self.spark)}/batch"
            batch_df.write.parquet(path)
            self.store(
                self.spark.read.schema(batch_df.schema).parquet(path), batch_id + 1
            )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    applied_keys = apply_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
