"""Load the stored ledger from a bank message feed that may contain duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.schemas import PAYMENT_FEED
from duesbook.sources.batch_tables import AppendLog


class StoredLedger:
    """The ledger, partitioned by period. Rows from the initial load have null ``message_id`` and ``booked_at``."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = AppendLog(spark, path, PAYMENT_FEED, partition_by=["period"])

    def open(self, payments: DataFrame) -> None:
        """Write the initial ledger snapshot, unless it already exists."""
        self._log.append(
            payments.withColumns({"message_id": F.lit(None), "booked_at": F.lit(None)}),
            batch=0,
        )

    def load(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Deduplicate messages by ``message_id`` and append those not already stored."""
        # Message IDs are assigned in arrival order, so a range filter lets the scan skip nearly all earlier batches.
        in_range = F.col("message_id").between(
            *messages.agg(F.min("message_id"), F.max("message_id")).first()
        )
        stored_messages = self._log.read_numbered(self._log.batches(after=0)).filter(
            in_range
        )
        new_messages = messages.dropDuplicates(["message_id"]).join(
            stored_messages, "message_id", "left_anti"
        )
        self._log.append(new_messages, batch_id)

    def read(self) -> DataFrame:
        return self._log.read()

    def added_in(self, batch_id: int) -> DataFrame:
        return self._log.read_batch(batch_id)

    def next_batch(self) -> int:
        return self._log.next_batch()
