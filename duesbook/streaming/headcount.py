"""Streaming member counts by type, maintained from register change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.functions.text import clean_text
from duesbook.plans.upkeep.register import CHANGE_ORDER, StoredRegister
from duesbook.schemas import LONG, TEXT, build_schema
from duesbook.sources.batch_tables import KeyedTable
from duesbook.streaming.job import StreamJob


class TypeHeadcount(StreamJob):
    """For each member changed in a batch, decrements the old type's count and increments the new type's count."""

    SCHEMA = build_schema(member_type=TEXT, opening_count=LONG, closing_count=LONG)

    def __init__(self, spark: SparkSession, folder: str, members: DataFrame):
        super().__init__(spark, folder)
        self._register = StoredRegister(
            spark, f"{folder}/register", details=["member_type"]
        )
        self._counts = KeyedTable(
            spark, f"{folder}/headcount", self.SCHEMA, "member_type"
        )
        self._register.open(members)
        self._counts.open(
            _sum_count_deltas(
                _build_count_deltas(self._register.read(before=1), opening=1, closing=1)
            )
        )

    def transform(self, changes: DataFrame) -> DataFrame:
        return changes.select(*CHANGE_ORDER, "change_type", "member_id", "member_type")

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self._register.apply(batch_df, batch)
        previous_records = self._register.read(
            before=batch, numbers=self._register.numbers_changed_in(batch)
        )
        decrements = _build_count_deltas(previous_records, opening=0, closing=-1)
        increments = _build_count_deltas(
            self._register.entered_in(batch), opening=0, closing=1
        )
        self._counts.replace(
            _sum_count_deltas(
                self._counts.read(before=batch).union(decrements).union(increments)
            ),
            batch=batch,
        )

    def read(self) -> DataFrame:
        """Return the member types with a positive opening or closing count."""
        return self._counts.read(
            where=(F.col("opening_count") > 0) | (F.col("closing_count") > 0)
        )


def _build_count_deltas(members: DataFrame, opening: int, closing: int) -> DataFrame:
    counts = members.groupBy("member_type").count()
    return counts.select(
        clean_text("member_type").alias("member_type"),
        (opening * F.col("count")).alias("opening_count"),
        (closing * F.col("count")).alias("closing_count"),
    )


def _sum_count_deltas(deltas: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("opening_count", "closing_count")]
    return deltas.groupBy("member_type").agg(*sums)
