"""Maintain the stored register from a change feed that may contain late or duplicate changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.schemas import (
    BOOLEAN,
    LONG,
    MEMBER_DETAIL_COLUMNS,
    MEMBERS,
    TIMESTAMP,
    build_schema,
)
from duesbook.sources.batch_tables import KeyedTable

UPSERT = "upsert"
DELETE = "delete"
MERGE = "merge"
# Ordering columns for changes to the same member. The highest value takes precedence.
CHANGE_ORDER = ["changed_at", "change_id"]


def filter_known_changes(changes: DataFrame) -> DataFrame:
    """Keep changes of a recognized type and add ``present``, which is true if the member exists afterwards."""
    change_type = F.col("change_type")
    return changes.filter(change_type.isin(UPSERT, DELETE, MERGE)).withColumn(
        "present", change_type == UPSERT
    )


def get_latest_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest change for each member, with the ordering columns and ``columns``."""
    latest_change = F.max(F.struct(*CHANGE_ORDER, *columns)).alias("last")
    return changes.groupBy("member_id").agg(latest_change).select("member_id", "last.*")


class StoredRegister:
    """The register with all changes applied. An upsert replaces all rows for its ID; other changes delete them.

    A delete leaves a timestamped tombstone so that a late-arriving upsert can't restore the member.
    ``details`` lists the register columns to keep.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        details: Sequence[str] = MEMBER_DETAIL_COLUMNS,
    ):
        self._details = details
        column_types = {
            name: MEMBERS[name].dataType for name in ["member_id", *details]
        }
        schema = build_schema(
            **column_types, changed_at=TIMESTAMP, change_id=LONG, present=BOOLEAN
        )
        self._table = KeyedTable(spark, path, schema, "member_id")

    def open(self, members: DataFrame) -> None:
        """Write the initial register snapshot, unless it already exists."""
        initial_metadata = {
            "changed_at": F.lit(None),
            "change_id": F.lit(None),
            "present": F.lit(True),
        }
        self._table.open(members.withColumns(initial_metadata))

    def apply(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Apply each member's latest change if it is newer than the stored version."""
        latest_changes = get_latest_changes(
            filter_known_changes(changes), "present", *self._details
        )
        # A change leaves exactly one row for its ID, so changed IDs are never hot keys.
        stored_changes = self._table.read(
            batch_id,
            changes,
            where=F.col("change_id").isNotNull(),
            repeats=changes.limit(0),
        )
        stored_versions = stored_changes.select(
            F.col("member_id").alias("held_id"), F.struct(*CHANGE_ORDER).alias("held")
        )
        is_stale = (F.col("member_id") == F.col("held_id")) & (
            F.struct(*CHANGE_ORDER) <= F.col("held")
        )
        self._table.replace(
            latest_changes.join(stored_versions, is_stale, "left_anti"), batch=batch_id
        )

    def read(
        self,
        before: int | None = None,
        numbers: DataFrame | None = None,
        repeats: DataFrame | None = None,
    ) -> DataFrame:
        """Read all members, or only those with an ID in ``numbers``. ``changed_at`` is null for unchanged rows.

        If available, pass the members with duplicate IDs as ``repeats`` so the register is scanned only once.
        """
        return self._table.read(
            before, numbers, where=F.col("present"), repeats=repeats
        ).drop("change_id", "present")

    def numbers_changed_in(self, batch_id: int) -> DataFrame:
        return self._table.written_in(batch_id).select("member_id")

    def entered_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted in the given batch."""
        return (
            self._table.written_in(batch_id)
            .filter("present")
            .drop("change_id", "present")
        )

    def next_batch(self) -> int:
        return self._table.next_batch()
