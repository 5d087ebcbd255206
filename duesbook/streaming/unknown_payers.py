"""Match payments from unregistered member IDs to enrolment events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.operators.windows import OrderedGroups
from duesbook.plans.upkeep.register import UPSERT
from duesbook.runtime import run_in_parallel, materialize, create_scratch_folder
from duesbook.schemas import LONG, MONEY, TIMESTAMP, build_schema
from duesbook.sources.batch_tables import KeyedTable
from duesbook.streaming.job import StreamJob

ENROLMENT_WINDOW = timedelta(hours=168)

_PAYMENT_SCHEMA = build_schema(
    message_id=LONG, member_id=LONG, booked_at=TIMESTAMP, amount=MONEY
)
_ENROLMENT_SCHEMA = build_schema(member_id=LONG, change_id=LONG, changed_at=TIMESTAMP)


def with_enrolments(
    payments: DataFrame, enrolments: DataFrame, window: timedelta = ENROLMENT_WINDOW
) -> DataFrame:
    """Left join each payment to its member's earliest enrolment within ``window`` of the booking time.

    This is a sort-based forward as-of join from the start of each payment's window, so no candidate pairs are built.
    """
    window_starts = payments.withColumn("at", F.col("booked_at") - window)
    enrolment = F.struct("change_id", "changed_at").alias("enrolment")
    events = enrolments.select(
        "member_id", F.col("changed_at").alias("at"), "change_id", enrolment
    )
    # Payments have a null change_id, so they sort before enrolments with the same timestamp.
    timeline = OrderedGroups(["member_id"], ["at", "change_id", "message_id"])
    joined = timeline.with_next(
        window_starts.unionByName(events, allowMissingColumns=True), "enrolment", "next"
    )
    next_in_window = F.when(
        F.col("next.changed_at") <= F.col("booked_at") + window, F.col("next")
    )
    return (
        ops.known_rows(joined, "message_id")
        .withColumn("next", next_in_window)
        .select(*payments.columns, "next.*")
    )


def _filter_within_window(
    stored: DataFrame, time_col: str, events: DataFrame, event_time_col: str
) -> DataFrame:
    """Keep stored rows within ``ENROLMENT_WINDOW`` of the time range covered by their member's ``events``."""
    time_bounds = events.groupBy("member_id").agg(
        (F.min(event_time_col) - ENROLMENT_WINDOW).alias("earliest"),
        (F.max(event_time_col) + ENROLMENT_WINDOW).alias("latest"),
    )
    in_bounds = F.col(time_col).between(F.col("earliest"), F.col("latest"))
    return ops.lookup_join(
        stored, time_bounds, "member_id", "left_semi", where=in_bounds
    )


class UnknownPayers(StreamJob):
    """Routes payments from unregistered IDs to ``matched`` or the ``unknown`` quarantine, in any arrival order.

    A stream-stream join would need a watermark and would drop late data. Both sides are persisted instead,
    and a new enrolment triggers reprocessing of that member's payments within the enrolment window.
    """

    SCHEMA = build_schema(_PAYMENT_SCHEMA, _ENROLMENT_SCHEMA)

    def __init__(self, spark: SparkSession, folder: str, members: DataFrame):
        super().__init__(spark, folder)
        self.matched = KeyedTable(
            spark, f"{folder}/matched", self.SCHEMA, ["member_id", "message_id"]
        )
        self.unknown = KeyedTable(
            spark, f"{folder}/unknown", self.SCHEMA, ["member_id", "message_id"]
        )
        self._enrolments = KeyedTable(
            spark, f"{folder}/enrolments", _ENROLMENT_SCHEMA, "member_id"
        )
        self._registered = KeyedTable(
            spark,
            create_scratch_folder(spark),
            build_schema(member_id=LONG),
            "member_id",
        )
        self._registered.open(members.select("member_id").distinct())

    def transform(self, feed: DataFrame, changes: DataFrame) -> DataFrame:
        payments = ops.known_rows(feed, "member_id").select(*_PAYMENT_SCHEMA.names)
        enrolments = changes.filter(F.col("change_type") == UPSERT).select(
            *_ENROLMENT_SCHEMA.names
        )
        return payments.unionByName(
            enrolments, allowMissingColumns=True
        ).dropDuplicates(["message_id", "change_id"])

    def store(self, batch_df: DataFrame, batch: int) -> None:
        batch_df = materialize(
            ops.lookup_join(
                batch_df, self._registered.read(near=batch_df), "member_id", "left_anti"
            )
        )
        self._enrolments.add(ops.known_rows(batch_df, "change_id"), batch=batch)
        new_enrolments = self._enrolments.written_in(batch)
        affected_payments = _filter_within_window(
            self.read(batch, near=new_enrolments),
            "booked_at",
            new_enrolments,
            "changed_at",
        )
        payments = materialize(
            ops.known_rows(batch_df, "message_id")
            .unionByName(affected_payments)
            .select(*_PAYMENT_SCHEMA.names)
        )
        enrolments = _filter_within_window(
            self._enrolments.read(batch + 1, near=payments),
            "changed_at",
            payments,
            "booked_at",
        )
        joined = materialize(with_enrolments(payments, enrolments))
        matched = ops.known_rows(joined, "change_id")
        run_in_parallel(
            self.spark,
            lambda: self.matched.replace(matched, batch=batch),
            lambda: self.unknown.replace(
                joined.filter(F.col("change_id").isNull()),
                withdraw=matched,
                batch=batch,
            ),
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        return self.matched.read(before, near=near).union(
            self.unknown.read(before, near=near)
        )
