"""SCD Type 2 history and point-in-time lookup of membership types.

Both jobs are built on *events*. An event holds a member's ``state`` (presence flag and normalized type),
effective from ``valid_from``. Initial register rows are events with a null timestamp, so they sort first.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.text import clean_text
from duesbook.operators.windows import OrderedGroups
from duesbook.plans.register.cleaning import select_unique_members
from duesbook.plans.upkeep.register import filter_known_changes
from duesbook.runtime import materialize, scratch_scope
from duesbook.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, build_schema
from duesbook.sources.batch_tables import KeyedTable

_EVENTS_SCHEMA = build_schema(
    member_id=LONG,
    valid_from=TIMESTAMP,
    change_id=LONG,
    state=build_schema(present=BOOLEAN, member_type=TEXT),
)
_HISTORY_SCHEMA = build_schema(
    member_id=LONG, member_type=TEXT, valid_from=TIMESTAMP, valid_to=TIMESTAMP
)


def build_initial_events(members: DataFrame) -> DataFrame:
    """Build an initial event, marked as present, for each member with a unique ID."""
    return select_unique_members(members, "member_type").select(
        "member_id",
        F.lit(None).cast(TIMESTAMP).alias("valid_from"),
        F.lit(None).cast(LONG).alias("change_id"),
        _state(F.lit(True)),
    )


def build_change_events(changes: DataFrame) -> DataFrame:
    """Build one event per change, deduplicating repeated deliveries."""
    known_changes = filter_known_changes(changes).withColumnRenamed(
        "changed_at", "valid_from"
    )
    return known_changes.select(
        "member_id", "valid_from", "change_id", _state(F.col("present"))
    ).distinct()


def _state(is_present: Column) -> Column:
    member_type = F.when(is_present, clean_text("member_type"))
    return F.struct(
        is_present.alias("present"), member_type.alias("member_type")
    ).alias("state")


def build_type_intervals(events: DataFrame) -> DataFrame:
    """Merge each member's consecutive same-type events into intervals. ``valid_to`` is exclusive, or null if open."""
    member_window = OrderedGroups(["member_id"], ["valid_from"]).sized_by(events)
    latest_state = F.max(F.struct("change_id", "state"))["state"]
    deduplicated = events.groupBy("member_id", "valid_from").agg(
        latest_state.alias("state")
    )
    transitions = member_window.with_previous(deduplicated, "state", "before").filter(
        ~F.equal_null("state", "before")
    )
    intervals = member_window.with_next(
        transitions.drop("before"), "valid_from", "valid_to"
    ).filter("state.present")
    return intervals.select("member_id", "state.member_type", "valid_from", "valid_to")


class StoredTypeHistory:
    """Stores the type intervals, plus their source events so they can be rebuilt when a change arrives late."""

    def __init__(self, spark: SparkSession, folder: str):
        self._events = KeyedTable(
            spark, f"{folder}/events", _EVENTS_SCHEMA, "member_id"
        )
        self._history = KeyedTable(
            spark, f"{folder}/history", _HISTORY_SCHEMA, "member_id"
        )

    def open(self, members: DataFrame) -> None:
        """Initialize the event and history tables from the register, unless they already exist."""
        self._events.open(build_initial_events(members))
        self._history.open(
            self._events.read(1).select(
                "*", "state.member_type", F.lit(None).alias("valid_to")
            )
        )

    @scratch_scope()
    def apply(self, changes: DataFrame) -> None:
        """Ingest a batch of changes and rebuild the history for members in this batch or any incomplete one."""
        batch_id = self._events.next_batch()
        self._events.add(build_change_events(changes), batch=batch_id)
        pending_batches = map(
            self._events.written_in, range(self._history.next_batch(), batch_id + 1)
        )
        changed_ids = (
            reduce(DataFrame.union, pending_batches).select("member_id").distinct()
        )
        events = materialize(self._events.read(keys=changed_ids))
        self._history.replace(
            build_type_intervals(events), withdraw=changed_ids, batch=batch_id
        )

    def read(self) -> DataFrame:
        return self._history.read()


def payments_with_type_in_force(
    members: DataFrame, changes: DataFrame, messages: DataFrame, fees: DataFrame
) -> DataFrame:
    """Compare each bank message with the fee for the payer's membership type at booking time.

    This as-of join orders messages with the events and forward-fills the state, avoiding a join to the full history.
    """
    order_columns = ["valid_from", "message_id", "change_id"]
    member_ids = changes.select("member_id").union(messages.select("member_id"))
    member_window = OrderedGroups(["member_id"], order_columns).sized_by(member_ids)
    payment_columns = ["message_id", "booked_at", "member_id", "period", "amount"]
    payments = (
        messages.select(*payment_columns)
        .distinct()
        .withColumn("valid_from", F.col("booked_at"))
    )
    # Events have a null message_id, so they sort before messages with the same timestamp.
    timeline = (
        build_initial_events(members)
        .union(build_change_events(changes))
        .unionByName(payments, allowMissingColumns=True)
    )
    payments_with_type = ops.known_rows(
        member_window.with_previous(timeline, "state", "in_force"), "message_id"
    ).select(
        *payment_columns,
        F.coalesce("in_force.present", F.lit(False)).alias("registered"),
        F.col("in_force.member_type").alias("registered_type"),
    )
    payments_with_fee = ops.FeeSchedule(fees).with_type_fee(
        payments_with_type, "registered_type"
    )
    return ops.with_balance(payments_with_fee, "fee", "amount", "balance")
