"""Allocate anonymous payments to outstanding fees.

Each payment is allocated in full to at most one fee in the same period, without exceeding the fee's outstanding
amount. Payments with equal amounts are interchangeable, as are fees with equal outstanding amounts. Bin packing
therefore runs on *counts* per amount, so its input size per period depends on the number of distinct amounts,
not on the ledger size. Payments and fees then get row numbers within each amount, which map payments to fees.
"""

import sys
from bisect import bisect_left, insort
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.operators.windows import OrderedGroups
from duesbook.plans.billing.balances import period_totals
from duesbook.plans.register.cleaning import valid_members
from duesbook.runtime import run_in_parallel, materialize
from duesbook.schemas import INT, LONG, TOTAL, build_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUMBERS_PER_BLOCK = 1024


class AllocationRun(NamedTuple):
    """A range of ``fees`` fees with equal amounts outstanding, each allocated ``per_fee`` consecutive equal payments."""

    cents: int
    first_payment: int
    open_cents: int
    first_fee: int
    fees: int
    per_fee: int


def allocate_payments(
    members: DataFrame,
    fees: DataFrame,
    payments: DataFrame,
    as_of: date,
    collective_id: int | None = None,
) -> DataFrame:
    """Return each anonymous payment with the ``member_id`` to credit and that member's ``open_amount``.

    Both are null if the payment cannot be allocated. ``booked_member_id`` is the payment's original member ID, and
    ``payment_no`` distinguishes payments with the same period and amount.

    A payment is anonymous if its member ID is null or equals the office's ``collective_id``, which defaults to the
    registered member ID with the most payments.
    """
    if collective_id is None:
        collective_id = find_most_frequent_payer(members, payments)
    is_anonymous = F.col("member_id").isNull() | F.col("member_id").eqNullSafe(
        collective_id
    )

    def build_numbered_payments() -> DataFrame:
        df = payments.filter(is_anonymous).withColumnRenamed(
            "member_id", "booked_member_id"
        )
        # The row ID only breaks ties between identical rows, so the result doesn't depend on it.
        df = materialize(
            df.withColumns(
                {
                    "cents": _to_cents("amount"),
                    "row_id": F.monotonically_increasing_id(),
                }
            )
        )
        ordering = OrderedGroups(
            ["period", "cents"], ["paid_date", "booked_member_id", "row_id"]
        )
        return materialize(ordering.with_position(df, "payment_no"))

    def build_numbered_fees() -> DataFrame:
        df = outstanding_fees(
            members.filter(~is_anonymous), fees, payments.filter(~is_anonymous), as_of
        )
        df = materialize(df.withColumn("open_cents", _to_cents("open_amount")))
        return materialize(
            OrderedGroups(["period", "open_cents"], ["member_id"]).with_position(
                df, "fee_no"
            )
        )

    anonymous_payments, open_fees = run_in_parallel(
        payments.sparkSession, build_numbered_payments, build_numbered_fees
    )
    last_payment = F.col("first_payment") + F.col("fees") * F.col("per_fee") - 1
    block_ids = F.sequence(_block_id(F.col("first_payment")), _block_id(last_payment))
    allocations = ops.lookup_join(
        anonymous_payments.withColumn("block", _block_id(F.col("payment_no"))),
        _plan_allocation_runs(anonymous_payments, open_fees).withColumn(
            "block", F.explode(block_ids)
        ),
        ["period", "cents", "block"],
        "left",
        where=F.col("payment_no").between(F.col("first_payment"), last_payment),
    )
    allocations = materialize(
        allocations.withColumn(
            "fee_no", F.expr("first_fee + (payment_no - first_payment) div per_fee")
        )
    )
    return ops.lookup_join(
        allocations, open_fees, ["period", "open_cents", "fee_no"], "left"
    ).select(
        "booked_member_id",
        "period",
        "amount",
        "paid_date",
        "payment_no",
        "member_id",
        "open_amount",
    )


def find_most_frequent_payer(members: DataFrame, payments: DataFrame) -> int | None:
    """Return the registered member ID with the most payments (lowest ID on ties), or ``None`` if no member has paid."""
    counts = ops.key_counts(payments, "member_id").join(
        members.select("member_id").distinct(), "member_id"
    )
    top_payer = counts.orderBy(F.desc("row_count"), "member_id").first()
    return top_payer.member_id if top_payer else None


def outstanding_fees(
    members: DataFrame, fees: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return each valid member's ``open_amount`` for the previous year and their first through last paid periods."""
    min_period, max_period = fees.agg(F.min("period"), F.max("period")).first()
    totals = period_totals(payments).filter(
        F.col("period").between(min_period, max_period)
    )
    payment_histories = totals.groupBy("member_id").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "paid"))).alias("paid"),
        F.sequence(F.min("period"), F.max("period")).alias("periods"),
    )
    periods = F.array_union(F.coalesce("periods", F.array()), F.lit([as_of.year - 1]))
    accounts = (
        valid_members(members, as_of)
        .join(payment_histories, "member_id", "left")
        .select("member_id", "age", "paid", F.explode(periods).alias("period"))
        .withColumn("paid", F.coalesce(F.col("paid")[F.col("period")], F.lit(0)))
    )
    open_amount = (F.col("fee") - F.col("paid")).cast(TOTAL).alias("open_amount")
    balances = (
        ops.FeeSchedule(fees)
        .with_lowest_fee(accounts)
        .select("member_id", "period", open_amount)
    )
    return balances.filter(F.col("open_amount") > 0)


def pack_best_fit(
    payments: dict[int, int], fees: dict[int, int]
) -> list[AllocationRun]:
    """Run best-fit decreasing bin packing on payment and outstanding fee counts, keyed by amount in cents.

    Each payment goes to a fee that matches it exactly if one is available, and otherwise to the fee with the
    smallest remaining capacity that fits it. This is a heuristic, since optimal bin packing is NP-hard.
    """
    runs = []
    # Ranges of fees with the same remaining capacity: (capacity, outstanding cents, first fee, fee count).
    fee_ranges = sorted((cents, cents, 1, count) for cents, count in fees.items())
    for cents, count in sorted(payments.items(), reverse=True):
        num_allocated = 0
        while num_allocated < count and (
            best_fit_index := bisect_left(fee_ranges, (cents,))
        ) < len(fee_ranges):
            capacity, open_cents, first_fee, available_fees = fee_ranges.pop(
                best_fit_index
            )
            per_fee = min(capacity // cents, count - num_allocated)
            used_fees = min(available_fees, (count - num_allocated) // per_fee)
            runs.append(
                AllocationRun(
                    cents, num_allocated + 1, open_cents, first_fee, used_fees, per_fee
                )
            )
            num_allocated += used_fees * per_fee
            if capacity > per_fee * cents:
                insort(
                    fee_ranges,
                    (capacity - per_fee * cents, open_cents, first_fee, used_fees),
                )
            if available_fees > used_fees:
                insort(
                    fee_ranges,
                    (
                        capacity,
                        open_cents,
                        first_fee + used_fees,
                        available_fees - used_fees,
                    ),
                )
    return runs


def _plan_allocation_runs(
    anonymous_payments: DataFrame, open_fees: DataFrame
) -> DataFrame:
    """Compute the ``AllocationRun`` rows for each period."""
    eligible_payments = ops.known_rows(anonymous_payments, "period").filter(
        F.col("cents") > 0
    )
    amounts = eligible_payments.select("period", "cents", F.lit(False).alias("is_fee"))
    amounts = amounts.union(open_fees.select("period", "open_cents", F.lit(True)))
    schema = build_schema(period=INT, **dict.fromkeys(AllocationRun._fields, LONG))
    return (
        ops.key_counts(amounts, amounts.columns)
        .groupBy("period")
        .applyInArrow(_pack_period, schema)
    )


def _pack_period(counts: pa.Table) -> pa.Table:
    counts_by_is_fee = {False: {}, True: {}}
    for row in counts.to_pylist():
        counts_by_is_fee[row["is_fee"]][row["cents"]] = row["row_count"]
    runs = pack_best_fit(payments=counts_by_is_fee[False], fees=counts_by_is_fee[True])
    columns = {
        name: pa.array([getattr(run, name) for run in runs], pa.int64())
        for name in AllocationRun._fields
    }
    return pa.table({"period": pa.repeat(counts["period"][0], len(runs)), **columns})


def _to_cents(amount_col: str) -> Column:
    return (F.col(amount_col) * 100).cast("long")


def _block_id(payment_no: Column) -> Column:
    """Bucket payment numbers so the range join doesn't compare a payment with every run for its amount."""
    return F.floor(payment_no / _NUMBERS_PER_BLOCK)
