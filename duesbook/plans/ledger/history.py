"""Payment history reports. Hot keys are pre-aggregated by day, month or period before any window function runs."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.dates import month_start
from duesbook.functions.money import to_total_amount, safe_ratio, total
from duesbook.operators.joins import fits_broadcast
from duesbook.operators.keys import find_hot_keys
from duesbook.schemas import TOTAL

_STATEMENT_LINE_KEY = ["member_id", "period", "paid_date"]


def member_statements(payments: DataFrame) -> DataFrame:
    """Aggregate each payer's payments by day and period, with per-period and overall running totals.

    The ledger is shuffled once, by member. Statement lines are summed in the per-period window to reuse its sort,
    since a groupBy would hold all of a task's lines in memory alongside the sort buffers.
    """
    period_window = Window.partitionBy("member_id", "period").orderBy("paid_date")
    day_window = period_window.rangeBetween(Window.currentRow, Window.currentRow)
    to_date_window = period_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    entries = _statement_entries(payments).repartition("member_id")
    lines = entries.select(
        *_STATEMENT_LINE_KEY,
        F.sum("payment_count").over(day_window).alias("payment_count"),
        F.sum("paid").over(day_window).cast(TOTAL).alias("paid"),
        F.sum("paid").over(to_date_window).cast(TOTAL).alias("period_to_date"),
        F.lag("paid_date").over(period_window).alias("previous_date"),
    ).filter(~F.equal_null("paid_date", "previous_date"))
    member_window = _cumulative_window(["member_id"], "paid_date", "period")
    return lines.select(
        *_STATEMENT_LINE_KEY,
        F.row_number().over(member_window).alias("line_no"),
        "payment_count",
        "paid",
        "period_to_date",
        F.sum("paid").over(member_window).cast(TOTAL).alias("total_to_date"),
    )


def _statement_entries(payments: DataFrame) -> DataFrame:
    """Return one row per payment, except that hot keys are pre-aggregated by statement line to avoid skew."""
    hot_keys = find_hot_keys(ops.known_rows(payments, "member_id"), ["member_id"])
    valid_payments = ops.known_rows(payments, *_STATEMENT_LINE_KEY)
    is_hot_key = hot_keys.spread(["member_id"]) > 1
    hot_totals = (
        valid_payments.filter(is_hot_key)
        .groupBy(*_STATEMENT_LINE_KEY)
        .agg(F.count("*").alias("payment_count"), total("amount").alias("paid"))
    )
    return hot_totals.union(
        valid_payments.filter(~is_hot_key).select(
            *_STATEMENT_LINE_KEY, F.lit(1), to_total_amount("amount")
        )
    )


def collection_progress(payments: DataFrame) -> DataFrame:
    """Return each period's monthly receipts, new payers and cumulative share of the period total."""
    valid_payments = ops.known_rows(payments, "period", "paid_date").withColumn(
        "paid_month", month_start("paid_date")
    )
    monthly_totals = valid_payments.groupBy("period", "paid_month").agg(
        F.count("*").alias("payment_count"), total("amount").alias("received")
    )
    first_payments = ops.known_rows(valid_payments, "member_id").groupBy(
        "period", "member_id"
    )
    first_payments = first_payments.agg(F.min("paid_month").alias("paid_month"))
    new_payer_counts = ops.key_counts(
        first_payments, ["period", "paid_month"], "new_payers"
    )
    running_total = F.sum("received").over(_cumulative_window(["period"], "paid_month"))
    return monthly_totals.join(
        new_payer_counts, ["period", "paid_month"], "left"
    ).select(
        "period",
        "paid_month",
        "payment_count",
        F.coalesce("new_payers", F.lit(0)).alias("new_payers"),
        "received",
        running_total.cast(TOTAL).alias("received_to_date"),
        safe_ratio(
            running_total, F.sum("received").over(Window.partitionBy("period"))
        ).alias("share_to_date"),
    )


def retention_cohorts(payments: DataFrame, fees: DataFrame) -> DataFrame:
    """Compute retention by cohort (first period paid) and period, with the count of payers returning after a gap."""
    positive_payments = (
        ops.known_rows(payments, "member_id")
        .filter(F.col("amount") > 0)
        .select("member_id", "period")
    )
    periods = fees.select("period").distinct()
    member_periods = ops.lookup_join(
        positive_payments,
        periods,
        "period",
        "left_semi",
        broadcast=fits_broadcast(fees),
    ).distinct()
    member_window = Window.partitionBy("member_id").orderBy("period")
    with_cohort = member_periods.select(
        F.first("period").over(member_window).alias("cohort"),
        "period",
        (F.col("period").cast("long") - F.lag("period").over(member_window) > 1).alias(
            "returned"
        ),
    )
    counts = with_cohort.groupBy("cohort", "period").agg(
        F.count("*").alias("payer_count"),
        F.count_if("returned").alias("returned_count"),
    )
    # The whole cohort pays in its first period, so the maximum payer count is the cohort size.
    cohort_size = F.max("payer_count").over(Window.partitionBy("cohort"))
    retention = safe_ratio(F.col("payer_count"), cohort_size).alias("retention")
    return counts.select(
        "cohort",
        "period",
        "payer_count",
        cohort_size.alias("cohort_size"),
        "returned_count",
        retention,
    )


def _cumulative_window(partition_cols: list[str], *order_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
