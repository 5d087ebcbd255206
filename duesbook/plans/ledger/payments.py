"""Payment-level checks and enrichment: single, repeated and double payments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.money import to_total_amount
from duesbook.plans.register.cleaning import clean_register, materialize_duplicate_ids
from duesbook.schemas import MISSING, TOTAL
from duesbook.sources.exports import write_quarantine

DOUBLE_PAYMENT_DAYS = 14


def quarantine_duplicate_payments(
    payments: DataFrame, members: DataFrame, output_dir: str
) -> ops.Split:
    """Split payments by unique or duplicated member ID, writing the latter to ``<output_dir>/duplicate_payments``."""
    clean, rejected = ops.split_duplicates(
        payments, "member_id", materialize_duplicate_ids(members)
    )
    return ops.Split(
        clean, write_quarantine(rejected, f"{output_dir}/duplicate_payments")
    )


def get_single_payments(payments: DataFrame) -> DataFrame:
    """Return payments whose member ID occurs exactly once, filling missing numeric values with a sentinel."""
    return ops.fill_missing(ops.unique_rows(payments, "member_id"))


def get_repeated_payments(payments: DataFrame) -> DataFrame:
    """Return raw payments whose member ID occurs more than once, with its overall and per-period payment counts."""
    per_period = ops.key_counts(payments, ["member_id", "period"], "period_rows")
    member_rows = F.sum("period_rows").over(Window.partitionBy("member_id"))
    counts = per_period.select(
        "member_id", "period", member_rows.alias("member_rows"), "period_rows"
    )
    repeated = counts.filter(F.col("member_rows") > 1)
    return ops.lookup_join(
        payments, repeated, ["member_id", "period"], nulls_match=True
    )


def with_payer_details(
    payments: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Left join payments to the cleaned register. Unmatched payments get an age of -1."""
    register = ops.rename_columns(
        clean_register(members, as_of), {"member_type": "registered_type"}
    )
    return ops.enrich_left(ops.fill_missing(payments), register, "member_id").fillna(
        MISSING, ["age"]
    )


def fee_options(payments: DataFrame, fees: DataFrame) -> DataFrame:
    """Join each single payment to every fee for its period, to show which member type its amount matches."""
    options = ops.normalize_strings(
        ops.fill_missing(fees.select("period", "member_type", "age_group", "fee"))
    )
    joined = ops.join_period(get_single_payments(payments), options, "period")
    return ops.flag_amount_mismatch(joined, "amount", "fee", "wrong_amount")


def double_payments(
    payments: DataFrame, within_days: int = DOUBLE_PAYMENT_DAYS
) -> DataFrame:
    """Find dates on which a member paid the same amount for a period again, too soon to be an instalment.

    Payments are pre-aggregated by day, so each window partition has at most one row per date.
    """
    partition_cols = ["member_id", "period", "amount"]
    daily_counts = ops.key_counts(
        ops.known_rows(payments).filter(F.col("amount") > 0),
        [*partition_cols, "paid_date"],
    )
    previous_date = F.lag("paid_date").over(
        Window.partitionBy(*partition_cols).orderBy("paid_date")
    )
    is_within_threshold = F.datediff("paid_date", "previous_date") <= within_days
    return (
        daily_counts.withColumn("previous_date", previous_date)
        .withColumn(
            "suspect_rows",
            F.col("row_count") - F.when(is_within_threshold, 0).otherwise(1),
        )
        .filter(F.col("suspect_rows") > 0)
        .withColumn(
            "suspect_amount", (F.col("suspect_rows") * F.col("amount")).cast(TOTAL)
        )
        .drop("row_count")
    )


def unmatched_reversals(payments: DataFrame) -> DataFrame:
    """Find amounts with more reversals than payments for the same member and period."""
    is_reversal = F.col("amount") < 0
    counts_by_amount = (
        ops.known_rows(payments, "member_id", "period", "amount")
        .groupBy("member_id", "period", F.abs("amount").alias("size"))
        .agg(
            F.count_if(is_reversal).alias("reversal_count"),
            F.count_if(~is_reversal).alias("payment_count"),
        )
        .withColumnRenamed("size", "amount")
    )
    unmatched_count = F.col("reversal_count") - F.col("payment_count")
    return counts_by_amount.filter(unmatched_count > 0).withColumn(
        "unmatched_amount", (unmatched_count * F.col("amount")).cast(TOTAL)
    )


def with_payment_totals(df: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``payment_count`` and the total ``paid`` to a DataFrame with one row per member ID."""
    totals = payments.groupBy("member_id").agg(
        F.count("*").alias("payment_count"), F.sum("amount").alias("paid")
    )
    return (
        df.join(totals, "member_id", "left")
        .fillna(0, ["payment_count"])
        .withColumn("paid", to_total_amount("paid"))
    )
