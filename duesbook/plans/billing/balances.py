"""Member balances across all instalments. Unlike the reconciliation, this keeps repeat payments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.money import total
from duesbook.functions.text import clean_text
from duesbook.plans.register.cleaning import valid_members
from duesbook.runtime import run_in_parallel, materialize
from duesbook.schemas import TOTAL
from duesbook.sources.tables import write_table


def period_totals(payments: DataFrame) -> DataFrame:
    """Return the ``payment_count`` and total ``paid`` for each non-null member ID and period."""
    by_period = ops.known_rows(payments, "member_id", "period").groupBy(
        "member_id", "period"
    )
    return by_period.agg(
        F.count("*").alias("payment_count"), total("amount").alias("paid")
    )


def period_balances(
    members: DataFrame, fees: DataFrame, payments: DataFrame, as_of: date, *columns: str
) -> DataFrame:
    """Compute the lowest applicable fee minus the total paid, per valid member and period with payments.

    ``columns`` are passed through from ``members`` unchanged.
    """
    member_totals = period_totals(payments).join(
        valid_members(members, as_of, *columns), "member_id"
    )
    balance = (F.col("fee") - F.col("paid")).cast(TOTAL).alias("balance")
    priced = ops.FeeSchedule(fees).with_lowest_fee(member_totals)
    return priced.select(
        "member_id", "period", "age", "payment_count", "paid", "fee", balance, *columns
    )


def refunds_and_arrears(balances: DataFrame) -> DataFrame:
    """Return one claim or refund for each member whose ``period_balances`` don't net to zero."""
    net_balances = (
        balances.filter(F.col("balance") != 0)
        .groupBy("member_id")
        .agg(
            total("balance").alias("net"),
            F.count("*").cast("int").alias("open_periods"),
            F.min("period").alias("oldest_period"),
        )
    )
    action = F.when(F.col("net") > 0, "claim").otherwise("refund").alias("action")
    outstanding = net_balances.filter(F.col("net") != 0)
    return outstanding.select(
        "member_id",
        action,
        F.abs("net").alias("amount"),
        "open_periods",
        "oldest_period",
    )


def store_refunds_and_claims(balances: DataFrame, output_dir: str) -> DataFrame:
    """Write ``refunds_and_arrears`` to separate ``refunds`` and ``claims`` tables, and return their union."""
    actions = materialize(refunds_and_arrears(balances))
    refunds, claims = run_in_parallel(
        balances.sparkSession,
        lambda: write_table(
            actions.filter(F.col("action") == "refund"), f"{output_dir}/refunds"
        ),
        lambda: write_table(
            actions.filter(F.col("action") == "claim"), f"{output_dir}/claims"
        ),
    )
    return refunds.union(claims)


def top_debtors_by_city(balances: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each city's ``top_n`` debtors and total debt, from ``period_balances`` with a ``city`` column."""
    debts = balances.groupBy("member_id", "city").agg(total("balance").alias("debt"))
    debtors = materialize(
        debts.filter(F.col("debt") > 0).withColumn("city", clean_text("city"))
    )
    # Spark applies the row_number limit in each task before the shuffle, so large cities don't cause skew.
    rank = F.row_number().over(
        Window.partitionBy("city").orderBy(F.desc("debt"), "member_id")
    )
    top_debtors = debtors.withColumn("place", rank).filter(F.col("place") <= top_n)
    city_totals = debtors.groupBy(F.col("city").alias("whole_city")).agg(
        total("debt").alias("city_debt")
    )
    joined = top_debtors.join(city_totals, F.equal_null("city", "whole_city"))
    return joined.select("city", "place", "member_id", "debt", "city_debt")


def unpaid_members(
    members: DataFrame, fees: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return valid members who have a fee but no payments for the year before ``as_of``.

    Only positive amounts count as payments, including for ``last_period`` and ``last_paid_date``.
    """
    period = as_of.year - 1
    payment_history = (
        payments.filter(F.col("amount") > 0)
        .groupBy("member_id")
        .agg(
            F.bool_or(F.col("period") == period).alias("has_paid"),
            F.max(F.when(F.col("period") < period, F.col("period"))).alias(
                "last_period"
            ),
            F.max("paid_date").alias("last_paid_date"),
        )
    )
    member_fees = ops.FeeSchedule(fees).with_lowest_fee(
        valid_members(members, as_of).withColumn("period", F.lit(period))
    )
    return (
        ops.known_rows(member_fees, "fee")
        .join(payment_history, "member_id", "left")
        .filter(~F.equal_null("has_paid", F.lit(True)))
        .select("member_id", "age", "fee", "last_period", "last_paid_date")
    )
