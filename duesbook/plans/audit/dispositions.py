"""Audit trail and control totals for payments that the reconciliation silently drops."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.dates import age_on, is_valid_date
from duesbook.functions.money import total
from duesbook.plans.reconciliation.reconcile import aggregate_by_key
from duesbook.schemas import MISSING


def payer_outcomes(
    members: DataFrame, fees: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return the reconciliation ``outcome`` and ``result_rows`` for each raw member ID in ``payments``.

    One row per ID is enough, because an ID either has a single payment or all are dropped for the same reason.
    """
    join_key = F.col("member_id").alias("number")
    raw_id = F.when(~F.col("is_blank"), F.col("member_id"))
    payers = aggregate_by_key(payments.select("member_id", "period")).select(
        join_key,
        raw_id.alias("member_id"),
        "period",
        F.col("rows").alias("payment_rows"),
    )
    birth_dates = ops.parse_date(
        members.select("member_id", "birth_date"), "birth_date"
    )
    is_valid_member = (F.col("rows") == 1) & is_valid_date(F.col("birth_date"), as_of)
    member_lookup = aggregate_by_key(birth_dates).select(
        join_key,
        raw_id.alias("holder_id"),
        F.col("rows").alias("member_rows"),
        F.when(is_valid_member, age_on("birth_date", as_of)).alias("age"),
    )
    # A null ID and a literal -1 are counted separately but share a join key, so a payer can match two rows.
    joined = payers.fillna(MISSING, ["period"]).join(member_lookup, "number", "left")
    schedule = ops.FeeSchedule(ops.fill_missing(fees))

    def any_member(condition: Column) -> Column:
        return F.count_if(condition) > 0

    outcome = (
        F.when(
            any_member(
                F.equal_null("member_id", "holder_id") & (F.col("member_rows") > 1)
            ),
            "duplicate_member",
        )
        .when(F.col("payment_rows") > 1, "repeated_payer")
        .when(~any_member(F.col("member_rows") == 1), "unknown_member")
        .when(~any_member(F.col("age").isNotNull()), "invalid_birth_date")
        .when(~F.col("has_fees"), "no_fees")
        .when(F.sum("band_count") == 0, "no_band")
        .otherwise("reconciled")
    )
    result_rows = (
        F.when(F.col("outcome") == "reconciled", F.col("bands"))
        .otherwise(0)
        .cast("int")
    )
    return (
        schedule.with_lowest_fee(schedule.with_has_fees(joined))
        .groupBy("number", "member_id", "payment_rows", "has_fees")
        .agg(outcome.alias("outcome"), F.sum("band_count").alias("bands"))
        .select("member_id", "outcome", result_rows.alias("result_rows"))
    )


def payment_dispositions(
    members: DataFrame, fees: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Annotate each raw payment with the first rule that rejected it or the number of result rows it produced."""
    return ops.enrich_left(
        payments, payer_outcomes(members, fees, payments, as_of), "member_id"
    )


def control_totals(
    members: DataFrame, fees: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute independent totals of input, reconciled, quarantined and dropped payments per raw period.

    ``extra_result_rows`` counts the additional result rows caused by join fan-out on overlapping bands.
    """
    outcomes = payer_outcomes(members, fees, payments, as_of).withColumnRenamed(
        "member_id", "payer"
    )
    payment_totals = payments.groupBy("member_id", "period").agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    is_reconciled = F.col("outcome") == "reconciled"
    is_quarantined = F.col("outcome") == "duplicate_member"
    categories = {
        "input": F.lit(True),
        "reconciled": is_reconciled,
        "quarantined": is_quarantined,
        "dropped": ~is_reconciled & ~is_quarantined,
    }
    agg_exprs = []
    for name, condition in categories.items():
        agg_exprs.append(
            F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(f"{name}_rows")
        )
        agg_exprs.append(
            total(F.when(condition, F.col("amount"))).alias(f"{name}_amount")
        )
    extra_rows = F.sum(
        F.when(is_reconciled, F.col("result_rows") - 1).otherwise(0)
    ).alias("extra_result_rows")
    return (
        payment_totals.join(outcomes, F.equal_null("member_id", "payer"))
        .groupBy("period")
        .agg(*agg_exprs, extra_rows)
    )
