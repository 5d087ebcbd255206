"""Predicting lapses (churn) and incorrect payment totals from members' payment history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.dates import age_on, months_into_period, period_start
from duesbook.plans.billing.balances import period_totals
from duesbook.plans.learning.logistic import fit_probability, threshold_features
from duesbook.plans.register.cleaning import valid_members
from duesbook.runtime import materialize

LEARNING_PERIODS = 8


def predict_lapse_risk(
    members: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Predict the ``probability`` that payers in each of the last two years don't pay for the following year.

    A payer is a valid member with a positive payment for a period by its end; features use no later data. The
    model is trained on the preceding eight years. ``lapsed`` is the test label for the earlier scored year and is
    null for the later one.
    """
    last_year = as_of.year - 1
    on_time_payments = payments.filter(
        (F.col("amount") > 0) & (F.year("paid_date") <= F.col("period"))
    )
    member_periods = on_time_payments.groupBy("member_id", "period").agg(
        F.count("*").alias("payments"),
        F.min("paid_date").alias("first_paid"),
        F.max("paid_date").alias("last_paid"),
    )
    member_window = Window.partitionBy("member_id").orderBy("period")
    period = F.col("period").cast("long")
    is_retained = F.equal_null(F.lead(period).over(member_window), period + 1)
    payers = member_periods.join(valid_members(members, as_of), "member_id").select(
        "member_id",
        "period",
        F.when(period < last_year, ~is_retained).alias("lapsed"),
        "payments",
        (F.col("age") - (as_of.year - period)).alias("age_then"),
        F.row_number().over(member_window).alias("years_paid"),
        (F.lag(period).over(member_window) < period - 1).alias("after_break"),
        months_into_period("first_paid", "period").alias("first_month"),
        months_into_period("last_paid", "period").alias("last_month"),
        (
            is_retained & (F.year(F.lead("first_paid").over(member_window)) <= period)
        ).alias("paid_ahead"),
    )
    payers = materialize(
        payers.filter(period.between(last_year - 1 - LEARNING_PERIODS, last_year))
    )
    features = [
        *threshold_features(F.col("payments"), 2, 4),
        *threshold_features(F.col("age_then"), 13, 18, 20, 26, 30, 67),
        *threshold_features(F.col("years_paid"), 2, 3),
        *threshold_features(F.col("first_month"), 1, 3, 6),
        *threshold_features(F.col("last_month"), 9),
        F.col("after_break"),
        F.col("paid_ahead"),
    ]
    is_scored = period >= last_year - 1
    probability = fit_probability(payers.filter(~is_scored), features, "lapsed")
    return payers.filter(is_scored).select(
        "member_id", "period", "lapsed", probability.alias("probability")
    )


def predict_wrong_amount_risk(
    members: DataFrame, fees: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Predict the ``probability`` that the total paid differs from the fee, for last year's payers who have one.

    Features cover the member's prior periods and any recent fee band change, since they may still be paying the
    old fee. The model is trained on the periods before last year.
    """
    last_year = as_of.year - 1
    schedule = ops.FeeSchedule(fees)
    totals = period_totals(payments.filter(F.col("period") <= last_year))
    accounts = totals.join(valid_members(members, as_of), "member_id")
    age_at_start = age_on("birth_date", period_start(F.col("period")))
    for fee_col, age in {
        "fee_then": age_at_start,
        "fee_year_before": age_at_start - 1,
        "fee": F.col("age"),
    }.items():
        with_fee = schedule.with_lowest_fee(
            accounts.withColumn("rated_age", age), "rated_age"
        )
        accounts = with_fee.withColumnRenamed("fee", fee_col).drop("band_count")

    member_window = Window.partitionBy("member_id").orderBy("period")
    history_window = member_window.rowsBetween(Window.unboundedPreceding, -1)
    is_mismatch = (
        _is_distinct_from("paid", "fee")
        & _is_distinct_from("paid", "fee_then")
        & _is_distinct_from("paid", "fee_year_before")
    )
    is_mismatch = F.when(F.col("fee").isNotNull(), is_mismatch)
    examples = accounts.select(
        "member_id",
        "period",
        (F.col("paid") != F.col("fee")).alias("wrong_amount"),
        _is_distinct_from("fee", "fee_then").alias("changed_since"),
        _is_distinct_from("fee", "fee_year_before").alias("changed_lately"),
        F.avg(is_mismatch.cast("double")).over(history_window).alias("error_rate"),
        F.count(is_mismatch).over(history_window).alias("years_known"),
        F.lag("payment_count").over(member_window).alias("instalments"),
    )
    examples = materialize(ops.known_rows(examples, "wrong_amount"))
    features = [
        F.col("changed_since"),
        F.col("changed_lately"),
        *threshold_features(F.col("error_rate"), 0.01, 0.3, 0.6),
        *threshold_features(F.col("years_known"), 1, 3),
        *threshold_features(F.col("instalments"), 2, 3, 6),
    ]
    is_scored = F.col("period") == last_year
    probability = fit_probability(examples.filter(~is_scored), features, "wrong_amount")
    return examples.filter(is_scored).select(
        "member_id", "wrong_amount", probability.alias("probability")
    )


def _is_distinct_from(left_col: str, right_col: str) -> Column:
    return ~F.equal_null(left_col, right_col)
