"""Reports on a reconciliation result."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.money import safe_ratio, total
from duesbook.operators import FeeSchedule
from duesbook.schemas import MISSING

DASHBOARD_DIMENSIONS = {
    "period": "all_periods",
    "expected_type": "all_types",
    "city": "all_cities",
}
BALANCE_PERCENTILES = (5, 25, 50, 75, 95, 99)
FINDING_COLUMNS = [
    "member_id",
    "period",
    "expected_type",
    "wrong_type",
    "fee",
    "balance",
]


def dashboard_summary(result: DataFrame) -> DataFrame:
    """Aggregate findings by period, expected type and city, with all subtotals.

    An ``all_...`` flag marks a rolled-up dimension, distinguishing a subtotal from a null in the data.
    """
    balance = F.col("balance")
    # Nearly every member has one row, so their counts are additive. Only repeated IDs need a distinct count in the cube.
    is_repeated = F.count("*").over(Window.partitionBy("member_id")) > 1
    pre_aggregated = (
        result.withColumn("repeated_id", F.when(is_repeated, F.col("member_id")))
        .groupBy(*DASHBOARD_DIMENSIONS, "repeated_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("wrong_type").alias("wrong_type_rows"),
            F.count_if("wrong_amount").alias("wrong_amount_rows"),
            F.sum(F.when(balance > 0, balance)).alias("underpaid"),
            F.sum(F.when(balance < 0, -balance)).alias("overpaid"),
        )
    )
    single_row_member_count = F.sum(
        F.when(F.col("repeated_id").isNull(), F.col("row_count")).otherwise(0)
    )
    return pre_aggregated.cube(*DASHBOARD_DIMENSIONS).agg(
        *[
            (F.grouping(column) == 1).alias(flag)
            for column, flag in DASHBOARD_DIMENSIONS.items()
        ],
        F.sum("row_count").alias("row_count"),
        (single_row_member_count + F.count_distinct("repeated_id")).alias(
            "member_count"
        ),
        *[F.sum(name).alias(name) for name in ("wrong_type_rows", "wrong_amount_rows")],
        *[total(name).alias(name) for name in ("underpaid", "overpaid")],
    )


def type_mismatch_matrix(result: DataFrame) -> DataFrame:
    """Aggregate by registered and expected type, with each pair's balance and share of the registered type's rows."""
    type_pairs = result.groupBy("registered_type", "expected_type").agg(
        F.count("*").alias("row_count"),
        F.count_if("wrong_amount").alias("wrong_amount_rows"),
        total("balance").alias("balance"),
    )
    registered_type_count = F.sum("row_count").over(
        Window.partitionBy("registered_type")
    )
    return type_pairs.withColumn(
        "share", safe_ratio(F.col("row_count"), registered_type_count)
    )


def classify_wrong_amounts(result: DataFrame, fees: DataFrame) -> DataFrame:
    """Return payments with incorrect amounts, adding the fee for the *registered* type and the likely ``cause``.

    A payment equal to that fee indicates billing from an outdated registration rather than an error by the payer.
    """
    mismatches = result.filter("wrong_amount")
    with_fees = FeeSchedule(fees.fillna(MISSING, ["period"])).with_type_fee(
        mismatches, "registered_type", "registered_fee"
    )
    cause = (
        F.when(
            (F.col("amount") == MISSING) | (F.col("fee") == MISSING), "missing_value"
        )
        .when(F.col("amount") == F.col("registered_fee"), "paid_registered_type")
        .otherwise("other")
    )
    columns = [
        "member_id",
        "period",
        "registered_type",
        "expected_type",
        "amount",
        "fee",
        "registered_fee",
    ]
    return with_fees.select(*columns, cause.alias("cause"))


def diff_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the findings whose row counts differ between two results."""
    combined = old.select(*FINDING_COLUMNS, F.lit(False).alias("is_new")).union(
        new.select(*FINDING_COLUMNS, F.lit(True))
    )
    counts = combined.groupBy(*FINDING_COLUMNS).agg(
        F.count_if(~F.col("is_new")).alias("old_rows"),
        F.count_if("is_new").alias("new_rows"),
    )
    return counts.filter(F.col("old_rows") != F.col("new_rows"))


def balance_quantiles(result: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate percentiles of each period's known under- and overpayments, within a rank error of ``1 / accuracy``."""
    mismatches = result.filter(
        F.col("wrong_amount") & (F.col("amount") != MISSING) & (F.col("fee") != MISSING)
    )
    fractions = [percent / 100 for percent in BALANCE_PERCENTILES]
    quantiles = mismatches.groupBy("period").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx("balance", fractions, accuracy).alias("balances"),
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(BALANCE_PERCENTILES)), "balances")).alias(
        "percent", "balance"
    )
    return quantiles.select("period", "row_count", pairs).select(
        "period", "percent", "row_count", "balance"
    )
