"""Ledger-wide statistics from fixed-size sketches, avoiding a shuffle of all member IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.dates import month_start

# 2^15 HyperLogLog registers give a standard error of 0.6%.
SKETCH_BITS = 15


def estimate_distinct_payers(payments: DataFrame) -> DataFrame:
    """Estimate distinct payers for each month with payments, and for the trailing twelve months."""
    monthly_sketches = (
        ops.known_rows(payments, "member_id", "paid_date")
        .groupBy(month_start("paid_date").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("member_id", SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_month = F.col("months_later") == 0
    return (
        monthly_sketches.withColumn(
            "months_later", F.explode(F.sequence(F.lit(0), F.lit(11)))
        )
        .groupBy(F.add_months("month", "months_later").alias("paid_month"))
        .agg(
            F.max(F.when(is_same_month, F.col("rows"))).alias("payment_count"),
            F.max(F.when(is_same_month, _estimate_cardinality(F.col("sketch")))).alias(
                "payers"
            ),
            _estimate_cardinality(F.hll_union_agg("sketch")).alias("payers_12_months"),
        )
        .filter(F.col("payment_count").isNotNull())
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, so the result depends only on the registers and not on row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def find_frequent_payers(payments: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find member IDs that account for at least ``1 / inverse_support`` of the payments with an ID.

    The first pass finds up to ``2 * inverse_support`` candidates with no false negatives. The second counts them.
    """
    member_ids = ops.known_rows(payments.select("member_id"))
    frequent_items = member_ids.freqItems(
        ["member_id"], support=1 / (2 * inverse_support)
    )
    candidates = frequent_items.select(
        F.explode("member_id_freqItems").alias("candidate")
    )
    # Non-candidate IDs are grouped under null, so they still count towards the total.
    joined = member_ids.join(
        F.broadcast(candidates), F.col("member_id") == F.col("candidate"), "left"
    )
    counts = joined.groupBy(F.col("candidate").alias("member_id")).agg(
        F.count("*").alias("estimated_rows")
    )
    counts_with_total = counts.agg(
        F.collect_list(F.struct("*")).alias("counts"),
        F.sum("estimated_rows").alias("total_rows"),
    )
    candidate_counts = ops.known_rows(
        counts_with_total.select(F.inline("counts"), "total_rows")
    )
    return candidate_counts.filter(
        F.col("estimated_rows") * inverse_support >= F.col("total_rows")
    )
