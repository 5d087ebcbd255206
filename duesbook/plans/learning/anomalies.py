"""Anomaly scoring of payments by amount and timing.

Payments are grouped into *cells* by member, period, month and amount bucket (about 1% wide). A cell's peer group
is the payments for the same period by members who had the same age-based fee at the time. A member's baseline is
estimated from their other cells, and smoothed towards the peer group when that history is sparse.

Each payment is shuffled twice: by member to compute the history counts, and by score for the global ranking.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.dates import age_on, months_into_period, period_start
from duesbook.functions.money import safe_ratio
from duesbook.operators.joins import is_within_broadcast_limits
from duesbook.operators.keys import find_hot_keys
from duesbook.operators.windows import OrderedGroups
from duesbook.plans.register.cleaning import valid_members
from duesbook.runtime import materialize, materialize_with_metrics, sorting_task_count
from duesbook.schemas import MISSING, PAYMENTS

# Weight of the peer group prior, as an equivalent number of the member's own payments.
PEER_WEIGHT = 4
# Minimum share of the weight given to the peer group, however long the member's history.
MIN_PEER_SHARE = 0.1
# Additive smoothing for an amount or month not seen elsewhere in the peer group.
SMOOTHING_PSEUDOCOUNT = 0.05
# Member history is ignored when scoring an amount above this multiple of the fee.
MAX_HABITUAL_FEES = 2
# Surprise added per order of magnitude by which an amount exceeds the fee.
SURPRISE_PER_LOG10 = 3

# This column order lets the windows by cell, by member and month, and by member share one sort.
_CELL_KEY = ["member_id", "month", "period", "amount_class"]
_PEER_GROUP_KEY = ["peer_period", "fee"]
_NO_CLASS = -(10**6)


def unusual_payments(
    members: DataFrame,
    fees: DataFrame,
    payments: DataFrame,
    as_of: date,
    min_surprise: float = 2.5,
) -> DataFrame:
    """Rank all payments by anomaly ``score``, with rank 1 the most anomalous.

    ``amount_surprise`` and ``timing_surprise`` are negative log10 probabilities. The former includes a penalty for
    exceeding the fee, or the schedule's highest fee if the payer has none. ``score`` is their sum, ``reason`` names
    the larger component, and a payment is flagged ``unusual`` if that component is at least ``min_surprise``.
    """
    ledger = payments.select(*PAYMENTS.names)
    num_partitions = sorting_task_count(ledger)
    is_hot_key = (
        find_hot_keys(ledger, ["member_id"], num_partitions).spread(["member_id"]) > 1
    )
    # A hot key would overload one task. Pre-aggregate it to one row per cell, then join the scores back.
    hot_payments = _with_amount_class_and_month(ledger.filter(is_hot_key))
    min_aggs = [F.min(name).alias(name) for name in ("amount", "paid_date")]
    hot_cells = (
        hot_payments.groupBy(*_CELL_KEY)
        .agg(*min_aggs, F.count("*").alias("rows"))
        .select(*PAYMENTS.names, "rows")
    )
    entries = (
        ledger.filter(~is_hot_key)
        .withColumn("rows", F.lit(1))
        .union(hot_cells)
        .repartition(num_partitions, "member_id")
    )
    birth_dates = valid_members(members, as_of).select("member_id", "birth_date")
    scored = _with_surprise_scores(
        materialize(
            _with_member_history(
                _with_amount_class_and_month(entries), birth_dates, fees
            )
        )
    )

    hot_scores = scored.filter(is_hot_key).drop("amount", "paid_date")
    scored = scored.filter(~is_hot_key).unionByName(
        ops.lookup_join(
            hot_payments, materialize(hot_scores), _CELL_KEY, nulls_match=True
        )
    )
    sortable = scored.select(
        *PAYMENTS.names,
        "age",
        "fee",
        F.round("amount_surprise", 4).alias("amount_surprise"),
        F.round("timing_surprise", 4).alias("timing_surprise"),
        (-F.round(F.col("amount_surprise") + F.col("timing_surprise"), 4)).alias(
            "descending"
        ),
        (F.col("amount_surprise") >= F.col("timing_surprise")).alias("by_amount"),
        (F.greatest("amount_surprise", "timing_surprise") >= min_surprise).alias(
            "unusual"
        ),
        # Identical payments can be ranked in any order. This salt only lets a large set of them span several slices.
        F.when(is_hot_key, F.spark_partition_id()).alias("origin"),
    )
    ordering = OrderedGroups(
        [], ["descending", *PAYMENTS.names, "origin"], slices=num_partitions
    ).sized_by(ledger)
    return ordering.with_position(sortable, "rank").select(
        "rank",
        *PAYMENTS.names,
        "age",
        F.nullif("fee", F.lit(MISSING)).alias("fee"),
        "amount_surprise",
        "timing_surprise",
        F.when(F.col("by_amount"), "amount").otherwise("timing").alias("reason"),
        (-F.col("descending")).alias("score"),
        "unusual",
    )


def _with_member_history(
    entries: DataFrame, birth_dates: DataFrame, fees: DataFrame
) -> DataFrame:
    """Add the fee, fee ratio bucket and the member's payment counts in other cells: total, by month and by bucket."""
    cell_window = Window.partitionBy(*_CELL_KEY)
    entries = (
        entries.withColumns(
            {
                "cell_rows": F.sum("rows").over(cell_window),
                "typical": F.min("amount").over(cell_window),
            }
        )
        .withColumn(
            "own_month", _count_rows_by("member_id", "month") - F.col("cell_rows")
        )
        .withColumn("own_rows", _count_rows_by("member_id") - F.col("cell_rows"))
        .join(birth_dates, "member_id", "left")
        .withColumn("age", age_on("birth_date", period_start(F.col("period"))))
    )
    # Bucket the amount-to-fee ratio on a coarse log scale that distinguishes 1, 1/2, 1/4 and 1/12.
    ratio_bucket = F.coalesce(
        F.rint(2 * F.log2(safe_ratio(F.col("typical"), F.col("fee")))).cast("int"),
        F.lit(_NO_CLASS),
    )
    entries = (
        ops.FeeSchedule(fees).with_lowest_fee(entries).withColumn("part", ratio_bucket)
    )
    highest_fee = fees.agg(F.max("fee")).first()[0]
    reference_fee = F.coalesce(F.nullif("fee", F.lit(0)), F.lit(highest_fee))
    fee_multiple = F.coalesce(safe_ratio(F.abs("typical"), reference_fee), F.lit(0.0))
    member_bucket_count = _count_rows_by("member_id", "part") - F.col("cell_rows")
    entries = entries.withColumn(
        "times_fee", F.greatest(fee_multiple, F.lit(1.0))
    ).withColumn("own_part", member_bucket_count)
    return entries.drop("cell_rows", "typical", "birth_date", "band_count")


def _with_surprise_scores(entries: DataFrame) -> DataFrame:
    """Score each entry with leave-one-out probabilities, so that a payment is excluded from its own baseline."""

    def leave_one_out_probability(match_count: Column, total_count: Column) -> Column:
        return (match_count - 1 + SMOOTHING_PSEUDOCOUNT) / (
            total_count - 1 + SMOOTHING_PSEUDOCOUNT
        )

    def blend_with_history(member_count_col: str, peer_prob_col: str) -> Column:
        peer_weight = F.greatest(
            F.lit(PEER_WEIGHT),
            F.col("own_rows") * MIN_PEER_SHARE / (1 - MIN_PEER_SHARE),
        )
        return (F.col(member_count_col) + peer_weight * F.col(peer_prob_col)) / (
            F.col("own_rows") + peer_weight
        )

    entries = entries.withColumn("peer_period", F.col("period")).fillna(
        MISSING, _PEER_GROUP_KEY
    )
    amount_key = [*_PEER_GROUP_KEY, "part", "amount_class"]
    month_key = ["peer_period", "month"]
    amount_stats = (
        entries.groupBy(*amount_key)
        .agg(F.sum("rows").alias("rows"))
        .select(
            *amount_key,
            leave_one_out_probability(
                _count_rows_by(*_PEER_GROUP_KEY, "part"),
                _count_rows_by(*_PEER_GROUP_KEY),
            ).alias("part_chance"),
            leave_one_out_probability(
                F.col("rows"), _count_rows_by(*_PEER_GROUP_KEY, "part")
            ).alias("class_chance"),
        )
    )
    month_stats = entries.groupBy(*month_key).agg(F.sum("rows").alias("rows"))
    month_stats = month_stats.select(
        *month_key,
        leave_one_out_probability(F.col("rows"), _count_rows_by("peer_period")).alias(
            "month_chance"
        ),
    )
    enriched = _join_probabilities(
        _join_probabilities(entries, amount_stats, amount_key), month_stats, month_key
    )
    use_history = F.col("times_fee") <= MAX_HABITUAL_FEES
    ratio_prob = F.when(
        use_history, blend_with_history("own_part", "part_chance")
    ).otherwise(F.col("part_chance"))
    excess_penalty = SURPRISE_PER_LOG10 * F.log10("times_fee")
    return enriched.select(
        *_CELL_KEY,
        "amount",
        "paid_date",
        "age",
        "fee",
        (excess_penalty - F.log10(ratio_prob * F.col("class_chance"))).alias(
            "amount_surprise"
        ),
        (-F.log10(blend_with_history("own_month", "month_chance"))).alias(
            "timing_surprise"
        ),
    )


def _join_probabilities(
    entries: DataFrame, probabilities: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Materialize and join the probabilities, broadcasting them if small enough to avoid shuffling the entries."""
    lookup, metrics = materialize_with_metrics(
        probabilities, is_small=is_within_broadcast_limits(probabilities.sparkSession)
    )
    return ops.lookup_join(entries, lookup, join_keys, broadcast=metrics["is_small"])


def _count_rows_by(*partition_cols: str) -> Column:
    return F.sum("rows").over(Window.partitionBy(*partition_cols))


def _with_amount_class_and_month(payments: DataFrame) -> DataFrame:
    return payments.withColumns(
        {"amount_class": _amount_class(), "month": _clipped_month_offset()}
    )


def _amount_class() -> Column:
    """Bucket the amount on a log scale in steps of about 1%, preserving its sign."""
    bucket = F.signum("amount") * F.rint(100 * F.log1p(F.abs("amount")))
    return F.coalesce(bucket.cast("int"), F.lit(_NO_CLASS))


def _clipped_month_offset() -> Column:
    """Return the payment's month offset from the start of the period, clipping very early and very late values."""
    month_offset = months_into_period("paid_date", "period")
    return F.when(month_offset.isNull(), _NO_CLASS).otherwise(
        F.least(F.greatest(month_offset, F.lit(-6)), F.lit(36))
    )
