"""Interleave sources so that every contiguous range of the mix follows the target weights (Pfair scheduling).

Each source's documents are ordered by hash and split into blocks. With weight w, its zero-based block j is released at
slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned to the released block with the
earliest deadline, so after any t slots a source's block count differs from w * t by less than one.

Every source is scheduled by its own weight, however small, and ``pfair`` assigns slots in parallel. A document's slot
is derived from its rank within its source. Ranks are computed per hash bucket, so a large source does not overload
any task. Buckets skewed by a hot id or duplicate rows are split into smaller cells. Slots are joined to the cells, so
document text is shuffled only twice: once to its cell and once to its output position.

Only built-in DataFrame functions are used.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesbook.llm.lookups import (
    StoredLookup,
    coalesce_partitions,
    estimate_num_partitions,
    store,
)
from duesbook.llm.pfair import deadline, div, assign_slots, release
from duesbook.operators.joins import is_within_broadcast_limits
from duesbook.runtime import materialize, materialize_with_metrics, shuffle_partitions
from duesbook.settings import HOT_KEY_MIN_ROWS

# Quotas are integers whose sum fits in a long. Fractional document targets are scaled by this factor.
_DOCUMENT_PARTS = 10**6
_LONG_RANGE = 2**62

_NO_LANE = -1
_BUCKET_KEY = ["lane", "bucket"]


def quotas_from_weights(
    spark: SparkSession, weights: Mapping[str | None, float], others: float = 0.0
) -> DataFrame:
    """Convert relative source ``weights`` to quotas. All unlisted sources share the weight ``others``.

    Quotas are exactly proportional if they fit in longs, and otherwise rounded up to the next 2 ** -62 of their sum.
    """
    shares = [_as_fraction(weight) for weight in [*weights.values(), others]]
    if min(shares) < 0 or not any(shares):
        raise ValueError("weights can't be negative, and one must be positive")
    total_weight = sum(shares)
    period = min(
        math.lcm(*[(share / total_weight).denominator for share in shares]), _LONG_RANGE
    )
    quota_structs = [
        F.struct(
            F.lit(source).cast("string").alias("source"),
            F.lit(i == len(weights)).alias("pooled"),
            F.lit(math.ceil(share / total_weight * period)).cast("long").alias("quota"),
        )
        for i, (source, share) in enumerate(zip([*weights, None], shares))
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*quota_structs)))


def quotas_from_temperature(
    docs: DataFrame,
    temperature: float = 2.0,
    min_share: float = 0.8,
    source_col: str = "source",
) -> DataFrame:
    """Compute temperature-scaled quotas that downweight large sources.

    A source's weight is proportional to its size to the power ``1 / temperature``. A small source would be exhausted
    early and end the mix, so its weight is capped at what it can supply for a mix of about ``min_share`` of the
    documents. Each source gets its own quota: its target document count, in millionths if any target is fractional.
    """
    if temperature < 1 or not 0 < min_share <= 1:
        raise ValueError(
            "the temperature must be 1 or more, and the share between 0 and 1"
        )
    source_counts = store(
        docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(
            F.count("*").alias("n")
        )
    )
    weight = F.col("n") ** (1 / temperature)

    # Water-filling: the smallest sources are exhausted, and the others fill the remaining budget to a common level.
    # The windows run over distinct source sizes, of which there are at most sqrt(2n) for n documents.
    size_window = Window.orderBy("n")
    num_docs = F.col("n") * F.col("count")
    budget = F.ceil(min_share * F.sum(num_docs).over(Window.partitionBy()))
    consumed_docs = F.sum(num_docs).over(size_window) - num_docs
    remaining_weight = F.sum(weight * F.col("count")).over(Window.orderBy(F.desc("n")))
    # The level only affects the weights once the smallest source is exhausted. From there, every target is at least 1.
    global_window = Window.partitionBy()
    level = F.greatest(
        F.max("level").over(global_window),
        F.min(F.col("n") / weight).over(global_window),
    )

    def compute_scaled_target(level: Column) -> Column:
        return F.round(F.least(F.col("n"), weight * level) * _DOCUMENT_PARTS).cast(
            "long"
        )

    allocation = (
        source_counts.groupBy("n")
        .count()
        .select("n", ((budget - consumed_docs) / remaining_weight).alias("level"))
        .select("n", level.alias("level"))
        .agg(
            F.max("level").alias("level"),
            F.every(compute_scaled_target(F.col("level")) % _DOCUMENT_PARTS == 0).alias(
                "whole"
            ),
        )
        .first()
    )

    quota = div(
        compute_scaled_target(F.lit(allocation.level or 0)),
        F.lit(_DOCUMENT_PARTS if allocation.whole else 1),
    )
    return source_counts.select(
        "source", F.lit(False).alias("pooled"), quota.alias("quota")
    )


def schedule_sources(
    docs: DataFrame,
    quotas: DataFrame,
    block_size: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Compute each row's position in the mix, given quotas from ``quotas_from_weights`` or ``quotas_from_temperature``.

    Returns ``doc_id``, ``source``, ``target_weight``, the row's ``block`` of ``block_size`` documents with its
    ``release``, ``deadline`` and ``slot``, and the row's ``position``. The mix ends at the first slot that its source
    can't fill. Rows before that slot are ``selected`` and have contiguous zero-based positions. Surplus rows, and
    rows from sources without a quota, have a null slot and position.

    A null source is treated as a regular source. Rows with null or duplicate ids are scheduled individually. Other
    columns are ignored, and empty input produces an empty result.
    """
    row = F.struct(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"))
    scheduled_df, _ = _build_schedule(
        docs, row, quotas, block_size, seed, id_col, source_col
    )
    return scheduled_df.select(
        "row.*", *[name for name in scheduled_df.columns if name != "row"]
    )


def mix_sources(
    docs: DataFrame,
    quotas: DataFrame,
    block_size: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows selected by ``schedule_sources`` in schedule order, keeping all columns regardless of name.

    Rows with the same id are ordered by a hash of all their values.
    """
    scheduled_df, num_rows = _build_schedule(
        docs, F.struct("*"), quotas, block_size, seed, id_col, source_col
    )
    # Positions are contiguous, so they split into equal ranges without the sampling pass a global sort would need.
    num_partitions = estimate_num_partitions(docs)
    partition_id = div(
        F.col("position") * num_partitions, F.lit(max(num_rows, 1))
    ).cast("int")
    return (
        scheduled_df.filter("selected")
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("position")
        .select("row.*")
    )


def _build_schedule(
    docs: DataFrame,
    row: Column,
    quotas: DataFrame,
    block_size: int,
    seed: int,
    id_col: str,
    source_col: str,
) -> tuple[DataFrame, int]:
    """Return each ``row`` with its schedule columns, and the number of rows in the mix."""
    block = F.col("block")
    slot = F.col("slot")
    quota = F.col("quota")
    lanes, metrics = materialize_with_metrics(
        coalesce_partitions(_assign_lanes(quotas)),
        period=F.sum(quota),
        pool=F.max(F.when(F.col("pooled"), F.col("lane"))),
        pool_quota=F.max(F.when(F.col("pooled"), quota)),
        is_small=is_within_broadcast_limits(docs.sparkSession),
    )
    period = metrics["period"] or 1
    lane_lookup = StoredLookup(
        lanes.filter("NOT pooled").drop("pooled"), "source", metrics["is_small"]
    )
    hashed_df = docs.select(
        row.alias("row"),
        F.col(source_col).cast("string").alias("source"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1).alias("draw"),
    )
    docs_with_lanes = lane_lookup.join(hashed_df, "left").select(
        "row",
        "draw",
        F.coalesce("lane", F.lit(metrics["pool"]), F.lit(_NO_LANE)).alias("lane"),
        F.nullif(F.coalesce(quota, F.lit(metrics["pool_quota"])), F.lit(0)).alias(
            "quota"
        ),
    )
    groups, lane_counts = _assign_cells(docs_with_lanes)

    active_lanes = lanes.filter("quota > 0")
    first_missing_block = div(F.coalesce("supply", F.lit(0)), F.lit(block_size))
    missing_blocks = active_lanes.join(lane_counts, "lane", "left").withColumn(
        "block", first_missing_block
    )
    # The earliest deadline of any missing block is an upper bound on the number of slots in the mix.
    earliest_due_df = missing_blocks.agg(
        F.min_by(F.struct("block", "quota"), (block + 1) / quota).alias("due")
    ).select("due.*")
    max_slots = earliest_due_df.select(deadline(block, period)).first()[0] or 0
    slots = materialize(
        assign_slots(active_lanes, period, max_slots, estimate_num_partitions(docs))
    )
    end_slot = (
        slots.join(missing_blocks, ["lane", "block"]).agg(F.min(slot)).first()[0] or 0
    )

    slotted_dfs = [
        _with_slots(group_df, cells, slots.filter(slot < end_slot), block_size)
        for group_df, cells in groups
    ]
    scheduled_df = reduce(DataFrame.union, slotted_dfs).select(
        "row",
        F.coalesce(quota / period, F.lit(0.0)).alias("target_weight"),
        "block",
        release(block, period).alias("release"),
        deadline(block, period).alias("deadline"),
        "slot",
        slot.isNotNull().alias("selected"),
        (slot * block_size + F.col("rank") % block_size).alias("position"),
    )
    return scheduled_df, end_slot * block_size


def _with_slots(
    df: DataFrame, cells: DataFrame, slots: DataFrame, block_size: int
) -> DataFrame:
    """Add each row's zero-based ``rank`` in its lane (by id hash, then row hash), its ``block`` and its ``slot``.

    A cell holds consecutive ranks, and a lane's blocks are scheduled in order. Each cell's slots can therefore be
    collected into one sorted array and joined on the key that the ranking window already partitioned the rows by.
    """

    def rank_to_block(rank: Column) -> Column:
        return div(rank, F.lit(block_size))

    cell_key = cells.drop("opening", "count").columns
    start_rank = F.col("opening")
    blocks = F.sequence(
        rank_to_block(start_rank), rank_to_block(start_rank + F.col("count") - 1)
    )
    cell_slots = (
        cells.repartition(estimate_num_partitions(df), *cell_key)
        .withColumn("block", F.explode(blocks))
        .join(slots, ["lane", "block"], "left")
        .groupBy(*cell_key, "opening")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    )
    numbered_df = df.withColumn(
        "within",
        F.row_number().over(Window.partitionBy(cell_key).orderBy("draw", "tie")) - 1,
    )
    rank = start_rank + F.col("within")
    slot = F.get("slots", (rank_to_block(rank) - rank_to_block(start_rank)).cast("int"))
    schedule_cols = {"rank": rank, "block": rank_to_block(rank), "slot": slot}
    return (
        numbered_df.join(cell_slots, cell_key)
        .withColumns(schedule_cols)
        .select("row", "quota", *schedule_cols)
    )


def _assign_cells(df: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """Group rows into cells for ranking: hash buckets, or subdivisions of skewed buckets.

    Returns one (rows, cells) pair, or two if there is skew, and the row count (``supply``) per lane. Each cell has a
    row ``count`` and a starting rank (``opening``).
    """
    spark = df.sparkSession
    shift_bits = 63 - (8 * shuffle_partitions(spark)).bit_length()
    df = df.withColumns(
        {
            "bucket": F.shiftright("draw", shift_bits),
            "tie": F.xxhash64(F.col("row").cast("string")),
        }
    )
    bucket_counts, metrics = materialize_with_metrics(
        coalesce_partitions(df.groupBy(_BUCKET_KEY).count()),
        most=F.max("count"),
        all=F.sum("count"),
    )
    lane_counts = bucket_counts.groupBy("lane").agg(F.sum("count").alias("supply"))
    bucket_offsets = bucket_counts.withColumn(
        "opening", _count_preceding_rows(["lane"], ["bucket"])
    )

    skew_threshold = max(
        HOT_KEY_MIN_ROWS.of(spark), (metrics["all"] or 0) / shuffle_partitions(spark)
    )
    if (metrics["most"] or 0) <= skew_threshold:
        return [(df, bucket_offsets)], lane_counts

    # Safe to broadcast: there are always fewer skewed buckets than shuffle partitions.
    skewed_buckets = F.broadcast(
        bucket_counts.filter(F.col("count") > skew_threshold).select(_BUCKET_KEY)
    )
    # Only the input partition id separates duplicate rows. Materialize it so counting and ranking see the same value.
    split_cols = {
        "slice": F.shiftright("tie", shift_bits),
        "part": F.spark_partition_id(),
    }
    skewed_df = materialize(
        df.join(skewed_buckets, _BUCKET_KEY, "left_semi").withColumns(split_cols)
    )
    skewed_cells = _compute_subgroup_offsets(
        _compute_subgroup_offsets(bucket_offsets, skewed_df, ["draw", "slice"]),
        skewed_df,
        ["tie", "part"],
    )
    regular_cells = bucket_offsets.filter(F.col("count") <= skew_threshold)
    return [
        (df.join(skewed_buckets, _BUCKET_KEY, "left_anti"), regular_cells),
        (skewed_df, skewed_cells),
    ], lane_counts


def _compute_subgroup_offsets(
    group_offsets: DataFrame, df: DataFrame, subgroup_cols: list[str]
) -> DataFrame:
    """Split each group of ``df`` by ``subgroup_cols`` and derive each subgroup's starting rank from its group's."""
    group_key = group_offsets.drop("opening", "count").columns
    subgroup_counts = (
        df.groupBy(*group_key, *subgroup_cols)
        .count()
        .join(group_offsets.drop("count"), group_key)
    )
    return subgroup_counts.withColumn(
        "opening", F.col("opening") + _count_preceding_rows(group_key, subgroup_cols)
    )


def _count_preceding_rows(partition_cols: list[str], order_cols: list[str]) -> Column:
    return F.sum("count").over(
        Window.partitionBy(partition_cols).orderBy(order_cols)
    ) - F.col("count")


def _assign_lanes(quotas: DataFrame) -> DataFrame:
    """Assign each quota a zero-based ``lane`` index, largest first. Range partitions are numbered in parallel."""
    order_cols = [F.desc("quota"), F.desc("pooled"), F.desc("source")]
    partitioned_df = quotas.repartitionByRange(
        estimate_num_partitions(quotas), *order_cols
    ).withColumn("part", F.spark_partition_id())
    partitioned_df = materialize(partitioned_df)
    partition_offsets = (
        partitioned_df.groupBy("part")
        .count()
        .select("part", _count_preceding_rows([], ["part"]).alias("opening"))
    )
    lane = (
        F.col("opening")
        + F.row_number().over(Window.partitionBy("part").orderBy(order_cols))
        - 1
    )
    return partitioned_df.join(F.broadcast(partition_offsets), "part").select(
        "source", "pooled", "quota", lane.alias("lane")
    )


def _as_fraction(weight: float) -> Fraction:
    """Convert a float to the simple fraction it approximates (1/10 for 0.1), falling back to its exact value."""
    approximation = Fraction(weight).limit_denominator(10**9)
    return (
        approximation
        if math.isclose(approximation, weight, rel_tol=1e-15)
        else Fraction(weight)
    )
