"""Earliest-deadline-first (EDF) scheduling of weighted lanes, computed in parallel over chunks of slots.

A lane's weight is its ``quota`` divided by the ``period``, the sum of all quotas. Deadline ties go to the
lower-numbered lane. The result matches sequential slot assignment regardless of the chunk boundaries.

Lanes with the same quota share release times and deadlines, so they are scheduled round-robin as a group. A long tail
of sources therefore produces few groups. By the end of a chunk, all of a group's released blocks are scheduled except
for some of the latest. The number still pending depends only on the release times, and determines which blocks belong
to each chunk.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesbook.llm.expressions import bind
from duesbook.llm.lookups import coalesce_partitions
from duesbook.runtime import materialize_with_metrics
from duesbook.settings import Setting

# Minimum slots per chunk. Chunks grow with the number of groups, since the cost of each boundary is quadratic in it.
SLOTS_PER_CHUNK = Setting("spark.duesbook.llm.slotsPerStretch", 1024)
_SLOTS_PER_GROUP = 4


def release(block: Column, period: int) -> Column:
    """Return the earliest slot in which a lane's block can be scheduled."""
    return div(_multiply_exact(block, F.lit(period)), F.col("quota"))


def deadline(block: Column, period: int) -> Column:
    """Return the slot before which a lane's block must be scheduled."""
    return div(
        _multiply_exact(block + 1, F.lit(period)) + F.col("quota") - 1, F.col("quota")
    )


def div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def assign_slots(
    lanes: DataFrame, period: int, num_slots: int, tasks: int
) -> DataFrame:
    """Assign a ``lane`` and ``block`` to each ``slot`` below ``num_slots``.

    ``lanes`` must have a positive ``quota`` for each ``lane``, and lanes of equal quota must be numbered consecutively.
    """
    spark = lanes.sparkSession
    groups = lanes.groupBy("quota").agg(
        F.min("lane").alias("first_lane"), F.count("*").alias("members")
    )
    groups, metrics = materialize_with_metrics(
        coalesce_partitions(groups), teams=F.count("*")
    )
    chunk_size = max(
        int(SLOTS_PER_CHUNK.of(spark)), _SLOTS_PER_GROUP * metrics["teams"]
    )
    chunks = spark.range(0, num_slots, chunk_size, tasks).select(
        F.col("id").alias("start"),
        F.least(F.col("id") + chunk_size, F.lit(num_slots)).alias("stop"),
    )
    latest_blocks = _get_latest_blocks(
        chunks.crossJoin(F.broadcast(groups)).repartition(tasks, "start"), period
    )

    turn = F.col("turn")
    members = F.col("members")
    block = F.col("block")
    blocks = (
        _with_served_slots(latest_blocks.repartition(tasks, "start"), period)
        .withColumn(
            "earlier",
            F.lag("served", 1, 0).over(Window.partitionBy("quota").orderBy("start")),
        )
        .filter("served > earlier")
        .repartition(tasks, "start")
        .withColumn("turn", F.explode(F.sequence("earlier", F.col("served") - 1)))
        .withColumns(
            {"lane": F.col("first_lane") + turn % members, "block": div(turn, members)}
        )
        .withColumns(
            {"release": release(block, period), "deadline": deadline(block, period)}
        )
    )
    return _schedule_earliest_deadline_first(blocks, chunk_size)


def _get_latest_blocks(chunk_groups: DataFrame, period: int) -> DataFrame:
    """Return, per chunk and group, the last ``block`` released before ``stop`` and the ``least_backlog`` since then.

    The backlog at a slot is the number of blocks, across all lanes, released before it but not yet scheduled.
    """

    def count_released_before(slot_col: str) -> Column:
        return div(
            _multiply_exact(F.col(slot_col), F.col("quota")) + (period - 1),
            F.lit(period),
        )

    block = F.col("block")
    members = F.col("members")
    release_slot = F.col("release")
    chunk_window = Window.partitionBy("start")
    by_release_desc = chunk_window.orderBy(release_slot.desc())
    later_releases = by_release_desc.rangeBetween(Window.unboundedPreceding, -1)
    since_release = Window.partitionBy("quota", "block").orderBy("start")
    return (
        chunk_groups.withColumn("latest", count_released_before("stop") - 1)
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.least(count_released_before("start"), "latest"), "latest")
            ),
        )
        .withColumn("release", release(block, period))
        .withColumn(
            "released",
            F.sum(F.when(block == F.col("latest"), (block + 1) * members)).over(
                chunk_window
            ),
        )
        .withColumn(
            "backlog",
            F.col("released") - F.sum(members).over(by_release_desc) - release_slot,
        )
        .withColumn(
            "dip",
            F.min(F.when(release_slot >= F.col("start"), F.col("backlog"))).over(
                later_releases
            ),
        )
        .filter("block = latest")
        .withColumn(
            "least_backlog",
            F.min(F.least("dip", F.col("released") - F.col("stop"))).over(
                since_release
            ),
        )
    )


def _with_served_slots(latest_blocks: DataFrame, period: int) -> DataFrame:
    """Add ``served``, the cumulative number of slots assigned to each group by the end of each chunk.

    The lowest-priority blocks leave the backlog last. The number pending at or below a given priority therefore equals
    the number released, capped by the backlog at each intervening slot.
    """
    chunk_window = Window.partitionBy("start")
    by_urgency = chunk_window.orderBy(F.desc("deadline"), F.desc("first_lane"))
    by_release = chunk_window.orderBy("release").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def accumulate_pending(acc: Column, group: Column) -> Column:
        num_released = F.when(
            group["urgency"] <= F.col("urgency"), group["members"]
        ).otherwise(0)
        return F.least(acc + num_released, group["least_backlog"])

    group_pending = F.col("waiting") - F.lag("waiting", 1, 0).over(by_urgency)
    return (
        latest_blocks.withColumn("deadline", deadline(F.col("block"), period))
        .withColumn("urgency", F.row_number().over(by_urgency))
        .withColumn(
            "arrivals",
            F.collect_list(F.struct("urgency", "members", "least_backlog")).over(
                by_release
            ),
        )
        .withColumn(
            "waiting",
            F.aggregate("arrivals", F.lit(0).cast("long"), accumulate_pending),
        )
        .drop("arrivals")
        .withColumn("served", (F.col("block") + 1) * F.col("members") - group_pending)
    )


def _schedule_earliest_deadline_first(blocks: DataFrame, chunk_size: int) -> DataFrame:
    """Assign each block in a chunk, in deadline order, to the first free slot at or after its release."""

    def build_state(occupancy: Column, assigned_slots: Column) -> Column:
        return F.struct(occupancy.alias("seats"), assigned_slots.alias("taken"))

    def schedule_block(acc: Column, block: Column) -> Column:
        def reserve_slot(slot: Column) -> Column:
            return build_state(
                F.overlay(acc["seats"], F.lit("x"), slot),
                F.concat(acc["taken"], F.array(slot)),
            )

        return bind(
            F.position(F.lit("."), acc["seats"], block["first_seat"]), reserve_slot
        )

    # ``seats`` tracks a chunk's slot occupancy (1-based) as a string, which Spark searches far faster than an array.
    initial_state = build_state(
        F.repeat(F.lit("."), chunk_size), F.array().cast("array<int>")
    )
    earliest_slot = (
        (F.greatest("release", "start") - F.col("start") + 1)
        .cast("int")
        .alias("first_seat")
    )
    return (
        blocks.groupBy("start")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("deadline", "lane", "block", earliest_slot))
            ).alias("due")
        )
        .withColumn("seat", F.aggregate("due", initial_state, schedule_block)["taken"])
        .select("start", F.inline(F.arrays_zip("due", "seat")))
        .select(
            "due.lane", "due.block", (F.col("start") + F.col("seat") - 1).alias("slot")
        )
    )


def _multiply_exact(a: Column, b: Column) -> Column:
    """Multiply two longs as decimals to avoid overflow."""
    return a.cast("decimal(19,0)") * b.cast("decimal(19,0)")
