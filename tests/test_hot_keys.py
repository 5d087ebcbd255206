"""Tests for data skew: when one key has a third of the rows, results stay correct and its rows span several tasks."""

import pytest
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.operators.keys import find_hot_keys
from duesbook.operators.windows import OrderedGroups
from duesbook.runtime import is_small
from duesbook.schemas import FEES
from tests.support.books import GOLDEN_FEES
from tests.support.rows import bag, make_df, physical_plan, count_shuffles

ROWS = 120_000


def make_skewed_df(spark, hot_key):
    """Build a DataFrame where a third of the rows are duplicates of ``hot_key`` and the rest have unique keys."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(ROWS, numPartitions=16).select(key.alias("key"))


def largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_uniform_keys_are_not_hot(shuffling_spark):
    assert not find_hot_keys(shuffling_spark.range(ROWS), ["id"])
    assert not find_hot_keys(shuffling_spark.range(0), ["id"])


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_duplicates_are_spread_across_partitions(shuffling_spark, hot_key):
    clean_df, rejected_df = ops.split_duplicates(
        make_skewed_df(shuffling_spark, hot_key), "key"
    )
    assert (clean_df.count(), rejected_df.count()) == (ROWS * 2 // 3, ROWS // 3)
    assert largest_partition_share(rejected_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_with_mixed_key_types(shuffling_spark, how):
    df = make_skewed_df(shuffling_spark, 0)
    lookup_df = make_df(
        shuffling_spark,
        "key int, note string",
        [(0, "a"), (0, "b"), (1, "c"), (None, "d")],
    )
    salted_df = ops.lookup_join(df, lookup_df, "key", how)
    assert "_salt" in physical_plan(salted_df)
    assert bag(salted_df) == bag(df.join(lookup_df, "key", how))


def test_exploded_dataframe_is_not_considered_small(spark):
    assert is_small(spark.range(10))
    assert not is_small(
        spark.range(10)
        .select(F.explode(F.sequence("id", F.lit(10**7))))
        .filter("col > 5")
    )


def test_fee_schedule_is_broadcast_only_within_size_limits(
    shuffling_spark, cramped_spark
):
    def join_lowest_fee(spark):
        ages_df = spark.range(ROWS).selectExpr(
            "int(2023 + id % 2) AS period", "int(id % 70) AS age"
        )
        return ops.FeeSchedule(make_df(spark, FEES, GOLDEN_FEES)).with_lowest_fee(
            ages_df
        )

    broadcast_df = join_lowest_fee(shuffling_spark)
    shuffled_df = join_lowest_fee(cramped_spark)
    assert "BroadcastHashJoin" in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert bag(broadcast_df) == bag(shuffled_df)


@pytest.mark.parametrize("hot_key", [0, None])
def test_sliced_windows_match_unsliced_windows(shuffling_spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 999 + 1)
    # Values are sparse enough that some slices of the hot key contain only nulls.
    value = F.when((F.col("id") % 90_000 == 3) | (F.col("id") % 300 == 1), F.col("id"))
    df = shuffling_spark.range(ROWS).select(
        key.alias("key"), "id", value.alias("value")
    )

    def add_window_columns(groups):
        ranked_df = groups.with_position(df, "position")
        return groups.with_next(
            groups.with_previous(ranked_df, "value", "previous"), "value", "next"
        )

    sliced_groups = OrderedGroups(["key"], ["id"]).sized_by(df)
    assert sliced_groups.sliced
    assert bag(add_window_columns(sliced_groups)) == bag(
        add_window_columns(OrderedGroups(["key"], ["id"], sliced=False))
    )


def test_global_row_numbers_are_computed_in_slices(shuffling_spark):
    numbered_df = OrderedGroups([], ["id"]).with_position(
        shuffling_spark.range(ROWS), "position"
    )
    assert bag(numbered_df) == bag((n, n + 1) for n in range(ROWS))
    assert "_slice" in physical_plan(numbered_df)


@pytest.mark.parametrize("group", [[], ["key"]])
def test_materialized_slices_are_numbered_without_extra_shuffle(spark, group):
    df = spark.range(ROWS).withColumn("key", F.nullif(F.col("id") % 3, F.lit(0)))
    numbered_df = OrderedGroups(group, ["id"], slices=11).with_position(df, "position")
    assert count_shuffles(numbered_df, "id") == 0
    assert bag(numbered_df.drop("key")) == bag(
        (n, (n // 3 if group else n) + 1) for n in range(ROWS)
    )
