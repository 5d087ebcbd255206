"""Test source mixing against a sequential reference scheduler and the Pfair lag bound on every prefix."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from duesbook.llm import queries
from duesbook.llm.mixing import (
    quotas_from_weights,
    mix_sources,
    schedule_sources,
    quotas_from_temperature,
)
from duesbook.llm.pfair import SLOTS_PER_CHUNK, assign_slots
from duesbook.settings import HOT_KEY_MIN_ROWS
from tests.llm.support import (
    assert_native_plan,
    make_documents,
    edge_case_rows,
    with_colliding_columns,
)
from tests.support.rows import bag, make_df, count_shuffles


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_documents(
        spark, [(n, f"text {n}", source) for n, source in enumerate(sources)]
    )


def collect_selected_in_order(schedule):
    rows = sorted(
        (row for row in schedule.collect() if row.selected),
        key=lambda row: row.position,
    )
    assert [row.position for row in rows] == list(range(len(rows)))
    return rows


def assert_pfair(order, weights):
    """Assert that each slot gets the released block with the earliest deadline and every lag stays below one block."""
    allocated = Counter()
    for slot, selected in enumerate(order):
        deadlines = {
            s: math.ceil((allocated[s] + 1) / w)
            for s, w in weights.items()
            if allocated[s] // w <= slot
        }
        assert deadlines[selected] == min(deadlines.values())
        allocated[selected] += 1
        assert all(
            abs(allocated[source] - weight * (slot + 1)) < 1
            for source, weight in weights.items()
        )


@pytest.mark.parametrize("block_size", [1, 3])
def test_schedule_is_pfair_with_skewed_weights(spark, block_size):
    quotas = {"heavy": 20, None: 7, "middle": 3} | {f"light {n}": 1 for n in range(11)}
    docs = make_corpus(
        spark, dict.fromkeys([*quotas, "unwanted"], 100) | {"heavy": 700}
    )
    schedule = schedule_sources(docs, quotas_from_weights(spark, quotas), block_size)
    order = [row.source for row in collect_selected_in_order(schedule)]
    assert order == [
        source for source in order[::block_size] for _ in range(block_size)
    ]
    assert_pfair(
        order[::block_size],
        {source: Fraction(quota, 41) for source, quota in quotas.items()},
    )
    assert order.count(None) == 100 // block_size * block_size
    assert bag(schedule.select("doc_id")) == bag(docs.select("doc_id"))
    assert schedule.filter("NOT (release <= slot AND slot < deadline)").isEmpty()


def test_temperature_downsamples_large_source_and_keeps_all_of_small_source(spark):
    docs = make_corpus(spark, {"large": 900, "middle": 100, "small": 4})
    quotas = quotas_from_temperature(docs, min_share=0.2031)
    assert bag(quotas) == bag(
        [("large", False, 150), ("middle", False, 50), ("small", False, 4)]
    )
    assert 204 <= mix_sources(docs, quotas).count() < 204 * 5 / 4


def test_tiny_sources_keep_their_weights_without_truncating_mix(spark):
    sizes = {"a": 600, "b": 300} | {f"tiny {n}": 1 for n in range(100)}
    docs = make_corpus(spark, sizes)
    rows = collect_selected_in_order(
        schedule_sources(
            docs, quotas_from_temperature(docs, temperature=1, min_share=1)
        )
    )
    assert len(rows) == 1000
    assert_pfair(
        [row.source for row in rows],
        {source: Fraction(size, 1000) for source, size in sizes.items()},
    )


def test_rare_source_is_fully_selected_alongside_large_sources(spark):
    docs = make_corpus(spark, {"a": 3000, "b": 3000, "rare": 1})
    rows = collect_selected_in_order(
        schedule_sources(docs, quotas_from_temperature(docs))
    )
    assert [row.target_weight for row in rows if row.source == "rare"] == [
        pytest.approx(1 / 4801, rel=1e-6)
    ]
    assert len(rows) >= 4801


def test_long_tail_sources_follow_target_weights(cramped_spark):
    tail = (
        {f"tail {n}": 17 for n in range(200)}
        | {f"single {n}": 1 for n in range(100)}
        | {None: 10}
    )
    docs = make_corpus(cramped_spark, tail | {"hot": 2490})
    rows = collect_selected_in_order(
        schedule_sources(docs, quotas_from_temperature(docs))
    )
    targets = tail | {"hot": 1290}
    assert Counter(row.source for row in rows[:4800]) == targets
    assert_pfair(
        [row.source for row in rows],
        {source: Fraction(n, 4800) for source, n in targets.items()},
    )


def test_fractional_targets_are_not_rounded(spark):
    sizes = {"a": 1, "b": 2, "c": 3, "d": 50}
    docs = make_corpus(spark, sizes)
    rows = collect_selected_in_order(
        schedule_sources(docs, quotas_from_temperature(docs, min_share=0.01))
    )
    weights = {
        source: math.sqrt(size) / sum(map(math.sqrt, sizes.values()))
        for source, size in sizes.items()
    }
    assert {row.source: row.target_weight for row in rows} == pytest.approx(
        weights, rel=1e-6
    )


def test_explicit_weights_retain_precision(spark):
    weights = {"a": math.pi, "b": math.e, "c": math.sqrt(2), "faint": 1e-12}
    schedule = schedule_sources(
        make_corpus(spark, dict.fromkeys(weights, 50)),
        quotas_from_weights(spark, weights),
    )
    shares = {
        source: Fraction(weight / sum(weights.values()))
        for source, weight in weights.items()
    }
    assert all(
        math.isclose(row.target_weight, shares[row.source], rel_tol=1e-5)
        for row in schedule.collect()
    )
    assert_pfair([row.source for row in collect_selected_in_order(schedule)], shares)


@pytest.mark.parametrize(
    "quotas",
    [
        [400, 399, 170, 31, 31, 31, 9, 4, 3, 2, 2, *[1] * 30],
        [10**15 + 7, 3 * 10**14, 10**13, 10**12],
        [5],
    ],
)
def test_chunked_schedule_matches_sequential_reference(spark, quotas):
    period = sum(quotas)
    allocated = Counter()
    expected = []
    for slot in range(2500):
        ready = [
            lane
            for lane, quota in enumerate(quotas)
            if allocated[lane] * period // quota <= slot
        ]
        selected = min(
            ready,
            key=lambda lane: math.ceil(
                Fraction((allocated[lane] + 1) * period, quotas[lane])
            ),
        )
        expected.append((selected, allocated[selected], slot))
        allocated[selected] += 1

    session = spark.newSession()
    session.conf.set(SLOTS_PER_CHUNK.name, 7)
    slots = assign_slots(
        make_df(session, "lane long, quota long", list(enumerate(quotas))),
        period,
        2500,
        tasks=4,
    )
    actual = slots.withColumn("task", F.spark_partition_id()).collect()
    assert bag(row[:3] for row in actual) == bag(expected)
    assert len({row.task for row in actual}) == 4


def test_empty_input_returns_empty_mix(spark):
    docs = make_corpus(spark, {})
    assert mix_sources(docs, quotas_from_temperature(docs)).isEmpty()
    assert schedule_sources(docs, quotas_from_weights(spark, {"a": 1})).isEmpty()


def test_mix_matches_schedule_regardless_of_partitioning(spark, shuffling_spark):
    rows = [(*row, source) for row in edge_case_rows() for source in ("a", None)] + [
        (n, "text", "b") for n in range(50)
    ]
    weights = {"a": 0.1, None: 0.1}
    docs = with_colliding_columns(make_documents(shuffling_spark, rows)).repartition(7)
    mixed_df = mix_sources(
        docs, quotas_from_weights(shuffling_spark, weights, others=0.3)
    )
    schedule = schedule_sources(
        make_documents(spark, rows), quotas_from_weights(spark, weights, others=0.3)
    )
    assert mixed_df.dtypes == docs.dtypes
    actual = mixed_df.collect()
    assert [(row.doc_id, row.source) for row in actual] == [
        row[:2] for row in collect_selected_in_order(schedule)
    ]
    assert bag((row.doc_id, row.text) for row in actual if row.source == "a") == bag(
        edge_case_rows()
    )


def test_texts_are_shuffled_only_twice_without_broadcast(shuffling_spark):
    docs = make_corpus(shuffling_spark, {"a": 300, "b": 100, None: 5})
    assert count_shuffles(mix_sources(docs, quotas_from_temperature(docs)), "row") == 2


def test_hot_key_is_ranked_across_partitions_without_changing_order(spark):
    """One third of the rows have a null ID, and another third are duplicates of a single row."""

    def skewed_inputs(session):
        doc_id = F.expr("CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END").alias("doc_id")
        text = F.expr("IF(id % 3 = 1, 'again', string(id))").alias("text")
        docs = session.range(1800, numPartitions=24).select(
            doc_id, text, F.lit("web").alias("source")
        )
        return docs, quotas_from_weights(session, {"web": 1})

    skew_spark = spark.newSession()
    skew_spark.conf.set(HOT_KEY_MIN_ROWS.name, 2)
    # Disable automatic broadcast joins and partition coalescing to simulate large tables.
    skew_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        mix_sources(*skewed_inputs(skew_spark)).collect()
        == mix_sources(*skewed_inputs(spark)).collect()
    )

    rows = collect_selected_in_order(
        schedule_sources(*skewed_inputs(skew_spark)).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert len(rows) == 1800
    assert max(Counter((row.task, row.doc_id) for row in rows).values()) < 300


def test_source_schedule_on_sample_documents(spark, folders):
    schedule = queries.source_schedule(spark, folders["medium"])
    rows = collect_selected_in_order(schedule)
    # The sample sources are all the same size, so none is downsampled.
    assert len(rows) == schedule.count()
    assert_pfair(
        [row.source for row in rows],
        {r.source: Fraction(r.target_weight).limit_denominator() for r in rows},
    )
    assert_native_plan(schedule)


def test_rejects_invalid_weights(spark):
    for weights in ({}, {"a": 0}, {"a": 2, "b": -1}):
        with pytest.raises(ValueError, match="weights"):
            quotas_from_weights(spark, weights)
