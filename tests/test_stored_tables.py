"""Tests for incremental batch tables, table overwrites and scratch folders."""

import random
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from duesbook import runtime
from duesbook.plans.billing.assessment import store_assessments
from duesbook.plans.billing.balances import store_refunds_and_claims
from duesbook.plans.billing.queries import fee_draft_revenue
from duesbook.plans.register.cleaning import (
    quarantine_birth_dates,
    quarantine_duplicate_members,
)
from duesbook.schemas import FEES, INT, MEMBERS, build_schema
from duesbook.sources.batch_tables import AppendLog, KeyedTable
from tests.support.books import GOLDEN_FEES
from tests.support.rows import AS_OF, bag, column, explain_output, make_df, member
from tests.support.sql import run_spec_rows

SCHEMA = build_schema(key=INT, value=INT)


def test_keyed_table_matches_in_memory_model_across_snapshots(spark, tmp_path):
    rng, keys = random.Random(0), [None, 1, 2, 3, 4]
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key", max_changes=3)
    states = [[(key, 0) for key in keys * 2]]
    table.open(make_df(spark, SCHEMA, states[0]))
    for batch in range(1, 6):
        rows, deleted_key = [
            (key, batch) for key in rng.choices(keys, k=2)
        ], rng.choice(keys)
        table.replace(
            make_df(spark, SCHEMA, rows),
            withdraw=make_df(spark, "key int", [(deleted_key,)]),
        )
        states.append(
            [row for row in states[-1] if row[0] not in {deleted_key, *dict(rows)}]
            + rows
        )

    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "batch=0",
        "batch=3",
    ]
    assert [bag(table.read(before=batch)) for batch in range(1, 7)] == list(
        map(bag, states)
    )
    lookup_keys = make_df(spark, "key int", [(None,), (2,), (2,), (3,), (9,)])
    assert bag(table.read(keys=lookup_keys)) == bag(
        row for row in states[-1] if row[0] in (None, 2, 3)
    )
    assert bag(table.read(where=F.col("value") < 5)) == bag(
        row for row in states[-1] if row[1] < 5
    )


def test_non_broadcast_key_lookup_filters_rows_before_shuffle(
    shuffling_spark, tmp_path
):
    table = KeyedTable(shuffling_spark, str(tmp_path), SCHEMA, "key")
    table.open(
        make_df(shuffling_spark, SCHEMA, [(key, 0) for key in [None, *range(10_000)]])
    )
    keys = [None, *range(0, 10_000, 50)]
    result = table.read(
        keys=make_df(shuffling_spark, "key long", [(key,) for key in [*keys, 2**40]])
    )
    assert bag(result.collect()) == bag((key, 0) for key in keys)
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", explain_output(result)
    )
    assert max(map(float, shuffle_row_counts)) < 2 * len(keys)


def test_key_lookup_is_exact_when_bloom_filter_is_saturated(cramped_spark, tmp_path):
    table = KeyedTable(cramped_spark, str(tmp_path), SCHEMA, "key")
    table.open(make_df(cramped_spark, SCHEMA, [(key, 0) for key in range(1000)]))
    table.replace(
        make_df(cramped_spark, SCHEMA, [(0, 1), (1, 1)]),
        withdraw=make_df(cramped_spark, "key int", [(2,)]),
    )
    result = table.read(keys=cramped_spark.range(0, 1000, 2).toDF("key"))
    assert bag(result) == bag([(0, 1), *[(key, 0) for key in range(4, 1000, 2)]])


def test_uncommitted_batch_is_ignored_and_committed_batch_is_immutable(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), SCHEMA, partition_by=["key"])
    log.append(make_df(spark, SCHEMA, [(None, 1)]))
    log.append(make_df(spark, SCHEMA, [(7, 2)]))
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert bag(log.read()) == bag([(None, 1)])
    log.append(make_df(spark, SCHEMA, [(8, 2)]))
    log.append(make_df(spark, SCHEMA, [(9, 2)]), batch=2)
    assert bag(log.read()) == bag([(None, 1), (8, 2)])


def test_member_quarantine_writes_duplicate_ids_and_can_skip_empty_write(
    spark, tmp_path
):
    members = make_df(spark, MEMBERS, map(member, [1, 1, 2, None, None]))
    quarantine_duplicate_members(members, str(tmp_path))
    assert column(spark.read.parquet(f"{tmp_path}/duplicate_numbers"), "member_id") == [
        None,
        None,
        1,
        1,
    ]
    quarantine_duplicate_members(members.distinct(), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/duplicate_members").isEmpty()

    assert (
        quarantine_birth_dates(
            members, str(tmp_path), AS_OF, skip_if_empty=True
        ).clean.count()
        == 5
    )
    assert not (tmp_path / "invalid_birth_dates").exists()


def test_store_assessments_overwrites_only_the_reassessed_period(spark, tmp_path):
    fees = make_df(spark, FEES, GOLDEN_FEES)
    for year, member_ids in [(2023, [1]), (2024, [1, 2]), (2024, [3])]:
        store_assessments(
            make_df(spark, MEMBERS, map(member, member_ids)),
            fees,
            str(tmp_path),
            date(year, 1, 1),
        )
    assessments = spark.read.parquet(str(tmp_path)).select("period", "member_id", "fee")
    assert bag(assessments) == bag([(2023, 1, 850), (2024, 3, 900)])


def test_rejected_drafts_are_reported_with_their_age_groups(spark, folders, tmp_path):
    fee_draft_revenue(spark, folders["small"], store=str(tmp_path))
    rejected_drafts = bag(spark.read.parquet(f"{tmp_path}/rejected_drafts"))
    assert rejected_drafts and rejected_drafts == run_spec_rows(
        folders["small"], "rejected_fee_drafts"
    )


def test_refunds_and_claims_are_written_separately_and_overwrite_previous_output(
    spark, tmp_path
):
    schema = "member_id long, period int, balance decimal(22,2)"
    store_refunds_and_claims(
        make_df(spark, schema, [(1, 2024, 5), (2, 2024, -5)]), str(tmp_path)
    )
    store_refunds_and_claims(
        make_df(spark, schema, [(3, 2024, 5), (4, 2023, 5), (4, 2024, -5)]),
        str(tmp_path),
    )
    assert column(spark.read.parquet(f"{tmp_path}/claims"), "member_id") == [3]
    assert column(spark.read.parquet(f"{tmp_path}/refunds"), "member_id") == []


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    unscoped_path = Path(runtime.create_scratch_folder(spark).removeprefix("file:"))
    with runtime.scratch_scope():
        [folder] = runtime.run_in_parallel(
            spark, lambda: runtime.create_scratch_folder(spark)
        )
        scoped_path = Path(folder.removeprefix("file:"))
        assert scoped_path.is_dir()
    assert unscoped_path.is_dir() and not scoped_path.exists()
    assert unscoped_path.parent == Path(
        runtime.shared_folder(spark).removeprefix("file:")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
