"""Test that stored tables reach the same state regardless of batching, arrival order, redelivery or failures."""

import pytest

from duesbook.operators import joins
from duesbook.plans.reconciliation.reconcile import OUTPUTS, reconcile
from duesbook.plans.upkeep.corrections import CorrectedRegister
from duesbook.plans.upkeep.ledger import StoredLedger
from duesbook.plans.upkeep.reconciliation import StoredReconciliation
from duesbook.plans.upkeep.register import StoredRegister
from duesbook.plans.upkeep.releases import ValidatedRegister
from duesbook.plans.upkeep.type_history import StoredTypeHistory
from duesbook.schemas import FEES, MEMBER_CHANGES, MEMBERS, PAYMENT_FEED, PAYMENTS
from duesbook.sources.tables import Tables
from tests.support.books import (
    GOLDEN_FEES,
    make_edge_case_tables,
    make_overlapping_batches,
)
from tests.support.failures import failing_on_write_to
from tests.support.reads import spy_on_reads
from tests.support.rows import (
    AS_OF,
    timestamp_at,
    bag,
    make_change,
    column,
    make_df,
    member,
    make_message,
    payment,
    write_tables,
)
from tests.support.sql import run_spec_rows

ROWS = make_edge_case_tables(seed=1)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(spark, write_tables(tmp_path_factory.mktemp("tables"), **ROWS))


@pytest.fixture(scope="module")
def changes(spark):
    return [
        make_df(spark, MEMBER_CHANGES, rows)
        for rows in make_overlapping_batches(ROWS["member_changes"])
    ]


@pytest.fixture(scope="module")
def messages(spark):
    return [
        make_df(spark, PAYMENT_FEED, rows)
        for rows in make_overlapping_batches(ROWS["payment_feed"])
    ]


def test_register_matches_spec_after_redelivery(spark, tmp_path, tables, changes):
    for batch_df in [*changes, changes[0]]:
        register = StoredRegister(spark, str(tmp_path))
        register.open(tables.members)
        register.apply(batch_df)
    assert bag(register.read()) == run_spec_rows(tables.folder, "merge_member_changes")


def test_ledger_matches_spec_after_redelivery(spark, tmp_path, tables, messages):
    for batch_df in [*messages, messages[0]]:
        ledger = StoredLedger(spark, str(tmp_path))
        ledger.open(tables.payments)
        ledger.load(batch_df)
    assert bag(ledger.read()) == run_spec_rows(tables.folder, "merge_payment_feed")
    assert (tmp_path / "batch=1" / "period=2024").is_dir()


def test_type_history_matches_spec_after_failure_and_out_of_order_batches(
    spark, tmp_path, tables, changes
):
    history = StoredTypeHistory(spark, str(tmp_path))
    history.open(tables.members)
    with failing_on_write_to(tmp_path / "history"):
        history.apply(changes[0])
    for batch_index in (2, 1, 1):
        history.apply(changes[batch_index])
    assert bag(history.read()) == run_spec_rows(tables.folder, "member_type_history")


def test_late_change_recomputes_validity_intervals(spark, tmp_path):
    history = StoredTypeHistory(spark, str(tmp_path))
    history.open(make_df(spark, MEMBERS, [member(1)]))
    history.apply(
        make_df(
            spark,
            MEMBER_CHANGES,
            [make_change(1, 9, "upsert", 1, member_type=" SENIOR")],
        )
    )
    assert bag(history.read()) == bag([(1, "Senior", None, None)])
    history.apply(make_df(spark, MEMBER_CHANGES, [make_change(2, 5, "delete", 1)]))
    assert bag(history.read()) == bag(
        [(1, "Senior", None, timestamp_at(5)), (1, "Senior", timestamp_at(9), None)]
    )


def test_incremental_reconciliation_outputs_match_full_recompute(
    spark, tmp_path, tables, changes, messages
):
    reconciliation = StoredReconciliation(spark, str(tmp_path), tables.fees, AS_OF)
    reconciliation.open(tables.members, tables.payments)
    with failing_on_write_to(tmp_path / "result"):
        reconciliation.apply(changes[0], messages[0])
    with failing_on_write_to(tmp_path / "ledger"):
        reconciliation.apply(changes[1], messages[1])
    for batch_index in (2, 1, 1):
        reconciliation.apply(changes[batch_index], messages[batch_index])

    assert bag(reconciliation.read()) == run_spec_rows(
        tables.folder, "incremental_reconcile"
    )
    members_df = reconciliation.register.read().select(*MEMBERS.names)
    payments_df = reconciliation.ledger.read().select(*PAYMENTS.names)
    recomputed = reconcile(members_df, tables.fees, payments_df, AS_OF)
    assert {name: bag(reconciliation.read(name)) for name in OUTPUTS} == {
        name: bag(recomputed.output(name)) for name in OUTPUTS
    }


def test_batch_updates_only_affected_members(spark, tmp_path):
    members = [
        member(1),
        member(2),
        member(3, "unknown"),
        member(4),
        member(4),
        member(5),
        member(None),
    ]
    reconciliation = StoredReconciliation(
        spark, str(tmp_path), make_df(spark, FEES, GOLDEN_FEES), AS_OF
    )
    reconciliation.open(
        make_df(spark, MEMBERS, members),
        make_df(spark, PAYMENTS, map(payment, [1, 2, 3, 4, 5, None])),
    )
    assert column(reconciliation.read(), "member_id") == [-1, 1, 2, 5]

    member_changes = [
        make_change(1, 0, "upsert", 3),
        make_change(2, 0, "upsert", 4),
        make_change(3, 0, "merge", 5),
    ]
    second_payments = [make_message(1, 0, 2), make_message(2, 0, None)]
    reconciliation.apply(
        make_df(spark, MEMBER_CHANGES, member_changes),
        make_df(spark, PAYMENT_FEED, second_payments),
    )
    assert column(reconciliation.read(), "member_id") == [1, 3, 4]
    assert 1 not in column(
        spark.read.parquet(f"{tmp_path}/result/changes"), "member_id"
    )


def test_large_reconciliation_avoids_redundant_table_scans(
    shuffling_spark, tmp_path, tables, monkeypatch
):
    large_tables = Tables(shuffling_spark, tables.folder)
    reconciliation = StoredReconciliation(
        shuffling_spark, str(tmp_path), large_tables.fees, AS_OF
    )
    count_reads = spy_on_reads(monkeypatch)
    reconciliation.open(large_tables.members, large_tables.payments)
    # Both tables are read to copy, count, sample and quarantine. Members is also read for the result and invalid birth dates.
    assert (count_reads("payments.parquet"), count_reads("members.parquet")) == (4, 6)

    count_reads = spy_on_reads(monkeypatch)
    reconciliation.apply(large_tables.member_changes, large_tables.payment_feed)
    assert bag(reconciliation.read().collect()) == run_spec_rows(
        tables.folder, "incremental_reconcile"
    )
    assert [
        count_reads(f"{name}/snapshots") for name in ("payers", "register", "result")
    ] == [1, 2, 1]


@pytest.mark.parametrize(("shared", "single"), [(None, -1), (-1, None)])
def test_skewed_missing_member_id_is_treated_as_hot_key_and_updated(
    cramped_spark, tmp_path, monkeypatch, shared, single
):
    hot_key_results = []
    original_find_hot_keys = joins.find_hot_keys
    monkeypatch.setattr(
        joins,
        "find_hot_keys",
        lambda *args: hot_key_results.append(hot_keys := original_find_hot_keys(*args))
        or hot_keys,
    )
    fees_df = make_df(cramped_spark, FEES, GOLDEN_FEES)
    members_df = make_df(
        cramped_spark, MEMBERS, map(member, [*[shared] * 30, single, 1, 2, 2, 3])
    )
    payments_df = make_df(cramped_spark, PAYMENTS, map(payment, [shared, 1, 1, 2]))
    reconciliation = StoredReconciliation(cramped_spark, str(tmp_path), fees_df, AS_OF)
    with failing_on_write_to(tmp_path / "result"):
        reconciliation.open(members_df, payments_df)
    hot_key_results.clear()
    reconciliation.open(members_df, payments_df)
    assert any(hot_key_results) and column(reconciliation.read(), "member_id") == [-1]

    member_changes = [
        make_change(1, 0, "delete", -1),
        make_change(2, 0, "upsert", 2),
        make_change(3, 0, "delete", 3),
    ]
    reconciliation.apply(
        make_df(cramped_spark, MEMBER_CHANGES, member_changes),
        make_df(cramped_spark, PAYMENT_FEED),
    )
    assert column(reconciliation.read(), "member_id") == (
        [2] if single == -1 else [-1, 2]
    )


def test_stored_reconciliation_rejects_changed_run_date_or_fees(
    spark, tmp_path, tables
):
    for _ in range(2):
        StoredReconciliation(spark, str(tmp_path), tables.fees, AS_OF)
    with pytest.raises(ValueError, match="as of 2025-01-01"):
        StoredReconciliation(
            spark, str(tmp_path), tables.fees, AS_OF.replace(year=2026)
        )
    with pytest.raises(ValueError, match="with the fees"):
        StoredReconciliation(
            spark, str(tmp_path), tables.fees.filter("period = 2024"), AS_OF
        )


def test_corrections_are_logged_and_applied_exactly_once(spark, tmp_path, tables):
    register = CorrectedRegister(spark, str(tmp_path))
    register.open(tables.members)
    with failing_on_write_to(tmp_path / "register"):
        register.correct(tables.fees, tables.payments, AS_OF)
    for _ in range(2):
        register.correct(tables.fees, tables.payments, AS_OF)

    assert bag(register.read()) == run_spec_rows(tables.folder, "correct_member_types")
    corrected = bag(
        register.read()
        .filter("corrected")
        .select("member_id", "previous_type", "member_type")
    )
    assert corrected and bag(register.log.read()) == corrected


def test_released_members_move_from_quarantine_to_register_exactly_once(
    spark, tmp_path
):
    consistent_duplicates = [
        member(1, first_name="KA RI", postcode=None),
        member(1, "unknown", last_name=" "),
    ] + [member(-1)] * 2
    still_quarantined = [
        member(2),
        member(2, city="Oslo"),
        member(3, None),
        member(3, "1.1.2100"),
    ]
    validated = ValidatedRegister(spark, str(tmp_path), AS_OF)
    validated.open(
        make_df(
            spark,
            MEMBERS,
            [*consistent_duplicates, *still_quarantined, member(4), member(None)],
        )
    )
    with failing_on_write_to(tmp_path / "duplicate_members"):
        validated.release()
    for _ in range(2):
        validated.release()

    register_df = validated.register.read()
    assert bag(register_df.select("member_id", "row_count")) == bag(
        [(-1, 1), (-1, 2), (1, 2), (4, 1)]
    )
    assert len(bag(register_df.drop("member_id", "row_count"))) == 1
    assert bag(validated.quarantine.read()) == bag(
        make_df(spark, MEMBERS, still_quarantined)
    )
