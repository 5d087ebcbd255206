"""End-to-end tests of the reconciliation job against hand-computed golden data."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duesbook.catalog import QUERIES
from duesbook.plans.audit.dispositions import payer_outcomes
from duesbook.plans.reconciliation.job import (
    ReconciliationRun,
    read_outputs,
    run_reconciliation,
)
from duesbook.plans.reconciliation.reconcile import (
    MEMBER_PERIOD_KEY,
    OUTPUTS,
    reconcile,
)
from duesbook.schemas import FEES, MEMBERS, PAYMENTS, SHEET_HEADERS
from duesbook.sources.tables import Tables
from tests.support.books import GOLDEN_FEES, GOLDEN_MEMBERS, GOLDEN_PAYMENTS
from tests.support.reads import spy_on_reads
from tests.support.rows import (
    AS_OF,
    arrow_table,
    bag,
    column,
    make_fee,
    make_df,
    member,
    payment,
    physical_plan,
    write_tables,
)

GOLDEN_RESULT = """
2024-02-01 2024 1 1990-06-15 34 18-60 Annemarie Hansen K Storgata1b 1500 Moss Senior Senior False 900 900 False 0
2024-02-02 2024 2 2012-03-01 12 10-17 Per-åge Berg M None -1 Moirana Senior Junior True 400 900 True -500
2024-02-08 2024 8 2007-01-06 18 18-60 Ida Ruud K A8 1500 Moss Junior Senior True 900 400 True 500
2024-02-09 2024 9 1964-06-01 60 18-60 Odd Bye M A9 1500 Moss Senior Senior False 900 -1 True 901
2024-02-10 2024 10 1964-01-10 61 60+ Øystein Foss M A10 1500 Moss None Veteran True 750 750 False 0
2023-02-14 2023 14 2007-07-01 17 10-17 Kim Sand M A14 1500 Moss Junior Junior False 350 350 False 0
2023-02-14 2023 14 2007-07-01 17 17-60 Kim Sand M A14 1500 Moss Junior Senior True 850 350 True 500
"""


@pytest.fixture
def inputs(spark):
    return dict(
        members=make_df(spark, MEMBERS, GOLDEN_MEMBERS),
        fees=make_df(spark, FEES, GOLDEN_FEES),
        payments=make_df(spark, PAYMENTS, GOLDEN_PAYMENTS),
    )


def assert_golden(outputs):
    lines = [
        " ".join(str(value).removesuffix(".00") for value in row)
        for row in outputs["result"].collect()
    ]
    assert sorted(lines) == sorted(GOLDEN_RESULT.strip().splitlines())
    assert bag(outputs["duplicate_members"]) == bag(GOLDEN_MEMBERS[2:4])
    assert bag(outputs["duplicate_payments"]) == bag(GOLDEN_PAYMENTS[2:3])
    invalid = zip(GOLDEN_MEMBERS[4:7], [None, date(2100, 1, 1), None])
    assert bag(outputs["invalid_birth_dates"]) == bag(
        (*row[:3], birth_date, *row[4:]) for row, birth_date in invalid
    )


def test_result_and_quarantine_tables_match_golden_data(inputs):
    reconciled = reconcile(
        **{name: df.repartition(3) for name, df in inputs.items()}, as_of=AS_OF
    )
    assert_golden({name: reconciled.output(name) for name in OUTPUTS})
    assert all(
        reconciled.output(name).schema.simpleString() == OUTPUTS[name].simpleString()
        for name in OUTPUTS
    )


def test_member_period_key_keeps_payments_from_different_periods(inputs):
    result = reconcile(**inputs, as_of=AS_OF, payment_key=MEMBER_PERIOD_KEY).result
    assert column(result, "member_id") == [1, 2, 7, 7, 8, 9, 10, 14, 14]


def test_duplicate_member_ids_are_detected_before_date_validation(spark, inputs):
    reconciled = reconcile(
        **inputs
        | {"members": make_df(spark, MEMBERS, [member(1), member(1, "unknown")])},
        as_of=AS_OF,
    )
    assert [reconciled.output(name).count() for name in OUTPUTS] == [0, 2, 1, 0]


def test_run_date_defaults_to_today(inputs):
    before = date.today()
    assert before <= reconcile(**inputs).as_of <= date.today()


def test_interrupted_run_cannot_be_read_but_can_be_resumed(spark, inputs, tmp_path):
    folder = str(tmp_path)
    run_reconciliation(**inputs, folder=folder, as_of=date(2010, 1, 1))
    ReconciliationRun(**inputs, folder=folder, as_of=AS_OF).write(
        ["result", "duplicate_payments"]
    )
    with pytest.raises(RuntimeError, match="duplicate_members, invalid_birth_dates"):
        read_outputs(spark, folder)

    result_files = set((tmp_path / "result").iterdir())
    run_reconciliation(**inputs, folder=folder, as_of=AS_OF, resume=True)
    assert set((tmp_path / "result").iterdir()) == result_files
    assert_golden({name: spark.read.parquet(f"{folder}/{name}") for name in OUTPUTS})
    assert ReconciliationRun(
        **inputs, folder=folder, as_of=AS_OF, resume=True
    ).pending() == list(OUTPUTS)


def test_simulated_restart_matches_payments_only_once(spark, tmp_path, monkeypatch):
    folder = write_tables(
        tmp_path / "tables",
        members=GOLDEN_MEMBERS,
        fees=GOLDEN_FEES,
        payments=GOLDEN_PAYMENTS,
    )
    count_reads = spy_on_reads(monkeypatch)
    QUERIES["reconcile_restart"](spark, folder, store=f"{tmp_path}/out")
    # Each table is read for matching and for its quarantine outputs on both run dates.
    # Members are also read to count rows per member ID.
    assert (count_reads("payments.parquet"), count_reads("members.parquet")) == (3, 7)
    assert_golden(read_outputs(spark, f"{tmp_path}/out"))


@pytest.mark.parametrize("numbers", [[], [None, None, -1, 1, 2, 2, 3]])
def test_stored_matches_are_reusable_across_run_dates(
    shuffling_spark, tmp_path, numbers
):
    edge_case_members = [
        member(4, "1.1.2014"),
        member(5, None),
        member(6, member_type=None, city=None, postcode=None),
    ]
    payments = [
        *map(payment, [None, 2, 3, 3, 4, 5]),
        payment(1, period=None),
        payment(6, None, paid_date=None),
    ]
    inputs = dict(
        members=make_df(
            shuffling_spark,
            MEMBERS,
            [*map(member, numbers), *edge_case_members] if numbers else [],
        ),
        fees=make_df(shuffling_spark, FEES, GOLDEN_FEES),
        payments=make_df(shuffling_spark, PAYMENTS, payments if numbers else []),
    )
    run = ReconciliationRun(**inputs, folder=str(tmp_path), as_of=date(2010, 1, 1))
    run.store_matches()
    for as_of in (date(2010, 1, 1), AS_OF):
        run.start_over(as_of)
        assert run.pending() == list(OUTPUTS)
        outputs, expected = run.finish(), reconcile(**inputs, as_of=as_of)
        assert {name: bag(outputs[name]) for name in OUTPUTS} == {
            name: bag(expected.output(name)) for name in OUTPUTS
        }
    assert column(outputs["result"], "member_id") == ([-1, 4, 6] if numbers else [])


def test_resume_requires_same_run_date_and_inputs(spark, inputs, tmp_path):
    def get_pending_outputs(initial_payments, load_payments, as_of=AS_OF):
        ReconciliationRun(
            **inputs | {"payments": initial_payments},
            folder=f"{tmp_path}/out",
            as_of=AS_OF,
        ).write(["result"])
        resume_inputs = inputs | {"payments": load_payments()}
        return ReconciliationRun(
            **resume_inputs, folder=f"{tmp_path}/out", as_of=as_of, resume=True
        ).pending()

    def load_ledger(rows=None):
        if rows is not None:
            pq.write_table(arrow_table(PAYMENTS, rows), tmp_path / "års ledger.parquet")
        return spark.read.parquet(f"{tmp_path}/års ledger.parquet")

    assert "result" not in get_pending_outputs(
        load_ledger(GOLDEN_PAYMENTS), load_ledger
    )
    assert "result" in get_pending_outputs(load_ledger(), load_ledger, date(2026, 1, 1))
    assert "result" in get_pending_outputs(
        load_ledger(), lambda: load_ledger().filter("period = 2024")
    )
    assert "result" in get_pending_outputs(load_ledger(), lambda: load_ledger([]))
    assert "result" in get_pending_outputs(
        inputs["payments"], lambda: make_df(spark, PAYMENTS, GOLDEN_PAYMENTS[1:])
    )


def test_accepts_norwegian_headers_and_keeps_extra_columns_in_quarantine(
    inputs, tmp_path
):
    headers = {column: f" {header.upper()}" for column, header in SHEET_HEADERS.items()}
    raw_inputs = {
        name: df.withColumnsRenamed(headers).withColumn("Merkn. 1", F.lit("ring"))
        for name, df in inputs.items()
    }
    outputs = run_reconciliation(**raw_inputs, folder=str(tmp_path), as_of=AS_OF)
    assert_golden(
        {name: df.select(*OUTPUTS[name].names) for name, df in outputs.items()}
    )
    assert [df.first()[-1] == "ring" for df in outputs.values()] == [
        False,
        True,
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("registered", "paid", "rows"),
    [
        ([None, -1], [None, -1], 4),
        ([None, None, -1], [None, -1], 2),
        ([None, -1, -1], [None, None, -1], 1),
    ],
)
def test_null_and_minus_one_ids_deduplicate_separately_but_join(
    spark, inputs, tmp_path, registered, paid, rows
):
    members = make_df(spark, MEMBERS, map(member, registered))
    payments = make_df(spark, PAYMENTS, map(payment, paid))
    assert (
        column(reconcile(members, inputs["fees"], payments, AS_OF).result, "member_id")
        == [-1] * rows
    )
    assert (
        run_reconciliation(members, inputs["fees"], payments, str(tmp_path), AS_OF)[
            "result"
        ].count()
        == rows
    )


def test_invalid_inputs_fail_before_any_write(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="members lacks the column.*city"):
        run_reconciliation(
            **inputs | {"members": inputs["members"].drop("city")}, folder=str(tmp_path)
        )
    invalid_fees = make_df(
        spark, FEES, [*GOLDEN_FEES, make_fee("Senior", 1990, 1, "adults")]
    )
    with pytest.raises(ValueError, match="adults"):
        run_reconciliation(**inputs | {"fees": invalid_fees}, folder=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_large_table_plan_stays_in_jvm_and_broadcasts_only_fees(
    shuffling_spark, folders
):
    plan = physical_plan(QUERIES["reconcile"](shuffling_spark, folders["small"]))
    assert plan.count("FileScan") == 4
    assert "ReadSchema: struct<member_id:bigint>" in plan
    assert plan.count("BroadcastExchange") == 1
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("gettimestamp") == 1
    assert not any(
        slow_op in plan
        for slow_op in ("Python", "Arrow", "Cartesian", "NestedLoop", "Window")
    )


def test_audit_shuffles_each_large_table_once(shuffling_spark, folders):
    tables = Tables(shuffling_spark, folders["small"])
    plan = physical_plan(
        payer_outcomes(tables.members, tables.fees, tables.payments, AS_OF)
    )
    assert plan.count("Exchange hashpartitioning(member_id") == 2
    assert "Exchange hashpartitioning(number" not in plan
