"""Tests for the command-line interface."""

import pytest

from duesbook.catalog import QUERIES
from duesbook.cli import main
from tests.support import workbooks
from tests.support.books import GOLDEN_FEES, GOLDEN_MEMBERS, GOLDEN_PAYMENTS
from tests.support.rows import write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data",
        members=GOLDEN_MEMBERS,
        payments=GOLDEN_PAYMENTS,
        fees=GOLDEN_FEES,
    )


def test_reconciles_parquet_tables(data, tmp_path, capsys):
    input_args = [
        f"--{name}={data}/{name}.parquet" for name in ("members", "payments", "fees")
    ]
    payment_key_args = ["--payment-key", "member_id", "period"]
    main(
        [
            "reconcile",
            *input_args,
            f"--output={tmp_path}/out",
            "--as-of=2025-01-01",
            *payment_key_args,
        ]
    )
    assert f"{tmp_path}/out/result: 9 rows" in capsys.readouterr().out


def test_invalid_input_reports_one_line_error(data, tmp_path, capsys):
    input_args = [
        f"--{name}={data}/members.parquet" for name in ("members", "payments", "fees")
    ]
    with pytest.raises(SystemExit, match="1"):
        main(["reconcile", *input_args, f"--output={tmp_path}/out"])
    assert capsys.readouterr().err.endswith(
        "lacks the column(s) period, fee, age_group\n"
    )


def test_reconciles_single_workbook(tmp_path, capsys):
    path = tmp_path / "club.xlsx"
    path.write_bytes(
        workbooks.build_workbook(
            workbooks.club_sheets(GOLDEN_MEMBERS, GOLDEN_PAYMENTS, GOLDEN_FEES)
        )
    )
    main(
        [
            "workbooks",
            f"--input={path}",
            f"--output={tmp_path}/out",
            "--as-of=2025-01-01",
        ]
    )
    assert (
        capsys.readouterr().out == f"{tmp_path}/out/edition-1/accepted: 7 result rows\n"
    )


def test_runs_named_query(data, tmp_path, capsys):
    main(
        ["query", "repeated_payment_rows", f"--data={data}", f"--output={tmp_path}/out"]
    )
    assert capsys.readouterr().out == f"{tmp_path}/out: 2 rows\n"


def test_query_accepts_as_of_and_store_options_where_supported(
    spark, data, tmp_path, capsys
):
    options = [f"--data={data}", "--as-of=2024-01-01", f"--store={tmp_path}/books/"]
    main(["query", "assess_member_fees", *options])
    assert (
        spark.read.parquet(f"{tmp_path}/books/assessments")
        .filter("period = 2024")
        .count()
        == 9
    )
    with pytest.raises(SystemExit, match="1"):
        main(["query", "double_payments", *options])
    assert capsys.readouterr().err == "duesbook: double_payments takes no --as-of\n"


def test_lists_every_query_with_description(capsys):
    main(["list"])
    lines = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert list(dict(lines)) == list(QUERIES)
