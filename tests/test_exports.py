"""Tests for workbook exports and quarantine output."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duesbook.sources import exports
from duesbook.sources.cells import column_letters
from duesbook.sources.exports import read_workbooks, write_quarantine, write_workbooks
from duesbook.sources.sheets import scan_sheet
from tests.support import workbooks
from tests.support.rows import bag, column, make_df, money, capture_write_plans


def read_exported_sheets(folder):
    """Return the sheet of each workbook in the folder, asserting that each has exactly one."""
    parsed_workbooks = [
        workbooks.read(path.read_bytes())
        for path in sorted(Path(folder).glob("*.xlsx"))
    ]
    assert all(len(workbook) == 1 for workbook in parsed_workbooks)
    return [sheet for workbook in parsed_workbooks for sheet in workbook.values()]


def test_round_trip_preserves_values(spark, tmp_path):
    schema = "`Beløp & <co.>` decimal(12,2), text string, day date, flag boolean, n long, x double, at timestamp_ntz"
    # Synthetic test string with deliberate control characters, escape sequences and XML markup.
    special_text = (
        "".join(map(chr, [0, 7, 13, 10, 31, 0x85, 0xFFFF, 0x1F600]))
        + "_x0041_ _x0041\x01 <#> ]]> &amp;"
    )
    rows = [
        (
            money("-0.01"),
            " Øy\t",
            date(2024, 2, 29),
            True,
            2**63 - 1,
            1e-300,
            datetime(2025, 1, 1, 2, 3, 4, 5),
        ),
        (
            money("9999999999.99"),
            special_text,
            date(1900, 2, 28),
            False,
            -(2**63),
            1e22,
            None,
        ),
        (0, "0123", date(1900, 3, 1), None, 0, -0.1, None),
        (None, "long " * 10_000, date(1, 1, 1), None, None, None, None),
        (None, "=1+1", date(9999, 12, 31), None, None, None, None),
    ]
    df = make_df(spark, schema, rows + rows[:1])
    target = f"{tmp_path}/års møte/out.xlsx"
    write_workbooks(df.repartition(3), target)
    assert bag(read_workbooks(spark, target, df.schema)) == bag(df)


def test_all_null_rows_are_preserved_and_empty_strings_become_null(spark, tmp_path):
    df = make_df(
        spark, "n int, text string", [(None, None), (None, None), (None, ""), (1, "")]
    )
    stored_df = write_quarantine(df, f"{tmp_path}/out.xlsx", "xlsx")
    assert bag(stored_df) == bag([(None, None)] * 3 + [(1, None)])


def test_cells_are_written_with_native_types(spark, tmp_path):
    row = (money("1.50"), "1", date(2024, 2, 1), True, None, date(1900, 1, 1))
    df = make_df(
        spark, "a decimal(5,2), b string, c date, d boolean, e int, f date", [row]
    )
    [sheet] = read_exported_sheets(write_workbooks(df, f"{tmp_path}/out.xlsx"))
    assert sheet == {
        1: dict(zip("ABCDEF", "abcdef")),
        2: dict(zip("ABCD", row)) | {"F": "1900-01-01"},
    }


def test_rolls_over_to_new_file_at_max_rows(spark, tmp_path):
    df = spark.range(9, numPartitions=1)
    target = f"{tmp_path}/out.xlsx"
    assert [
        len(sheet)
        for sheet in read_exported_sheets(write_workbooks(df, target, max_rows=4))
    ] == [4, 4, 4]
    assert bag(read_workbooks(spark, target, df.schema)) == bag(df)


@pytest.mark.parametrize(("rows", "sheet_rows"), [(50, [51]), (12_000, [6001, 6001])])
def test_file_count_depends_on_row_count_not_partition_count(
    spark, tmp_path, rows, sheet_rows
):
    folder = write_workbooks(spark.range(rows, numPartitions=4), f"{tmp_path}/out.xlsx")
    assert [len(sheet) for sheet in read_exported_sheets(folder)] == sheet_rows


def test_final_write_has_no_shuffle_or_sort(spark, tmp_path, monkeypatch):
    plans = capture_write_plans(monkeypatch, exports, "write_lines")
    plan = plans[
        write_workbooks(spark.range(50_000, numPartitions=5), f"{tmp_path}/out.xlsx")
    ][0]
    assert "Exchange" not in plan and "Sort" not in plan


def test_scan_reads_only_latest_committed_version(spark, tmp_path):
    target = f"{tmp_path}/out.xlsx"
    for row_count in (5, 3, 4):
        folder = write_workbooks(spark.range(row_count), target)
    Path(folder, "_SUCCESS").unlink()
    for path in (target, str(tmp_path)):
        assert column(scan_sheet(spark, path, "Sheet1"), "id") == [0, 1, 2]


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    df = spark.range(8)
    target = f"{tmp_path}/out.xlsx"
    write_workbooks(df, target)
    failing_df = df.select(
        F.when(F.col("id") == 7, F.raise_error("lost"))
        .otherwise(-F.col("id"))
        .alias("id")
    )
    with pytest.raises(PySparkException):
        write_workbooks(failing_df, target)
    assert bag(read_workbooks(spark, target, df.schema)) == bag(df)
    assert read_exported_sheets(write_workbooks(df.limit(0), target)) == [
        {1: {"A": "id"}}
    ]
    assert read_workbooks(spark, target, df.schema).isEmpty()


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path, monkeypatch):
    original_publish = exports._publish

    def fail_after_second_file(storage, path, content):
        original_publish(storage, path, content)
        if path.endswith("-2.xlsx") and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(exports, "_publish", fail_after_second_file)
    df = spark.range(60).repartition(3)
    target = f"{tmp_path}/out.xlsx"
    write_workbooks(df, target, max_rows=5)
    assert bag(read_workbooks(spark, target, df.schema)) == bag(df)


def test_read_fails_on_schema_mismatch_or_corrupt_file(spark, tmp_path):
    df = spark.range(8)
    target = f"{tmp_path}/out.xlsx"
    part_file = next(Path(write_workbooks(df, target)).glob("*.xlsx"))
    with pytest.raises(PySparkException, match="other columns"):
        read_workbooks(spark, target, df.toDF("number").schema).collect()
    part_file.write_bytes(part_file.read_bytes()[:100])
    with pytest.raises(PySparkException, match=f"{part_file.name} is damaged"):
        read_workbooks(spark, target, df.schema).collect()


@pytest.mark.parametrize("name", ["out.csv", "out.XLSX", "xlsx"])
def test_rejects_invalid_file_extension(spark, tmp_path, name):
    with pytest.raises(ValueError, match="must end in"):
        write_workbooks(spark.range(1), f"{tmp_path}/{name}")
    with pytest.raises(ValueError, match="must end in"):
        write_quarantine(
            spark.range(0), f"{tmp_path}/{name}", "xlsx", skip_if_empty=True
        )


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv", "xlsx"])
def test_empty_quarantine_overwrites_existing_output_unless_skipped(
    spark, tmp_path, fmt
):
    df = make_df(
        spark,
        "n int, text string",
        [(1, ' padded, "quoted"\nand broken '), (None, "x")],
    )
    path = tmp_path / "new" / f"rejected.{fmt}"
    write_quarantine(df.limit(0), str(path), fmt, skip_if_empty=True)
    assert not path.exists()
    assert bag(write_quarantine(df, str(path), fmt, skip_if_empty=True)) == bag(df)
    assert column(write_quarantine(df.limit(0), str(path), fmt), "n") == []


def test_column_letters():
    assert [column_letters(index) for index in (0, 25, 26, 701, 702, 16383)] == [
        "A",
        "Z",
        "AA",
        "ZZ",
        "AAA",
        "XFD",
    ]
