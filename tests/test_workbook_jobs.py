"""Test the workbook jobs against a plain Python reference implementation that reads the same files."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import filterfalse
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duesbook.catalog import QUERIES, QUERIES_BY_CATEGORY
from duesbook.plans.reconciliation.reconcile import Quarantines
from duesbook.plans.workbooks import reconcile
from duesbook.plans.workbooks.club_registers import ClubRegisters
from duesbook.plans.workbooks.quarantines import export_quarantines, read_quarantines
from duesbook.plans.workbooks.reconcile import reconcile_workbook_folder
from duesbook.plans.workbooks.validation import validate_uploads
from duesbook.schemas import (
    LONG,
    MEMBERS,
    PAYMENTS,
    REPORT,
    SHEET_HEADERS,
    SHEETS,
    WORKBOOKS,
    build_schema,
)
from duesbook.sources.editions import get_current_version
from duesbook.sources.sheets import scan_sheet
from duesbook.specs import has_spec
from tests.support import workbooks as plain
from tests.support.books import GOLDEN_FEES, GOLDEN_MEMBERS, GOLDEN_PAYMENTS
from tests.support.rows import (
    AS_OF,
    timestamp_at,
    bag,
    column,
    make_df,
    member,
    capture_write_plans,
    write_tables,
)


@pytest.fixture(scope="module", autouse=True)
def start_all_queries(result_of):
    for name in [
        *filterfalse(has_spec, QUERIES_BY_CATEGORY["workbooks"]),
        "parse_band",
        "stream_workbook_intake",
    ]:
        result_of.prefetch(name, "medium")


@pytest.fixture(scope="module")
def uploads(folders):
    return pq.read_table(f"{folders['medium']}/workbooks.parquet").to_pylist()


@pytest.fixture(scope="module")
def books(uploads):
    return {
        upload["workbook_id"]: plain.read(upload["file_bytes"]) for upload in uploads
    }


def sheet_rows(books, sheet):
    return [
        (workbook_id, row_number, *row)
        for workbook_id, book in books.items()
        for row_number, row in plain.typed_rows(book, sheet).items()
    ]


def all_sheets(books):
    return [
        (name, rows) for book in books.values() for name, rows in (book or {}).items()
    ]


@pytest.mark.parametrize(
    ("name", "sheet"),
    [("scan_member_sheets", "Medlemmer"), ("scan_payment_sheets", "Betalinger")],
)
def test_sheet_scans_match_reference(result_of, books, name, sheet):
    assert bag(result_of(name, "medium")) == bag(sheet_rows(books, sheet))


def test_scans_fee_sheets_and_parses_age_bands(result_of, books):
    rows = [
        (row, plain.parse_age_bounds(row[-1]))
        for row in sheet_rows(books, "Kontingent")
    ]
    expected = [(*row, *(bounds or (None, None)), bool(bounds)) for row, bounds in rows]
    assert bag(result_of("scan_fee_sheets", "medium")) == bag(expected)
    assert bag(result_of("parse_band", "medium")) == bag(
        row[:-1] for row in expected if row[-1]
    )


def test_normalizes_headers_and_counts_collisions(result_of, books):
    sheet_counts = Counter()
    collision_counts = Counter()
    for name, rows in all_sheets(books):
        headers = rows.get(1, {}).values()
        for raw_header in set(headers):
            key = (name, raw_header, plain.standard(raw_header))
            sheet_counts[key] += 1
            collision_counts[key] += (
                list(map(plain.standard, headers)).count(key[2]) > 1
            )
    assert bag(result_of("normalize_sheet_headers", "medium")) == bag(
        (*key, sheet_counts[key], collision_counts[key]) for key in sheet_counts
    )


def test_infers_sheet_schemas(result_of, books):
    def classify_cell(value):
        if isinstance(value, Decimal):
            return "whole" if value == int(value) else "fraction"
        return "date" if isinstance(value, date) else "text"

    cell_type_counts = defaultdict(Counter)
    for name, rows in all_sheets(books):
        for column_ref, header in rows.get(1, {}).items():
            values = [
                row[column_ref]
                for row_number, row in rows.items()
                if row_number > 1 and column_ref in row
            ]
            cell_type_counts[name, plain.standard(header)].update(
                map(classify_cell, values)
            )
    spark_types = {
        ("date",): "date",
        ("whole",): "bigint",
        ("fraction",): "double",
        ("fraction", "whole"): "double",
    }
    expected = [
        (
            *key,
            counts["date"],
            counts["whole"],
            counts["fraction"],
            counts["text"],
            spark_types.get(tuple(sorted(counts)), "string"),
        )
        for key, counts in cell_type_counts.items()
    ]
    assert bag(result_of("infer_sheet_schemas", "medium")) == bag(expected)


def test_validation_reports_status_and_row_counts(result_of, books):
    def count_sheet_rows(book):
        return [
            (
                len(plain.typed_rows(book, sheet))
                if plain.expected_status(book) == "ok"
                else None
            )
            for sheet in SHEETS
        ]

    expected = [
        (workbook_id, plain.expected_status(book), *count_sheet_rows(book))
        for workbook_id, book in books.items()
    ]
    assert bag(result_of("validate_workbooks", "medium")) == bag(expected)


def test_rejected_uploads_are_quarantined_with_status(spark, tmp_path):
    uploads = [
        (
            1,
            10,
            "good.xlsx",
            timestamp_at(0),
            plain.build_workbook(plain.club_sheets()),
        ),
        (2, 10, "list.csv", timestamp_at(0), b"a;b"),
    ]
    validate_uploads(make_df(spark, WORKBOOKS, uploads), str(tmp_path))
    assert bag(spark.read.parquet(f"{tmp_path}/refused")) == bag(
        [(*uploads[1], "unreadable")]
    )


def test_reports_cells_that_fail_type_conversion(result_of, books):
    expected = [
        (workbook_id, sheet, row_number, header, raw_value)
        for workbook_id, book in books.items()
        for sheet in SHEETS
        for (row_number, row), raw_row in zip(
            plain.typed_rows(book, sheet).items(), plain.text_rows(book, sheet).values()
        )
        for header, value, raw_value in zip(plain.HEADERS[sheet], row, raw_row)
        if value is None and raw_value is not None
    ]
    assert expected
    assert bag(result_of("workbook_cell_faults", "medium")) == bag(expected)


def test_each_workbook_is_reconciled_independently(result_of, books):
    expected = [
        (workbook_id, *row)
        for workbook_id, book in books.items()
        for row in plain.expected_result_rows(book)
    ]
    assert expected
    assert bag(result_of("reconcile_workbooks", "medium")) == bag(expected)


def test_ingestion_log_matches_reference(result_of, uploads, books):
    def build_expected_log_row(upload):
        book = books[upload["workbook_id"]]
        rows = [
            dict(zip(REPORT.names, row)) for row in plain.expected_result_rows(book)
        ]
        sums = [
            sum(row[name] for row in rows)
            for name in ("wrong_type", "wrong_amount", "balance")
        ]
        return (
            upload["workbook_id"],
            upload["club_id"],
            plain.expected_status(book),
            len(rows),
            *sums,
        )

    assert bag(result_of("stream_workbook_intake", "medium")) == bag(
        map(build_expected_log_row, uploads)
    )


def test_keeps_latest_valid_register_per_club(result_of, uploads, books):
    sorted_uploads = sorted(
        uploads, key=lambda upload: (upload["uploaded_at"], upload["workbook_id"])
    )
    latest_by_club = {
        u["club_id"]: u["workbook_id"]
        for u in sorted_uploads
        if plain.expected_status(books[u["workbook_id"]]) == "ok"
    }
    expected = [
        (club_id, *row)
        for club_id, workbook_id in latest_by_club.items()
        for row in sheet_rows({workbook_id: books[workbook_id]}, "Medlemmer")
    ]
    assert bag(result_of("replace_club_registers", "medium")) == bag(expected)


def test_stale_and_invalid_workbooks_do_not_overwrite_registers(spark, tmp_path):
    def make_upload(workbook_id, club_id, hours, member_ids):
        content = (
            b"damaged"
            if member_ids is None
            else plain.build_workbook(
                plain.club_sheets([[member_id] for member_id in member_ids])
            )
        )
        return workbook_id, club_id, "list.xlsx", timestamp_at(hours), content

    first_batch = [
        make_upload(1, 10, 5, [1, 1]),
        make_upload(2, 20, 5, []),
        make_upload(3, 30, 5, [3]),
        make_upload(4, 40, 5, [4, 5]),
    ]
    second_batch = [
        make_upload(5, 10, 9, None),
        make_upload(6, 20, 1, [2]),
        make_upload(7, 40, 5, [6]),
        make_upload(8, 50, 1, None),
    ]
    for batch in (first_batch, second_batch, first_batch):
        ClubRegisters(spark, str(tmp_path)).load(make_df(spark, WORKBOOKS, batch))
    stored_df = (
        ClubRegisters(spark, str(tmp_path))
        .read()
        .select("club_id", "workbook_id", "member_id")
    )
    assert bag(stored_df) == bag([(10, 1, 1), (10, 1, 1), (30, 3, 3), (40, 7, 6)])


def test_reconciles_workbook_folder_end_to_end(spark, tmp_path):
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    source.mkdir()
    golden = plain.build_workbook(
        plain.club_sheets(GOLDEN_MEMBERS, GOLDEN_PAYMENTS, GOLDEN_FEES)
    )
    null_id_sheets = plain.club_sheets(
        [[None, *GOLDEN_MEMBERS[0][1:]]], [[None, 900, 2024]], GOLDEN_FEES
    )
    (source / "golden.xlsx").write_bytes(golden)
    (source / "unnumbered.xlsx").write_bytes(plain.build_workbook(null_id_sheets))
    (source / "notes.xlsx").write_bytes(plain.build_workbook({"Notater": []}))

    def read_output_sheets():
        accepted_dir = Path(get_current_version(spark, target)) / "accepted"
        paths = accepted_dir.glob("*/*.xlsx")
        return {
            str(path.relative_to(accepted_dir)): plain.read(path.read_bytes())["Sheet1"]
            for path in paths
        }

    run = reconcile_workbook_folder(spark, str(source), target, AS_OF)
    assert bag(run.refused) == bag([("notes.xlsx", "missing_sheet", None)])
    assert {name: len(sheet) - 1 for name, sheet in read_output_sheets().items()} == {
        "golden.xlsx/result.xlsx": 7,
        "golden.xlsx/duplicate_members.xlsx": 2,
        "golden.xlsx/duplicate_payments.xlsx": 1,
        "golden.xlsx/invalid_birth_dates.xlsx": 3,
        "unnumbered.xlsx/result.xlsx": 1,
        "unnumbered.xlsx/duplicate_members.xlsx": 0,
        "unnumbered.xlsx/duplicate_payments.xlsx": 0,
    }
    headers, *rows = read_output_sheets()["golden.xlsx/result.xlsx"].values()
    assert list(headers.values()) == [SHEET_HEADERS[name] for name in REPORT.names]
    assert bag(map(row.get, headers) for row in rows) == bag(
        plain.expected_result_rows(plain.read(golden))
    )

    reconcile_workbook_folder(spark, str(source / "unnumbered.xlsx"), target, AS_OF)
    assert {name.partition("/")[0] for name in read_output_sheets()} == {
        "unnumbered.xlsx"
    }


def test_export_preserves_source_columns_and_row_order(spark, tmp_path, monkeypatch):
    members = [
        [member_id, *GOLDEN_MEMBERS[0][1:]] for member_id in (9, 3, 1, 2, 9, 8, 8)
    ]
    payments = [
        [3, 900, 2024],
        [9, "ni hundre", 2024, None, None, 2.5],
        [1, 900, 2024],
        [2, 900, 2024],
    ]
    sheets = plain.club_sheets(
        members,
        [*payments, [8, 5, 2024, "i går", "<kontant>", date(2024, 3, 1)]],
        GOLDEN_FEES,
    )
    sheets["Betalinger"][0] = [*plain.HEADERS["Betalinger"], "Merknad", "Annet"]
    (tmp_path / "_club.xlsx").write_bytes(plain.build_workbook(sheets))
    plans = capture_write_plans(monkeypatch, reconcile, "write_lines")
    run = reconcile_workbook_folder(
        spark, f"{tmp_path}/_club.xlsx", f"{tmp_path}/out", AS_OF
    )
    output_sheets = {
        path.stem: plain.read(path.read_bytes())["Sheet1"]
        for path in Path(run.folder).glob("accepted/*/*.xlsx")
    }
    assert [row["C"] for row in output_sheets["result"].values()] == [
        "Medlemsnummer",
        3,
        1,
        2,
    ]
    assert list(output_sheets["duplicate_payments"].values()) == [
        dict(zip("ABCDEF", sheets["Betalinger"][0])),
        {"A": 9, "B": "ni hundre", "C": 2024, "F": 2.5},
        {
            "A": 8,
            "B": 5,
            "C": 2024,
            "D": "i går",
            "E": "<kontant>",
            "F": date(2024, 3, 1),
        },
    ]
    sort_subplans = [
        plan[plan.index("Sort [") :] for plan in plans[f"{run.folder}/accepted"]
    ]
    assert ["<c r=" in plan for plan in sort_subplans] == [False] * 4


@pytest.mark.parametrize(
    ("name", "exported"),
    [
        ("write_workbooks", {5, 6}),
        ("export_result_workbooks", {6}),
        ("export_quarantine_workbooks", {5}),
        ("reconcile_workbooks", {5, 6}),
    ],
)
def test_smaller_export_fully_overwrites_previous_export(
    spark, tmp_path, name, exported
):
    def run_export(member_ids):
        """Run the export for the given member IDs, duplicating the first member."""
        members = [
            [member_id, *GOLDEN_MEMBERS[0][1:]]
            for member_id in [*member_ids, member_ids[0]]
        ]
        tables = dict(
            members=members,
            payments=[[member_id, 900, 2024, None] for member_id in member_ids],
            fees=GOLDEN_FEES,
        )
        upload = (
            1,
            1,
            "list.xlsx",
            timestamp_at(0),
            plain.build_workbook(plain.club_sheets(**tables)),
        )
        folder = write_tables(
            tmp_path / str(member_ids[0]), workbooks=[upload], **tables
        )
        QUERIES[name](spark, folder, store=f"{tmp_path}/out")

    run_export([1, 2, 3, 4])
    run_export([5, 6])
    headers = SHEET_HEADERS if name == "reconcile_workbooks" else {}
    scanned_df = scan_sheet(
        spark, f"{tmp_path}/out", "Sheet1", build_schema(member_id=LONG), headers
    )
    assert set(column(scanned_df, "member_id")) == exported


def test_only_birth_date_quarantine_is_omitted_when_empty(spark, tmp_path):
    target = f"{tmp_path}/new/quarantines.xlsx"
    payments_df = make_df(spark, PAYMENTS, GOLDEN_PAYMENTS)
    nonempty_quarantines = Quarantines(
        make_df(spark, MEMBERS, GOLDEN_MEMBERS), payments_df, AS_OF
    )
    with pytest.raises(ValueError, match="must end in"):
        export_quarantines(spark, nonempty_quarantines, f"{tmp_path}/quarantines.csv")
    export_quarantines(spark, nonempty_quarantines, target)
    assert [df.count() for df in read_quarantines(spark, target).values()] == [2, 1, 3]

    folder = export_quarantines(
        spark,
        Quarantines(make_df(spark, MEMBERS, [member(1)]), payments_df, AS_OF),
        target,
    )
    assert [df.count() for df in read_quarantines(spark, target).values()] == [0, 0, 0]
    sheets = {
        path.parent.name: plain.read(path.read_bytes())["Sheet1"]
        for path in Path(folder).glob("*/*.xlsx")
    }
    headers = {name: list(sheet[1].values()) for name, sheet in sheets.items()}
    assert headers == {
        "duplicate_members": MEMBERS.names,
        "duplicate_payments": PAYMENTS.names,
    }
