"""Test the XLSX reader on hand-built workbooks."""

import io
import random
from datetime import date
from zipfile import ZipFile

import pytest

from duesbook.plans.workbooks.validation import (
    profile_header_variants,
    compute_workbook_statuses,
)
from duesbook.schemas import DATE, INT, MONEY, PAYMENTS, SHEETS, TEXT, build_schema
from duesbook.sources import sheets
from duesbook.sources.tables import Tables
from tests.support.books import GOLDEN_MEMBERS, GOLDEN_PAYMENTS
from tests.support.rows import (
    timestamp_at,
    bag,
    column,
    make_df,
    money,
    physical_plan,
    write_tables,
)
from tests.support.workbooks import HEADERS, RawCell, build_workbook, club_sheets


def decode_books(spark, *workbooks, wanted=None):
    return sheets.decode_workbooks(
        make_df(spark, "workbook_id long, file_bytes binary", enumerate(workbooks)),
        wanted,
    )


def test_converts_each_cell_type_to_each_column_type(spark):
    shared_strings = (
        "<t>0608</t>",
        "<r><t>ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>guide</t></rPh>",
        "<t/>",
    )
    cases = [
        (" padded\t& <kept>\n", " padded\t& <kept>\n", None, None, None),
        (RawCell('t="s"><v>0</v>'), "0608", 608, 608, None),
        (RawCell('t="s"><v>1</v>'), "rich", None, None, None),
        (RawCell('t="s"><v>2</v>'), None, None, None, None),
        ("a_x000D_b_x005F_x0041_", "a\rb_x0041_", None, None, None),
        ("12 ", "12 ", None, None, None),
        ("-12", "-12", None, None, None),
        ("1.5", "1.5", None, None, None),
        ("2024-02-01", "2024-02-01", None, None, None),
        (-12, "-12", -12, -12, None),
        (RawCell("><v>5177.0</v>"), "5177", 5177, 5177, None),
        (RawCell("><v>1.2E3</v>"), "1200", 1200, 1200, None),
        (RawCell("><v>1E-5</v>"), "0.00001", None, 0, None),
        (
            RawCell('s="3"><v>1.0049999999999999</v>'),
            "1.005",
            None,
            money("1.01"),
            None,
        ),
        (10**11, "100000000000", None, None, None),
        (RawCell("><f>1+1</f><v>2</v>"), "2", 2, 2, None),
        (RawCell("><f>1+1</f>"), None, None, None, None),
        (RawCell('t="str"><f>A1</f><v>stored</v>'), "stored", None, None, None),
        (RawCell('t="e"><v>#N/A</v>'), "#N/A", None, None, None),
        (RawCell('t="b"><v>1</v>'), "TRUE", None, None, None),
        (RawCell('s="2"><v>45323.99</v>'), "01.02.2024", None, None, date(2024, 2, 1)),
        (
            RawCell('t="d"><v>2024-02-01T10:00:00</v>'),
            "01.02.2024",
            None,
            None,
            date(2024, 2, 1),
        ),
        (RawCell('s="1"><v>1</v>'), "01.01.1900", None, None, date(1900, 1, 1)),
        (RawCell('s="1"><v>60</v>'), "29.02.1900", None, None, None),
        (RawCell('s="1"><v>61</v>'), "01.03.1900", None, None, date(1900, 3, 1)),
        (RawCell('s="4"><v>0.5</v>'), "0.5", None, money("0.50"), None),
    ]
    rows = [
        ["text", "whole", "sum", "day", "other"],
        *[[case[0]] * 4 + ["x"] for case in cases],
    ]
    schema = build_schema(text=TEXT, whole=INT, sum=MONEY, day=DATE)
    parsed = sheets.parse_sheet(
        decode_books(spark, build_workbook({"Ark": rows}, shared_strings)),
        "Ark",
        schema,
    )
    assert bag(parsed) == bag(
        (0, row_number, *case[1:]) for row_number, case in enumerate(cases, 2)
    )


@pytest.mark.parametrize("date1904", [False, True])
def test_resolves_columns_by_header_and_preserves_row_numbers(spark, date1904):
    rows = [
        ["INNBETALT_DATO", "note", " Peri ode", None, "beløp", "Medlemsnummer"],
        [date(2024, 2, 1), None, 2024, "stray", 900, 1],
        [None, "", RawCell('s="1">')],
        [None, None, 2023],
        [RawCell('s="1">')],
    ]
    blocks = decode_books(
        spark,
        build_workbook({"Notater": [["x"]], "Betalinger": rows}, date1904=date1904),
    )
    expected = [(0, 2, 1, 900, 2024, date(2024, 2, 1)), (0, 4, None, None, 2023, None)]
    assert bag(sheets.parse_sheet(blocks, "Betalinger", PAYMENTS)) == bag(expected)


def test_row_and_cell_references_are_optional(spark):
    text_cell = '<c t="inlineStr"><is><t>{}</t></is></c>'
    xml = f"<row>{text_cell.format('a')}{text_cell.format('b')}</row><row><c/><c><v>7</v></c></row>"
    parsed = sheets.parse_sheet(
        decode_books(spark, build_workbook({"Ark": xml})),
        "Ark",
        build_schema(a=INT, b=INT),
    )
    assert bag(parsed) == bag([(0, 2, None, 7)])


def test_reads_all_rows_of_multi_block_sheet(spark):
    row_count = 2 * sheets.BLOCK_ROWS + 1
    blocks = decode_books(
        spark, build_workbook(club_sheets(payments=[[n] for n in range(row_count)]))
    )
    assert column(
        sheets.parse_sheet(blocks, "Betalinger", PAYMENTS), "member_id"
    ) == list(range(row_count))
    assert bag(compute_workbook_statuses(blocks)) == bag([(0, "ok", 0, row_count, 0)])
    assert set(column(profile_header_variants(blocks), "workbook_count")) == {1}


def test_workbook_status_reports_first_validation_error(spark):
    valid = club_sheets([[1], [1]], [], [["Senior", 2024, 900, "60 +"]])
    bad_band = valid | {"Kontingent": [HEADERS["Kontingent"], ["Senior", 2024, 900]]}
    missing_column = bad_band | {"Betalinger": [HEADERS["Betalinger"][1:]]}
    header_clash = missing_column | {
        "Medlemmer": [[*HEADERS["Medlemmer"], "note", "NO TE"]]
    }
    # The corrupt files are synthetic test data.
    cases = [
        ("ok", build_workbook(valid | {"Notater": [["same", "same"]]})),
        ("bad_band", build_workbook(bad_band)),
        ("missing_column", build_workbook(missing_column)),
        ("missing_column", build_workbook(valid | {"Kontingent": []})),
        ("header_clash", build_workbook(header_clash)),
        (
            "missing_sheet",
            build_workbook(
                {name.replace("K", "k"): rows for name, rows in header_clash.items()}
            ),
        ),
        ("missing_sheet", build_workbook({"Ark": []})),
        ("unreadable", build_workbook(valid)[:-40]),
        ("unreadable", build_workbook(valid | {"Betalinger": "<row>"})),
        (
            "unreadable",
            build_workbook(valid | {"Betalinger": [[RawCell('t="s"><v>9</v>')]]}),
        ),
        ("unreadable", b"PK\x05\x06" + bytes(18)),
        ("unreadable", b"Medlemsnummer;Fornavn"),
        ("unreadable", b""),
    ]
    statuses = compute_workbook_statuses(
        decode_books(spark, *[data for _, data in cases], wanted=SHEETS)
    )
    rejected = [
        (workbook_id, status, None, None, None)
        for workbook_id, (status, _) in enumerate(cases)
        if workbook_id
    ]
    assert bag(statuses) == bag([(0, "ok", 2, 0, 1), *rejected])


def test_corrupt_workbooks_do_not_fail_scan(spark):
    rng = random.Random(0)
    intact = build_workbook(
        club_sheets(GOLDEN_MEMBERS, GOLDEN_PAYMENTS, [[RawCell('t="s"><v>0</v>')]]),
        strings=("<t>Senior</t>",),
    )

    def corrupt(data):
        """Simulate corruption by deleting or replacing one random byte."""
        offset = rng.randrange(len(data))
        return (
            data[:offset]
            + rng.choice(
                [b"", b"-", b"9" * 30, b"A", rng.randbytes(1), rng.randbytes(1)]
            )
            + data[offset + 1 :]
        )

    def corrupt_zip_entry():
        buffer = io.BytesIO()
        source = ZipFile(io.BytesIO(intact))
        target_entry = rng.choice(source.namelist())
        with ZipFile(buffer, "w") as archive:
            for name in source.namelist():
                archive.writestr(
                    name,
                    (
                        corrupt(source.read(name))
                        if name == target_entry
                        else source.read(name)
                    ),
                )
        return buffer.getvalue()

    workbooks = [corrupt(intact) for _ in range(400)] + [
        corrupt_zip_entry() for _ in range(400)
    ]
    statuses = column(
        compute_workbook_statuses(decode_books(spark, *workbooks)), "status"
    )
    assert len(statuses) == len(workbooks)
    assert {"unreadable", "bad_band"} <= set(statuses)


def test_scan_sheet_supports_explicit_and_inferred_schemas(spark, tmp_path):
    folder = tmp_path / "års møte"
    (folder / "north").mkdir(parents=True)
    headers = ["Medlemsnummer", "beløp", "Periode", "Innbetalt_dato"]
    (folder / "a.xlsx").write_bytes(
        build_workbook({"Betalinger": [headers, [1, 900, "2024", date(2024, 2, 1)]]})
    )
    (folder / "north/b (2).xlsx").write_bytes(
        build_workbook({"Betalinger": [[*headers, "Note"], [2, 37.5, 2023, None, "x"]]})
    )
    (folder / "broken.xlsx").write_text("no workbook")
    (folder / "readme.txt").write_text("not even named like one")

    typed = sheets.scan_sheet(spark, str(folder), "Betalinger", PAYMENTS)
    rows = [
        ("a.xlsx", 2, 1, 900, 2024, date(2024, 2, 1)),
        ("north/b (2).xlsx", 2, 2, 37.5, 2023, None),
    ]
    assert bag(typed) == bag(rows)
    for path in (folder / "a.xlsx", folder / "a*.xlsx"):
        assert bag(sheets.scan_sheet(spark, str(path), "Betalinger", PAYMENTS)) == bag(
            rows[:1]
        )

    inferred = sheets.scan_sheet(spark, str(folder), "Betalinger")
    expected_types = {
        "Medlemsnummer": "bigint",
        "Beløp": "double",
        "Periode": "string",
        "Innbetalt_dato": "date",
    }
    assert inferred.dtypes[2:] == [*expected_types.items(), ("Note", "string")]
    assert bag(inferred) == bag(
        (*row[:4], str(row[4]), row[5], note) for row, note in zip(rows, [None, "x"])
    )
    with pytest.raises(ValueError, match="Medlemmer"):
        sheets.scan_sheet(spark, str(folder), "Medlemmer")


def test_every_file_is_read_or_reported_regardless_of_name_size_or_columns(
    spark, tmp_path
):
    (tmp_path / ".old").mkdir()
    rows_by_file = {
        "a [1].xlsx": [["n"], [1]],
        "_b.xlsx": [["n", "Note"], [2, "x"]],
        ".old/d.xlsx": [["note", "n", "N"], ["y", 3, 4]],
    }
    for name, rows in rows_by_file.items():
        (tmp_path / name).write_bytes(build_workbook({"Ark": rows}))
    (tmp_path / "c.xlsx").touch()

    scanned = sheets.scan_sheet(spark, str(tmp_path), "Ark").drop("sheet_row")
    assert scanned.columns == ["workbook_id", "N", "Note", "N.1"]
    assert bag(scanned) == bag(
        [
            ("a [1].xlsx", 1, None, None),
            ("_b.xlsx", 2, "x", None),
            (".old/d.xlsx", 3, "y", 4),
        ]
    )
    empty = ("c.xlsx", "unreadable", "BadZipFile: File is not a zip file")
    assert bag(sheets.find_skipped_workbooks(spark, str(tmp_path), "Ark")) == bag(
        [empty]
    )
    schema_mismatches = [
        ("a [1].xlsx", "missing_column", None),
        (".old/d.xlsx", "header_clash", None),
    ]
    assert bag(
        sheets.find_skipped_workbooks(
            spark, str(tmp_path), "Ark", build_schema(note=TEXT)
        )
    ) == bag([empty, *schema_mismatches])


def test_workbook_exceeding_buffer_limit_is_read_atomically(spark, monkeypatch):
    monkeypatch.setattr(sheets, "HELD_BYTES", 1)
    rows = [["n"], *[[n] for n in range(2 * sheets.BLOCK_ROWS + 1)]]
    # The last row of the second workbook is deliberately corrupt.
    blocks = decode_books(
        spark,
        build_workbook({"Ark": rows}),
        build_workbook({"Ark": [*rows, [RawCell('t="s"><v>9</v>')]]}),
    )
    assert bag(sheets.parse_sheet(blocks, "Ark", build_schema(n=INT))) == bag(
        (0, n + 2, n) for [n] in rows[1:]
    )


def test_uploads_with_enough_partitions_are_decoded_without_shuffle(spark, tmp_path):
    num_partitions = spark.sparkContext.defaultParallelism
    uploads = [
        (i, 1, "list.xlsx", timestamp_at(0), build_workbook(club_sheets()))
        for i in range(num_partitions)
    ]
    workbooks = Tables(
        spark, write_tables(tmp_path, num_partitions, workbooks=uploads)
    ).workbooks
    assert "Exchange" not in physical_plan(sheets.decode_uploads(workbooks))
