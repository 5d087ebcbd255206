"""Test workbook builders and an in-memory reference implementation that shares no code with the library."""

import io
import re
import zipfile
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape

from duesbook.schemas import SHEET_HEADERS, SHEETS
from tests.support.rows import AS_OF

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADERS = {
    sheet: [SHEET_HEADERS[name] for name in schema.names]
    for sheet, schema in SHEETS.items()
}

# Styles: 1 = built-in date, 2 = custom date, 3 = currency format containing a "d" and a "y", 4 = time of day.
_STYLES = f"""<styleSheet xmlns="{MAIN_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
<numFmt numFmtId="165" formatCode="&quot;yd&quot;\\ 0.00;[Red]0.00"/></numFmts><cellXfs><xf numFmtId="0"/>
<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="20"/></cellXfs></styleSheet>"""


class RawCell(str):
    """Raw XML for a cell's attributes and content, starting just after the cell reference."""


def build_workbook(
    sheets: dict[str, list | str], strings: tuple[str, ...] = (), date1904: bool = False
) -> bytes:
    """Build an XLSX workbook. Each sheet is either a list of rows or the raw XML inside ``sheetData``."""

    def render_cell(cell_ref: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{cell_ref}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        if isinstance(value, date):
            serial = (
                value - (date(1904, 1, 1) if date1904 else date(1899, 12, 30))
            ).days
            return f'<c r="{cell_ref}" s="1"><v>{serial}</v></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(row_num: int, values: list) -> str:
        cells = "".join(
            render_cell(f"{chr(65 + index)}{row_num}", value)
            for index, value in enumerate(values)
        )
        return f'<row r="{row_num}">{cells}</row>'

    def render_relationships(targets: list[tuple[str, str]]) -> str:
        rel = '<Relationship Id="r{}" Type="' + RELATIONSHIPS_NS + '/{}" Target="{}"/>'
        return f"<Relationships>{''.join(rel.format(n, *target) for n, target in enumerate(targets))}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    targets = [
        ("worksheet", f"tabs/{len(sheets) - index}.xml") for index in range(len(sheets))
    ]
    parts = {
        "_rels/.rels": render_relationships([("officeDocument", "/xl/workbook.xml")]),
        "xl/workbook.xml": f"""<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">
            <workbookPr date1904="{int(date1904)}"/><sheets>{sheets_xml}</sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": render_relationships(
            [
                *targets,
                ("styles", "/xl/styles.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ]
        ),
        "xl/styles.xml": _STYLES,
        "xl/sharedStrings.xml": f"<sst xmlns='{MAIN_NS}'>{''.join(f'<si>{item}</si>' for item in strings)}</sst>",
    }
    for (_, target), rows in zip(targets, sheets.values()):
        data = (
            rows
            if isinstance(rows, str)
            else "".join(render_row(*numbered) for numbered in enumerate(rows, 1))
        )
        parts[f"xl/{target}"] = (
            f'<worksheet xmlns="{MAIN_NS}"><sheetData>{data}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def club_sheets(
    members: list = (), payments: list = (), fees: list = ()
) -> dict[str, list]:
    return {
        sheet: [HEADERS[sheet], *rows]
        for sheet, rows in zip(SHEETS, (members, payments, fees))
    }


def read(data: bytes) -> dict[str, dict[int, dict[str, object]]] | None:
    """Return non-empty cells keyed by sheet, row number and column letters, or None if ``data`` is not a ZIP file."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
    except zipfile.BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element: minidom.Element, tag: str) -> str:
        return "".join(
            node.data
            for match in element.getElementsByTagName(tag)
            for node in match.childNodes
        )

    strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    styles = find_elements("xl/styles.xml", "cellXfs")[0].getElementsByTagName("xf")
    date1904 = any(
        pr.getAttribute("date1904") == "1"
        for pr in find_elements("xl/workbook.xml", "workbookPr")
    )
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }

    def parse_cell(cell: minidom.Element) -> object:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "inlineStr" or not raw_value:
            return get_text(cell, "t")
        if cell_type:
            return strings[int(raw_value)] if cell_type == "s" else raw_value == "1"
        if styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId") in (
            "14",
            "164",
        ):
            serial = int(Decimal(raw_value))
            return (
                date(1904, 1, 1) if date1904 else date(1899, 12, 30 + (serial < 60))
            ) + timedelta(serial)
        return Decimal(raw_value)

    workbook = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = workbook[sheet.getAttribute("name")] = {}
        for cell in find_elements("xl/" + targets[sheet.getAttribute("r:id")], "c"):
            letters, row_num = re.fullmatch(
                "([A-Z]+)([0-9]+)", cell.getAttribute("r")
            ).groups()
            if (value := parse_cell(cell)) != "":
                rows.setdefault(int(row_num), {})[letters] = value
    return workbook


def standard(text: str | None) -> str | None:
    return text and text.replace(" ", "").capitalize()


def header_fault(workbook: dict, sheet: str) -> str | None:
    headers = [standard(header) for header in workbook[sheet].get(1, {}).values()]
    if len(set(headers)) < len(headers):
        return "header_clash"
    return "missing_column" if set(HEADERS[sheet]) - set(headers) else None


def typed_rows(workbook: dict | None, sheet: str) -> dict[int, tuple]:
    """Return a standard sheet's rows cast to its schema and keyed by row number. Empty if it is missing or invalid."""
    return _rows(
        workbook, sheet, [field.dataType.simpleString() for field in SHEETS[sheet]]
    )


def text_rows(workbook: dict | None, sheet: str) -> dict[int, tuple]:
    return _rows(workbook, sheet, ["string"] * len(SHEETS[sheet]))


def _rows(workbook: dict | None, sheet: str, dtypes: list[str]) -> dict[int, tuple]:
    if not workbook or sheet not in workbook or header_fault(workbook, sheet):
        return {}
    letters_by_header = {
        standard(header): letters for letters, header in workbook[sheet][1].items()
    }
    columns = [
        (letters_by_header[header], dtype)
        for header, dtype in zip(HEADERS[sheet], dtypes)
    ]
    data_rows = {n: cells for n, cells in workbook[sheet].items() if n > 1}
    return {
        n: tuple(_cast_value(cells.get(col), dtype) for col, dtype in columns)
        for n, cells in data_rows.items()
    }


def _cast_value(value: object, dtype: str) -> object:
    if dtype == "date":
        return value if isinstance(value, date) else None
    if dtype == "string":
        if isinstance(value, Decimal):
            return f"{value.normalize():f}"
        return f"{value:%d.%m.%Y}" if isinstance(value, date) else value
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        value = Decimal(value)
    if not isinstance(value, Decimal):
        return None
    if dtype.startswith("decimal"):
        return value.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return int(value) if value == int(value) else None


def parse_age_bounds(age_group: str | None) -> tuple[int, int | None] | None:
    text = (age_group or "").replace(" ", "")
    if match := re.fullmatch("([0-9]+)-([0-9]+)", text):
        return int(match[1]), int(match[2])
    match = re.search("[0-9]+", text)
    return (
        (int(match[0]) + 1, None) if match and "+" in text and "-" not in text else None
    )


def expected_status(workbook: dict | None) -> str:
    if workbook is None:
        return "unreadable"
    if set(SHEETS) - set(workbook):
        return "missing_sheet"
    if errors := {header_fault(workbook, sheet) for sheet in SHEETS} - {None}:
        return min(errors)
    return (
        "ok"
        if all(
            parse_age_bounds(row[3])
            for row in typed_rows(workbook, "Kontingent").values()
        )
        else "bad_band"
    )


def expected_result_rows(workbook: dict | None) -> list[tuple]:
    """Compute a workbook's expected reconciliation rows using nested-loop joins."""
    if expected_status(workbook) != "ok":
        return []
    members, payments, fees = (
        list(typed_rows(workbook, sheet).values()) for sheet in SHEETS
    )

    def select_unique_key_rows(rows: list[tuple]) -> list[tuple]:
        counts = Counter(row[0] for row in rows)
        return [row for row in rows if counts[row[0]] == 1]

    def fill_null(value: object) -> object:
        return -1 if value is None else value

    result, payments = [], select_unique_key_rows(payments)
    for (
        member_id,
        first,
        last,
        raw_date,
        gender,
        registered_type,
        street,
        postcode,
        city,
    ) in select_unique_key_rows(members):
        match = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", raw_date or "")
        try:
            birth_date = date(int(match[3]), int(match[2]), int(match[1]))
        except (TypeError, ValueError):
            continue
        age = (AS_OF - birth_date).days // 365
        member_fields = (
            *map(standard, (first, last, gender, street)),
            fill_null(postcode),
            standard(city),
        )
        for _, amount, period, paid_date in [
            row for row in payments if fill_null(row[0]) == fill_null(member_id)
        ]:
            for expected_type, fee_period, fee, age_group in fees:
                lo, hi = parse_age_bounds(age_group)
                if (
                    fill_null(fee_period) == fill_null(period)
                    and lo <= age
                    and (hi is None or age <= hi)
                ):
                    types = standard(registered_type), standard(expected_type)
                    balance = fill_null(fee) - fill_null(amount)
                    prefix = (
                        paid_date,
                        fill_null(period),
                        fill_null(member_id),
                        birth_date,
                        age,
                        standard(age_group),
                    )
                    findings = (
                        None in types or types[0] != types[1],
                        fill_null(fee),
                        fill_null(amount),
                        balance != 0,
                    )
                    result.append((*prefix, *member_fields, *types, *findings, balance))
    return result
