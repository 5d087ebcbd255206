"""Low-level XLSX parsing and serialization, which Spark has no built-in support for.

This code runs inside tasks. Header matching, cell casting and row rendering are done with Spark expressions.
"""

import io
import posixpath
import re
import zlib
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from functools import cache, reduce
from lzma import LZMAError
from math import floor
from xml.etree import ElementTree
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile

# Single-character codes for each kind of cell.
EMPTY = " "
TEXT = "t"
WHOLE = "w"
FRACTION = "f"
DATE = "d"
BOOLEAN = "b"

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Exceptions that the zip and XML readers raise for truncated, encrypted or non-workbook files.
_PARSE_ERRORS = (
    BadZipFile,
    zlib.error,
    LZMAError,
    OSError,
    EOFError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
)

# IDs of the built-in number formats that display a date.
_DATE_FORMATS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED = re.compile("_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
_NEEDS_ESCAPE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4})")

Row = tuple[int, str, list[str | None]]


class CorruptWorkbookError(Exception):
    """Raised when a file can't be parsed as a workbook. The message gives the cause."""


@contextmanager
def _wrap_parse_errors() -> Iterator[None]:
    try:
        yield
    except _PARSE_ERRORS as error:
        raise CorruptWorkbookError(f"{type(error).__name__}: {error}") from error


def read_sheets(
    data: bytes, wanted: Collection[str] | None = None
) -> Iterator[tuple[str, Iterator[Row]]]:
    """Yield each sheet's name and rows. A row is a tuple of row number, cell kinds and cell values as strings.

    Both the sheet and row iterators raise ``CorruptWorkbookError`` when they hit a parse error.
    """

    def iter_rows(part: str) -> Iterator[Row]:
        with _wrap_parse_errors():
            yield from cell_reader.rows(_iter_children(archive, part, "*/{*}sheetData"))

    with _wrap_parse_errors(), ZipFile(io.BytesIO(data)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        cell_reader = _CellReader(archive, parts, workbook)
        sheets = {
            sheet["name"]: parts[sheet["id"]]
            for sheet in map(_attributes, workbook.iterfind("{*}sheets/*"))
        }
        for name, part in sheets.items():
            if wanted is None or name in wanted:
                yield name, iter_rows(part)


def _attributes(element: ElementTree.Element) -> dict[str, str]:
    """Return an element's attributes without namespaces, which differ between Strict and Transitional OOXML."""
    return {name.rpartition("}")[2]: value for name, value in element.items()}


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the parts that ``part`` references, keyed by both relationship ID and relationship type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return targets


class _CellReader:
    """Resolves cells against their workbook's shared strings, styles and date system."""

    def __init__(
        self, archive: ZipFile, parts: dict[str, str], workbook: ElementTree.Element
    ):
        if not workbook.tag.endswith("workbook"):
            raise ValueError(f"{workbook.tag} is not a workbook")
        tags = [
            workbook.tag.removesuffix("workbook") + name
            for name in ("v", "is", "t", "r")
        ]
        self.value_tag, self.inline_tag, self.text_tag, self.run_tag = tags
        self.from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        shared_strings = (
            _iter_children(archive, parts["sharedStrings"], "*")
            if "sharedStrings" in parts
            else []
        )
        self.strings = [self._text(item) for item in shared_strings]

        styles = ElementTree.fromstring(
            archive.read(parts["styles"]) if "styles" in parts else "<none/>"
        )
        is_date_format = {str(format_id): True for format_id in _DATE_FORMATS}
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
            is_date_format[custom_format.get("numFmtId")] = bool(
                re.search("[dy]|mmm", format_code, re.IGNORECASE)
            )
        cell_formats = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        self.date_styles = {
            str(index)
            for index, style in cell_formats
            if is_date_format.get(style.get("numFmtId"))
        }

    def rows(self, elements: Iterable[ElementTree.Element]) -> Iterator[Row]:
        row_number, column_index = 0, cache(_column_index)
        for row in elements:
            row_number = int(row.get("r", row_number + 1))
            kinds = ""
            values = []
            for cell in row:
                if letters := cell.get("r", "").rstrip("0123456789"):
                    if num_skipped := column_index(letters) - len(values):
                        if num_skipped < 0:
                            raise ValueError("a row's cells are out of order")
                        kinds = kinds + EMPTY * num_skipped
                        values = values + [None] * num_skipped
                kind, value = self._content(cell)
                kinds += kind
                values.append(value)
            if not 1 <= row_number <= MAX_ROWS:
                raise ValueError("a row lies outside the sheet")
            kinds = kinds.rstrip(EMPTY)
            yield row_number, kinds, values[: len(kinds)]

    def _content(self, cell: ElementTree.Element) -> tuple[str, str | None]:
        """Return a cell's kind and stored value."""
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self.inline_tag)
            value = None if item is None else self._text(item)
        elif value := cell.findtext(self.value_tag):
            if cell_type == "n":
                return self._number(value, cell.get("s", "0") in self.date_styles)
            if cell_type == "d":
                return DATE, value.partition("T")[0]
            if cell_type == "b":
                return BOOLEAN, "TRUE" if value in ("1", "true") else "FALSE"
            value = self.strings[int(value)] if cell_type == "s" else _unescape(value)
        return (TEXT, value) if value else (EMPTY, None)

    def _text(self, item: ElementTree.Element) -> str:
        """Extract plain or rich text, excluding phonetic guides."""
        text = item.findtext(self.text_tag, "")
        for run in item.findall(self.run_tag):
            text += run.findtext(self.text_tag, "")
        return _unescape(text)

    def _number(self, value: str, is_date: bool) -> tuple[str, str]:
        """Return a numeric cell's kind and value, as an ISO date or in its shortest decimal form."""
        try:
            if is_date:
                return DATE, self._day(floor(float(value)))
            if value.lstrip("-").isdecimal():
                return WHOLE, str(int(value))
            number = Decimal(repr(float(value)))
            return (
                (WHOLE, str(int(number)))
                if number == int(number)
                else (FRACTION, f"{number:f}")
            )
        except (ValueError, OverflowError):
            return TEXT, value

    def _day(self, serial: int) -> str:
        if self.from_1904:
            return (date(1904, 1, 1) + timedelta(serial)).isoformat()
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        if serial == 60:
            return "1900-02-29"
        return (
            date(1899, 12, 31 if 0 < serial < 60 else 30) + timedelta(serial)
        ).isoformat()


def _iter_children(
    archive: ZipFile, part: str, parent_xpath: str
) -> Iterator[ElementTree.Element]:
    """Parse a large part incrementally, yielding the children of ``parent_xpath`` and freeing them once consumed."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(2**16):
            parser.feed(chunk)
            children = next(document.iterfind(parent_xpath), [])
            yield from children[:-1]
            del children[:-1]
    parser.close()
    yield from next(document.iterfind(parent_xpath), [])


def _column_index(letters: str) -> int:
    index = (
        reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)
        - 1
    )
    if not 0 <= index < MAX_COLUMNS:
        raise ValueError("a cell lies outside the sheet")
    return index


def _unescape(text: str) -> str:
    return (
        _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


# Placeholder for the row number in rendered cells. It can't collide with cell text, where "<" is escaped.
ROW_NUMBER_PLACEHOLDER = "<#>"
DATE_STYLE = 1
SHEET_NAME = "Sheet1"

# The static parts of a workbook with one sheet and one date style, as specified by ECMA-376.
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">
        <Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Default Extension="xml" ContentType="application/xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE_PREFIX}.styles+xml"/>
        <Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE_PREFIX}.worksheet+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
        <sheets><sheet name="{SHEET_NAME}" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN_NS}">
        <fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
        <fills count="1"><fill><patternFill patternType="none"/></fill></fills>
        <borders count="1"><border/></borders>
        <cellStyleXfs count="1"><xf numFmtId="0"/></cellStyleXfs>
        <cellXfs count="2"><xf numFmtId="0" xfId="0"/><xf numFmtId="14" xfId="0" applyNumberFormat="1"/>
        </cellXfs></styleSheet>""",
}
_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'


def write_sheet(rows: Iterable[str]) -> bytes:
    """Serialize ``rows``, each a string of rendered cell XML, into a single-sheet workbook."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, compresslevel=3) as archive:
        for name, xml in _FIXED_PARTS.items():
            archive.writestr(name, _DECLARATION + xml)
        with io.TextIOWrapper(
            archive.open("xl/worksheets/sheet1.xml", "w"), "utf-8", newline=""
        ) as sheet:
            sheet.write(f'{_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>')
            for row_number, cells in enumerate(rows, 1):
                escaped = _NEEDS_ESCAPE.sub(
                    lambda match: f"_x{ord(match[0]):04X}_", cells
                )
                sheet.write(
                    f'<row r="{row_number}">{escaped.replace(ROW_NUMBER_PLACEHOLDER, str(row_number))}</row>'
                )
            sheet.write("</sheetData></worksheet>")
    return buffer.getvalue()
