"""Spark expressions that convert between typed values and spreadsheet cells."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from duesbook.functions.text import exact_column
from duesbook.sources import xlsx

# Spreadsheet programs interpret serial numbers before March 1900 differently, so such dates are written as text.
_SERIAL_DATE_RANGE = (date(1900, 3, 1), date(9999, 12, 31))
_EXCEL_EPOCH = date(1899, 12, 30)


def cast_cell(
    kind: Column, value: Column, data_type: DataType, allow_text_dates: bool = False
) -> Column:
    """Cast a cell to ``data_type``, returning null if it is incompatible.

    Any cell can be cast to a string, with dates formatted as ``dd.mm.yyyy``. Numeric types also accept digit-only
    text. The date type requires a date cell, unless ``allow_text_dates`` is set to also accept ``yyyy-mm-dd`` text.
    """
    if isinstance(data_type, StringType):
        return F.when(
            kind == xlsx.DATE, F.concat_ws(".", F.reverse(F.split(value, "-")))
        ).otherwise(value)
    if isinstance(data_type, NumericType):
        numeric_kinds = (
            [xlsx.WHOLE]
            if isinstance(data_type, IntegralType)
            else [xlsx.WHOLE, xlsx.FRACTION]
        )
        is_compatible = kind.isin(numeric_kinds) | value.rlike(r"\A[0-9]+\z")
    elif isinstance(data_type, DateType):
        is_compatible = kind.isin(
            [xlsx.DATE, xlsx.TEXT] if allow_text_dates else [xlsx.DATE]
        )
    elif isinstance(data_type, BooleanType):
        is_compatible = kind == xlsx.BOOLEAN
    else:
        is_compatible = F.lit(True)
    return F.when(is_compatible, value).try_cast(data_type)


def render_row_xml(
    df: DataFrame, columns: Sequence[str], other_cells: Column | None = None
) -> Column:
    """Render ``columns`` as worksheet XML cells, omitting nulls.

    ``other_cells`` maps positions to the kind and value of raw cells that replace nulls or come after ``columns``.
    """
    letters = [F.lit(column_letters(position)) for position in range(len(columns))]
    cells = [
        _render_cell(exact_column(name), df.schema[name].dataType, ref)
        for name, ref in zip(columns, letters)
    ]
    if other_cells is None:
        return F.concat_ws("", *cells)

    def render_cell_at(position: Column) -> Column:
        return F.coalesce(
            F.get(F.array(*cells), position),
            _render_raw_cell(other_cells[position], _column_letters_expr(position)),
        )

    positions = F.array_sort(
        F.array_union(F.lit(list(range(len(cells)))), F.map_keys(other_cells))
    )
    merged_xml = F.array_join(F.transform(positions, render_cell_at), "")
    return F.when(F.size(other_cells) > 0, merged_xml).otherwise(
        F.concat_ws("", *cells)
    )


def _render_raw_cell(cell: Column, letters: Column) -> Column:
    kind, value = cell["kind"], cell["value"]
    typed_cells = [
        _render_cell(cast_cell(kind, value, dtype), dtype, letters)
        for dtype in (DateType(), BooleanType())
    ]
    numeric_cell = F.when(
        kind.isin(xlsx.WHOLE, xlsx.FRACTION),
        _render_cell(value, DecimalType(), letters),
    )
    return F.coalesce(
        numeric_cell, *typed_cells, _render_cell(value, StringType(), letters)
    )


def _render_cell(value: Column, data_type: DataType, letters: Column) -> Column:
    def render_element(prefix: str, content: Column, suffix: str) -> Column:
        opening_tags = F.concat_ws(
            "",
            F.lit('<c r="'),
            letters,
            F.lit(f'{xlsx.ROW_NUMBER_PLACEHOLDER}"{prefix}'),
        )
        return F.concat(opening_tags, content.cast("string"), F.lit(suffix + "</c>"))

    def render_value(content: Column, attributes: str = "") -> Column:
        return render_element(f"{attributes}><v>", content, "</v>")

    def render_text(content: Column) -> Column:
        return render_element(
            ' t="inlineStr"><is><t xml:space="preserve">', content, "</t></is>"
        )

    if isinstance(data_type, (FloatType, DoubleType)):
        return F.when(F.abs(value) == float("inf"), render_text(value)).when(
            ~F.isnan(value), render_value(value)
        )
    if isinstance(data_type, NumericType):
        return render_value(value)
    if isinstance(data_type, BooleanType):
        return render_value(value.cast("int"), ' t="b"')
    if isinstance(data_type, DateType):
        serial_date_cell = render_value(
            F.datediff(value, F.lit(_EXCEL_EPOCH)), f' s="{xlsx.DATE_STYLE}"'
        )
        return F.when(value.between(*_SERIAL_DATE_RANGE), serial_date_cell).otherwise(
            render_text(value)
        )
    escaped = value.cast("string")
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return render_text(escaped)


def column_letters(position: int) -> str:
    """Convert a zero-based ``position`` to spreadsheet column letters: A to Z, then AA and so on."""
    quotient, remainder = divmod(position, 26)
    return (column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _column_letters_expr(position: Column) -> Column:
    """Compute ``column_letters`` as a Spark expression. A sheet column has at most three letters."""
    letters = []
    for _ in range(3):
        letters.insert(0, F.when(position >= 0, F.char(ord("A") + position % 26)))
        position = F.floor(position / 26) - 1
    return F.concat_ws("", *letters)
