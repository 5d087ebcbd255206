"""Validation checks for uploaded workbooks. ``blocks`` arguments are the output of ``decode_workbooks``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.functions.bands import parse_age_band
from duesbook.functions.text import clean_text
from duesbook.schemas import (
    FEE_SHEET,
    FEES,
    MEMBER_SHEET,
    PAYMENT_SHEET,
    SHEET_HEADERS,
    SHEETS,
    TEXT,
)
from duesbook.sources.exports import write_quarantine
from duesbook.sources.sheets import (
    cell_at,
    decode_uploads,
    header_position,
    has_missing_header,
    has_duplicate_header,
    parse_sheet,
)
from duesbook.sources.tables import write_table

OK = "ok"
_ROW_COUNTS = {
    "member_rows": MEMBER_SHEET,
    "payment_rows": PAYMENT_SHEET,
    "fee_rows": FEE_SHEET,
}


def validate_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    """Write the ``statuses`` table to ``folder`` and quarantine full rejected uploads, with status, in ``refused``."""
    statuses = write_table(
        compute_workbook_statuses(decode_uploads(uploads, SHEETS)), f"{folder}/statuses"
    )
    rejected = statuses.filter(F.col("status") != OK).select("workbook_id", "status")
    write_quarantine(uploads.join(rejected, "workbook_id"), f"{folder}/refused")
    return statuses


def compute_workbook_statuses(blocks: DataFrame) -> DataFrame:
    """Return each workbook's ``status`` (its first failed check, or ``ok``), with sheet row counts if it is valid."""
    sheet = F.col("sheet_name")
    band_position = header_position(SHEET_HEADERS["age_group"])
    age_groups = F.transform(
        "rows", lambda row: cell_at(row["kinds"], row["values"], band_position, TEXT)
    )
    has_invalid_band = (sheet == FEE_SHEET) & F.exists(
        age_groups, lambda text: ~parse_age_band(text).readable
    )
    status = (
        F.when(~F.bool_and("readable"), "unreadable")
        .when(
            F.count_if(sheet.isin(*SHEETS) & (F.col("block") == 0)) < len(SHEETS),
            "missing_sheet",
        )
        .when(F.bool_or(sheet.isin(*SHEETS) & has_duplicate_header()), "header_clash")
        .when(F.bool_or(_has_missing_column()), "missing_column")
        .when(F.bool_or(has_invalid_band), "bad_band")
        .otherwise(OK)
    )

    def count_rows(sheet_name: str) -> Column:
        return F.sum(F.when(sheet == sheet_name, F.size("rows")))

    statuses = blocks.groupBy("workbook_id").agg(
        status.alias("status"),
        *[
            count_rows(sheet_name).alias(column)
            for column, sheet_name in _ROW_COUNTS.items()
        ],
    )
    return statuses.withColumns(
        {column: F.when(F.col("status") == OK, F.col(column)) for column in _ROW_COUNTS}
    )


def parse_club_fees(blocks: DataFrame) -> DataFrame:
    """Return the raw rows of every fee sheet, with the age group's parsed bounds and ``readable`` flag."""
    return parse_sheet(blocks, FEE_SHEET, FEES).withColumns(
        parse_age_band("age_group")._asdict()
    )


def find_invalid_cells(blocks: DataFrame) -> DataFrame:
    """Return the cells in the required sheets that are read as null because they don't match their column's type."""

    def build_cell_errors(sheet: str, row: Column) -> Column:
        errors = []
        for field in SHEETS[sheet]:
            if field.dataType != TEXT:
                cell = (row["kinds"], row["values"], F.col(f"at_{field.name}"))
                header = F.lit(SHEET_HEADERS[field.name])
                content = cell_at(*cell, TEXT)
                error = F.struct(header.alias("header"), content.alias("content"))
                errors.append(F.when(cell_at(*cell, field.dataType).isNull(), error))
        return F.when(F.col("sheet_name") == sheet, F.array(*errors))

    non_text_columns = {
        field.name
        for schema in SHEETS.values()
        for field in schema
        if field.dataType != TEXT
    }
    positions = {
        f"at_{name}": header_position(SHEET_HEADERS[name])
        for name in sorted(non_text_columns)
    }
    valid_blocks = blocks.filter(~has_duplicate_header() & ~_has_missing_column())
    rows = valid_blocks.withColumns(positions).withColumn("row", F.explode("rows"))
    errors = F.coalesce(*[build_cell_errors(sheet, F.col("row")) for sheet in SHEETS])
    cells = rows.select("workbook_id", "sheet_name", "row.sheet_row", F.inline(errors))
    return cells.filter(F.col("content").isNotNull())


def profile_header_variants(blocks: DataFrame) -> DataFrame:
    """Return each sheet's raw headers with their normalized form, workbook count and collision count."""
    sheets = blocks.filter(F.col("block") == 0).withColumn(
        "standard", F.transform("headers", clean_text)
    )
    variants = sheets.withColumn(
        "raw_header", F.explode(F.array_distinct(F.array_compact("headers")))
    )
    has_collision = (
        F.size(F.filter("standard", lambda other: other == F.col("header"))) > 1
    )
    return (
        variants.withColumn("header", clean_text("raw_header"))
        .groupBy("sheet_name", "raw_header", "header")
        .agg(
            F.count("*").alias("workbook_count"),
            F.count_if(has_collision).alias("clash_count"),
        )
    )


def _has_missing_column() -> Column:
    """Check whether a block is missing a column of its sheet's schema. Null for sheets not in ``SHEETS``."""
    required = {
        sheet: [SHEET_HEADERS[name] for name in schema.names]
        for sheet, schema in SHEETS.items()
    }
    return F.coalesce(
        *[
            F.when(F.col("sheet_name") == sheet, has_missing_header(required[sheet]))
            for sheet in SHEETS
        ]
    )
