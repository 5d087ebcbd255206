"""Read sheets from any number of workbooks.

``decode_workbooks`` decodes files into *blocks*, each holding a sheet's headers and a bounded chunk of its rows.
All later steps are Spark expressions over the blocks, and building a typed table requires no shuffle.
"""

import sys
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from duesbook.functions.text import clean_text, comparable
from duesbook.runtime import has_split_per_core, materialize
from duesbook.schemas import BOOLEAN, INT, SHEET_HEADERS, TEXT, build_schema
from duesbook.sources import xlsx
from duesbook.sources.cells import cast_cell
from duesbook.sources.workbook_files import read_workbook_files

# Pickle these modules by value so the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 2_000
ARROW_BATCH_BYTES = 2**20
# Limit on how much of a decoded workbook a task buffers in memory.
HELD_BYTES = 2**26

# Each workbook also emits one block with a null sheet name, so unreadable or sheetless workbooks still appear.
_BLOCK_SCHEMA = build_schema(
    readable=BOOLEAN,
    fault=TEXT,
    sheet_name=TEXT,
    block=INT,
    headers=ArrayType(TEXT),
    rows=ArrayType(build_schema(sheet_row=INT, kinds=TEXT, values=ArrayType(TEXT))),
)


def scan_sheet(
    spark: SparkSession,
    path: str,
    sheet: str,
    schema: StructType | None = None,
    headers: Mapping[str, str] = SHEET_HEADERS,
) -> DataFrame:
    """Read one sheet from every workbook at a file path, folder or glob. See ``parse_sheet`` for the output.

    Without a schema, returns all rows and all columns that have a header, inferring each type from all of the column's
    cells. A column is null for sheets that lack it, and duplicate headers get the suffixes ``.1``, ``.2`` and so on.
    Use ``find_skipped_workbooks`` to see which files were skipped and why.
    """
    blocks = decode_workbooks(read_workbook_files(spark, path), [sheet])
    if schema is not None:
        return parse_sheet(blocks, sheet, schema, headers)
    blocks = materialize(blocks.withColumn("headers", _disambiguate_headers()))
    schema = infer_schema(blocks, sheet)
    return _typed_rows(blocks.where(F.col("sheet_name") == sheet), schema, schema.names)


def find_skipped_workbooks(
    spark: SparkSession,
    path: str,
    sheet: str,
    schema: StructType | None = None,
    headers: Mapping[str, str] = SHEET_HEADERS,
) -> DataFrame:
    """Return the workbooks that ``scan_sheet`` skips, with a ``reason`` and, if unreadable, the error in ``fault``."""
    is_target_sheet = F.col("sheet_name") == sheet
    reason = F.when(~F.bool_and("readable"), "unreadable").when(
        F.count_if(is_target_sheet) == 0, "missing_sheet"
    )
    if schema is not None:
        reason = reason.when(
            F.bool_or(is_target_sheet & has_duplicate_header()), "header_clash"
        )
        required_headers = [headers.get(name, name) for name in schema.names]
        reason = reason.when(
            F.bool_or(is_target_sheet & has_missing_header(required_headers)),
            "missing_column",
        )
    blocks = decode_workbooks(read_workbook_files(spark, path), [sheet])
    status_df = blocks.groupBy("workbook_id").agg(
        reason.alias("reason"), F.max("fault").alias("fault")
    )
    return status_df.where(F.col("reason").isNotNull())


def decode_uploads(
    uploads: DataFrame, sheets: Collection[str] | None = None
) -> DataFrame:
    """Run ``decode_workbooks`` on a table of files, repartitioning only if it has too few splits to use every core."""
    if not has_split_per_core(uploads):
        uploads = uploads.repartition(
            uploads.sparkSession.sparkContext.defaultParallelism, "workbook_id"
        )
    return decode_workbooks(uploads, sheets)


def decode_workbooks(
    workbooks: DataFrame,
    sheets: Collection[str] | None = None,
    empty_rows: bool = False,
) -> DataFrame:
    """Decode rows of ``workbook_id`` and ``file_bytes`` into blocks for the given sheets (all by default).

    Rows with no values are dropped unless ``empty_rows`` is set.
    """
    schema = build_schema(workbooks.select("workbook_id").schema, _BLOCK_SCHEMA)
    decoder = _Decoder(
        None if sheets is None else set(sheets), empty_rows, to_arrow_schema(schema)
    )
    return workbooks.select("workbook_id", "file_bytes").mapInArrow(
        decoder.decode, schema
    )


@dataclass
class _Decoder:
    sheets: set[str] | None
    empty_rows: bool
    schema: pa.Schema

    def decode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for workbook_id, data in zip(*batch.columns):
                for block in self._blocks(workbook_id.as_py(), data.as_py() or b""):
                    buffer.append(block)
                    buffered_bytes += block.get_total_buffer_size()
                    if buffered_bytes >= ARROW_BATCH_BYTES:
                        yield pa.concat_batches(buffer)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    def _blocks(self, workbook_id: object, data: bytes) -> Iterator[pa.RecordBatch]:
        """Yield all blocks of a workbook.

        A corrupt workbook must produce no rows, so none are emitted until parsing finishes. Blocks that didn't fit
        in the buffer are decoded again in a second pass.
        """

        def build_block(readable: bool = True, **columns) -> pa.RecordBatch:
            record = dict(workbook_id=workbook_id, readable=readable, **columns)
            return pa.RecordBatch.from_pylist([record], self.schema)

        buffer, buffered_bytes = [], 0
        try:
            for columns in self._contents(data):
                if buffered_bytes <= HELD_BYTES:
                    buffer.append(build_block(**columns))
                    buffered_bytes += buffer[-1].get_total_buffer_size()
        except xlsx.CorruptWorkbookError as error:
            yield build_block(readable=False, fault=str(error))
            return
        yield build_block()
        yield from buffer
        if buffered_bytes > HELD_BYTES:
            yield from (
                build_block(**columns)
                for columns in islice(self._contents(data), len(buffer), None)
            )

    def _contents(self, data: bytes) -> Iterator[dict]:
        for name, rows in xlsx.read_sheets(data, self.sheets):
            for block_index, (headers, chunk) in enumerate(self._runs(rows)):
                yield dict(
                    sheet_name=name, block=block_index, headers=headers, rows=chunk
                )

    def _runs(
        self, rows: Iterable[xlsx.Row]
    ) -> Iterator[tuple[list[str | None], list[xlsx.Row]]]:
        """Yield a sheet's headers with each chunk of its data rows. Always yields at least one chunk."""
        headers, chunk = [], []
        for row_number, kinds, values in rows:
            if row_number == 1:
                headers = [
                    value if kind == xlsx.TEXT else None
                    for kind, value in zip(kinds, values)
                ]
            elif kinds or self.empty_rows:
                if len(chunk) == BLOCK_ROWS:
                    yield headers, chunk
                    chunk = []
                chunk.append(
                    (row_number, kinds[: len(headers)], values[: len(headers)])
                )
        yield headers, chunk


def parse_sheet(
    blocks: DataFrame,
    sheet: str,
    schema: StructType,
    headers: Mapping[str, str] = SHEET_HEADERS,
    text_dates: bool = False,
    whole_rows: bool = False,
) -> DataFrame:
    """Parse one sheet into rows of ``workbook_id``, ``sheet_row`` and the columns of ``schema``.

    Each column is matched by its entry in ``headers``, falling back to its own name, regardless of position, case
    and whitespace. A sheet with a missing column or any duplicate header produces no rows.

    ``whole_rows`` also preserves data that doesn't fit the schema. ``other_headers`` lists the sheet's extra headers.
    ``other_cells`` holds the kind and value of cells that are in those columns or failed to cast, keyed by position
    in the schema columns followed by the extra headers.
    """
    required_headers = [headers.get(name, name) for name in schema.names]
    valid_blocks = blocks.where(
        (F.col("sheet_name") == sheet)
        & ~has_duplicate_header()
        & ~has_missing_header(required_headers)
    )
    return _typed_rows(valid_blocks, schema, required_headers, text_dates, whole_rows)


def _typed_rows(
    blocks: DataFrame,
    schema: StructType,
    wanted: list[str],
    text_dates: bool = False,
    whole_rows: bool = False,
) -> DataFrame:
    kinds, values = F.col("kinds"), F.col("values")
    positions = {
        f"at_{index}": F.nullif(header_position(header), F.lit(0))
        for index, header in enumerate(wanted)
    }
    typed_values = [
        cell_at(kinds, values, F.col(pos), field.dataType, text_dates)
        for pos, field in zip(positions, schema)
    ]
    columns = [value.alias(name) for value, name in zip(typed_values, schema.names)]
    indexed_df = blocks.withColumns(positions)
    if whole_rows:

        def build_entry(output_index: Column, pos: Column) -> Column:
            cell = F.struct(
                F.substr(kinds, pos, F.lit(1)).alias("kind"),
                F.get(values, pos - 1).alias("value"),
            )
            return F.when(
                F.get(values, pos - 1).isNotNull(),
                F.struct(output_index.alias("position"), cell.alias("cell")),
            )

        header_positions = F.array_compact(
            F.transform(_header_keys(), lambda key, i: F.when(key != "", i + 1))
        )
        indexed_df = indexed_df.withColumn(
            "others", F.array_except(header_positions, F.array(*positions))
        )
        indexed_df = indexed_df.withColumn(
            "other_headers",
            F.transform("others", lambda pos: F.element_at("headers", pos)),
        )
        failed_casts = [
            F.when(value.isNull(), build_entry(F.lit(index), F.col(pos)))
            for index, (pos, value) in enumerate(zip(positions, typed_values))
            if schema[index].dataType != TEXT
        ]
        entries = F.concat(
            F.array(*failed_casts),
            F.transform("others", lambda pos, i: build_entry(len(wanted) + i, pos)),
        )
        columns += [
            "other_headers",
            F.map_from_entries(F.array_compact(entries)).alias("other_cells"),
        ]
    return indexed_df.select("*", F.inline("rows")).select(
        "workbook_id", "sheet_row", *columns
    )


def cell_at(
    kinds: Column,
    values: Column,
    position: Column,
    data_type: DataType,
    text_dates: bool = False,
) -> Column:
    """Return a row's cell at the given ``header_position``, cast to ``data_type``."""
    return cast_cell(
        F.substr(kinds, position, F.lit(1)),
        F.get(values, position - 1),
        data_type,
        text_dates,
    )


def header_position(header: str) -> Column:
    """Return the 1-based position of ``header`` in a block's sheet, or 0 if it is missing."""
    return F.array_position(_header_keys(), comparable(F.lit(header))).cast("int")


def has_missing_header(headers: Collection[str]) -> Column:
    """Check whether a block's sheet is missing any of ``headers``."""
    required_keys = F.array(*[comparable(F.lit(header)) for header in headers])
    return F.size(F.array_except(required_keys, _header_keys())) > 0


def has_duplicate_header() -> Column:
    """Check whether a block's sheet has duplicate headers, ignoring blank ones."""
    keys = F.filter(_header_keys(), lambda key: key != "")
    return F.size(F.array_distinct(keys)) < F.size(keys)


def _header_keys() -> Column:
    return F.transform("headers", comparable)


def _disambiguate_headers() -> Column:
    """Return a block's headers with a numeric suffix appended to each duplicate."""

    def add_suffix(header: Column, i: Column) -> Column:
        prior_count = F.size(
            F.filter(
                F.slice(_header_keys(), 1, i),
                lambda key: (key != "") & (key == comparable(header)),
            )
        )
        return F.when(prior_count > 0, F.concat_ws(".", header, prior_count)).otherwise(
            header
        )

    return F.when(has_duplicate_header(), F.transform("headers", add_suffix)).otherwise(
        F.col("headers")
    )


def profile_columns(blocks: DataFrame) -> DataFrame:
    """Count cells by kind and infer the narrowest type for each sheet name and standardised header.

    ``position`` is the leftmost index at which the column appears.
    """
    columns_df = blocks.select("sheet_name", "headers", "rows.kinds").select(
        "*",
        F.posexplode(F.transform("headers", clean_text)).alias("position", "header"),
    )
    kind_codes = F.array_join(
        F.transform(
            "kinds", lambda row: F.substr(row, F.col("position") + 1, F.lit(1))
        ),
        "",
    )

    def count_cells(*kinds: str) -> Column:
        return F.sum(F.regexp_count("letters", F.lit("|".join(kinds))))

    dates, integers, fractions, texts = map(
        F.col, ["date_cells", "whole_cells", "fraction_cells", "text_cells"]
    )
    inferred_type = (
        F.when((dates > 0) & (integers + fractions + texts == 0), "date")
        .when((integers > 0) & (dates + fractions + texts == 0), "bigint")
        .when((fractions > 0) & (dates + texts == 0), "double")
        .otherwise("string")
    )
    return (
        columns_df.where(F.col("header") != "")
        .withColumn("letters", kind_codes)
        .groupBy("sheet_name", "header")
        .agg(
            count_cells(xlsx.DATE).alias("date_cells"),
            count_cells(xlsx.WHOLE).alias("whole_cells"),
            count_cells(xlsx.FRACTION).alias("fraction_cells"),
            count_cells(xlsx.TEXT, xlsx.BOOLEAN).alias("text_cells"),
            F.min("position").alias("position"),
        )
        .withColumn("inferred_type", inferred_type)
    )


def infer_schema(blocks: DataFrame, sheet: str) -> StructType:
    """Infer the merged schema of all sheets named ``sheet``. Raises ``ValueError`` above the sheet column limit."""
    blocks = blocks.where(F.col("sheet_name") == sheet)
    if blocks.isEmpty():
        raise ValueError(f"no readable workbook has a sheet named {sheet!r}")
    profiles_df = (
        profile_columns(blocks)
        .orderBy("position", "header")
        .select("header", "inferred_type")
    )
    columns = profiles_df.limit(xlsx.MAX_COLUMNS + 1).collect()
    if len(columns) > xlsx.MAX_COLUMNS:
        raise ValueError(
            f"the sheets named {sheet!r} have over {xlsx.MAX_COLUMNS} different headers; give a schema"
        )
    return StructType(
        [
            StructField(header, DataType.fromDDL(type_name))
            for header, type_name in columns
        ]
    )
