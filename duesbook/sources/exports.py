"""Write tables as versioned workbook exports from the executors, and write quarantine output in any format."""

import math
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, count, groupby
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duesbook.runtime import materialize_with_metrics, scratch_scope
from duesbook.settings import EXPORT_ROWS_PER_TASK
from duesbook.sources import files, xlsx
from duesbook.sources.cells import column_letters, render_row_xml
from duesbook.sources.editions import get_current_version, new_edition
from duesbook.sources.sheets import (
    decode_workbooks,
    has_missing_header,
    has_duplicate_header,
    parse_sheet,
)
from duesbook.sources.workbook_files import read_workbook_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keeps a sheet with long text values within the size limit of a non-ZIP64 entry.
_MAX_SHEET_CHARACTERS = 2**28


def write_quarantine(
    df: DataFrame, path: str, fmt: str = "parquet", skip_if_empty: bool = False
) -> DataFrame:
    """Overwrite the quarantine at ``path`` with the rejected rows and return the stored rows.

    ``fmt`` is ``xlsx`` or any Spark file format. With ``skip_if_empty``, an empty DataFrame isn't written,
    so any existing data at ``path`` is left unchanged.
    """
    if fmt == "xlsx":
        require_workbook_name(path)
    if skip_if_empty and df.isEmpty():
        return df.limit(0)
    if fmt == "xlsx":
        write_workbooks(df, path)
        return read_workbooks(df.sparkSession, path, df.schema)
    # The default CSV options would lose whitespace and line breaks that a reviewer needs to see.
    csv_options = dict(
        header=True,
        multiLine=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    options = csv_options if fmt == "csv" else {}
    df.write.mode("overwrite").format(fmt).options(**options).save(path)
    return (
        df.sparkSession.read.schema(df.schema).format(fmt).options(**options).load(path)
    )


def write_workbooks(df: DataFrame, path: str, max_rows: int = xlsx.MAX_ROWS) -> str:
    """Export ``df`` to the folder ``path``, which must end in ``.xlsx``, and return the new version's folder."""
    require_workbook_name(path)
    with new_edition(df.sparkSession, path) as folder:
        write_parts(df, folder, max_rows)
    return folder


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest version that ``write_workbooks`` wrote to ``path``. Empty strings are read as null."""
    return read_parts(spark, get_current_version(spark, path), schema)


def require_workbook_name(path: str) -> None:
    if not path.endswith(".xlsx"):
        raise ValueError(f"the name of a workbook export must end in '.xlsx': {path}")


@scratch_scope()
def write_parts(
    df: DataFrame,
    folder: str,
    max_rows: int = xlsx.MAX_ROWS,
    skip_if_empty: bool = False,
) -> None:
    """Write ``df`` as workbooks in a new folder.

    The rows are materialized and counted first. A small or empty table produces a single workbook. A large one is
    written from the materialized splits, so row order is deterministic across task retries.
    """
    spark = df.sparkSession
    materialized_df, metrics = materialize_with_metrics(df, rows=F.count("*"))
    if metrics["rows"]:
        num_tasks = math.ceil(metrics["rows"] / EXPORT_ROWS_PER_TASK.of(spark))
        cells_df = materialized_df.select(
            render_row_xml(materialized_df, df.columns)
        ).coalesce(num_tasks)
    elif skip_if_empty:
        return
    else:
        cells_df = spark.range(1).select(F.lit(None).cast("string"))
    write_lines(
        cells_df.toDF("cells").withColumn("file", F.lit("")),
        folder,
        df.columns,
        max_rows,
    )


def read_parts(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the workbooks that ``write_parts`` wrote to ``folder``. A corrupt file or header mismatch fails the job."""
    blocks = decode_workbooks(
        read_workbook_files(spark, folder), [xlsx.SHEET_NAME], empty_rows=True
    )
    is_valid = F.col("readable") & (
        F.col("sheet_name").isNull()
        | ~(has_duplicate_header() | has_missing_header(schema.names))
    )
    error = F.raise_error(
        F.format_string("%s is damaged or has other columns", "workbook_id")
    )
    blocks = blocks.withColumn(
        "sheet_name", F.when(is_valid, F.col("sheet_name")).otherwise(error)
    )
    parsed_df = parse_sheet(
        blocks, xlsx.SHEET_NAME, schema, headers={}, text_dates=True
    )
    return parsed_df.toDF("_workbook", "_row", *schema.names).drop("_workbook", "_row")


def write_lines(
    lines_df: DataFrame,
    folder: str,
    headers: Sequence[str],
    max_rows: int = xlsx.MAX_ROWS,
) -> int:
    """Write ``headers`` and the rendered rows to workbooks under ``folder``, and return the number of files.

    ``lines_df`` has a ``file`` name without extension and the ``cells`` of one row. A null ``cells`` creates the file
    without adding a row. If ``other_headers`` is present, its value on a file's first line is appended to ``headers``.
    A file's lines must be contiguous within one partition and deterministically ordered. An empty file name selects
    a per-partition file. Rows beyond ``max_rows``, header included, roll over to ``<file>-2.xlsx`` and so on.
    """
    if not 2 <= max_rows <= xlsx.MAX_ROWS or len(headers) > xlsx.MAX_COLUMNS:
        raise ValueError(
            f"a sheet holds 2 to {xlsx.MAX_ROWS} rows and up to {xlsx.MAX_COLUMNS} columns"
        )
    write = partial(
        _write_files,
        uri=files.arrow_uri(lines_df.sparkSession, folder),
        headers=headers,
        max_rows=max_rows,
    )
    other_headers = (
        "other_headers"
        if "other_headers" in lines_df.columns
        else F.lit(None).cast("array<string>")
    )
    return (
        lines_df.select("file", "cells", other_headers)
        .mapInArrow(write, "file string")
        .count()
    )


def _render_header_cells(names: Sequence[str]) -> str:
    template = '<c r="{}1" t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>'
    return "".join(
        template.format(column_letters(index), escape(name))
        for index, name in enumerate(names)
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], uri: str, headers: Sequence[str], max_rows: int
) -> Iterator[pa.RecordBatch]:
    storage, folder = FileSystem.from_uri(uri)
    lines = (line for batch in batches for line in zip(*batch.to_pydict().values()))
    written_paths = []
    for name, group in groupby(lines, lambda line: line[0]):
        name, first_line = name or f"part-{TaskContext.get().partitionId():05d}", next(
            group
        )
        header = _render_header_cells([*headers, *(first_line[2] or [])])
        rows = (
            cells for _, cells, _ in chain([first_line], group) if cells is not None
        )
        for file_number, sheet_rows in enumerate(
            _split_into_sheets(rows, max_rows - 1), 1
        ):
            path = (
                f"{folder}/{name}.xlsx"
                if file_number == 1
                else f"{folder}/{name}-{file_number}.xlsx"
            )
            _publish(storage, path, xlsx.write_sheet(chain([header], sheet_rows)))
            written_paths.append(path)
    yield pa.record_batch({"file": pa.array(written_paths, pa.string())})


def _split_into_sheets(rows: Iterator[str], max_rows: int) -> Iterator[Iterator[str]]:
    """Split ``rows`` into one or more chunks that each fit a sheet. Exhaust each chunk before requesting the next."""
    next_row = next(rows, None)

    def iter_chunk() -> Iterator[str]:
        nonlocal next_row
        char_count = 0
        for row_count in count():
            if (
                next_row is None
                or row_count == max_rows
                or char_count > _MAX_SHEET_CHARACTERS
            ):
                return
            yield next_row
            char_count += len(next_row)
            next_row = next(rows, None)

    yield iter_chunk()
    while next_row is not None:
        yield iter_chunk()


def _publish(storage: FileSystem, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and rename it, so an executor failure can't leave a partial workbook."""
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
    storage.create_dir(parent)
    with storage.open_output_stream(temp_path) as stream:
        stream.write(content)
    storage.move(temp_path, path)
