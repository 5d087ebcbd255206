"""Load a folder's workbook files into a DataFrame, including those that Spark's file listing skips."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.runtime import create_scratch_folder
from duesbook.sources import editions, files

_HIDDEN = re.compile("(^|/)[_.]")
_GLOB_SYMBOL = re.compile(r"[\\*?\[\]{}]")


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``.xlsx`` file under a path or glob as ``file_bytes``, with its relative path as ``workbook_id``.

    Only the current version of an export is read. Spark skips empty files and hidden files (names starting with ``_``
    or a dot), so empty files are added from the listing and hidden files are read from copies in scratch space.
    """
    sizes = files.list_file_sizes(spark, path)
    if not sizes and not files.exists(spark, path):
        raise ValueError(f"there is nothing at {path}")
    root = files.qualify_path(spark, path)
    while not files.exists(spark, f"{root}/") or files.is_file(spark, f"{root}/"):
        root = root.rpartition("/")[0]

    visible, hidden, empty = [], [], []
    for file_path in filter(_is_workbook, editions.filter_current_version_files(sizes)):
        name = file_path[len(root) + 1 :]
        (
            empty
            if not sizes[file_path]
            else hidden if _HIDDEN.search(name) else visible
        ).append(name)
    if visible and len(visible) == sum(map(_is_workbook, sizes)):
        return _load(spark, root, [path])

    columns = {
        "workbook_id": pa.array(empty, pa.string()),
        "file_bytes": pa.array([b""] * len(empty), pa.binary()),
    }
    df = spark.createDataFrame(pa.table(columns))
    if visible:
        df = df.union(
            _load(
                spark,
                root,
                [_GLOB_SYMBOL.sub(r"\\\g<0>", f"{root}/{name}") for name in visible],
            )
        )
    if hidden:
        scratch_folder = files.qualify_path(spark, create_scratch_folder(spark))
        for name in hidden:
            files.copy(
                spark, f"{root}/{name}", f"{scratch_folder}/x{name.replace('/', '/x')}"
            )
        original_id = F.regexp_replace("workbook_id", "(^|/)x", "$1")
        df = df.union(
            _load(spark, scratch_folder, [scratch_folder]).withColumn(
                "workbook_id", original_id
            )
        )
    return df


def _is_workbook(path: str) -> bool:
    return path.lower().endswith(".xlsx")


def _load(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.[xX][lL][sS][xX]"
    )
    relative_path = F.substr("path", F.lit(len(root) + 2))
    return reader.load(paths).select(
        relative_path.alias("workbook_id"), F.col("content").alias("file_bytes")
    )
