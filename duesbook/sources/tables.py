"""Read Parquet tables with schema enforcement and write them in overwrite mode."""

import hashlib
from collections.abc import Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duesbook import schemas
from duesbook.functions.text import exact_column
from duesbook.operators.standardize import normalize_headers, standardize_header
from duesbook.sources import files

# A backlog is processed in micro-batches of this size.
MAX_MICRO_BATCH_BYTES = 32 * 2**30


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str = "the input"
) -> DataFrame:
    """Select and cast the columns of ``schema``, in order. Raises ``ValueError`` if ``df`` is missing any."""
    existing_names = {name.lower() for name in df.columns}
    if missing := [name for name in schema.names if name.lower() not in existing_names]:
        raise ValueError(f"{source} lacks the column(s) {', '.join(missing)}")
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def with_standard_columns(
    df: DataFrame, schema: StructType, source: str = "the input"
) -> DataFrame:
    """Like ``conform_to_schema``, but also match Norwegian headers, ignore case and spacing, and keep extra columns."""
    aliases = {
        standardize_header(header): name
        for name in schema.names
        for header in (name, schemas.SHEET_HEADERS[name])
    }
    names = [
        aliases.get(header, name)
        for header, name in zip(normalize_headers(df).columns, df.columns)
    ]
    if duplicates := [name for name in schema.names if names.count(name) > 1]:
        raise ValueError(
            f"{source} has more than one column for {', '.join(duplicates)}"
        )
    if missing := [name for name in schema.names if name not in names]:
        raise ValueError(f"{source} lacks the column(s) {', '.join(missing)}")
    extra_columns = [exact_column(name) for name in names if name not in schema.names]
    return df.toDF(*names).select(
        *[F.col(field.name).cast(field.dataType) for field in schema], *extra_columns
    )


def content_digest(df: DataFrame) -> str:
    """Compute an order-independent digest of the rows. This scans the table."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
    return str(df.agg(F.coalesce(F.sum(row_hash), F.lit(0))).first()[0])


def source_digest(df: DataFrame) -> str:
    """Hash the query plan and its input files' paths, sizes and mtimes. Scans the rows only if there are no files."""
    if not (paths := sorted(df.inputFiles())):
        return content_digest(df)
    plan = df._jdf.queryExecution().analyzed().canonicalized().toString()
    file_stats = [
        files.get_size_and_mtime(df.sparkSession, unquote(path)) for path in paths
    ]
    return hashlib.sha256(repr((plan, paths, file_stats)).encode()).hexdigest()


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read and validate an input table. Passing the schema to the reader would fill missing columns with nulls."""
    return conform_to_schema(spark.read.parquet(path), schema, path)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or the files that arrive in a folder, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_MICRO_BATCH_BYTES)
    if files.is_file(spark, path):
        # The streaming file source only accepts folders and glob patterns.
        folder, _, name = files.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{name}}}"
    # By default, Spark would skip files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .to(schemas.build_schema(df.schema))
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).drop("id").to(schema).limit(0)


class Tables:
    """The association's tables in one folder, each a Parquet file or folder named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(
            self.spark, f"{self.folder}/{name}.parquet", schemas.TABLES[name]
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return read_stream(
            self.spark,
            f"{self.folder}/{name}.parquet",
            schemas.TABLES[name],
            files_per_batch,
        )

    @cached_property
    def members(self) -> DataFrame:
        return self.read("members")

    @cached_property
    def payments(self) -> DataFrame:
        return self.read("payments")

    @cached_property
    def fees(self) -> DataFrame:
        return self.read("fees")

    @cached_property
    def fee_drafts(self) -> DataFrame:
        return self.read("fee_drafts")

    @cached_property
    def workbooks(self) -> DataFrame:
        return self.read("workbooks")

    @cached_property
    def member_changes(self) -> DataFrame:
        return self.read("member_changes")

    @cached_property
    def payment_feed(self) -> DataFrame:
        return self.read("payment_feed")

    @cached_property
    def reviewed_pairs(self) -> DataFrame:
        return self.read("reviewed_pairs")
