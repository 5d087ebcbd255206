"""Incrementally updated Parquet tables, where each batch writes only its changes.

Each batch is a ``batch=<number>`` folder that is committed once Spark writes its success marker. A job that fails
midway therefore has no visible effect, and retrying a numbered batch is idempotent. Batch 0 is reserved for the
initial load. A table supports one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duesbook.operators.joins import lookup_join, bloom_filter_by_keys
from duesbook.operators.keys import Key, key_columns
from duesbook.runtime import is_small, materialize, source_bytes
from duesbook.schemas import BOOLEAN, INT, LONG, build_schema
from duesbook.settings import STORED_BUCKET_BYTES
from duesbook.sources import files
from duesbook.sources.tables import conform_to_schema, empty_table

MAX_BUCKETS = 2**16
# Spark's default size estimate for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1


class AppendLog:
    """An append-only table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        """Write ``rows`` as ``batch`` (by default the next one) unless already committed, and return its number."""
        batch = self.next_batch() if batch is None else batch
        if not self.has(batch):
            writer = (
                conform_to_schema(rows, self.schema)
                .write.mode("overwrite")
                .partitionBy(*self.partition_by)
            )
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.option("partitionOverwriteMode", "static").parquet(
                self._folder(batch)
            )
        return batch

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those numbered below ``before``."""
        return self.read_numbered(self.batches(before)).drop("batch")

    def read_batch(self, batch: int) -> DataFrame:
        """Read one batch. The result is empty if the batch is not committed."""
        return self.read_numbered([batch] if self.has(batch) else []).drop("batch")

    def read_numbered(self, batches: Sequence[int]) -> DataFrame:
        """Read the given committed batches, including the ``batch`` partition column."""
        read_schema = build_schema(self.schema, batch=LONG)
        if not batches:
            return empty_table(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batches)).to(read_schema)

    def batches(self, before: int | None = None, after: int = -1) -> list[int]:
        """List the committed batch numbers between ``after`` and ``before``, both exclusive."""
        numbers = [
            batch
            for batch in files.list_folder_numbers(self.spark, self.path, "batch=")
            if batch > after
        ]
        return [
            batch
            for batch in numbers
            if (before is None or batch < before) and self.has(batch)
        ]

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed batch number without checking older batches."""
        newest_first = reversed(
            files.list_folder_numbers(self.spark, self.path, "batch=")
        )
        return next(
            (
                batch
                for batch in newest_first
                if (before is None or batch < before) and self.has(batch)
            ),
            None,
        )

    def next_batch(self) -> int:
        return (self.latest() or 0) + 1

    def has(self, batch: int) -> bool:
        return files.exists(self.spark, f"{self._folder(batch)}/{files.SUCCESS}")

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key. A key may be null or have multiple rows.

    It is stored as a snapshot plus a change log, and is compacted into a new snapshot every ``max_changes`` batches.
    Large snapshots are bucketed by the first key column, so that looking up a few keys reads only a few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Key,
        max_changes: int = 32,
    ):
        self.spark = spark
        self.schema = schema
        self.key = key_columns(key)
        self.max_changes = max_changes
        self._snapshots = AppendLog(
            spark,
            f"{path}/snapshots",
            build_schema(schema, bucket=INT),
            partition_by=["bucket"],
        )
        # A change record is an insert (is_row), a tombstone for its key's earlier rows (ends_earlier), or both.
        self._changes = AppendLog(
            spark,
            f"{path}/changes",
            build_schema(schema, is_row=BOOLEAN, ends_earlier=BOOLEAN),
        )

    def is_open(self) -> bool:
        return self._snapshots.latest() is not None

    def open(self, rows: DataFrame) -> None:
        """Write ``rows`` as the initial snapshot, unless a snapshot already exists."""
        if not self.is_open():
            self._store_snapshot(rows, 0)

    def next_batch(self) -> int:
        return max(self._snapshots.next_batch(), self._changes.next_batch())

    def replace(
        self,
        rows: DataFrame,
        withdraw: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows whose key appears in ``rows`` or ``withdraw``."""
        self._change(rows, withdraw, batch, rows_end_earlier=True)

    def add(
        self,
        rows: DataFrame,
        withdraw: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Append ``rows`` and delete the existing rows whose key appears in ``withdraw``."""
        self._change(rows, withdraw, batch, rows_end_earlier=False)

    def withdraw(self, keys: DataFrame, batch: int | None = None) -> None:
        """Delete all rows whose key appears in ``keys``."""
        self.add(empty_table(keys.sparkSession, self.schema), keys, batch)

    def read(
        self,
        before: int | None = None,
        keys: DataFrame | None = None,
        where: Column | None = None,
        near: DataFrame | None = None,
        repeats: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current state, or the state prior to batch ``before``, optionally filtered by ``keys`` or ``where``.

        ``near`` is a bucket pruning hint: rows whose first key column matches none of its values may be skipped.
        ``repeats`` is passed to ``lookup_join`` and avoids a second scan of the stored rows to detect hot keys.
        """
        snapshot_batches, change_batches = self._batches_to_read(before)
        changes = self._changes.read_numbered(change_batches)
        rows = self._read_snapshot(snapshot_batches, near if keys is None else keys)
        rows = rows.unionByName(changes.filter("is_row").drop("is_row", "ends_earlier"))
        if where is not None:
            rows = rows.filter(where)

        # Both branches shuffle the stored rows at most once.
        tombstones = changes.filter("ends_earlier").select(*self.key, "batch")
        max_batch = F.max("batch").alias("_ended")
        is_stale = F.col("batch") < F.col("_ended")
        if keys is not None:
            grouped_keys = tombstones.union(keys.select(*self.key, F.lit(0))).groupBy(
                *self.key
            )
            lookup = grouped_keys.agg(
                max_batch, (F.min("batch") == 0).alias("_wanted")
            ).filter("_wanted")
            if not is_small(lookup):
                rows = bloom_filter_by_keys(rows, self.key, keys)
            rows = lookup_join(
                rows,
                lookup,
                self.key,
                "left_semi",
                nulls_match=True,
                where=~is_stale,
                repeats=repeats,
            )
        elif len(snapshot_batches + change_batches) > 1:
            latest = tombstones.groupBy(*self.key).agg(max_batch)
            rows = lookup_join(
                rows,
                latest,
                self.key,
                "left_anti",
                nulls_match=True,
                where=is_stale,
                repeats=repeats,
            )
        return rows.drop("batch")

    def latest_snapshot(self) -> DataFrame:
        """Read the latest snapshot without applying later changes."""
        return self._snapshots.read_batch(self._snapshots.latest() or 0).drop("bucket")

    def written_in(self, batch: int) -> DataFrame:
        """Return the rows inserted or upserted by one batch."""
        return (
            self._changes.read_batch(batch)
            .filter("is_row")
            .drop("is_row", "ends_earlier")
        )

    def _change(
        self,
        rows: DataFrame,
        withdraw: DataFrame | None,
        batch: int | None,
        rows_end_earlier: bool,
    ) -> None:
        flags = {"is_row": F.lit(True), "ends_earlier": F.lit(rows_end_earlier)}
        changes = rows.withColumns(flags)
        if withdraw is not None:
            tombstones = withdraw.select(
                *self.key,
                F.lit(False).alias("is_row"),
                F.lit(True).alias("ends_earlier"),
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        batch = self._changes.append(
            changes, self.next_batch() if batch is None else batch
        )
        if len(self._batches_to_read(batch + 1)[1]) >= self.max_changes:
            self._store_snapshot(self.read(batch + 1), batch)

    def _batches_to_read(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch numbers of the latest snapshot, if any, and of the changes after it."""
        snapshot = self._snapshots.latest(before)
        return [] if snapshot is None else [snapshot], self._changes.batches(
            before, after=snapshot or 0
        )

    def _store_snapshot(self, rows: DataFrame, batch: int) -> None:
        rows = conform_to_schema(rows, self.schema)
        if source_bytes(rows) >= _UNKNOWN_BYTES:
            rows = materialize(rows)
        num_buckets = min(
            2
            ** int(
                source_bytes(rows) / STORED_BUCKET_BYTES.of(self.spark)
            ).bit_length(),
            MAX_BUCKETS,
        )
        rows = rows.withColumn("bucket", self._bucket(num_buckets))
        self._snapshots.append(
            rows.hint("rebalance", "bucket") if num_buckets > 1 else rows, batch
        )

    def _read_snapshot(
        self, batches: list[int], lookup_keys: DataFrame | None
    ) -> DataFrame:
        rows = self._snapshots.read_numbered(batches)
        if batches and lookup_keys is not None:
            bucket_ids = files.list_folder_numbers(
                self.spark, f"{self._snapshots.path}/batch={batches[0]}", "bucket="
            )
            if len(bucket_ids) > 1:
                matched = (
                    lookup_keys.select(
                        self._bucket(2 ** (bucket_ids[0].bit_length() - 1))
                    )
                    .distinct()
                    .collect()
                )
                rows = rows.filter(
                    F.expr(
                        f"bucket IN ({', '.join(str(row[0]) for row in matched) or 'NULL'})"
                    )
                )
        return rows.drop("bucket")

    def _bucket(self, num_buckets: int) -> Column:
        """Compute the bucket ID. IDs start at ``num_buckets``, a power of two, so any folder name encodes the count."""
        key = F.col(self.key[0]).cast(self.schema[self.key[0]].dataType)
        return (
            (num_buckets + F.pmod(F.xxhash64(key), F.lit(num_buckets))).cast("int")
            if num_buckets > 1
            else F.lit(1)
        )
