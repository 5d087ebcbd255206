"""Ordered window operations that handle skewed groups."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duesbook.operators.joins import lookup_join
from duesbook.operators.keys import find_hot_keys
from duesbook.runtime import materialize, task_count


@dataclass(frozen=True)
class OrderedGroups:
    """A window partitioned by ``group`` and sorted ascending by ``order``, which must be unique within a group.

    Spark sorts each window partition in a single task. If there is a hot key, the rows are instead range
    partitioned into slices. Each slice runs its own window, seeded with an aggregate of the preceding slices.

    If ``sliced`` is None, each call checks for hot keys, which evaluates its input an extra time.
    ``slices`` is the number of range partitions and defaults to the number of shuffle partitions.
    """

    group: Sequence[str]
    order: Sequence[str]
    sliced: bool | None = None
    slices: int | None = None

    def sized_by(self, source: DataFrame) -> "OrderedGroups":
        """Return a copy with ``sliced`` set from ``source``, a cheap-to-scan table with the same hot keys."""
        return replace(self, sliced=bool(find_hot_keys(source, self.group)))

    def with_position(self, df: DataFrame, out: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        if not self._is_sliced(df):
            return df.withColumn(
                out,
                F.row_number()
                .over(_ordered_window(self.group, self.order))
                .cast("long"),
            )

        # Assign IDs while materializing each slice, so rows only need an offset and no second shuffle or sort.
        id_cols = {
            "_slice": F.spark_partition_id(),
            "_number": F.monotonically_increasing_id(),
        }
        slices = materialize(
            self._ranged(df)
            .sortWithinPartitions(*self.group, *self.order)
            .withColumns(id_cols)
        )
        slice_key = [*self.group, "_slice"]
        offsets = (
            slices.groupBy(*slice_key)
            .agg(F.count("*").alias("_rows"), F.max("_number").alias("_last"))
            .select(
                *slice_key,
                (
                    F.sum("_rows").over(_ordered_window(self.group, ["_slice"]))
                    - F.col("_last")
                ).alias("_offset")
            )
        )
        with_offsets = lookup_join(
            slices,
            materialize(offsets),
            slice_key,
            nulls_match=True,
            broadcast=not self.group,
        )
        return with_offsets.select(
            *df.columns, (F.col("_number") + F.col("_offset")).alias(out)
        )

    def with_previous(self, df: DataFrame, value: str, out: str) -> DataFrame:
        """Add the last non-null ``value`` from the preceding rows in the group."""
        return self._with_nearest(df, value, out, F.max_by, F.asc)

    def with_next(self, df: DataFrame, value: str, out: str) -> DataFrame:
        """Add the first non-null ``value`` from the following rows in the group."""
        return self._with_nearest(df, value, out, F.min_by, F.desc)

    def _with_nearest(
        self, df: DataFrame, value: str, out: str, agg_fn: Callable, direction: Callable
    ) -> DataFrame:
        slice_agg = agg_fn(
            value, F.when(F.col(value).isNotNull(), F.struct(*self.order))
        )
        windowed = self._fold_preceding(
            df, F.col(value), _last_non_null, slice_agg, direction
        )
        return windowed.select(
            *df.columns, F.coalesce("_within", "_opening").alias(out)
        )

    def _fold_preceding(
        self,
        df: DataFrame,
        value: Column,
        agg_fn: Callable[[Column], Column],
        slice_agg: Column,
        direction: Callable[[str], Column] = F.asc,
    ) -> DataFrame:
        """Aggregate the slice's preceding rows into ``_within`` and the preceding slices into ``_opening``."""

        def preceding_window(
            partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> WindowSpec:
            return _ordered_window(partition_cols, order_cols, direction).rowsBetween(
                Window.unboundedPreceding, -1
            )

        if not self._is_sliced(df):
            running_agg = agg_fn(value).over(preceding_window(self.group, self.order))
            return df.withColumns({"_within": running_agg, "_opening": F.lit(None)})

        # Range boundaries are sampled, so materialize the slices to give both branches the same partitioning.
        slices = materialize(
            self._ranged(df).withColumn("_slice", F.spark_partition_id())
        )
        slice_key = [*self.group, "_slice"]
        initial_values = (
            slices.groupBy(*slice_key)
            .agg(slice_agg.alias("_summary"))
            .select(
                *slice_key,
                agg_fn(F.col("_summary"))
                .over(preceding_window(self.group, ["_slice"]))
                .alias("_opening")
            )
            .filter(F.col("_opening").isNotNull())
        )
        windowed = slices.withColumn(
            "_within", agg_fn(value).over(preceding_window(slice_key, self.order))
        )
        # Broadcast at most one row per slice: only a group continuing from the previous slice has an initial value.
        return lookup_join(
            windowed,
            initial_values,
            slice_key,
            "left",
            nulls_match=True,
            broadcast=True,
        )

    def _is_sliced(self, df: DataFrame) -> bool:
        return (self.sized_by(df) if self.sliced is None else self).sliced

    def _ranged(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(
            self.slices or task_count(df), *self.group, *self.order
        )


def _ordered_window(
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    direction: Callable[[str], Column] = F.asc,
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
