"""Near-duplicate embeddings: cross-polytope LSH generates candidate pairs, and float64 cosine similarity verifies them.

Identical vectors are deduplicated first. Each distinct vector is then shuffled once per hash table, to the shard of
its cell. Skewed shards are split into tiles, and each tile pair is a separate group, which keeps groups small without
dropping candidates. A pair is counted only in the first table in which it collides, so tasks can emit node degrees and
a spanning forest instead of the full edge list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.llm.components import Edges, find_local_components, with_component_totals
from duesbook.llm.cross_polytope import (
    MIN_WIDTH,
    HashTables,
    filter_non_colliding_pairs,
    probes_bucket_of,
)
from duesbook.llm.lookups import StoredLookup, store
from duesbook.runtime import materialize

# Number of vector elements gathered per batch of candidate pairs.
_MAX_VALUES_PER_BATCH = 2**21


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    probes: int = 8,
    tile_rows: int = 4096,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``.

    Every edge has a cosine similarity of at least ``threshold``. Pairs exactly at the threshold are found with a
    probability of about ``recall``, more similar pairs with a higher probability, and identical vectors always.

    Vectors that are null, empty or all zero, or that contain a null or non-finite element, match nothing, and vectors
    of different lengths never match. Rows with null or duplicate ids are treated as separate vectors. A null id is
    never the smallest, and ``kept`` is the null-safe equality of the id and ``component_id``. Other columns are
    ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    input_df = embeddings.select(
        F.col(id_col).alias("vec_id"),
        _valid_vector_or_null(F.col(vector_col)).alias("vector"),
    )
    distinct_df = store(
        input_df.groupBy("vector")
        .agg(F.min("vec_id").alias("component_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .filter("vector IS NOT NULL")
    )
    shard_rows = max(1, tile_rows // 4)
    width_counts = dict(
        distinct_df.groupBy(_padded_width(F.col("vector"))).count().collect()
    )
    plans = {
        w: HashTables.planned(w, n / shard_rows, threshold, recall, probes, seed)
        for w, n in width_counts.items()
    }

    def search_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return _summarize_edges(group, plans[key[0].as_py()], key[1].as_py(), threshold)

    sharded_df = _assign_shards(
        distinct_df,
        plans,
        shards_per_table=sum(width_counts.values()) // shard_rows + 1,
    )
    edges = store(
        _explode_tile_pairs(sharded_df, tile_rows)
        .groupBy("width", "table", "length", "shard", "low_tile", "high_tile")
        .applyInArrow(search_group, "a long, b long, links long")
    )
    degrees = edges.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    duplicates_df = (
        with_component_totals(distinct_df, edges, component_id=F.min("component_id"))
        .join(degrees, "node", "left")
        .select(
            "vector",
            "component_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return (
        StoredLookup.of(duplicates_df, "vector")
        .join(input_df, "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)


def _padded_width(vector: Column) -> Column:
    """Round the vector's length up to a power of two, with a minimum of ``MIN_WIDTH``."""
    bits = F.length(F.bin(F.size(vector) - 1))
    return F.greatest(F.call_function("shiftleft", F.lit(1), bits), F.lit(MIN_WIDTH))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling rows by powers of two so products can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_shards(
    distinct_df: DataFrame, plans: dict[int, HashTables], shards_per_table: int
) -> DataFrame:
    """Emit one row per vector and hash ``table``, with the ``shard`` that its cell maps to."""

    @F.arrow_udf("array<long>")
    def compute_cells(vectors: pa.Array, widths: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        cells_by_row = {}
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            matrix, plan = (
                _to_scaled_matrix(vectors.take(rows)),
                plans[widths[rows[0]].as_py()],
            )
            cells_by_row.update(
                zip(
                    rows,
                    np.column_stack(
                        [plan.cells(matrix, table) for table in range(plan.tables)]
                    ),
                )
            )
        return pa.array(
            [cells_by_row[row] for row in range(len(vectors))], pa.list_(pa.int64())
        )

    vectors_df = distinct_df.select(
        "node", "copies", "vector", _padded_width(F.col("vector")).alias("width")
    )
    hashed_df = materialize(
        vectors_df.withColumns(
            {"length": F.size("vector"), "cells": compute_cells("vector", "width")}
        )
    )
    exploded_df = hashed_df.select(
        *vectors_df.columns, "length", F.posexplode("cells").alias("table", "cell")
    )
    return exploded_df.withColumn(
        "shard", F.pmod(F.xxhash64("cell"), F.lit(shards_per_table))
    ).drop("cell")


def _explode_tile_pairs(sharded_df: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each row to every tile pair in its shard that includes its own ``tile``. Most shards have one tile."""
    join_keys = ["table", "length", "shard"]
    skewed_shards = (
        sharded_df.groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
        .filter("tiles > 1")
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    return (
        StoredLookup.of(skewed_shards, join_keys)
        .join(sharded_df, "left")
        .withColumn("tile", F.pmod(F.xxhash64("node"), num_tiles))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {
                "low_tile": F.least("tile", "other_tile"),
                "high_tile": F.greatest("tile", "other_tile"),
            }
        )
        .drop("tiles", "other_tile")
    )


def _summarize_edges(
    group: pa.Table, plan: HashTables, table: int, threshold: float
) -> pa.Table:
    """Return each node ``a`` with new edges in this group, its local component root ``b`` and its matched row count."""
    vectors = _to_scaled_matrix(group["vector"].combine_chunks())
    nodes, copy_counts, tiles = (
        group[name].to_numpy() for name in ("node", "copies", "tile")
    )
    low, high = (
        np.flatnonzero(tiles == group[name][0].as_py())
        for name in ("low_tile", "high_tile")
    )
    norms = np.linalg.norm(vectors, axis=1)
    degrees = np.zeros(len(nodes), np.int64)
    prev_buckets = np.empty((table, len(nodes), plan.probes), np.int64)
    is_hashed = np.zeros(len(nodes), bool)

    def filter_similar(a: np.ndarray, b: np.ndarray) -> Edges:
        is_similar = (
            np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
            >= threshold
        )
        return a[is_similar], b[is_similar]

    def filter_unseen(a: np.ndarray, b: np.ndarray) -> Edges:
        """Keep the pairs that did not collide in an earlier table. Rows are hashed for those tables lazily."""
        unhashed_rows = np.union1d(a[~is_hashed[a]], b[~is_hashed[b]])
        is_hashed[unhashed_rows] = True
        for prev_table, buckets in enumerate(prev_buckets):
            if len(unhashed_rows):
                buckets[unhashed_rows] = plan.buckets(
                    vectors[unhashed_rows], prev_table
                )
            a, b = filter_non_colliding_pairs(buckets, a, b)
        return a, b

    def iter_verified_edges() -> Iterator[Edges]:
        for a, b in _generate_candidate_pairs(
            plan.buckets(vectors, table), low, high, _MAX_VALUES_PER_BATCH // plan.width
        ):
            # Most selective filter first: random collisions are rarely similar, and dense-cluster pairs rarely unseen.
            a, b = (
                filter_unseen(*filter_similar(a, b))
                if len(a) < len(nodes)
                else filter_similar(*filter_unseen(a, b))
            )
            np.add.at(degrees, a, copy_counts[b])
            np.add.at(degrees, b, copy_counts[a])
            yield a, b

    members, roots = find_local_components(iter_verified_edges())
    return pa.table({"a": nodes[members], "b": nodes[roots], "links": degrees[members]})


def _generate_candidate_pairs(
    buckets: np.ndarray, low: np.ndarray, high: np.ndarray, batch_size: int
) -> Iterator[Edges]:
    """Yield batches of distinct row pairs between ``low`` and ``high`` where either row probes the other's bucket."""
    for probe_rows, build_rows in (
        [(low, high)] if np.array_equal(low, high) else [(low, high), (high, low)]
    ):
        build_rows = build_rows[np.argsort(buckets[build_rows, 0])]
        starts, ends = (
            np.searchsorted(buckets[build_rows, 0], buckets[probe_rows].ravel(), side)
            for side in ("left", "right")
        )
        counts, probe_rows = ends - starts, np.repeat(probe_rows, buckets.shape[1])
        split_points = (
            np.flatnonzero(np.diff(counts.cumsum() // max(1, batch_size))) + 1
        )
        for probe_batch, start, count in zip(
            *(np.split(values, split_points) for values in (probe_rows, starts, counts))
        ):
            a = np.repeat(probe_batch, count)
            b = build_rows[
                np.repeat(start - count.cumsum() + count, count) + np.arange(len(a))
            ]
            # If both rows probe each other's bucket, emit the pair only from the lower row index.
            reversed_pairs = np.flatnonzero(
                (a > b) & (buckets[:, 0][a] != buckets[:, 0][b])
            )
            should_emit = a < b
            should_emit[reversed_pairs] = ~probes_bucket_of(
                buckets, b[reversed_pairs], a[reversed_pairs]
            )
            yield a[should_emit], b[should_emit]
