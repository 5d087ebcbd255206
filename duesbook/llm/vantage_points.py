"""Exact search for all pairs of 64-bit fingerprints within a Hamming distance, using vantage-point trees.

Each node splits its points by their distance to a vantage point. By the triangle inequality, two points within r of
each other differ by at most r in that distance. The inner branch therefore also includes points up to r beyond the
boundary, so the two branches can be searched independently. The top levels of each tree are fitted on a sample and
partition the fingerprints into overlapping shards. Each task builds the subtree for its shard.

Distances over all 64 bits concentrate around 32, which would put a quarter of the points in the overlap at every level.
However, a pair that differs in three bits differs in at most one bit in one of the two halves. So there is one tree per
subset of bits. It splits on that subset with r = 1 wherever that prunes better, and covers the pairs that differ in at
most one bit of the subset.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook.llm.components import Edges, find_local_components

SHARD_SIZE = 2**15
# The top levels of the trees are fitted on this many fingerprints per shard, up to MAX_SAMPLE_SIZE in total.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE_SIZE = 2**20

_LEAF_SIZE = 256
_MAX_COMPARISONS_PER_BATCH = 2**20
_NUM_VANTAGE_CANDIDATES = 2
# A split must reduce a node's pairwise comparisons to less than this fraction.
_MAX_SPLIT_COST_RATIO = 0.9


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with the search ``radius`` for matching pairs."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage_point: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage_point) & np.uint64(self.mask))


class Split(NamedTuple):
    metric: HammingMetric
    vantage_point: np.uint64
    boundary: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = self.metric.distances(points, self.vantage_point)
        return (
            points[distances <= self.boundary + self.metric.radius],
            points[distances > self.boundary],
        )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return each pair of fingerprints ``a < b`` within ``max_distance`` bits, exactly once.

    The input must be a materialized table of distinct ``fingerprint`` longs.
    """
    matches = _search_shards(
        fingerprints, max_distance, shard_size, lambda pairs: pairs
    )
    return matches.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges that form the same components as ``find_close_pairs``, at most one per fingerprint per shard."""
    return _search_shards(
        fingerprints,
        max_distance,
        shard_size,
        lambda pairs: [find_local_components(pairs)],
    )


def _search_shards(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int,
    combine: Callable[[Iterable[Edges]], Iterable[Edges]],
) -> DataFrame:
    metrics = _metrics_by_tree(max_distance)
    sample = _sample_fingerprints(fingerprints, shard_size)
    trees = [
        {
            path: split
            for path, split, _ in _build_tree(sample, m, SAMPLE_PER_SHARD)
            if split
        }
        for m in metrics
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = _to_points(batches)
        for tree_id, splits in enumerate(trees):
            for leaf, members in _route_to_leaves(points, splits):
                shard = {
                    "tree": pa.repeat(tree_id, len(members)),
                    "leaf": pa.repeat(leaf, len(members)),
                }
                yield pa.record_batch(shard | {"fingerprint": members.view(np.int64)})

    def search_shard(
        shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        nodes = _build_tree(_to_points(batches), metrics[shard[0].as_py()], _LEAF_SIZE)
        for a, b in combine(
            pair
            for _, split, leaf in nodes
            if not split
            for pair in _find_leaf_pairs(leaf, max_distance)
        ):
            yield pa.record_batch({"a": a, "b": b})

    shards = fingerprints.select("fingerprint").mapInArrow(
        assign_shards, "tree long, leaf string, fingerprint long"
    )
    return shards.groupBy("tree", "leaf").applyInArrow(search_shard, "a long, b long")


def _metrics_by_tree(max_distance: int) -> list[tuple[HammingMetric, HammingMetric]]:
    """Return a bit-subset metric and the full 64-bit metric for each tree.

    There are enough subsets that a close pair can't differ by two or more bits in all of them.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    num_trees = max_distance // 2 + 1
    masks = [
        sum(1 << bit for bit in range(tree_id, 64, num_trees))
        for tree_id in range(num_trees)
    ]
    return [
        (
            HammingMetric(mask, min(1, max_distance)),
            HammingMetric(2**64 - 1, max_distance),
        )
        for mask in masks
    ]


def _sample_fingerprints(fingerprints: DataFrame, shard_size: int) -> np.ndarray:
    """Sample fingerprints by hash. The sample only affects shard balance, never which pairs are found."""
    modulus = max(
        1,
        shard_size // SAMPLE_PER_SHARD,
        math.ceil(fingerprints.count() / MAX_SAMPLE_SIZE),
    )
    sample = (
        fingerprints.select("fingerprint")
        .filter(F.xxhash64("fingerprint") % modulus == 0)
        .limit(MAX_SAMPLE_SIZE)
    )
    return np.sort(_to_points(sample.toArrow().to_batches()))


def _to_points(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    return (
        pa.chunked_array([batch["fingerprint"] for batch in batches], pa.int64())
        .to_numpy()
        .view(np.uint64)
    )


def _build_tree(
    points: np.ndarray, metrics: Iterable[HammingMetric], leaf_size: int
) -> Iterator[tuple[str, Split | None, np.ndarray]]:
    """Build a tree depth first, yielding each node's path from the root, split (None for a leaf) and points."""
    rng = np.random.default_rng(0)
    stack = [("", points)]
    while stack:
        path, points = stack.pop()
        split = (
            _find_best_split(points, metrics, rng) if len(points) > leaf_size else None
        )
        yield path, split, points
        if split:
            stack += zip((path + "i", path + "o"), split.branches(points))


def _route_to_leaves(
    points: np.ndarray, splits: dict[str, Split]
) -> Iterator[tuple[str, np.ndarray]]:
    """Route points through a fitted tree, yielding the path and points of each non-empty leaf."""
    stack = [("", points)]
    while stack:
        path, points = stack.pop()
        if len(points) and path in splits:
            stack += zip((path + "i", path + "o"), splits[path].branches(points))
        elif len(points):
            yield path, points


def _find_best_split(
    points: np.ndarray, metrics: Iterable[HammingMetric], rng: np.random.Generator
) -> Split | None:
    """Return the candidate split that minimizes pairwise comparisons.

    Return None if no split helps enough, such as when all points are within a few bits of each other.
    """
    best_split = None
    best_cost = _MAX_SPLIT_COST_RATIO * len(points) ** 2
    for vantage_point in points[
        rng.integers(len(points), size=_NUM_VANTAGE_CANDIDATES)
    ]:
        for metric in metrics:
            cum_counts = np.bincount(
                metric.distances(points, vantage_point), minlength=65 + metric.radius
            ).cumsum()
            comparisons = (
                cum_counts[metric.radius :] ** 2 + (len(points) - cum_counts[:65]) ** 2
            )
            boundary = int(comparisons.argmin())
            if comparisons[boundary] < best_cost:
                best_split = Split(metric, vantage_point, boundary)
                best_cost = comparisons[boundary]
    return best_split


def _find_leaf_pairs(leaf: np.ndarray, max_distance: int) -> Iterator[Edges]:
    """Yield the close pairs in a leaf by brute force, with a bounded number of comparisons per batch."""
    step = max(1, _MAX_COMPARISONS_PER_BATCH // max(1, len(leaf)))
    for start in range(0, len(leaf), step):
        rest = leaf[start:]
        a, b = np.divmod(
            np.flatnonzero(np.bitwise_count(rest[:step, None] ^ rest) <= max_distance),
            len(rest),
        )
        if (is_ordered := a < b).any():
            yield rest[a[is_ordered]].view(np.int64), rest[b[is_ordered]].view(np.int64)
