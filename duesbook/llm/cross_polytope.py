"""Cross-polytope LSH for cosine similarity (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash randomly rotates a vector and returns the nearest signed axis. The rotation is approximated by three rounds of
random sign flips, each followed by a fast Hadamard transform.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

MIN_WIDTH = 32

_ROTATION_ROUNDS = 3
_PROBED_HASHES = 2
_AXES_TRIED = 4
_MAX_TRIAL_VALUES = 2**18


@dataclass(frozen=True)
class HashTables:
    """Independent hash tables over vectors that are zero-padded to ``width``, a power of two.

    In each table, ``cell_hashes`` hashes determine a vector's cell, and two more its bucket within that cell. A vector
    also probes the nearest buckets in its cell. Data is shuffled by cell, so probing adds no shuffle traffic.
    """

    width: int
    tables: int
    cell_hashes: int
    probes: int
    seed: int

    @classmethod
    def planned(
        cls,
        width: int,
        min_cells: float,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "HashTables":
        """Plan enough tables, each with at least ``min_cells`` cells, to reach ``recall`` for pairs at ``threshold``.

        The per-table collision probability is estimated from random pairs at exactly that cosine similarity.
        More similar pairs collide more often.
        """
        probes = min(probes, _AXES_TRIED**_PROBED_HASHES)
        base_plan = cls(
            width,
            1,
            max(1, math.ceil(math.log(max(min_cells, 1), 2 * width))),
            probes,
            seed,
        )
        trials = max(64, _MAX_TRIAL_VALUES // width)
        vectors, noise = np.random.default_rng(seed).standard_normal((2, trials, width))
        vectors = l2_normalize(vectors)
        noise = l2_normalize(
            noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
        )
        buckets = base_plan.buckets(
            np.vstack(
                [vectors, threshold * vectors + math.sqrt(1 - threshold**2) * noise]
            ),
            0,
        )
        hits = trials - len(
            filter_non_colliding_pairs(
                buckets, np.arange(trials), trials + np.arange(trials)
            )[0]
        )
        return replace(
            base_plan,
            tables=math.ceil(
                math.log(1 - recall) / math.log(1 - (hits + 1) / (trials + 2))
            ),
        )

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        cell_ids = np.zeros(len(vectors), np.int64)
        for hash_idx in range(self.cell_hashes):
            rotated = self._rotated(vectors, table, hash_idx)
            cell_ids = (
                cell_ids * 2 * self.width
                + _get_vertex_ids(rotated, np.abs(rotated).argmax(axis=1)[:, None])[
                    :, 0
                ]
            )
        return cell_ids

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket keys that each vector probes, starting with its own bucket."""
        keys = self.cells(vectors, table)[:, None]
        costs = np.zeros((len(vectors), 1), np.float32)
        for hash_idx in range(self.cell_hashes, self.cell_hashes + _PROBED_HASHES):
            rotated = self._rotated(vectors, table, hash_idx)
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, :_AXES_TRIED]
            magnitudes = np.abs(np.take_along_axis(rotated, axes, axis=1))
            keys = (
                keys[:, :, None] * 2 * self.width
                + _get_vertex_ids(rotated, axes)[:, None]
            ).reshape(len(vectors), -1)
            costs = (
                costs[:, :, None] + (magnitudes[:, :1] - magnitudes)[:, None] ** 2
            ).reshape(len(vectors), -1)
        return np.take_along_axis(
            keys, np.argsort(costs, axis=1, kind="stable")[:, : self.probes], axis=1
        )

    def _rotated(self, vectors: np.ndarray, table: int, hash_idx: int) -> np.ndarray:
        """Rotate using only element-wise arithmetic, so that results are bit-identical across batches and machines."""
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        flips = np.random.default_rng([self.seed, table, hash_idx]).integers(
            2, size=(_ROTATION_ROUNDS, self.width, 1)
        )
        for signs in (1 - 2 * flips).astype(np.float32):
            columns = hadamard_transform(columns * signs)
        return np.ascontiguousarray(columns.T)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the unnormalized Walsh-Hadamard transform of each column in log2(width) passes."""
    width, num_columns = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(width >> (level + 1), 2, num_columns << level)
        columns = np.empty_like(halves)
        np.add(halves[:, 0], halves[:, 1], out=columns[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=columns[:, 1])
    return columns.reshape(width, num_columns)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def probes_bucket_of(buckets: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (buckets[a] == buckets[b, :1]).any(axis=1)


def filter_non_colliding_pairs(
    buckets: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs where neither row probes the other's bucket. The cheaper same-bucket check runs first."""
    buckets_differ = buckets[:, 0][a] != buckets[:, 0][b]
    a, b = a[buckets_differ], b[buckets_differ]
    no_collision = ~(probes_bucket_of(buckets, a, b) | probes_bucket_of(buckets, b, a))
    return a[no_collision], b[no_collision]


def _get_vertex_ids(rotated: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return 2 * axes + (np.take_along_axis(rotated, axes, axis=1) < 0)
