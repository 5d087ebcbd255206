"""Exact top-k dot products over sparse non-negative vectors, with a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Upper bounds and scores are summed in different orders, so rounding can leave a bound slightly below a score.
_ROUNDING_TOLERANCE = 1e-9


class SparseVector(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index that splits posting lists into blocks of consecutive rows and stores each block's maximum weight.

    The maxima give an upper bound on every score in a block. A search scans blocks in descending order of that bound
    and stops at the first that can't reach the current k-th score. Pruning works best when similar rows are adjacent.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], term_count: int, block_size: int = 64
    ):
        self._size = len(vectors)
        self._block_size = block_size
        num_blocks = -(-len(vectors) // block_size)
        rows = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        terms = np.concatenate(
            [np.empty(0, np.int64), *[vector.terms for vector in vectors]]
        )
        weights = np.concatenate([np.empty(0), *[vector.weights for vector in vectors]])
        self._maxima = np.zeros((term_count, num_blocks))
        np.maximum.at(self._maxima, (terms, rows // block_size), weights)
        self._counts = np.zeros((term_count, num_blocks), np.int32)
        np.add.at(self._counts, (terms, rows // block_size), 1)
        self._firsts = self._counts.cumsum().reshape(self._counts.shape) - self._counts
        term_order = np.argsort(terms, kind="stable")
        self._rows = rows[term_order]
        self._weights = weights[term_order]

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` positive-scoring rows and their scores, highest first. Ties go to the lower index."""
        upper_bounds = query.weights @ self._maxima[query.terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = 4
        rows, scores = np.empty(0, np.int64), np.empty(0)
        threshold = np.finfo(float).tiny
        while len(
            pending_blocks := pending_blocks[
                upper_bounds[pending_blocks] + _ROUNDING_TOLERANCE >= threshold
            ]
        ):
            new_rows, new_scores = self._score_blocks(
                query, pending_blocks[:batch_size]
            )
            is_candidate = new_scores >= threshold
            rows = np.append(rows, new_rows[is_candidate])
            scores = np.append(scores, new_scores[is_candidate])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            threshold = scores[-1] if len(scores) == k else threshold
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
        return rows, scores

    def _score_blocks(
        self, query: SparseVector, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        index = (query.terms[:, None], blocks)
        counts = self._counts[index]
        ends = counts.cumsum()
        postings = np.repeat(
            self._firsts[index].ravel() - ends + counts.ravel(), counts.ravel()
        ) + np.arange(ends[-1])
        products = self._weights[postings] * np.repeat(
            query.weights, counts.sum(axis=1)
        )
        scores = np.bincount(
            self._rows[postings], products, minlength=self._size + self._block_size
        )
        rows = (
            blocks[:, None] * self._block_size + np.arange(self._block_size)
        ).ravel()
        return rows, scores[rows]
