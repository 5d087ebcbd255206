"""Minimum bin slack packing: fill each window with the pending pieces whose total length is closest to its capacity."""

from bisect import bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

ID_BYTES = 4


class Piece(NamedTuple):
    """A token span at offset ``start`` in a document of ``doc_tokens`` tokens, stored as little-endian 32-bit ids."""

    doc_id: Any
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> list[int]:
    """Select lengths from (length, count) pairs to maximize their sum within ``capacity``, preferring earlier pairs.

    Bit s of ``reachable`` is set if some subset sums to s. The selection is recovered by backtracking through the
    bitsets, taking a length until the remaining sum is reachable without it.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break
    selected = []
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected


class PiecePool:
    """Pieces waiting to be packed, indexed by length. Pieces of equal length are taken in FIFO order."""

    def __init__(self) -> None:
        self.tokens = 0
        self._pieces: dict[int, deque[Piece]] = {}
        self._lengths: list[int] = []
        # Cached upper bound on piece length in an exact fill, per capacity. Removing pieces can't invalidate it.
        self._ceilings: dict[int, int] = {}

    def add(self, piece: Piece) -> None:
        if piece.length not in self._pieces:
            insort(self._lengths, piece.length)
        self._pieces.setdefault(piece.length, deque()).append(piece)
        self.tokens += piece.length
        self._ceilings.clear()

    def take_window(self, capacity: int, max_slack: int) -> list[Piece]:
        """Pop the pieces that minimize slack. If the slack exceeds ``max_slack``, split another piece to fill it."""
        lengths = self._exact_fill(capacity) or solve_subset_sum(
            self._stock(capacity), capacity
        )
        window = [self._take(length) for length in sorted(lengths, reverse=True)]
        slack = capacity - sum(lengths)
        if slack > max_slack and self.tokens:
            head, tail = self._take(self._lengths[-1]).cut(slack)
            window.append(head)
            self.add(tail)
        return window

    def _exact_fill(self, capacity: int) -> list[int] | None:
        """Find a zero-slack fill with the longest possible piece, since short pieces are easier to place later."""
        for longest, _ in self._stock(self._ceilings.get(capacity, capacity)):
            self._ceilings[capacity], target = longest, capacity - longest
            available = (
                (length, count - (length == longest))
                for length, count in self._stock(min(longest, target))
            )
            if sum(subset := solve_subset_sum(available, target)) == target:
                return [longest, *subset]
        return None

    def _stock(self, max_length: int) -> Iterator[tuple[int, int]]:
        for length in reversed(
            self._lengths[: bisect_right(self._lengths, max_length)]
        ):
            yield length, len(self._pieces[length])

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].popleft()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.tokens -= length
        return piece
