"""Bin packing over a length histogram. Identical bins are processed in bulk, so the cost depends only on capacity."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class BinAssignment(NamedTuple):
    """Maps a run of same-`length` pieces starting at `first_piece` to bins starting at `first_bin`, `per_bin` in each."""

    length: int
    first_piece: int
    pieces: int
    first_bin: int
    per_bin: int
    first_offset: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinAssignment]:
    """Assign all pieces to bins, given the number of pieces of each length.

    A bin holds at most two large pieces (longer than a third of the capacity). In descending order of length, each
    is paired with the largest one that still fits. The remaining pieces are packed best-fit decreasing: each goes
    into the smallest gap that fits it, or opens a new bin.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be from 1 to {capacity}")
    packer = _BinPacker(counts, capacity)
    lengths = sorted(counts, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        for paired_length in (
            other for other in large_lengths if other <= min(length, capacity - length)
        ):
            if paired_length == length:
                packer.open(packer.left[length] // 2, {length: 2})
            else:
                packer.open(
                    min(packer.left[length], packer.left[paired_length]),
                    {length: 1, paired_length: 1},
                )
            if not packer.left[length]:
                break
        packer.open(packer.left[length], {length: 1})
    for length in lengths[len(large_lengths) :]:
        packer.best_fit(length)
    return packer.runs


class _BinPacker:
    """Tracks (first bin, count) ranges of identical bins by free space, and unassigned pieces (`left`) by length."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = counts
        self.left = dict(counts)
        self.capacity = capacity
        self.by_gap: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.opened = 0
        self.runs: list[BinAssignment] = []

    def open(self, n_bins: int, contents: Mapping[int, int]) -> None:
        self._fill(self.opened, n_bins, self.capacity, contents)
        self.opened += n_bins

    def best_fit(self, length: int) -> None:
        """Pack all pieces of `length`. Adding a piece shrinks a bin's gap, so each bin is filled before the next."""
        for gap in range(length, self.capacity):
            while self.by_gap[gap] and self.left[length]:
                self._pour(length, *self.by_gap[gap].pop(), gap)
        n_new_bins = -(-self.left[length] // (self.capacity // length))
        self._pour(length, self.opened, n_new_bins, self.capacity)
        self.opened += n_new_bins

    def _pour(self, length: int, first_bin: int, n_bins: int, gap: int) -> None:
        per_bin = gap // length
        n_used = min(n_bins, self.left[length] // per_bin)
        self._fill(first_bin, n_used, gap, {length: per_bin})
        if n_used < n_bins and self.left[length]:
            self._fill(first_bin + n_used, 1, gap, {length: self.left[length]})
            n_used += 1
        self._fill(first_bin + n_used, n_bins - n_used, gap, {})

    def _fill(
        self, first_bin: int, n_bins: int, gap: int, contents: Mapping[int, int]
    ) -> None:
        if not n_bins:
            return
        for length, per_bin in contents.items():
            n_assigned = self.counts[length] - self.left[length]
            self.runs.append(
                BinAssignment(
                    length,
                    n_assigned,
                    n_bins * per_bin,
                    first_bin,
                    per_bin,
                    self.capacity - gap,
                )
            )
            self.left[length] -= n_bins * per_bin
            gap -= length * per_bin
        self.by_gap[gap].append((first_bin, n_bins))
