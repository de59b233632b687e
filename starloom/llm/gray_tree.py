"""Lower levels of the Gray-order index: an in-memory tree over one page of codes, searched within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4
# The depth-first search expands at most this many (probe, node) pairs per batch, regardless of code density.
FRONTIER_SIZE = 1 << 15


class GrayTree:
    """Tree whose nodes store a mask and pattern for the bits common to their codes and not covered by an ancestor."""

    def __init__(self, codes: np.ndarray) -> None:
        ones, zeros, self.levels = codes, ~codes, []
        while len(ones) > 1:
            starts = np.arange(0, len(ones), FAN_OUT)
            shared_ones = np.bitwise_and.reduceat(ones, starts)
            shared_zeros = np.bitwise_and.reduceat(zeros, starts)
            parent_masks = np.repeat(shared_ones | shared_zeros, FAN_OUT)[: len(ones)]
            self.levels.insert(0, ((ones | zeros) & ~parent_masks, ones))
            ones, zeros = shared_ones, shared_zeros
        self.levels.insert(0, (ones | zeros, ones))

    def search(
        self, probes: np.ndarray, max_distance: int, band_mask: np.uint64
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of probes and codes that match on `band_mask` and differ in at most `max_distance` bits."""
        stack = [
            (
                0,
                np.arange(len(probes)),
                np.zeros(len(probes), np.intp),
                np.zeros(len(probes), np.uint8),
            )
        ]
        while stack:
            depth, probe_idx, node_idx, distance = stack.pop()
            masks, patterns = self.levels[depth]
            diff_bits = (probes[probe_idx] ^ patterns[node_idx]) & masks[node_idx]
            distance = distance + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(
                (distance <= max_distance) & (diff_bits & band_mask == 0)
            )
            if depth == len(self.levels) - 1:
                yield probe_idx[candidates], node_idx[candidates]
                continue
            for start in range(0, len(candidates), FRONTIER_SIZE):
                parents = np.repeat(candidates[start : start + FRONTIER_SIZE], FAN_OUT)
                children = (
                    node_idx[parents] * FAN_OUT + np.arange(len(parents)) % FAN_OUT
                )
                in_bounds = children < len(self.levels[depth + 1][0])
                stack.append(
                    (
                        depth + 1,
                        probe_idx[parents[in_bounds]],
                        children[in_bounds],
                        distance[parents[in_bounds]],
                    )
                )


def find_spanning_edges(
    probes: np.ndarray, codes: np.ndarray, max_distance: int, band_mask: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the matches between two pages to at most one edge per code with union-find, preserving connected components."""
    nodes, node_ids = np.unique(np.concatenate([probes, codes]), return_inverse=True)
    roots = np.arange(len(nodes))
    for probe_idx, code_idx in GrayTree(codes).search(probes, max_distance, band_mask):
        a = roots[node_ids[probe_idx]]
        b = roots[node_ids[len(probes) + code_idx]]
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            a, b = roots[a], roots[b]
    non_root = roots != np.arange(len(nodes))
    return nodes[roots[non_root]], nodes[non_root]
