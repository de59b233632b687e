"""Partition-local graph algorithms that reduce the number of passes over the whole graph.

This module has no other starloom imports, so it can be pickled by value and shipped to the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

EDGES_PER_CHUNK = 2_000_000
UNREACHED = np.iinfo(np.int64).max


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges (`a`, `b`), yield each `node` with its component's minimum hashed id as `label`."""
    for chunk in _iter_edge_chunks(batches):
        endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        labels, first_indices, inverse = np.unique(
            _mix64(endpoints), return_index=True, return_inverse=True
        )
        a, b = np.split(inverse, 2)
        parent = np.arange(len(labels))
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            is_unmerged = parent[a] != parent[b]
            a = parent[a[is_unmerged]]
            b = parent[b[is_unmerged]]
        yield pa.record_batch(
            {"node": endpoints[first_indices], "label": labels[parent]}
        )


def extend_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relax edges from each `source` with known `hops` and `origin`, yielding each `node` whose path improves."""
    for chunk in _iter_edge_chunks(batches):
        nodes, inverse = np.unique(
            [chunk["source"].to_numpy(), chunk["target"].to_numpy()],
            return_inverse=True,
        )
        source, target = inverse.reshape(2, -1)
        is_seed = chunk["hops"].is_valid().to_numpy()
        origins, origin_indices = np.unique(
            chunk["origin"].drop_null().to_numpy(), return_inverse=True
        )
        # Encode each path as one integer cost that sorts by hops, then by origin.
        hop_cost = max(len(origins), 1)
        cost = np.full(len(nodes), UNREACHED)
        cost[source[is_seed]] = (
            chunk["hops"].drop_null().to_numpy() * hop_cost + origin_indices
        )
        initial_cost = cost.copy()
        target = target[np.argsort(source)]
        out_degree = np.bincount(source, minlength=len(nodes))
        end_offsets = np.cumsum(out_degree)
        frontier = np.flatnonzero(cost < UNREACHED)
        while len(frontier):
            counts = out_degree[frontier]
            neighbours = target[
                np.repeat(end_offsets[frontier] - np.cumsum(counts), counts)
                + np.arange(counts.sum())
            ]
            candidate_costs = np.repeat(cost[frontier] + hop_cost, counts)
            frontier = np.unique(neighbours[candidate_costs < cost[neighbours]])
            np.minimum.at(cost, neighbours, candidate_costs)
        is_improved = cost < initial_cost
        hops, origin_indices = np.divmod(cost[is_improved], hop_cost)
        yield pa.record_batch(
            {
                "node": nodes[is_improved],
                "hops": hops,
                "origin": origins[origin_indices],
            }
        )


def _iter_edge_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= EDGES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _mix64(ids: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the constants of the SplitMix64 generator."""
    mixed = ids.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)
