"""Comparison of hub profiles within one tile. This module is pickled by value and shipped to the executors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HUBS_PER_PRODUCT = 2_000


def find_top_candidates(
    rows: pa.Table, columns: pa.Table, min_shared: int, by_similarity: bool
) -> pa.Table:
    """Return the (row, column) profile pairs where fewer than `wanted` other columns are known to rank `ahead`.

    A column outranks another if it shares at least as many hubs and sorts first by `standing` or, unless ranking by
    similarity, if it shares more hubs. A pair occurs in one tile per common hub but is emitted only for the first.
    """
    sort_keys = [(field.name, "ascending") for field in columns["standing"].type]
    columns = columns.take(
        pc.sort_indices(columns["standing"].combine_chunks(), sort_keys)
    )
    item = rows["item"][0] if len(rows) else columns["item"][0]
    n_earlier = _count_shared_hubs(
        rows["hubs"], columns["hubs"], lambda hubs: pc.less(hubs, item)
    )
    n_shared = n_earlier + _count_shared_hubs(
        rows["hubs"], columns["hubs"], lambda hubs: pc.greater_equal(hubs, item)
    )
    n_ahead = np.zeros_like(n_shared)
    for overlap in np.flatnonzero(np.bincount(n_shared.ravel())):
        n_before = (
            np.cumsum(
                n_shared >= overlap if by_similarity else n_shared == overlap,
                axis=1,
                dtype=np.int32,
            )
            - 1
        )
        n_larger_overlaps = (
            0
            if by_similarity
            else (n_shared > overlap).sum(axis=1, keepdims=True, dtype=np.int32)
        )
        np.copyto(n_ahead, n_before + n_larger_overlaps, where=n_shared == overlap)
    mask = (
        (n_earlier == 0)
        & (n_shared >= min_shared)
        & (n_ahead < rows["wanted"].to_numpy()[:, None])
    )
    row_indices, col_indices = np.nonzero(mask)
    profiles = {
        "hubs": rows["hubs"].take(row_indices),
        "other_hubs": columns["hubs"].take(col_indices),
    }
    counts = {
        "length": columns["length"].to_numpy()[col_indices],
        "n_shared": n_shared[mask],
        "ahead": n_ahead[mask],
    }
    list_type = pa.list_(rows["item"].type)
    return pa.table(
        {name: hubs.cast(list_type) for name, hubs in profiles.items()}
        | {name: values.astype(np.int64) for name, values in counts.items()}
    )


def _count_shared_hubs(
    rows: pa.ChunkedArray,
    columns: pa.ChunkedArray,
    predicate: Callable[[pa.Array], pa.Array],
) -> np.ndarray:
    """Count the shared hubs that satisfy `predicate` for each (row, column) pair of hub lists."""
    hubs = pc.unique(pc.list_flatten(rows))
    hubs = hubs.filter(
        pc.and_(predicate(hubs), pc.is_in(hubs, pc.list_flatten(columns)))
    )
    overlaps = np.zeros((len(rows), len(columns)), np.float32)
    for start in range(0, len(hubs), HUBS_PER_PRODUCT):
        hub_batch = hubs.slice(start, HUBS_PER_PRODUCT)
        overlaps += (
            _incidence_matrix(rows, hub_batch) @ _incidence_matrix(columns, hub_batch).T
        )
    return overlaps.astype(np.int32)


def _incidence_matrix(profiles: pa.ChunkedArray, hubs: pa.Array) -> np.ndarray:
    indices = pc.index_in(pc.list_flatten(profiles), hubs)
    matrix = np.zeros((len(profiles), len(hubs)), np.float32)
    matrix[
        pc.list_parent_indices(profiles).filter(indices.is_valid()).to_numpy(),
        indices.drop_null().to_numpy(),
    ] = 1
    return matrix
