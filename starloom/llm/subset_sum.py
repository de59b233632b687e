"""Subset-sum solver that chooses how many documents of each length to select to meet a word budget."""

from __future__ import annotations

import numpy as np

# Words of the budget left to the dynamic programming solver, or twice the longest document if that is larger.
EXACT_SOLVER_WORDS = 1 << 16


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each length to select, up to `counts`, for a total closest to `budget`.

    `lengths` must be distinct and positive. The same fraction is first selected from every length, to preserve the
    length distribution. The remaining budget is a bounded knapsack problem whose size does not grow with the source.
    """
    selected = np.zeros_like(counts)
    if not len(lengths) or budget <= 0:
        return selected
    fraction = max(budget - max(EXACT_SOLVER_WORDS, 2 * int(lengths.max())), 0) / int(
        lengths @ counts
    )
    deficit = 0.0
    for item in np.argsort(-lengths):
        deficit += fraction * counts[item] * lengths[item]
        selected[item] = min(max(deficit // lengths[item], 0), counts[item])
        deficit -= selected[item] * lengths[item]
    return selected + bounded_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), rng
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the count per length, up to `counts`, for a total closest to `budget`. Ties go to the smaller total.

    Each count is split into bundles of 1, 2, 4, ... documents, which are tried in random order. The first bundle
    to reach each sum is recorded, which is enough to reconstruct the solution.
    """
    # A sum above twice the budget is worse than an empty selection, and one over by a whole document can drop it.
    limit = budget + min(budget, int(lengths.max()))
    bundles = [
        (item, size)
        for item, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist()))
        for size in _bundle_sizes(min(count, limit // length))
    ]
    reachable = np.zeros(limit + 1, bool)
    backpointers = np.zeros(limit + 1, np.int32)
    reachable[0] = True
    for bundle_index in rng.permutation(len(bundles)):
        if reachable[budget]:
            break
        item, size = bundles[bundle_index]
        n_words = size * lengths[item]
        new_sums = np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:]) + n_words
        reachable[new_sums], backpointers[new_sums] = True, bundle_index
    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros_like(counts)
    while total:
        item, size = bundles[backpointers[total]]
        selected[item] += size
        total -= size * lengths[item]
    return selected


def _bundle_sizes(count: int) -> list[int]:
    powers = [1 << bit for bit in range((count + 1).bit_length() - 1)]
    return [size for size in (*powers, count - sum(powers)) if size]
