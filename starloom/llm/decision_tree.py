"""A binary decision tree, fitted on a small dataset using Gini impurity and evaluated as a column expression."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DEPTH = 12
LEAF_COST = 3


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    at_most: Tree
    above: Tree


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray], labels: np.ndarray, root: str | None = None
) -> Tree:
    """Fit a tree to boolean labels, pruning splits that do not fix more than LEAF_COST errors per added leaf.

    If given, the `root` feature is split on first. Each leaf predicts its majority class, or True on a tie.
    """

    def grow(rows: np.ndarray, depth: int) -> tuple[Tree, int]:
        """Return the best subtree for the given row indices and its cost: errors plus LEAF_COST per leaf."""
        n_positive = int(labels[rows].sum())
        prediction = 2 * n_positive >= len(rows)
        errors = min(n_positive, len(rows) - n_positive)
        if depth < MAX_DEPTH and errors > LEAF_COST:
            splits = {
                name: _find_best_split(values[rows], labels[rows])
                for name, values in features.items()
            }
            feature = (
                root
                if root and splits[root][0] < np.inf
                else min(splits, key=lambda name: splits[name][0])
            )
            is_left = features[feature][rows] <= (threshold := splits[feature][1])
            (left, left_cost), (right, right_cost) = grow(
                rows[is_left], depth + 1
            ), grow(rows[~is_left], depth + 1)
            if left_cost + right_cost < errors + LEAF_COST:
                return Split(feature, threshold, left, right), left_cost + right_cost
        return prediction, errors + LEAF_COST

    return grow(np.arange(len(labels)), 0)[0]


def predict_tree(tree: Tree, get_feature: Callable[[str], Column]) -> Column:
    """Build the tree's prediction expression. `get_feature` maps a feature name to its column."""
    if isinstance(tree, bool):
        return F.lit(tree)
    is_left = get_feature(tree.feature) <= tree.threshold
    return F.when(is_left, predict_tree(tree.at_most, get_feature)).otherwise(
        predict_tree(tree.above, get_feature)
    )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the lowest weighted Gini impurity and the threshold that achieves it."""
    order = np.argsort(values)
    values = values[order]
    positives_left = np.cumsum(labels[order])[:-1]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    positives_right = labels.sum() - positives_left
    impurity = positives_left * (1 - positives_left / n_left) + positives_right * (
        1 - positives_right / n_right
    )
    impurity[values[:-1] == values[1:]] = np.inf
    best_idx = np.argmin(impurity)
    return impurity[best_idx], float(values[best_idx : best_idx + 2].mean())
