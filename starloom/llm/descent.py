"""Gradient descent for small classifiers fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MOMENTUM, SCALE_MEMORY = 0.9, 0.99


def minimize(
    grad_fn: Callable[[np.ndarray], np.ndarray], x0: np.ndarray, n_steps: int, lr: float
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with a learning rate decaying linearly to zero and return the final parameters."""
    params = x0.astype(np.float64)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, n_steps + 1):
        grad = grad_fn(params)
        first_moment = MOMENTUM * first_moment + (1 - MOMENTUM) * grad
        second_moment = SCALE_MEMORY * second_moment + (1 - SCALE_MEMORY) * grad**2
        scale = np.sqrt(second_moment / (1 - SCALE_MEMORY**step)) + 1e-9
        params -= (
            lr * (1 - step / n_steps) * first_moment / (1 - MOMENTUM**step) / scale
        )
    return params


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
