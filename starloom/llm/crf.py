"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for binary labels.

Sequences are concatenated into one array, with their sizes given by `lengths`. Because labels are 0 or 1, each
forward and backward message is a scalar: the log odds of label 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starloom.llm.descent import minimize, sigmoid

STEPS, RATE, PENALTY = 600, 0.05, 1e-3
CHAINS_PER_STEP, LONGEST_CHAIN = 256, 16


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. `weights` has one column each for the features of the previous, current and next position."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position."""
        _, forward, backward = self._messages(features, lengths)
        return sigmoid(forward + backward)

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> LinearChainCRF:
        """Compute the negative log-likelihood gradient: expected minus observed feature and transition counts."""
        unary, forward, backward = self._messages(features, lengths)
        error = sigmoid(forward + backward) - labels
        idx = _indices_with_predecessor(lengths)
        weight_grads = [
            error[idx] @ features[idx - 1],
            error @ features,
            error[idx - 1] @ features[idx],
        ]
        pair_scores = np.tile(self.transitions, (len(idx), 1, 1))
        pair_scores[:, 1, :] += forward[idx - 1, None]
        pair_scores[:, :, 1] += (unary + backward)[idx, None]
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=(1, 2), keepdims=True))
        expected = (pair_scores / pair_scores.sum(axis=(1, 2), keepdims=True)).sum(
            axis=0
        )
        observed = np.bincount(2 * labels[idx - 1] + labels[idx], minlength=4).reshape(
            2, 2
        )
        return LinearChainCRF(np.column_stack(weight_grads), expected - observed)

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = features @ self.weights
        idx = _indices_with_predecessor(lengths)
        unary = scores[:, 1].copy()
        unary[idx] += scores[idx - 1, 0]
        unary[idx - 1] += scores[idx, 2]
        forward = unary.copy()
        backward = np.zeros_like(unary)
        ends = np.cumsum(lengths)
        for step in range(1, lengths.max(initial=0)):
            ends = ends[lengths > step]
            lengths = lengths[lengths > step]
            fwd_idx = ends - lengths + step
            bwd_idx = ends - 1 - step
            forward[fwd_idx] += _propagate_message(
                forward[fwd_idx - 1], self.transitions
            )
            backward[bwd_idx] = _propagate_message(
                unary[bwd_idx + 1] + backward[bwd_idx + 1], self.transitions.T
            )
        return unary, forward, backward


def fit_crf(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> LinearChainCRF:
    """Fit a CRF by L2-regularised maximum likelihood on random windows of one long labelled sequence."""
    rng = np.random.default_rng(seed)

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[4:].reshape(-1, 3), params[:4].reshape(2, 2))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        lengths = rng.integers(1, LONGEST_CHAIN + 1, CHAINS_PER_STEP)
        offsets = np.repeat(rng.integers(len(labels), size=len(lengths)), lengths)
        batch_idx = (offsets + np.arange(len(offsets))) % len(labels)
        grad = build_model(params).gradient(
            features[batch_idx], labels[batch_idx], lengths
        )
        return (
            np.append(grad.transitions, grad.weights) / len(batch_idx)
            + PENALTY * params
        )

    return build_model(
        minimize(
            compute_gradient,
            np.zeros(4 + 3 * features.shape[1]),
            STEPS if len(labels) else 0,
            RATE,
        )
    )


def _indices_with_predecessor(lengths: np.ndarray) -> np.ndarray:
    return np.delete(
        np.arange(lengths.sum()), (np.cumsum(lengths) - lengths)[lengths > 0]
    )


def _propagate_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    score_0, score_1 = (
        np.logaddexp(transitions[0, label], log_odds + transitions[1, label])
        for label in (0, 1)
    )
    return score_1 - score_0
