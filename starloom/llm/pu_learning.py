"""Linear positive-unlabelled (PU) classifier using the non-negative risk estimator of Kiryo et al. (2017).

Given the class `prior` (the fraction of unlabelled examples that are positive), the risk on the unobserved negatives
is the risk on the unlabelled examples minus `prior` times the risk on the positives:

    risk = prior * E_pos[loss(+1)] + max(0, E_unl[loss(-1)] - prior * E_pos[loss(-1)])

The true risk is never negative. A negative estimate means the classifier is overfitting the positives, so the update
performs gradient ascent on that term instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starloom.llm.descent import minimize, sigmoid

STEPS, RATE, SHRINKAGE = 400, 0.1, 1.5e-5


@dataclass(frozen=True)
class SparseExamples:
    """A binary feature matrix in COO format (`row`, `feature`), with a normalised sample weight (`share`) per row."""

    row: np.ndarray
    feature: np.ndarray
    share: np.ndarray

    def margins(self, parameters: np.ndarray) -> np.ndarray:
        """Return the raw classifier output for each row. The last parameter is the bias."""
        return (
            np.bincount(self.row, parameters[self.feature], len(self.share))
            + parameters[-1]
        )

    def risk_as_negatives(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient with all rows labelled negative. For positives, use 1 - loss."""
        loss = sigmoid(self.margins(parameters))
        margin_grad = self.share * loss * (1 - loss)
        weight_grad = np.bincount(
            self.feature, margin_grad[self.row], len(parameters) - 1
        )
        return float((self.share * loss).sum()), np.append(
            weight_grad, margin_grad.sum()
        )


def non_negative_risk(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    parameters: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk and the gradient to use for the descent step."""
    positive_loss, positive_grad = positives.risk_as_negatives(parameters)
    unlabelled_loss, unlabelled_grad = unlabelled.risk_as_negatives(parameters)
    positive_risk = prior * (1 - positive_loss)
    negative_risk = unlabelled_loss - prior * positive_loss
    negative_risk_grad = unlabelled_grad - prior * positive_grad
    if negative_risk < 0:
        return positive_risk, -negative_risk_grad
    return positive_risk + negative_risk, negative_risk_grad - prior * positive_grad


def fit_classifier(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    initial_parameters: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit the weights and bias by minimising the risk, with L2 regularisation towards `initial_parameters`.

    A small L1 penalty shrinks the weights of features that merely co-occur with predictive ones.
    """

    def gradient(parameters: np.ndarray) -> np.ndarray:
        penalty_grad = l2_penalty * (
            parameters - initial_parameters
        ) + SHRINKAGE * np.append(np.sign(parameters[:-1]), 0)
        return (
            non_negative_risk(positives, unlabelled, prior, parameters)[1]
            + penalty_grad
        )

    return minimize(gradient, initial_parameters, STEPS, RATE)
