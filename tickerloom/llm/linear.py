"""Small linear classifiers, fitted by Newton's method on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Maps signed margins (positive means correctly classified) to each one's loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_ITERATIONS = 50
_MIN_IMPROVEMENT = 1e-6
# Regularize the bias only weakly, enough to keep it finite if all labels are the same.
_BIAS_PENALTY = 1e-2


class LinearModel(NamedTuple):
    """A linear decision function whose positive values predict label 1."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the decision function value for each row of features."""
        return features @ self.weights + self.bias


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(np.asarray(margins, float) / 2)


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first two derivatives, treating margins as log-odds."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def squared_hinge_loss(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first two derivatives, which are zero for margins of 1 or more."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def fit_linear(
    features: np.ndarray,
    labels: np.ndarray,
    loss: Loss,
    l2_penalty: float,
    sample_weights: np.ndarray | float = 1.0,
) -> LinearModel:
    """Minimize the loss, weighted by ``sample_weights``, plus ``l2_penalty`` times half the squared weight norm."""
    signed_features = np.hstack(
        [features, np.ones((len(features), 1))], dtype=np.float32
    )
    signed_features[np.asarray(labels) == 0] *= -1
    penalties = np.append(np.full(features.shape[1], l2_penalty), _BIAS_PENALTY)

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        losses, slopes, curvatures = sample_weights * np.array(
            loss((signed_features @ weights.astype(np.float32)).astype(float))
        )
        return (
            losses.sum() + penalties @ weights**2 / 2,
            slopes.astype(np.float32),
            curvatures.astype(np.float32),
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        objective, slopes, curvatures = evaluate_objective(weights)
        gradient = slopes @ signed_features + penalties * weights
        hessian = np.diag(penalties)
        for chunk in np.array_split(np.flatnonzero(curvatures > _MIN_IMPROVEMENT), 8):
            scaled = signed_features[chunk] * np.sqrt(
                curvatures[chunk, None], dtype=float
            )
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        while (
            gradient @ step > _MIN_IMPROVEMENT * objective
            and evaluate_objective(weights - step)[0] >= objective
        ):
            step /= 2
        if gradient @ step <= _MIN_IMPROVEMENT * objective:
            break
        weights -= step
    return LinearModel(weights[:-1].astype(np.float32), float(weights[-1]))
