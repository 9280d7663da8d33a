"""Logistic regression for in-memory samples with a small number of dense features."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 25


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without numerical overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float, offset: np.ndarray | float
) -> np.ndarray:
    """Fit weights by Newton's method, with an L2 ``penalty`` and a fixed log-odds ``offset``."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(offset + features @ weights)
        gradient = features.T @ (labels - probabilities) - penalty * weights
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        # Limit the step size, since a full Newton step can overshoot far from the optimum.
        weights += step / max(np.abs(step).max(), 1)
    return weights
