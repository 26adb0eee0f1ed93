"""Binary logistic regression for the small, bounded aggregate tables that operators produce."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def logit(probs: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds, the inverse of :func:`sigmoid`."""
    return np.log(probs / (1 - probs))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    stiffness: float | np.ndarray,
) -> np.ndarray:
    """Fit weights to soft ``targets`` by Newton's method, with L2 regularisation towards ``prior``.

    ``stiffness`` is the regularisation strength. Row ``i`` represents ``counts[i]`` examples. A
    feature that is zero in every row keeps its prior weight.
    """
    stiffness = np.broadcast_to(stiffness, prior.shape)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + stiffness @ (weights - prior) ** 2 / 2

    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + stiffness * (
            weights - prior
        )
        hessian = features.T * (counts * probs * (1 - probs)) @ features + np.diag(
            stiffness
        )
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-7 and loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= 1e-7:
            break
    return weights
