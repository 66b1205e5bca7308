"""Logistic regression on a few features, for counts that Spark has already aggregated."""

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Return the MAP weights under a Gaussian prior with mean ``prior`` and precision ``pull``."""
    weights = prior = np.asarray(prior, float)
    features = np.reshape(features, (-1, len(prior)))
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (labels - probs)) - pull * (weights - prior)
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), gradient)
        # Limit the step size, since full Newton steps overshoot far from the optimum.
        weights = weights + step / max(1, np.abs(step).max())
    return weights
