"""Logistic calibration of raw scores to probabilities."""

import numpy as np

RIDGE = 1e-3
NEWTON_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_sigmoid(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling. Smoothed targets keep both finite for separable classes."""
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    scale = scores.std() or 1.0
    inputs = np.stack([scores / scale, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(weights @ inputs)
        hessian = (inputs * counts * probs * (1 - probs)) @ inputs.T + RIDGE * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs @ (counts * (targets - probs)) - RIDGE * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0] / scale), float(weights[1])
