"""Small linear models, fitted on bounded samples that the caller gathers."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a logistic model, the constant last; labels may be probabilities.

    Columns are scaled to unit deviation for the accelerated gradient steps, so
    the result does not depend on their units. No rows give weights of zero.
    """
    weights = np.zeros(rows.shape[1] + 1)
    if not len(rows):
        return weights
    scale = np.where((deviation := rows.std(0)) > 1e-9, deviation, np.inf)
    x = np.column_stack([rows / scale, np.ones(len(rows))]).astype(np.float32)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature, by power iteration
        probe = (x @ probe) @ x
        curvature = np.linalg.norm(probe)
        probe /= curvature
    rate, ahead = 4 * len(x) / curvature, weights
    for step in range(steps):
        miss = sigmoid(x @ ahead.astype(np.float32)) - labels
        slope = miss.astype(np.float32) @ x / len(x) + penalty * ahead
        new = ahead - rate * slope
        ahead, weights = new + step / (step + 3) * (new - weights), new
    weights[:-1] /= scale
    return weights
