"""Logistic regression on a few features, by Newton's method."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Coefficients, the constant last; the ridge keeps them finite when the classes can be separated."""
    x = np.hstack([np.asarray(features, float), np.ones((len(features), 1))])
    y = np.asarray(labels, float)
    weight = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = probability(x[:, :-1], weight)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ weight)
        weight += step
        if np.abs(step).max() < 1e-8:
            break
    return weight


def probability(features: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The modelled chance of label 1, strictly between 0 and 1."""
    return 1 / (1 + np.exp(-np.clip(np.asarray(features, float) @ weight[:-1] + weight[-1], -35, 35)))
