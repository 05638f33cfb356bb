"""Gradient ascent for the small models that are fitted on the driver."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def climb(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int,
          rate: float = 0.05) -> np.ndarray:
    """Follow ``gradient`` upwards with steps scaled by its running mean and spread."""
    x, mean, spread = start.copy(), 0.0, 0.0
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        x += rate * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-9)
    return x


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_logistic(features: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve over ``features``."""
    def gradient(x: np.ndarray) -> np.ndarray:
        return features.T @ (weight * (label - logistic(features @ x))) / len(label) - 1e-4 * x

    return climb(gradient, np.zeros(features.shape[1]), 1500)
