"""Small logistic models fitted on the driver from a bounded sample."""

from __future__ import annotations

import numpy as np


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


class Logistic:
    """Ridge-penalised logistic regression on standardised features."""

    def __init__(self, penalty: float = 1.0, steps: int = 8):
        self.penalty, self.steps = penalty, steps

    def fit(self, x: np.ndarray, y: np.ndarray) -> "Logistic":
        """Newton steps; with no rows or one class only, the smoothed share of ones is predicted."""
        x = np.asarray(x, np.float64)
        self.mean = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
        self.scale = x.std(axis=0) + 1e-6 if len(x) else np.ones(x.shape[1])
        self.weights = np.zeros(x.shape[1] + 1)
        self.weights[0] = logit((np.sum(y) + 0.5) / (len(y) + 1))
        if len(np.unique(y)) < 2:
            return self
        z = np.column_stack([np.ones(len(x)), (x - self.mean) / self.scale])
        ridge = np.full(z.shape[1], self.penalty)
        ridge[0] = 1e-6
        for _ in range(self.steps):
            p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
            slope = z.T @ (p - y) + ridge * self.weights
            curve = (z.T * np.maximum(p * (1 - p), 1e-4)) @ z + np.diag(ridge)
            self.weights -= np.linalg.solve(curve, slope)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        z = (np.asarray(x, np.float64) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(z @ self.weights[1:] + self.weights[0], -30, 30)))


def out_of_fold(x: np.ndarray, y: np.ndarray, folds: int = 5, **settings: float) -> np.ndarray:
    """Predictions for each row by a model that has not seen it."""
    fold = np.arange(len(y)) % folds
    predicted = np.zeros(len(y))
    for k in range(folds):
        predicted[fold == k] = Logistic(**settings).fit(x[fold != k], y[fold != k]).predict(x[fold == k])
    return predicted
