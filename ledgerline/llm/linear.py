"""Softmax regression in numpy, for samples of bounded size."""

from __future__ import annotations

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp / exp.sum(axis=1, keepdims=True)


class LinearModel:
    """Standardised features, one weight vector for each class."""

    def __init__(self, mean: np.ndarray, weights: np.ndarray, bias: np.ndarray):
        self.mean, self.weights, self.bias = mean, weights, bias

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray, weight: np.ndarray | None = None,
            penalty: float = 1e-4, steps: int = 200, rate: float = 0.05) -> LinearModel:
        """Full-batch Adam on cross-entropy. ``targets``: a probability for each class and row."""
        mean = features.mean(axis=0)
        # The added spread keeps rare features, of which there are many, from outweighing the others.
        scale = 1 / (features.std(axis=0) + 0.1)
        x = ((features - mean) * scale).astype(np.float32)
        weight = np.ones(len(x)) if weight is None else weight
        share = (weight / weight.sum())[:, None].astype(np.float32)
        params = np.zeros((x.shape[1] + 1, targets.shape[1]), np.float32)
        first, second = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, steps + 1):
            error = (softmax(x @ params[:-1] + params[-1]) - targets) * share
            gradient = np.vstack([x.T @ error + penalty * params[:-1], error.sum(axis=0, keepdims=True)])
            first = 0.9 * first + 0.1 * gradient
            second = 0.99 * second + 0.01 * gradient ** 2
            params -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        return cls(mean, params[:-1] * scale[:, None], params[-1])

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) @ self.weights + self.bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return softmax(self.logits(features))
