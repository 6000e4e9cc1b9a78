"""Gradient-boosted trees in numpy, for training sets that fit one machine."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Binary classifier of trees that test one feature on each level."""

    def fit(self, features: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4,
            rate: float = 0.25) -> BoostedTrees:
        quantiles = np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        self.edges = [np.unique(quantiles[:, f]) for f in range(features.shape[1])]
        binned = self._binned(features)
        count, width = binned.shape
        self.base = float(np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3)))
        self.tests, self.leaves = [], []
        score = np.full(count, self.base)
        cell = binned + np.arange(width) * BINS
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            gradient, curvature = labels - p, p * (1 - p)
            node, tests = np.zeros(count, np.int64), []
            for level in range(depth):
                at = (cell + (node * width * BINS)[:, None]).ravel()
                sums = [np.bincount(at, np.repeat(v, width), (1 << level) * width * BINS)
                        .reshape(-1, width, BINS).cumsum(axis=2) for v in (gradient, curvature)]
                (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
                gain = (g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1)).sum(axis=0)
                feature, cut = divmod(int(gain.argmax()), BINS)
                tests.append((feature, cut))
                node = node * 2 + (binned[:, feature] > cut)
            leaves = rate * np.bincount(node, gradient, 1 << depth) / (np.bincount(node, curvature, 1 << depth) + 1)
            self.tests.append(tests)
            self.leaves.append(leaves)
            score += leaves[node]
        return self

    def _binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, f]) for f, e in enumerate(self.edges)], axis=1)

    def logits(self, features: np.ndarray) -> np.ndarray:
        binned = np.ascontiguousarray(self._binned(features).T.astype(np.uint8))
        score = np.full(len(features), self.base)
        for tests, leaves in zip(self.tests, self.leaves):
            node = np.zeros(len(features), np.int64)
            for feature, cut in tests:
                node = node * 2 + (binned[feature] > cut)
            score += leaves[node]
        return score
