"""Small gradient-boosted trees for features with few distinct values.

Models are fitted on bounded samples and are a few kilobytes, so tasks can carry them.
"""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classification with logistic loss; every tree has ``depth`` levels of splits."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32, least: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        x, y = np.asarray(x, float), np.asarray(y, float)
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins)[1:-1], method="lower")) for c in x.T]
        binned = np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, x.T)], 1)
        rows, nodes = np.arange(len(y)), (1 << self.depth) - 1
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.feature = np.zeros((self.trees, nodes), int)
        self.split = np.full((self.trees, nodes), self.bins)
        self.leaf = np.zeros((self.trees, nodes + 1))
        score = np.full(len(y), self.base)
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            slope, bend, node = y - p, p * (1 - p), np.zeros(len(y), int)
            for level in range(self.depth):
                first, width = (1 << level) - 1, 1 << level
                best = np.full(width, 1e-9)
                for f in range(x.shape[1]):
                    cell = (node - first) * self.bins + binned[:, f]
                    g, h = (np.bincount(cell, v, width * self.bins).reshape(width, -1).cumsum(1) for v in (slope, bend))
                    whole_g, whole_h = g[:, -1:], h[:, -1:]
                    gain = (g**2 / (h + self.least) + (whole_g - g) ** 2 / (whole_h - h + self.least)
                            - whole_g**2 / (whole_h + self.least))
                    at = gain.argmax(1)
                    better = gain[np.arange(width), at] > best
                    best[better] = gain[np.arange(width), at][better]
                    self.feature[t, first : first + width][better] = f
                    self.split[t, first : first + width][better] = at[better]
                node = 2 * node + 1 + (binned[rows, self.feature[t, node]] > self.split[t, node])
            at = node - nodes
            g, h = np.bincount(at, slope, nodes + 1), np.bincount(at, bend, nodes + 1)
            self.leaf[t] = self.rate * g / (h + self.least)
            score += self.leaf[t, at]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for every row."""
        x = np.asarray(x, float).reshape(-1, len(self.edges))
        binned = np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, x.T)], 1)
        rows, score = np.arange(len(x)), np.full(len(x), self.base)
        for feature, split, leaf in zip(self.feature, self.split, self.leaf):
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (binned[rows, feature[node]] > split[node])
            score += leaf[node - len(split)]
        return 1 / (1 + np.exp(-score))
