"""A small gradient-boosted tree classifier, trained and applied on NumPy arrays."""

from __future__ import annotations

import numpy as np

DEPTH = 3


class BoostedTrees:
    """Logistic boosting with complete trees of depth three over quantile thresholds."""

    def __init__(self, rounds: int = 60, rate: float = 0.3, cuts: int = 12, smoothing: float = 1.0):
        self.rounds, self.rate, self.cuts, self.smoothing = rounds, rate, cuts, smoothing

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        splits = [(f, c) for f in range(x.shape[1])
                  for c in np.unique(np.quantile(x[:, f], np.linspace(0, 1, self.cuts, endpoint=False)))]
        above = np.stack([x[:, f] > c for f, c in splits], axis=1)
        self.feature = np.zeros((self.rounds, 2 ** DEPTH - 1), int)
        self.cut = np.zeros((self.rounds, 2 ** DEPTH - 1))
        self.leaf = np.zeros((self.rounds, 2 ** DEPTH))
        score = np.zeros(len(y))
        for t in range(self.rounds):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), int)
            for n in range(2 ** DEPTH - 1):
                here = node == n
                up_slope, up_bend = slope[here] @ above[here], bend[here] @ above[here]
                down_slope, down_bend = slope[here].sum() - up_slope, bend[here].sum() - up_bend
                gain = up_slope ** 2 / (up_bend + self.smoothing) + down_slope ** 2 / (down_bend + self.smoothing)
                best = int(gain.argmax())
                self.feature[t, n], self.cut[t, n] = splits[best]
                node[here] = 2 * n + 1 + above[here, best]
            node -= 2 ** DEPTH - 1
            total, weight = (np.bincount(node, w, 2 ** DEPTH) for w in (slope, bend))
            self.leaf[t] = self.rate * total / (weight + self.smoothing)
            score += self.leaf[t, node]
        return self

    def chance(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        trees, node = np.arange(self.rounds), np.zeros((len(x), self.rounds), int)
        for _ in range(DEPTH):
            up = np.take_along_axis(x, self.feature[trees, node], axis=1) > self.cut[trees, node]
            node = 2 * node + 1 + up
        return 1 / (1 + np.exp(-self.leaf[trees, node - 2 ** DEPTH + 1].sum(axis=1)))
