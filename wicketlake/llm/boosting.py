"""Gradient-boosted trees on binned features, for two classes.

Trees are complete and kept as flat arrays, so scoring walks all rows down one
level at a time with array indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``above`` by tree and inner node, ``leaf`` by tree and leaf."""

    base: float
    feature: np.ndarray
    above: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        depth = int(np.log2(self.leaf.shape[1])) if self.leaf.size else 0
        for feature, above, leaf in zip(self.feature, self.above, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > above[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
              least: float = 5.0, ridge: float = 1.0) -> Trees:
    """Fit on rows ``x`` with labels ``y``.  With one label only, or no row, the score is constant."""
    n, width = x.shape
    share = (y.sum() + 1) / (n + 2)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    feature, above, leaf = [], [], []
    if n and 0 < y.sum() < n:
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
        binned = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1)
        column = np.arange(width) * bins
        total = np.full(n, base)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-total))
            slope, curve = p - y, p * (1 - p)
            node, f_of, t_of = np.zeros(n, np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf)
            for level in range(depth):
                first, count = 2 ** level - 1, 2 ** level
                cell = ((node - first)[:, None] * width * bins + column + binned).ravel()
                g, h = (np.bincount(cell, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(2)
                        for v in (slope, curve))
                g_all, h_all = g[:, :, -1:], h[:, :, -1:]
                gain = g ** 2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all ** 2 / (h_all + ridge)
                gain[(h < least / 4) | (h_all - h < least / 4)] = -1
                best = gain.reshape(count, -1).argmax(1)
                chosen, cut = best // bins, best % bins
                for k in range(count):
                    if gain[k, chosen[k], cut[k]] > 1e-6 and cut[k] < len(edges[chosen[k]]):
                        f_of[first + k], t_of[first + k] = chosen[k], edges[chosen[k]][cut[k]]
                node = 2 * node + 1 + (x[np.arange(n), f_of[node]] > t_of[node])
            at = node - inner
            value = -rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, curve, inner + 1) + ridge)
            total += value[at]
            feature.append(f_of), above.append(t_of), leaf.append(value)
    shape = (len(leaf), -1) if leaf else (0, 0)
    return Trees(base, np.array(feature, np.int64).reshape(shape), np.array(above).reshape(shape), np.array(leaf).reshape(shape))
