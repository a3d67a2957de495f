"""Gradient-boosted trees over feature histograms, as flat arrays.

Every tree is complete: the children of node i are 2i+1 and 2i+2. A fitted
model is three small arrays, and scoring walks all trees for a whole batch of
rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    base: float               # log-odds before the first tree
    feature: np.ndarray       # trees x inner nodes
    threshold: np.ndarray     # trees x inner nodes; larger values go right
    value: np.ndarray         # trees x leaves, in log-odds

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        n, trees = len(rows), np.arange(len(self.feature))
        node = np.zeros((n, len(trees)), dtype=np.int64)
        at = np.arange(n)[:, None]
        for _ in range(int(self.value.shape[1]).bit_length() - 1):
            right = rows[at, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        odds = self.base + self.value[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-odds))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
        rate: float = 0.2, weight: float = 1.0) -> BoostedTrees:
    """Fit to 0/1 labels by second-order boosting of the logistic loss.

    ``weight`` is the ridge penalty on leaf values. Without rows, or with one
    kind of label only, the model gives every row the smoothed share of ones.
    """
    n, width = rows.shape
    ones = labels.sum()
    base = float(np.log((ones + 1) / (n - ones + 1)))
    inner, leaves = 2 ** depth - 1, 2 ** depth
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    if 0 < ones < n:
        edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(width)]
        binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], axis=1)
        odds = np.full(n, base)
        for t in range(trees):
            p = 1 / (1 + np.exp(-odds))
            slope, curve = labels - p, p * (1 - p)
            node = np.zeros(n, dtype=np.int64)
            for level in range(depth):
                first, count = 2 ** level - 1, 2 ** level
                split = _best_splits(binned, node - first, count, slope, curve, bins, weight)
                for i, (f, b) in enumerate(split):
                    if b < len(edges[f]):
                        feature[t, first + i], threshold[t, first + i] = f, edges[f][b]
                node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > threshold[t, node])
            leaf = node - inner
            value[t] = rate * (np.bincount(leaf, slope, leaves)
                               / (np.bincount(leaf, curve, leaves) + weight))
            odds += value[t, leaf]
    return BoostedTrees(base, feature, threshold, value)


def _best_splits(binned, node, count, slope, curve, bins, weight) -> list[tuple[int, int]]:
    """The feature and bin of the split that gains most, for each node of a level."""
    gains = []
    for f in range(binned.shape[1]):
        cell = node * bins + binned[:, f]
        g = np.bincount(cell, slope, count * bins).reshape(count, bins).cumsum(axis=1)
        h = np.bincount(cell, curve, count * bins).reshape(count, bins).cumsum(axis=1)
        rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
        gain = g ** 2 / (h + weight) + rest_g ** 2 / (rest_h + weight)
        gains.append(gain - g[:, -1:] ** 2 / (h[:, -1:] + weight))
    best = np.stack(gains, axis=1).reshape(count, -1)
    choice = best.argmax(axis=1)
    # A node that no split improves sends all rows left.
    return [(int(c) // bins, int(c) % bins if best[i, c] > 1e-9 else bins)
            for i, c in enumerate(choice)]
