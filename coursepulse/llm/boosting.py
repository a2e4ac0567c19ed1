"""Histogram gradient-boosted trees for a yes/no label, flattened into arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees in one set of node arrays; a leaf points to itself, so every walk has equal steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        margin = np.full(len(rows), self.prior)
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                below = rows[every, self.feature[node]] <= self.threshold[node]
                node = np.where(below, self.left[node], self.right[node])
            margin += self.value[node]
        return 1 / (1 + np.exp(-margin))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
        rate: float = 0.15, min_rows: int = 20, penalty: float = 1.0) -> Trees:
    """Boost ``trees`` trees of the given depth on the logistic loss.

    Features are cut into quantile bins once. A split is chosen from histograms of
    gradients per bin. Without rows, or with one label only, there is no split and
    the score is the smoothed share of label 1.
    """
    labels = np.asarray(labels, dtype=float)
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share / (1 - share)))
    width = rows.shape[1]
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else np.zeros(1)
             for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], axis=1)
    flat = binned + np.arange(width) * bins
    margin = np.full(len(rows), prior)
    feature, threshold, left, right, value, roots = [], [], [], [], [], []

    def grow(chosen: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, level: int) -> int:
        at = len(feature)
        weight = -rate * gradient[chosen].sum() / (hessian[chosen].sum() + penalty)
        for array, start in ((feature, 0), (threshold, 0.0), (left, at), (right, at), (value, weight)):
            array.append(start)
        if level < depth and len(chosen) >= 2 * min_rows:
            slots = flat[chosen].ravel()
            sums = [np.bincount(slots, np.repeat(w[chosen], width), width * bins).reshape(width, bins).cumsum(1)
                    for w in (gradient, hessian, np.ones(len(gradient)))]
            (g, h, n), total = sums, [s[0, -1] for s in sums]
            gain = g**2 / (h + penalty) + (total[0] - g)**2 / (total[1] - h + penalty)
            gain[(n < min_rows) | (total[2] - n < min_rows)] = -np.inf
            best = int(np.argmax(gain))
            if gain.flat[best] > total[0]**2 / (total[1] + penalty) + 1e-6:
                f, b = divmod(best, bins)
                goes_left = binned[chosen, f] <= b
                feature[at], threshold[at] = f, float(edges[f][b])
                left[at] = grow(chosen[goes_left], gradient, hessian, level + 1)
                right[at] = grow(chosen[~goes_left], gradient, hessian, level + 1)
                return at
        margin[chosen] += weight
        return at

    if 0 < labels.sum() < len(labels):
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            roots.append(grow(np.arange(len(rows)), p - labels, p * (1 - p), 0))
    return Trees(*(np.array(x, dtype=t) for x, t in (
        (feature, int), (threshold, float), (left, int), (right, int), (value, float), (roots, int))), depth, prior)
