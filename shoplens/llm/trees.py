"""Gradient-boosted trees for two classes, kept as flat numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass
class Trees:
    """Complete binary trees of equal depth; node k has the children 2k + 1 and 2k + 2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # go right above it
    value: np.ndarray  # trees x leaves
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, falling: tuple[int, ...] = (), n_trees: int = 60, depth: int = 3, rate: float = 0.2, calm: float = 5.0
) -> Trees:
    """Fit logistic loss.  The probability never rises with a feature listed in ``falling``.

    Each node of a tree has a range its leaves must keep to.  A split on a
    falling feature is allowed only if its left side has the higher value, and
    the middle of both values then parts the ranges of the two sides.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, _BINS + 1)[1:-1])) for column in x.T] if len(x) else []
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1) if len(x) else None
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        n_trees = 0
    inner = 2**depth - 1
    feature = np.zeros((n_trees, inner), np.int64)
    threshold = np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, inner + 1))
    total = np.full(len(y), start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            best = (1e-6, None)
            middle = 0.0
            for f, c in enumerate(cuts):
                g = np.cumsum(np.bincount(binned[rows, f], slope[rows], len(c) + 1))
                h = np.cumsum(np.bincount(binned[rows, f], bend[rows], len(c) + 1))
                left = np.clip(g[:-1] / (h[:-1] + calm), low[k], high[k])
                right = np.clip((g[-1] - g[:-1]) / (h[-1] - h[:-1] + calm), low[k], high[k])
                whole = np.clip(g[-1] / (h[-1] + calm), low[k], high[k])
                # Fall of the loss, to second order, with the values as clipped.
                score = lambda v, g, h: g * v - 0.5 * (h + calm) * v * v
                gain = score(left, g[:-1], h[:-1]) + score(right, g[-1] - g[:-1], h[-1] - h[:-1]) - score(whole, g[-1], h[-1])
                if f in falling:
                    gain[left < right] = 0
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    best, middle = (gain[at], (f, at)), (left[at] + right[at]) / 2
            a, b = 2 * k + 1, 2 * k + 2
            low[[a, b]], high[[a, b]] = low[k], high[k]
            node[rows] = a
            if best[1]:
                f, at = best[1]
                feature[t, k], threshold[t, k] = f, cuts[f][at]
                node[rows[binned[rows, f] > at]] = b
                if f in falling:
                    low[a] = high[b] = middle
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        value[t] = rate * np.clip(g / (h + calm), low[inner:], high[inner:])
        total += value[t][leaf]
    return Trees(feature, threshold, value, start)
