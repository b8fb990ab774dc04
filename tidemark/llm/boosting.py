"""Gradient-boosted trees on feature histograms, kept as flat numpy arrays.

Every tree is complete to its depth: inner node ``i`` has the children ``2i + 1`` and ``2i + 2``, so
a batch of rows walks all trees by index arithmetic. A node without a useful split sends all
rows left.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    base: float  # log odds before the first tree
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # larger values go right
    leaf: np.ndarray  # trees x leaves, in log odds

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        depth = int(np.log2(self.leaf.shape[1]))
        odds, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(x), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            odds += leaf[at - len(feature)]
        return 1 / (1 + np.exp(-odds))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    directions: np.ndarray | None = None,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    least_weight: float = 2.0,
    shrink: float = 1.0,
) -> Trees:
    """Fit logistic loss on features ``x`` and labels 0 or 1.

    ``directions`` has 1, -1 or 0 for each feature: the score may then only rise, only fall, or do
    either as that feature grows. Without rows the score is 0.5 everywhere.
    """
    n, width = x.shape
    directions = np.zeros(width, int) if directions is None else directions
    inner, leaves = 2**depth - 1, 2**depth
    share = np.clip((y.sum() + 0.5) / (n + 1), 1e-4, 1 - 1e-4)
    base = float(np.log(share / (1 - share)))
    model = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if not n or y.min() == y.max():
        return model
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], axis=1)
    odds = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        gradient, weight = y - p, np.maximum(p * (1 - p), 1e-9)
        at = np.zeros(n, np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            best = np.full(nodes, 1e-6)
            total_g = np.bincount(at - first, gradient, nodes)
            total_w = np.bincount(at - first, weight, nodes)
            whole = total_g**2 / (total_w + shrink)
            split = {}
            for f in range(width):
                cell = (at - first) * bins + binned[:, f]
                g = np.bincount(cell, gradient, nodes * bins).reshape(nodes, bins).cumsum(1)[:, :-1]
                w = np.bincount(cell, weight, nodes * bins).reshape(nodes, bins).cumsum(1)[:, :-1]
                rest_g, rest_w = total_g[:, None] - g, total_w[:, None] - w
                gain = g**2 / (w + shrink) + rest_g**2 / (rest_w + shrink) - whole[:, None]
                left, right = g / (w + shrink), rest_g / (rest_w + shrink)
                gain[(w < least_weight) | (rest_w < least_weight) | (directions[f] * (right - left) < 0)] = 0
                gain[:, len(cuts[f]) :] = 0
                place = gain.argmax(1)
                for k in np.flatnonzero(gain[np.arange(nodes), place] > best):
                    best[k] = gain[k, place[k]]
                    split[k] = (f, place[k], left[k, place[k]], right[k, place[k]])
            for k in range(nodes):
                node = first + k
                for child in (2 * node + 1, 2 * node + 2):
                    low[child], high[child] = low[node], high[node]
                if k in split:
                    f, place, left, right = split[k]
                    model.feature[t, node], model.threshold[t, node] = f, cuts[f][place]
                    if directions[f]:
                        # Nothing below may cross the middle, or a later split would undo the order.
                        middle = np.clip((left + right) / 2, low[node], high[node])
                        lower, upper = (2 * node + 1, 2 * node + 2)[:: directions[f]]
                        high[lower], low[upper] = middle, middle
            at = 2 * at + 1 + (x[np.arange(n), model.feature[t][at]] > model.threshold[t][at])
        g, w = np.bincount(at - inner, gradient, leaves), np.bincount(at - inner, weight, leaves)
        value = np.clip(g / (w + shrink), low[inner:], high[inner:])
        # An empty leaf takes a value its bounds allow, as unseen rows may reach it.
        model.leaf[t] = rate * value
        odds += model.leaf[t][at - inner]
    return model
