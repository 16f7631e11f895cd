"""Gradient-boosted decision trees with monotonic constraints, held as flat numpy node arrays.

Trees are complete binary trees in heap order: the children of node ``i`` are
``2 i + 1`` and ``2 i + 2``, so a batch of rows walks all trees with a few
array operations per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Trees:
    """Node arrays of all trees: ``feature`` and ``threshold`` of the inner nodes, ``value`` of the leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        total = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return sigmoid(total)


def _best_split(bins, grad, hess, signs, n_bins, low, high, smoothing):
    """Feature, bin and child values of the split that lowers the loss most, or None."""
    best, best_gain = None, 1e-6
    g, h = grad.sum(), hess.sum()
    here = np.clip(-g / (h + smoothing), low, high)
    loss = g * here + 0.5 * (h + smoothing) * here**2
    for j, sign in enumerate(signs):
        left_g = np.cumsum(np.bincount(bins[:, j], grad, n_bins))[:-1]
        left_h = np.cumsum(np.bincount(bins[:, j], hess, n_bins))[:-1]
        right_g, right_h = g - left_g, h - left_h
        left = np.clip(-left_g / (left_h + smoothing), low, high)
        right = np.clip(-right_g / (right_h + smoothing), low, high)
        gain = loss - (left_g * left + 0.5 * (left_h + smoothing) * left**2
                       + right_g * right + 0.5 * (right_h + smoothing) * right**2)
        gain[(sign * (right - left) < 0) | (left_h < 1) | (right_h < 1)] = 0
        k = int(np.argmax(gain))
        if gain[k] > best_gain:
            best, best_gain = (j, k, left[k], right[k]), gain[k]
    return best


def fit(x: np.ndarray, y: np.ndarray, signs: tuple[int, ...], n_trees: int = 60, depth: int = 3,
        rate: float = 0.2, n_bins: int = 64, smoothing: float = 1.0) -> Trees:
    """Fit trees to 0/1 labels by second-order boosting of the logistic loss.

    ``signs`` holds one constraint per feature: 1 if the score may only rise
    with the feature, -1 if it may only fall, 0 if free. A split of a
    constrained feature must order its two children that way, and the middle
    between them then bounds every value below them, so the whole tree, and
    with it the sum of trees, is monotonic.
    """
    values = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins))) for column in x.T]
    edges = [(v[1:] + v[:-1]) / 2 for v in values]  # thresholds lie in the gaps between values
    bins = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    total, inner = np.full(len(y), bias), 2**depth - 1
    feature = np.zeros((n_trees, inner), np.int32)
    threshold = np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, inner + 1))
    for t in range(n_trees):
        p = sigmoid(total)
        grad, hess = p - y, p * (1 - p)
        members, worth, bounds = {0: np.arange(len(y))}, {0: 0.0}, {0: (-np.inf, np.inf)}
        for node in range(inner):
            rows, (low, high) = members.pop(node), bounds[node]
            split = len(rows) > 1 and _best_split(bins[rows], grad[rows], hess[rows], signs, n_bins, low, high, smoothing)
            left, right = 2 * node + 1, 2 * node + 2
            if not split:  # all rows go left
                members |= {left: rows, right: rows[:0]}
                worth |= {left: worth[node], right: worth[node]}
                bounds |= {left: (low, high), right: (low, high)}
                continue
            j, k, left_value, right_value = split
            feature[t, node], threshold[t, node] = j, edges[j][k]
            goes_right = bins[rows, j] > k
            members |= {left: rows[~goes_right], right: rows[goes_right]}
            worth |= {left: left_value, right: right_value}
            middle = (left_value + right_value) / 2
            bounds |= {left: (low, middle) if signs[j] > 0 else (middle, high) if signs[j] < 0 else (low, high),
                       right: (middle, high) if signs[j] > 0 else (low, middle) if signs[j] < 0 else (low, high)}
        for leaf, rows in members.items():
            value[t, leaf - inner] = rate * worth[leaf]
            total[rows] += value[t, leaf - inner]
    return Trees(feature, threshold, value, bias)
