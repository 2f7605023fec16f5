"""Histogram gradient-boosted trees for yes-or-no labels, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64
_DEPTH = 4
_TREES = 80
_RATE = 0.15
_CALM = 1.0  # added to a leaf's weight
_LEAST = 5.0  # weight of a leaf


@dataclass(frozen=True)
class Trees:
    """Full binary trees as arrays: node k of a tree has the children 2k+1 and
    2k+2; a row goes right if its feature exceeds the node's limit."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(_DEPTH):
                node = 2 * node + 1 + (rows[each, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost the logistic loss. Without rows, every probability is one half."""
    inner = (1 << _DEPTH) - 1
    if not len(rows):
        return Trees(0.0, *(np.zeros((0, n)) for n in (inner, inner, inner + 1)))
    edges = [np.unique(np.quantile(x, np.arange(1, _BINS) / _BINS)) for x in rows.T]
    binned = np.stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T)], 1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start, features, limits, leaves = float(np.log(share / (1 - share))), [], [], []
    total = np.full(len(rows), start)
    for _ in range(_TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for depth in range(_DEPTH):
            first, n = (1 << depth) - 1, 1 << depth
            best = np.full(n, 1e-6)
            for f, edge in enumerate(edges):
                at = (node - first) * _BINS + binned[:, f]
                g, h = (np.bincount(at, x, n * _BINS).reshape(n, _BINS).cumsum(1) for x in (slope, weight))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g ** 2 / (h + _CALM) + (all_g - g) ** 2 / (all_h - h + _CALM) - all_g ** 2 / (all_h + _CALM)
                gain[(h < _LEAST) | (all_h - h < _LEAST)] = 0
                cut = gain[:, :len(edge)].argmax(1)
                better = np.flatnonzero(gain[np.arange(n), cut] > best)
                best[better] = gain[better, cut[better]]
                feature[first + better], limit[first + better] = f, edge[cut[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, weight))
        leaf = _RATE * g / (h + _CALM)
        total += leaf[node - inner]
        features.append(feature), limits.append(limit), leaves.append(leaf)
    return Trees(start, np.array(features), np.array(limits), np.array(leaves))
