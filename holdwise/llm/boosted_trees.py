"""Histogram gradient-boosted trees for a yes/no label, kept as flat arrays.

Trees are complete and binary: node n has children 2n + 1 and 2n + 2. All trees lie in two
matrices (feature and threshold per inner node) and one of leaf values, so a batch of rows
walks every tree with a few numpy lookups per level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); a row goes right if its value is greater
    leaf: np.ndarray  # (trees, leaves)
    prior: float  # log odds before any tree

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.prior)
        here = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[here, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.15,
    smoothing: float = 2.0,
) -> Trees:
    """Fit `trees` trees to (rows, labels) by second-order boosting over feature histograms.

    Without rows the probability is 0.5 everywhere; with one label only, near that label.
    """
    n, width = rows.shape
    inner = 2**depth - 1
    share = (labels.sum() + 0.5) / (n + 1)
    model = Trees(
        np.zeros((trees, inner), dtype=np.int64),
        np.full((trees, inner), np.inf),
        np.zeros((trees, inner + 1)),
        float(np.log(share / (1 - share))),
    )
    if n == 0 or labels.min() == labels.max():
        return model
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)])
    total = np.full(n, model.prior)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, width_here = 2**level - 1, 2**level
            _split_level(model, t, first, width_here, node, binned, edges, bins, slope, curve, smoothing)
            feature, threshold = model.feature[t][node], model.threshold[t][node]
            node = 2 * node + 1 + (rows[np.arange(n), feature] > threshold)
        leaf = node - inner
        up = np.bincount(leaf, slope, inner + 1)
        model.leaf[t] = rate * up / (np.bincount(leaf, curve, inner + 1) + smoothing)
        total += model.leaf[t][leaf]
    return model


def _split_level(model, t, first, count, node, binned, edges, bins, slope, curve, smoothing):
    """Give each of the `count` nodes from `first` on the split with the greatest gain."""
    best = np.zeros(count)
    for f, cuts in enumerate(edges):
        place = (node - first) * bins + binned[f]
        left_slope = np.bincount(place, slope, count * bins).reshape(count, bins).cumsum(1)
        left_curve = np.bincount(place, curve, count * bins).reshape(count, bins).cumsum(1)
        all_slope, all_curve = left_slope[:, -1:], left_curve[:, -1:]
        gain = (
            left_slope**2 / (left_curve + smoothing)
            + (all_slope - left_slope) ** 2 / (all_curve - left_curve + smoothing)
            - all_slope**2 / (all_curve + smoothing)
        )[:, : len(cuts)]
        if not len(cuts):
            continue
        cut = gain.argmax(1)
        better = gain[np.arange(count), cut] > best + 1e-9
        best[better] = gain[np.arange(count), cut][better]
        model.feature[t, first : first + count][better] = f
        model.threshold[t, first : first + count][better] = cuts[cut][better]
