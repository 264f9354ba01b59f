"""Small gradient-boosted trees with monotonic constraints, held in flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from encore.llm.labelled import logit, sigmoid


@dataclass
class BoostedTrees:
    """Complete binary trees: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; a larger value goes right
    leaf: np.ndarray  # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1] if len(self.feature) else 0
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=int)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return sigmoid(total)


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    signs: list[int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 32,
    ridge: float = 1.0,
    min_weight: float = 2.0,
) -> BoostedTrees:
    """Fit on logistic loss. ``signs`` holds 1, -1 or 0 per feature.

    With 1 the score never falls as the feature grows, with -1 it never rises.
    A split against its sign is refused, and the values below a split on such
    a feature stay on their side of the midpoint.
    """
    inner = 2**depth - 1
    base = float(logit(np.array((y.sum() + 0.5) / (len(y) + 1))))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)])
    total = np.full(len(y), base)
    features, thresholds, leaves = [], [], []

    def value(g, h):
        return -g / (h + ridge)

    for _ in range(trees):
        p = sigmoid(total)
        g, h = p - y, p * (1 - p)
        feature, threshold = np.zeros(inner, dtype=int), np.full(inner, np.inf)
        leaf, node = np.zeros(inner + 1), np.zeros(len(y), dtype=int)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            low, high = bounds[i]
            best = (1e-6, None, None, None)
            gs, hs = g[rows].sum(), h[rows].sum()
            for f, sign in enumerate(signs):
                left_g = np.cumsum(np.bincount(binned[rows, f], g[rows], len(cuts[f]) + 1))[:-1]
                left_h = np.cumsum(np.bincount(binned[rows, f], h[rows], len(cuts[f]) + 1))[:-1]
                left = np.clip(value(left_g, left_h), low, high)
                right = np.clip(value(gs - left_g, hs - left_h), low, high)
                gain = left_g**2 / (left_h + ridge) + (gs - left_g) ** 2 / (hs - left_h + ridge) - gs**2 / (hs + ridge)
                allowed = (left_h >= min_weight) & (hs - left_h >= min_weight) & (sign * (right - left) >= 0)
                gain = np.where(allowed, gain, 0)
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], f, cuts[f][k], (left[k] + right[k]) / 2)
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            if best[1] is not None:
                feature[i], threshold[i], middle = best[1:]
                if signs[feature[i]] > 0:
                    bounds[2 * i + 1], bounds[2 * i + 2] = (low, middle), (middle, high)
                elif signs[feature[i]] < 0:
                    bounds[2 * i + 1], bounds[2 * i + 2] = (middle, high), (low, middle)
            node[rows] = 2 * i + 1 + (x[rows, feature[i]] > threshold[i])
        for j in range(inner + 1):
            rows = node == inner + j
            leaf[j] = rate * np.clip(value(g[rows].sum(), h[rows].sum()), *bounds[inner + j])
        total += leaf[node - inner]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return BoostedTrees(base, np.array(features), np.array(thresholds), np.array(leaves))
