"""Gradient-boosted regression trees for squared error.

Second-order boosting with an L2 leaf penalty (Chen and Guestrin, 2016):
leaf weight ``-G / (H + lambda)``, split gain
``G_L²/(H_L+λ) + G_R²/(H_R+λ) - G²/(H+λ)``, shrinkage ``eta`` and a base
score equal to the training mean. Split candidates are quantiles of each
feature. A level of a tree is grown from sums of gradients per (node,
feature, bin), and sums of several parts of the data add up, so the same
trees grow from one array or from blocks spread over a cluster.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Split candidates per feature, at evenly spaced quantiles.
BINS = 256
ETA, PENALTY, MIN_ROWS = 0.3, 1.0, 1.0


@dataclass
class Booster:
    base: float
    eta: float = ETA
    trees: list = field(default_factory=list)  # each: (feature, threshold, left, right, value)

    def steps(self, x: np.ndarray, counts=()):
        """Predictions of the first 1, 2, ... trees, at the given tree counts only."""
        out = np.full(len(x), self.base)
        for k, (feature, threshold, left, right, value) in enumerate(self.trees, 1):
            node = np.zeros(len(x), dtype=np.int64)
            while (inner := np.flatnonzero(left[node] >= 0)).size:
                at = node[inner]
                node[inner] = np.where(x[inner, feature[at]] <= threshold[at], left[at], right[at])
            out += self.eta * value[node]
            if k in counts:
                yield k, out.copy()

    def predict(self, x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype=float)
        return next((p for _, p in self.steps(x, {len(self.trees)})), np.full(len(x), self.base))

    def to_arrays(self) -> dict:
        """Flat arrays for storage in a model table."""
        return {"base": self.base, "eta": self.eta,
                "trees": [[a.tolist() for a in t] for t in self.trees]}

    @staticmethod
    def from_arrays(d: dict) -> "Booster":
        kinds = (np.int64, float, np.int64, np.int64, float)
        return Booster(d["base"], d["eta"], [tuple(np.asarray(a, k) for a, k in zip(t, kinds)) for t in d["trees"]])


class GrowingTree:
    """A tree over binned features, grown one level at a time from gradient sums."""

    def __init__(self):
        self.feature, self.bin, self.left, self.right, self.value = [0], [0], [-1], [-1], [0.0]
        self.open = [0]

    def leaf_of(self, bins: np.ndarray) -> np.ndarray:
        """The leaf that each row of bins reaches."""
        feature, split, left, right = (np.array(a) for a in (self.feature, self.bin, self.left, self.right))
        node = np.zeros(len(bins), dtype=np.int64)
        while (inner := np.flatnonzero(left[node] >= 0)).size:
            at = node[inner]
            node[inner] = np.where(bins[inner, feature[at]] <= split[at], left[at], right[at])
        return node

    def sums(self, bins: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Gradient sums and row counts by open node, feature and bin."""
        slot = np.full(len(self.left), -1)
        slot[self.open] = np.arange(len(self.open))
        slot = slot[self.leaf_of(bins)]
        here = slot >= 0
        slot, bins, gradient = slot[here], bins[here], gradient[here]
        out = np.empty((2, len(self.open), bins.shape[1], BINS + 1))
        for j in range(bins.shape[1]):
            cell = slot * (BINS + 1) + bins[:, j]
            out[0, :, j].flat = np.bincount(cell, gradient, out[0, :, j].size)
            out[1, :, j].flat = np.bincount(cell, minlength=out[1, :, j].size)
        return out

    def grow(self, splits: np.ndarray) -> None:
        """Split every open node by its row of `best_splits`; a node without a gain stays a leaf."""
        grown = []
        for node, (gain, feature, split, g_left, h_left, g, h) in zip(self.open, splits):
            self.value[node] = -g / (h + PENALTY)
            if gain > 1e-12:
                self.feature[node], self.bin[node] = int(feature), int(split)
                self.left[node], self.right[node] = len(self.left), len(self.left) + 1
                grown += [self.left[node], self.right[node]]
                for a, fresh in ((self.feature, 0), (self.bin, 0), (self.left, -1), (self.right, -1)):
                    a += [fresh, fresh]
                self.value += [-g_left / (h_left + PENALTY), -(g - g_left) / (h - h_left + PENALTY)]
        self.open = grown

    def finished(self, edges: list[np.ndarray]) -> tuple:
        """The tree with thresholds in feature units."""
        inner = [n >= 0 for n in self.left]
        threshold = [float(edges[f][b]) if i else 0.0 for i, f, b in zip(inner, self.feature, self.bin)]
        return (np.array(self.feature), np.array(threshold), np.array(self.left), np.array(self.right),
                np.where(inner, 0.0, self.value))


def best_splits(sums: np.ndarray) -> np.ndarray:
    """Per node: gain, feature, bin, gradient and rows on the left, gradient and rows in all.

    The gain is -inf where no bin leaves rows on both sides.
    """
    left_g, left_h = sums.cumsum(axis=3)
    g, h = left_g[:, :, -1:], left_h[:, :, -1:]
    right_g, right_h = g - left_g, h - left_h
    gain = left_g ** 2 / (left_h + PENALTY) + right_g ** 2 / (right_h + PENALTY) - g ** 2 / (h + PENALTY)
    gain = np.where((left_h >= MIN_ROWS) & (right_h >= MIN_ROWS), gain, -np.inf).reshape(len(gain), -1)
    best, node = gain.argmax(axis=1), np.arange(len(gain))
    feature, split = np.divmod(best, sums.shape[3])
    return np.column_stack([gain[node, best], feature, split, left_g[node, feature, split], left_h[node, feature, split],
                            g[:, 0, 0], h[:, 0, 0]])


def quantile_edges(x: np.ndarray) -> list[np.ndarray]:
    """Split candidates of each column."""
    return [np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="inverted_cdf")) for column in x.T]


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Index of the first edge that is not below each value; a split at bin b sends x <= edges[b] left."""
    return np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)]).astype(np.int16)


def fit(x: np.ndarray, y: np.ndarray, n_trees: int = 50, max_depth: int = 3, edges: list[np.ndarray] | None = None) -> Booster:
    """Fit a booster to one array; deterministic for a given input."""
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    booster = Booster(float(y.mean()) if len(y) else 0.0)
    if not len(y) or not x.shape[1]:
        return booster
    edges = quantile_edges(x) if edges is None else edges
    bins, predicted = binned(x, edges), np.full(len(y), booster.base)
    for _ in range(n_trees):
        tree = GrowingTree()
        for _ in range(max_depth):
            if tree.open:
                tree.grow(best_splits(tree.sums(bins, predicted - y)))
        booster.trees.append(tree.finished(edges))
        predicted += booster.eta * booster.trees[-1][4][tree.leaf_of(bins)]
    return booster


def r2(y: np.ndarray, p: np.ndarray) -> float:
    """R²; a constant actual scores 1 if matched exactly, else 0."""
    sse = float(np.sum((y - p) ** 2))
    if not len(y) or y.min() == y.max():
        return 1.0 if sse == 0 else 0.0
    return 1.0 - sse / float(np.sum((y - y.mean()) ** 2))


def mape(y: np.ndarray, p: np.ndarray) -> float:
    """Mean absolute percentage error as a fraction."""
    return float(np.mean(np.abs(y - p) / np.maximum(np.abs(y), np.finfo(float).eps)))
