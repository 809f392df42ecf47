"""Gradient-boosted trees fitted to counted rows and applied as column expressions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A leaf (``feature`` is -1) or a split: values up to ``limit`` go to ``low``."""

    value: float
    feature: int = -1
    limit: float = 0.0
    low: "Node | None" = None
    high: "Node | None" = None

    def column(self, features: list[Column]) -> Column:
        if self.feature < 0:
            return F.lit(self.value)
        return (F.when(features[self.feature] <= self.limit, self.low.column(features))
                .otherwise(self.high.column(features)))

    def values(self, x: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(x), self.value)
        return np.where(x[:, self.feature] <= self.limit, self.low.values(x), self.high.values(x))


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> Node:
    """A regression tree on slopes and curvatures of the loss, split where the gain is largest."""
    leaf = Node(float(-slope.sum() / (curve.sum() + 1.0)))
    best, gain = None, 1e-3
    if depth:
        whole = slope.sum() ** 2 / (curve.sum() + 1.0)
        for feature in range(x.shape[1]):
            for limit in np.unique(x[:, feature])[:-1]:
                low = x[:, feature] <= limit
                parts = [(slope[side].sum() ** 2) / (curve[side].sum() + 1.0) for side in (low, ~low)]
                if sum(parts) - whole > gain:
                    best, gain = (feature, float(limit), low), sum(parts) - whole
    if best is None:
        return leaf
    feature, limit, low = best
    return Node(leaf.value, feature, limit, _grow(x[low], slope[low], curve[low], depth - 1),
                _grow(x[~low], slope[~low], curve[~low], depth - 1))


@dataclass(frozen=True)
class BoostedTrees:
    """The sum of the trees is the log-odds of label 1."""

    trees: list[Node]
    rate: float

    def log_odds(self, features: list[Column]) -> Column:
        """The ensemble as one expression over feature columns."""
        total = F.lit(0.0)
        for tree in self.trees:
            total = total + tree.column(features)
        return total * self.rate

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.rate * sum((t.values(x) for t in self.trees), np.zeros(len(x)))


def boost(x: np.ndarray, n: np.ndarray, positive: np.ndarray, trees: int = 12,
          depth: int = 3, rate: float = 0.5) -> BoostedTrees:
    """Fit to distinct feature rows ``x`` seen ``n`` times, ``positive`` of them with label 1."""
    grown: list[Node] = []
    total = np.zeros(len(x))
    for _ in range(trees if len(x) else 0):
        chance = 1 / (1 + np.exp(-total))
        grown.append(_grow(x, n * chance - positive, n * chance * (1 - chance), depth))
        total += rate * grown[-1].values(x)
    return BoostedTrees(grown, rate)
