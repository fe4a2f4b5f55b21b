"""Gradient-boosted trees for yes-or-no labels, with monotonic constraints, as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All nodes of all trees in one set of arrays; ``roots`` holds each tree's first node.

    A row goes to ``left[node]`` if its ``feature[node]`` is at most ``cut[node]``, else to the node
    after it. Leaves lead to themselves.
    """

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of yes."""
        return 1 / (1 + np.exp(-self.base - self.margins(rows)))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Sums of the leaf values that rows come to; all trees and rows take one step at a time."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots))).copy()
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            leaf = self.left[at] == at
            at = np.where(leaf, at, self.left[at] + (rows[row, self.feature[at]] > self.cut[at]))
        return self.value[at].sum(axis=1)


def fit_trees(rows: np.ndarray, labels: np.ndarray, rising: np.ndarray, trees: int = 40, depth: int = 3,
              rate: float = 0.2, ridge: float = 1.0, cuts: int = 32) -> Trees:
    """Boost ``trees`` trees on the logistic loss.

    ``rising`` holds for each feature 1 if the score may only rise with it, -1 if it may only fall,
    0 if it is free. A split that breaks this is not taken, and both sides of a constrained split keep
    to their side of the mean of the two leaf values, down to the leaves. Cuts are quantiles of the
    feature. Without labels of both kinds, every row scores the share of yes (1 without any row).
    """
    share = float(labels.mean()) if len(labels) else 1.0
    base = float(np.log(np.clip(share, 1e-6, 1 - 1e-6) / np.clip(1 - share, 1e-6, 1)))
    roots, feature, cut, left, value = [], [], [], [], []
    if not 0 < share < 1:
        trees = 0
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, cuts + 1)[:-1])) for f in range(rows.shape[1])] if trees else []
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], axis=1) if trees else None

    def node() -> int:
        for column, start in ((feature, 0), (cut, 0.0), (left, len(left)), (value, 0.0)):
            column.append(start)
        return len(left) - 1

    def grow(at: int, members: np.ndarray, level: int, low: float, high: float) -> None:
        slope, bend = gradient[members], hessian[members]
        whole = slope.sum() ** 2 / (bend.sum() + ridge)
        value[at] = float(np.clip(slope.sum() / (bend.sum() + ridge), low, high)) * rate
        best = (1e-6, None)
        for f, e in enumerate(edges if level < depth else []):
            g = np.cumsum(np.bincount(binned[members, f], slope, len(e) + 1))[:-1]
            h = np.cumsum(np.bincount(binned[members, f], bend, len(e) + 1))[:-1]
            g2, h2 = slope.sum() - g, bend.sum() - h
            one, two = np.clip(g / (h + ridge), low, high), np.clip(g2 / (h2 + ridge), low, high)
            gain = g * g / (h + ridge) + g2 * g2 / (h2 + ridge) - whole
            gain[(h < 0.5) | (h2 < 0.5) | (rising[f] * (two - one) < 0)] = 0
            k = int(np.argmax(gain)) if len(gain) else 0
            if len(gain) and gain[k] > best[0]:
                best = (gain[k], f, k, (one[k] + two[k]) / 2)
        if best[1] is None:
            return
        _, f, k, middle = best
        one, two = node(), node()
        feature[at], cut[at], left[at] = f, float(edges[f][k]), one
        below = binned[members, f] <= k
        bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(int(rising[f]), ((low, high),) * 2)
        grow(one, members[below], level + 1, *bounds[0])
        grow(two, members[~below], level + 1, *bounds[1])

    score = np.full(len(labels), base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, hessian = labels - p, p * (1 - p)
        roots.append(node())
        grow(roots[-1], np.arange(len(labels)), 0, -4.0, 4.0)
        own = Trees(np.array(roots[-1:]), *map(np.array, (feature, cut, left, value)), depth, 0.0)
        score += own.margins(rows)
    return Trees(np.array(roots, np.int64), np.array(feature, np.int64), np.array(cut, float),
                 np.array(left, np.int64), np.array(value, float), depth, base)
