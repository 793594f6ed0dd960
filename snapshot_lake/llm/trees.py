"""Gradient-boosted regression trees for a few thousand rows, in numpy.

The learners behind the quality rules and the personal-data filter are small
and fitted once on the driver from a bounded table of examples; the fitted
trees are plain tuples that travel to tasks or turn into column expressions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """``x[feature] <= cut`` goes left; a leaf has feature -1 and a value."""

    feature: int
    cut: float
    left: int
    right: int
    value: float


Tree = list[Node]


def _cuts(column: np.ndarray, most: int) -> np.ndarray:
    """Midpoints between distinct values, thinned to the given number by rank."""
    values = np.unique(column)
    middles = (values[1:] + values[:-1]) / 2
    if len(middles) > most:
        middles = middles[np.linspace(0, len(middles) - 1, most).astype(int)]
    return middles


def fit_tree(x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int, least: int = 10, most_cuts: int = 32) -> Tree:
    """One tree of Newton steps; every leaf holds at least ``least`` rows."""
    tree: Tree = []

    def gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return g * g / (h + 1.0)

    def grow(rows: np.ndarray, left_over: int) -> int:
        at = len(tree)
        g, h = gradient[rows], hessian[rows]
        tree.append(Node(-1, 0.0, -1, -1, float(g.sum() / (h.sum() + 1.0))))
        best = (1e-6, -1, 0.0)
        if left_over and len(rows) >= 2 * least:
            whole = gain(g.sum(), h.sum())
            for f in range(x.shape[1]):
                cuts = _cuts(x[rows, f], most_cuts)
                if not len(cuts):
                    continue
                bin_of = np.searchsorted(cuts, x[rows, f], side="left")
                size = len(cuts) + 1
                n, gs, hs = (np.cumsum(np.bincount(bin_of, w, size))[:-1] for w in (None, g, h))
                score = gain(gs, hs) + gain(g.sum() - gs, h.sum() - hs) - whole
                score[(n < least) | (len(rows) - n < least)] = -1
                k = int(score.argmax())
                if score[k] > best[0]:
                    best = (float(score[k]), f, float(cuts[k]))
        if best[1] >= 0:
            _, f, cut = best
            low = x[rows, f] <= cut
            a = grow(rows[low], left_over - 1)
            b = grow(rows[~low], left_over - 1)
            tree[at] = Node(f, cut, a, b, 0.0)
        return at

    grow(np.arange(len(x)), depth)
    return tree


def predict_tree(tree: Tree, x: np.ndarray) -> np.ndarray:
    at = np.zeros(len(x), int)
    feature, cut, left, right, value = (np.array(c) for c in zip(*tree))
    while True:
        inner = feature[at] >= 0
        if not inner.any():
            return value[at]
        low = x[np.arange(len(x)), np.maximum(feature[at], 0)] <= cut[at]
        at = np.where(inner, np.where(low, left[at], right[at]), at)


def boost(x: np.ndarray, y: np.ndarray, trees: int, depth: int, rate: float = 0.3, share: float = 0.7, seed: int = 7) -> tuple[float, float, list[Tree]]:
    """Logistic boosting; each tree sees its own random share of the rows.

    Returns the starting log-odds, the rate and the trees."""
    random = np.random.default_rng(seed)
    p = min(max(float(y.mean()), 1e-3), 1 - 1e-3)
    start = float(np.log(p / (1 - p)))
    margin = np.full(len(y), start)
    grown = []
    for _ in range(trees):
        p_now = 1 / (1 + np.exp(-margin))
        some = np.flatnonzero(random.random(len(y)) < share)
        if not len(some):
            some = np.arange(len(y))
        tree = fit_tree(x[some], (y - p_now)[some], (p_now * (1 - p_now))[some], depth)
        margin += rate * predict_tree(tree, x)
        grown.append(tree)
    return start, rate, grown


def boosted_probability(model: tuple[float, float, list[Tree]], x: np.ndarray) -> np.ndarray:
    start, rate, trees = model
    margin = np.full(len(x), start)
    for tree in trees:
        margin += rate * predict_tree(tree, x)
    return 1 / (1 + np.exp(-margin))
