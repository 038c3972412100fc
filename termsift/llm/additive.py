"""Additive models with pairwise interactions, learned by cyclic boosting of shallow trees.

A model is a set of lookup tables: one for the bins of each feature and one for the
bins of each interacting pair. A score is the sum of the entries that a row's bins
point to, so every part of it can be read and plotted.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS, PAIR_BINS = 32, 8
SMOOTHING = 1.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SMOOTHING)


def _cut(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a tree over the ordered bins of one feature, per bin."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        at = int(np.argmax(gains)) + 1
        if gains[at - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_cut(g[:at], h[:at], depth - 1), _cut(g[at:], h[at:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + SMOOTHING))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts both features of a pair once."""
    def parts(x):
        total = x.cumsum(0).cumsum(1)
        a = total[:-1, :-1]
        b, c = total[:-1, -1:] - a, total[-1:, :-1] - a
        return np.stack([a, b, c, total[-1, -1] - a - b - c])

    if min(g.shape) < 2:
        return 0.0, np.zeros_like(g)
    part_g, part_h = parts(g), parts(h)
    gains = _gain(part_g, part_h).sum(0)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    value = part_g[:, i, j] / (part_h[:, i, j] + SMOOTHING)
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = value
    return float(gains[i, j] - _gain(g.sum(), h.sum())), out


@dataclass
class AdditiveModel:
    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(features), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], features[:, k], side="right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[a], features[:, a], side="right"),
                           np.searchsorted(self.pair_edges[b], features[:, b], side="right")]
        return sigmoid(total)


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, pairs: int = 8) -> AdditiveModel:
    """Learn the tables of single features in turn, then those of the most useful pairs.

    Without rows, or with one label only, the score is the same for every row.
    """
    width = features.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))), [np.empty(0)] * width, [np.zeros(1)] * width,
                          [np.empty(0)] * width, {})
    if not len(labels):
        return model
    model.edges = [_edges(column, BINS) for column in features.T]
    model.pair_edges = [_edges(column, PAIR_BINS) for column in features.T]
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    bins = [np.searchsorted(edges, column, side="right") for edges, column in zip(model.edges, features.T)]
    coarse = [np.searchsorted(edges, column, side="right") for edges, column in zip(model.pair_edges, features.T)]
    total = np.full(len(labels), model.intercept)
    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            p = sigmoid(total)
            step = rate * _cut(np.bincount(bins[k], labels - p, len(table)), np.bincount(bins[k], p * (1 - p), len(table)), 2)
            table += step
            total += step[bins[k]]

    def tree(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1
        p, at = sigmoid(total), coarse[a] * shape[1] + coarse[b]
        return _quadrants(np.bincount(at, labels - p, shape[0] * shape[1]).reshape(shape),
                          np.bincount(at, p * (1 - p), shape[0] * shape[1]).reshape(shape))

    best = sorted(combinations(range(width), 2), key=lambda pair: -tree(*pair)[0])[:pairs]
    for turn in range(rounds // 2):
        for pair in best:
            step = rate * tree(*pair)[1]
            model.pairs[pair] = model.pairs[pair] + step if turn else step
            total += step[coarse[pair[0]], coarse[pair[1]]]
    return model
