"""Sparse logistic regression on sets of hashed features, in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Sets:
    """Rows of feature numbers, each with a value (1 unless given)."""

    def __init__(self, rows: list[np.ndarray], values: list[np.ndarray] | None = None):
        self.n = len(rows)
        self.owner = np.repeat(np.arange(self.n), [len(r) for r in rows])
        self.index = np.concatenate(rows).astype(np.int64) if rows else np.empty(0, np.int64)
        self.values = np.concatenate(values) if values else np.ones(len(self.index))

    def only(self, place: np.ndarray) -> Sets:
        """The same rows with features renumbered by ``place``; those at -1 go."""
        out, kept = Sets([]), place[self.index] >= 0
        out.n, out.owner, out.index, out.values = self.n, self.owner[kept], place[self.index[kept]], self.values[kept]
        return out

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.index] * self.values, self.n)

    def back(self, residual: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.index, residual[self.owner] * self.values, size)


def score_rows(rows: list[np.ndarray], weights: np.ndarray, bias: float) -> np.ndarray:
    return np.array([weights[r].sum() for r in rows]) + bias


def fit_logistic(rows: list[np.ndarray], labels: np.ndarray, buckets: int, swaps: Sets | None = None, swap_weight: float = 0.0,
                 l1: float = 2e-4, keep: int = 8192, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights of all buckets and the intercept, from rows of distinct feature numbers.

    The loss is the mean log loss, an L1 term, and ``swap_weight`` times the mean squared
    score change over ``swaps`` (rows of feature differences).  Only the ``keep`` features
    most associated with the label get a weight.  With a single class all weights are zero.
    """
    weights = np.zeros(buckets)
    rate = float(labels.mean()) if rows else 0.5
    if not rows:
        return weights, 0.0
    if not 0 < rate < 1:
        return weights, 4.0 * (rate > 0.5) - 4.0 * (rate < 0.5)
    total, positive = np.zeros(buckets), np.zeros(buckets)
    for row, label in zip(rows, labels):
        total[row] += 1
        positive[row] += label
    strength = (positive - total * rate) ** 2 / (total * rate * (1 - rate) + 1)
    chosen = np.argsort(-strength, kind="stable")[:keep]
    chosen = chosen[total[chosen] > 1]
    place = np.full(buckets, -1)
    place[chosen] = np.arange(len(chosen))
    x, size = Sets([r[r >= 0] for r in (place[row] for row in rows)]), len(chosen)
    pairs = swaps.only(place) if swaps is not None and swaps.n else None

    def curvature(v: np.ndarray) -> np.ndarray:
        out = 0.25 * x.back(x.dot(v), size) / x.n
        return out + 2 * swap_weight * pairs.back(pairs.dot(v), size) / pairs.n if pairs else out

    v, steepest = np.ones(size), 1.0
    for _ in range(15):
        v = curvature(v)
        steepest = float(np.linalg.norm(v)) or 1.0
        v /= steepest
    step = 1 / (1.2 * steepest + 0.25)
    w = ahead = np.zeros(size)
    bias = bias_ahead = float(np.log(rate / (1 - rate)))
    pace = 1.0
    for _ in range(steps):
        error = sigmoid(x.dot(ahead) + bias_ahead) - labels
        slope = x.back(error, size) / x.n
        if pairs:
            slope += 2 * swap_weight * pairs.back(pairs.dot(ahead), size) / pairs.n
        moved = ahead - step * slope
        new, new_bias = np.sign(moved) * np.maximum(np.abs(moved) - step * l1, 0), bias_ahead - step * float(error.mean())
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, bias_ahead = new + (pace - 1) / following * (new - w), new_bias + (pace - 1) / following * (new_bias - bias)
        w, bias, pace = new, new_bias, following
    weights[chosen] = w
    return weights, bias


def calibrate(scores: np.ndarray, labels: np.ndarray, importance: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and intercept that turn scores into log odds (Platt scaling with smoothed targets)."""
    if not len(scores) or labels.min() == labels.max():
        return 1.0, 0.0
    importance = np.ones(len(scores)) if importance is None else importance
    ones = labels.sum()
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x = np.stack([scores, np.ones(len(scores))], axis=1)
    ab = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ ab)
        h = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        move = np.linalg.solve(h, x.T @ (importance * (p - target)) + 1e-3 * (ab - [1.0, 0.0]))
        ab -= np.clip(move, -1, 1)
    return max(float(ab[0]), 1e-3), float(ab[1])
