"""Linear models on hashed features, fitted on a bounded sample of rows.

Examples are sets of feature buckets.  Before a fit, buckets are screened for a
clear difference between the classes, so that the many words that say nothing
about the label cannot add up in a long text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

BUCKETS = 1 << 18


def buckets(features: Iterable[bytes]) -> np.ndarray:
    """Distinct buckets of the features."""
    return np.unique(np.fromiter((zlib.crc32(x) % BUCKETS for x in features), np.int32))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def rows_by_bucket(column: np.ndarray) -> np.ndarray:
    """How often each bucket occurs, counted in slices, since counting copies its input."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(column), 1 << 20):
        counts += np.bincount(column[start : start + (1 << 20)], minlength=BUCKETS)
    return counts


@dataclass
class Examples:
    """Sparse 0/1 rows: entry i says that row ``row[i]`` has bucket ``column[i]``."""

    row: np.ndarray
    column: np.ndarray
    n: int

    @classmethod
    def of(cls, sizes: np.ndarray, column: np.ndarray, least_rows: int = 1) -> Examples:
        """Rows of the given sizes, whose buckets ``column`` holds one row after the
        other.  Buckets of fewer than ``least_rows`` rows are left out."""
        common = (rows_by_bucket(column) >= least_rows)[column]
        row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        return cls(row[common], column[common], len(sizes))

    def take(self, chosen: np.ndarray) -> Examples:
        """The rows where ``chosen`` is true."""
        number = np.cumsum(chosen, dtype=np.int32) - 1
        held = chosen[self.row]
        return Examples(number[self.row[held]], self.column[held], int(chosen.sum()))

    def only(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and place among the ``chosen`` buckets of every entry in one of them."""
        place = np.full(BUCKETS, -1, np.int32)
        place[chosen] = np.arange(len(chosen))
        held = (place >= 0)[self.column]
        return self.row[held], place[self.column[held]]

    def screened(self, positive: np.ndarray, most: int, least_z: float) -> np.ndarray:
        """Buckets whose share of rows differs most between the two classes."""
        positive = positive.astype(bool)
        yes = rows_by_bucket(self.column[positive[self.row]])
        both = rows_by_bucket(self.column)
        n_yes, n = max(positive.sum(), 1), max(self.n, 2)
        rate = both / n
        spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-9) * (1 / n_yes + 1 / max(n - n_yes, 1)))
        z = np.abs(yes / n_yes - (both - yes) / max(n - n_yes, 1)) / spread
        best = np.argsort(-z, kind="stable")[:most]
        return best[(z[best] >= least_z) & (both[best] > 0)]


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, steps: int = 80) -> np.ndarray:
    """L-BFGS with a halving line search; ``loss`` returns the value and the gradient."""
    value, slope = loss(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, scales = -slope, []
        for dx, dg in reversed(past):
            scales.append(dx @ way / (dx @ dg))
            way = way - scales[-1] * dg
        if past:
            dx, dg = past[-1]
            way = way * (dx @ dg) / (dg @ dg)
        else:
            way = way / max(np.linalg.norm(slope), 1)
        for (dx, dg), scale in zip(past, reversed(scales), strict=True):
            way = way + (scale - dg @ way / (dx @ dg)) * dx
        size = 1.0
        while (new := loss(x + size * way))[0] > value + 1e-4 * size * (slope @ way):
            size /= 2
            if size < 1e-9:
                return x
        dx, dg = size * way, new[1] - slope
        x, (gain, (value, slope)) = x + dx, (value - new[0], new)
        if dx @ dg > 1e-12:
            past = [*past[-7:], (dx, dg)]
        if gain < 1e-7 * max(1, abs(value)):
            break
    return x


@dataclass(frozen=True)
class Logistic:
    """Log odds = bias + the weights of the row's buckets + extra columns times ``extra``."""

    weights: np.ndarray
    extra: np.ndarray
    bias: float

    def log_odds(self, found: np.ndarray, extra: np.ndarray | tuple = ()) -> float:
        return self.bias + float(self.weights[found].sum()) + float(np.dot(self.extra, extra))


def fit_logistic(
    examples: Examples,
    label: np.ndarray,
    extra: np.ndarray | None = None,
    penalty: float = 1.0,
    most: int = 1024,
    least_z: float = 4.0,
) -> Logistic:
    """Logistic regression with a squared penalty on the weights.

    With no examples, or with one class only, the model gives the smoothed
    share of positive rows for every text.
    """
    label = label.astype(float)
    extra = np.zeros((examples.n, 0)) if extra is None else extra
    chosen = examples.screened(label, most, least_z)
    row, column = examples.only(chosen)
    k, share = len(chosen), (label.sum() + 0.5) / (examples.n + 1)

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        odds = x[-1] + np.bincount(row, x[column], examples.n) + extra @ x[k:-1]
        miss = sigmoid(odds) - label
        value = np.logaddexp(0, odds).sum() - label @ odds + penalty / 2 * (x[:-1] @ x[:-1])
        slope = np.concatenate([np.bincount(column, miss[row], k), miss @ extra, [miss.sum()]])
        slope[:-1] += penalty * x[:-1]
        return float(value), slope

    start = np.zeros(k + extra.shape[1] + 1)
    start[-1] = np.log(share / (1 - share))
    x = minimise(loss, start) if 0 < label.sum() < examples.n else start
    weights = np.zeros(BUCKETS, np.float32)
    weights[chosen] = x[:k]
    return Logistic(weights, x[k:-1], float(x[-1]))
