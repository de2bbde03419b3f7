"""Expected quality grade by ordinal regression.

A cumulative-link model: one set of weights on hashed text features gives a
score, and ordered thresholds cut the score into grades, so that the chance of
grade k or better is sigmoid(score - threshold k).  All grades share the weights,
which lets rare grades learn from common ones.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.llm.linear import BUCKETS, Examples, buckets, minimise, sigmoid
from jamcast.llm.texts import map_texts
from jamcast.llm.training_rows import labelled_sample

#: Keeps ASCII punctuation and turns everything else into spaces.
MARKS_ONLY = bytes(c if 0x21 <= c < 0x7F and not chr(c).isalnum() else 0x20 for c in range(256))
TRAINING_ROWS = 20_000


def text_features(data: bytes) -> np.ndarray:
    """Buckets of the distinct words and runs of punctuation, how often a word is
    followed by a run of two or more marks, and how much words and lines repeat,
    the latter two in tenths for each doubling of the length."""
    words = data.lower().split()
    if not words:
        return buckets([b"\0empty"])
    counts, marks = Counter(words), Counter(data.translate(MARKS_ONLY).split())
    lines = [x for x in data.split(b"\n") if x.strip()]
    n, size = len(words), len(words).bit_length()
    runs = sum(c for m, c in marks.items() if len(m) > 1)
    shares = {
        "distinct": len(counts) / n,
        "commonest": max(counts.values()) / n,
        "same_as_next": sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        "lines": len(set(lines)) / max(len(lines), 1),
        "runs": min(1.0, runs / n),
    }
    told = [f"\0{name} {int(10 * x)}".encode() for name, x in shares.items()]
    told += [f"\0{name} {size} {int(10 * x)}".encode() for name, x in shares.items()]
    return buckets([*counts, *(b"\0" + m for m in marks), *told, f"\0size {size}".encode()])


@dataclass(frozen=True)
class Grades:
    """``thresholds[k - 1]`` is the score at which grade k or better is as likely as not."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray | float) -> np.ndarray:
        """Chance of grade 1, 2, ... or better."""
        return sigmoid(score - self.thresholds)


def fit_grades(examples: Examples, grade: np.ndarray, n_grades: int, penalty: float = 0.3, most: int = 1024) -> Grades:
    """Maximum likelihood with a squared penalty on the weights.

    With no examples the thresholds are even odds apart and every weight is 0.
    """
    grade = grade.astype(int)
    chosen = np.unique(
        np.concatenate([examples.screened(grade >= k, most, 4.0) for k in range(1, n_grades)])
    )
    row, column = examples.only(chosen)
    k = len(chosen)
    low, high = grade - 1, grade  # the thresholds around a grade; none below the first and above the last

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        score = np.bincount(row, x[column], examples.n)
        steps = np.concatenate([[1.0], np.exp(x[k + 1 :])])  # ordered thresholds: a first one, then positive steps
        cuts = x[k] + np.concatenate([[0.0], np.cumsum(steps[1:])])
        padded = np.concatenate([cuts, [np.inf, -np.inf]])  # index -1 is the lower end, n_grades - 1 the upper
        over, under = sigmoid(score - padded[low]), sigmoid(score - padded[high])
        chance = np.maximum(over - under, 1e-12)
        d_over, d_under = over * (1 - over) / chance, under * (1 - under) / chance
        pull = d_under - d_over
        by_cut = np.bincount(low[low >= 0], d_over[low >= 0], n_grades - 1)
        by_cut -= np.bincount(high[high < n_grades - 1], d_under[high < n_grades - 1], n_grades - 1)
        tail = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(column, pull[row], k) + penalty * x[:k], [tail[0]], tail[1:] * steps[1:]])
        slope[k + 1 :] += 0.1 * x[k + 1 :]
        value = -np.log(chance).sum() + penalty / 2 * (x[:k] @ x[:k]) + 0.05 * (x[k + 1 :] @ x[k + 1 :])
        return float(value), slope

    x = minimise(loss, np.concatenate([np.zeros(k), [-1.0], np.zeros(n_grades - 2)]))
    weights = np.zeros(BUCKETS, np.float32)
    weights[chosen] = x[:k]
    return Grades(weights, x[k] + np.concatenate([[0.0], np.cumsum(np.exp(x[k + 1 :]))]))


def learn_grades(
    documents: DataFrame, ratings: DataFrame, n_grades: int, key: str = "doc_id", text: str = "text", most: int = TRAINING_ROWS
) -> Grades:
    """Learns from ``ratings`` (key, ``grade`` from 0 to ``n_grades`` - 1), of which
    at most ``most`` are used."""
    examples, found = labelled_sample(documents, ratings.select(key, "grade"), text_features, key, text, most)
    return fit_grades(examples, found["grade"], n_grades)


def score_grades(
    documents: DataFrame, model: Grades, text: str = "text", wanted: int = 1, threshold: float = 0.5, keep_text: bool = False
) -> DataFrame:
    """Adds ``expected_grade``, ``tail_probability`` (grade ``wanted`` or better) and ``kept``.

    A null or empty text is scored as such.  Columns with these names are replaced.
    """

    def judge(data: bytes) -> tuple[float, float]:
        chances = model.at_least(float(model.weights[text_features(data)].sum()))
        return float(chances.sum()), float(chances[wanted - 1])

    added = {"expected_grade": pa.float64(), "tail_probability": pa.float64()}
    scored = map_texts(documents, text, added, lambda: judge, keep_text)
    return scored.withColumn("kept", F.col("tail_probability") >= threshold)
