"""Toxicity categories by a chain of classifiers.

The categories are predicted one after the other.  Each model sees the words of
the text and the probabilities of the categories before it.  While fitting,
those probabilities come from models that did not see the row (out-of-fold
predictions), so that later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.llm.linear import Examples, Logistic, buckets, fit_logistic, sigmoid
from jamcast.llm.texts import FOLD_CASE, map_texts
from jamcast.llm.training_rows import labelled_sample

#: Kinds of toxic text to tell apart where the labels have no categories, and features to do so by.
KINDS, TELLING = 2, 64
PREFIXES = range(4, 8)
TRAINING_ROWS = 20_000
PENALTY = 0.1


def words_of(data: bytes) -> np.ndarray:
    """Buckets of the distinct words and of their beginnings of 4 to 7 bytes, which
    inflected and compound forms of a word share.  Letters A-Z count in lower
    case and punctuation is dropped."""
    words = set(data.translate(FOLD_CASE).split())
    return buckets(words.union(*({w[:n] for w in words} for n in PREFIXES)))


@dataclass(frozen=True)
class Chain:
    """Models of the categories, in the order in which they are asked."""

    names: list[str]
    models: list[Logistic]

    def probabilities(self, found: np.ndarray) -> tuple[float, ...]:
        known: list[float] = []
        for model in self.models:
            known.append(float(sigmoid(model.log_odds(found, known))))
        return tuple(known)


def fit_chain(examples: Examples, categories: dict[str, np.ndarray], folds: int = 5) -> Chain:
    """Fits one model for each category, in the order given."""
    fold = np.arange(examples.n) % folds
    earlier = np.zeros((examples.n, 0))
    models = []
    for label in categories.values():
        models.append(fit_logistic(examples, label, earlier, PENALTY))
        held_out = np.zeros(examples.n)
        for k in range(folds):
            learn = fold != k
            part = fit_logistic(examples.take(learn), label[learn], earlier[learn], PENALTY)
            test = examples.take(~learn)
            odds = part.bias + np.bincount(test.row, part.weights[test.column], test.n) + earlier[~learn] @ part.extra
            held_out[~learn] = sigmoid(odds)
        earlier = np.column_stack([earlier, held_out])
    return Chain(list(categories), models)


def kinds_of(examples: Examples, toxic: np.ndarray, kinds: int = KINDS) -> dict[str, np.ndarray]:
    """Splits the toxic rows into ``kinds`` by the telling features that they share.

    Each kind starts from the toxic row that shares least with the kinds before it;
    a few rounds of averaging and dealing out settle them (spherical k-means).
    """
    telling = examples.screened(toxic, TELLING, 4.0)
    row, column = examples.only(telling)
    found = np.zeros((examples.n, max(len(telling), 1)))
    found[row, column] = 1
    found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1)
    rows = found[toxic]
    kind = np.zeros(len(rows), int)
    if len(rows):
        centres = rows[[np.argmax(rows @ rows.sum(0))]]
        while len(centres) < kinds:
            centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(1) - rows.any(1))]])
        for _ in range(20):
            kind = np.argmax(rows @ centres.T, axis=1)
            centres = np.stack([rows[kind == k].sum(0) for k in range(kinds)])
            centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    marks = np.full(examples.n, -1)
    marks[toxic] = kind
    return {f"kind_{k + 1}": marks == k for k in range(kinds)}


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    most: int = TRAINING_ROWS,
    categories: tuple[str, ...] = (),
) -> Chain:
    """Learns the chain from documents that ``labels`` marks as ``toxic`` (0 or 1).

    ``categories`` names finer 0/1 columns of ``labels``.  Without any, the toxic
    documents are split into kinds by their telling words.  The flag itself comes
    last in the chain.  At most ``most`` labelled documents are used.  Without any, all
    texts get the same even probability.
    """
    examples, marks = labelled_sample(documents, labels.select(key, *categories, "toxic"), words_of, key, text, most)
    toxic = marks["toxic"] > 0
    finer = {name: marks[name] > 0 for name in categories} or kinds_of(examples, toxic)
    return fit_chain(examples, finer | {"toxic": toxic})


def score_toxicity(
    documents: DataFrame, chain: Chain, text: str = "text", threshold: float = 0.5, keep_text: bool = False
) -> DataFrame:
    """Adds a probability for each category and ``is_toxic``.

    Whole texts are read; a null or empty text has no words and gets the
    probabilities of such a text.  Columns with these names are replaced.
    """
    added = dict.fromkeys(chain.names, pa.float64())
    scored = map_texts(documents, text, added, lambda: lambda x: chain.probabilities(words_of(x)), keep_text)
    return scored.withColumn("is_toxic", F.col(chain.names[-1]) >= threshold)
