"""Quality rules as weak supervision.

Each rule looks at counts taken from a whole text and votes good, bad, or
abstains.  Expectation-maximisation over the votes of all documents estimates
how often each rule votes either way on good and on bad documents, without any
labels, and a document's posterior probability of being good replaces
"all rules must pass".

The statistics are counted in one pass over the texts.  The corpus then enters
the fit only as the number of documents for each combination of votes, of which
there are at most 3 ** rules whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.llm.texts import ASCII_SPACE, CONTINUATION, map_texts

SYMBOLS = b"#*$%&|<>"
LETTERS = bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)])
NOT_LETTERS = bytes(sorted(set(range(256)) - set(LETTERS)))
REPEAT_WINDOW = 8

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_distinct"]


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    code = np.zeros(n, np.uint64)
    for k in range(window):
        code = code * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + n]
    ordered = np.sort(code)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(code, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def text_stats(data: bytes) -> tuple[int, ...]:
    """The counts named in ``STATS`` for one text."""
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (
        len(words),
        len(data.translate(None, ASCII_SPACE + CONTINUATION)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(data.translate(None, NOT_LETTERS)),
        len(set(words)),
    )


def with_text_stats(documents: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """The documents with the counts of ``STATS`` as long columns.

    The text itself is left out unless asked for.  A null text counts as empty:
    all counts are 0.  Columns that have the name of a count are replaced.
    """
    return map_texts(documents, text, dict.fromkeys(STATS, pa.int64()), lambda: text_stats, keep_text)


def share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Votes on the columns of ``STATS``: 1 good, -1 bad, 0 no opinion."""
    symbols, letters = share("n_symbols", "word_chars"), share("n_letters", "word_chars")
    repeats, lines = share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines")
    distinct, length = share("n_distinct", "n_words"), share("word_chars", "n_words")
    return {
        "enough_words": vote(F.col("n_words") >= 50, F.col("n_words") < 20),
        "few_symbols": vote(symbols < 0.01, symbols > 0.1),
        "mostly_letters": vote(letters > 0.93, letters < 0.88),
        "few_repeats": vote(repeats < 0.1, repeats > 0.3),
        "own_lines": vote((lines < 0.1) & (F.col("n_lines") > 1), lines > 0.3),
        "varied_words": vote(distinct > 0.35, (distinct < 0.15) & (F.col("n_words") < 2000)),
        "word_length": vote((length > 3) & (length < 10), (length < 2) | (length > 20)),
    }


@dataclass(frozen=True)
class RuleModel:
    """What the votes say: the log odds of a good document before any vote and
    what each rule's good and bad vote add to it."""

    prior: float
    good: dict[str, float]
    bad: dict[str, float]

    def probability(self, rules: dict[str, Column]) -> Column:
        """Posterior probability that a document is good, given its votes."""
        odds = F.lit(self.prior)
        for name, column in rules.items():
            odds = odds + F.when(column == 1, self.good[name]).when(column == -1, self.bad[name]).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


#: Where the estimate starts: shares of good and bad votes on good and on bad documents, and the share of good ones.
START_RATES, START_GOOD = ((0.98, 0.02), (0.65, 0.35)), 0.85


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Expectation-maximisation for two classes of documents.

    ``votes`` has a row for each combination of votes and ``counts`` says how
    many documents cast it.  Returns the log odds of "good" and, for each rule,
    the log odds that its good and its bad vote add.  It starts from rules that
    seldom reject a good document, which also decides which class is called
    good; the starting rates keep the weight of a twentieth of the documents, so
    that a rule which never votes has a defined rate.
    """
    hits = np.stack([votes == 1, votes == -1], axis=2).astype(float)
    rates = np.array(START_RATES)
    chance = np.repeat(rates[:, None, :], votes.shape[1], axis=1)
    share_good = START_GOOD
    strength = counts.sum() / 20 + 1
    for _ in range(rounds):
        logs = np.log(chance)
        odds = np.log(share_good / (1 - share_good)) + (hits * (logs[0] - logs[1])).sum((1, 2))
        good = 1 / (1 + np.exp(-odds))
        weight = np.stack([counts * good, counts * (1 - good)])
        seen = np.einsum("cp,prv->crv", weight, hits)
        chance = (seen + strength * rates[:, None, :]) / (seen.sum(2, keepdims=True) + strength)
        share_good = float(np.clip(weight[0].sum() / max(counts.sum(), 1e-9), 0.01, 0.99))
    logs = np.log(chance)
    return float(np.log(share_good / (1 - share_good))), logs[0] - logs[1]


def fit_rules(stats: DataFrame, rules: dict[str, Column]) -> RuleModel:
    """Estimates the rules from the votes of every row of ``stats``.

    An empty table gives the model of the starting rates.
    """
    names = list(rules)
    rows = stats.select(*[rules[n].alias(n) for n in names]).groupBy(*names).count().collect()
    votes = np.array([[r[n] for n in names] for r in rows]).reshape(-1, len(names))
    prior, gains = estimate(votes, np.array([r["count"] for r in rows], float))
    return RuleModel(
        prior, {n: float(gains[i, 0]) for i, n in enumerate(names)}, {n: float(gains[i, 1]) for i, n in enumerate(names)}
    )


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge(stats: DataFrame, model: RuleModel, rules: dict[str, Column], threshold: float = 0.5) -> DataFrame:
    """Adds ``base_failed``, ``quality`` (the posterior probability) and ``kept``."""
    return stats.withColumns({"base_failed": base_failed(), "quality": model.probability(rules)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )
