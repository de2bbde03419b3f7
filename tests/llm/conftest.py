"""Small corpora for the operators' tests.  All texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, kept string, score double, n_words string, node string"
SYLLABLES = "ba co du fe gi lo mu na pe ri so tu va we xi zo".split()


def prose(seed: int, words: int) -> str:
    """Sentences of invented words."""
    pick = random.Random(seed)
    found = ["".join(pick.choices(SYLLABLES, k=pick.choice([1, 1, 2, 2, 3]))) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(found)) + "."


def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, copies, a repeated row, odd characters, and
    columns whose names some operators use themselves."""
    texts = [prose(i, 40 + 7 * i) for i in range(24)]
    texts += [None, "", " \n\t ", "one", "two words", texts[3], texts[3], texts[5].replace(".", ";", 1), texts[6].upper()]
    texts += [prose(99, 60_000), "x" * 50_000, "ünïcödé ΑΣ 漢字   a\x1cb <|endoftext|> 😀 " * 5, "spam " * 300, "### $$$ *** " * 60]
    rows = [(i * 3 + 1, t, None if i % 4 else "xx", "yes", 1.5, None, "n") for i, t in enumerate(texts)]
    return [*rows, rows[2]]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
