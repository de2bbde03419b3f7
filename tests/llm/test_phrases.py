"""Phrases against a count of every phrase, one by one.  All texts are made up for the tests."""

import re
from collections import Counter

import pytest

from jamcast.llm import phrases
from jamcast.llm.phrases import collocations
from tests.llm.conftest import odd_rows, prose


def count_plainly(rows, least, top):
    counts, found = {}, []
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        c = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        c[tuple(words[i : i + k])] += 1
    for lang, c in counts.items():
        n = sum(v for p, v in c.items() if len(p) == 1)
        frequent = {p: v for p, v in c.items() if len(p) > 1 and v >= least}
        inside = {(p[i : i + k], v) for p, v in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        scored = []
        for p, a in frequent.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * n // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, n, -s))
    return sorted(found)


def some_texts():
    base = [prose(seed, 400) for seed in range(6)]
    rows = [(t, lang) for t in base for lang in ("en", "de", None)]
    rows += [("of the order of the order of the order", "en")] * 4 + [("a a a a a a a\ta", "en"), ("Aä B! aä b", "en"), ("x\x1cy z\x0bx\x1cy z", "de")] * 5
    return rows + [(r[1], r[2]) for r in odd_rows() if r[1] is None or len(r[1]) < 5000]


@pytest.mark.parametrize("bits", [6, 20])
def test_phrases_match_plain_counts(spark, bits):
    rows = some_texts()
    frame = spark.createDataFrame([(t, lang, 1, "n") for t, lang in rows], "text string, lang string, n int, w1 string")
    found = collocations(frame.repartition(3), min_count=3, top=40, bits=bits).collect()
    want = count_plainly(rows, 3, 40)
    assert len(want) > 100
    assert sorted(map(tuple, found)) == want


@pytest.mark.parametrize("held", [1 << 20, 50])
def test_equal_windows_of_a_task_are_one_row(spark, monkeypatch, held):
    monkeypatch.setattr(phrases, "HELD", held)
    frame = spark.createDataFrame([(prose(i % 4, 300), "en") for i in range(40)], "text string, lang string").coalesce(1)
    every = bytes([255]) * (1 << 10 >> 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        rows = phrases.longest_windows(frame, every, every, 10).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sum(r.n for r in rows) == 40 * 300
    if held > 50:
        assert len({r[:-1] for r in rows}) == len(rows) <= 4 * 300


def test_no_words_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string"), bits=10).count() == 0
    assert collocations(spark.createDataFrame([(None, None), (" .", "en")], "text string, lang string"), 1, bits=10).count() == 0
