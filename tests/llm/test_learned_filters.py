"""Toxicity, graded quality, address filter and language model: held-out accuracy and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from jamcast.llm import graded_quality, language_model, toxicity, url_filter
from tests.llm.conftest import odd_rows, prose


def labelled(spark, abuse="moron"):
    """Prose, of which every fifth text holds a term of abuse and every seventh is junk."""
    rows = []
    for i in range(700):
        text, toxic, quality = prose(i, 60 + i % 90), int(i % 5 == 0), int(i % 7 != 0)
        text = text + " *** *** " + text.replace(" ", "$$ ") if not quality else text
        rows.append((i, f"{text} {abuse}, {text[:40]}" if toxic else text, quality, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return docs.select("doc_id", "text"), docs.select("doc_id", "quality", "toxic")


def test_toxicity_of_documents_without_labels(spark):
    docs, labels = labelled(spark)
    chain = toxicity.learn_toxicity(docs, labels.where("doc_id < 350"))
    found = toxicity.score_toxicity(docs.where("doc_id >= 350"), chain).collect()
    assert {r.doc_id for r in found if r.is_toxic} == set(range(350, 700, 5))


def test_toxicity_tells_kinds_apart(spark):
    # Two made-up vocabularies of abuse; the labels only say that a text is toxic.
    words = {5: "grumwit snolb", 0: "plaggard vexoid"}
    rows = [(i, f"{prose(i, 60)} {words.get(i % 10, '')} {prose(i + 999, 9)}", int(i % 5 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = toxicity.learn_toxicity(docs, docs.where("doc_id < 500"))
    found = toxicity.score_toxicity(docs.where("doc_id >= 500"), chain).collect()
    assert {r.doc_id for r in found if r.is_toxic} == set(range(500, 900, 5))
    first = {r.doc_id % 10 for r in found if r.kind_1 > 0.5}
    assert first in ({0}, {5}) and {r.doc_id % 10 for r in found if r.kind_2 > 0.5} == {0, 5} - first
    given = docs.withColumn("rude", (F.col("doc_id") % 10 == 0).cast("int"))
    assert toxicity.learn_toxicity(docs, given, categories=("rude",)).names == ["rude", "toxic"]


def test_toxicity_takes_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (1, 0), (4, None), (None, 1), (10, 0)], "doc_id long, toxic int")
    for docs in (odd_documents, no_documents):
        chain = toxicity.learn_toxicity(docs, labels)
        assert toxicity.score_toxicity(docs, chain).count() == docs.count()
    chain = toxicity.learn_toxicity(odd_documents, labels.limit(0))
    assert {r.toxic for r in toxicity.score_toxicity(odd_documents, chain).collect()} == {0.5}


def test_grades_of_documents_without_ratings(spark):
    docs, labels = labelled(spark)
    ratings = labels.select("doc_id", F.when(F.col("quality") == 0, 0).otherwise(2 - F.col("toxic")).alias("grade"))
    model = graded_quality.learn_grades(docs, ratings.where("doc_id < 350"), 3)
    assert model.thresholds[0] < model.thresholds[1]
    found = graded_quality.score_grades(docs.where("doc_id >= 350"), model).join(ratings, "doc_id").collect()
    assert np.mean([r.kept == (r.grade > 0) for r in found]) > 0.98
    assert np.mean([abs(r.expected_grade - r.grade) < 0.5 for r in found]) > 0.9


def test_grades_take_odd_rows(spark, odd_documents, no_documents):
    ratings = spark.createDataFrame([(1, 2), (1, 0), (4, None), (10, 0)], "doc_id long, grade int")
    for docs in (odd_documents, no_documents):
        for rated in (ratings, ratings.limit(0)):
            model = graded_quality.learn_grades(docs, rated, 3)
            assert graded_quality.score_grades(docs, model).count() == docs.count()


def test_address_rules_and_model(spark):
    wanted = {
        "HTTP://News.Example.ORG/es/1?x#y": ("news.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://a.com/fr/#z": ("a.com", "/fr/", "com/fr/", "allow"),
        "https://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://x.org": ("x.org", "", None, "allow"),
        "http://q?://r/": ("q", "", None, "allow"),
        "a/b": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://www.super-casino-pills.example.net/en/4": ("www.super-casino-pills.example.net", "/en/4", None, "block"),
        "http://" + "a." * 3000 + "b/": ("a." * 3000 + "b", "/", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(wanted)], "page_id long, url string, host string")
    model = url_filter.learn_urls()
    found = url_filter.judge_urls(pages, model).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == wanted
    assert url_filter.judge_urls(pages.limit(0), model).count() == 0


def test_addresses_of_unseen_sites():
    rows, right = url_filter.labelled_urls(), 0
    for k in range(10):
        model = url_filter.learn_urls([r for i, r in enumerate(rows) if i % 10 != k])
        right += sum((model.log_odds(url_filter.grams(*url_filter.split_url(u))) > 0) == (v == "block") for v, u in rows[k::10])
    assert right / len(rows) > 0.8


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    other = str.maketrans("bcdfgl", "kqhjyr")  # a second "language" with its own endings
    rows = [(i, prose(i, 200).translate(other) if i % 2 else prose(i, 200)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_texts(docs, F.col("doc_id") % 10 < 2).toPandas()
    assert found.train_tokens.unique().tolist() == [320 * 201]
    held_out = found[found.held_out]
    assert len(held_out) == 80 and held_out.score.sum() > held_out.base_score.sum()


def test_language_model_is_a_distribution():
    # Each context asks for all known words, 5 to 7, and for one unknown word, 8.
    seen = {(3, 4, 5): 50, (3, 4, 6): 2, (1, 4, 5): 7, (1, 2, 7): 3}
    grams = [(a, b, w) for a, b in ((3, 4), (1, 4), (1, 2)) for w in (5, 6, 7, 8)]
    n = np.array([seen.get(g, 0) for g in grams])
    p = language_model.predict(np.array(grams).T, n, known=3, random=np.random.default_rng(1))
    found = dict(zip(grams, p, strict=True))
    for context in ((3, 4), (1, 4), (1, 2)):
        assert np.isclose(sum(p for gram, p in found.items() if gram[:2] == context), 1)
    assert found[3, 4, 5] > 0.8 > found[1, 2, 5] > 0


def test_seating_is_sampled():
    # Without discount the tables of n customers vary by about sqrt(w * (ln(n / w) - 1)) for weight w.
    found = language_model.tables(np.full(4000, 10_000), np.full(4000, 50.0), 0.0, np.random.default_rng(1))
    assert 12 < found.std() < 18


def test_language_model_knows_words_by_their_context(spark):
    # Invented words with equal endings and counts, told apart by either word before them only.
    texts = ["rata bobo moto", "kata bobo loto", "rata moto", "kata loto"] * 500
    asked = ["rata bobo moto", "rata bobo loto", "rata moto", "rata loto"]
    docs = spark.createDataFrame([*enumerate(texts + asked)], "doc_id long, text string")
    found = language_model.score_texts(docs, F.col("doc_id") >= len(texts)).where("held_out").collect()
    score = {r.doc_id - len(texts): r.score for r in found}
    assert score[0] > score[1] + 1 and score[2] > score[3] + 1


def test_words_without_known_context_follow_the_whole_text(spark, monkeypatch):
    # Invented words; after two unknown ones only the counts of the whole text tell how likely a word is.
    monkeypatch.setattr(language_model, "BUCKET", 300)
    texts = [prose(i, 60) for i in range(60)] + ["often " + prose(i, 3) for i in range(90)] + ["seldom " + prose(i, 3) for i in range(9)]
    asked = ["qq1 qq2 often", "qq1 qq2 seldom"]
    docs = spark.createDataFrame([*enumerate(texts + asked)], "doc_id long, text string")
    found = language_model.score_texts(docs, F.col("doc_id") >= len(texts)).where("held_out").orderBy("doc_id").collect()
    assert 0.9 < found[0].score - found[1].score < 1.1  # ten times as often


def test_language_model_takes_odd_rows(odd_documents, no_documents):
    assert language_model.score_texts(no_documents, F.lit(False)).count() == 0
    for held_out in (F.col("doc_id") % 3 == 0, F.lit(True)):
        found = language_model.score_texts(odd_documents, held_out).collect()
        assert len(found) == len(odd_rows())
        assert all(np.isfinite(r.score) and r.score < 0 for r in found)
        assert {r.n_tokens for r in found if r.doc_id in (73, 76, 79)} == {1}
