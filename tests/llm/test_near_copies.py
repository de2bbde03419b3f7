"""Groups of near copies against all pairs, fingerprints, and the pipeline."""

import hashlib
import random

import pytest

import corpus_pipeline
from jamcast.llm import fingerprints, similar_texts
from jamcast.operators.components import connected
from tests.llm.conftest import odd_rows, prose


def all_pairs(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest linked id of each document, by comparing every two."""
    sets = {}
    for key, text in rows:
        w = (text or "").encode().lower().split()
        sets[key] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {key: key for key in sets}
    for a, s in sets.items():
        for b, t in sets.items():
            if a < b and s and t and 100 * len(s & t) >= 80 * len(s | t) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {key: (len(s), group[key]) for key, s in sets.items()}


def edited(text: str, edits: int, seed: int) -> str:
    words, pick = text.split(), random.Random(seed)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"edit{pick.randrange(50)}"
    return " ".join(words)


def near_copies() -> list[tuple[int, str]]:
    """Groups whose members are just or just not similar enough, around a passage that many texts share."""
    passage, rows = prose(7000, 60), []
    for group in range(12):
        base = prose(group, [6, 9, 14, 30, 60, 120, 200, 350][group % 8])
        base = base if group % 3 else f"{base} {passage}"
        rows += [edited(base, i % 7 * (1 + len(base) // 900), i) for i in range(25)]
    rows += [f"{prose(500 + i, 40)} {passage}" for i in range(60)]
    random.Random(1).shuffle(rows)
    return [*enumerate(rows)]


def found(docs) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.group_similar(docs).collect()}


def test_groups_match_all_pairs(spark):
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert found(docs) == all_pairs(rows)


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", 2000)
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert found(docs) == all_pairs(rows)


def test_large_groups_of_near_copies_around_a_common_passage(spark, monkeypatch):
    """Most sets hang together by the passage; near copies and unlike texts are mixed among them."""
    monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", 3000)
    passage, base = prose(7100, 150), prose(7200, 80)
    rows = [f"{edited(base, i % 9, i)} {passage}" for i in range(120)]
    rows += [f"{prose(8000 + i // 2, 60)} {passage} {'end' * (i % 2)}" for i in range(80)]
    random.Random(2).shuffle(rows)
    rows = [*enumerate(rows)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)) == all_pairs(rows)


def test_groups_take_odd_rows(odd_documents, no_documents):
    assert found(no_documents) == {}
    assert found(odd_documents) == all_pairs([r[:2] for r in odd_rows()])
    assert similar_texts.group_similar(odd_documents).count() == len(odd_rows())


def test_components(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, 3), (3, 9), (9, 7), (5, 5), (2, 50), (50, 2)]
    roots = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {i: 100 for i in range(101, 141)} | {7: 3, 9: 3, 50: 2}


def test_fingerprints_of_edited_texts(odd_documents, no_documents):
    assert fingerprints.fingerprint_neighbours(no_documents).count() == 0
    rows = sorted((k, t or "") for k, t, *_ in odd_rows())
    got = sorted(fingerprints.fingerprint_neighbours(odd_documents).collect(), key=lambda r: r.doc_id)
    assert len(got) == len(rows)
    prints: dict[str, set[str]] = {}
    for (key, text), after, r in zip(rows, rows[1:] + rows[:1], got, strict=True):
        half = len(text) // 2
        changed = text[: len(text) - half] + after[1][:half]
        assert (r.doc_id, r.n_chars, r.edited_sha256) == (key, len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        prints.setdefault(text, set()).add(r.fingerprint)
    assert all(len(p) == 1 for p in prints.values())


def test_likeness_falls_with_edits():
    maker = fingerprints.Fingerprints(fingerprints.np.zeros(0, "u8"))
    text = prose(5, 300)
    marks = [maker.likeness(maker.of(text.encode()), maker.of(edited(text, n, 1).encode())) for n in (0, 10, 150)]
    assert marks[0] == 1 > marks[1] > marks[2]
    assert maker.likeness(maker.of(text.encode()), maker.of(b"quite another text of other words")) < 0.1


def test_likeness_does_not_jump_with_the_number_of_lexicon_terms():
    terms = [f"term{i}" for i in range(40)]
    maker = fingerprints.Fingerprints(fingerprints.np.sort(fingerprints.names_of([t.encode() for t in terms], 40)))
    plain = " ".join(f"plain{i}" for i in range(60))
    for n in range(1, 40):
        more, fewer = (maker.of(" ".join([plain, *terms[:k]]).encode()) for k in (n + 1, n))
        assert maker.likeness(more, fewer) > 0.5


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_keeps_columns_and_clean_documents(spark, odd_documents, scratch, empty):
    labels = [(i, 1, int(i < 200)) for i in range(100, 300)]
    abusive = [(i, f"{prose(i, 80)} moron {prose(i + 500, 50)}" if i < 200 else prose(i, 130), "yes") for i in range(100, 300)]
    extra = spark.createDataFrame(abusive, "doc_id long, text string, kept string")
    docs = odd_documents.where("doc_id < 100").unionByName(extra, allowMissingColumns=True)
    docs = docs.limit(0) if empty else docs
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{name}")
        assert docs.schema == before.schema
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    if not empty:
        assert left >= set(range(200, 300)) and not left & set(range(100, 200))
        assert not left & {73, 76, 79}
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == left
