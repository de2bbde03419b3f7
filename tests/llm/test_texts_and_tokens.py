"""Text statistics, packing, word BPE and training order against plain versions and round trips."""

import glob
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from jamcast.llm import jobs, packing, quality_rules, training_order, word_bpe
from tests.llm.conftest import odd_rows, prose

FOLDER = os.environ["TOKENIZER_DIR"]


def library(name: str) -> Tokenizer:
    found = Tokenizer.from_file(os.path.join(FOLDER, name))
    found.no_truncation()
    found.no_padding()
    return found


def repeated(words: list[str]) -> int:
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    return len({i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)})


@pytest.mark.parametrize("text", ["", " ", "a b", "é # <b>\n\n x\n x\nx", "a b c d e f g h " * 3, prose(1, 90) + " " + prose(1, 30)])
def test_text_stats_match_their_definition(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    copies = sum(line in lines[:i] for i, line in enumerate(lines))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    assert quality_rules.text_stats(text.encode())[:5] == (len(words), sum(map(len, words)), symbols, copies, repeated(words))


def test_rules_keep_prose_and_reject_junk(spark):
    good = [(i, prose(i, 120) + "\n" + prose(i + 900, 60)) for i in range(150)]
    bad = [(1000 + i, re.sub(r"\b ", "### ", prose(i, 150))) for i in range(20)]
    bad += [(2000 + i, prose(i, 12) * 15) for i in range(20)]
    stats = quality_rules.with_text_stats(spark.createDataFrame(good + bad, "doc_id long, text string")).cache()
    rules = quality_rules.default_rules()
    kept = quality_rules.judge(stats, quality_rules.fit_rules(stats, rules), rules).where("kept")
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, _ in good}


def test_rules_take_odd_rows(odd_documents, no_documents):
    rules = quality_rules.default_rules()
    for docs in (odd_documents, no_documents):
        stats = quality_rules.with_text_stats(docs)
        judged = quality_rules.judge(stats, quality_rules.fit_rules(stats, rules), rules).collect()
        assert len(judged) == docs.count()
        assert all(r.n_words == 0 and r.base_failed and not r.kept for r in judged if r.doc_id in (73, 76, 79))


def test_packing_loses_no_token(odd_documents, no_documents):
    assert packing.pack_documents(no_documents).count() == 0
    known = library("byte_bpe_50k.json")
    want = sorted(tuple([*known.encode(t or "", add_special_tokens=False).ids, 50256]) for _, t, *_ in odd_rows())
    pieces = packing.pack_documents(odd_documents, length=256).collect()
    assert all(zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length for p in pieces)
    by_sequence = defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    # A repeated row has its pieces twice, so texts are put together in the order of the stream.
    texts, pieces = [], sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    for p in pieces:
        texts = [*texts, []] if p.start == 0 else texts
        assert len(texts[-1]) == p.start
        texts[-1] += np.frombuffer(p.ids, "<u4").tolist()
    assert sorted(map(tuple, texts)) == want


def test_packed_sequences_end_documents_with_id_0(spark, odd_documents, scratch):
    odd_documents.write.parquet(f"{scratch}/documents.parquet")
    known, texts = library("byte_bpe_50k.json"), {r[0]: r[1] or "" for r in odd_rows()}
    ids = {k: np.array([*known.encode(t, add_special_tokens=False).ids, 0], "<u4") for k, t in texts.items()}
    for p in jobs.packed_sequences(spark, scratch).collect():
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())


def test_cuts_are_the_cheapest():
    random = np.random.default_rng(3)
    for _ in range(30):
        points = np.unique(np.concatenate([[0, 600], random.integers(1, 600, 40), np.arange(0, 600, 60)]))
        price = random.integers(0, 5, len(points))
        best = {0: 0}
        for j in range(1, len(points)):
            sizes = [(i, int(points[j] - points[i])) for i in range(j) if points[j] - points[i] <= 64]
            best[j] = min(best[i] + (0 if n & (n - 1) == 0 and n == 64 else 64 - n) for i, n in sizes) + int(price[j])
        cuts = packing.best_cuts(points, price, 64)
        at = {int(p): int(c) for p, c in zip(points, price, strict=True)}
        cost = sum(64 - (b - a) + at[b] for a, b in zip(cuts.tolist(), cuts[1:].tolist(), strict=False))
        assert cost == best[len(points) - 1]


def test_word_bpe_is_the_librarys(odd_documents, no_documents):
    assert word_bpe.encode_and_decode(no_documents).count() == 0
    known = library("word_bpe_49k.json")
    found = word_bpe.encode_and_decode(odd_documents, keep_text=True).collect()
    assert len(found) == len(odd_rows())
    for row in found:
        ids = known.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids) == (len(ids), " ".join(map(str, ids)))
        assert row.decoded == known.decode(ids, skip_special_tokens=False)


def test_permutation_is_one():
    for size in (1, 2, 3, 100, 4097):
        places = training_order.permuted(np.arange(size), size, key=5)
        assert sorted(places) == list(range(size))
    assert list(places) != list(training_order.permuted(np.arange(size), size, key=6))


def test_shards_hold_every_sequence_in_order(odd_documents, no_documents, scratch):
    assert training_order.materialise_order(no_documents, f"{scratch}/none", seed=1).count() == 0
    placed = training_order.materialise_order(odd_documents, f"{scratch}/some", seed=1, length=32, shard_sequences=500)
    rows = placed.collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    shards = {int(re.search(r"shard=(\d+)", f)[1]): open(f, "rb").read() for f in glob.glob(f"{scratch}/some/shard=*/part-*")}
    assert len(shards) > 1 and sum(map(len, shards.values())) == 65 * len(rows)
    known, texts = library("byte_bpe_50k.json"), {r[0]: r[1] or "" for r in odd_rows()}
    ids = {k: known.encode(t, add_special_tokens=False).ids for k, t in texts.items()}
    for r in rows:
        if r.doc_id != odd_rows()[-1][0]:  # a repeated key's sequences may change places
            own = ids[r.doc_id][r.sequence * 32 : r.sequence * 32 + 32]
            data = shards[r.shard][r.position * 65 : r.position * 65 + 64]
            assert np.frombuffer(data, "<u2").tolist() == own + [50256] * (32 - len(own))


def test_order_of_widely_spread_ids(spark, scratch):
    ids = [-(2**63), -5, 0, 7, 2**40, 2**62, 2**63 - 1]
    rows = spark.createDataFrame([(i, prose(n, 40 * n)) for n, i in enumerate(ids)], "doc_id long, text string")
    placed = training_order.materialise_order(rows, f"{scratch}/wide", seed=3, length=16).toPandas()
    assert sorted(placed.slot) == list(range(len(placed))) and set(placed.doc_id) == set(ids)
    numbering = training_order.Numbering.of(ids[0], ids[-1], 9, 4, 3)
    number, shard = numbering.places(np.array(ids), np.zeros(len(ids), int))
    assert number.min() >= 0 and 0 <= shard.min() <= shard.max() < 4
