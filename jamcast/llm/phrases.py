"""Phrases whose words stand together more often than chance.

Each word position opens one window: the word and the up to four that follow it
in its piece of text, as columns padded with empty text.  Only these longest
windows are counted; Spark's ROLLUP then adds up their shorter prefixes, which
gives the count of every phrase of one to five words.

A first pass over the texts counts words and word pairs in a table of fixed
size by hash, a second one longer phrases made of frequent pairs.  A phrase cannot
be frequent unless all its parts are, so a window ends where a cell stays below
the least count.  Cells hold at least the true count, so no frequent phrase is
lost, whatever the size of the tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.llm.texts import in_slices

LONGEST = 5
#: Different windows that a task keeps before it hands them to Spark.
HELD = 1 << 20
#: Pieces end at these characters; words within a piece end at spaces and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes(10 if c in PIECE_ENDS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_BREAK = b"\n"
_WINDOW = [f"w{i}" for i in range(1, LONGEST + 1)]


class _Words:
    """The words of some texts as numbers, and the cells of phrases in a count table."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        tokens, sizes = [], []
        for text in texts:
            found = [w for w in text.translate(_FOLD).replace(b"\n", b" \n ").split(b" ") if w]
            tokens += [*found, _BREAK]
            sizes.append(len(found) + 1)
        words = pa.array(tokens, pa.binary()).dictionary_encode()
        self.words = words.dictionary
        self.codes = words.indices.to_numpy().astype(np.int64)
        known = self.words.to_pylist()
        self.hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in known], np.uint64)[self.codes]
        self.langs, of_text = np.unique(np.array(langs, dtype=object), return_inverse=True)
        self.lang = np.repeat(of_text, sizes)
        self.seeds = np.array([xxhash.xxh3_64_intdigest(x) for x in self.langs], np.uint64)
        self.is_word = self.codes != known.index(_BREAK)

    def cells(self, bits: int) -> Iterator[np.ndarray]:
        """For 1 to LONGEST words, the cell of the phrase that begins at each position."""
        mixed = self.seeds[self.lang]
        for k in range(LONGEST):
            following = np.append(self.hashes[k:], np.zeros(min(k, len(self.hashes)), np.uint64))
            mixed = (mixed ^ following) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
            yield (mixed >> np.uint64(64 - bits)).astype(np.int64)

    def lengths(self, bits: int, short: np.ndarray, longer: np.ndarray | None = None) -> np.ndarray:
        """How many words from each position on can belong to one frequent phrase.

        ``short`` marks the frequent cells of words and pairs, ``longer`` those of the rest.
        """
        length = np.zeros(len(self.codes), np.int8)
        for k, cells in enumerate(self.cells(bits)):
            if k == 0:
                word = open_ = self.is_word & short[cells]
            elif k == 1:
                pair = open_ = word & np.append(word[1:], False) & short[cells]
            else:
                open_ = open_ & np.append(pair[k - 1 :], np.zeros(min(k - 1, len(pair)), bool))
                if longer is not None:
                    open_ &= longer[cells]
            length += open_
        return length


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[_Words]:
    for batch in batches:
        for part, texts in in_slices(batch, "text", 2 << 20):
            yield _Words(part.column("lang").to_pylist(), texts)


def _marks(cells: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(cells, np.uint8)).view(bool)


def frequent_cells(texts: DataFrame, min_count: int, bits: int, short: bytes | None = None) -> bytes:
    """A bit for each cell of the hashed count table that reaches ``min_count``.

    Counts words and pairs or, given the frequent cells of these, longer phrases.
    Tasks count into a table of ``2 ** bits`` bytes, where counts stop at
    ``min_count``; the result has an eighth of that, whatever the input.
    """
    shared = texts.sparkSession.sparkContext.broadcast(short)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << bits, np.uint8 if min_count < 256 else np.uint32)
        marked = _marks(shared.value) if shared.value else None
        for words in _slices(batches):
            if marked is None:
                length = words.is_word + (words.is_word & np.append(words.is_word[1:], False)).astype(np.int8)
            else:
                length = words.lengths(bits, marked)
            sizes = range(1, 3) if marked is None else range(3, LONGEST + 1)
            found = [cells[length >= k] for k, cells in enumerate(words.cells(bits), 1) if k in sizes]
            cells, n = np.unique(np.concatenate(found), return_counts=True)
            table[cells] = np.minimum(table[cells] + n, min_count)
        found = np.flatnonzero(table)
        for start in range(0, len(found), 1 << 20):
            cells = found[start : start + (1 << 20)]
            columns = [pa.array(cells.astype(np.int32)), pa.array(table[cells].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["cell", "n"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.zeros(1 << bits, bool)
        for batch in batches:
            marked[batch.column("cell").to_numpy()] = True
        yield pa.RecordBatch.from_pydict({"cells": pa.array([np.packbits(marked).tobytes()], pa.binary())})

    cells = texts.mapInArrow(count, "cell int, n int").groupBy("cell").agg(F.sum("n").alias("n"))
    packed = cells.where(F.col("n") >= min_count).select("cell").repartition(1).mapInArrow(pack, "cells binary").first()
    return bytes(packed[0]) if packed else bytes(1 << bits >> 3)


def longest_windows(texts: DataFrame, short: bytes, longer: bytes, bits: int) -> DataFrame:
    """``lang``, the window columns and ``n``.

    Equal windows of a task's texts are added up before Spark gets them, as long as
    there are no more than ``HELD`` different ones.
    """
    shared = texts.sparkSession.sparkContext.broadcast((short, longer))
    key = ["lang", *_WINDOW]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = [_marks(cells) for cells in shared.value]
        langs, names, found = {}, {b"": 0}, []
        for words in _slices(batches):
            found.append(added_up([windows(words, words.lengths(bits, *marked), langs, names)]))
            if sum(map(len, found)) > HELD:
                found = [added_up(found)]
                if len(found[0]) > HELD // 2:
                    yield from spelled(found[0], langs, names)
                    langs, names, found = {}, {b"": 0}, []
        if found:
            yield from spelled(added_up(found), langs, names)

    def windows(words: _Words, length: np.ndarray, langs: dict[str, int], names: dict[bytes, int]) -> pa.Table:
        """The window at each word as numbers, which ``langs`` and ``names`` give."""
        starts = np.flatnonzero(words.is_word)
        used = np.unique(words.codes[length > 0])
        number = np.zeros(len(words.words), np.int32)
        number[used] = [names.setdefault(w, len(names)) for w in words.words.take(pa.array(used)).to_pylist()]
        lang = np.array([langs.setdefault(x, len(langs)) for x in words.langs], np.int32)[words.lang[starts]]
        numbers = np.append(number[words.codes], np.zeros(LONGEST, np.int32))
        window = [np.where(length[starts] > k, numbers[starts + k], 0) for k in range(LONGEST)]
        return pa.table([lang, *window, np.ones(len(starts), np.int64)], [*key, "n"])

    def added_up(tables: list[pa.Table]) -> pa.Table:
        total = pa.concat_tables(tables).group_by(key, use_threads=False).aggregate([("n", "sum")])
        return total.select([*key, "n_sum"]).rename_columns([*key, "n"])

    def spelled(table: pa.Table, langs: dict[str, int], names: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
        texts = [pa.array(list(langs), pa.string()), *[pa.array(list(names), pa.binary()).cast(pa.string())] * LONGEST]
        for part in table.to_batches(max_chunksize=1 << 16):
            columns = [text.take(part.column(name)) for text, name in zip(texts, key, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, part.column("n")], [*key, "n"])

    return texts.mapInArrow(run, f"lang string, {', '.join(f'{w} string' for w in _WINDOW)}, n long")


def count_phrases(windows: DataFrame, min_count: int) -> DataFrame:
    """``lang, phrase, size`` and ``f`` for phrases with at least ``min_count``
    occurrences; the row of size 0 holds the number of all words of its language."""
    # ROLLUP makes a row for each column, so equal windows are added up before it.
    whole = windows.groupBy("lang", *_WINDOW).agg(F.sum("n").alias("n"))
    counted = whole.rollup("lang", *_WINDOW).agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
    size = LONGEST - F.bit_count("level")
    kept = (F.col("size") == 0) | (F.element_at(F.array(*_WINDOW), F.greatest("size", F.lit(1))) != "") & (F.col("f") >= min_count)
    words = F.slice(F.array(*_WINDOW), 1, F.col("size"))
    return (
        counted.where(F.col("level") < 2**LONGEST)
        .withColumn("size", size.cast("int"))
        .where(kept)
        .select("lang", F.array_join(words, " ").alias("phrase"), "size", "f")
    )


def collocations(documents: DataFrame, min_count: int = 100, top: int = 2000, bits: int = 25) -> DataFrame:
    """The ``top`` phrases of two to five words of each language whose parts
    attract each other most.

    ``documents`` has ``text`` and ``lang`` (null: ``und``); a null text is empty,
    repeated rows count again, other columns play no part, and a table without
    words gives no rows.  A phrase that occurs ``a`` times is cut into the two
    parts with the lowest ``score``, ``floor(1000 * a * n / (l * r))``, where
    ``l`` and ``r`` count the parts and ``n`` all words; the first such cut counts.
    Phrases that occur only within one longer phrase are left out.  Ranks order by
    score, then ``a``, both descending, then by the phrase's bytes.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    short = frequent_cells(texts, min_count, bits)
    longer = frequent_cells(texts, min_count, bits, short)
    phrases = count_phrases(longest_windows(texts, short, longer, bits), min_count).checkpoint()
    longer = phrases.where("size > 2").withColumn("w", F.split("phrase", " "))
    inner = [F.array_join(F.slice("w", at, F.col("size") - 1), " ") for at in (1, 2)]
    covered = longer.select("lang", F.explode(F.array(*inner)).alias("phrase"), "f").distinct()
    candidates = phrases.where("size > 1").join(covered, ["lang", "phrase", "f"], "left_anti")

    part = F.split("phrase", " ")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang",
        "phrase",
        F.col("f").alias("a"),
        "cut",
        F.array_join(F.slice(part, 1, F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(part, F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"),
    )
    lefts = phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")).where("left <> ''")
    rights = lefts.select("lang", F.col("left").alias("right"), F.col("l").alias("r"))
    totals = phrases.where("size = 0").select("lang", F.col("f").alias("n"))
    score = F.expr("cast(1000 * a as decimal(19,0)) * cast(n as decimal(19,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(totals, "lang")
    worst = scored.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("m"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return (
        worst.select("lang", "phrase", "a", "m.l", "m.r", "n", "m.score")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
