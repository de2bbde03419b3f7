"""Scores texts with a hierarchical Pitman-Yor language model.

Each word is predicted from the two words before it.  Each context is a
restaurant of the Chinese restaurant process.  Customers are the tokens seen
there, dishes are the words.  A customer joins a table of its dish or opens a new
one, and each new table sends one customer to the parent restaurant: from two
words of context to one, to none, to an even choice.  Gibbs sampling seats the
customers of each restaurant anew, given all others, and the predictive probabilities
are averaged over several such samples.

Texts are cut into slices, kept as word numbers.  A slice asks for each of its
distinct words and word triples once, in one packed block for each bucket, and the
answers come back in the order of the questions.  So no token travels alone, and a
frequent word or triple costs one entry a slice.  A triple's bucket follows from
its middle word, the last of the context: a restaurant, its parent and all its
customers share a bucket and are seated there for all samples at once.  Very
frequent middle words are split further by the word before; each part then has a
parent restaurant of its own.

A bucket sees only some of the contexts of a word, so it does not say how likely the
word is without context.  It answers with the probability that its contexts give and
the share they leave to the distribution without context, and that distribution comes
from the word counts of the whole training text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, StructField, StructType
from xxhash import xxh3_64_intdigest

from jamcast.llm.texts import in_slices

DISCOUNT, STRENGTH = 0.75, 1.0
BURN_IN, SAMPLES = 2, 3
#: Bytes of text in a slice, and tokens for each bucket.
SLICE, BUCKET = 24 << 20, 1_500_000
#: Words are split over buckets only above this share, so there are never more of them than its inverse.
SPLIT_SHARE = 2.0**-20
#: Probabilities travel as steps of their logarithm to base 2, which must fit 16 bits.  The
#: first number is for those that the contexts give, the second for the share they leave.
STEPS = 1024, 64
END = np.uint64(xxh3_64_intdigest(b""))
#: Word triples name their words by the hash without so many low bits; counts of words use all 64.
DROPPED = np.uint64(24)


def tokens_of(data: bytes) -> list[bytes]:
    """Words, letters A-Z in lower case, and the end."""
    return [*data.lower().split(), b""]


def tables(customers: np.ndarray, new_table: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Samples at how many tables the customers of each dish sit.

    ``new_table`` is the weight of opening a table for the dish.  The first
    customer opens a table.  The others come in groups of growing size, and those
    of a group do not see each other, which keeps the number of steps logarithmic.
    """
    seated, open_tables = np.minimum(customers, 1).astype(float), np.minimum(customers, 1).astype(float)
    more = np.flatnonzero(seated < customers)
    while len(more):
        here = seated[more]
        group = np.minimum(np.maximum(1, here // 4), customers[more] - here)
        share = new_table[more] / (new_table[more] + here - discount * open_tables[more])
        open_tables[more] += random.binomial(group.astype(np.int64), share)
        seated[more] = here + group
        more = more[seated[more] < customers[more]]
    return open_tables


def discount_of(customers: np.ndarray) -> float:
    """Discount that fits the dishes with one and two customers; near DISCOUNT if there are few."""
    return discount_from(*(np.count_nonzero(customers == i) for i in (1, 2)))


def discount_from(once: int, twice: int) -> float:
    return (once + 4 * DISCOUNT) / (once + 2 * twice + 4)


def numbered(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct row of whole numbers from 0 on, in their order, and a place where each stands."""

    def dense(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(rows)
        new = np.diff(rows[order], prepend=-1) != 0
        number = np.empty(len(rows), np.int64)
        number[order] = np.cumsum(new) - 1
        return number, order[new]

    rows = columns[0].astype(np.int64)
    for column in columns[1:]:
        size = int(column.max(initial=0)) + 1
        if int(rows.max(initial=0)) >= 2**62 // size:
            rows = dense(rows)[0]
        rows = rows * size + column
    return dense(rows)


def without_context(n: np.ndarray, total: int, known: int, discount: float) -> np.ndarray:
    """Probabilities of words that occur ``n`` times among ``total`` tokens of ``known`` words."""
    back = (STRENGTH + discount * known) / (max(known, 1) + 1)
    return (np.maximum(n - discount, 0) + back) / (STRENGTH + total)


def predict(grams: np.ndarray, n: np.ndarray, known: int, random: np.random.Generator, apart: bool = False) -> np.ndarray:
    """Seats the customers of some restaurants and averages their predictions.

    ``grams`` has three rows: the second last and the last word before a word, and
    the word.  ``n`` counts them in training; 0 asks for the probability only, and
    repeated grams add up.  ``known`` is the number of words with customers anywhere.
    With ``apart`` there are two rows: the probability from the contexts alone, and the
    share that they leave to the distribution without context.
    """
    # From the longest context to none: each dish's restaurant, and where the rows before stand in these.
    up, context = [], []
    names = grams
    for _ in range(len(grams)):
        number, first = numbered(*names)
        up.append(number)
        names = names[:, first]
        context.append(numbered(*names[:-1])[0] if len(names) > 1 else np.zeros(len(first), np.int64))
        names = names[1:]
    customers = [np.bincount(up[0], n)]
    opened = [np.minimum(customers[0], 1)]
    for rows in up[1:]:
        customers.append(np.bincount(rows, opened[-1]))
        opened.append(np.minimum(customers[-1], 1))
    discounts = [discount_of(c) for c in customers]
    total = np.zeros((2, len(customers[0])) if apart else len(customers[0]))
    for sweep in range(BURN_IN + SAMPLES):
        p = 1 / (max(known, 1) + 1)  # known words, of which the end is always one, and an unknown one
        for k in reversed(range(len(up))):
            if k:
                customers[k] = np.bincount(up[k], opened[k - 1])
            at, d = context[k], discounts[k]
            opened[k] = tables(customers[k], (STRENGTH + d * np.bincount(at, opened[k]))[at] * p, d, random)
            everyone = (STRENGTH + np.bincount(at, customers[k]))[at]
            own, left = (customers[k] - d * opened[k]) / everyone, (STRENGTH + d * np.bincount(at, opened[k]))[at] / everyone
            p = own + left * p
            if k < len(up) - 1:
                parts = np.stack([own + left * parts[0], left * parts[1]])
            else:
                parts = np.stack([np.zeros(len(p)), np.ones(len(p))])
            if k:
                p, parts = p[up[k]], parts[:, up[k]]
        if sweep >= BURN_IN:
            total += parts if apart else p
    return total[..., up[0]] / SAMPLES


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, first all lowest bytes, then the next ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, "zstd", asbytes=True), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def pack_names(names: np.ndarray) -> bytes:
    """Word hashes by their differences, which are small where words stand in order."""
    return pack(np.diff(names, prepend=np.uint64(0)))


def unpack_names(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def slices_of(rows: DataFrame) -> DataFrame:
    """Texts as word numbers: a row for each slice of ``key``, ``held_out`` and ``text``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, length = [], 0
        for batch in batches:
            for part, texts in in_slices(batch, "text", 1 << 20):
                found = [tokens_of(data) for data in texts]
                words = pa.array([w for x in found for w in x], pa.binary()).dictionary_encode()
                names = np.array([xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
                parts.append((part.column("key"), part.column("held_out"), [len(x) for x in found], names[words.indices.to_numpy()]))
                length += sum(map(len, texts))
                if length >= SLICE:
                    yield whole(parts)
                    parts, length = [], 0
        if parts:
            yield whole(parts)

    def whole(parts: list[tuple]) -> pa.RecordBatch:
        keys, held_out, sizes, tokens = zip(*parts, strict=True)
        sizes = np.concatenate(sizes)
        words, codes, n = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        # Frequent words get small numbers, which pack well; those about as frequent stay in order of their hash.
        order = np.argsort(-np.log2(n).astype(int), kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        held_out = pa.concat_arrays(held_out)
        learned = int(sizes[~held_out.fill_null(False).to_numpy(zero_copy_only=False)].sum())
        whole = [0, len(sizes)]
        columns = [pa.ListArray.from_arrays(whole, x) for x in (pa.concat_arrays(keys), held_out, pa.array(sizes, pa.int32()))]
        columns += [pa.array([x], pa.binary()) for x in (pack(rank[codes]), pack_names(words[order]))]
        return pa.RecordBatch.from_arrays([*columns, pa.array([learned])], ["keys", "held_out", "sizes", "codes", "words", "learned"])

    schema = f"keys array<{rows.schema['key'].dataType.simpleString()}>, held_out array<boolean>, sizes array<int>"
    return rows.mapInArrow(run, f"{schema}, codes binary, words binary, learned long").withColumn("slice", F.monotonically_increasing_id())


class _Slice:
    """The texts of a slice, and its questions in the order of their buckets."""

    def __init__(self, row: dict, buckets: int):
        self.buckets = buckets
        self.codes, self.words = unpack(row["codes"], np.uint32), unpack_names(row["words"])
        self.sizes, self.held_out = np.array(row["sizes"]), np.array([bool(x) for x in row["held_out"]])

    def learned(self) -> np.ndarray:
        return np.repeat(~self.held_out, self.sizes)

    def words_asked(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each bucket with the numbers of its words."""
        return self._dealt(self.words)

    def grams(self, parts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[int, np.ndarray]]]:
        """The distinct word triples, which one each token is, and each bucket with the places of its triples."""
        end = np.flatnonzero(self.words == END)[0]
        at = np.arange(len(self.codes)) + 2 * np.repeat(np.arange(len(self.sizes)), self.sizes)
        texts = np.full(len(self.codes) + 2 * len(self.sizes), end, np.uint32)
        texts[at + 2] = self.codes
        grams = np.stack([texts[at], texts[at + 1], self.codes])
        number, first = numbered(grams[1], grams[0], grams[2])
        grams = grams[:, first]
        split = np.ones(len(self.words), np.uint64)
        _, here, there = np.intersect1d(self.words, parts["word"], return_indices=True)
        split[here] = parts["parts"][there]
        second_last, last = self.words[grams[0]], self.words[grams[1]]
        mixed = (last ^ (second_last % split[grams[1]])) * np.uint64(0x9E3779B97F4A7C15)
        return grams, number, self._dealt(mixed >> np.uint64(20))

    def _dealt(self, names: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        bucket = (names % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, start = np.unique(bucket[order], return_index=True)
        return zip(found.tolist(), np.split(order, start[1:]), strict=True)


def ask(slices: DataFrame, buckets: int, questions: Callable[[_Slice], Iterator[tuple[int, list[bytes]]]]) -> DataFrame:
    """The questions of all slices, each bucket in a partition of its own."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for bucket, block in questions(_Slice(row, buckets)):
                    yield pa.RecordBatch.from_pylist([{"slice": row["slice"], "bucket": bucket, "block": block}], _BLOCKS)

    columns = slices.select("slice", "held_out", "sizes", "codes", "words")
    return columns.mapInArrow(run, "slice long, bucket int, block array<binary>").repartitionById(buckets, F.col("bucket"))


_BLOCKS = pa.schema([("slice", pa.int64()), ("bucket", pa.int32()), ("block", pa.list_(pa.binary()))])


def count_words(slices: DataFrame, buckets: int, often: float) -> DataFrame:
    """Answers how often the words of each slice occur in training.

    The first answer of a bucket also has the number of ``known`` words, of those that
    occur ``once`` and ``twice``, and those that occur more than ``often`` times, as ``frequent``.
    """

    def questions(part: _Slice) -> Iterator[tuple[int, list[bytes]]]:
        n = np.bincount(part.codes, part.learned(), len(part.words)).astype(np.uint32)
        for bucket, words in part.words_asked():
            yield bucket, [pack_names(part.words[words]), pack(n[words])]

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [row for batch in batches for row in batch.to_pylist()]
        if not asked:
            return
        words = [unpack_names(row["block"][0]) for row in asked]
        names, number = np.unique(np.concatenate(words), return_inverse=True)
        n = np.bincount(number, np.concatenate([unpack(row["block"][1], np.uint32) for row in asked])).astype(np.uint64)
        known, once, twice = (int(np.count_nonzero(x)) for x in (n, n == 1, n == 2))
        frequent = [{"word": int(names[i].view(np.int64)), "n": int(n[i])} for i in np.flatnonzero(n > often)]
        for row, seen in zip(asked, np.split(n[number], np.cumsum([len(x) for x in words])[:-1]), strict=True):
            result = {"slice": row["slice"], "bucket": row["bucket"], "block": [pack(seen)], "known": known, "once": once, "twice": twice}
            yield pa.RecordBatch.from_pylist([result | {"frequent": frequent}], schema)
            known, once, twice, frequent = 0, 0, 0, []

    schema = pa.schema([*_BLOCKS, *[pa.field(name, pa.int64()) for name in ("known", "once", "twice")]])
    schema = schema.append(pa.field("frequent", pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))))
    columns = "slice long, bucket int, block array<binary>, known long, once long, twice long, frequent array<struct<word: long, n: long>>"
    return ask(slices, buckets, questions).mapInArrow(answer, columns)


def seat_grams(slices: DataFrame, buckets: int, parts: dict[str, np.ndarray], known: int) -> DataFrame:
    """Answers the questions for word triples with the two parts of their probabilities."""

    def questions(part: _Slice) -> Iterator[tuple[int, list[bytes]]]:
        grams, number, dealt = part.grams(parts)
        n = np.bincount(number, part.learned()).astype(np.uint32)
        for bucket, places in dealt:
            words, codes = np.unique(grams[:, places], return_inverse=True)
            codes = codes.reshape(3, -1).astype(np.uint32)
            yield bucket, [pack_names(part.words[words] >> DROPPED), *map(pack, codes), pack(n[places])]

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: (row["bucket"], row["slice"]))
        if not asked:
            return
        words = [unpack_names(row["block"][0]) for row in asked]
        code = np.split(np.unique(np.concatenate(words), return_inverse=True)[1], np.cumsum([len(x) for x in words])[:-1])
        grams = [np.stack([c[unpack(x, np.uint32)] for x in row["block"][1:4]]) for c, row in zip(code, asked, strict=True)]
        n = np.concatenate([unpack(row["block"][4], np.uint32) for row in asked])
        p = predict(np.concatenate(grams, axis=1), n, known, np.random.default_rng(asked[0]["bucket"]), apart=True)
        steps = np.log2(np.maximum(p, 2.0**-64)) * -np.array(STEPS)[:, None]
        steps = np.minimum(steps, 65535).round().astype(np.uint16)
        for row, found in zip(asked, np.split(steps, np.cumsum([g.shape[1] for g in grams])[:-1], axis=1), strict=True):
            row["block"] = [pack(x) for x in found]
            yield pa.RecordBatch.from_pylist([row], _BLOCKS)

    return ask(slices, buckets, questions).mapInArrow(answer, "slice long, bucket int, block array<binary>")


def score_texts(documents: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learns from the rows where ``held_out`` is not true and scores all rows.

    Columns: the key, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts) and ``score`` (by the model).  A null text counts as
    empty and is one token, the end.  Without training rows every word is unknown.
    Repeated rows count again.
    """
    slices = slices_of(documents.select(F.col(key).alias("key"), held_out.alias("held_out"), F.col(text).alias("text"))).checkpoint()
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, x: total + x)
    tokens, train_tokens = (x or 0 for x in slices.agg(F.sum(size), F.sum("learned")).first())
    buckets = 1 + tokens // BUCKET
    counts = count_words(slices, buckets, max(tokens * SPLIT_SHARE, BUCKET / 4)).checkpoint()
    known, once, twice = (x or 0 for x in counts.agg(*map(F.sum, ("known", "once", "twice"))).first())
    discount = discount_from(once, twice)
    frequent = counts.select(F.inline("frequent")).collect()  # at most 1 / SPLIT_SHARE words
    parts = {
        "word": np.array([r.word for r in frequent], np.int64).view(np.uint64),
        "parts": np.array([1 + r.n * 4 // BUCKET for r in frequent], np.uint64),
    }
    base = np.log10(train_tokens + 0.1 * (known + 1))

    def scored(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        texts = next(row for row in rows if row["codes"] is not None)
        part = _Slice(texts, buckets)
        blocks = {(row["of_grams"], row["bucket"]): row["block"] for row in rows if row["codes"] is None}
        seen = np.empty(len(part.words))
        for bucket, words in part.words_asked():
            seen[words] = unpack(blocks[False, bucket][0], np.uint64)
        grams, number, dealt = part.grams(parts)
        alone = without_context(seen, train_tokens, known, discount)
        score = np.empty(grams.shape[1])
        for bucket, places in dealt:
            own, left = (np.exp2(unpack(x, np.uint16) / -steps) for x, steps in zip(blocks[True, bucket], STEPS, strict=True))
            score[places] = np.log10(own + left * alone[grams[2, places]])
        starts = np.cumsum(part.sizes) - part.sizes
        tokens = [(seen > 0).astype(np.int64)[part.codes], np.log10(seen + 0.1)[part.codes] - base, score[number]]
        sums = [np.add.reduceat(x, starts) for x in tokens]
        columns = [pa.array(texts["keys"], key_type), pa.array(texts["held_out"], pa.bool_()), pa.array(part.sizes, pa.int64())]
        columns += [pa.array(sums[0]), pa.array(np.full(len(starts), train_tokens, np.int64)), *map(pa.array, sums[1:])]
        return pa.Table.from_arrays(columns, names)

    names = [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    key_type = to_arrow_type(documents.schema[key].dataType)
    schema = StructType([StructField(key, documents.schema[key].dataType), StructField("held_out", BooleanType())])
    for name in names[2:]:
        schema = schema.add(name, "double" if name.endswith("score") else "long")
    answers = counts.select("slice", "bucket", "block", F.lit(False).alias("of_grams")).unionByName(
        seat_grams(slices, buckets, parts, known).withColumn("of_grams", F.lit(True))
    )
    texts = slices.select("slice", "keys", "held_out", "sizes", "codes", "words")
    return texts.unionByName(answers, allowMissingColumns=True).groupBy("slice").applyInArrow(scored, schema)
