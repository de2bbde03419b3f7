"""I-Match fingerprints of documents, with randomised lexicons.

Very common terms say nothing about a text and very rare ones change with every
typo, so only terms within a band of inverse document frequency count.  The
sorted distinct terms of a text that also lie in a random part of this lexicon
are hashed to one value.  Many such parts, of several sizes, give a fingerprint
whose values break one by one as a text is edited.

A short text has too few terms of the lexicon to tell small edits from large ones.
Its fingerprint has a second half with the values over all its terms, by which short
texts are compared with each other.

A term of the band occurs in a fixed share of the documents at least.  Hence the
lexicon cannot hold more terms than the average number of distinct terms in a
document divided by that share, however large the corpus, and fits every task.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from jamcast.llm.texts import FOLD_CASE, in_slices

LEAST_SHARE, MOST_SHARE = 1 / 2000, 1 / 10  # of the documents that hold a term
PARTS_PER_SIZE = 32
PART_SIZES = (8, 64, 512, 4096)  # a part holds one in so many terms
SHORT_TERMS = 16  # a text with fewer terms of the lexicon is short
COUNTED_TERMS = 1 << 18
PART_BYTES = 16 << 20


def terms_of(data: bytes) -> set[bytes]:
    return set(data.translate(FOLD_CASE).split())


def names_of(terms: Iterable[bytes], n: int) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, terms), np.uint64, n)


def lexicon(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Sorted hashes of the terms in the band, from the frequencies over all documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def told() -> pa.RecordBatch:
            names = names_of(counts, len(counts)).view(np.int64)
            columns = [pa.array(names), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["term", "n"])

        for batch in batches:
            for _, texts in in_slices(batch, text):
                for data in texts:
                    counts.update(terms_of(data))
                if len(counts) > COUNTED_TERMS:
                    yield told()
        yield told()

    total = documents.count()
    terms = documents.select(text).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = terms.where(F.col("n").between(LEAST_SHARE * total, max(MOST_SHARE * total, 1))).select("term").toArrow()
    return np.sort(kept.column("term").to_numpy().view(np.uint64))


class Fingerprints:
    """Makes and compares fingerprints for one lexicon."""

    def __init__(self, terms: np.ndarray) -> None:
        self.terms = terms
        parts = len(PART_SIZES) * PARTS_PER_SIZE
        self.salts = np.random.default_rng(1).integers(1, 1 << 63, parts, np.uint64)[:, None] | np.uint64(1)
        self.limits = np.repeat([(1 << 32) // size for size in PART_SIZES], PARTS_PER_SIZE).astype(np.uint64)[:, None]

    def of(self, data: bytes) -> np.ndarray:
        """A 16-bit value for each part of the lexicon; 0 if the text has none of its terms.

        For a short text, as many values follow for the same parts of all terms.
        """
        own = terms_of(data)
        names = np.sort(names_of(own, len(own)))
        place = np.searchsorted(self.terms, names)
        held = np.zeros(len(names), bool)
        inside = place < len(self.terms)
        held[inside] = self.terms[place[inside]] == names[inside]
        values = self.values(names[held])
        return np.concatenate([values, self.values(names)]) if held.sum() < SHORT_TERMS else values

    def values(self, names: np.ndarray) -> np.ndarray:
        chosen = (names * self.salts) >> np.uint64(32) < self.limits
        values = np.zeros(len(chosen), ">u2")
        for part in np.flatnonzero(chosen.any(axis=1)):
            values[part] = xxh3_64_intdigest(names[chosen[part]].tobytes()) % 0xFFFF + 1
        return values

    @staticmethod
    def likeness(a: np.ndarray, b: np.ndarray) -> float:
        """Share of equal values, from 0 to 1, among parts of the size at which about
        half of them hold terms of either text.  Larger parts would differ after
        any edit and smaller ones hold nothing.  Two short texts are compared over all
        their terms, others over those of the lexicon."""
        parts = len(PART_SIZES) * PARTS_PER_SIZE
        kind = slice(parts, None) if min(len(a), len(b)) > parts else slice(parts)
        a, b = a[kind], b[kind]
        a, b = a.reshape(len(PART_SIZES), -1), b.reshape(len(PART_SIZES), -1)
        filled = (a > 0) | (b > 0)
        if not filled.any():
            return 1.0
        n = filled.sum(axis=1)
        size = int(np.argmin(np.where(n > 0, np.abs(n - PARTS_PER_SIZE / 2), PARTS_PER_SIZE)))
        return float(((a == b) & filled)[size].sum() / n[size])


def with_next(documents: DataFrame, key: str, text: str) -> DataFrame:
    """The documents in ascending order of their keys, dealt out so that each task has a
    stretch and, after it (``extra``), the document that follows.

    After the last document comes the first.  Equal keys are ordered by their texts.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = int(size // PART_BYTES) + 1
    cuts = np.unique(documents.approxQuantile(key, [i / parts for i in range(1, parts)], 0.1 / parts)) if parts > 1 else []

    @F.pandas_udf("long")
    def stretch(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), side="right"))

    placed = documents.select(key, text).withColumn("part", stretch(key))
    firsts = sorted(documents.select(key).withColumn("part", stretch(key)).groupBy("part").agg(F.min(key)).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}  # one for each stretch
    wrapped = firsts[0][1] if firsts else None

    @F.pandas_udf("array<long>")
    def goes_to(keys: pd.Series, own: pd.Series) -> pd.Series:
        return pd.Series([[p, before[k]] if k in before else [p] for k, p in zip(keys, own, strict=True)])

    sent = placed.select(key, text, F.posexplode(goes_to(key, "part")).alias("extra", "to"))
    last = (F.col("extra") == 1) & (F.col(key) == F.lit(wrapped))
    return sent.withColumn("last", last).repartition(parts, "to").sortWithinPartitions("to", "last", key, text)


def fingerprint_neighbours(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited version, and how alike they are.

    In the edited text the last half of the characters is replaced by as many
    from the start of the next document.  Columns: the key, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``.  A null text counts as empty; rows with a null key are left out.
    """
    documents = documents.where(F.col(key).isNotNull())
    terms = lexicon(documents, text)
    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = Fingerprints(terms)
        previous = None
        for batch in batches:
            for part, texts in in_slices(batch, text):
                keys, rows = [], []
                places = zip(*(part.column(c).to_pylist() for c in (key, "to", "extra")), texts, strict=True)
                for name, to, extra, data in places:
                    chars, found = data.decode("utf-8", "replace"), maker.of(data)
                    if previous and previous[1] == to and not previous[2]:
                        before, own = previous[3:]
                        half = len(before) // 2
                        edited = (before[: len(before) - half] + chars[:half]).encode()
                        changed = maker.of(edited)
                        keys.append(previous[0])
                        digests = hashlib.sha256(edited).hexdigest(), own.tobytes().hex(), changed.tobytes().hex()
                        rows.append((len(before), *digests, maker.likeness(own, changed), maker.likeness(own, found)))
                    previous = name, to, extra, chars, found
                if rows:
                    columns = [pa.array(keys, part.schema.field(key).type), *map(pa.array, zip(*rows, strict=True))]
                    yield pa.RecordBatch.from_arrays(columns, [key, *names])

    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    return with_next(documents, key, text).mapInArrow(run, schema + "near_edited double, near_next double")
