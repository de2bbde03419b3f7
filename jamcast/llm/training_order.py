"""Training order: every sequence gets a place in one global random order, and
files hold the sequences in that order.

Each document's tokens are cut into sequences of equal length.  A sequence is
numbered by its document and its place there, and a keyed Feistel network
permutes these numbers.  The network works on a power of two; a result beyond
the largest number goes through it again (cycle-walking) until it fits.  So the
order depends on the key alone, not on files, tasks or the cluster.

Equal ranges of permuted numbers are the shards.  A shard's file holds its
sequences in order, each in the same number of bytes, so a reader finds slot s
by a seek and resumes anywhere.  Counting the sequences of each range first
gives the shards' first slots, which closes the gaps of unused numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.llm.texts import in_slices, map_texts
from jamcast.llm.tokens import encode, encoding, vocabulary

LENGTH = 256
SHARD_SEQUENCES = 1 << 16
ROUNDS = 4


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 ... size - 1, applied to ``numbers``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)
    result = numbers.astype(np.uint64)
    todo = np.arange(len(result))
    while len(todo):
        left, right = result[todo] >> np.uint64(half), result[todo] & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        result[todo] = left << np.uint64(half) | right
        todo = todo[result[todo] >= size]
    return result.astype(np.int64)


@dataclass(frozen=True)
class Numbering:
    """Numbers sequences by document key and place, and deals them out to shards."""

    first_key: int
    documents: int
    per_document: int
    shards: int
    key: int

    @classmethod
    def of(cls, first_key: int, last_key: int, per_document: int, shards: int, key: int) -> Numbering:
        """Numbers stay below 2 ** 62.  Where keys are spread wider than that allows,
        they are folded; sequences that then share a number get neighbouring places."""
        return cls(first_key, min(last_key - first_key + 1, (1 << 62) // per_document), per_document, shards, key)

    @property
    def size(self) -> int:
        return self.documents * self.per_document

    def places(self, keys: np.ndarray, sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Permuted number and shard."""
        document = (keys.astype(np.uint64) - np.uint64(self.first_key % (1 << 64))) % np.uint64(self.documents)
        found = permuted(document.astype(np.int64) * self.per_document + sequences, self.size, self.key)
        width = -(-self.size // self.shards)
        return found, found // width


def count_sequences(documents: DataFrame, key: str, text: str, length: int, ranks: bytes) -> DataFrame:
    def start() -> Callable[[bytes], tuple[int]]:
        coder = encoding(ranks)
        return lambda data: (len(encode(coder, data)) // length + 1,)  # the end-of-text id makes one more

    return map_texts(documents.select(key, text), text, {"sequences": pa.int64()}, start)


def materialise_order(
    documents: DataFrame,
    path: str,
    seed: int,
    key: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    shard_sequences: int = SHARD_SEQUENCES,
    ranks_path: str | None = None,
) -> DataFrame:
    """Writes the shards below ``path`` and returns where each sequence lies.

    The result has the document's key, ``sequence`` (its place in the document),
    ``slot`` (its place in the global order), ``shard`` and ``position`` there.
    A sequence takes ``2 * length + 1`` bytes: unsigned 16-bit ids, little-endian,
    and a newline.  A document ends with the end-of-text id, which also fills its
    last sequence, so a null or empty text is one such sequence.  Keys are
    integers; rows with a null key are left out, and sequences of a repeated key
    share their permuted number and get neighbouring slots.  A vocabulary whose ids
    do not fit 16 bits is an error.
    """
    ranks = vocabulary(ranks_path)
    if encoding(ranks).max_token_value >= 1 << 16:
        raise ValueError("the vocabulary has ids above 65535, which do not fit the shards' 16 bits")
    documents = documents.where(F.col(key).isNotNull())
    counts = count_sequences(documents, key, text, length, ranks).checkpoint()
    total = counts.agg(F.sum("sequences"), F.min(key), F.max(key), F.max("sequences")).first()
    n, first_key, last_key, most = (x or 0 for x in total)
    numbering = Numbering.of(first_key, last_key, max(most, 1), n // shard_sequences + 1, seed)

    @F.pandas_udf("number long, shard long")
    def place(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for keys, sequences in parts:
            number, shard = numbering.places(keys.to_numpy(), sequences.to_numpy())
            yield pd.DataFrame({"number": number, "shard": shard})

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        for batch in batches:
            for part, texts in in_slices(batch, text, 2 << 20):
                rows, sizes = [], []
                for data in texts:
                    ids = encode(coder, data)
                    padded = np.full((len(ids) // length + 1) * length, coder.max_token_value, "<u2")
                    padded[: len(ids)] = ids
                    whole = padded.tobytes()
                    rows += [whole[i : i + 2 * length] for i in range(0, len(whole), 2 * length)]
                    sizes.append(len(padded) // length)
                keys = np.repeat(part.column(key).to_numpy(), sizes)
                within = np.concatenate([np.arange(s) for s in sizes])
                number, shard = numbering.places(keys, within)
                columns = [pa.array(x) for x in (shard, number, keys, within)] + [pa.array(rows, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "number", "document", "sequence", "ids"])

    sequences = documents.select(key, text).mapInArrow(cut, "shard long, number long, document long, sequence long, ids binary")
    ordered = sequences.repartition(numbering.shards, "shard").sortWithinPartitions("shard", "number", "document", "sequence", "ids")
    ordered.select("shard", F.col("ids").cast("string")).write.partitionBy("shard").text(path)

    each = counts.withColumn("sequence", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sequences") - 1)))
    each = each.withColumn("at", place(key, "sequence")).select(key, "sequence", "at.number", "at.shard")
    firsts = each.groupBy("shard").count()
    firsts = firsts.selectExpr("shard", "sum(count) over (order by shard) - count as first")  # a row for each shard
    position = F.expr(f"row_number() over (partition by shard order by number, `{key}`, sequence) - 1")
    placed = each.withColumn("position", position.cast("long")).join(firsts, "shard")
    return placed.select(key, "sequence", (F.col("first") + F.col("position")).alias("slot"), "shard", "position")
