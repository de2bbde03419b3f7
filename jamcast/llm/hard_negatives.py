"""Hard negatives: vectors of other labels that score nearly as high as a positive.

Fagin's threshold algorithm finds an anchor's best rows.  Rows are dealt to
blocks, and a block keeps one sorted list for each dimension.  An anchor reads
each list from its own sign's end; each row met is scored exactly.  No unread
row can score above the threshold, the anchor's product with the values last
read, so reading stops once that is strictly below every score still needed.
Where the lists have shown most of a block, the rest is scored at once.

Vectors become whole numbers, so scores are exact and equal ones are told apart
by id.  Anchors visit every block, and each task holds one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
#: Whole components stay below this, which keeps every score within 64 bits.
LARGEST = 1 << 24


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``id, label, vector`` with components ``floor(256 * x)``.

    Rows with a null id, label, vector or component, with an empty vector, or with a
    component that is not finite or over 65,535 in size take no part.  Of rows with
    one id, the one with the smallest label and vector counts.
    """
    x = F.col("vector")
    fits = F.forall(x, lambda v: F.coalesce(F.abs(v) < F.lit(LARGEST / SCALE - 1), F.lit(False)))
    return (
        rows.withColumn("vector", x.cast("array<double>"))
        .where("id is not null and label is not null and size(vector) > 0")
        .where(fits)
        .select("id", F.struct("label", F.transform(x, lambda v: F.floor(v * SCALE).cast("int")).alias("vector")).alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.label", "row.vector")
    )


class Block:
    """Rows with a sorted list of them for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.largest = int(np.abs(self.vectors).max(initial=0))
        self.lists = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact whole products; by floating point where that is exact."""
        if self.largest * int(np.abs(anchor).sum()) < 1 << 53:
            return (self.vectors[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.vectors[rows].astype(np.int64) @ anchor

    def best(self, anchor: np.ndarray, needed: Callable[[np.ndarray], float], allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of allowed rows, among them all that the caller needs.

        ``needed`` takes the scores found so far and returns the least score that an
        unread row must have to matter.
        """
        n, dims = self.vectors.shape
        used = np.flatnonzero(anchor)
        upward = anchor[used] < 0
        seen = ~allowed
        places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        read, depth = 0, max(8, n // (8 * dims))
        while read < n:
            if depth >= n or not len(used) or seen.sum() * 3 > n:
                rest = np.flatnonzero(~seen)
                return np.append(places, rest), np.append(scores, self.scores(rest, anchor))
            met = [self.lists[read:depth, d] if up else self.lists[n - depth : n - read, d] for d, up in zip(used, upward)]
            fresh = np.unique(np.concatenate(met))
            fresh = fresh[~seen[fresh]]
            seen[fresh] = True
            places, scores = np.append(places, fresh), np.append(scores, self.scores(fresh, anchor))
            last = np.where(upward, self.lists[depth - 1, used], self.lists[n - depth, used])
            threshold = sum(int(v) * int(a) for v, a in zip(self.vectors[last, used], anchor[used]))
            if threshold < needed(scores):
                break
            read, depth = depth, depth * 2
        return places, scores


def first(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` first of some rows: higher scores, then smaller ids."""
    return np.lexsort((ids[places], -scores))[:k]


def search_blocks(vectors: DataFrame, anchors: DataFrame, block_rows: int, search: Callable, schema: str) -> DataFrame:
    """Applies ``search(rows, anchor)`` to each anchor in every block of rows.

    The number of blocks follows from the rows; each anchor is sent to all of them.
    A task reads a block's rows first, then its anchors one batch after another.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    blocks = max(-(-n // block_rows), min(spark.sparkContext.defaultParallelism, -(-n // 2048)), 1)
    extra = [c for c in anchors.columns if c not in vectors.columns]
    types = dict(anchors.dtypes)
    rows = vectors.select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "label", "vector",
        *[F.lit(None).cast(types[c]).alias(c) for c in extra],
    )
    asking = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id", "label", "vector", *extra
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, found = None, [], None
        for batch in batches:
            marks = np.stack([batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)], 1)
            cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                block, asks = marks[start]
                if block != current:
                    current, held, found = block, [], None
                if not asks:
                    held.append(part)
                    continue
                if found is None:
                    found, held = Rows(held), []
                answers = [row for anchor in part.to_pylist() for row in search(found, anchor)]
                if answers:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*answers)], names)

    names = [c.split()[0] for c in schema.split(", ")]
    dealt = rows.unionByName(asking).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    return dealt.mapInArrow(run, schema)


class Rows:
    """The rows of a block by label and by length of their vectors, each set with lists of its own."""

    def __init__(self, parts: list[pa.RecordBatch]):
        table = pa.Table.from_batches(parts) if parts else None
        self.sets, self.blocks = {}, {}
        if table is None:
            return
        ids, labels = table["id"].to_numpy(), np.array(table["label"].to_pylist(), dtype=object)
        column = table["vector"].combine_chunks()
        sizes = np.diff(column.offsets.to_numpy())
        flat, starts = column.flatten().to_numpy(), column.offsets.to_numpy() - column.offsets[0].as_py()
        for size in np.unique(sizes):
            of = np.flatnonzero(sizes == size)
            vectors = flat[starts[of][:, None] + np.arange(size)]
            self.sets[int(size)] = ids[of], labels[of], vectors

    def of(self, size: int, label=None) -> tuple[Block, np.ndarray] | None:
        """The block of all vectors of a length, or of those of one label, and their labels."""
        if size not in self.sets:
            return None
        if (size, label) not in self.blocks:
            ids, labels, vectors = self.sets[size]
            of = slice(None) if label is None else labels == label
            self.blocks[size, label] = Block(ids[of], vectors[of]), labels[of]
        return self.blocks[size, label]


def find_positives(vectors: DataFrame, anchors: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The first ``k`` other rows of each anchor's label: ``anchor_id, positive_id, score``."""

    def search(rows: Rows, anchor: dict) -> Iterator[tuple]:
        found = rows.of(len(anchor["vector"]), anchor["label"])
        if not found or not len(found[0].ids):
            return
        block, own = found[0], found[0].ids != anchor["id"]

        def needed(scores: np.ndarray) -> float:
            return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf

        places, scores = block.best(np.array(anchor["vector"], np.int64), needed, own)
        for i in first(places, scores, block.ids, k):
            yield anchor["id"], int(block.ids[places[i]]), int(scores[i])

    found = search_blocks(vectors, anchors, block_rows, search, "anchor_id long, positive_id long, score long")
    return leading(found, ["anchor_id"], F.col("positive_id"), k)


def leading(rows: DataFrame, group: list[str], then: Column, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), then.asc())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    block_rows: int = 65_536,
) -> DataFrame:
    """For each anchor and each of its first ``positives`` rows of the same label, the
    first ``negatives`` rows of other labels that score within ``window`` percent of
    the positive: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    ``rows`` has ``id`` (whole number), ``label`` (whole number) and ``vector``;
    ``is_anchor`` is a condition on ``id``.  See :func:`whole_vectors` for odd rows.
    Vectors of different lengths have no score.  Other columns play no part.
    """
    vectors = whole_vectors(rows).checkpoint()
    low, high = window
    anchors = vectors.where(is_anchor)
    pairs = find_positives(vectors, anchors, positives, block_rows).checkpoint()
    asked = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))

    def search(found: Rows, anchor: dict) -> Iterator[tuple]:
        block = found.of(len(anchor["vector"]))
        if not block:
            return
        block, labels = block
        wanted = [(p["positive_id"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in anchor["positives"]]
        wanted = [w for w in wanted if w[2] <= w[3]]
        if not wanted:
            return

        def needed(scores: np.ndarray) -> float:
            """The lowest of the windows' kth scores, or of their ends where rows are missing."""
            least = np.inf
            for _, _, floor, top in wanted:
                inside = scores[(scores >= floor) & (scores <= top)]
                least = min(least, np.partition(inside, -negatives)[-negatives] if len(inside) >= negatives else floor)
            return least

        places, scores = block.best(np.array(anchor["vector"], np.int64), needed, labels != anchor["label"])
        for positive, own, floor, top in wanted:
            inside = np.flatnonzero((scores >= floor) & (scores <= top))
            for i in inside[first(places[inside], scores[inside], block.ids, negatives)]:
                yield anchor["id"], positive, own, int(block.ids[places[i]]), int(scores[i])

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, score long"
    found = search_blocks(vectors, anchors.join(asked, "id"), block_rows, search, schema)
    return leading(found, ["anchor_id", "positive_id"], F.col("negative_id"), negatives).select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        "negative_id",
        "positive_score",
        F.col("score").alias("negative_score"),
    )
