"""Groups of vectors that point nearly the same way.

A pass gives each vector a key of random hashes, one bit for each side of a random
plane, and sorts all vectors by it.  Near copies share long beginnings of their
keys, so they come to lie close together; each vector is compared with a bounded
number of neighbours.  What one pass misses, another with new planes finds.  The
verified pairs of all passes are united into groups.

Equal vectors are compared once.  Within the groups every pair is then compared
in tiles, so the number of links is whole however many copies lie together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.operators.components import connected

KEY_BITS = 63
#: Rows of one vector are spread over so many keys when results return to them.
SPREAD = 8


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a list column, all of one size, scaled to length 1."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def runs(batch: pa.RecordBatch, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Stretches of a batch with equal values in ``columns``."""
    values = np.stack([batch.column(c).to_numpy() for c in columns], 1)
    cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]) if b > a)


def with_keys(vectors: DataFrame, passes: int, seed: int) -> DataFrame:
    """Each vector once for each pass, with the key to sort it by."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            for part in runs(batch, ["size"]):
                size = part.column("size")[0].as_py()
                rows = unit_rows(part.column("vector"), size)
                for number in range(passes):
                    planes = np.random.default_rng([seed, size, number]).standard_normal((size, KEY_BITS))
                    keys = ((rows @ planes) > 0) @ weights
                    added = [pa.array(np.full(len(rows), number, np.int32)), pa.array(keys)]
                    yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "pass", "key"])

    return vectors.mapInArrow(run, "id long, label long, size int, vector array<double>, pass int, key long")


def window_links(sorted_rows: DataFrame, least: float, window: int) -> DataFrame:
    """Pairs ``a, b`` that join all vectors linked within ``window`` places in a partition.

    Linked neighbours are joined to the first of them, so a crowd of copies gives
    one pair for each vector, not one for each link.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, rows = None, None, None
        for batch in batches:
            for part in runs(batch, ["pass", "size", "label"]):
                now = tuple(part.column(c)[0].as_py() for c in ("pass", "size", "label"))
                if now != group:
                    group, ids, rows = now, np.empty(0, np.int64), np.empty((0, now[1]))
                ids = np.append(ids, part.column("id").to_numpy())
                rows = np.concatenate([rows, unit_rows(part.column("vector"), now[1])])
                for start in range(0, len(ids), 4 * window):
                    some = slice(start, start + 5 * window)
                    roots = first_linked(rows[some], least, window)
                    linked = np.flatnonzero(roots != np.arange(len(roots)))
                    if len(linked):
                        yield pa.RecordBatch.from_arrays([pa.array(ids[some][linked]), pa.array(ids[some][roots[linked]])], ["a", "b"])
                ids, rows = ids[-window:], rows[-window:]

    return sorted_rows.mapInArrow(run, "a long, b long")


def first_linked(rows: np.ndarray, least: float, window: int) -> np.ndarray:
    """For each row the first one that chains of links within the window lead to."""
    place = np.arange(len(rows))
    links = (rows @ rows.T >= least) & (np.abs(place[:, None] - place) <= window)
    np.fill_diagonal(links, True)
    if links.sum() == len(rows):
        return place
    while True:
        lower = np.where(links, place, len(rows)).min(1)
        if (lower == place).all():
            return place
        place = lower


def count_links(members: DataFrame, least: float, tile: int) -> DataFrame:
    """``id`` and the rows linked to it, for vectors (``root, id, copies, size, vector``) of one group.

    A large group is cut into tiles; each pair of tiles is compared in a task of its own.
    """
    tiles = members.groupBy("root").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    dealt = (
        members.join(tiles, "root")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "copies", "size", "vector")
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, own = (table[c].to_numpy() for c in ("id", "copies", "own"))
        rows = unit_rows(table["vector"].combine_chunks(), table["size"][0].as_py())
        same = table["i"][0] == table["j"][0]
        found = np.zeros(len(ids), np.int64)
        for start in range(0, len(ids), 512):
            some = slice(start, start + 512)
            links = rows[some] @ rows.T >= least
            if same:
                links[np.arange(len(links)), np.arange(start, start + len(links))] = False
            else:
                links &= own[some][:, None] != own
            found[some] = links @ copies
        return pa.table({"id": ids, "links": found})

    return dealt.groupBy("root", "i", "j").applyInArrow(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def group_vectors(
    rows: DataFrame, least: float = 0.98, passes: int = 12, window: int = 128, tile: int = 4096, seed: int = 7
) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``rows`` has ``id`` and ``label`` (whole numbers) and ``vector``.  Two rows link
    when their labels are equal and the cosine of their vectors is at least
    ``least``; ``component_id`` is the smallest id that links lead to, and only that
    row is ``kept``.  A row whose label or vector is null, or whose vector is empty, all
    zero, or holds a null or non-finite component, links with nothing, and neither do
    vectors of different lengths.  Repeated rows count as rows of their own; other
    columns play no part.  No pair below ``least`` is ever linked; more passes or a
    wider window find more of those near it.
    """
    finite = F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0)
    plain = rows.select("id", F.col("label").cast("long").alias("label"), F.transform("vector", lambda v: v.cast("double") + 0.0).alias("vector"))
    same = [F.xxhash64("label", "vector").alias("k1"), F.xxhash64("vector", F.lit(1), "label").alias("k2")]
    distinct = plain.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()

    vectors = distinct.select("id", "label", F.size("vector").alias("size"), "vector")
    ordered = with_keys(vectors, passes, seed).repartitionByRange("pass", "size", "label", "key", "id")
    pairs = window_links(ordered.sortWithinPartitions("pass", "size", "label", "key", "id"), least, window)
    roots = connected(pairs)
    roots = roots.union(roots.select("root", "root").distinct()).toDF("id", "root")
    members = roots.join(distinct, "id").withColumn("size", F.size("vector"))
    links = count_links(members, least, tile)

    found = (
        distinct.join(roots, "id", "left")
        .join(links, "id", "left")
        .where("copies > 1 or root is not null")
        .select(*same, F.coalesce("root", "id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    )
    part = F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int").alias("part")
    keys = [F.when(usable, k).alias(name) for k, name in zip(same, ("k1", "k2"))]
    return (
        plain.select("id", *keys, part)
        .join(found, ["k1", "k2", "part"], "left")
        .select("id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "id").alias("component_id"))
        .withColumn("kept", F.col("id") == F.col("component_id"))
    )
