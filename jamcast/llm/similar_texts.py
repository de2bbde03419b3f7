"""Groups of documents that share most of their word n-grams, found exactly.

A document is the set of its n-word shingles, and two documents link when the
Jaccard similarity of their sets reaches a threshold.  For sets of a and b
shingles that bounds the number of shingles found in only one of them.

* **Segments.**  Sets are compared within bands of similar size.  In each band
  a hash deals all possible shingles into segments, so many that two linked
  sets cannot differ in every one of them.  The part of a set that falls into a
  segment is an index key; linked sets share a key.
* **One-deletion neighbourhoods.**  For a segment, the keys may also be those of
  its part with any one shingle left out.  Such a segment still matches after
  one difference and so counts twice.  This suits short texts, whose segments
  would otherwise hold next to nothing.  Each band takes the mix of both kinds
  with the least expected cost in keys and chance matches.
* **Spare segments.**  Bands have more segments than that needs, so linked sets
  share several keys.  This pays for leaving out keys that match by chance:
  those of empty parts, and, for a set with few such keys, those that many sets
  have, for instance because of a common passage.  Sets that share only one or
  two of the remaining keys need no further look.
* **Exact check.**  The candidates that hang together are brought together, in
  blocks of bounded size, and their true overlaps are counted.  Sets that a first
  block has connected are not compared with each other again.

Equal sets count as one throughout, and a group of any size is described by the
links of a spanning tree, so neither copies nor near copies are ever paired off.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from jamcast.operators.components import connected
from jamcast.llm.texts import in_slices, map_texts

WORDS = 5
SIMILARITY = 80  # percent
BAND_GROWTH = 1.5
#: Expected cost, in keys, of a key that says little: from an empty part, and from a
#: part of one shingle, which texts with a common phrase share.
EMPTY_COST, SINGLE_COST = 50, 5
COMMON_KEY = 16  # sets; a key of more sets is common
BLOCK_SHINGLES = 1 << 21
MIX = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX[1]
    return x ^ (x >> np.uint64(29))


def shingles(data: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, letters A-Z in lower
    case; of the whole text if it is shorter; none for a text without words."""
    found = data.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    code = np.zeros(len(found) - size + 1, np.uint64)
    for k in range(size):
        code = code * MIX[0] + ids[k : k + len(code)]
    return np.unique(mixed(code))


def most_differences(a: int, b: int, percent: int) -> int:
    """Shingles that only one of two linked sets of a and b shingles has, at most."""
    return (a + b) * (100 - percent) // (100 + percent)


class Band:
    """Sets of ``low`` to ``high`` shingles and how their shingles are dealt out.

    The first ``loose`` segments are indexed with their one-deletion
    neighbourhoods, the others as they are.
    """

    def __init__(self, number: int, low: int, high: int, percent: int) -> None:
        self.number, self.low, self.high, self.percent = number, low, high, percent
        needed = most_differences(high, high * 100 // percent, percent) + 1
        self.spare = 2 + needed // 8
        size, best = (low + high) / 2, None
        for loose in range(min(needed, 8) // 2 + 1):
            plain = max(0, needed + self.spare - 2 * loose) if loose * 2 < needed else 0
            held = size / (loose + plain)
            none, one = np.exp(-held), held * np.exp(-held)
            cost = plain * (1 + SINGLE_COST * one) + EMPTY_COST * max(0.0, plain * none - self.spare)
            cost += loose * (1 + held + SINGLE_COST * one * (1 + held) + EMPTY_COST * (none + one))
            if best is None or cost < best[0]:
                best = cost, loose, loose + plain
        self.loose, self.segments = best[1:]

    def keys(self, codes: np.ndarray, partner: int) -> tuple[np.ndarray, int]:
        """Keys of a set, given the size of the partner with which it may differ most,
        and how many of them may be left out without losing a link."""
        units = most_differences(len(codes), partner, self.percent) + 1 + self.spare
        used = min(self.segments, max(self.loose, units - self.loose))
        salted = mixed(codes ^ mixed(MIX[2:] + np.uint64(self.number)))
        segment = ((salted >> np.uint64(32)) * np.uint64(self.segments) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        segment, salted = segment[order], salted[order]
        stop = np.searchsorted(segment, used)
        segment, salted = segment[:stop], salted[:stop]
        starts = np.flatnonzero(np.diff(segment, prepend=-1))
        held, content = segment[starts], np.add.reduceat(salted, starts) if len(starts) else salted
        names, values = [held], [content]
        if self.loose:
            inner = np.searchsorted(segment, self.loose)
            group = np.searchsorted(held, segment[:inner])
            names += [segment[:inner]]
            values += [content[group] - salted[:inner]]
        empty = np.setdiff1d(np.arange(used), held)
        plain_empty = empty[empty >= self.loose]
        kept = empty[empty < self.loose] if len(plain_empty) <= self.spare else empty
        names.append(kept)
        values.append(np.zeros(len(kept), np.uint64))
        place = (np.concatenate(names) + (self.number << 32)).astype(np.uint64)
        slack = max(0, self.spare - len(plain_empty)) if self.loose < used else 0
        return np.unique(mixed(np.concatenate(values) + mixed(place * MIX[2]))), slack


@functools.lru_cache(maxsize=None)
def bands(percent: int) -> list[Band]:
    """Bands up to the largest set that fits into memory."""
    low, found = 1, []
    while low < 1 << 32:
        high = max(low, int(low * max(BAND_GROWTH, 100 / percent)))
        found.append(Band(len(found), low, high, percent))
        low = high + 1
    return found


def index_keys(codes: np.ndarray, percent: int = SIMILARITY) -> tuple[np.ndarray, int]:
    """A set's keys in its own band and, where a linked set may be in the band
    below, in that one; and how many keys may be left out."""
    n = len(codes)
    every = bands(percent)
    k = int(np.searchsorted([b.low for b in every], n, side="right")) - 1
    keys, slack = every[k].keys(codes, n * 100 // percent)
    if k and every[k - 1].high * 100 >= percent * n:
        more, other = every[k - 1].keys(codes, every[k - 1].high)
        keys, slack = np.concatenate([keys, more]), min(slack, other)
    return keys.view(np.int64), slack


def set_name(codes: np.ndarray) -> int:
    return int(np.uint64(xxh3_64_intdigest(codes.tobytes())).astype(np.int64))


def keyed_sets(documents: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """``key``, ``node`` and the node's ``slack`` for every index key of every distinct set."""
    names = ["key", "node", "slack"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # spares the task most copies; others do no harm
        for batch in batches:
            for _, texts in in_slices(batch, text, 2 << 20):
                found = [np.zeros((3, 0), np.int64)]
                for data in texts:
                    codes = shingles(data, words)
                    node = set_name(codes)
                    if len(codes) and node not in seen:
                        seen.add(node)
                        keys, slack = index_keys(codes, percent)
                        found.append(np.stack([keys, np.full(len(keys), node), np.full(len(keys), slack)]))
                if len(seen) > 1 << 20:
                    seen.clear()
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names)

    return documents.select(text).mapInArrow(run, "key long, node long, slack long")


def shared_keys(keyed: DataFrame) -> DataFrame:
    """Sets that share keys, from rows in the order of keys.

    For a key of at most ``COMMON_KEY`` sets, each two of them (``a``, ``b``) with
    ``slack``, the smaller one's, and the number of such keys, counted task by
    task.  For a common key, each set with the key as ``b`` and ``n`` null.
    """
    names = ["a", "b", "slack", "n"]

    def counted(pairs: list[np.ndarray]) -> pa.RecordBatch:
        a, b, slack = np.concatenate([*pairs, np.zeros((3, 0), np.int64)], axis=1)
        order = np.lexsort([b, a])
        a, b, slack = a[order], b[order], slack[order]
        starts = np.flatnonzero((np.diff(a, prepend=0) != 0) | (np.diff(b, prepend=0) != 0) | (np.arange(len(a)) == 0))
        n = np.diff(starts, append=len(a))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (a[starts], b[starts], slack[starts], n)], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)  # of the last key, which may go on in the next batch
        common = None  # the last key, if it is known to be common
        pairs: list[np.ndarray] = []
        held = 0
        for batch in batches_and_end(batches):
            rows = rest if batch is None else np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not rows.shape[1]:
                continue
            first = np.append(True, np.any(rows[:2, 1:] != rows[:2, :-1], axis=0))
            rows = rows[:, first]  # copies of a set in different tasks
            key = rows[0]
            group = np.cumsum(np.diff(key, prepend=key[0]) != 0)
            often = (np.bincount(group) > COMMON_KEY)[group] | (key == common)
            last = group == group[-1]
            common = key[-1] if often[-1] else None
            done = np.ones(len(key), bool) if batch is None else ~last | often
            rest = rows[:, ~done]
            rows, often = rows[:, done], often[done]
            hot = rows[:, often]
            if hot.shape[1]:
                columns = [pa.array(hot[1]), pa.array(hot[0]), pa.array(hot[2]), pa.nulls(hot.shape[1], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)
            rows = rows[:, ~often]
            for step in range(1, COMMON_KEY):
                same = np.flatnonzero(rows[0, step:] == rows[0, :-step])
                if not len(same):
                    break
                one, two = rows[:, same], rows[:, same + step]
                pairs.append(np.stack([one[1], two[1], np.minimum(one[2], two[2])]))
                held += len(same)
            if held > 1 << 20:
                yield counted(pairs)
                pairs, held = [], 0
        yield counted(pairs)

    return keyed.repartition("key").sortWithinPartitions("key", "node").mapInArrow(run, "a long, b long, slack long, n long")


def batches_and_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def candidate_links(keyed: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect all sets which may be linked.

    Linked sets share more keys than the slack of either.  Half of the slack
    allows a set to do without its common keys; the other half is then the
    number of further keys that a pair must share.  Only sets with more common
    keys, such as those in large groups of near copies, are connected by them,
    each with the key, not with each other.
    """
    shared = shared_keys(keyed).checkpoint()
    pairs = shared.where("n is not null").groupBy("a", "b").agg(F.sum("n").alias("n"), F.min("slack").alias("slack"))
    common = shared.where("n is null")
    bound = common.groupBy("a").agg(F.count("*").alias("n"), F.min("slack").alias("slack")).where("n > floor(slack / 2)")
    links = pairs.where("n > floor(slack / 2)").select("a", "b")
    return links.union(common.select("a", "b").join(bound.select("a"), "a"))


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links of a spanning forest of the sets that are similar enough.

    For each set, its overlaps with all later ones are counted over the lists of
    the sets that hold each shingle.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(code, kind="stable")]
    ends = np.cumsum(np.bincount(code))
    begins = np.concatenate([[0], ends[:-1]])
    group = np.arange(len(sets))
    links, offset = [], 0
    for i, n in enumerate(sizes):
        mine = code[offset : offset + n]
        offset += n
        counts = ends[mine] - begins[mine]
        at = np.repeat(begins[mine] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        shared = np.bincount(holders[at], minlength=len(sets))
        near = np.flatnonzero((100 + percent) * shared >= percent * (n + sizes))
        for j in near[near > i]:
            if group[i] != group[j]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
        if len(links) == len(sets) - 1:
            break
    return links


def compared(members: DataFrame, documents: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """True links (``a``, ``b``) between the sets marked ``lead`` and all others of their ``root``.

    Small groups share a task.  Large ones are cut into blocks, and each block of
    leading sets meets every other block of its group in a task.
    """
    leading, others = (F.ceil(F.sum(F.when(of, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES) for of in (F.col("lead"), ~F.col("lead")))
    sizes = members.groupBy("root").agg(leading.alias("leading"), others.alias("others")).where("leading > 0")
    tasks = members.agg(F.ceil(F.coalesce(F.sum("n_shingles"), F.lit(0)) / BLOCK_SHINGLES) + 1).first()[0]
    block = F.expr("if(lead, pmod(xxhash64(node), leading), leading + pmod(xxhash64(node), others))")
    placed = members.join(sizes, "root").withColumn("block", block).withColumn("alone", F.expr("leading + others = 1"))
    with_text = documents.select(key, text).join(placed.select(key, "node", "root", "lead", "leading", "others", "alone", "block"), key)
    found = map_texts(with_text, text, {"codes": pa.binary()}, lambda: lambda data: (shingles(data, words).tobytes(),))
    partners = F.expr("sequence(0L, if(lead, leading + others, leading) - 1)")
    met = found.withColumn("other", F.explode(partners)).where("alone or other <> block")
    pair = [F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q")]
    task = F.when(F.col("alone"), F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.xxhash64("root", "p", "q"))
    met = met.select("node", "root", "codes", "alone", *pair).withColumn("task", task).drop("alone")

    def run(rows: pa.Table) -> pa.Table:
        root, node, p, q = (rows.column(c).to_numpy() for c in ("root", "node", "p", "q"))
        codes = rows.column("codes")
        order = np.lexsort([node, q, p, root])
        edges = np.any([np.diff(x[order], prepend=x[order[:1]]) != 0 for x in (root, p, q)], axis=0)
        links = []
        for part in np.split(order, np.flatnonzero(edges)):
            sets = [np.frombuffer(codes[i].as_py(), np.uint64) for i in part.tolist()]
            true = np.array([set_name(s) for s in sets]) == node[part]  # a repeated document key may bring another text
            part, sets = part[true], [s for s, t in zip(sets, true, strict=True) if t]
            if len(sets) > 1:
                links += [(node[part[i]], node[part[j]]) for i, j in spanning_links(sets, percent)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return met.groupBy("task").applyInArrow(run, "a long, b long")


def checked_links(candidates: DataFrame, documents: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """True links (``a``, ``b``) that connect all similar sets among those that hang together by index keys.

    ``candidates`` has ``node``, ``root`` (of the sets that hang together),
    ``n_shingles`` and the key of a document with that set.  All sets of a large group
    first meet one block of them, which connects most of a group of near copies.
    Only the sets outside its largest connected part then need to meet all others.
    """
    sizes = candidates.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = candidates.join(sizes, "root").withColumn("lead", F.expr("pmod(xxhash64(node, 1), blocks) = 0"))
    links = compared(members, documents, key, text, words, percent).checkpoint()
    large = members.where("blocks > 1").select(key, "node", "root", "n_shingles")
    if large.isEmpty():
        return links
    parts = connected(links.join(large.select(F.col("node").alias("a")), "a", "left_semi")).withColumnRenamed("root", "part")
    large = large.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    largest = large.groupBy("root", "part").count().groupBy("root").agg(F.max(F.struct("count", "part")).alias("largest"))
    rest = large.join(largest, "root").withColumn("lead", F.expr("part <> largest.part")).drop("part", "largest")
    return links.union(compared(rest, documents, key, text, words, percent))


def group_similar(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = SIMILARITY
) -> DataFrame:
    """For each document: its key, ``n_shingles`` and ``component_id``, the smallest
    key among the documents that it reaches by links, itself included.

    Documents without words (or with a null text) have no shingles and link with
    nothing.  Rows with a null key are left out; repeated rows give a row each.
    """
    added = {"n_shingles": pa.int64(), "node": pa.int64()}

    def describe(data: bytes) -> tuple[int, int | None]:
        codes = shingles(data, words)
        return len(codes), set_name(codes) if len(codes) else None

    rows = documents.select(key, text).where(F.col(key).isNotNull())
    described = map_texts(rows, text, added, lambda: describe).checkpoint()
    together = connected(candidate_links(keyed_sets(rows, text, words, percent)))
    together = together.union(together.select(F.col("root").alias("node"), "root").distinct())
    nodes = described.groupBy("node").agg(F.min(key).alias(key), F.first("n_shingles").alias("n_shingles"))
    candidates = nodes.join(together, "node").checkpoint()
    linked = connected(checked_links(candidates, rows, key, text, words, percent))
    least = nodes.select("node", key).join(linked, "node", "left")
    least = least.select("node", F.coalesce("root", "node").alias("root"), key)
    merged = least.where("node <> root").groupBy("root").agg(F.min(key).alias("other"))
    own = least.where("node = root").join(merged, "root", "left")
    own = own.select("root", F.least(key, "other").alias("component_id"))
    of_node = least.join(own, "root").select("node", "component_id")
    result = described.join(of_node, "node", "left")
    return result.select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
