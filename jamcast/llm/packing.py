"""Order-preserving packing of documents into training sequences.

Documents keep their order.  Their tokens form one stream that is cut into
windows of at most ``length`` tokens, and dynamic programming finds the cuts
with the least padding plus penalties for cut documents.  Cuts may fall on the
end of a document (free), the end of a sentence, or, where neither is near,
between any two tokens (dearest).

A window is padded to ``length`` unless its size is a power of two, so the best
start of a window that ends at ``b`` is either the start ``a`` with the least
``cost(a) + a`` among those in reach, which a monotone queue keeps at its front,
or one of the few starts that make the size a power of two.

Each task packs the rows of its own input split, in blocks of about a million
tokens.  Nothing is shuffled, memory is bounded by a block plus one document,
and a lost task is simply packed again with the same result.  The price is one
short window at the end of each block.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from jamcast.llm.texts import in_slices
from jamcast.llm.tokens import encode, encoding, vocabulary

LENGTH = 1024
BLOCK_TOKENS = 1 << 20
SENTENCE_CUT = 2
TOKEN_CUT = 40
SMALLEST_POWER = 64


def sentence_marks(coder: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """For each token id: whether it ends with a full stop or the like, and
    whether it begins with white space."""
    ends, begins = np.zeros(coder.n_vocab, bool), np.zeros(coder.n_vocab, bool)
    for token, text in enumerate(coder.token_byte_values()):
        ends[token] = text.endswith((b".", b"!", b"?", b"\n"))
        begins[token] = text[:1].isspace()
    return ends, begins


def cut_points(ids: np.ndarray, doc_ends: np.ndarray, marks: tuple, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may start or end, and what a cut there costs."""
    ends, begins = marks
    price = np.full(len(ids) + 1, -1, np.int32)
    price[1:-1][ends[ids[:-1]] & begins[ids[1:]]] = SENTENCE_CUT
    price[0] = 0
    price[doc_ends] = 0
    points = np.flatnonzero(price >= 0)
    gaps = np.diff(points)
    for i in np.flatnonzero(gaps > length // 4):  # long stretches without a sentence end
        extra = np.arange(points[i] + length // 16, points[i + 1], length // 16)
        price[extra] = np.maximum(price[extra], TOKEN_CUT)
    points = np.flatnonzero(price >= 0)
    return points, price[points]


def best_cuts(points: np.ndarray, price: np.ndarray, length: int) -> np.ndarray:
    """The chosen positions among ``points``, first and last included."""
    where = np.full(points[-1] + 1, -1, np.int32)
    where[points] = np.arange(len(points))
    powers = []
    size = length
    while size >= min(SMALLEST_POWER, length):
        start = points - size
        powers.append(np.where(start >= 0, where[np.maximum(start, 0)], -1))
        size //= 2
    table = np.stack(powers, axis=1)
    exact = {int(j): [int(i) for i in table[j] if i >= 0] for j in np.flatnonzero((table >= 0).any(axis=1))}
    at, cut = points.tolist(), price.tolist()
    cost, back = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque()  # (cost + position, index), rising
    for j in range(1, len(at)):
        key = cost[j - 1] + at[j - 1]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j - 1))
        end = at[j]
        while at[queue[0][1]] < end - length:
            queue.popleft()
        best, start = queue[0]
        best += length - end
        if j in exact:
            for i in exact[j]:
                if cost[i] < best:
                    best, start = cost[i], i
        cost[j], back[j] = best + cut[j], start
    chosen, j = [at[-1]], len(at) - 1
    while j:
        j = back[j]
        chosen.append(at[j])
    return np.array(chosen[::-1])


def pack_block(ids: np.ndarray, sizes: np.ndarray, marks: tuple, length: int) -> dict[str, np.ndarray]:
    """Pieces of the documents with ``sizes`` tokens that ``ids`` holds in a row."""
    doc_ends = np.cumsum(sizes)
    cuts = best_cuts(*cut_points(ids, doc_ends, marks, length), length)
    starts = np.unique(np.concatenate([cuts[:-1], doc_ends - sizes]))
    doc = np.searchsorted(doc_ends, starts, side="right")
    window = np.searchsorted(cuts, starts, side="right") - 1
    return {
        "doc": doc,
        "from": starts,
        "to": np.append(starts[1:], len(ids)),
        "start": starts - (doc_ends - sizes)[doc],
        "window": window,
        "offset": starts - cuts[window],
    }


def pack_documents(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    ranks_path: str | None = None,
    with_ids: bool = True,
    end_id: int | None = None,
) -> DataFrame:
    """One row for each piece of a document that lies in one sequence.

    Columns: the key, ``start`` and ``length`` of the piece in its document's
    tokens, ``ids_crc32`` of its ids (unsigned 32-bit, little-endian),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, if asked
    for, the ``ids`` themselves as such bytes.  Each document ends with ``end_id``,
    by default the vocabulary's end-of-text id, so a null or empty text is one
    token.  Repeated rows are packed each on their own; other columns of the input
    are left out.
    """
    if length < SMALLEST_POWER or length & (length - 1):
        raise ValueError(f"length must be a power of two from {SMALLEST_POWER}: {length}")
    ranks = vocabulary(ranks_path)
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())]
    fields += [("sequence_id", pa.int64()), ("offset", pa.int64())] + [("ids", pa.binary())] * with_ids

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        marks = sentence_marks(coder)
        end = np.array([coder.max_token_value if end_id is None else end_id], np.uint32)
        sequence = TaskContext.get().partitionId() << 33
        keys: list[pa.Array] = []
        parts: list[np.ndarray] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence, held
            sizes = np.array([len(a) + 1 for a in parts[::2]])
            ids = np.concatenate(parts)
            found = pack_block(ids, sizes, marks, length)
            data = ids.astype("<u4", copy=False)
            pieces = [data[a:b].tobytes() for a, b in zip(found["from"].tolist(), found["to"].tolist(), strict=True)]
            values = [found["start"], found["to"] - found["from"], np.array([zlib.crc32(x) for x in pieces])]
            values += [sizes[found["doc"]], sequence + found["window"], found["offset"]] + [pieces] * with_ids
            sequence += int(found["window"][-1]) + 1
            owner = pa.concat_arrays(keys).take(pa.array(found["doc"]))
            keys.clear()
            parts.clear()
            held = 0
            columns = [pa.array(v, t) for v, (_, t) in zip(values, fields, strict=True)]
            return pa.RecordBatch.from_arrays([owner, *columns], names=[key, *[n for n, _ in fields]])

        for batch in batches:
            for part, texts in in_slices(batch, text, 1 << 20):
                keys.append(part.column(key))
                for data in texts:
                    parts += [ids := encode(coder, data), end]
                    held += len(ids) + 1
                if held >= BLOCK_TOKENS:
                    yield packed()
        if parts:
            yield packed()

    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return documents.select(key, text).mapInArrow(run, schema + ", ids binary" * with_ids)
