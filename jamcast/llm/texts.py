"""Small helpers that read text as UTF-8 bytes.

Python tasks look at texts as Arrow binary, so nothing is decoded unless an
operator needs characters.  Words are runs of anything but ASCII white space,
which is how ``bytes.split`` cuts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

ASCII_SPACE = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))
#: For ``bytes.translate``: A-Z become small, ASCII punctuation but the apostrophe becomes a space.
FOLD_CASE = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or chr(c).isalnum() or c == 0x27 else 0x20 for c in range(256)
)


def in_slices(batch: pa.RecordBatch, text: str, budget: int = 8 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The rows of a batch and their texts (null: empty) in slices of about
    ``budget`` bytes, so that long texts never all become Python objects at once."""
    column = batch.column(text).cast(pa.binary())
    sizes = np.nan_to_num(pc.binary_length(column).to_numpy(zero_copy_only=False)).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + budget, side="right")))
        yield batch.slice(start, stop - start), [x or b"" for x in column.slice(start, stop - start).to_pylist()]
        start = stop


def map_texts(
    rows: DataFrame,
    text: str,
    added: dict[str, pa.DataType],
    compute: Callable[[], Callable[[bytes], tuple]],
    keep_text: bool = False,
) -> DataFrame:
    """One result row for each row, with values computed from its text.

    The result has the columns of ``rows``, without the text unless
    ``keep_text`` is set, then those of ``added``, which replace columns of the
    same name.  ``compute`` is called once in each task and returns the function
    from a text's bytes (null: empty) to the values of the added columns.
    """
    kept = [f for f in rows.schema if f.name not in added and (keep_text or f.name != text)]
    schema = StructType([*kept, *[StructField(n, from_arrow_type(t)) for n, t in added.items()]])
    names = [f.name for f in kept]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = compute()
        for batch in batches:
            for part, texts in in_slices(batch, text):
                values = zip(*[one(x) for x in texts], strict=True)
                columns = [part.column(n) for n in names]
                columns += [pa.array(v, t) for v, t in zip(values, added.values(), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *added])

    return rows.select(*{f.name: f"`{f.name}`" for f in kept} | {text: f"`{text}`"}).mapInArrow(run, schema)
