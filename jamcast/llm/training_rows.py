"""A bounded sample of labelled documents, as feature buckets on the driver."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.llm.linear import Examples
from jamcast.llm.texts import map_texts

LEAST_ROWS = 5


def labelled_sample(
    documents: DataFrame, labels: DataFrame, features: Callable[[bytes], np.ndarray], key: str, text: str, most: int
) -> tuple[Examples, dict[str, np.ndarray]]:
    """Features and labels of at most ``most`` documents, chosen by a hash of the key.

    Rows of ``labels`` with a null are left out and a repeated key counts once,
    with its largest labels.  Features of fewer than ``LEAST_ROWS`` documents are
    left out.  The sample is small enough to send to every task,
    so the texts are not shuffled.
    """
    names = [c for c in labels.columns if c != key]
    sample = labels.dropna().groupBy(key).agg(*[F.max(c).alias(c) for c in names])
    sample = sample.orderBy(F.xxhash64(F.col(key)), key).limit(most)
    rows = documents.select(key, text).join(F.broadcast(sample), key)
    found = map_texts(rows, text, {"found": pa.binary()}, lambda: lambda data: (features(data).tobytes(),))
    found = found.toArrow().sort_by(key)
    marks = {c: found.column(c).to_numpy().astype(float) for c in names}
    sizes = pc.binary_length(found.column("found")).to_numpy() // 4
    column = np.empty(sizes.sum(), np.int32)
    place = 0
    for part in found.column("found"):
        column[place : place + len(part.as_buffer()) // 4] = np.frombuffer(part.as_buffer(), np.int32)
        place += len(part.as_buffer()) // 4
    del found  # the sample is held once
    return Examples.of(sizes, column, least_rows=LEAST_ROWS), marks
