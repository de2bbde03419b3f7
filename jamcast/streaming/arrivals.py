"""Streaming ingest for sources whose records carry no time.

A reading counts in the minute in which its micro-batch is processed.  Spark notes
that time in the checkpoint before it runs the batch, so a replay has the same one.

A record read again must never count twice, however much later it comes.  So the
offsets seen so far are kept for ever, as ranges within blocks of offsets: once all
of a block has arrived it is a single range, whatever order it came in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from jamcast.operators import readings as rd
from jamcast.operators import totals as tt
from jamcast.sources import store
from jamcast.streaming.ingest import run, start_quarantine

OFFSET_BLOCK = 1 << 16


def add_offsets(seen: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the distinct ``offsets`` are in none of the ranges ``seen`` (first and last
    offset, in order), and the ranges with them."""
    place = np.searchsorted(seen[:, 0], offsets, side="right") - 1
    last = np.append(seen[:, 1], np.iinfo(np.int64).min)
    new = offsets > last[place]
    ranges = np.concatenate([seen, np.repeat(offsets[new][:, None], 2, axis=1)])
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    starts = np.append(True, ranges[1:, 0] > ranges[:-1, 1] + 1)[: len(ranges)]
    return new, np.stack([ranges[starts, 0], ranges[np.append(starts[1:], True)[: len(ranges)], 1]], axis=1)


def first_deliveries(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """``monitor_id, speed, ts`` of records that no earlier micro-batch, and no earlier row,
    held.  Rejected records have no speed; they count as seen, which keeps ranges whole."""

    def unseen(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.empty((0, 2), np.int64)
        for part in parts:
            part = part.drop_duplicates("msg_offset")
            new, seen = add_offsets(seen, part["msg_offset"].to_numpy())
            if new.any():
                yield part.loc[new, ["monitor_id", "speed", "ts"]]
        state.update((seen.tobytes(),))

    valid = F.when(F.col("reason").isNull(), F.col("speed"))
    keyed = records.withColumn("speed", valid).withColumn("block", F.floor(F.col("msg_offset") / block))
    return keyed.groupBy("topic_partition", "block").applyInPandasWithState(
        unseen, "monitor_id string, speed double, ts timestamp", "seen binary", "append", GroupStateTimeout.NoTimeout
    )


def start_arrival_totals(raw: DataFrame, root: str, trigger: dict | None = None):
    """Keeps totals per monitor and minute of arrival current in ``<root>/totals`` and
    rejected records in ``<root>/quarantine``.  Returns both queries."""
    timed = raw.withColumn("ts", F.current_timestamp())
    spark = raw.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = tt.speed_totals(batch.where("speed is not null").withColumn("speed", F.col("speed").cast("long")))
        if batch_id:
            # A minute may span several micro-batches: go on from what earlier ones stored.
            before = store.read_totals(spark, f"{root}/totals", before=batch_id)
            new = tt.sum_totals(new, before)
        store.upsert_totals(new, f"{root}/totals", batch_id)

    records = first_deliveries(rd.parse_records(timed, keep_value="none"))
    totals = run(records, sink, f"{root}/_checkpoints/totals", trigger, "append")
    return totals, start_quarantine(timed, root, trigger)
