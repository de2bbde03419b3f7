"""Streaming ingest against batch ingest, including a stop and restart.

The topic records here, broken ones included, are made up for the tests.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from jamcast.operators import readings as rd
from jamcast.operators import totals as tt
from jamcast.plans.streams import topic_stream
from jamcast.sources import store
from jamcast.sources.topic import read_topic_stream
from jamcast.streaming import ingest as si
from tests.helpers import t


def write_topic_files(folder, batches, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=first):
        table = pa.table(
            {
                "topic_partition": pa.array([r[0] for r in rows], pa.int32()),
                "msg_offset": pa.array([r[1] for r in rows], pa.int64()),
                "msg_key": pa.array([None] * len(rows), pa.string()),
                "ts": pa.array([t(r[2]) for r in rows], pa.timestamp("us", tz="UTC")),
                "value": pa.array([r[3] for r in rows], pa.string()),
            }
        )
        pq.write_table(table, f"{folder}/part-{i:03d}.parquet")


def msg(m, s):
    return '{"monitor_id":"%s","speed":"%03d"}' % (m, s)


BATCHES = [
    [(0, 0, "2026-03-02 10:00:10", msg("0005", 40)), (0, 1, "2026-03-02 10:00:20", msg("0005", 50)),
     (0, 2, "2026-03-02 10:01:05", "broken")],
    [(0, 1, "2026-03-02 10:00:20", msg("0005", 50)),  # redelivered copy
     (0, 3, "2026-03-02 10:01:30", msg("0007", 20)), (1, 0, "2026-03-02 10:00:50", msg("0005", 60))],
    [(1, 1, "2026-03-02 10:02:10", msg("0007", 30)), (1, 2, "2026-03-02 10:02:20", '{"monitor_id":"0007"}')],
]


def batch_totals(spark, folder):
    raw = spark.read.parquet(folder)
    return sorted(map(tuple, tt.speed_totals(rd.readings(raw)).collect()))


def test_stream_equals_batch_in_one_micro_batch(spark, scratch):
    folder = f"{scratch}/topic"
    write_topic_files(folder, BATCHES)
    for q in si.start_minute_totals(read_topic_stream(spark, folder), f"{scratch}/out"):
        q.awaitTermination()
    streamed = sorted(map(tuple, si.minute_totals_view(spark, f"{scratch}/out").collect()))
    assert streamed == batch_totals(spark, folder)
    rejects = spark.read.parquet(f"{scratch}/out/quarantine").select("msg_offset", "reason").collect()
    assert sorted(map(tuple, rejects)) == [(2, "missing_speed"), (2, "not_json")]


def test_restart_from_checkpoint_changes_nothing(spark, scratch):
    folder = f"{scratch}/topic"
    write_topic_files(folder, BATCHES[:1])
    out = f"{scratch}/out"
    opts = {"maxFilesPerTrigger": "1"}
    for q in si.start_minute_totals(read_topic_stream(spark, folder, options=opts), out):
        q.awaitTermination()
    write_topic_files(folder, BATCHES[1:], first=1)
    for q in si.start_minute_totals(read_topic_stream(spark, folder, options=opts), out):
        q.awaitTermination()
    streamed = sorted(map(tuple, si.minute_totals_view(spark, out).collect()))
    assert streamed == batch_totals(spark, folder)


def test_reading_behind_the_watermark_is_left_out(spark, scratch):
    folder = f"{scratch}/topic"
    # The watermark (newest time minus 60 s) applies to late rows from the
    # micro-batch after the one that advanced it.
    late = [
        [(0, 0, "2026-03-02 10:10:00", msg("0005", 40))],
        [(0, 1, "2026-03-02 10:10:30", msg("0005", 20))],
        [(0, 2, "2026-03-02 10:05:00", msg("0005", 50))],
    ]
    write_topic_files(folder, late)
    out = f"{scratch}/out"
    for q in si.start_minute_totals(read_topic_stream(spark, folder, options={"maxFilesPerTrigger": "1"}), out):
        q.awaitTermination()
    rows = si.minute_totals_view(spark, out).collect()
    assert [(r["bucket"].minute, r["speed_sum"]) for r in rows] == [(10, 60)]


def test_a_topic_in_one_micro_batch_leaves_only_open_minutes_behind(spark, scratch):
    hour = [(0, i, f"2026-03-02 10:{i:02d}:00", msg("0005", 40)) for i in range(60)]
    write_topic_files(f"{scratch}/topic", [hour, [hour[-1], (0, 60, "2026-03-02 10:59:30", msg("0005", 50))]])
    for q in si.start_minute_totals(
        read_topic_stream(spark, f"{scratch}/topic", options={"maxFilesPerTrigger": "1"}), f"{scratch}/out"
    ):
        q.awaitTermination()
    seen = spark.read.parquet(f"{scratch}/out/seen").where("write_id = 0").collect()
    assert sorted(r["msg_offset"] for r in seen) == [58, 59]
    assert sorted(map(tuple, si.minute_totals_view(spark, f"{scratch}/out").collect())) == batch_totals(spark, f"{scratch}/topic")


def test_late_rejects_reach_quarantine(spark, scratch):
    late = [
        [(0, 0, "2026-03-02 10:10:00", msg("0005", 40))],
        [(0, 1, "2026-03-02 10:10:30", "broken"), (0, 1, "2026-03-02 10:10:30", "broken")],
        [(0, 2, "2026-03-02 10:05:00", "broken")],
    ]
    write_topic_files(f"{scratch}/topic", late)
    rows = read_topic_stream(spark, f"{scratch}/topic", options={"maxFilesPerTrigger": "1"})
    for q in si.start_minute_totals(rows, f"{scratch}/out"):
        q.awaitTermination()
    assert sorted(r["msg_offset"] for r in store.read_quarantine(spark, f"{scratch}/out/quarantine").collect()) == [1, 2]


def test_reject_counts_keep_state_for_rejects_only(spark, scratch):
    rows = [(0, i, "2026-03-02 10:00:00", msg("0005", 40)) for i in range(50)]
    broken = (0, 50, "2026-03-02 10:01:00", "broken")
    write_topic_files(f"{scratch}/topic", [[*rows, broken, broken]])
    q = si.start_reject_counts(read_topic_stream(spark, f"{scratch}/topic"), f"{scratch}/out")
    q.awaitTermination()
    assert [(r["reason"], r["n"]) for r in si.reject_counts_view(spark, f"{scratch}/out").collect()] == [("not_json", 1)]
    assert max(state["numRowsUpdated"] for p in q.recentProgress for state in p["stateOperators"]) == 1


def test_topic_of_one_file_or_many(spark, scratch):
    write_topic_files(f"{scratch}/many/speed_messages.parquet", BATCHES)
    write_topic_files(f"{scratch}/one", [[row for batch in BATCHES for row in batch]])
    os.rename(f"{scratch}/one/part-000.parquet", f"{scratch}/one/speed_messages.parquet")
    totals = []
    for folder in ("one", "many"):
        for q in si.start_minute_totals(topic_stream(spark, f"{scratch}/{folder}"), f"{scratch}/{folder}-out"):
            q.awaitTermination()
        totals.append(sorted(map(tuple, si.minute_totals_view(spark, f"{scratch}/{folder}-out").collect())))
    assert totals[0] == totals[1] == batch_totals(spark, f"{scratch}/many/speed_messages.parquet")
