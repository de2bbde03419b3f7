"""Compaction, replay of the quarantine and the speed trend.  All inputs are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from jamcast.operators.rollups import read_rollups, roll_up
from jamcast.plans import ingest, reports, upkeep
from jamcast.sources import store
from jamcast.sources.tables import SCHEMAS
from tests.helpers import t, totals_rows


OTHERS_WITH_NUMBERS = '{"x":{"speed":1e2},"note":"a \\\\\\" 7, \\\\","speed":45.0,"monitor_id":"5"}'


@pytest.fixture
def folder(spark, scratch):
    speeds = ['"045"', '"045.00"', "45.0", "4.5e1", '"45."', '"45.5"', '" 45.0"', '"-45.0"', '"2147483648.0"', "12345678.0", "-0.0"]
    values = [f'{{"monitor_id":"5","speed":{s}}}' for s in speeds] + ["broken", '{"speed":"45.0"}', OTHERS_WITH_NUMBERS]
    topic = [(0, i, None, t("2026-03-02 10:00:05"), v) for i, v in enumerate(values)]
    legacy = [("20260302_5", "1000", "900_10"), ("20260301_5", "1000", "120_2"), ("20260301_5", "1001", "60_2")]
    for name, rows in (("speed_messages", topic), ("legacy_totals", [(*r, t("2026-03-03 00:00:00")) for r in legacy])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_replay_passes_whole_speeds_only(spark, folder):
    found = {r.msg_offset: (r.passes, r.monitor_id, r.speed) for r in upkeep.quarantine_replay(spark, folder).collect()}
    passed = {1: 45, 2: 45, 9: 12345678, 13: 45}
    assert found == {i: (True, "5", passed[i]) if i in passed else (False, None, None) for i in range(1, 14)}


def test_numbers_stay_as_written(spark, folder):
    found = {r.msg_offset: r.speed_text for r in ingest.decode_messages(spark, folder).collect()}
    assert found == dict(enumerate(["045", "045.00", "45.0", "4.5e1", "45.", "45.5", " 45.0", "-45.0", "2147483648.0", "12345678.0", "-0.0", None, "45.0", "45.0"]))


def test_compaction_keeps_what_counts(spark, folder):
    days = {str(r.day): tuple(r)[1:] for r in upkeep.compact_stored_totals(spark, folder).collect()}
    assert days == {"2026-03-01": (2, 0, 180, 4), "2026-03-02": (1, 1, 45, 1)}


def test_replayed_writes_change_no_compacted_total(spark, scratch):
    schema = "monitor_id string, bucket timestamp, speed_sum long, vehicle_count long, source string, day date"
    minutes = [t("2026-03-02 10:00:00"), t("2026-03-02 10:01:00"), t("2026-03-03 10:00:00")]
    held = [(0, 10), (1, 11), (2, 12)], [(0, 20)], [(0, 30), (2, 31)]
    writes = [spark.createDataFrame([("5", minutes[m], n, 1, "live", minutes[m].date()) for m, n in rows], schema) for rows in held]
    path = f"{scratch}/totals"

    def state():
        return sorted((r.bucket, r.speed_sum) for r in store.read_totals(spark, path).collect())

    for number, rows in enumerate(writes, 1):
        store.upsert_totals(rows, path, number)
    before = state()
    assert [n for _, n in before] == [30, 11, 31]
    for replayed in [None, 1, 2, 3]:
        if replayed:
            store.upsert_totals(writes[replayed - 1], path, replayed)
            assert state() == before
        store.compact_totals(spark, path)
        assert state() == before
        table = spark.read.parquet(path)
        assert table.count() == 3 and table.select("write_id").distinct().count() == 1
    store.upsert_totals(writes[1], path, 4)
    assert [n for _, n in state()] == [20, 11, 31]


def test_rollups_follow_writes_in_any_order(spark, scratch):
    rows = [[("5", "2026-03-02 10:00", 90, 2), ("5", "2026-03-02 11:59", 10, 1)], [("5", "2026-03-02 10:00", 30, 3), ("5", "2026-03-03 00:00", 50, 1)]]
    writes = [totals_rows(spark, r).withColumn("source", F.lit("live")) for r in rows]
    wanted = {("hour", 10): (1, 30, 3, 1), ("hour", 11): (1, 10, 1, 1), ("hour", 0): (1, 50, 1, 0)}
    for case, order in enumerate(([1, 2], [2, 1], [1, 2, 1, 2, 2])):
        for number in order:
            roll_up(writes[number - 1], f"{scratch}/{case}", number)
        hours = read_rollups(spark, f"{scratch}/{case}", "hour").collect()
        assert {("hour", r.start.hour): tuple(r)[3:] for r in hours} == wanted
        days = read_rollups(spark, f"{scratch}/{case}", "day").collect()
        assert {r.start.day: tuple(r)[3:] for r in days} == {2: (2, 40, 4, 2), 3: (1, 50, 1, 0)}


def test_trend_compares_this_week_with_before(spark, folder):
    found = [tuple(r) for r in reports.monitor_speed_trend(spark, folder).collect()]
    assert found == [("5", 10, 45.0, 45.0, 1.0, False)]


def test_stored_totals_take_few_files_a_day(spark, scratch):
    rows = totals_rows(spark, [(f"{i:04d}", "2026-03-02 10:00", 50, 1) for i in range(200)]).repartition(40, "monitor_id")
    store.write_table(store.by_day(rows), f"{scratch}/totals", ["day"])
    stored = spark.read.parquet(f"{scratch}/totals")
    assert stored.count() == 200
    assert len(stored.inputFiles()) <= 16
