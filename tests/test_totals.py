"""Minute totals, legacy import, merge and the key-value layout.

The messages and exported rows here, malformed ones included, are made up for
the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from jamcast.operators import readings as rd
from jamcast.operators import totals as tt
from jamcast.sources import store
from tests.helpers import t, topic_rows, totals_rows


def msg(m, s):
    return '{"monitor_id":"%s","speed":"%03d"}' % (m, s)


def test_bucket_edges_and_conservation(spark):
    rows = [
        (0, 0, "2026-03-02 10:00:59.999999", msg("0005", 40)),
        (0, 1, "2026-03-02 10:01:00", msg("0005", 50)),
        (1, 0, "2026-03-02 10:01:30", msg("0005", 60)),
        (1, 1, "2026-03-02 23:59:59", msg("0007", 10)),
        (1, 2, "2026-03-03 00:00:00", msg("0007", 20)),
        (1, 3, "2026-03-03 00:00:01", "garbage"),
    ]
    totals = tt.speed_totals(rd.readings(topic_rows(spark, rows)))
    got = {(r["monitor_id"], r["bucket"]): (r["speed_sum"], r["vehicle_count"], r["day"]) for r in totals.collect()}
    naive = lambda s: t(s).replace(tzinfo=None)
    assert got[("0005", naive("2026-03-02 10:00"))] == (40, 1, dt.date(2026, 3, 2))
    assert got[("0005", naive("2026-03-02 10:01"))] == (110, 2, dt.date(2026, 3, 2))
    assert got[("0007", naive("2026-03-02 23:59"))][2] == dt.date(2026, 3, 2)
    assert got[("0007", naive("2026-03-03 00:00"))][2] == dt.date(2026, 3, 3)
    assert sum(v[0] for v in got.values()) == 180
    assert sum(v[1] for v in got.values()) == 5


def test_totals_do_not_depend_on_session_time_zone(spark):
    rows = [(0, i, "2026-03-02 10:%02d:10" % i, msg("0005", 40 + i)) for i in range(5)]
    raw = topic_rows(spark, rows)
    before = sorted(map(tuple, tt.speed_totals(rd.readings(raw), step_us=3_600_000_000).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = sorted(map(tuple, tt.speed_totals(rd.readings(raw), step_us=3_600_000_000).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


LEGACY = "key STRING, field STRING, value STRING, snapshot_at TIMESTAMP"


def test_legacy_parse_rules(spark):
    snap = t("2026-03-01 00:05")
    rows = [
        ("20260228_0014", "1802", "787_15", snap, None),
        ("020260901_0001", "0935", "58_3", snap, "bad_key"),
        ("20260230_0001", "0935", "58_3", snap, "bad_key"),
        ("20260228_", "0935", "58_3", snap, "bad_key"),
        ("20260228_0001", "930", "58_3", snap, "bad_field"),
        ("20260228_0001", "09:30", "58_3", snap, "bad_field"),
        ("20260228_0001", "3330", "58_3", snap, "bad_field"),
        ("20260228_0001", "2360", "58_3", snap, "bad_field"),
        ("20260228_0001", "0930", "93_", snap, "bad_value"),
        ("20260228_0001", "0930", "abc", snap, "bad_value"),
        ("20260228_0001", "0930", "12_3_4", snap, "bad_value"),
        ("20260228_0001", "0930", "-5_2", snap, "bad_value"),
        ("20260228_0001", "0930", "_7", snap, "bad_value"),
        ("20260228_0001", "0930", "1.5_2", snap, "bad_value"),
        ("20260228_0001", "0930", " 40_1", snap, "bad_value"),
        ("20260228_ 0001 ", "2359", "0_0", snap, None),
    ]
    df = spark.createDataFrame([r[:4] for r in rows], LEGACY)
    got = {(r["key"], r["field"], r["value"]): r for r in tt.parse_legacy(df).collect()}
    for k, f, v, _, reason in rows:
        assert got[(k, f, v)]["reason"] == reason, (k, f, v)
    ok = got[("20260228_0014", "1802", "787_15")]
    assert ok["monitor_id"] == "0014"
    assert ok["bucket"] == dt.datetime(2026, 2, 28, 18, 2)
    assert (ok["speed_sum"], ok["vehicle_count"]) == (787, 15)
    assert got[("20260228_ 0001 ", "2359", "0_0")]["monitor_id"] == " 0001 "


def test_latest_snapshot_wins_and_empty_minutes_drop(spark):
    rows = [
        ("20260228_0001", "0930", "40_1", t("2026-03-01 00:05")),
        ("20260228_0001", "0930", "90_2", t("2026-03-02 00:05")),
        ("20260228_0001", "0930", "90_2", t("2026-03-02 00:05")),  # exact copy
        ("20260228_0002", "0930", "40_1", t("2026-03-01 00:05")),
        ("20260228_0002", "0930", "0_0", t("2026-03-02 00:05")),
        ("20260228_0003", "0930", "0_0", t("2026-03-01 00:05")),
        ("20260228_0003", "0930", "55_1", t("2026-03-02 00:05")),
    ]
    got = {r["monitor_id"]: r for r in tt.import_legacy(spark.createDataFrame(rows, LEGACY)).collect()}
    assert set(got) == {"0001", "0003"}
    assert (got["0001"]["speed_sum"], got["0001"]["vehicle_count"]) == (90, 2)
    assert got["0003"]["speed_sum"] == 55


def test_merge_live_replaces_legacy(spark):
    legacy = totals_rows(spark, [("0005", "2026-03-02 10:00", 100, 2), ("0005", "2026-03-02 10:01", 30, 1)])
    live = totals_rows(spark, [("0005", "2026-03-02 10:01", 50, 1), ("0006", "2026-03-02 10:01", 60, 1)])
    got = {(r["monitor_id"], r["bucket"].minute): (r["speed_sum"], r["source"]) for r in tt.merge_totals(legacy, live).collect()}
    assert got == {("0005", 0): (100, "legacy"), ("0005", 1): (50, "live"), ("0006", 1): (60, "live")}


def test_keyed_layout_round_trip(spark):
    totals = totals_rows(
        spark,
        [("0005", "2026-03-02 00:00", 90, 2), ("0005", "2026-03-02 23:30", 7, 1), (" 12", "2026-03-03 09:05", 0, 3)],
    )
    keyed = tt.to_keyed_layout(totals)
    rows = {(r["key"], r["field"]): r["value"] for r in keyed.collect()}
    assert rows[("20260302_0005", "2330")] == "7_1"
    assert rows[("20260302_0005", "0000")] == "90_2"
    back = tt.import_legacy(keyed.withColumn("snapshot_at", F.current_timestamp()))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, totals.collect()))


def test_upsert_replay_and_latest_write(spark, scratch):
    path = f"{scratch}/totals"
    first = totals_rows(spark, [("0005", "2026-03-02 10:00", 40, 1), ("0006", "2026-03-02 10:00", 50, 1)])
    second = totals_rows(spark, [("0005", "2026-03-02 10:00", 90, 2)])
    store.upsert_totals(first, path, write_id=1)
    store.upsert_totals(second, path, write_id=2)
    state = sorted(map(tuple, store.read_totals(spark, path).select(*tt.TOTALS_COLUMNS).collect()))
    store.upsert_totals(second, path, write_id=2)  # replayed write
    store.upsert_totals(first, path, write_id=1)  # replay of an earlier write
    assert sorted(map(tuple, store.read_totals(spark, path).select(*tt.TOTALS_COLUMNS).collect())) == state
    assert [r for r in state if r[0] == "0005"][0][2] == 90
