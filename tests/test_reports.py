"""Congestion reports, graph jobs and topic-quality views on small hand-made rows.

All rows here, the invalid messages included, are made up for the tests.
"""

import datetime as dt

import numpy as np

from jamcast.operators import congestion as cg
from jamcast.operators import graph as gr
from jamcast.operators import quality as ql
from jamcast.operators import readings as rd
from jamcast.operators import totals as tt
from tests.helpers import relations_rows, t, topic_rows, totals_rows


def classes_of(spark, rows):
    return tt.with_classes(totals_rows(spark, rows))


def test_episodes_break_on_gaps_and_cross_midnight(spark):
    rows = [
        ("0005", "2026-03-02 23:58", 20, 1),
        ("0005", "2026-03-02 23:59", 35, 1),
        ("0005", "2026-03-03 00:00", 5, 2),
        ("0005", "2026-03-03 00:01", 55, 1),  # clear: ends the run
        ("0005", "2026-03-03 00:02", 10, 1),
        ("0005", "2026-03-03 00:04", 10, 1),  # gap at 00:03
    ]
    got = sorted((r["start_bucket"], r["minutes"], r["min_class"], r["readings"]) for r in cg.congestion_episodes(classes_of(spark, rows)).collect())
    assert got == [
        (dt.datetime(2026, 3, 2, 23, 58), 3, 0, 4),
        (dt.datetime(2026, 3, 3, 0, 2), 1, 1, 1),
        (dt.datetime(2026, 3, 3, 0, 4), 1, 1, 1),
    ]


def test_transitions_need_exactly_consecutive_minutes(spark):
    rows = [("0005", "2026-03-02 10:00", 45, 1), ("0005", "2026-03-02 10:01", 15, 1), ("0005", "2026-03-02 10:03", 15, 1),
            ("0005", "2026-03-02 10:04", 15, 1)]
    got = sorted((r["from_class"], r["to_class"], r["n"]) for r in cg.speed_class_transitions(classes_of(spark, rows)).collect())
    assert got == [(1, 1, 1), (4, 1, 1)]


def test_clusters_follow_the_graph(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)
    rel = relations_rows(spark, {"0005": ["0003", "0004", "0005", "0006", "0007"], "0010": ["0008", "0009", "0010"]})
    b = "2026-03-02 10:00"
    rows = [("0003", b, 10, 1), ("0005", b, 10, 1), ("0007", b, 10, 1), ("0004", b, 60, 1), ("0009", b, 10, 1), ("0012", b, 10, 1)]
    got = {r["monitor_id"]: (r["cluster_id"], r["cluster_size"]) for r in gr.congested_clusters(classes_of(spark, rows), rel).collect()}
    assert got == {"0003": ("0003", 3), "0005": ("0003", 3), "0007": ("0003", 3), "0009": ("0009", 1), "0012": ("0012", 1)}


def test_coverage_and_longest_gap(spark):
    rows = [("0005", "2026-03-02 00:00", 1, 1), ("0005", "2026-03-02 00:05", 1, 1), ("0005", "2026-03-02 00:07", 1, 1),
            ("0007", "2026-03-02 12:00", 1, 1)]
    got = {r["monitor_id"]: (r["minutes"], r["longest_gap_min"]) for r in cg.monitor_coverage(totals_rows(spark, rows)).collect()}
    assert got == {"0005": (3, 4), "0007": (1, 0)}


def test_late_arrivals_carry_across_offset_blocks(spark):
    m = '{"monitor_id":"0005","speed":"050"}'
    rows = [
        (0, 0, "2026-03-02 10:05:00", m),
        (0, 1, "2026-03-02 10:04:30", m),  # 30 s behind: on time
        (0, 2, "2026-03-02 10:06:00", "bad"),  # invalid records still set the pace
        (0, 3, "2026-03-02 10:04:00", m),  # 120 s behind
        (0, 7, "2026-03-02 10:01:00", m),  # 300 s behind, in a later block
        (1, 0, "2026-03-02 10:00:00", m),  # other partition: first record
    ]
    recs = rd.classify_records(topic_rows(spark, rows))
    marked = {(r["topic_partition"], r["msg_offset"]): r["newest_before"] for r in ql.newest_before(recs, block=2).collect()}
    assert marked[(0, 7)] == dt.datetime(2026, 3, 2, 10, 6)
    assert marked[(1, 0)] is None
    got = ql.late_arrivals(recs).collect()
    assert [(r["readings"], r["late"], r["max_lateness_s"]) for r in got] == [(5, 2, 300.0)]


def test_relations_audit(spark):
    rel = relations_rows(spark, {"0005": ["0003", "0004", "0006"], "0010": ["0009", "0010"]})
    rel = rel.unionByName(rel.where("target_id = '0010'"))
    reporting = spark.createDataFrame([("0003",), ("0010",)], "monitor_id STRING")
    got = {r["target_id"]: tuple(r)[1:] for r in gr.relations_audit(rel, reporting).collect()}
    assert got == {"0005": (3, 0, True, False, 2), "0010": (2, 2, True, True, 1)}


def test_resends_and_redeliveries(spark):
    m = '{"monitor_id":"0005","speed":"050"}'
    raw = topic_rows(
        spark,
        [(0, 5, "2026-03-02 10:00:00", m), (0, 5, "2026-03-02 10:00:00", m), (2, 9, "2026-03-02 10:00:00", m),
         (1, 1, "2026-03-02 10:00:01", m)],
    )
    red = ql.redelivered_records(raw).collect()
    assert [(r["topic_partition"], r["msg_offset"], r["copies"]) for r in red] == [(0, 5, 2)]
    res = ql.producer_resends(raw.dropDuplicates(["topic_partition", "msg_offset"])).collect()
    assert [(r["records"], r["first_partition"], r["first_offset"]) for r in res] == [(2, 0, 5)]


def test_quantiles_within_rank_error(spark):
    msgs = [(0, i, "2026-03-02 10:00:%02d" % (i % 60), '{"monitor_id":"0005","speed":"%d"}' % (i % 97)) for i in range(500)]
    readings = rd.readings(topic_rows(spark, msgs))
    row = ql.approx_speed_quantiles(readings).first()
    speeds = sorted(i % 97 for i in range(500))
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
        below = sum(s < v for s in speeds)
        at_or_below = sum(s <= v for s in speeds)
        assert below <= (q + 0.01) * 500 and at_or_below >= (q - 0.01) * 500


def test_correlation_across_packed_rows_with_gaps(spark):
    first, random = t("2026-03-02 06:00"), np.random.default_rng(1)
    speeds = {m: {i: int(random.integers(10, 90)) for i in range(200) if random.random() < 0.7} for m in ("a", "b")}
    rows = [(m, f"{first + dt.timedelta(minutes=i):%Y-%m-%d %H:%M}", s, 1) for m in speeds for i, s in speeds[m].items()]
    totals = totals_rows(spark, rows)
    assert gr.packed_means(totals).groupBy("monitor_id").count().agg({"count": "max"}).first()[0] == 2  # 06:00 to 09:19
    found = gr.neighbor_lag_correlation(totals, relations_rows(spark, {"a": ["b"]})).first()
    pairs = [(s, speeds["b"][i - 1]) for i, s in speeds["a"].items() if i - 1 in speeds["b"]]
    assert found.pairs == len(pairs)
    assert abs(found.correlation - np.corrcoef(np.array(pairs).T)[0, 1]) < 1e-9
