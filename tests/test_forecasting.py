"""Request parsing, forecasts and the forecasts table.

Requests and models here, the malformed ones included, are made up for the tests.
"""

import datetime as dt

import numpy as np
import pytest

from jamcast.operators import forecasting as fc
from jamcast.sources import store
from tests.helpers import VERSIONS, relations_rows, t, totals_rows

REQUESTS = "request_id BIGINT, submitted_at TIMESTAMP, target_id STRING, minute_text STRING"


@pytest.fixture(scope="module")
def rel(spark):
    return relations_rows(
        spark,
        {
            "0005": ["0003", "0004", "0005", "0006", "0007"],
            "0010": ["0009", "0010", "0011"],
            "0015": ["0014", "0015", "0016"],
        },
    )


def test_parse_requests(spark, rel):
    sub = t("2026-03-02 09:00")
    rows = [
        (1, sub, "0005", "2026-03-02 10:15"),
        (2, sub, None, " 2026-03-02 10:15 "),
        (3, sub, "9999", "2026-03-02 10:15"),
        (4, sub, "5", "2026-03-02 10:15"),
        (5, sub, "0005", "2026/03/02 10:15"),
        (6, sub, "0005", "2026-03-02T10:15"),
        (7, sub, None, "2026-03-02 10:15:00"),
        (8, sub, "0005", "02.03.2026 10:15"),
        (9, sub, "0005", "now"),
        (10, sub, "0005", "2026-03-02 25:15"),
        (11, sub, "0005", None),
        (12, sub, "0005", ""),
        (13, sub, "0005", "2026-02-30 10:15"),
        (14, sub, "0005", "2026-03-02 23:59"),
    ]
    got = fc.parse_requests(spark.createDataFrame(rows, REQUESTS), rel).collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r["request_id"], []).append(r)
    assert [(r["target_id"], r["status"]) for r in by_id[1]] == [("0005", "ok")]
    assert by_id[1][0]["bucket"] == dt.datetime(2026, 3, 2, 10, 15)
    assert sorted(r["target_id"] for r in by_id[2]) == ["0005", "0010", "0015"]
    assert by_id[3][0]["status"] == "unknown_target" and by_id[4][0]["status"] == "unknown_target"
    for i in (5, 6, 8, 9, 10, 11, 12, 13):
        assert [(r["status"], r["bucket"]) for r in by_id[i]] == [("bad_request", None)], i
    assert [(r["target_id"], r["status"]) for r in by_id[7]] == [(None, "bad_request")]
    assert by_id[14][0]["bucket"] == dt.datetime(2026, 3, 2, 23, 59)


def test_forecast_statuses_and_classes(spark, rel):
    totals = totals_rows(spark, [("0010", "2026-03-02 10:14", 90, 2), ("0009", "2026-03-02 10:12", 10, 1)])
    w5 = np.zeros((7, 15))
    w5[4][12] = 1.0
    w10 = np.zeros((7, 9))
    w10[1][7] = 1.0  # class 1 grows with the target's own speed one minute before
    versions = spark.createDataFrame(
        [
            ("0005", "v1", t("2026-01-01 00:00"), "p", w5.tolist(), None),
            ("0010", "v2", t("2026-01-01 00:00"), "p", w10.tolist(), [0.0] * 7),
            ("0015", "v3", t("2026-01-01 00:00"), "p", np.zeros((7, 15)).tolist(), None),  # wrong width
        ],
        VERSIONS,
    )
    reqs = spark.createDataFrame(
        [
            (1, t("2026-03-02 09:00"), None, "2026-03-02 10:15"),
            (2, t("2026-03-02 09:00"), "0020", "2026-03-02 10:15"),
            (3, t("2026-03-02 09:00"), "0005", "bad"),
        ],
        REQUESTS,
    )
    more = relations_rows(spark, {"0020": ["0019", "0020"]})
    rel2 = rel.unionByName(more)
    out = fc.forecast(fc.parse_requests(reqs, rel2), totals, rel2, versions).collect()
    got = {(r["request_id"], r["target_id"]): r for r in out}
    assert got[(1, "0005")]["status"] == "ok" and got[(1, "0005")]["predicted_class"] == 4
    assert got[(1, "0005")]["is_clear"] is True and got[(1, "0005")]["version"] == "v1"
    assert got[(1, "0010")]["predicted_class"] == 1 and got[(1, "0010")]["is_clear"] is False
    assert got[(1, "0015")]["status"] == "bad_model" and got[(1, "0015")]["predicted_class"] is None
    assert got[(1, "0020")]["status"] == "no_model" and got[(2, "0020")]["status"] == "no_model"
    assert got[(3, "0005")]["status"] == "bad_request" and got[(3, "0005")]["version"] is None


def test_latest_request_wins_and_replays_change_nothing(spark, scratch):
    schema = (
        "request_id BIGINT, submitted_at TIMESTAMP, target_id STRING, bucket TIMESTAMP, "
        "predicted_class INT, is_clear BOOLEAN, version STRING, status STRING"
    )
    b = t("2026-03-02 10:15")
    rows = [
        (1, t("2026-03-02 09:00"), "0005", b, 2, False, "v1", "ok"),
        (3, t("2026-03-02 09:05"), "0005", b, 5, True, "v1", "ok"),
        (2, t("2026-03-02 09:05"), "0005", b, 4, True, "v1", "ok"),
        (4, t("2026-03-02 09:09"), "0005", b, None, None, None, "bad_request"),
        (5, t("2026-03-02 09:01"), "0010", b, None, None, None, "no_model"),
    ]
    answers = spark.createDataFrame(rows, schema)
    latest = fc.latest_per_minute(answers)
    got = {r["target_id"]: (r["request_id"], r["predicted_class"], r["status"]) for r in latest.collect()}
    assert got == {"0005": (3, 5, "ok"), "0010": (5, None, "no_model")}
    path = f"{scratch}/forecasts"
    store.upsert_forecasts(latest, path, write_id=1)
    first = sorted(map(tuple, store.read_forecasts(spark, path).collect()))
    store.upsert_forecasts(latest, path, write_id=1)
    assert sorted(map(tuple, store.read_forecasts(spark, path).collect())) == first
