"""The complete jobs on the sample tables, against brute-force versions.

Runs on the smallest sample folder and on the folder of odd rows (nulls,
repeated rows and repeated keys) below ``TEST_DATA_DIR``.
"""

import math

import numpy as np
import pandas as pd
import pytest

from jamcast.plans import forecasting, ingest, reports, training
from tests import bruteforce as bf

FOLDERS = ["sf0.001", "odd"]


def _norm(df, key):
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64") and getattr(df[c].dt, "tz", None) is not None:
            df[c] = df[c].dt.tz_convert(None)
    return df.sort_values(key).reset_index(drop=True)


def _eq(u, v):
    if isinstance(u, (list, np.ndarray)) or isinstance(v, (list, np.ndarray)):
        return np.allclose(np.array(list(u), dtype=float), np.array(list(v), dtype=float), atol=1e-9)
    nu = u is None or (isinstance(u, float) and math.isnan(u)) or u is pd.NaT
    nv = v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT
    if nu or nv:
        return nu and nv
    if isinstance(u, float) or isinstance(v, float):
        return abs(float(u) - float(v)) <= 1e-7
    if isinstance(u, (pd.Timestamp, np.datetime64)) or isinstance(v, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(u) == pd.Timestamp(v)
    return str(u) == str(v)


def assert_same(got, want, key):
    got, want = _norm(got, key), _norm(want, key)
    assert len(got) == len(want)
    for c in want.columns:
        for i, (u, v) in enumerate(zip(got[c].tolist(), want[c].tolist())):
            assert _eq(u, v), (c, i, u, v)


CASES = [
    ("validate_readings", ingest.validate_readings,
     lambda d: bf.valid(d)[["topic_partition", "msg_offset", "monitor_id", "speed", "ts"]], ["topic_partition", "msg_offset"]),
    ("ingest_minute_totals", ingest.ingest_minute_totals, bf.live, ["monitor_id", "bucket"]),
    ("merge_minute_totals", ingest.merge_minute_totals, bf.merged, ["monitor_id", "bucket"]),
    ("decode_messages", ingest.decode_messages, bf.decode, ["topic_partition", "msg_offset"]),
    ("history_training_samples", training.history_training_samples, bf.samples, ["target_id", "bucket"]),
    ("parse_forecast_requests", forecasting.parse_forecast_requests, bf.parse_requests, ["request_id", "target_id"]),
    ("forecast_congestion", forecasting.forecast_congestion,
     lambda d: bf.forecast(d).drop(columns=["submitted_at"]), ["request_id", "target_id"]),
    ("forecast_store", forecasting.forecast_store, bf.forecast_store, ["target_id", "bucket"]),
    ("congestion_episodes", reports.congestion_episodes, bf.episodes, ["monitor_id", "start_bucket"]),
    ("congested_clusters", reports.congested_clusters, bf.clusters, ["bucket", "monitor_id"]),
    ("monitor_coverage", reports.monitor_coverage, bf.coverage, ["monitor_id", "day"]),
    ("late_arrivals", reports.late_arrivals, bf.late, ["monitor_id", "day"]),
    ("legacy_key_audit", reports.legacy_key_audit, bf.key_audit, ["snapshot_day", "status"]),
    ("legacy_revisions", reports.legacy_revisions, bf.revisions, ["monitor_id", "bucket"]),
    ("relations_audit", reports.relations_audit, bf.relations_audit, ["target_id"]),
    ("neighbor_lag_correlation", reports.neighbor_lag_correlation, bf.lag_corr, ["target_id", "position"]),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,brute,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_brute_force(spark, data_root, folder, name, job, brute, key):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d).toPandas(), brute(d), key)


def test_published_messages_ingest_to_the_same_totals(spark, data_root):
    from pyspark.sql import functions as F

    from jamcast.operators import readings as rd
    from jamcast.operators import totals as tt

    d = f"{data_root}/sf0.001"
    published = ingest.publish_readings(spark, d)
    as_topic = (
        published.withColumn("topic_partition", F.lit(0))
        .withColumn("msg_offset", F.monotonically_increasing_id())
        .withColumn("msg_key", F.lit(None).cast("string"))
    )
    again = tt.speed_totals(rd.readings(as_topic))
    original = tt.speed_totals(rd.readings(spark.read.parquet(f"{d}/speed_messages.parquet")))
    assert again.exceptAll(original).count() == 0
    assert original.exceptAll(again).count() == 0
