"""The jobs against their plain-SQL statements, run in DuckDB on the sample tables."""

import duckdb
import pytest

from jamcast.plans import forecasting, ingest, reports, training
from jamcast.plans import reference_sql as sql
from tests.test_jobs_on_samples import assert_same

TABLES = ["speed_messages", "legacy_totals", "monitor_relations", "forecast_requests", "model_versions"]

CASES = [
    ("validate_readings", ingest.validate_readings, sql.VALIDATE_READINGS_SQL, ["topic_partition", "msg_offset"]),
    ("quarantine_rejects", ingest.quarantine_rejects, sql.QUARANTINE_REJECTS_SQL, ["topic_partition", "msg_offset"]),
    ("ingest_minute_totals", ingest.ingest_minute_totals, sql.INGEST_MINUTE_TOTALS_SQL, ["monitor_id", "bucket"]),
    ("minute_speed_classes", ingest.minute_speed_classes, sql.MINUTE_SPEED_CLASSES_SQL, ["monitor_id", "bucket"]),
    ("hourly_speed_totals", ingest.hourly_speed_totals, sql.HOURLY_SPEED_TOTALS_SQL, ["monitor_id", "bucket"]),
    ("import_legacy_totals", ingest.import_legacy_totals, sql.IMPORT_LEGACY_TOTALS_SQL, ["monitor_id", "bucket"]),
    ("merge_minute_totals", ingest.merge_minute_totals, sql.MERGE_MINUTE_TOTALS_SQL, ["monitor_id", "bucket"]),
    ("export_keyed_totals", ingest.export_keyed_totals, sql.EXPORT_KEYED_TOTALS_SQL, ["key", "field"]),
    ("redelivered_records", reports.redelivered_records, sql.REDELIVERED_RECORDS_SQL, ["topic_partition", "msg_offset"]),
    ("producer_resends", reports.producer_resends, sql.PRODUCER_RESENDS_SQL, ["ts", "value"]),
    ("speed_histogram", reports.speed_histogram, sql.SPEED_HISTOGRAM_SQL, ["monitor_id", "day", "band"]),
    ("corridor_congestion_share", reports.corridor_congestion_share, sql.CORRIDOR_CONGESTION_SHARE_SQL, ["bucket"]),
    ("speed_class_transitions", reports.speed_class_transitions, sql.SPEED_CLASS_TRANSITIONS_SQL,
     ["monitor_id", "from_class", "to_class"]),
    ("busiest_monitors_daily", reports.busiest_monitors_daily, sql.BUSIEST_MONITORS_DAILY_SQL, ["day", "rank"]),
    ("current_models", training.current_models, sql.CURRENT_MODELS_SQL, ["target_id"]),
    ("parse_forecast_requests", forecasting.parse_forecast_requests, sql.PARSE_FORECAST_REQUESTS_SQL,
     ["request_id", "target_id"]),
]


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,query,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, data_root, folder, name, job, query, key):
    d = f"{data_root}/{folder}"
    for t in TABLES:
        duck.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = duck.execute(query).df()
    got = job(spark, d).toPandas()
    assert list(got.columns) == list(want.columns)
    assert_same(got, want, key)
