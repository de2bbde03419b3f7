"""More complete jobs on the smallest sample tables, against brute-force versions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from jamcast.plans import expansion, forecasting, ingest, operation, reports, streams, training, upkeep
from jamcast.sources import store
from tests import bruteforce as bf
from tests import plain_reports as plain
from tests.test_jobs_on_samples import assert_same

CASES = [
    (upkeep.repair_late_totals, plain.repaired, ["monitor_id", "bucket"]),
    (upkeep.incremental_rollups, plain.rollups, ["monitor_id", "grain", "start"]),
    (upkeep.compact_stored_totals, plain.compacted, ["day"]),
    (training.imputed_features, plain.imputed, ["target_id", "bucket"]),
    (forecasting.forecast_lead_accuracy, plain.lead_accuracy, ["target_id", "lead"]),
    (forecasting.forecast_every_minute, plain.every_forecast, ["target_id", "bucket"]),
    (forecasting.forecast_backtest, plain.backtest, ["target_id", "day"]),
    (reports.congestion_waves, plain.waves, ["start_bucket", "origin_id"]),
    (expansion.model_version_review, plain.review, ["target_id", "version"]),
    (expansion.corridor_travel_times, plain.drives, ["corridor", "departure"]),
    (training.score_samples, plain.scored, ["target_id", "bucket"]),
    (training.evaluate_current_models, plain.evaluated, ["target_id"]),
    (training.class_confusion_matrix, lambda d: plain.held_out(d).groupby(["target_id", "label", "predicted_class"]).size().rename("n").reset_index(), ["target_id", "label", "predicted_class"]),
    (training.feature_coverage, plain.coverage, ["target_id"]),
    (training.label_class_counts, plain.label_counts, ["target_id", "label"]),
    (training.model_freshness, plain.freshness, ["target_id"]),
    (training.model_versions_audit, plain.versions_audit, ["target_id"]),
    (training.neighbor_series, plain.series, ["target_id", "position", "bucket"]),
    (reports.reject_reason_counts, plain.reject_counts, ["day", "topic_partition", "reason"]),
    (reports.unlisted_monitors, plain.unlisted, ["monitor_id"]),
    (reports.hourly_congestion_profile, plain.profile, ["monitor_id", "hour_of_day"]),
    (reports.monitor_daily_summary, bf.daily_summary, ["monitor_id", "day"]),
    (reports.jam_travel_time, plain.travel, ["downstream", "upstream"]),
    (ingest.monitor_day_totals, plain.day_totals, ["monitor_id", "bucket"]),
    (streams.stream_minute_classes, lambda d: bf.classes(d).drop(columns=["speed_sum", "day"]), ["monitor_id", "bucket"]),
    (streams.stream_reject_counts, lambda d: plain.reject_counts(d, "5min"), ["window_start", "reason"]),
]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job,brute,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_brute_force(spark, folder, job, brute, key):
    want = brute(folder)
    assert len(want)
    assert_same(job(spark, folder).toPandas(), want, key)


def test_legacy_and_live_totals_compared(spark, data_root):
    want = bf.reconcile(f"{data_root}/odd")
    assert len(want)
    assert_same(reports.legacy_live_reconcile(spark, f"{data_root}/odd").toPandas(), want, ["monitor_id", "bucket"])


def test_reporting_monitors_are_about_right(spark, folder):
    v = bf.valid(folder)
    want = v.groupby(v.ts.dt.floor("h")).agg(readings=("ts", "size"), monitors=("monitor_id", "nunique"))
    found = reports.approx_reporting_monitors(spark, folder).toPandas().set_index("hour").sort_index()
    assert (found.readings.to_numpy() == want.readings.to_numpy()).all()
    assert (np.abs(found.monitors.to_numpy() - want.monitors.to_numpy()) <= 1).all()


def test_sketched_percentiles_are_within_one_percent_of_rank(spark, folder):
    v = bf.valid(folder)
    v["hour"] = v.ts.dt.floor("h")
    found = reports.speed_sketches(spark, folder).toPandas()
    assert len(found) == len(v.groupby(["monitor_id", "hour"]))
    for row in found.itertuples():
        hour = pd.Timestamp(row.hour).tz_localize(None)
        speeds = v[(v.monitor_id == row.monitor_id) & (v.hour <= hour) & (v.hour > hour - pd.Timedelta(hours=24))].speed
        assert row.readings == len(speeds)
        for q, value in ((0.15, row.p15), (0.5, row.p50), (0.85, row.p85)):
            assert (speeds < value).sum() <= (q + 0.01) * len(speeds) and (speeds <= value).sum() >= (q - 0.01) * len(speeds)


def test_stream_forecasts_follow_every_reported_minute(spark, folder):
    live = bf.live(folder)
    models = bf.usable(folder).set_index("target_id")
    minutes = sorted({b + plain.MIN for b in live.bucket})
    anchors = [(g, b) for g in models.index for b in minutes]
    vectors = bf.features_for(anchors, live, bf.relations(folder), 60.0)
    rows = [(g, b, bf.predict(models.loc[g].weights, models.loc[g].intercepts, x), models.loc[g].version) for (g, b), x in zip(anchors, vectors)]
    want = pd.DataFrame(rows, columns=["target_id", "bucket", "predicted_class", "version"])
    assert_same(streams.stream_forecasts(spark, folder).toPandas(), want, ["target_id", "bucket"])


def test_training_windows(spark, folder):
    s = bf.samples(folder)
    cut = pd.Timestamp("2026-03-04 12:00")
    found = training.training_window_accuracy(spark, folder).toPandas()
    assert len(found) == 3 * bf.relations(folder).target_id.nunique()
    for row in found.itertuples():
        own = s[s.target_id == row.target_id]
        assert row.n_train == ((own.bucket < cut) & (own.bucket >= cut - pd.Timedelta(hours=row.hours))).sum()
        assert row.n_test == (own.bucket >= cut).sum()
        assert (row.accuracy == row.accuracy) == (row.n_train > 0 and row.n_test > 0)


def test_rolling_runs_count_their_samples(spark, folder):
    found = training.rolling_retrain(spark, folder).toPandas()
    assert len(found) == 72 * bf.relations(folder).target_id.nunique()
    for hour in ("2026-03-02 07:59", "2026-03-03 16:59", "2026-03-04 23:59"):
        s = bf.samples(folder, hour)
        side = [bf.is_train(g, b) for g, b in zip(s.target_id, s.bucket)]
        for row in found[found.as_of.dt.tz_localize(None) == hour].itertuples():
            own = [t for t, g in zip(side, s.target_id) if g == row.target_id]
            assert (row.n_train, row.n_test) == (sum(own), len(own) - sum(own))
            expected = "no_train_data" if not row.n_train else "no_test_data" if not row.n_test else "published" if row.accuracy > 0.7 else "rejected"
            assert row.status == expected


def test_arrival_totals_add_up(spark, folder):
    found = streams.stream_arrival_totals(spark, folder).toPandas().groupby("monitor_id")[["speed_sum", "vehicle_count"]].sum()
    assert found.equals(bf.live(folder).groupby("monitor_id")[["speed_sum", "vehicle_count"]].sum().astype("int64"))


def test_inferred_relations_find_the_best_partners(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = plain.related(folder)
    assert len(want) > 50
    assert_same(expansion.inferred_relations(spark, folder).toPandas(), want, ["monitor_id", "related_id"])


def test_new_targets_get_lists_and_models(spark, folder, scratch):
    found = expansion.add_forecast_targets(spark, folder, scratch).toPandas()
    totals, given = bf.merged(folder), set(bf.relations(folder).target_id)
    counts = totals.monitor_id.value_counts()
    assert set(found.target_id) == {m for m in counts.index if m.isascii() and m.isdigit() and len(m) == 4} - given
    assert all(r.n_train + r.n_test == counts[r.target_id] and r.related[0] == r.target_id for r in found.itertuples())
    assert {r.target_id for r in store.read_registry(spark, scratch).collect()} == set(found[found.status == "published"].target_id)
    assert set(spark.read.parquet(f"{scratch}/relations").toPandas().target_id) == set(found.target_id) | given


def test_daily_operation(spark, folder, scratch):
    found = operation.run_daily_operation(spark, folder, scratch).toPandas()
    want = bf.forecast(folder)
    assert len(found) == len(want)
    registry = store.read_registry(spark, scratch).toPandas()
    registry["day"] = registry.trained_at.dt.tz_localize(None).dt.normalize()
    requested = want.set_index(["request_id", want.target_id.fillna("")])
    own = 0
    for row in found.itertuples():
        plainly = requested.loc[(row.request_id, row.target_id or "")]
        earlier = registry[(registry.target_id == row.target_id) & (registry.day < plainly.bucket.normalize())] if plainly.bucket is not None else registry[:0]
        if plainly.status in ("ok", "no_model", "bad_model") and len(earlier):
            own += 1
            assert row.status == "ok" and row.version == earlier.version.max()
        else:
            assert (row.status, row.version) == (plainly.status, plainly.version)
            assert row.status != "ok" or row.predicted_class == plainly.predicted_class
    assert own
    before = store.read_totals(spark, f"{scratch}/totals")
    assert_same(before.toPandas(), bf.merged(folder), ["monitor_id", "bucket"])
    state = before.agg(F.count("*"), F.sum("speed_sum")).first()
    operation.ingest_day(spark, folder, scratch, upkeep.topic_days(spark, folder)[1])
    assert store.read_totals(spark, f"{scratch}/totals").agg(F.count("*"), F.sum("speed_sum")).first() == state


def test_models_trained_here_answer_later_requests(spark, folder, scratch):
    first = training.train_speed_models(spark, folder, scratch)
    assert first.count() == training.train_speed_models(spark, folder, scratch).count()
    log = spark.read.parquet(f"{scratch}/accuracy_log")
    assert log.count() == first.count()
    published = {r.target_id: r.version for r in store.read_registry(spark, scratch).orderBy("version").collect()}
    answers = forecasting.forecast_congestion(spark, folder, scratch).where("status = 'ok'").collect()
    assert all(r.version == published[r.target_id] for r in answers)


def test_training_and_answers_end_to_end(spark, folder):
    found = forecasting.train_and_forecast(spark, folder).toPandas()
    want = bf.forecast(folder)
    fresh = {r.target_id for r in training.train_speed_models(spark, folder).where("status = 'published'").collect()}
    assert len(found) == len(want)
    old = found[~found.target_id.isin(fresh)]
    assert_same(old, want[~want.target_id.isin(fresh)].drop(columns="submitted_at"), ["request_id", "target_id"])
    assert (found[found.target_id.isin(fresh) & found.bucket.notna()].status == "ok").all()
