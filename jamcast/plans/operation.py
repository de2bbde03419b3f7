"""Daily operation: ingest, answers and training over tables that last from day to day."""

from __future__ import annotations

import datetime
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.time import utc_micros, utc_timestamp
from jamcast.operators import forecasting as fc
from jamcast.operators.models import current_models
from jamcast.plans.forecasting import ANSWER_COLUMNS, store_forecasts
from jamcast.plans.ingest import legacy_import, live_totals
from jamcast.plans.training import train_targets
from jamcast.plans.upkeep import topic_days
from jamcast.sources import store, tables

ANSWERS_SCHEMA = (
    "request_id BIGINT, target_id STRING, bucket TIMESTAMP, predicted_class INT, is_clear BOOLEAN, version STRING, "
    "status STRING, until BIGINT"
)
ONE_DAY = datetime.timedelta(days=1)


def ingest_day(spark: SparkSession, data_dir: str, root: str, day: datetime.date) -> None:
    """Writes the day's minute totals; doing so again changes nothing."""
    totals = live_totals(spark, data_dir, (str(day), str(day + ONE_DAY)))
    store.upsert_totals(totals.withColumn("source", F.lit("live")), f"{root}/totals", write_id=day.toordinal())


def models_before(spark: SparkSession, data_dir: str, root: str, day: datetime.date | None) -> DataFrame:
    """The models to use on ``day``: each target's newest one published for an earlier
    day, else its current one among those that existed before this operation."""
    existing = tables.model_versions(spark, data_dir)
    if day is None:
        return existing
    own = store.read_registry(spark, root).where(F.col("trained_at") < utc_timestamp(str(day)))
    own = current_models(own).select(existing.columns)
    return own.unionByName(existing.join(own, "target_id", "left_anti").select(existing.columns))


def answer_requests(
    spark: SparkSession, data_dir: str, root: str, since: datetime.date | None, until: datetime.date | None, models: DataFrame
) -> None:
    """Answers the requests for minutes from ``since`` to before ``until`` from the stored
    totals, and keeps the answers, the forecasts table and the report."""
    relations = tables.monitor_relations(spark, data_dir)
    requests = fc.parse_requests(tables.forecast_requests(spark, data_dir), relations)
    if since:
        requests = requests.where(F.col("bucket") >= utc_timestamp(str(since)))
    if until:
        before = F.col("bucket") < utc_timestamp(str(until))
        requests = requests.where(before if since else before | F.col("bucket").isNull())
    days = ((since or datetime.date.min + ONE_DAY) - ONE_DAY, until or datetime.date.max)
    answers = fc.forecast(requests, store.read_totals(spark, f"{root}/totals", days), relations, models).persist()
    number = utc_micros(str(until)) if until else 0
    store.upsert(answers.select(*ANSWER_COLUMNS), f"{root}/answers", write_id=number, partition_by=[])
    store_forecasts(answers, root, time.time_ns())
    answers.unpersist()


def run_daily_operation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Imports the older totals, then for each day with messages ingests it, answers its
    requests and trains models on its last hour, which later days use.

    All tables lie below ``root``: minute totals, model registry, accuracy log,
    answers and forecasts.  Running the operation again there gives the same totals.
    """
    root = root or store.run_table(spark, "operation")
    relations = tables.monitor_relations(spark, data_dir)
    legacy = legacy_import(spark, data_dir).withColumn("source", F.lit("legacy"))
    store.upsert_totals(legacy, f"{root}/totals", write_id=1)
    days = topic_days(spark, data_dir)
    answer_requests(spark, data_dir, root, None, days[0] if days else None, models_before(spark, data_dir, root, None))
    for day, following in zip(days, [*days[1:], None]):
        ingest_day(spark, data_dir, root, day)
        # Requests of days without messages use the models of the last day before them.
        spans = [(day, day + ONE_DAY), (day + ONE_DAY, following)] if following != day + ONE_DAY else [(day, following)]
        answer_requests(spark, data_dir, root, *spans[0], models_before(spark, data_dir, root, day if day > days[0] else None))
        last = datetime.datetime.combine(day, datetime.time(23, 59))
        totals = store.read_totals(spark, f"{root}/totals", (day, day))
        train_targets(spark, totals, relations, root, as_of=f"{last:%Y-%m-%d %H:%M}", trained_at=last)
        for span in spans[1:]:
            answer_requests(spark, data_dir, root, *span, models_before(spark, data_dir, root, day + ONE_DAY))
    return spark.read.schema(ANSWERS_SCHEMA).parquet(f"{root}/answers").select(*ANSWER_COLUMNS)
