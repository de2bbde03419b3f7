"""Plain SQL statements of what some jobs return, for cross-checking.

Each constant is a DuckDB query over the input tables registered as views
under their own names (``speed_messages``, ``legacy_totals``, ...).  They
restate the jobs' definitions in SQL, independently of the DataFrame code,
and the tests compare the jobs with them.  Times are UTC.
"""

# Distinct records, their JSON checks and the reason a record is rejected.
RECORDS_CTE = """
rec AS (
  SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, ts, value
  FROM speed_messages
),
obj AS (
  SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM rec
),
mem AS (
  SELECT *,
    CASE WHEN is_object AND json_type(json_extract(value, '$.monitor_id')) = 'VARCHAR'
         THEN json_extract_string(value, '$.monitor_id') END AS monitor_id,
    CASE WHEN is_object THEN json_extract(value, '$.speed') END AS speed_json
  FROM obj
),
txt AS (
  SELECT *,
    CASE WHEN json_type(speed_json) = 'VARCHAR' THEN json_extract_string(speed_json, '$')
         WHEN json_type(speed_json) IN ('UBIGINT', 'BIGINT') THEN CAST(speed_json AS VARCHAR) END AS speed_text
  FROM mem
),
classified AS (
  SELECT topic_partition, msg_offset, ts, value, monitor_id,
    CASE WHEN regexp_full_match(speed_text, '[0-9]{1,10}') AND TRY_CAST(speed_text AS HUGEINT) <= 2147483647
         THEN TRY_CAST(speed_text AS INTEGER) END AS speed,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN monitor_id IS NULL OR monitor_id = '' THEN 'missing_monitor_id'
         WHEN speed_json IS NULL OR json_type(speed_json) = 'NULL' THEN 'missing_speed'
         WHEN NOT coalesce(regexp_full_match(speed_text, '[0-9]{1,10}') AND TRY_CAST(speed_text AS HUGEINT) <= 2147483647, false)
              THEN 'bad_speed' END AS reason
  FROM txt
),
valid AS (SELECT topic_partition, msg_offset, monitor_id, speed, ts FROM classified WHERE reason IS NULL)
"""

LIVE_TOTALS_CTE = RECORDS_CTE + """,
live AS (
  SELECT monitor_id, to_timestamp((epoch_us(ts) - epoch_us(ts) % 60000000) // 1000000) AS bucket,
         CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS vehicle_count
  FROM valid GROUP BY ALL
)
"""

LEGACY_CTE = """
parsed AS (
  SELECT *,
    regexp_full_match(key, '[0-9]{8}_.+') AS key_shape,
    try_strptime(substr(key, 1, 8), '%Y%m%d') AS key_day,
    regexp_full_match(field, '[0-9]{4}') AND CAST(substr(field, 1, 2) AS INT) < 24
      AND CAST(substr(field, 3, 2) AS INT) < 60 AS field_ok,
    regexp_full_match(value, '[0-9]+_[0-9]+') AS value_ok
  FROM legacy_totals
),
readable AS (
  SELECT substr(key, 10) AS monitor_id,
    to_timestamp(epoch(key_day) + CAST(substr(field, 1, 2) AS INT) * 3600 + CAST(substr(field, 3, 2) AS INT) * 60) AS bucket,
    CAST(split_part(value, '_', 1) AS BIGINT) AS speed_sum, CAST(split_part(value, '_', 2) AS BIGINT) AS vehicle_count,
    value, snapshot_at
  FROM parsed
  WHERE key_shape AND key_day IS NOT NULL AND strftime(key_day, '%Y%m%d') = substr(key, 1, 8) AND field_ok AND value_ok
),
imported AS (
  SELECT monitor_id, bucket, arg_max(speed_sum, snapshot_at) AS speed_sum, arg_max(vehicle_count, snapshot_at) AS vehicle_count
  FROM readable GROUP BY ALL HAVING arg_max(vehicle_count, snapshot_at) > 0
)
"""

VALIDATE_READINGS_SQL = "WITH " + RECORDS_CTE + "SELECT * FROM valid"

QUARANTINE_REJECTS_SQL = (
    "WITH " + RECORDS_CTE
    + "SELECT topic_partition, msg_offset, ts, value, reason FROM classified WHERE reason IS NOT NULL"
)

INGEST_MINUTE_TOTALS_SQL = (
    "WITH " + LIVE_TOTALS_CTE
    + "SELECT monitor_id, bucket, speed_sum, vehicle_count, CAST(timezone('UTC', bucket) AS DATE) AS day FROM live"
)

MINUTE_SPEED_CLASSES_SQL = "WITH " + LIVE_TOTALS_CTE + """
SELECT monitor_id, bucket, vehicle_count, speed_sum / vehicle_count AS mean_speed,
       CAST(least(floor(speed_sum / vehicle_count / 10), 6) AS INTEGER) AS speed_class,
       least(floor(speed_sum / vehicle_count / 10), 6) > 3 AS is_clear
FROM live
"""

HOURLY_SPEED_TOTALS_SQL = "WITH " + RECORDS_CTE + """,
hourly AS (
  SELECT monitor_id, to_timestamp((epoch_us(ts) - epoch_us(ts) % 3600000000) // 1000000) AS bucket,
         CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS vehicle_count
  FROM valid GROUP BY ALL
)
SELECT monitor_id, bucket, speed_sum, vehicle_count, speed_sum / vehicle_count AS mean_speed,
       CAST(least(floor(speed_sum / vehicle_count / 10), 6) AS INTEGER) AS speed_class
FROM hourly
"""

IMPORT_LEGACY_TOTALS_SQL = "WITH " + LEGACY_CTE + """
SELECT monitor_id, bucket, speed_sum, vehicle_count, CAST(timezone('UTC', bucket) AS DATE) AS day FROM imported
"""

MERGE_MINUTE_TOTALS_SQL = "WITH " + LIVE_TOTALS_CTE + "," + LEGACY_CTE + """,
merged AS (
  SELECT monitor_id, bucket, speed_sum, vehicle_count, 'live' AS source FROM live
  UNION ALL
  SELECT i.monitor_id, i.bucket, i.speed_sum, i.vehicle_count, 'legacy' AS source
  FROM imported i ANTI JOIN live l ON i.monitor_id = l.monitor_id AND i.bucket = l.bucket
)
SELECT monitor_id, bucket, speed_sum, vehicle_count, CAST(timezone('UTC', bucket) AS DATE) AS day, source FROM merged
"""

EXPORT_KEYED_TOTALS_SQL = "WITH " + LIVE_TOTALS_CTE + "," + LEGACY_CTE + """,
merged AS (
  SELECT monitor_id, bucket, speed_sum, vehicle_count FROM live
  UNION ALL
  SELECT i.monitor_id, i.bucket, i.speed_sum, i.vehicle_count
  FROM imported i ANTI JOIN live l ON i.monitor_id = l.monitor_id AND i.bucket = l.bucket
)
SELECT strftime(timezone('UTC', bucket), '%Y%m%d') || '_' || monitor_id AS key,
       strftime(timezone('UTC', bucket), '%H%M') AS field,
       CAST(speed_sum AS VARCHAR) || '_' || CAST(vehicle_count AS VARCHAR) AS value
FROM merged
"""

REDELIVERED_RECORDS_SQL = """
SELECT topic_partition, msg_offset, min(ts) AS ts, count(*) AS copies
FROM speed_messages GROUP BY topic_partition, msg_offset HAVING count(*) > 1
"""

PRODUCER_RESENDS_SQL = """
WITH rec AS (SELECT DISTINCT topic_partition, msg_offset, ts, value FROM speed_messages)
SELECT ts, value, count(*) AS records,
       arg_min(topic_partition, (topic_partition, msg_offset)) AS first_partition,
       arg_min(msg_offset, (topic_partition, msg_offset)) AS first_offset
FROM rec GROUP BY ts, value HAVING count(*) > 1
"""

SPEED_HISTOGRAM_SQL = "WITH " + RECORDS_CTE + """
SELECT monitor_id, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(least(floor(speed / 10), 6) AS INTEGER) AS band,
       count(*) AS n
FROM valid GROUP BY ALL
"""

CORRIDOR_CONGESTION_SHARE_SQL = "WITH " + LIVE_TOTALS_CTE + """
SELECT bucket, count(*) AS reporting,
       count(*) FILTER (WHERE least(floor(speed_sum / vehicle_count / 10), 6) <= 3) AS congested,
       count(*) FILTER (WHERE least(floor(speed_sum / vehicle_count / 10), 6) <= 3) / count(*) AS share,
       CAST(sum(vehicle_count) AS BIGINT) AS vehicles
FROM live GROUP BY bucket
"""

SPEED_CLASS_TRANSITIONS_SQL = "WITH " + LIVE_TOTALS_CTE + """,
cls AS (SELECT monitor_id, bucket, CAST(least(floor(speed_sum / vehicle_count / 10), 6) AS INTEGER) AS c FROM live)
SELECT a.monitor_id, a.c AS from_class, b.c AS to_class, count(*) AS n
FROM cls a JOIN cls b ON a.monitor_id = b.monitor_id AND b.bucket = a.bucket + INTERVAL 1 MINUTE
GROUP BY ALL
"""

BUSIEST_MONITORS_DAILY_SQL = "WITH " + LIVE_TOTALS_CTE + """,
daily AS (
  SELECT CAST(timezone('UTC', bucket) AS DATE) AS day, monitor_id, CAST(sum(vehicle_count) AS BIGINT) AS vehicles,
         sum(speed_sum) AS speed
  FROM live GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY vehicles DESC, monitor_id) AS INTEGER) AS rank FROM daily
)
SELECT day, rank, monitor_id, vehicles, speed / vehicles AS mean_speed FROM ranked WHERE rank <= 10
"""

CURRENT_MODELS_SQL = """
WITH cur AS (SELECT DISTINCT ON (target_id) * FROM model_versions ORDER BY target_id, trained_at DESC, version DESC)
SELECT target_id, version, trained_at, path, CAST(len(weights) AS INTEGER) AS n_weights,
       CAST(len(weights[1]) AS INTEGER) AS n_features, intercepts IS NOT NULL AS has_intercepts
FROM cur
"""

PARSE_FORECAST_REQUESTS_SQL = """
WITH targets AS (SELECT DISTINCT target_id FROM monitor_relations),
req AS (
  SELECT request_id, submitted_at, target_id,
    CASE WHEN regexp_full_match(trim(minute_text, E' \\t\\n\\r'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
         THEN try_strptime(trim(minute_text, E' \\t\\n\\r') || ' +0000', '%Y-%m-%d %H:%M %z') END AS bucket
  FROM forecast_requests
)
SELECT r.request_id, r.submitted_at, t.target_id, r.bucket, 'ok' AS status
FROM req r JOIN targets t ON r.target_id IS NULL WHERE r.bucket IS NOT NULL
UNION ALL
SELECT r.request_id, r.submitted_at, r.target_id, r.bucket,
       CASE WHEN r.target_id IN (SELECT target_id FROM targets) THEN 'ok' ELSE 'unknown_target' END
FROM req r WHERE r.bucket IS NOT NULL AND r.target_id IS NOT NULL
UNION ALL
SELECT request_id, submitted_at, target_id, CAST(NULL AS TIMESTAMPTZ), 'bad_request' FROM req WHERE bucket IS NULL
"""
