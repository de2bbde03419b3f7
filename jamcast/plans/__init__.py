"""Complete jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet dataset
per input table (``speed_messages``, ``legacy_totals``, ``monitor_relations``,
``forecast_requests``, ``model_versions``).
"""
