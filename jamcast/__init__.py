"""jamcast: road-sensor speed analytics and congestion forecasting on Spark.

The library turns a topic of vehicle speed messages into per-monitor minute
totals, builds lagged features from neighbouring monitors, trains one
speed-class model per target monitor and forecasts whether traffic will be
clear.  Everything is expressed as DataFrame transformations so that Catalyst
plans the work and the same code runs on a laptop or a large cluster.

Layout:

* ``functions``  - Column helpers (time buckets, speed classes, JSON decoding,
  key-value layout, request parsing, model margins).
* ``sources``    - declared input schemas, topic readers, and the stored
  tables that jobs write (totals, quarantine, registry, forecasts, models).
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - complete jobs that read the input tables from a folder
  and return a result DataFrame.
* ``streaming``  - Structured Streaming versions of ingest and forecasting.
"""

__version__ = "0.1.0"
