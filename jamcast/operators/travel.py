"""Travel times along a corridor in the traffic that a drive meets on its way."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.time import MINUTE_US

FREE_SPEED = 60


def travel_times(totals: DataFrame, sites: DataFrame, first: int, last: int) -> DataFrame:
    """``corridor, departure, distance_m, travel_s, filled`` for each minute of departure.

    ``first`` and ``last`` are minutes since the epoch.  All departures of a corridor pass
    its monitors together.  A corridor has at most one total per monitor and minute,
    whatever the traffic.  Whole numbers keep the times exact.
    """
    minute = (F.unix_micros("bucket") / MINUTE_US).cast("long").alias("minute")
    known = totals.select("monitor_id", minute, "speed_sum", "vehicle_count").where(F.col("minute") >= first)
    stops = sites.where("position_m is not null and corridor is not null").join(known, "monitor_id", "left")

    def drive(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        monitors = rows[["position_m", "monitor_id"]].drop_duplicates().sort_values(["position_m", "monitor_id"])
        if len(monitors) < 2:
            return pd.DataFrame()
        leave = np.arange(first, last + 1)
        seconds, filled = np.zeros(len(leave), np.int64), np.zeros(len(leave), np.int64)
        series = {name: part.dropna(subset="minute").sort_values("minute") for name, part in rows.groupby("monitor_id")}
        places = monitors["position_m"].to_numpy(np.int64)
        for name, metres in zip(monitors["monitor_id"], np.diff(places)):
            at, total = leave + seconds // 60, series[name]
            minutes = np.append(total["minute"].to_numpy(np.int64), -1)
            place = np.searchsorted(minutes[:-1], at)
            met = minutes[place] == at
            speeds, cars = (np.append(total[c].to_numpy(np.int64), 1)[place] for c in ("speed_sum", "vehicle_count"))
            speeds = np.where(met, np.maximum(speeds, cars), FREE_SPEED)
            seconds = seconds + 18 * metres * np.where(met, cars, 1) // (5 * speeds)
            filled = filled + ~met
        departure = pd.to_datetime(leave * 60, unit="s", utc=True)
        length = places[-1] - places[0]
        return pd.DataFrame({"corridor": key[0], "departure": departure, "distance_m": length, "travel_s": seconds, "filled": filled})

    schema = "corridor string, departure timestamp, distance_m long, travel_s long, filled int"
    return stops.groupBy("corridor").applyInPandas(drive, schema)
