"""Alerts for models whose forecasts turned bad, by a cumulative sum of hits and misses."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

#: A hit lowers the score and a miss raises it, so it climbs while under 60% are right.
HIT, MISS, ALERT = -2, 3, 60


def drift_alerts(compared: DataFrame) -> DataFrame:
    """One row per alert: ``target_id, since, raised_at, ended_at, n, class_hits, version``.

    ``compared`` has ``target_id, bucket, predicted_class, actual`` and ``version``.  The
    score of a target stays between 0 and 60; at 60 an alert is raised, which ends
    when the score is back at 0.  ``n`` and ``class_hits`` count the forecasts since the
    score last left 0.  A target has at most one forecast per minute of history.
    """

    def follow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket")
        right = (rows["predicted_class"] == rows["actual"]).to_numpy()
        times, versions = rows["bucket"].tolist(), rows["version"].tolist()
        score, start, raised, alerts = 0, 0, None, []
        for i, hit in enumerate(right):
            if score == 0:
                start = i
            score = min(ALERT, max(0, score + (HIT if hit else MISS)))
            if score == ALERT and raised is None:
                raised = i
            if raised is not None and (score == 0 or i == len(right) - 1):
                ended = times[i] if score == 0 else None
                alerts.append((key[0], times[start], times[raised], ended, i + 1 - start, int(right[start : i + 1].sum()), versions[raised]))
                raised = None
        names = ["target_id", "since", "raised_at", "ended_at", "n", "class_hits", "version"]
        return pd.DataFrame(alerts, columns=names).astype({"ended_at": rows["bucket"].dtype})

    schema = "target_id string, since timestamp, raised_at timestamp, ended_at timestamp, n long, class_hits long, version string"
    return compared.groupBy("target_id").applyInPandas(follow, schema)
