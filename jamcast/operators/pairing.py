"""Results that have a row for each pair of rows, by definition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = 16


def for_every(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Pair each row of ``df`` with each row of ``dimension``, such as one forecast
    per target and minute.

    The dimension's rows are dealt out to numbered groups and each row of ``df``
    visits every group, so this is an equi-join that Spark can plan by size.
    """
    dealt = dimension.withColumn("_group", F.pmod(F.xxhash64(*dimension.columns), F.lit(GROUPS)))
    visits = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(GROUPS - 1).cast("bigint")))
    return df.withColumn("_group", visits).join(dealt, "_group").drop("_group")
