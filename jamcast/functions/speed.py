"""Mean speed, speed class and the clear / not clear verdict."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Speed classes are bands of 10 km/h: [0,10) is class 0 ... [50,60) is 5 and
# 60 or more is 6.  A class above 3 counts as clear traffic.
CLASS_WIDTH = 10
NUM_CLASSES = 7
CLEAR_ABOVE = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_speed(speed_sum: Column | str, vehicle_count: Column | str) -> Column:
    """``speed_sum / vehicle_count`` as a double; null when the count is 0."""
    return F.try_divide(_col(speed_sum).cast("double"), _col(vehicle_count).cast("double"))


def speed_class(mean: Column | str, width: int = CLASS_WIDTH, classes: int = NUM_CLASSES) -> Column:
    """``floor(mean / width)`` capped at ``classes - 1``; null stays null."""
    m = _col(mean)
    return F.when(m.isNotNull(), F.least(F.floor(m / F.lit(width)), F.lit(classes - 1)).cast("int"))


def is_clear(cls: Column | str, clear_above: int = CLEAR_ABOVE) -> Column:
    """True when the class is above ``clear_above``."""
    return _col(cls) > F.lit(clear_above)
