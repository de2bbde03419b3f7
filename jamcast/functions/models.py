"""Scoring a linear multi-class model with array expressions.

A model is a ``weights`` array of class rows and an optional ``intercepts``
array.  The margin of class ``c`` is ``sum_j weights[c][j] * features[j] +
intercepts[c]``; the predicted class is the one with the largest margin, ties
going to the lowest class.  Everything stays inside generated code: no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def margins(weights: Column | str, features: Column | str, intercepts: Column | str | None = None) -> Column:
    w, x = _col(weights), _col(features)
    dots = F.transform(
        w,
        lambda row: F.aggregate(F.zip_with(row, x, lambda a, b: a * b), F.lit(0.0), lambda acc, y: acc + y),
    )
    if intercepts is None:
        return dots
    b = _col(intercepts)
    return F.when(b.isNull(), dots).otherwise(F.zip_with(dots, b, lambda d, i: d + i))


def argmax_class(margin: Column) -> Column:
    """Zero-based position of the largest margin; the first one on ties."""
    return (F.array_position(margin, F.array_max(margin)) - F.lit(1)).cast("int")


def shape_ok(weights: Column | str, intercepts: Column | str, n_features: Column, classes: int = 7) -> Column:
    """Weights are ``classes`` rows of ``n_features`` values; intercepts are
    null or ``classes`` values."""
    w, b = _col(weights), _col(intercepts)
    rows_ok = F.coalesce(F.size(w) == F.lit(classes), F.lit(False))
    widths_ok = F.coalesce(
        F.forall(w, lambda row: F.coalesce(F.size(row) == n_features, F.lit(False))), F.lit(False)
    )
    icpt_ok = b.isNull() | F.coalesce(F.size(b) == F.lit(classes), F.lit(False))
    return rows_ok & widths_ok & icpt_ok
