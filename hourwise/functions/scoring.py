"""Aggregate expressions of forecast accuracy.

Each helper returns an aggregate `Column` for `groupBy(...).agg(...)`, so
every metric is computed in one partial-then-final hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mae(actual: Column, predicted: Column) -> Column:
    return F.avg(F.abs(actual - predicted))


def mape(actual: Column, predicted: Column, zero_is_null: bool = True) -> Column:
    """100 x mean |error| / |actual|; NULL when any actual is zero (strict mode)."""
    ratio = F.try_divide(F.abs(actual - predicted), F.abs(actual))
    value = F.lit(100.0) * F.avg(ratio)
    if zero_is_null:
        return F.when(F.count_if(actual == 0) == 0, value)
    return value


def pinball(actual: Column, predicted: Column, q: float) -> Column:
    """Mean pinball loss; NULL if any row with an actual lacks the prediction."""
    diff = actual - predicted
    loss = F.greatest(F.lit(q) * diff, F.lit(q - 1.0) * diff)
    return F.when(F.count_if(actual.isNotNull() & predicted.isNull()) == 0, F.avg(loss))


def coverage(actual: Column, lower: Column, upper: Column) -> Column:
    """Fraction of rows with an actual inside [lower, upper]; a missing bound counts as outside."""
    inside = F.coalesce((actual >= lower) & (actual <= upper), F.lit(False))
    return F.avg(F.when(actual.isNotNull(), inside.cast("double")))


def conformal_score(actual: Column, lower: Column, upper: Column) -> Column:
    """Distance outside the interval, floored at zero."""
    return F.greatest(lower - actual, actual - upper, F.lit(0.0))


def conformal_rank(n: Column, c: float) -> Column:
    """r = min(ceil((n + 1) c), n), computed in double arithmetic."""
    return F.least(F.ceil((n.cast("double") + F.lit(1.0)) * F.lit(float(c))), n).cast("long")
