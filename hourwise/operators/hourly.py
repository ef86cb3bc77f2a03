"""Hourly resampling and densification of the raw store.

A reading belongs to the UTC hour that contains it. The hourly value is the
unweighted mean of the valid readings of the hour; empty hours stay as NULL
rows, gaps are never filled. The group key is `(series_id, hour)`, so even a
series holding a large share of all readings spreads over many tasks, and the
mean is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.functions.timefn import one_hour, check_whole_hours, hour_sequence, lit_instant
from hourwise.functions.numeric import parse_reading
from hourwise.operators.readings import conflicting_series, in_window, latest_revisions

HOURLY_COLUMNS = ["series_id", "observed_at", "actual_load_mw", "valid_readings"]


def clean_store(landed: DataFrame) -> DataFrame:
    """Raw store of series without any conflicting instant, values parsed, with each instant's hour."""
    latest = latest_revisions(landed, by_hour=True)
    bad = conflicting_series(latest)
    return (
        latest.where(~F.col("conflict"))
        .join(bad, on="series_id", how="left_anti")
        .select("series_id", "hour", "observed_at", parse_reading(F.col("text")).alias("actual_load_mw"))
    )


def exact_order_mean(values: Column) -> Column:
    """Mean of the non-NULL values, added in ascending order.

    Adding in a fixed order makes the result independent of how rows were
    partitioned, so reruns and other engines agree to the last bit. A group is
    one series-hour, bounded by the number of distinct instants in an hour.
    """
    ordered = F.sort_array(F.collect_list(values))
    total = F.aggregate(ordered, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(ordered) > 0, total / F.size(ordered))


def resample_hourly(store: DataFrame, start=None, end=None) -> DataFrame:
    """Dense hourly series of a cleaned store (series_id, observed_at, actual_load_mw).

    With both bounds, every series gets every hour of [start, end); otherwise
    the hours run from the first to the last reading of each series inside the bounds.
    Readings outside the bounds never count.
    """
    check_whole_hours(start, end)
    bounded = in_window(store, start, end)
    if "hour" not in bounded.columns:
        bounded = bounded.withColumn("hour", F.date_trunc("hour", "observed_at"))
    hours = bounded.groupBy("series_id", F.col("hour").alias("observed_at")).agg(
        exact_order_mean(F.col("actual_load_mw")).alias("actual_load_mw"),
        F.count("actual_load_mw").cast("int").alias("valid_readings"),
    )
    if start is not None and end is not None:
        extent = store.select("series_id").distinct().select(
            "series_id", lit_instant(start).alias("first"), lit_instant(end).alias("stop")
        )
    else:
        extent = hours.groupBy("series_id").agg(
            F.min("observed_at").alias("first"),
            (F.max("observed_at") + one_hour()).alias("stop"),
        )
    spine = extent.select("series_id", F.explode(hour_sequence(F.col("first"), F.col("stop"))).alias("observed_at"))
    return spine.join(hours, on=["series_id", "observed_at"], how="left").select(
        "series_id",
        "observed_at",
        "actual_load_mw",
        F.coalesce("valid_readings", F.lit(0)).cast("int").alias("valid_readings"),
    )


HOUR_STATE_COLUMNS = ["series_id", "hour", "actual_load_mw", "valid_readings", "has_conflict"]


def hour_states(landed: DataFrame, *more: Column) -> DataFrame:
    """Per (series_id, hour): mean and count of valid newest readings, and whether any instant conflicts.

    Readings are shuffled once by (series_id, hour); the newest revision per
    instant and the hourly aggregate both run on that partitioning. `more` are further
    aggregates over the hour's instants, as `latest_revisions` gives them.
    """
    latest = latest_revisions(landed, by_hour=True)
    value = F.when(~F.col("conflict"), parse_reading(F.col("text")))
    return latest.withColumn("value", value).groupBy("place", "series_id", "hour").agg(
        exact_order_mean(F.col("value")).alias("actual_load_mw"),
        F.count("value").cast("int").alias("valid_readings"),
        F.bool_or("conflict").alias("has_conflict"),
        *more,
    ).drop("place")


def densify_hours(states: DataFrame) -> DataFrame:
    """Dense hourly rows from per-hour states.

    Hourly states (far fewer than readings) are shuffled once by series; a
    window drops series holding any conflicting instant and `lead` emits the
    empty hours up to the next present hour, so no spine join is needed. A
    window partition holds one row per hour of a series, bounded by time.
    """
    w = Window.partitionBy("series_id").orderBy("hour")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = states.select(
        "*",
        F.bool_or("has_conflict").over(whole).alias("excluded"),
        F.lead("hour").over(w).alias("next_hour"),
    ).where(~F.col("excluded"))
    empty = F.transform(
        hour_sequence(F.col("hour") + one_hour(), F.coalesce(F.col("next_hour"), F.col("hour") + one_hour())),
        lambda h: F.struct(h.alias("observed_at"), F.lit(None).cast("double").alias("actual_load_mw"),
                           F.lit(0).alias("valid_readings")),
    )
    present = F.struct(F.col("hour").alias("observed_at"), "actual_load_mw", "valid_readings")
    rows = marked.select("series_id", F.explode(F.concat(F.array(present), empty)).alias("r"))
    return rows.select("series_id", "r.observed_at", "r.actual_load_mw",
                       F.col("r.valid_readings").cast("int").alias("valid_readings"))


def dense_hourly(landed: DataFrame) -> DataFrame:
    """Unbounded hourly load in one pass over the landed rows: one shuffle of
    readings by (series_id, hour), then one shuffle of hourly rows by series."""
    return densify_hours(hour_states(landed))


def hourly_load(landed: DataFrame, start=None, end=None) -> DataFrame:
    """Landed readings to the dense hourly load of every non-conflicting series."""
    if start is None and end is None:
        return dense_hourly(landed)
    return resample_hourly(clean_store(landed), start, end)
