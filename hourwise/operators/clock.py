"""Local clock grid and the clock-aligned load features.

Lags match the local *clock hour*, not a count of elapsed hours: the load at
10:00 yesterday is the daily lag of 10:00 today, on 23- and 25-hour days too.
Real hours are folded onto a dense grid of 24 labels a day (the repeated
autumn 02:00 becomes the mean of its values; the spring 02:00 that never
existed gets a row), the skipped spring label is filled from its two
neighbours, and row-offset windows on that dense grid give the features.

The window is partitioned by series (or by series and forecast request) and
ordered by label; a partition holds one row per clock hour of the span, so its
size is bounded by time, not by how many raw readings a series has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.config import LOAD_FEATURES, ZONE
from hourwise.functions.timefn import clock_sequence, label_existed, local_clock

LAG_1D, LAG_7D, MEAN_24 = LOAD_FEATURES


def fold_to_clock(hourly: DataFrame, zone: str = ZONE) -> DataFrame:
    """Mean of the non-NULL hourly values per (series_id, clock) label, with their count."""
    return (
        hourly.select("series_id", local_clock("observed_at", zone).alias("clock"), "actual_load_mw")
        .groupBy("series_id", "clock")
        .agg(F.avg("actual_load_mw").alias("load"), F.count("actual_load_mw").cast("int").alias("n_values"))
    )


def clock_extent(hourly: DataFrame, zone: str = ZONE) -> DataFrame:
    """First and last clock label of each series' hourly rows."""
    clock = local_clock("observed_at", zone)
    return hourly.groupBy("series_id").agg(F.min(clock).alias("first"), F.max(clock).alias("last"))


def clock_grid(folded: DataFrame, extent: DataFrame, keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Dense grid of whole-hour labels from `first` to `last` per key, with folded loads.

    `extent` has the key columns plus `first` and `last` labels; the result
    has the keys, `clock`, `load` and `n_values` (0 where no value).
    """
    spine = extent.select(*keys, F.explode(clock_sequence(F.col("first"), F.col("last"))).alias("clock"))
    return spine.join(folded, on=["series_id", "clock"], how="left").select(
        *keys, "clock", "load", F.coalesce("n_values", F.lit(0)).cast("int").alias("n_values")
    )


def fill_spring_gap(grid: DataFrame, keys: tuple[str, ...] = ("series_id",), zone: str = ZONE) -> DataFrame:
    """Adds `load_filled` and `filled`: only a label that never existed takes the mean of its neighbours."""
    w = Window.partitionBy(*keys).orderBy("clock")
    skipped = ~label_existed(F.col("clock"), zone)
    neighbours = (F.lag("load").over(w) + F.lead("load").over(w)) / F.lit(2.0)
    return grid.withColumn("filled", skipped).withColumn(
        "load_filled", F.when(skipped, neighbours).otherwise(F.col("load"))
    )


def lag_features(filled: DataFrame, keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Daily lag, weekly lag and the 24-label mean ending one day back, per label.

    Needs a dense hourly grid (one row per label), so row offsets equal hours.
    """
    w = Window.partitionBy(*keys).orderBy("clock")
    day_back = w.rowsBetween(-47, -24)
    v: Column = F.col("load_filled")
    return filled.select(
        *keys,
        "clock",
        F.lag(v, 24).over(w).alias(LAG_1D),
        F.lag(v, 168).over(w).alias(LAG_7D),
        F.when(F.count(v).over(day_back) == 24, F.avg(v).over(day_back)).alias(MEAN_24),
    )


def series_lag_features(hourly: DataFrame, extent: DataFrame | None = None, zone: str = ZONE) -> DataFrame:
    """Lag features on each series' whole clock grid (one pass over all history).

    `extent` may widen the grid per series (for example to the end of the
    last local day); by default it spans the series' own hourly rows.
    """
    if extent is None:
        extent = clock_extent(hourly, zone)
    grid = clock_grid(fold_to_clock(hourly, zone), extent)
    return lag_features(fill_spring_gap(grid, zone=zone))


def attach_by_clock(rows: DataFrame, features: DataFrame, ts: str, zone: str = ZONE,
                    keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Join features to real hours on (keys, local label); both autumn 02:00 rows match."""
    labeled = rows.withColumn("clock", local_clock(ts, zone))
    return labeled.join(features, on=[*keys, "clock"], how="left").drop("clock")
