"""Model-input frames: labeled history and forecast-day features.

Features for local day D see no load from D or later. Labeled history is one
pass over each series' whole clock grid: every feature looks at least 24
labels back, so one pass equals cutting the history before each day. The
forecast-day frame instead cuts each request's seven-day history explicitly
and windows per request, which reads only what a forecast may see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.config import LABEL, LOAD_FEATURES, LOOKBACK_DAYS, MODEL_FEATURES, WEATHER_FIELDS, ZONE
from hourwise.functions.timefn import (
    date_sequence,
    day_hours,
    hour_sequence,
    local_clock,
    local_date,
    local_midnight,
)
from hourwise.operators.calendar import calendar_fields
from hourwise.operators.clock import (
    attach_by_clock,
    clock_extent,
    clock_grid,
    fill_spring_gap,
    fold_to_clock,
    lag_features,
)

FEATURE_COLUMNS = ["series_id", "valid_at", *LOAD_FEATURES, "hour", "day_of_week", "month", "weekend",
                   "is_holiday", "holiday_name", *WEATHER_FIELDS]


def warmup_days(hourly: DataFrame, zone: str = ZONE) -> DataFrame:
    """First and last local day per series that can carry labeled features."""
    ext = hourly.groupBy("series_id").agg(F.min("observed_at").alias("first_ts"), F.max("observed_at").alias("last_ts"))
    first_clock = local_clock("first_ts", zone)
    starts_at_midnight = F.date_trunc("day", first_clock) == first_clock
    first_full = F.when(starts_at_midnight, F.to_date(first_clock)).otherwise(F.date_add(F.to_date(first_clock), 1))
    out = ext.select(
        "series_id",
        F.date_add(first_full, LOOKBACK_DAYS).alias("first_day"),
        local_date("last_ts", zone).alias("last_day"),
    )
    ok = F.col("first_day") <= F.col("last_day")
    return out.select(
        "series_id",
        "first_day",
        "last_day",
        F.when(ok, F.datediff("last_day", "first_day") + 1).otherwise(0).cast("int").alias("n_days"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("too_short")).alias("status"),
    )


def eligible_hours(warmup: DataFrame, zone: str = ZONE) -> DataFrame:
    """Every real hour of every eligible local day: (series_id, local_date, valid_at)."""
    days = warmup.where(F.col("status") == "ok").select(
        "series_id", F.explode(date_sequence(F.col("first_day"), F.date_add("last_day", 1))).alias("local_date")
    )
    return days.select("series_id", "local_date", F.explode(day_hours(F.col("local_date"), zone)).alias("valid_at"))


def labeled_load_features(hourly: DataFrame, targets: DataFrame, zone: str = ZONE) -> DataFrame:
    """Load features for target hours (series_id, valid_at) from one pass over history."""
    target_ext = targets.groupBy("series_id").agg(F.max(local_clock("valid_at", zone)).alias("t_last"))
    extent = (
        clock_extent(hourly, zone)
        .join(target_ext, on="series_id", how="inner")
        .select("series_id", "first", F.greatest("last", "t_last").alias("last"))
    )
    grid = clock_grid(fold_to_clock(hourly, zone), extent)
    feats = lag_features(fill_spring_gap(grid, zone=zone))
    return attach_by_clock(targets, feats, "valid_at", zone)


def labeled_features(hourly: DataFrame, calendar: DataFrame, weather: DataFrame | None, zone: str = ZONE) -> DataFrame:
    """Labeled features for every real hour of every eligible day of every series."""
    targets = eligible_hours(warmup_days(hourly, zone), zone).select("series_id", "valid_at")
    with_load = labeled_load_features(hourly, targets, zone)
    with_cal = calendar_fields(with_load, calendar, "valid_at", zone)
    with_weather = attach_weather(with_cal, weather)
    label = hourly.select("series_id", F.col("observed_at").alias("valid_at"), F.col("actual_load_mw").alias(LABEL))
    return with_weather.join(label, on=["series_id", "valid_at"], how="left").select(*FEATURE_COLUMNS, LABEL)


def attach_weather(rows: DataFrame, weather: DataFrame | None, ts: str = "valid_at") -> DataFrame:
    """Exact-instant weather join; misses and series without weather stay NULL."""
    if weather is None:
        return rows.select("*", *[F.lit(None).cast("double").alias(c) for c in WEATHER_FIELDS])
    w = weather.select("series_id", F.col("observed_at").alias(ts), *WEATHER_FIELDS)
    return rows.join(w, on=["series_id", ts], how="left")


def requests_of(runs: DataFrame) -> DataFrame:
    """Distinct forecast requests (series_id, forecast_date)."""
    return runs.select("series_id", "forecast_date").distinct()


def history_slice(hourly: DataFrame, requests: DataFrame, zone: str = ZONE) -> DataFrame:
    """Dense hourly history of each request: [midnight(D - 7), midnight(D)), NULL where absent."""
    spine = requests.select(
        "series_id",
        "forecast_date",
        F.explode(
            hour_sequence(
                local_midnight(F.date_sub("forecast_date", LOOKBACK_DAYS), zone),
                local_midnight(F.col("forecast_date"), zone),
            )
        ).alias("observed_at"),
    )
    values = hourly.select("series_id", "observed_at", "actual_load_mw")
    return spine.join(values, on=["series_id", "observed_at"], how="left").select(
        "series_id", "forecast_date", "observed_at", "actual_load_mw"
    )


def forecast_day_load_features(hourly: DataFrame, requests: DataFrame, zone: str = ZONE) -> DataFrame:
    """Load features of each request's forecast-day hours from its own history slice only."""
    keys = ("series_id", "forecast_date")
    history = history_slice(hourly, requests, zone)
    folded = (
        history.select(*keys, local_clock("observed_at", zone).alias("clock"), "actual_load_mw")
        .groupBy(*keys, "clock")
        .agg(F.avg("actual_load_mw").alias("load"), F.count("actual_load_mw").cast("int").alias("n_values"))
    )
    day_start = F.to_timestamp_ntz(F.date_sub("forecast_date", LOOKBACK_DAYS).cast("string"))
    day_last = F.to_timestamp_ntz(F.col("forecast_date").cast("string")) + F.expr("INTERVAL 23 HOURS")
    spine = requests.select(*keys, F.explode(F.sequence(day_start, day_last, F.expr("INTERVAL 1 HOUR"))).alias("clock"))
    grid = spine.join(folded, on=[*keys, "clock"], how="left")
    feats = lag_features(fill_spring_gap(grid, keys=keys, zone=zone), keys=keys)
    horizon = requests.select(*keys, F.explode(day_hours(F.col("forecast_date"), zone)).alias("valid_at"))
    return attach_by_clock(horizon, feats, "valid_at", zone, keys=keys)


def forecast_day_features(hourly: DataFrame, requests: DataFrame, calendar: DataFrame,
                          weather: DataFrame | None, zone: str = ZONE) -> DataFrame:
    """Model inputs, without label, for each request's 23, 24 or 25 forecast-day hours."""
    with_load = forecast_day_load_features(hourly, requests, zone)
    with_cal = calendar_fields(with_load, calendar, "valid_at", zone)
    return attach_weather(with_cal, weather).select(*FEATURE_COLUMNS, "forecast_date")


__all__ = ["FEATURE_COLUMNS", "MODEL_FEATURES", "warmup_days", "labeled_features", "forecast_day_features",
           "history_slice", "requests_of", "eligible_hours", "attach_weather"]
