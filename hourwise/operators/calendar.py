"""Local calendar fields, holidays and the fixed category vocabularies.

Vocabularies come from configuration and from the holiday calendar, never
from the feature rows, so a model sees the same categories whatever data it
is trained or scored on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.config import CATEGORY_RANGES, HOLIDAY_NAME_SEPARATOR, NO_HOLIDAY, ZONE
from hourwise.functions.timefn import date_sequence, lit_date, local_clock
from hourwise.operators.sizing import broadcast_if_small


def holiday_names(calendar: DataFrame) -> DataFrame:
    """One row per holiday date: its distinct names sorted by code point, joined by '; '."""
    return calendar.groupBy(F.col("holiday_date").alias("local_date")).agg(
        F.array_join(F.array_sort(F.collect_set("holiday_name")), HOLIDAY_NAME_SEPARATOR).alias("holiday_name")
    )


def holiday_vocabulary(calendar: DataFrame) -> DataFrame:
    """Per-date names plus `none`, sorted by code point, with 0-based codes.

    The calendar is a fixed, small table (one row per holiday date), so the
    single ordered window over it stays tiny whatever the feature data holds.
    """
    names = holiday_names(calendar).select("holiday_name").union(
        calendar.sparkSession.range(1).select(F.lit(NO_HOLIDAY).alias("holiday_name"))
    ).distinct()
    w = Window.orderBy(F.col("holiday_name").cast("binary"))
    return names.select("holiday_name", (F.row_number().over(w) - 1).cast("int").alias("code"))


def holiday_flags(dates: DataFrame, calendar: DataFrame, date_col: str = "local_date") -> DataFrame:
    """Adds is_holiday (0/1) and holiday_name (`none` when no holiday) to rows with a date."""
    names = broadcast_if_small(holiday_names(calendar).withColumnRenamed("local_date", date_col))
    return (
        dates.join(names, on=date_col, how="left")
        .withColumn("is_holiday", F.col("holiday_name").isNotNull().cast("short"))
        .withColumn("holiday_name", F.coalesce("holiday_name", F.lit(NO_HOLIDAY)))
    )


def holiday_lookup(calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Holiday flag and name for every date of [start, end)."""
    if not start < end:
        raise ValueError("holiday range start must precede end")
    spark = calendar.sparkSession
    dates = spark.range(1).select(F.explode(date_sequence(lit_date(start), lit_date(end))).alias("local_date"))
    return holiday_flags(dates, calendar).select("local_date", "is_holiday", "holiday_name")


def calendar_fields(rows: DataFrame, calendar: DataFrame, ts: str, zone: str = ZONE) -> DataFrame:
    """Adds hour, day_of_week (Monday 0), month, weekend, is_holiday and holiday_name."""
    clock = local_clock(ts, zone)
    with_fields = rows.select(
        "*",
        F.hour(clock).cast("short").alias("hour"),
        F.weekday(clock).cast("short").alias("day_of_week"),
        F.month(clock).cast("short").alias("month"),
        (F.weekday(clock) >= 5).cast("short").alias("weekend"),
        F.to_date(clock).alias("_local_date"),
    )
    flagged = holiday_flags(with_fields, calendar, date_col="_local_date").drop("_local_date")
    return cast_categories(flagged, calendar)


def cast_categories(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Values outside a fixed vocabulary become NULL; absent columns are skipped."""
    out = df
    for name, (lo, hi) in CATEGORY_RANGES.items():
        if name in df.columns:
            c = F.col(name)
            out = out.withColumn(name, F.when((c >= lo) & (c <= hi), c).cast("short"))
    if "holiday_name" in df.columns:
        vocab = broadcast_if_small(
            holiday_vocabulary(calendar).select(F.col("holiday_name").alias("_vocab_name"))
        )
        out = (
            out.join(vocab, F.col("holiday_name") == F.col("_vocab_name"), "left")
            .withColumn("holiday_name", F.col("_vocab_name"))
            .drop("_vocab_name")
        )
    return out
