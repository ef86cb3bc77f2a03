"""Landed readings to the raw store: latest revision per instant, conflicts quarantined.

The latest reading of `(series_id, observed_at)` is the set of its rows with
the greatest `source_fetched_at`, identical rows counted once. If those rows
still disagree in their text (NULL counting as a value) the instant is a
conflict. Both facts come out of one grouped aggregation: the greatest and
the smallest text of the newest rows are equal exactly when these rows agree. Rows are shuffled by
instant before they are sorted for it, so neither a large file nor a hot series
gathers its raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions.numeric import parse_reading
from hourwise.functions.timefn import check_window, lit_instant

KEY = ["series_id", "observed_at"]
STORE_COLUMNS = ["series_id", "observed_at", "actual_load_mw", "area_code", "source", "source_fetched_at"]


def latest_revisions(landed: DataFrame, by_hour: bool = False) -> DataFrame:
    """One row per placed instant: the newest text, its provenance and a conflict flag.

    Columns: series_id, observed_at, text, area_code, source, source_fetched_at (newest),
    first_fetch (oldest), conflict.
    Rows with a NULL observed_at cannot be placed and are left out. With
    `by_hour`, readings are shuffled once by (series_id, hour), without
    their area and source. The result then has an `hour` column in place of
    these, and a following per-hour aggregation needs no second exchange.
    It also has `place`, a number for each (series_id, hour): rows are sorted for grouping, and
    numbers compare much faster than series names that begin alike.
    """
    fetched = F.unix_micros("source_fetched_at")
    text = F.col("actual_load_mw")
    placed = landed.where(F.col("observed_at").isNotNull())
    keys = list(KEY)
    provenance = [F.col("area_code").alias("a"), F.col("source").alias("s")]
    if by_hour:
        placed = placed.withColumn("hour", F.date_trunc("hour", "observed_at")).repartition("series_id", "hour")
        placed = placed.withColumn("place", F.xxhash64("series_id", "hour"))
        keys, provenance = ["place", "series_id", "hour", "observed_at"], []
    else:
        placed = placed.repartition(*KEY)
    agg = placed.groupBy(*keys).agg(
        F.max(F.struct(fetched.alias("f"), text.alias("t"), *provenance)).alias("hi"),
        F.min(F.struct((-fetched).alias("f"), text.alias("t"))).alias("lo"),
        F.min("source_fetched_at").alias("first_fetch"),
    )
    conflict = ~F.col("hi.t").eqNullSafe(F.col("lo.t"))
    return agg.select(
        *keys,
        F.col("hi.t").alias("text"),
        *[F.col(f"hi.{short}").alias(name) for short, name in (("a", "area_code"), ("s", "source")) if provenance],
        F.timestamp_micros(F.col("hi.f")).alias("source_fetched_at"),
        "first_fetch",
        conflict.alias("conflict"),
    )


def as_of(landed: DataFrame, as_of_time: dt.datetime | str) -> DataFrame:
    """Landed rows that had been fetched by `as_of_time`."""
    return landed.where(F.col("source_fetched_at") <= lit_instant(as_of_time))


def in_window(df: DataFrame, start=None, end=None, column: str = "observed_at") -> DataFrame:
    """Half-open filter on a bare instant column, so Parquet can push it down."""
    check_window(start, end)
    if start is not None:
        df = df.where(F.col(column) >= lit_instant(start))
    if end is not None:
        df = df.where(F.col(column) < lit_instant(end))
    return df


def raw_store(landed: DataFrame, start=None, end=None) -> DataFrame:
    """The raw store: one row per non-conflicting placed instant, value parsed.

    `actual_load_mw` is the newest text as a finite double, NULL when that text
    is NULL or junk; a later revision therefore replaces a value even with NULL.
    """
    landed = in_window(landed, start, end)
    latest = latest_revisions(landed)
    return latest.where(~F.col("conflict")).select(
        *KEY,
        parse_reading(F.col("text")).alias("actual_load_mw"),
        "area_code",
        "source",
        "source_fetched_at",
    )


def conflicting_series(latest: DataFrame) -> DataFrame:
    """Distinct series that hold at least one conflicting instant."""
    return latest.where(F.col("conflict")).select("series_id").distinct()


def conflicts_report(landed: DataFrame) -> DataFrame:
    """Conflicting instants with the distinct newest texts, sorted, NULL last."""
    latest = latest_revisions(landed).where(F.col("conflict")).select(
        *KEY, F.col("source_fetched_at").alias("fetched_at")
    )
    newest_rows = landed.join(
        latest, on=KEY, how="inner"
    ).where(F.col("source_fetched_at") == F.col("fetched_at"))
    grouped = newest_rows.groupBy(*KEY, "fetched_at").agg(
        F.array_sort(F.collect_set("actual_load_mw")).alias("texts"),
        (F.count("*") > F.count("actual_load_mw")).alias("has_null"),
    )
    values = F.when(
        F.col("has_null"), F.concat(F.col("texts"), F.array(F.lit(None).cast("string")))
    ).otherwise(F.col("texts"))
    return grouped.select(
        *KEY,
        "fetched_at",
        F.size(values).cast("int").alias("n_values"),
        values.alias("values"),
    )
