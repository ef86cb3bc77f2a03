"""Jobs over landed load readings: raw store views, hourly load, clock grid,
completeness gates and naive baselines.

Each job takes a session and the folder of landed tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.config import LOAD_FEATURES, LOOKBACK_DAYS, ZONE
from hourwise.functions.numeric import is_junk, parse_reading
from hourwise.functions.scoring import mae, mape
from hourwise.functions.timefn import (
    date_sequence,
    day_hours,
    hour_sequence,
    is_whole_hour,
    lit_date,
    local_clock,
    local_date,
    local_midnight,
    real_hours_in_day,
    utc_offset_minutes,
)
from hourwise.operators import clock as clock_ops
from hourwise.operators.features import history_slice, requests_of, warmup_days as warmup_op
from hourwise.operators.hourly import densify_hours, hour_states
from hourwise.operators.hourly import hourly_load as hourly_op
from hourwise.operators.readings import as_of, conflicts_report, in_window, raw_store
from hourwise.session import prepare, store_dir
from hourwise.sources import intake
from hourwise.sources.tables import Tables, read_landed

LAG_1D, LAG_7D, MEAN_24 = LOAD_FEATURES


def _tables(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(prepare(spark), sf_dir)


def hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unbounded hourly load of every non-conflicting series, computed once.

    Jobs read the hourly frame several times (extent, clock fold, labels), so
    it is checkpointed to the cluster's checkpoint folder: one pass over the
    raw readings, and a lost executor recomputes nothing upstream of it.
    """
    return hourly_op(_tables(spark, sf_dir).load_readings).checkpoint()


# ---------------------------------------------------------------- raw store


def ingest_load_readings(spark: SparkSession, sf_dir: str, start=None, end=None, path: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Raw store of landed readings: newest revision per instant, bad rows quarantined.

    By default the readings are the folder's `load_readings` table; `path` and
    `fmt` read landed exports instead (Parquet, CSV or JSON lines). `hourwise.sources.intake`
    says what the store and the quarantine beside it hold.
    """
    landed = _tables(spark, sf_dir).load_readings if path is None else read_landed(prepare(spark), path,
                                                                                  "load_readings", fmt)
    name = hashlib.sha1(repr((path, str(start), str(end))).encode()).hexdigest()[:12]
    root = store_dir(spark, sf_dir, f"ingest_load_readings/{name}")
    intake.take_in_readings(in_window(landed, start, end), root, "landed")
    return intake.raw_load(spark, root)


def raw_load_as_of(spark: SparkSession, sf_dir: str, as_of_time="2026-10-01T00:00:00Z") -> DataFrame:
    """The raw store as it was known at `as_of_time` (fetch time)."""
    return raw_store(as_of(_tables(spark, sf_dir).load_readings, as_of_time))


def raw_load_range_scan(spark: SparkSession, sf_dir: str, start="2026-03-01T00:00:00Z",
                        end="2026-04-01T00:00:00Z", series: list[str] | None = None) -> DataFrame:
    """Stored raw load in [start, end), each bound optional, for chosen or all series."""
    landed = _tables(spark, sf_dir).load_readings
    if series is not None:
        landed = landed.where(F.col("series_id").isin(list(series)))
    return raw_store(landed, start, end)


def reading_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Instants whose newest landed readings disagree in their text."""
    return conflicts_report(_tables(spark, sf_dir).load_readings)


def invalid_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per series, landed rows that cleaning turns missing or cannot place."""
    landed = _tables(spark, sf_dir).load_readings
    text = F.col("actual_load_mw")
    value = parse_reading(text)
    return landed.groupBy("series_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("observed_at").isNull()).alias("null_instant"),
        F.count_if(text.isNull()).alias("null_value"),
        F.count_if(is_junk(text)).alias("junk_value"),
        F.count_if(value < 0).alias("negative_value"),
    )


def local_clock_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Local wall time, local date and local midnight of every stored instant."""
    store = raw_store(_tables(spark, sf_dir).load_readings)
    d = local_date("observed_at")
    return store.select(
        "series_id",
        "observed_at",
        local_clock("observed_at").alias("local_time"),
        d.alias("local_date"),
        local_midnight(d).alias("local_midnight"),
        utc_offset_minutes("observed_at").alias("utc_offset_minutes"),
    )


# --------------------------------------------------------------- hourly load


def hourly_load(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    """Dense hourly mean of valid readings per series; gaps stay NULL."""
    return hourly_op(_tables(spark, sf_dir).load_readings, start, end)


def _hourly_per_day(hourly_df: DataFrame, zone: str = ZONE) -> DataFrame:
    """Per series and local date, hours with a non-NULL value."""
    return hourly_df.groupBy("series_id", local_date("observed_at", zone).alias("local_date")).agg(
        F.count("actual_load_mw").cast("int").alias("present_hours")
    )


def _missing_by_day(hourly_df: DataFrame, days: DataFrame) -> DataFrame:
    """For (series_id, local_date) rows: expected and missing real hours."""
    present = _hourly_per_day(hourly_df)
    return (
        days.join(present, on=["series_id", "local_date"], how="left")
        .withColumn("expected_hours", real_hours_in_day(F.col("local_date")))
        .withColumn("missing_hours", (F.col("expected_hours") - F.coalesce("present_hours", F.lit(0))).cast("int"))
    )


def incomplete_days(spark: SparkSession, sf_dir: str, start_date=dt.date(2025, 9, 1),
                    end_date=dt.date(2026, 11, 17)) -> DataFrame:
    """Local days of [start_date, end_date) on which a series lacks a value for any real hour."""
    if not start_date < end_date:
        raise ValueError("start_date must precede end_date")
    h = hourly(spark, sf_dir)
    days = h.select("series_id").distinct().select(
        "series_id", F.explode(date_sequence(lit_date(start_date), lit_date(end_date))).alias("local_date")
    )
    return _missing_by_day(h, days).where(F.col("missing_hours") > 0).select(
        "series_id", "local_date", "expected_hours", "missing_hours"
    )


def history_completeness_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each request's seven history days; name the reload window and days still missing."""
    t = _tables(spark, sf_dir)
    return history_gate(hourly_op(t.load_readings), requests_of(t.forecast_runs))


def history_gate(hourly_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Completeness of the history days of each request (series_id, forecast_date)."""
    days = requests.select(
        "series_id",
        "forecast_date",
        F.explode(date_sequence(F.date_sub("forecast_date", LOOKBACK_DAYS), F.col("forecast_date"))).alias("local_date"),
    )
    checked = _missing_by_day(hourly_df, days)
    gate = checked.groupBy("series_id", "forecast_date").agg(
        F.array_sort(F.collect_list(F.when(F.col("missing_hours") > 0, F.col("local_date")))).alias("missing")
    )
    complete = F.size("missing") == 0
    return gate.select(
        "series_id",
        "forecast_date",
        F.when(complete, F.lit("complete")).otherwise(F.lit("incomplete")).alias("status"),
        F.when(~complete, F.array_min("missing")).alias("reload_start"),
        F.when(~complete, F.col("forecast_date")).alias("reload_end"),
        F.transform("missing", lambda d: F.date_format(d, "yyyy-MM-dd")).alias("missing_days"),
    )


def actual_day_gate_frame(hourly_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Completeness of each request's own local day."""
    days = requests.select("series_id", "forecast_date", F.col("forecast_date").alias("local_date"))
    checked = _missing_by_day(hourly_df, days)
    complete = F.col("missing_hours") == 0
    return checked.select(
        "series_id",
        "forecast_date",
        "expected_hours",
        "missing_hours",
        F.when(complete, F.lit("complete")).otherwise(F.lit("incomplete")).alias("status"),
        F.when(~complete, F.col("forecast_date")).alias("reload_start"),
        F.when(~complete, F.date_add("forecast_date", 1)).alias("reload_end"),
    )


def actual_day_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Before reconciling, check each forecast day's actuals are complete."""
    t = _tables(spark, sf_dir)
    return actual_day_gate_frame(hourly_op(t.load_readings), requests_of(t.forecast_runs))


def history_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Causal seven-day history slice of each forecast request on a dense hourly grid."""
    t = _tables(spark, sf_dir)
    return history_slice(hourly_op(t.load_readings), requests_of(t.forecast_runs))


def warmup_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per series, the first and last local day that can get labeled features."""
    return warmup_op(hourly(spark, sf_dir))


# ---------------------------------------------------------------- clock grid


def clock_hour_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly load on a dense grid of 24 local labels a day; autumn 02:00 folded to its mean."""
    h = hourly(spark, sf_dir)
    return clock_ops.clock_grid(clock_ops.fold_to_clock(h), clock_ops.clock_extent(h))


def spring_gap_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill only the skipped spring label with the mean of its two neighbours."""
    filled = clock_ops.fill_spring_gap(clock_hour_fold(spark, sf_dir))
    return filled.select("series_id", "clock", "load_filled", "filled")


def lag_frame(hourly_df: DataFrame) -> DataFrame:
    """Hourly rows with their three clock-aligned load features."""
    feats = clock_ops.series_lag_features(hourly_df)
    return clock_ops.attach_by_clock(hourly_df, feats, "observed_at")


def load_lag_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily lag, weekly lag and lagged 24-label mean for every real hour."""
    return lag_frame(hourly(spark, sf_dir)).select("series_id", "observed_at", LAG_1D, LAG_7D, MEAN_24)


def same_hour_yesterday_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MAE and MAPE of the same-clock-hour-yesterday forecast per series and local day."""
    rows = lag_frame(hourly(spark, sf_dir)).where(
        F.col("actual_load_mw").isNotNull() & F.col(LAG_1D).isNotNull()
    )
    y, p = F.col("actual_load_mw"), F.col(LAG_1D)
    return rows.groupBy("series_id", local_date("observed_at").alias("local_date")).agg(
        F.count("*").cast("int").alias("hours"),
        mae(y, p).alias("mae_mw"),
        mape(y, p).alias("mape_percent"),
    )


def naive_baseline_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per series, the three naive forecasts compared on the hours where all exist."""
    rows = lag_frame(hourly(spark, sf_dir)).where(
        F.col("actual_load_mw").isNotNull() & F.col(LAG_1D).isNotNull() & F.col(LAG_7D).isNotNull()
        & F.col(MEAN_24).isNotNull()
    )
    y = F.col("actual_load_mw")
    agg = rows.groupBy("series_id").agg(
        F.count("*").alias("hours"),
        mae(y, F.col(LAG_1D)).alias("mae_lag_1d_mw"),
        mae(y, F.col(LAG_7D)).alias("mae_lag_7d_mw"),
        mae(y, F.col(MEAN_24)).alias("mae_mean_24h_mw"),
    )
    a, b, c = F.col("mae_lag_1d_mw"), F.col("mae_lag_7d_mw"), F.col("mae_mean_24h_mw")
    best = F.when((a <= b) & (a <= c), F.lit("lag_1d")).when(b <= c, F.lit("lag_7d")).otherwise(F.lit("mean_24h"))
    return agg.withColumn("best", best)


# ------------------------------------------------------------ calendar days


def local_day_horizon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each request's 23, 24 or 25 real hourly instants with clock label and index."""
    req = requests_of(_tables(spark, sf_dir).forecast_runs)
    return req.select(
        "series_id", "forecast_date", F.posexplode(day_hours(F.col("forecast_date"))).alias("hour_index", "valid_at")
    ).select("series_id", "forecast_date", "valid_at", local_clock("valid_at").alias("clock"),
             F.col("hour_index").cast("int").alias("hour_index"))


def dst_day_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clock-change days within each series' hourly range: hours expected, present, and repeated-hour values."""
    h = hourly(spark, sf_dir)
    ext = h.groupBy("series_id").agg(
        local_date(F.min("observed_at")).alias("d0"), local_date(F.max("observed_at")).alias("d1")
    )
    days = ext.select("series_id", F.explode(date_sequence(F.col("d0"), F.date_add("d1", 1))).alias("local_date"))
    days = days.withColumn("expected_hours", real_hours_in_day(F.col("local_date"))).where(
        F.col("expected_hours") != 24
    )
    clock = local_clock("observed_at")
    per_day = h.groupBy("series_id", local_date("observed_at").alias("local_date")).agg(
        F.count("actual_load_mw").cast("int").alias("present_hours"),
        F.count(F.when(F.hour(clock) == 2, F.col("actual_load_mw"))).cast("int").alias("two_oclock"),
    )
    out = days.join(per_day, on=["series_id", "local_date"], how="left")
    return out.select(
        "series_id",
        "local_date",
        "expected_hours",
        F.coalesce("present_hours", F.lit(0)).cast("int").alias("present_hours"),
        F.when(F.col("expected_hours") == 25, F.coalesce("two_oclock", F.lit(0))).cast("int").alias("repeated_hour_values"),
    )


# ------------------------------------------------------------ late data


def _instant_fetches(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("observed_at").isNotNull()).groupBy("series_id", "observed_at").agg(
        F.min("source_fetched_at").alias("first_fetch"),
        F.max("source_fetched_at").alias("last_fetch"),
        F.count_distinct("source_fetched_at").alias("fetches"),
    )


def revision_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Late first arrivals and revisions per series and local day, with their delays."""
    inst = _instant_fetches(_tables(spark, sf_dir).load_readings)
    hours = lambda a, b: (F.unix_micros(a) - F.unix_micros(b)) / F.lit(3_600_000_000.0)
    revised = F.col("fetches") > 1
    return inst.groupBy("series_id", local_date("observed_at").alias("local_date")).agg(
        F.count("*").alias("instants"),
        F.count_if(hours(F.col("first_fetch"), F.col("observed_at")) > 48).alias("late_instants"),
        F.count_if(revised).alias("revised_instants"),
        F.max(F.when(revised, hours(F.col("last_fetch"), F.col("first_fetch")))).alias("max_revision_delay_hours"),
        F.max(hours(F.col("first_fetch"), F.col("observed_at"))).alias("max_arrival_delay_hours"),
    )


def revision_impact_days(spark: SparkSession, sf_dir: str, as_of_time="2026-10-01T00:00:00Z") -> DataFrame:
    """Local days whose label or load features change between the store as of a time and now."""
    landed = _tables(spark, sf_dir).load_readings
    then = hourly_op(as_of(landed, as_of_time)).select(
        "series_id", "observed_at", F.col("actual_load_mw").alias("before"), F.lit(True).alias("in_before")
    )
    now = hourly_op(landed).select(
        "series_id", "observed_at", F.col("actual_load_mw").alias("after"), F.lit(True).alias("in_after")
    )
    both = then.join(now, on=["series_id", "observed_at"], how="full")
    changed = both.where(
        F.col("in_before").isNull() | F.col("in_after").isNull() | ~F.col("before").eqNullSafe(F.col("after"))
    ).select("series_id", local_date("observed_at").alias("d")).distinct()
    impacts = changed.select(
        "series_id",
        F.explode(
            F.array(
                F.struct(F.col("d").alias("local_date"), F.lit(True).alias("label"), F.lit(False).alias("feat")),
                *[
                    F.struct(F.date_add("d", k).alias("local_date"), F.lit(False).alias("label"), F.lit(True).alias("feat"))
                    for k in (1, 2, 7)
                ],
            )
        ).alias("x"),
    ).select("series_id", "x.*")
    return impacts.groupBy("series_id", "local_date").agg(
        F.bool_or("label").alias("label_changed"), F.bool_or("feat").alias("features_changed")
    )


def series_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One quality line per series: landing faults, conflicts, revisions and gaps."""
    landed = _tables(spark, sf_dir).load_readings
    landing = landed.groupBy("series_id").agg(
        F.count("*").alias("landed_rows"),
        F.count_if(F.col("observed_at").isNull()).alias("null_instant"),
        F.count_if(is_junk(F.col("actual_load_mw"))).alias("junk_value"),
    )
    # Instants are counted where the hourly means are made, so readings are shuffled once for both.
    states = hour_states(
        landed,
        F.count_if(F.col("first_fetch") != F.col("source_fetched_at")).alias("revised_instants"),
        F.count("*").alias("stored_instants"),
        F.count_if("conflict").alias("conflicts"),
    ).checkpoint()
    inst = states.groupBy("series_id").agg(*[F.sum(c).alias(c) for c in ("revised_instants", "stored_instants", "conflicts")])
    h = densify_hours(states).checkpoint()
    hourly_stats = h.groupBy("series_id").agg(
        F.count("*").alias("hours"), F.count_if(F.col("actual_load_mw").isNull()).alias("missing_hours")
    )
    ext = h.groupBy("series_id").agg(
        local_date(F.min("observed_at")).alias("d0"), local_date(F.max("observed_at")).alias("d1")
    )
    days = ext.select("series_id", F.explode(date_sequence(F.col("d0"), F.date_add("d1", 1))).alias("local_date"))
    incomplete = (
        _missing_by_day(h, days)
        .groupBy("series_id")
        .agg(F.count_if(F.col("missing_hours") > 0).alias("incomplete_days"))
    )
    out = (
        landing.join(inst, "series_id", "left")
        .join(hourly_stats, "series_id", "left")
        .join(incomplete, "series_id", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "series_id",
        "landed_rows",
        "null_instant",
        "junk_value",
        F.coalesce("conflicts", zero).alias("conflicts"),
        F.coalesce("revised_instants", zero).alias("revised_instants"),
        F.coalesce("stored_instants", zero).alias("stored_instants"),
        F.coalesce("hours", zero).alias("hours"),
        F.coalesce("missing_hours", zero).alias("missing_hours"),
        F.coalesce("incomplete_days", zero).alias("incomplete_days"),
        F.when(F.coalesce("conflicts", zero) > 0, F.lit("excluded")).otherwise(F.lit("ok")).alias("status"),
    )


__all__ = [name for name in dir() if not name.startswith("_")]
