"""Jobs that write stored tables and return them as read back.

Tables live under a store folder per input (see `hourwise.session.store_dir`).
Versioned tables replace only their version's partition; keyed tables are
append-only batch logs whose batch names come from the content written, so
every job here can be rerun or resumed after a failure without losing rows.

Forecast jobs keep runs, values and metrics in the store that `store_name`
names. Jobs given one name work on each other's rows: a daily forecast can be
reconciled, and a reconciled run is no longer pending. By default each job has its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.config import CHUNK_DAYS, FEATURE_VERSION, LABEL, LOOKBACK_DAYS, PROCESSING_VERSION, WEATHER_FIELDS
from hourwise.functions.timefn import date_sequence, lit_date, lit_instant, local_date, local_midnight
from hourwise.operators import calendar as cal_ops
from hourwise.operators import runs as run_ops
from hourwise.operators.features import FEATURE_COLUMNS
from hourwise.operators.hourly import hourly_load as hourly_op
from hourwise.operators.readings import latest_revisions
from hourwise.plans.features import labeled_frame, weather_store_of
from hourwise.plans.forecasts import TODAY, oldest_pending_runs
from hourwise.plans.load import actual_day_gate_frame
from hourwise.session import prepare, store_dir
from hourwise.sources import store
from hourwise.sources.tables import DAILY_METRICS, FORECAST_RUNS, FORECAST_VALUES, LOAD_READINGS, Tables

HOURLY_LOAD_TABLE = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("actual_load_mw", T.DoubleType()),
        T.StructField("valid_readings", T.IntegerType()),
        T.StructField("processing_version", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
HOURLY_WEATHER_TABLE = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("apparent_temperature", T.DoubleType()),
        T.StructField("dew_point_2m", T.DoubleType()),
        T.StructField("processing_version", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
_SMALL = ("hour", "day_of_week", "month", "weekend", "is_holiday")
FEATURE_TABLE = T.StructType(
    [T.StructField("series_id", T.StringType()), T.StructField("valid_at", T.TimestampType())]
    + [
        T.StructField(c, T.ShortType() if c in _SMALL else T.StringType() if c == "holiday_name" else T.DoubleType())
        for c in FEATURE_COLUMNS[2:]
    ]
    + [T.StructField(LABEL, T.DoubleType()), T.StructField("feature_version", T.StringType())]
)
VALUES_WITH_ACTUALS = T.StructType(
    list(FORECAST_VALUES.fields)
    + [T.StructField("actual_load_mw", T.DoubleType()), T.StructField("actual_observed_at", T.TimestampType())]
)
RAW_STORE = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_fetched_at", T.TimestampType()),
    ]
)


def _tables(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(prepare(spark), sf_dir)


def warehouse(spark: SparkSession, sf_dir: str, table: str) -> str:
    return f"{store_dir(spark, sf_dir, 'warehouse')}/{table}"


# ------------------------------------------------------- versioned tables


def write_hourly_load(spark: SparkSession, sf_dir: str, processing_version: str = PROCESSING_VERSION) -> str:
    path = warehouse(spark, sf_dir, "hourly_load_observations")
    rows = hourly_op(_tables(spark, sf_dir).load_readings).select(
        "series_id", "observed_at", "actual_load_mw", "valid_readings",
        F.lit(processing_version).alias("processing_version"), F.current_timestamp().alias("processed_at"),
    )
    store.write_version(rows, path, "processing_version", processing_version)
    return path


def materialize_hourly_load(spark: SparkSession, sf_dir: str, processing_version: str = PROCESSING_VERSION) -> DataFrame:
    """Write the versioned hourly load table and return that version as read back."""
    path = write_hourly_load(spark, sf_dir, processing_version)
    return store.read_version(spark, path, HOURLY_LOAD_TABLE, "processing_version", processing_version)


def write_hourly_weather(spark: SparkSession, sf_dir: str, processing_version: str = PROCESSING_VERSION) -> str:
    path = warehouse(spark, sf_dir, "hourly_weather_observations")
    rows = weather_store_of(_tables(spark, sf_dir)).select(
        "series_id", "observed_at", *WEATHER_FIELDS,
        F.lit(processing_version).alias("processing_version"), F.current_timestamp().alias("processed_at"),
    )
    store.write_version(rows, path, "processing_version", processing_version)
    return path


def materialize_hourly_weather(spark: SparkSession, sf_dir: str,
                               processing_version: str = PROCESSING_VERSION) -> DataFrame:
    """Write the versioned hourly weather table (never resampled) and return that version."""
    path = write_hourly_weather(spark, sf_dir, processing_version)
    return store.read_version(spark, path, HOURLY_WEATHER_TABLE, "processing_version", processing_version)


def write_features(spark: SparkSession, sf_dir: str, feature_version: str = FEATURE_VERSION) -> str:
    """Materialize hourly load, hourly weather, then features of `feature_version`.

    Features are built from the hourly tables as read back, so the stored
    features always agree with the stored hourly tables.
    """
    t = _tables(spark, sf_dir)
    load_path = write_hourly_load(spark, sf_dir, PROCESSING_VERSION)
    weather_path = write_hourly_weather(spark, sf_dir, PROCESSING_VERSION)
    hourly = store.read_version(spark, load_path, HOURLY_LOAD_TABLE, "processing_version", PROCESSING_VERSION)
    weather = store.read_version(spark, weather_path, HOURLY_WEATHER_TABLE, "processing_version", PROCESSING_VERSION)
    from hourwise.operators.features import labeled_features as build

    feats = build(hourly, t.holiday_calendar, weather).withColumn("feature_version", F.lit(feature_version))
    path = warehouse(spark, sf_dir, "model_features")
    store.write_version(feats, path, "feature_version", feature_version)
    return path


def materialize_model_features(spark: SparkSession, sf_dir: str, feature_version: str = FEATURE_VERSION) -> DataFrame:
    """Materialize hourly load, hourly weather and labeled features; return the features as read back."""
    path = write_features(spark, sf_dir, feature_version)
    return store.read_version(spark, path, FEATURE_TABLE, "feature_version", feature_version)


def versioned_feature_scan(spark: SparkSession, sf_dir: str, feature_version: str = FEATURE_VERSION) -> DataFrame:
    """One feature version of the materialized table, categories cast to their vocabularies."""
    path = warehouse(spark, sf_dir, "model_features")
    if feature_version == FEATURE_VERSION and not store.path_exists(spark, f"{path}/feature_version={feature_version}"):
        write_features(spark, sf_dir, feature_version)
    rows = store.read_version(spark, path, FEATURE_TABLE, "feature_version", feature_version)
    cast = cal_ops.cast_categories(rows, _tables(spark, sf_dir).holiday_calendar)
    return cast.select("series_id", "valid_at", "feature_version", *FEATURE_COLUMNS[2:], LABEL)


# ---------------------------------------------------------- keyed upserts


def _values_store(spark: SparkSession, sf_dir: str, job: str) -> str:
    """Forecast-value log of a job, seeded once from the landed values (actuals unknown)."""
    path = f"{store_dir(spark, sf_dir, job)}/forecast_values"
    base = _tables(spark, sf_dir).forecast_values.select(
        *FORECAST_VALUES.fieldNames(),
        F.lit(None).cast("double").alias("actual_load_mw"),
        F.lit(None).cast("timestamp").alias("actual_observed_at"),
    )
    store.seed_once(spark, path, base)
    return path


def _metrics_store(spark: SparkSession, sf_dir: str, job: str) -> str:
    path = f"{store_dir(spark, sf_dir, job)}/forecast_daily_metrics"
    store.seed_once(spark, path, _tables(spark, sf_dir).daily_metrics)
    return path


REQUIRED_UPDATE = ["point_forecast_mw", "q10_forecast_mw", "q50_forecast_mw", "q90_forecast_mw"]


def upsert_values(spark: SparkSession, path: str, update: DataFrame, batch: str) -> None:
    """Keyed upsert on (run_id, valid_at) touching only the columns `update` carries."""
    missing = [c for c in REQUIRED_UPDATE if c not in update.columns]
    if missing:
        raise ValueError(f"forecast update lacks required columns {missing}")
    supplied = [c for c in update.columns if c not in ("run_id", "valid_at")]
    full = update.select(
        *[F.col(c) if c in update.columns else F.lit(None).cast(f.dataType).alias(c)
          for c, f in zip(VALUES_WITH_ACTUALS.fieldNames(), VALUES_WITH_ACTUALS.fields)]
    )
    store.append_batch(full, path, batch, columns=supplied)


def upsert_metrics(spark: SparkSession, path: str, rows: DataFrame, batch: str) -> None:
    """Keyed upsert on (run_id, valid_date): a new row replaces every metric column."""
    full = rows.select(*[c for c in DAILY_METRICS.fieldNames() if c != "computed_at"],
                       F.current_timestamp().alias("computed_at"))
    store.append_batch(full, path, batch)


def _date_key(d) -> str:
    return str(d if not isinstance(d, str) else dt.date.fromisoformat(d))


def upsert_forecast_actuals(spark: SparkSession, sf_dir: str, forecast_date=dt.date(2026, 10, 25)) -> DataFrame:
    """Write actuals of runs dated `forecast_date` into stored values; return the whole table."""
    t = _tables(spark, sf_dir)
    path = _values_store(spark, sf_dir, "upsert_forecast_actuals")
    runs = t.forecast_runs.where(F.col("forecast_date") == lit_date(forecast_date))
    attached = run_ops.attach_actuals(t.forecast_values.join(runs.select("run_id"), "run_id", "left_semi"),
                                      runs, hourly_op(t.load_readings))
    update = attached.select("run_id", "valid_at", *REQUIRED_UPDATE, "actual_load_mw", "actual_observed_at")
    upsert_values(spark, path, update, f"actuals-{_date_key(forecast_date)}")
    return store.read_latest(spark, path, VALUES_WITH_ACTUALS, ["run_id", "valid_at"])


def upsert_daily_metrics(spark: SparkSession, sf_dir: str, forecast_date=dt.date(2026, 10, 15)) -> DataFrame:
    """Upsert fresh scorecards of runs dated `forecast_date`; return the metrics table."""
    t = _tables(spark, sf_dir)
    path = _metrics_store(spark, sf_dir, "upsert_daily_metrics")
    runs = t.forecast_runs.where(F.col("forecast_date") == lit_date(forecast_date))
    values = t.forecast_values.join(runs.select("run_id"), "run_id", "left_semi")
    attached = run_ops.attach_actuals(values, runs, hourly_op(t.load_readings))
    upsert_metrics(spark, path, run_ops.scorecards(attached), f"scores-{_date_key(forecast_date)}")
    return store.read_latest(spark, path, DAILY_METRICS, ["run_id", "valid_date"])


def known_runs(spark: SparkSession, sf_dir: str, store_name: str) -> DataFrame:
    """Landed runs and those registered in the named store."""
    path = f"{store_dir(spark, sf_dir, store_name)}/forecast_runs"
    return store.with_added(_tables(spark, sf_dir).forecast_runs, path, FORECAST_RUNS, ["run_id"])


def known_values(spark: SparkSession, sf_dir: str, store_name: str) -> DataFrame:
    """Landed forecast values and those of runs scored into the named store."""
    path = f"{store_dir(spark, sf_dir, store_name)}/forecast_values"
    return store.with_added(_tables(spark, sf_dir).forecast_values, path, FORECAST_VALUES, ["run_id", "valid_at"])


def known_metrics(spark: SparkSession, sf_dir: str, store_name: str) -> DataFrame:
    """Landed daily metrics and those reconciled into the named store."""
    path = f"{store_dir(spark, sf_dir, store_name)}/forecast_daily_metrics"
    return store.with_added(_tables(spark, sf_dir).daily_metrics, path, DAILY_METRICS, ["run_id", "valid_date"])


# ------------------------------------------------------------ reconcile


def reconcile_runs(spark: SparkSession, sf_dir: str, chosen: DataFrame, store_name: str) -> DataFrame:
    """Reconcile chosen runs (series_id, run_id, forecast_date): gate, score, store actuals and metrics."""
    chosen = chosen.checkpoint()
    batch = f"reconciled-{store.content_key(chosen, 'run_id')}"
    hourly = hourly_op(_tables(spark, sf_dir).load_readings).checkpoint()
    gate = actual_day_gate_frame(hourly, chosen.select("series_id", "forecast_date").distinct()).select(
        "series_id", "forecast_date", "status"
    ).withColumnRenamed("status", "gate")
    values = known_values(spark, sf_dir, store_name).join(chosen.select("run_id"), "run_id", "left_semi")
    has_values = values.select("run_id").distinct().withColumn("has_values", F.lit(True))
    runs = known_runs(spark, sf_dir, store_name).join(chosen.select("run_id"), "run_id", "left_semi")
    attached = run_ops.attach_actuals(values, runs, hourly).checkpoint()
    scores = run_ops.scorecards(attached)
    status = (
        F.when(F.col("gate") == "incomplete", F.lit("incomplete_actuals"))
        .when(F.col("has_values").isNull(), F.lit("no_values"))
        .otherwise(F.lit("reconciled"))
    )
    decided = (
        chosen.join(gate, ["series_id", "forecast_date"], "left")
        .join(has_values, "run_id", "left")
        .withColumn("status", status)
    )
    decided = decided.checkpoint()
    reconciled = decided.where(F.col("status") == "reconciled").select("run_id")
    update = attached.join(reconciled, "run_id", "left_semi").select(
        "run_id", "valid_at", *REQUIRED_UPDATE, "actual_load_mw", "actual_observed_at"
    )
    upsert_values(spark, _values_store(spark, sf_dir, store_name), update, batch)
    fresh = scores.join(reconciled, "run_id", "left_semi")
    upsert_metrics(spark, _metrics_store(spark, sf_dir, store_name), fresh, batch)
    metrics = [c for c in run_ops.METRIC_COLUMNS]
    out = decided.join(scores, decided["run_id"] == scores["run_id"], "left").select(
        decided["series_id"], decided["run_id"], decided["forecast_date"].alias("valid_date"), "status",
        *[F.when(F.col("status") == "reconciled", scores[c]).alias(c) for c in metrics],
    )
    return out


def reconcile_forecasts(spark: SparkSession, sf_dir: str, forecast_date=dt.date(2026, 10, 15),
                        model_version: str | None = None, store_name: str = "reconcile_forecasts") -> DataFrame:
    """Reconcile each series' newest run of a named local date."""
    runs = known_runs(spark, sf_dir, store_name).where(F.col("forecast_date") == lit_date(forecast_date))
    if model_version is not None:
        runs = runs.where(F.col("model_version") == F.lit(model_version))
    if runs.limit(1).count() == 0:
        raise ValueError(f"no forecast run for {forecast_date}")
    chosen = run_ops.newest_runs(runs, keys=("series_id",)).select("series_id", "run_id", "forecast_date")
    return reconcile_runs(spark, sf_dir, chosen, store_name)


def reconcile_oldest_pending(spark: SparkSession, sf_dir: str, today=TODAY, model_version: str | None = None,
                             store_name: str = "reconcile_oldest_pending") -> DataFrame:
    """Per series, reconcile the oldest pending run before today; nothing pending is a no-op.

    Runs reconciled by an earlier call on the same store are done, so the next call takes the next date.
    """
    runs, metrics = known_runs(spark, sf_dir, store_name), known_metrics(spark, sf_dir, store_name)
    chosen = oldest_pending_runs(runs, metrics, today, model_version).select("series_id", "run_id", "forecast_date")
    return reconcile_runs(spark, sf_dir, chosen, store_name)


# ------------------------------------------------------------------ runs


def new_run_id(series: F.Column, model_version: str, forecast_date, issued_at) -> F.Column:
    """UUID-formatted id from sha2 of (series, model, date, issue time), computed per row.

    Date and issue time are values or columns.
    """
    date, issued = (x.cast("string") if isinstance(x, F.Column) else F.lit(str(x)) for x in (forecast_date, issued_at))
    h = F.sha2(F.concat_ws("|", series, F.lit(model_version), date, issued), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def get_or_create_runs(spark: SparkSession, sf_dir: str, forecast_date=dt.date(2026, 11, 15),
                       model_version: str = "gbq-2026.09.15-r4",
                       issued_at="2026-11-14T06:00:00Z", series: DataFrame | None = None,
                       store_name: str = "get_or_create_runs") -> DataFrame:
    """Reuse each series' newest run of a model and date, or register a new one.

    Covers the catalog's series, or those in `series` (series_id).
    """
    t = _tables(spark, sf_dir)
    path = f"{store_dir(spark, sf_dir, store_name)}/forecast_runs"
    store.seed_once(spark, path, t.forecast_runs)
    existing = store.read_latest(spark, path, FORECAST_RUNS, ["run_id"])
    matching = existing.where(
        (F.col("forecast_date") == lit_date(forecast_date)) & (F.col("model_version") == F.lit(model_version))
    )
    reuse = run_ops.newest_runs(matching, keys=("series_id",)).select(
        "series_id", "run_id", F.lit(False).alias("created"), "issued_at", "horizon_start", "horizon_end"
    )
    series = (t.series_catalog if series is None else series).select("series_id").distinct()
    reuse = reuse.join(series, "series_id", "left_semi").checkpoint()
    fresh = series.join(reuse.select("series_id"), "series_id", "left_anti").select(
        "series_id",
        new_run_id(F.col("series_id"), model_version, forecast_date, issued_at).alias("run_id"),
        F.lit(True).alias("created"),
        lit_instant(issued_at).alias("issued_at"),
        local_midnight(lit_date(forecast_date)).alias("horizon_start"),
        local_midnight(F.date_add(lit_date(forecast_date), 1)).alias("horizon_end"),
    )
    fresh = fresh.checkpoint()
    created = fresh.select(
        "run_id", "series_id", F.lit(model_version).alias("model_version"),
        lit_date(forecast_date).alias("forecast_date"), "issued_at", "horizon_start", "horizon_end",
    )
    store.append_batch(created, path, f"runs-{store.content_key(created, 'run_id')}")
    return reuse.unionByName(fresh)


# ---------------------------------------------------------------- backfill


def backfill_load(spark: SparkSession, sf_dir: str, train_start=dt.date(2025, 9, 1),
                  test_end=dt.date(2026, 9, 16), lookback_days: int = LOOKBACK_DAYS,
                  chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Backfill the raw store in 14-local-day chunks; stored rows per series and chunk."""
    if isinstance(train_start, str):
        train_start = dt.date.fromisoformat(train_start)
    if isinstance(test_end, str):
        test_end = dt.date.fromisoformat(test_end)
    if not train_start < test_end:
        raise ValueError("train_start must precede test_end")
    t = _tables(spark, sf_dir)
    d0 = train_start - dt.timedelta(days=lookback_days)
    lo, hi = local_midnight(lit_date(d0)), local_midnight(lit_date(test_end))
    landed = t.load_readings.where((F.col("observed_at") >= lo) & (F.col("observed_at") < hi))
    latest = latest_revisions(landed).where(~F.col("conflict"))
    chunk_of = F.date_add(lit_date(d0), (F.floor(F.datediff(local_date("observed_at"), lit_date(d0)) / chunk_days) * chunk_days).cast("int"))
    stored = latest.withColumn("chunk_start", chunk_of)
    path = f"{store_dir(spark, sf_dir, 'backfill_load')}/raw_load_observations"
    (
        stored.select(*RAW_STORE.fieldNames(), F.date_format("chunk_start", "yyyy-MM-dd").alias(store.BATCH),
                      F.array(*[F.lit(c) for c in RAW_STORE.fieldNames()[2:]]).alias(store.SUPPLIED),
                      F.coalesce(F.unix_micros("source_fetched_at"), F.lit(0)).alias(store.SEQ))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(store.BATCH).parquet(path)
    )
    # Chunks of other windows may be stored too; the newest fetch of an instant counts, once.
    raw = store.read_latest(spark, path, RAW_STORE, ["series_id", "observed_at"])
    raw = raw.where((F.col("observed_at") >= lo) & (F.col("observed_at") < hi))
    counted = raw.withColumn("chunk_start", chunk_of).groupBy("series_id", "chunk_start").agg(
        F.count("*").alias("stored_rows")
    )
    starts = F.sequence(lit_date(d0), lit_date(test_end - dt.timedelta(days=1)), F.expr(f"INTERVAL {chunk_days} DAYS"))
    spine = landed.select("series_id").distinct().select(
        "series_id", F.explode(starts).alias("chunk_start")
    ).withColumn("chunk_end", F.least(F.date_add("chunk_start", chunk_days), lit_date(test_end)))
    return spine.join(counted, ["series_id", "chunk_start"], "left").select(
        "series_id", "chunk_start", "chunk_end", F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows")
    )


# --------------------------------------------------------------- streaming


def streaming_load_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream landed readings into the raw log and keep hourly load current; return it."""
    from hourwise.streaming.ingest import streaming_load_ingest as run

    return run(prepare(spark), sf_dir, store_dir(spark, sf_dir, "streaming_load_ingest"))


def streaming_weather_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream weather payloads into the fixed-lead weather store; return it."""
    from hourwise.streaming.ingest import streaming_weather_ingest as run

    return run(prepare(spark), sf_dir, store_dir(spark, sf_dir, "streaming_weather_ingest"))


def streaming_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream readings and reconcile each newest run once its day is complete; return the metrics."""
    from hourwise.streaming.ingest import streaming_reconcile as run

    return run(prepare(spark), sf_dir, store_dir(spark, sf_dir, "streaming_reconcile"))
