"""Jobs over stored forecast runs and values: selection, actuals, scorecards,
conformal widening, the rival comparison and the dashboard views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.config import INTERVAL_COVERAGE
from hourwise.functions.numeric import finite_or_null, is_finite
from hourwise.functions.scoring import mae, mape
from hourwise.functions.timefn import hour_sequence, lit_date, local_date, one_hour
from hourwise.operators import runs as run_ops
from hourwise.operators.hourly import hourly_load as hourly_op
from hourwise.session import prepare
from hourwise.sources.tables import Tables

# Defaults of the dated jobs: "today" for the dashboard and the pending-run
# search, the calibration window of the stored intervals, and a sample date.
TODAY = dt.date(2026, 11, 15)
CAL_START, CAL_END = dt.date(2026, 8, 1), dt.date(2026, 10, 1)
SAMPLE_DATE = dt.date(2026, 10, 25)
RANGES = {"today": (0, 0), "yesterday": (1, 1), "7": (6, 0), "30": (29, 0), "90": (89, 0), "all": None}


def _tables(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(prepare(spark), sf_dir)


def _with_actuals(t: Tables) -> DataFrame:
    return run_ops.attach_actuals(t.forecast_values, t.forecast_runs, hourly_op(t.load_readings))


# ------------------------------------------------------------ run selection


def newest_run_per_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per series and forecast date, the newest run and how many runs that date has."""
    best = run_ops.newest_runs(_tables(spark, sf_dir).forecast_runs)
    return best.select("series_id", "forecast_date", "run_id", "issued_at", "model_version", "runs")


def recent_runs(spark: SparkSession, sf_dir: str, n: int = 365) -> DataFrame:
    """Per series its n most recently issued runs, ranked from 1."""
    ranked = run_ops.recent_runs(_tables(spark, sf_dir).forecast_runs, n)
    return ranked.select("series_id", "rank", "run_id", "forecast_date", "issued_at", "model_version")


def latest_run_for_date(spark: SparkSession, sf_dir: str, forecast_date=SAMPLE_DATE,
                        model_version: str | None = None) -> DataFrame:
    """Per series, the newest run of one forecast date, optionally of one model version."""
    runs = _tables(spark, sf_dir).forecast_runs.where(F.col("forecast_date") == lit_date(forecast_date))
    if model_version is not None:
        runs = runs.where(F.col("model_version") == F.lit(model_version))
    best = run_ops.newest_runs(runs, keys=("series_id",))
    return best.select("series_id", "run_id", "model_version", "issued_at", "horizon_start", "horizon_end")


def oldest_pending_runs(runs: DataFrame, metrics: DataFrame, before_date, model_version: str | None = None) -> DataFrame:
    """Per series the oldest forecast date whose newest run has no stored metrics."""
    runs = runs.where(F.col("forecast_date") < lit_date(before_date))
    if model_version is not None:
        runs = runs.where(F.col("model_version") == F.lit(model_version))
    newest = run_ops.newest_runs(runs)
    pending = newest.join(metrics.select("run_id"), on="run_id", how="left_anti")
    oldest = pending.groupBy("series_id").agg(
        F.min_by(F.struct("run_id", "forecast_date", "issued_at", "model_version"), F.col("forecast_date")).alias("r")
    )
    return oldest.select("series_id", "r.run_id", "r.forecast_date", "r.issued_at", "r.model_version")


def oldest_unreconciled_run(spark: SparkSession, sf_dir: str, before_date=TODAY,
                            model_version: str | None = None) -> DataFrame:
    """Per series, the oldest forecast date whose newest run has no daily metrics yet."""
    t = _tables(spark, sf_dir)
    return oldest_pending_runs(t.forecast_runs, t.daily_metrics, before_date, model_version)


def latest_model_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The newest registered model bundle (trained_at, then model_version)."""
    mv = _tables(spark, sf_dir).model_versions
    cols = ["model_version", "trained_at", "artifact_uri", "training_start", "training_end"]
    best = mv.agg(F.max_by(F.struct(*cols), F.struct("trained_at", "model_version")).alias("m"))
    return best.where(F.col("m").isNotNull()).select(*[F.col(f"m.{c}").alias(c) for c in cols])


def run_values_ordered(spark: SparkSession, sf_dir: str, run_id: str | None = None) -> DataFrame:
    """All values of one run in valid-time order; by default the most recently issued run."""
    t = _tables(spark, sf_dir)
    values = t.forecast_values
    if run_id is not None:
        chosen = values.where(F.col("run_id") == F.lit(run_id))
    else:
        headline = t.forecast_runs.agg(F.max_by("run_id", F.struct("issued_at", "run_id")).alias("run_id"))
        chosen = values.join(headline, on="run_id", how="left_semi")
    return chosen.select(*run_ops.VALUE_COLUMNS).orderBy("valid_at")


def model_registry_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registry against the runs that use it: unregistered versions, artifacts, rounds, dates."""
    t = _tables(spark, sf_dir)
    used = t.forecast_runs.groupBy("model_version").agg(F.count("*").alias("runs"))
    reg = t.model_versions.select(
        "model_version",
        F.lit(True).alias("registered"),
        F.col("artifact_uri").isNotNull().alias("has_artifact"),
        F.coalesce(
            F.col("training_rounds").isNotNull()
            & (F.col("training_rounds.point") > 0)
            & (F.col("training_rounds.q10") > 0)
            & (F.col("training_rounds.q50") > 0)
            & (F.col("training_rounds.q90") > 0),
            F.lit(False),
        ).alias("rounds_complete"),
        (F.col("training_start").isNotNull() & F.col("training_end").isNotNull()).alias("has_training_dates"),
    )
    both = reg.join(used, on="model_version", how="full")
    no = F.lit(False)
    return both.select(
        "model_version",
        F.coalesce("registered", no).alias("registered"),
        F.coalesce("runs", F.lit(0).cast("long")).alias("runs"),
        F.coalesce("has_artifact", no).alias("has_artifact"),
        F.coalesce("rounds_complete", no).alias("rounds_complete"),
        F.coalesce("has_training_dates", no).alias("has_training_dates"),
    )


# ------------------------------------------------------- actuals and scores


def attach_actuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored forecast value with the measured hourly load and when it was observed."""
    joined = _with_actuals(_tables(spark, sf_dir))
    return joined.select(*run_ops.VALUE_COLUMNS, "actual_load_mw", "actual_observed_at")


def daily_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily scorecard of every stored run against actuals."""
    return run_ops.scorecards(_with_actuals(_tables(spark, sf_dir)))


def forecast_error_summary(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    """Accuracy per series and model version over every hour of the newest runs."""
    t = _tables(spark, sf_dir)
    newest = run_ops.in_date_window(run_ops.newest_runs(t.forecast_runs), "forecast_date", start, end)
    rows = _with_actuals(t).join(newest.select("run_id", "model_version"), on="run_id", how="inner")
    return rows.groupBy("series_id", "model_version").agg(*run_ops.accuracy_aggs("rows", "long"))


def _calibration(t: Tables, cal_start, cal_end) -> DataFrame:
    return run_ops.calibration_rows(_with_actuals(t), run_ops.newest_runs(t.forecast_runs), cal_start, cal_end)


def conformal_adjustment(spark: SparkSession, sf_dir: str, cal_start=CAL_START, cal_end=CAL_END,
                         coverage: float = INTERVAL_COVERAGE) -> DataFrame:
    """Per series, the conformal widening of stored q10..q90 to the target coverage."""
    cal = _calibration(_tables(spark, sf_dir), cal_start, cal_end)
    return run_ops.conformal_adjustments(cal, coverage).select(
        "series_id", "n", "adjustment", "coverage_before", "coverage_after"
    )


def approx_conformal_adjustment(spark: SparkSession, sf_dir: str, cal_start=CAL_START, cal_end=CAL_END,
                                coverage: float = INTERVAL_COVERAGE) -> DataFrame:
    """Sketch-based conformal widening for very large calibration sets."""
    cal = _calibration(_tables(spark, sf_dir), cal_start, cal_end)
    return run_ops.approx_conformal_adjustments(cal, coverage).select("series_id", "n", "adjustment", "coverage_after")


def calibrated_intervals(spark: SparkSession, sf_dir: str, cal_start=CAL_START, cal_end=CAL_END,
                         coverage: float = INTERVAL_COVERAGE) -> DataFrame:
    """Stored intervals of runs dated from cal_end on, widened by the frozen per-series adjustment."""
    t = _tables(spark, sf_dir)
    adj = run_ops.conformal_adjustments(_calibration(t, cal_start, cal_end), coverage).select("series_id", "adjustment")
    later = t.forecast_runs.where(F.col("forecast_date") >= lit_date(cal_end)).select("run_id", "series_id")
    rows = t.forecast_values.join(later, on="run_id", how="inner").join(adj, on="series_id", how="left")
    return rows.select(
        "run_id",
        "valid_at",
        "point_forecast_mw",
        "q50_forecast_mw",
        (F.col("q10_forecast_mw") - F.col("adjustment")).alias("lower_mw"),
        (F.col("q90_forecast_mw") + F.col("adjustment")).alias("upper_mw"),
    )


# ------------------------------------------------------------ rival forecast


def operator_hourly(rival: DataFrame) -> DataFrame:
    """Hourly mean of the operator's newest published quarter-hour values, per series."""
    # Compared as published: a missing value and one that isn't a number differ.
    value = F.col("forecast_mw")
    present = value.isNotNull().cast("int")
    newest = rival.groupBy("series_id", "valid_at").agg(
        F.max(F.struct(F.unix_micros("published_at").alias("f"), present.alias("p"), value.alias("v"))).alias("hi"),
        F.min(F.struct((-F.unix_micros("published_at")).alias("f"), present.alias("p"), value.alias("v"))).alias("lo"),
    )
    conflict = (F.col("hi.p") != F.col("lo.p")) | F.coalesce(F.col("hi.v") != F.col("lo.v"), F.lit(False))
    flagged = newest.select("series_id", "valid_at", finite_or_null(F.col("hi.v")).alias("forecast_mw"), conflict.alias("conflict"))
    bad = flagged.where("conflict").select("series_id").distinct()
    kept = flagged.join(bad, on="series_id", how="left_anti")
    hours = kept.groupBy("series_id", F.date_trunc("hour", "valid_at").alias("valid_at")).agg(
        F.avg("forecast_mw").alias("forecast_mw"), F.count("forecast_mw").cast("int").alias("n_values")
    )
    ext = hours.groupBy("series_id").agg(F.min("valid_at").alias("a"), (F.max("valid_at") + one_hour()).alias("b"))
    spine = ext.select("series_id", F.explode(hour_sequence(F.col("a"), F.col("b"))).alias("valid_at"))
    return spine.join(hours, on=["series_id", "valid_at"], how="left").select(
        "series_id", "valid_at", "forecast_mw", F.coalesce("n_values", F.lit(0)).cast("int").alias("n_values")
    )


def operator_forecast_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly means of the grid operator's latest published forecast per series."""
    return operator_hourly(_tables(spark, sf_dir).operator_forecasts)


def operator_comparison(spark: SparkSession, sf_dir: str, start=dt.date(2026, 7, 1),
                        end=dt.date(2026, 9, 16)) -> DataFrame:
    """Our point forecasts against the operator's on shared hours of a local test window."""
    t = _tables(spark, sf_dir)
    newest = run_ops.newest_runs(t.forecast_runs).select("run_id", "series_id")
    ours = t.forecast_values.join(newest, on="run_id", how="inner").select(
        "series_id", "valid_at", F.col("point_forecast_mw").alias("ours")
    )
    actual = hourly_op(t.load_readings).select(
        "series_id", F.col("observed_at").alias("valid_at"), F.col("actual_load_mw").alias("actual")
    )
    rival = operator_hourly(t.operator_forecasts).select("series_id", "valid_at", F.col("forecast_mw").alias("rival"))
    shared = (
        ours.join(actual, on=["series_id", "valid_at"], how="inner")
        .join(rival, on=["series_id", "valid_at"], how="inner")
        .where(F.col("ours").isNotNull() & F.col("actual").isNotNull() & F.col("rival").isNotNull())
    )
    d = local_date("valid_at")
    shared = shared.where((d >= lit_date(start)) & (d < lit_date(end)))
    y = F.col("actual")
    agg = shared.groupBy("series_id").agg(
        F.count("*").alias("rows"),
        mae(y, F.col("ours")).alias("our_mae_mw"),
        mape(y, F.col("ours")).alias("our_mape_percent"),
        mae(y, F.col("rival")).alias("rival_mae_mw"),
        mape(y, F.col("rival")).alias("rival_mape_percent"),
    )
    return agg.select(
        "series_id", "rows", "our_mae_mw", "our_mape_percent", "rival_mae_mw", "rival_mape_percent",
        (F.col("rival_mape_percent") - F.col("our_mape_percent")).alias("mape_gain_percent"),
    )


def rival_intervals(quantiles: DataFrame, hourly: DataFrame, start=None, end=None) -> DataFrame:
    """Coverage and mean width of the operator's newest published q10 to q90 interval, per series.

    A series with an instant whose newest rows disagree in any quantile gives no row. `start` and `end` bound the local date.
    """
    levels = ["q10_mw", "q50_mw", "q90_mw"]
    published = quantiles.groupBy("series_id", "valid_at", *levels).agg(F.max("published_at").alias("at"))
    newest = Window.partitionBy("series_id", "valid_at").orderBy(F.desc("at"))
    last = published.withColumn("place", F.rank().over(newest)).where("place = 1")
    disputed = last.groupBy("series_id", "valid_at").count().where("count > 1").select("series_id").distinct()
    kept = run_ops.in_date_window(last.withColumn("local_date", local_date("valid_at")), "local_date", start, end)
    actual = hourly.select("series_id", F.col("observed_at").alias("valid_at"), F.col("actual_load_mw").alias("y"))
    lo, hi = F.col("q10_mw"), F.col("q90_mw")
    rows = kept.join(disputed, "series_id", "left_anti").join(actual, ["series_id", "valid_at"]).where(
        F.col("y").isNotNull() & is_finite(lo) & is_finite(hi)
    )
    return rows.groupBy("series_id").agg(
        F.count("*").alias("rows"), F.avg(F.col("y").between(lo, hi).cast("double")).alias("coverage"), F.avg(hi - lo).alias("mean_width_mw")
    )


def operator_rival_intervals(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    """How often the actual load falls inside the grid operator's published interval, and how wide that is."""
    t = _tables(spark, sf_dir)
    return rival_intervals(t.operator_quantiles, hourly_op(t.load_readings), start, end)


# ------------------------------------------------------------------ dashboard


def date_bounds(today, range_name="30") -> tuple[dt.date | None, dt.date | None]:
    """Inclusive bounds of a relative dashboard range."""
    key = str(range_name)
    if key not in RANGES:
        raise ValueError(f"unknown range {range_name!r}; expected one of {sorted(RANGES)}")
    if isinstance(today, str):
        today = dt.date.fromisoformat(today)
    span = RANGES[key]
    if span is None:
        return None, None
    back_start, back_end = span
    return today - dt.timedelta(days=back_start), today - dt.timedelta(days=back_end)


def in_range(column: str, today, range_name) -> F.Column:
    lo, hi = date_bounds(today, range_name)
    if lo is None:
        return F.lit(True)
    return F.col(column).between(lit_date(lo), lit_date(hi))


def relative_date_range(spark: SparkSession, sf_dir: str, today=TODAY, range_name="30") -> DataFrame:
    """Stored daily metrics inside a dashboard range, both ends inclusive."""
    return _tables(spark, sf_dir).daily_metrics.where(in_range("valid_date", today, range_name))


def current_forecast_rows(t: Tables, n: int = 365) -> DataFrame:
    current = run_ops.current_runs(t.forecast_runs, n).select("run_id", "series_id", "forecast_date")
    hourly = hourly_op(t.load_readings).select(
        "series_id", F.col("observed_at").alias("valid_at"), "actual_load_mw"
    )
    rows = t.forecast_values.join(current, on="run_id", how="inner")
    return rows.join(hourly, on=["series_id", "valid_at"], how="left").select(
        *run_ops.VALUE_COLUMNS, "series_id", "forecast_date", "actual_load_mw"
    )


def current_forecasts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dashboard forecast rows: values of each date's newest recent run, with actuals."""
    return current_forecast_rows(_tables(spark, sf_dir))


def current_metric_rows(t: Tables, n: int = 365) -> DataFrame:
    current = run_ops.current_runs(t.forecast_runs, n).select("run_id", "series_id")
    return t.daily_metrics.join(current, on="run_id", how="inner").select(
        "series_id", "run_id", "valid_date", "evaluated_rows", "point_mae_mw", "point_mape_percent", "interval_coverage"
    )


def current_daily_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dashboard metric rows: stored metrics of each date's newest recent run only."""
    return current_metric_rows(_tables(spark, sf_dir))


SUMMARY_COLUMNS = ["mape_percent", "evaluated_rows", "evaluated_days", "coverage", "coverage_rows",
                   "actual_rows", "total_rows"]


def summarize_range(rows: DataFrame, today, range_name) -> DataFrame:
    inside = in_range("forecast_date", today, range_name)
    y, p = F.col("actual_load_mw"), F.col("point_forecast_mw")
    q10, q90 = F.col("q10_forecast_mw"), F.col("q90_forecast_mw")
    evaluated = inside & y.isNotNull() & (y != 0)
    covered = inside & y.isNotNull() & q10.isNotNull() & q90.isNotNull()
    return rows.groupBy("series_id").agg(
        F.avg(F.when(evaluated, F.lit(100.0) * F.abs(y - p) / F.abs(y))).alias("mape_percent"),
        F.count_if(evaluated).alias("evaluated_rows"),
        F.count_distinct(F.when(evaluated, F.col("forecast_date"))).alias("evaluated_days"),
        F.avg(F.when(covered, ((y >= q10) & (y <= q90)).cast("double"))).alias("coverage"),
        F.count_if(covered).alias("coverage_rows"),
        F.count_if(y.isNotNull()).alias("actual_rows"),
        F.count("*").alias("total_rows"),
    )


def range_summary(spark: SparkSession, sf_dir: str, today=TODAY, range_name="30") -> DataFrame:
    """Dashboard summary per series: row-weighted MAPE, days, coverage and counts."""
    return summarize_range(current_forecast_rows(_tables(spark, sf_dir)), today, range_name)


def dashboard_data(spark: SparkSession, sf_dir: str, today=TODAY, range_name="30") -> DataFrame:
    """Everything the dashboard shows per series: headline run, range summary and row counts."""
    t = _tables(spark, sf_dir)
    headline = run_ops.recent_runs(t.forecast_runs, 1).select(
        "series_id", F.col("run_id").alias("headline_run_id"), "model_version", "forecast_date", "issued_at"
    )
    # The summary's total_rows already counts every chart row of a series,
    # so the chart rows are not computed a second time.
    summary = summarize_range(current_forecast_rows(t), today, range_name)
    metric = current_metric_rows(t).groupBy("series_id").agg(F.count("*").alias("metric_rows"))
    out = headline.join(summary, "series_id", "left").join(metric, "series_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "series_id", "headline_run_id", "model_version", "forecast_date", "issued_at", *SUMMARY_COLUMNS,
        F.coalesce("total_rows", zero).alias("chart_rows"),
        F.coalesce("metric_rows", zero).alias("metric_rows"),
    )


def horizon_violations(runs: DataFrame, values: DataFrame) -> DataFrame:
    """(run_id, rule, valid_at) for every way a run's values miss its local day's real hours."""
    from hourwise.functions.timefn import day_hours, is_whole_hour, local_midnight

    expected = runs.select("run_id", F.explode(day_hours(F.col("forecast_date"))).alias("valid_at"))
    stored = values.join(runs.select("run_id"), "run_id", "left_semi").groupBy("run_id", "valid_at").agg(
        F.count("*").alias("copies")
    )
    missing = expected.join(stored, ["run_id", "valid_at"], "left_anti").select(
        "run_id", F.lit("missing_hour").alias("rule"), "valid_at"
    )
    whole = stored.where(is_whole_hour(F.col("valid_at")))
    extra = whole.join(expected, ["run_id", "valid_at"], "left_anti").select(
        "run_id", F.lit("extra_hour").alias("rule"), "valid_at"
    )
    not_whole = stored.where(~is_whole_hour(F.col("valid_at"))).select(
        "run_id", F.lit("not_whole_hour").alias("rule"), "valid_at"
    )
    duplicate = stored.where(F.col("copies") > 1).select("run_id", F.lit("duplicate").alias("rule"), "valid_at")
    bounds = runs.where(
        (F.col("horizon_start") != local_midnight(F.col("forecast_date")))
        | (F.col("horizon_end") != local_midnight(F.date_add("forecast_date", 1)))
    ).select("run_id", F.lit("bad_bounds").alias("rule"), F.lit(None).cast("timestamp").alias("valid_at"))
    return missing.unionByName(extra).unionByName(not_whole).unionByName(duplicate).unionByName(bounds)


def horizon_integrity_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs whose values do not cover exactly the real hours of their local day, once each, on whole hours."""
    t = _tables(spark, sf_dir)
    return horizon_violations(t.forecast_runs, t.forecast_values)
