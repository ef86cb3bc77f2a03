"""Forecast runs, stored values and their scorecards.

The run that counts for a (series_id, forecast_date) is its newest: the
greatest `issued_at`, then the greatest `run_id`. It is chosen with one
grouped `max_by`, which combines map-side, instead of sorting every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.functions.scoring import conformal_rank, conformal_score, coverage, mae, mape, pinball
from hourwise.functions.timefn import lit_date

RUN_COLUMNS = ["run_id", "series_id", "model_version", "forecast_date", "issued_at", "horizon_start", "horizon_end"]
VALUE_COLUMNS = ["run_id", "valid_at", "point_forecast_mw", "q10_forecast_mw", "q50_forecast_mw", "q90_forecast_mw"]
METRIC_COLUMNS = [
    "evaluated_rows",
    "point_mae_mw",
    "point_mape_percent",
    "q10_pinball_loss",
    "q50_pinball_loss",
    "q90_pinball_loss",
    "interval_coverage",
]


def newest_runs(runs: DataFrame, keys: tuple[str, ...] = ("series_id", "forecast_date")) -> DataFrame:
    """Per key the newest run (all run columns) and `runs`, the number of runs of that key."""
    others = [c for c in RUN_COLUMNS if c not in keys]
    best = runs.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct("issued_at", "run_id")).alias("r"),
        F.count("*").cast("int").alias("runs"),
    )
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others], "runs")


def recent_runs(runs: DataFrame, n: int = 365) -> DataFrame:
    """Per series its `n` most recently issued runs, ranked from 1 (issued_at, then run_id, descending)."""
    w = Window.partitionBy("series_id").orderBy(F.col("issued_at").desc(), F.col("run_id").desc())
    ranked = runs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


def current_runs(runs: DataFrame, n: int = 365) -> DataFrame:
    """Newest run per (series_id, forecast_date) among each series' `n` most recent runs."""
    recent = recent_runs(runs, n).select(*RUN_COLUMNS)
    return newest_runs(recent)


def attach_actuals(values: DataFrame, runs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Every value row with the measured hourly load of its run's series at valid_at."""
    owners = runs.select("run_id", "series_id", "forecast_date")
    actual = hourly.select("series_id", F.col("observed_at").alias("valid_at"), F.col("actual_load_mw"))
    joined = values.join(owners, on="run_id", how="left").join(actual, on=["series_id", "valid_at"], how="left")
    return joined.withColumn(
        "actual_observed_at", F.when(F.col("actual_load_mw").isNotNull(), F.col("valid_at"))
    )


def accuracy_aggs(rows_name: str = "evaluated_rows", rows_type: str = "int") -> list:
    """Scorecard aggregates over rows with an actual; all NULL when there are none."""
    y = F.col("actual_load_mw")
    p = F.col("point_forecast_mw")
    q10, q50, q90 = F.col("q10_forecast_mw"), F.col("q50_forecast_mw"), F.col("q90_forecast_mw")
    return [
        F.count(y).cast(rows_type).alias(rows_name),
        mae(y, p).alias("point_mae_mw"),
        mape(y, p).alias("point_mape_percent"),
        pinball(y, q10, 0.1).alias("q10_pinball_loss"),
        pinball(y, q50, 0.5).alias("q50_pinball_loss"),
        pinball(y, q90, 0.9).alias("q90_pinball_loss"),
        coverage(y, q10, q90).alias("interval_coverage"),
    ]


def scorecards(with_actuals: DataFrame) -> DataFrame:
    """Daily scorecard per run with at least one value row; valid_date is its forecast date."""
    return with_actuals.groupBy("run_id", F.col("forecast_date").alias("valid_date")).agg(*accuracy_aggs())


def in_date_window(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    if start is not None and end is not None and not start < end:
        raise ValueError("window start must precede end")
    if start is not None:
        df = df.where(F.col(column) >= lit_date(start))
    if end is not None:
        df = df.where(F.col(column) < lit_date(end))
    return df


def calibration_rows(with_actuals: DataFrame, newest: DataFrame, start, end) -> DataFrame:
    """Values of the newest runs dated in [start, end) that have an actual and both bounds."""
    chosen = in_date_window(newest, "forecast_date", start, end).select("run_id")
    rows = with_actuals.join(chosen, on="run_id", how="left_semi")
    return rows.where(
        F.col("actual_load_mw").isNotNull() & F.col("q10_forecast_mw").isNotNull() & F.col("q90_forecast_mw").isNotNull()
    )


def conformal_adjustments(cal: DataFrame, c: float, key: str = "series_id") -> DataFrame:
    """Exact split-conformal widening per series: the r-th smallest score, r = min(ceil((n+1)c), n).

    A series contributes one calibration row per hour of its calibration
    window, so the ranking window per series is bounded by time, not by the
    size of the raw data.
    """
    if not 0 < c <= 1:
        raise ValueError("coverage must lie in (0, 1]")
    y, lo, hi = F.col("actual_load_mw"), F.col("q10_forecast_mw"), F.col("q90_forecast_mw")
    scored = cal.withColumn("score", conformal_score(y, lo, hi))
    w = Window.partitionBy(key).orderBy("score")
    ranked = scored.withColumn("pos", F.row_number().over(w)).withColumn(
        "n", F.count("*").over(Window.partitionBy(key))
    )
    adj = ranked.where(F.col("pos") == conformal_rank(F.col("n"), c)).select(
        key, F.col("n").cast("long").alias("n"), F.col("score").alias("adjustment")
    )
    inside = lambda a: ((y >= lo - a) & (y <= hi + a)).cast("double")
    cov = scored.join(adj, on=key).groupBy(key, "n", "adjustment").agg(
        F.avg(inside(F.lit(0.0))).alias("coverage_before"),
        F.avg(inside(F.col("adjustment"))).alias("coverage_after"),
    )
    return cov


def approx_conformal_adjustments(cal: DataFrame, c: float, accuracy: int = 100_000,
                                 key: str = "series_id") -> DataFrame:
    """Conformal widening from a mergeable quantile sketch: no per-series sort.

    `percentile_approx` combines partial sketches across tasks, so a series of
    any size never gathers in one task; with `accuracy` A the rank error is at
    most n / A, well inside max(1, 0.01 n). n and the coverage are exact.
    """
    if not 0 < c <= 1:
        raise ValueError("coverage must lie in (0, 1]")
    y, lo, hi = F.col("actual_load_mw"), F.col("q10_forecast_mw"), F.col("q90_forecast_mw")
    scored = cal.withColumn("score", conformal_score(y, lo, hi))
    # The target share r / n differs per series while a sketch is read at
    # constant shares, so read it on a grid of 1,000 shares and take the
    # first grid point at or above r / n: at most 0.001 n ranks further.
    grid_shares = [i / 1000.0 for i in range(1, 1001)]
    sketch = scored.groupBy(key).agg(
        F.count("*").alias("n"),
        F.percentile_approx("score", grid_shares, accuracy).alias("grid"),
    )
    share = conformal_rank(F.col("n"), c).cast("double") / F.col("n").cast("double")
    picked = sketch.select(
        key,
        "n",
        F.element_at("grid", F.greatest(F.lit(1), F.ceil(share * 1000 - 1e-9).cast("int"))).alias("adjustment"),
    )
    inside = ((y >= lo - F.col("adjustment")) & (y <= hi + F.col("adjustment"))).cast("double")
    return scored.join(picked, on=key).groupBy(key, "n", "adjustment").agg(F.avg(inside).alias("coverage_after"))
