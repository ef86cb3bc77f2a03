"""Model jobs: round selection, refits, calibration, evaluation, registration,
batch scoring and the daily forecast.

Training rows are the labeled features of the (series, split) pairs that pass
the input gate, pooled over series. They come from the landed tables together
with those kept for training, whose series have a long history. Bundles are written under the store folder
with Spark's writers and registered in a model-version log, so scoring jobs
find the newest bundle by the registry, never by a local path.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.config import (
    DEFAULT_WEATHER_LEAD,
    DEFAULT_SPLITS,
    FEATURE_VERSION,
    INTERVAL_COVERAGE,
    LABEL,
    PROCESSING_VERSION,
    PRODUCTION_SPLITS,
    BoostSettings,
    SplitDefinition,
)
from hourwise.functions.scoring import conformal_score, mae, mape, pinball
from hourwise.functions.numeric import is_finite
from hourwise.functions.timefn import local_date
from hourwise.models.boosting import INPUT_ORDER, QUANTILES, Bundle, boost
from hourwise.operators import calendar as cal_ops
from hourwise.operators import features as feat_ops
from hourwise.operators import runs as run_ops
from hourwise.operators.hourly import hourly_load as hourly_op
from hourwise.plans.features import assign_splits, input_gate, labeled_frame, split_violations, weather_store_of
from hourwise.plans.load import history_completeness_gate, history_gate
from hourwise.session import prepare, store_dir
from hourwise.sources import store
from hourwise.sources.tables import MODEL_VERSIONS, Tables, table_path

ROUNDS_SCHEMA = "model string, objective string, rounds int, best_val_loss double, rounds_trained int, " \
                "cap int, train_rows bigint, val_rows bigint, status string"


def _tables(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(prepare(spark), sf_dir)


def vocabulary(t: Tables) -> list[str]:
    """Holiday-name categories in code order; a small list fixed by the calendar."""
    return [r.holiday_name for r in cal_ops.holiday_vocabulary(t.holiday_calendar).orderBy("code").collect()]


def with_training(t: Tables, landed: str, kept: str) -> DataFrame:
    """A landed table and, where the folder has it, the one kept for training, as one."""
    rows = getattr(t, landed)
    return rows.unionByName(getattr(t, kept)) if store.path_exists(t.spark, table_path(t.input_dir, kept)) else rows


def gated_rows(t: Tables, definition: SplitDefinition = DEFAULT_SPLITS, whole: bool = False) -> DataFrame:
    """Labeled rows with their split, for (series, split) pairs that pass every gate rule.

    With `whole`, only series take part that pass in all splits.
    """
    frame = labeled_frame(
        t, with_training(t, "load_readings", "training_readings"), with_training(t, "weather_payloads", "training_payloads")
    )
    gate = input_gate(frame, definition)
    if whole:
        passed, keys = gate.groupBy("series_id").agg(F.every("passed").alias("passed")).where("passed"), ["series_id"]
    else:
        passed, keys = gate.where("passed"), ["series_id", "split"]
    return assign_splits(frame, definition).join(passed.select(*keys), keys, "left_semi")


def of_split(rows: DataFrame, *names: str) -> DataFrame:
    return rows.where(F.col("split").isin(*names))


def select_models(t: Tables, rows: DataFrame, settings: BoostSettings = BoostSettings(),
                  models: dict[str, float | None] = QUANTILES) -> Bundle | None:
    """Models boosted on the train rows, each with the rounds that were best on the val rows; None without rows."""
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    if not counts.get("train") or not counts.get("val"):
        return None
    return boost(of_split(rows, "train"), of_split(rows, "val"), vocabulary(t), settings, models=models)


def round_selection(spark: SparkSession, sf_dir: str, settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Round count per model chosen on validation with patience, within the caps."""
    spark = prepare(spark)
    t = _tables(spark, sf_dir)
    rows = gated_rows(t).checkpoint()
    bundle = select_models(t, rows, settings)
    n_train, n_val = of_split(rows, "train").count(), of_split(rows, "val").count()
    report = []
    for name, q in QUANTILES.items():
        cap, objective = settings.point_cap if q is None else settings.quantile_cap, "squared" if q is None else f"pinball_{q:g}"
        if bundle is None:
            report.append((name, objective, 0, None, 0, cap, n_train, n_val, "no_training_rows"))
            continue
        curve = bundle.curves[name]
        status = "stopped_early" if len(curve) < cap else "reached_cap"
        report.append((name, objective, bundle.rounds[name], min(curve), len(curve), cap, n_train, n_val, status))
    return spark.createDataFrame(report, ROUNDS_SCHEMA)


def _validation_forecasts(spark: SparkSession, sf_dir: str, settings: BoostSettings, models: dict[str, float | None]) -> DataFrame:
    """Forecasts of freshly selected models for every val row; no rows where nothing can be trained."""
    t = _tables(prepare(spark), sf_dir)
    rows = gated_rows(t).checkpoint()
    bundle = select_models(t, rows, settings, models)
    if bundle is None:
        schema = ", ".join(["series_id string", "valid_at timestamp", *[f"{name} double" for name in models]])
        return spark.createDataFrame([], schema)
    keys = ["series_id", "valid_at"]
    return bundle.score(of_split(rows, "val").select(*keys, *INPUT_ORDER), keys)


def point_model_train(spark: SparkSession, sf_dir: str, settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Validation predictions of the point model trained on gated train rows."""
    return _validation_forecasts(spark, sf_dir, settings, {"point": None}).withColumnRenamed("point", "prediction")


def quantile_models_train(spark: SparkSession, sf_dir: str, settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Validation predictions of the three independent quantile models."""
    return _validation_forecasts(spark, sf_dir, settings, {name: q for name, q in QUANTILES.items() if q is not None})


# ---------------------------------------------------------------- bundles


def models_root(spark: SparkSession, sf_dir: str) -> str:
    return store_dir(spark, sf_dir, "models")


def registry_path(spark: SparkSession, sf_dir: str) -> str:
    return f"{models_root(spark, sf_dir)}/model_versions"


def registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registered bundles: the landed registry plus every bundle trained here, newest wins per version."""
    path = registry_path(spark, sf_dir)
    store.seed_once(spark, path, _tables(spark, sf_dir).model_versions)
    return store.read_latest(spark, path, MODEL_VERSIONS, ["model_version"])


def register(spark: SparkSession, sf_dir: str, version: str, trained_at: dt.datetime, uri: str,
             start: dt.date, end: dt.date, rounds: dict[str, int], metrics: str) -> DataFrame:
    row = [(version, trained_at, uri, start, end, (rounds.get("point"), rounds.get("q10"), rounds.get("q50"),
                                                   rounds.get("q90")), metrics)]
    df = spark.createDataFrame(row, MODEL_VERSIONS)
    store.append_batch(df, registry_path(spark, sf_dir), f"register-{version}")
    return df


def with_label(bundle: Bundle, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Forecasts of labeled rows beside their label, which the models never see."""
    return bundle.score(rows.select(*keys, *bundle.bins.features), keys).join(rows.select(*keys, LABEL), keys)


def calibrate(bundle: Bundle, rows: DataFrame, coverage: float = INTERVAL_COVERAGE) -> DataFrame:
    """Per-series conformal widening of the scored q10..q90 interval on calibration rows."""
    scored = with_label(bundle, rows, ["series_id", "valid_at"])
    cal = scored.select("series_id", F.col(LABEL).alias("actual_load_mw"),
                        F.col("q10").alias("q10_forecast_mw"), F.col("q90").alias("q90_forecast_mw"))
    return run_ops.conformal_adjustments(cal, coverage)


def report_rows(bundle: Bundle, rows: DataFrame, adjustments: DataFrame | None) -> DataFrame:
    """Per split and model: rows, MAE, MAPE, pinball (unwidened), and interval coverage after widening."""
    scored = with_label(bundle, rows, ["series_id", "valid_at", "split"])
    y = F.col(LABEL)
    long = scored.select(
        "series_id", "split", y.alias("y"), "q10", "q90",
        F.explode(F.array(*[F.struct(F.lit(n).alias("model"), F.col(n).alias("p"),
                                     F.lit(QUANTILES[n]).cast("double").alias("q")) for n in QUANTILES])).alias("m"),
    ).select("series_id", "split", "y", "q10", "q90", "m.*")
    if adjustments is not None:
        long = long.join(adjustments.select("series_id", "adjustment"), "series_id", "left")
    else:
        long = long.withColumn("adjustment", F.lit(0.0))
    inside = ((F.col("y") >= F.col("q10") - F.col("adjustment")) & (F.col("y") <= F.col("q90") + F.col("adjustment")))
    diff = F.col("y") - F.col("p")
    return long.groupBy("split", "model").agg(
        F.count("*").alias("rows"),
        mae(F.col("y"), F.col("p")).alias("mae_mw"),
        mape(F.col("y"), F.col("p")).alias("mape_percent"),
        F.avg(F.when(F.col("q").isNotNull(), F.greatest(F.col("q") * diff, (F.col("q") - 1) * diff))).alias("pinball_loss"),
        F.avg(F.coalesce(inside, F.lit(False)).cast("double")).alias("interval_coverage"),
    )


SERIES_REPORT = "series_id string, split string, model_version string, rows bigint, point_mae_mw double, " \
                "point_mape_percent double, q10_pinball_loss double, q50_pinball_loss double, " \
                "q90_pinball_loss double, adjustment_mw double, coverage double"


def series_report(bundle: Bundle, rows: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Per series and split: rows, errors of the unwidened forecasts, and coverage of the widened interval."""
    keys = ["series_id", "valid_at", "split"]
    scored = with_label(bundle, rows, keys)
    y = F.col(LABEL)
    # Compares distances, as bounds moved by the adjustment may miss an actual on them by rounding.
    inside = conformal_score(y, F.col("q10"), F.col("q90")) <= F.col("adjustment")
    return scored.join(adjustments.select("series_id", "adjustment"), "series_id").groupBy("series_id", "split").agg(
        F.count("*").alias("rows"),
        mae(y, F.col("point")).alias("point_mae_mw"),
        mape(y, F.col("point")).alias("point_mape_percent"),
        *[pinball(y, F.col(n), q).alias(f"{n}_pinball_loss") for n, q in QUANTILES.items() if q is not None],
        F.max("adjustment").alias("adjustment_mw"),
        F.avg(inside.cast("double")).alias("coverage"),
    )


HISTORICAL = "historical"
REFIT = "refit"
PRODUCTION = "production"
VERSIONS = {"feature_version": FEATURE_VERSION, "processing_version": PROCESSING_VERSION}


def saved_rounds(versions: DataFrame) -> dict[str, int] | None:
    """Round counts of the newest version that has a positive one for every model.

    Counts that were saved under another feature or processing version don't count.
    """
    counts = [F.coalesce(F.col(f"training_rounds.{name}"), F.lit(0)) for name in QUANTILES]
    whole = versions.where(F.least(*counts) > 0)
    for name, version in VERSIONS.items():
        saved_under = F.get_json_object("training_metrics", f"$.{name}")
        whole = whole.where(F.coalesce(saved_under, F.lit(version)) == version)
    best = whole.agg(F.max_by("training_rounds", F.struct("trained_at", "model_version")).alias("r")).first()["r"]
    return best.asDict() if best is not None else None


def train_bundle(spark: SparkSession, sf_dir: str, kind: str, settings: BoostSettings = BoostSettings(),
                 definition: SplitDefinition | None = None):
    """Train and calibrate a bundle; returns (bundle, adjustments, rows, rounds, status).

    Historical training selects round counts on validation rows; refits take the saved ones.
    """
    t = _tables(spark, sf_dir)
    definition = definition or (PRODUCTION_SPLITS if kind == PRODUCTION else DEFAULT_SPLITS)
    cal_split = "calibration"
    rows = gated_rows(t, definition, whole=kind == HISTORICAL).checkpoint()
    if kind == HISTORICAL:
        if split_violations(rows, rows.select("series_id").distinct(), definition).limit(1).count():
            raise ValueError("splits overlap, have gaps or are out of order")
        selected = select_models(t, rows, settings)
        if selected is None:
            return None, None, None, {}, "no_training_rows"
        rounds = selected.rounds
    else:
        rounds = saved_rounds(registry(spark, sf_dir))
        if rounds is None:
            return None, None, None, {}, "no_saved_rounds"
    train = of_split(rows, "train", "val")
    if train.limit(1).count() == 0:
        return None, None, None, rounds, "no_training_rows"
    bundle = boost(train, None, vocabulary(t), settings, rounds=rounds)
    cal_rows = of_split(rows, cal_split).drop("split")
    adjustments = calibrate(bundle, cal_rows).checkpoint() if cal_rows.limit(1).count() else None
    return bundle, adjustments, rows, rounds, "trained"


def _version(kind: str, when: dt.datetime) -> str:
    return f"hourwise-{kind}-{when:%Y%m%d%H%M%S}"


def save_and_register(spark, sf_dir, kind, bundle, adjustments, rows, rounds, metrics: dict | None = None) -> DataFrame:
    when = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    version = _version(kind, when)
    path = f"{models_root(spark, sf_dir)}/bundles/{version}"
    bundle.save(spark, path)
    if adjustments is not None:
        adjustments.write.mode("overwrite").parquet(f"{path}/_adjustments")
    day = local_date("valid_at")
    dates = rows.where(F.col("split").isin("train", "val")).agg(F.min(day).alias("a"), F.max(day).alias("b")).first()
    return register(spark, sf_dir, version, when, path, dates["a"], dates["b"], rounds,
                    json.dumps({"kind": kind, **VERSIONS, **(metrics or {})}))


def _status_frame(spark, kind, rounds, status) -> DataFrame:
    row = [(kind, status, rounds.get("point"), rounds.get("q10"), rounds.get("q50"), rounds.get("q90"))]
    return spark.createDataFrame(row, "kind string, status string, point_rounds int, q10_rounds int, "
                                      "q50_rounds int, q90_rounds int")


def historical_training(spark: SparkSession, sf_dir: str, settings: BoostSettings = BoostSettings(),
                        definition: SplitDefinition = DEFAULT_SPLITS) -> DataFrame:
    """Select rounds, refit on train plus val, calibrate, test, and register the bundle.

    Returns the calibration and test metrics of every series whose splits all pass the input gate.
    """
    spark = prepare(spark)
    bundle, adj, rows, rounds, _ = train_bundle(spark, sf_dir, HISTORICAL, settings, definition)
    if bundle is None:
        return spark.createDataFrame([], SERIES_REPORT)
    adj = adj.checkpoint()
    report = series_report(bundle, rows.where(F.col("split").isin("calibration", "test")), adj).checkpoint()
    mean = lambda c: F.sum(F.col(c) * F.col("rows")) / F.sum("rows")
    pooled = report.groupBy("split").agg(*[mean(c).alias(c) for c in ("point_mae_mw", "coverage")]).collect()
    metrics = {r["split"]: {"point_mae_mw": r["point_mae_mw"], "coverage": r["coverage"]} for r in pooled}
    version = save_and_register(spark, sf_dir, HISTORICAL, bundle, adj, rows, rounds, metrics).first()["model_version"]
    names = [field.split()[0] for field in SERIES_REPORT.split(", ")]
    return report.withColumn("model_version", F.lit(version)).select(*names)


def fixed_round_refit(spark: SparkSession, sf_dir: str, settings: BoostSettings = BoostSettings(),
                      definition: SplitDefinition = DEFAULT_SPLITS) -> DataFrame:
    """Refit fresh models on train plus val with the saved round counts and save them as one bundle."""
    spark = prepare(spark)
    bundle, adj, rows, rounds, status = train_bundle(spark, sf_dir, REFIT, settings, definition)
    if bundle is not None:
        save_and_register(spark, sf_dir, REFIT, bundle, adj, rows, rounds)
    return _status_frame(spark, REFIT, rounds, status)


def production_refit(spark: SparkSession, sf_dir: str, settings: BoostSettings = BoostSettings(),
                     definition: SplitDefinition = PRODUCTION_SPLITS) -> DataFrame:
    """Refit with saved rounds on the production windows, recalibrate, register a separate bundle."""
    spark = prepare(spark)
    bundle, adj, rows, rounds, status = train_bundle(spark, sf_dir, PRODUCTION, settings, definition)
    if bundle is None:
        return _status_frame(spark, PRODUCTION, rounds, status)
    return save_and_register(spark, sf_dir, PRODUCTION, bundle, adj, rows, rounds)


ADJUSTMENTS = "series_id string, n bigint, adjustment double, coverage_before double, coverage_after double"


def calibrate_model_intervals(spark: SparkSession, sf_dir: str, settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Frozen per-series adjustments of the newest historical bundle; trains one if there is none."""
    spark = prepare(spark)
    _, _, adjustments = ready_bundle(spark, sf_dir, settings, HISTORICAL)
    return spark.createDataFrame([], ADJUSTMENTS) if adjustments is None else adjustments


def evaluation_report(spark: SparkSession, sf_dir: str, settings: BoostSettings = BoostSettings(),
                      definition: SplitDefinition = DEFAULT_SPLITS) -> DataFrame:
    """Per split and model accuracy of the newest historical bundle; trains one if there is none."""
    spark = prepare(spark)
    _, bundle, adjustments = ready_bundle(spark, sf_dir, settings, HISTORICAL, definition)
    if bundle is None:
        return spark.createDataFrame([], "split string, model string, rows bigint, mae_mw double, "
                                         "mape_percent double, pinball_loss double, interval_coverage double")
    return report_rows(bundle, gated_rows(_tables(spark, sf_dir), definition, whole=True).checkpoint(), adjustments)


# ---------------------------------------------------------------- scoring


def newest_loadable(spark: SparkSession, sf_dir: str, kind: str | None = None):
    """The newest registered bundle trained here, of one kind if given, with its adjustments; None when there is none."""
    reg = registry(spark, sf_dir).where(F.col("artifact_uri").startswith(models_root(spark, sf_dir)))
    if kind is not None:
        reg = reg.where(F.get_json_object("training_metrics", "$.kind") == kind)
    top = reg.agg(F.max_by(F.struct("model_version", "artifact_uri"), F.struct("trained_at", "model_version"))
                  .alias("m")).first()["m"]
    if top is None:
        return None, None, None
    bundle = Bundle.load(spark, top["artifact_uri"])
    adj_path = f"{top['artifact_uri']}/_adjustments"
    adj = spark.read.parquet(adj_path) if store.path_exists(spark, adj_path) else None
    return top["model_version"], bundle, adj


def ready_bundle(spark: SparkSession, sf_dir: str, settings: BoostSettings = BoostSettings(), kind: str | None = None,
                 definition: SplitDefinition = DEFAULT_SPLITS):
    """The newest loadable bundle; where there is none, historical training makes and registers the first.

    (None, None, None) if the tables have no rows to train on.
    """
    found = newest_loadable(spark, sf_dir, kind)
    if found[1] is None:
        historical_training(spark, sf_dir, settings, definition)
        found = newest_loadable(spark, sf_dir, kind)
    return found


def scoring_inputs(t: Tables, requests: DataFrame) -> DataFrame:
    """Forecast-day features of requests whose history is complete and whose inputs are all present."""
    hourly = hourly_op(t.load_readings)
    feats = feat_ops.forecast_day_features(hourly, requests, t.holiday_calendar, weather_store_of(t))
    ok = F.lit(True)
    for c, typ in feats.dtypes:
        if c in INPUT_ORDER:
            ok = ok & (is_finite(F.col(c)) if typ == "double" else F.col(c).isNotNull())
    bad = feats.where(~ok).select("series_id", "forecast_date").distinct()
    return feats.join(bad, ["series_id", "forecast_date"], "left_anti")


def batch_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Point and quantile forecasts of gated forecast-day rows with the newest bundle."""
    spark = prepare(spark)
    t = _tables(spark, sf_dir)
    schema = "series_id string, valid_at timestamp, point_forecast_mw double, q10_forecast_mw double, " \
             "q50_forecast_mw double, q90_forecast_mw double"
    _, bundle, _ = ready_bundle(spark, sf_dir)
    if bundle is None:
        return spark.createDataFrame([], schema)
    gate = history_completeness_gate(spark, sf_dir).where(F.col("status") == "complete")
    rows = scoring_inputs(t, gate.select("series_id", "forecast_date"))
    scored = bundle.score(rows.select("series_id", "valid_at", *INPUT_ORDER), ["series_id", "valid_at"])
    return scored.select("series_id", "valid_at", F.col("point").alias("point_forecast_mw"),
                         F.col("q10").alias("q10_forecast_mw"), F.col("q50").alias("q50_forecast_mw"),
                         F.col("q90").alias("q90_forecast_mw"))


def widened(scored: DataFrame, adjustments: DataFrame, keys: list[str]) -> DataFrame:
    """Scored rows as stored forecasts: the outer quantiles moved apart by the series' frozen adjustment, if it has one."""
    by = F.coalesce("adjustment", F.lit(0.0))
    return scored.join(adjustments.select("series_id", "adjustment"), "series_id", "left").select(
        *keys, F.col("point").alias("point_forecast_mw"), (F.col("q10") - by).alias("q10_forecast_mw"),
        F.col("q50").alias("q50_forecast_mw"), (F.col("q90") + by).alias("q90_forecast_mw"),
    )


def daily_forecast(spark: SparkSession, sf_dir: str, forecast_date=dt.date(2026, 10, 25),
                   issued_at="2026-10-24T06:00:00Z", store_name: str = "daily_forecast") -> DataFrame:
    """Gate history, build features, score with the newest bundle, widen, and store the run.

    Only series that get a forecast get a run. Both go to the named store, where they can be reconciled.
    """
    from hourwise.plans.tables import get_or_create_runs

    spark = prepare(spark)
    t = _tables(spark, sf_dir)
    schema = "series_id string, run_id string, valid_at timestamp, point_forecast_mw double, " \
             "q10_forecast_mw double, q50_forecast_mw double, q90_forecast_mw double"
    version, bundle, adj = ready_bundle(spark, sf_dir)
    if bundle is None:
        return spark.createDataFrame([], schema)
    requests = t.series_catalog.select("series_id", F.lit(forecast_date).cast("date").alias("forecast_date"))
    # Series whose seven history days are incomplete get no forecast.
    gate = history_gate(hourly_op(t.load_readings), requests).where(F.col("status") == "complete").select("series_id", "forecast_date")
    rows = scoring_inputs(t, gate).checkpoint()
    # Live features are stored without the label, under their own version.
    from hourwise.plans.tables import FEATURE_TABLE, upsert_values, warehouse, _values_store

    live = rows.select(
        *[F.col(c) if c in rows.columns else F.lit(None).cast(f.dataType).alias(c)
          for c, f in zip(FEATURE_TABLE.fieldNames(), FEATURE_TABLE.fields) if c not in (LABEL, "feature_version")],
        F.lit(f"live_{forecast_date}").alias("feature_version"),
    )
    store.write_version(live, warehouse(spark, sf_dir, "model_features"), "feature_version", f"live_{forecast_date}")
    scored = bundle.score(rows.select("series_id", "valid_at", *INPUT_ORDER), ["series_id", "valid_at"])
    if adj is None:
        adj = spark.createDataFrame([], "series_id string, adjustment double")
    widened_rows = widened(scored, adj, ["series_id", "valid_at"])
    runs = get_or_create_runs(spark, sf_dir, forecast_date, version, issued_at, rows.select("series_id"), store_name)
    out = widened_rows.join(runs.select("series_id", "run_id"), "series_id").select(
        "series_id", "run_id", "valid_at", "point_forecast_mw", "q10_forecast_mw", "q50_forecast_mw", "q90_forecast_mw"
    ).checkpoint()
    upsert_values(spark, _values_store(spark, sf_dir, store_name), out.drop("series_id"),
                  f"forecast-{store.content_key(out, 'run_id', 'valid_at')}")
    return out
