"""Streaming equals batch, reruns are idempotent, and sketch-based widening stays within its rank bound."""

import os
import tempfile

from pyspark.sql import functions as F

from hourwise.functions.scoring import conformal_score
from hourwise.operators.hourly import hourly_load
from hourwise.plans import forecasts, tables
from hourwise.sources.tables import read_table
from hourwise.streaming.ingest import LoadIngest, WeatherIngest, landed_stream, streaming_load_ingest
from hourwise.sources.payloads import weather_store
from hourwise.sources.tables import LOAD_READINGS, WEATHER_PAYLOADS

from compare import assert_same


def split_copy(spark, source_dir, name, parts):
    """Copy of one landed table written as several files, so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_table(spark, source_dir, name).repartition(parts).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_streamed_readings_equal_batch_and_restart_changes_nothing(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    folder = split_copy(spark, src, "load_readings", 4)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest = LoadIngest(spark, root)
    ingest.run(landed_stream(spark, folder, "load_readings", LOAD_READINGS))
    batch = hourly_load(read_table(spark, src, "load_readings"))
    streamed = ingest.current()
    assert_same(streamed.toPandas(), batch.toPandas())
    ingest.run(landed_stream(spark, folder, "load_readings", LOAD_READINGS))
    assert_same(ingest.current().toPandas(), batch.toPandas())


def test_small_files_share_a_batch(spark, data_dir):
    folder = split_copy(spark, os.path.join(data_dir, "sf0.001"), "load_readings", 5)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = streaming_load_ingest(spark, folder, root).toPandas()
    assert_same(streamed, hourly_load(read_table(spark, folder, "load_readings")).toPandas())
    assert len([name for name in os.listdir(f"{root}/hour_states") if name.startswith("_batch=")]) == 1


def test_replayed_batch_is_harmless(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest = LoadIngest(spark, root)
    landed = read_table(spark, src, "load_readings")
    ingest.handle(landed, 0)
    first = ingest.current().toPandas()
    ingest.handle(landed, 0)
    assert_same(ingest.current().toPandas(), first)


def test_streamed_weather_equals_batch(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    folder = split_copy(spark, src, "weather_payloads", 3)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest = WeatherIngest(spark, root)
    ingest.run(landed_stream(spark, folder, "weather_payloads", WEATHER_PAYLOADS))
    cols = ["series_id", "observed_at", "apparent_temperature", "dew_point_2m", "payload_id"]
    batch = weather_store(read_table(spark, src, "weather_payloads"), 2).select(*cols)
    assert_same(ingest.current().select(*cols).toPandas(), batch.toPandas())
    assert ingest.rejections().count() > 0


def test_upserts_are_idempotent(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    once = tables.upsert_forecast_actuals(spark, src).toPandas()
    twice = tables.upsert_forecast_actuals(spark, src).toPandas()
    assert_same(twice, once)
    runs_once = tables.get_or_create_runs(spark, src).toPandas()
    runs_twice = tables.get_or_create_runs(spark, src).toPandas()
    assert set(runs_once.run_id) == set(runs_twice.run_id)
    assert not runs_twice.created.any()


def test_materialized_version_replaced_on_rerun(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    a = tables.materialize_hourly_load(spark, src).drop("processed_at").toPandas()
    b = tables.materialize_hourly_load(spark, src).drop("processed_at").toPandas()
    assert len(a) == len(b)
    assert_same(b, a)


def test_sketch_widening_within_rank_bound(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    approx = {r.series_id: r for r in forecasts.approx_conformal_adjustment(spark, src).collect()}
    exact = {r.series_id: r for r in forecasts.conformal_adjustment(spark, src).collect()}
    assert approx.keys() == exact.keys()
    t = forecasts._tables(spark, src)
    cal = forecasts._calibration(t, forecasts.CAL_START, forecasts.CAL_END).withColumn(
        "score", conformal_score(F.col("actual_load_mw"), F.col("q10_forecast_mw"), F.col("q90_forecast_mw"))
    )
    for sid, row in approx.items():
        assert row.n == exact[sid].n
        scores = sorted(r.score for r in cal.where(F.col("series_id") == sid).select("score").collect())
        r = min(int(-(-(row.n + 1) * 0.8 // 1)), row.n)
        tol = max(1, 0.01 * row.n)
        ranks = [i + 1 for i, s in enumerate(scores) if s == row.adjustment]
        assert ranks and any(abs(k - r) <= tol for k in ranks)
