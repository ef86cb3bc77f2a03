"""Jobs that share stored tables, from a refit to reconciled forecasts.

The tables are made up for the test: one series with a load reading and a
temperature for every hour of five weeks, and a second series without weather.
"""

import datetime as dt
import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hourwise.config import BoostSettings, SplitDefinition
from hourwise.operators.hourly import hourly_load
from hourwise.plans import tables, training
from hourwise.sources import store
from hourwise.sources import tables as schemas
from hourwise.sources.payloads import decode, weather_store

from frames import landed, local, utc

FIRST, LAST = dt.date(2026, 5, 1), dt.date(2026, 6, 5)
FORECAST_DATES = [dt.date(2026, 6, 2), dt.date(2026, 6, 3)]
QUICK = BoostSettings(patience=2, point_cap=2, quantile_cap=2)
SPLITS = SplitDefinition.of({
    "train": [(dt.date(2026, 5, 9), dt.date(2026, 5, 19))],
    "val": [(dt.date(2026, 5, 19), dt.date(2026, 5, 22))],
    "calibration": [(dt.date(2026, 5, 22), dt.date(2026, 5, 25))],
    "test": [(dt.date(2026, 5, 25), dt.date(2026, 5, 28))],
})


def weather_payload(times, fields=("apparent_temperature", "dew_point_2m")):
    names = [f"{f}_previous_day2" for f in fields]
    hourly = {"time": times} | {n: [10.0 + i % 24 for i in range(len(times))] for n in names}
    return json.dumps({"hourly": hourly, "hourly_units": {n: "°C" for n in names}})


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start, stop = local(FIRST.year, FIRST.month, FIRST.day), local(LAST.year, LAST.month, LAST.day)
    hours = [start + dt.timedelta(hours=i) for i in range(int((stop - start).total_seconds()) // 3600)]
    readings = [(s, h, str(1000 + 10 * h.hour + h.day)) for s in ("a", "b") for h in hours]
    payload = weather_payload([h.strftime("%Y-%m-%dT%H:%M") for h in hours])
    rows = {
        "weather_payloads": [(1, "a", FIRST - dt.timedelta(days=1), LAST, utc(2026, 6, 6), payload)],
        "series_catalog": [(s, "GA-01", "area", s, 52.0, 5.0, FIRST, None) for s in ("a", "b")],
        "holiday_calendar": [(dt.date(2026, 5, 14), "Ascension Day")],
    }
    for name in ("WEATHER_PAYLOADS", "SERIES_CATALOG", "HOLIDAY_CALENDAR", "MODEL_VERSIONS", "FORECAST_RUNS", "FORECAST_VALUES", "DAILY_METRICS"):
        table = name.lower()
        spark.createDataFrame(rows.get(table, []), getattr(schemas, name)).write.parquet(os.path.join(path, f"{table}.parquet"))
    landed(spark, readings).write.parquet(os.path.join(path, "load_readings.parquet"))
    return path


def save_rounds(spark, folder):
    rounds = {"point": 2, "q10": 1, "q50": 1, "q90": 1}
    training.register(spark, folder, "saved", utc(2020, 1, 1), "elsewhere", FIRST, LAST, rounds, "{}")
    return rounds


def test_refit_forecast_and_reconcile(spark, folder):
    rounds = save_rounds(spark, folder)
    assert training.production_refit(spark, folder, QUICK, SPLITS).first().training_rounds.asDict() == rounds
    for date in FORECAST_DATES:
        rows = training.daily_forecast(spark, folder, date, store_name="live").collect()
        assert len(rows) == 24 and {r.series_id for r in rows} == {"a"}
        assert all(math.isfinite(r.point_forecast_mw) for r in rows)
    assert {r.series_id for r in tables.known_runs(spark, folder, "live").collect()} == {"a"}
    for date in FORECAST_DATES:
        done = tables.reconcile_oldest_pending(spark, folder, dt.date(2026, 6, 5), store_name="live").collect()
        assert [(r.valid_date, r.status, r.evaluated_rows) for r in done] == [(date, "reconciled", 24)]
    assert tables.reconcile_oldest_pending(spark, folder, dt.date(2026, 6, 5), store_name="live").count() == 0
    assert tables.known_metrics(spark, folder, "live").count() == 2


def test_refit_takes_saved_rounds_and_reports(spark, folder):
    saved = save_rounds(spark, folder)
    bundle, adjustments, rows, rounds, status = training.train_bundle(spark, folder, training.PRODUCTION, QUICK, SPLITS)
    assert status == "trained" and rounds == saved
    report = training.report_rows(bundle, rows, adjustments).collect()
    assert {r.split for r in report} == set(SPLITS.names())
    assert all(r.rows > 0 and math.isfinite(r.mae_mw) for r in report)


def test_training_reads_series_kept_for_it(spark, folder):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("load_readings", "weather_payloads", "holiday_calendar", "model_versions"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(path, f"{name}.parquet"))
    for landed_name, kept in (("load_readings", "training_readings"), ("weather_payloads", "training_payloads")):
        rows = schemas.read_table(spark, folder, landed_name).where("series_id = 'a'")
        rows.withColumn("series_id", F.lit("long")).write.parquet(os.path.join(path, f"{kept}.parquet"))
    found = training.historical_training(spark, path, QUICK, SPLITS).collect()
    assert {(r.series_id, r.split, r.rows) for r in found} == {(s, p, 72) for s in ("a", "long") for p in ("calibration", "test")}
    assert len({r.model_version for r in found}) == len({r.adjustment_mw for r in found}) == 1
    assert all(r.coverage >= 0.8 for r in found if r.split == "calibration") and all(r.point_mae_mw > 0 for r in found)
    saved = training.registry(spark, path).where(F.col("model_version") == found[0].model_version).first()
    assert (saved.training_start, saved.training_end) == (dt.date(2026, 5, 9), dt.date(2026, 5, 21))


def test_new_series_keeps_earlier_runs(spark, folder):
    def runs(*series):
        chosen = spark.createDataFrame([(s,) for s in series], "series_id string")
        return {r.series_id: (r.run_id, r.created) for r in tables.get_or_create_runs(spark, folder, series=chosen, store_name="growing").collect()}

    first = runs("a")
    assert runs("a", "b")["a"] == (first["a"][0], False)
    assert {r.series_id for r in tables.known_runs(spark, folder, "growing").collect()} == {"a", "b"}


def test_backfill_counts_only_its_window(spark, folder):
    def stored(start, end):
        return {(r.series_id, r.chunk_start): r.stored_rows for r in tables.backfill_load(spark, folder, start, end).collect()}

    stored(dt.date(2026, 5, 8), dt.date(2026, 6, 1))
    again = stored(dt.date(2026, 5, 11), dt.date(2026, 5, 20))
    assert again == {(s, day): 24 * n for s in "ab" for day, n in ((dt.date(2026, 5, 4), 14), (dt.date(2026, 5, 18), 2))}


def test_version_written_without_rows_is_empty(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = spark.createDataFrame([(1, "v1"), (2, "v2")], "n long, version string")
    for version in ("v1", "v2"):
        store.write_version(rows.where(f"version = '{version}'"), path, "version", version)
    store.write_version(rows.where("false"), path, "version", "v1")
    assert [store.read_version(spark, path, rows.schema, "version", v).count() for v in ("v1", "v2")] == [0, 1]


def test_one_bound_keeps_hours_between_readings(spark):
    rows = landed(spark, [("a", utc(2026, 1, 1, h), "5") for h in (3, 6)])
    assert [r.observed_at.hour for r in hourly_load(rows, start=utc(2026, 1, 1)).orderBy("observed_at").collect()] == [3, 4, 5, 6]


def test_unreadable_time_leaves_other_weather(spark):
    # The second time is deliberately broken.
    text = weather_payload(["2026-01-01T00:00", "not a time", "2026-01-01T02:00"])
    day = dt.date(2026, 1, 1)
    payloads = spark.createDataFrame([(1, "a", day, day, utc(2026, 1, 2), text)], schemas.WEATHER_PAYLOADS)
    assert weather_store(payloads, 2).count() == 2
    assert decode(payloads).where("observed_at is null").count() == 2
