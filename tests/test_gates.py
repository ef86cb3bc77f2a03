"""History and actual-day gates on a folder of hand-built tables."""

import datetime as dt
import os
import tempfile

from hourwise.plans import load
from hourwise.sources.tables import FORECAST_RUNS

from frames import AMS, landed, local, utc


def folder_with(spark, readings, runs):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    readings.write.parquet(os.path.join(folder, "load_readings.parquet"))
    runs.write.parquet(os.path.join(folder, "forecast_runs.parquet"))
    return folder


def hourly_readings(spark, first, days, skip=()):
    rows = []
    t, end = local(*first.timetuple()[:3]), local(*(first + dt.timedelta(days=days)).timetuple()[:3])
    while t < end:
        if t.astimezone(AMS).date() not in skip:
            rows.append(("a", t, "10"))
        t += dt.timedelta(hours=1)
    return landed(spark, rows)


def runs_for(spark, day):
    d0 = local(day.year, day.month, day.day)
    row = ("r1", "a", "m", day, utc(2026, 1, 9), d0, d0 + dt.timedelta(hours=24))
    return spark.createDataFrame([row], FORECAST_RUNS)


def test_missing_history_day_names_reload_window(spark):
    readings = hourly_readings(spark, dt.date(2026, 1, 1), 9, skip={dt.date(2026, 1, 8)})
    folder = folder_with(spark, readings, runs_for(spark, dt.date(2026, 1, 10)))
    row = load.history_completeness_gate(spark, folder).first()
    assert row.status == "incomplete"
    assert (row.reload_start, row.reload_end) == (dt.date(2026, 1, 8), dt.date(2026, 1, 10))
    assert list(row.missing_days) == ["2026-01-08"]


def test_complete_history_needs_no_reload(spark):
    readings = hourly_readings(spark, dt.date(2026, 1, 1), 9)
    folder = folder_with(spark, readings, runs_for(spark, dt.date(2026, 1, 10)))
    row = load.history_completeness_gate(spark, folder).first()
    assert row.status == "complete" and row.reload_start is None and list(row.missing_days) == []


def test_half_day_of_actuals_is_incomplete(spark):
    readings = hourly_readings(spark, dt.date(2026, 1, 10), 1)
    half = readings.where(readings.observed_at < local(2026, 1, 10, 12))
    folder = folder_with(spark, half, runs_for(spark, dt.date(2026, 1, 10)))
    row = load.actual_day_gate(spark, folder).first()
    assert (row.expected_hours, row.missing_hours, row.status) == (24, 12, "incomplete")
    assert (row.reload_start, row.reload_end) == (dt.date(2026, 1, 10), dt.date(2026, 1, 11))
