"""Intake with quarantine, catch-up and backfill, on small readings made up for the tests."""

import datetime as dt
import json

import pytest
from frames import landed, local, utc
from hourwise.sources import store
from hourwise.sources.tables import WEATHER_PAYLOADS

EARLY, LATE = utc(2026, 1, 20), utc(2026, 2, 1)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


def hours(series, day, fetched, value="1"):
    return [(series, local(2026, 1, day) + dt.timedelta(hours=h), value, fetched) for h in range(24)]


def payload(number, first, days, unit="°C", missing=()):
    times = [(dt.datetime.combine(first, dt.time()) + dt.timedelta(hours=h)) for h in range(24 * days)]
    values = [None if i in missing else 5.0 for i in range(len(times))]
    names = ["apparent_temperature_previous_day2", "dew_point_2m_previous_day2"]
    text = json.dumps({"hourly": {"time": [t.strftime("%Y-%m-%dT%H:%M") for t in times], **{n: values for n in names}}, "hourly_units": dict.fromkeys(names, unit)})
    return (number, "a", first, first + dt.timedelta(days=days - 1), EARLY, text)




def test_stored_rows_are_sorted_only_once_to_find_the_newest(spark, tmp_path, capsys):
    rows = spark.range(5).selectExpr("'s' series_id", "id", "'a' text")
    store.append_batch(rows, str(tmp_path / "log"), "one")
    store.read_latest(spark, str(tmp_path / "log"), rows.schema, ["series_id", "id"]).explain()
    assert capsys.readouterr().out.count("Sort [") == 1
