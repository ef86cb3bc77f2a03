"""Readiness, feature upkeep, replay and the rival's intervals. Small rows are made up for the tests."""

import datetime as dt
import os

import pytest
from frames import landed, local, utc
from hourwise.operators.features import forecast_day_features, labeled_features
from hourwise.operators.hourly import hourly_load
from hourwise.plans import forecasts

EARLY, LATE = utc(2026, 1, 20), utc(2026, 2, 1)


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def hours(series, first, count, fetched, value=1.0):
    return [(series, local(2026, 1, first) + dt.timedelta(hours=h), str(value + h % 5), fetched) for h in range(count)]


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_rival_intervals_by_hand(spark):
    t0, t1 = utc(2026, 1, 1, 1), utc(2026, 1, 1, 2)
    rows = [
        ("a", t0, 1.0, None, 3.0, EARLY), ("a", t0, 5.0, 6.0, 7.0, LATE), ("a", t0, 5.0, 6.0, 7.0, LATE),  # replaced, landed twice
        ("a", t1, 4.0, 3.0, 2.0, EARLY),  # crossed: covers nothing
        ("b", t0, 1.0, 2.0, 3.0, EARLY), ("b", t0, 1.0, None, 3.0, EARLY),  # disputed
        ("c", t0, 1.0, 2.0, 3.0, EARLY), ("c", t0, None, 2.0, 3.0, LATE),  # withdrawn
        ("d", t0, float("nan"), 2.0, 3.0, EARLY),
    ]
    quantiles = spark.createDataFrame(rows, "series_id string, valid_at timestamp, q10_mw double, q50_mw double, q90_mw double, published_at timestamp")
    hourly = spark.createDataFrame([(s, t, 5.0) for s in "abcd" for t in (t0, t1)], "series_id string, observed_at timestamp, actual_load_mw double")
    found = forecasts.rival_intervals(quantiles, hourly).collect()
    assert [tuple(r) for r in found] == [("a", 2, 0.5, 0.0)]
