"""Relative dashboard ranges and ordered run values."""

import datetime as dt
import os

import pytest

from hourwise.plans import forecasts

TODAY = dt.date(2026, 11, 15)


@pytest.mark.parametrize(
    "name, lo, hi",
    [
        ("today", TODAY, TODAY),
        ("yesterday", dt.date(2026, 11, 14), dt.date(2026, 11, 14)),
        ("7", dt.date(2026, 11, 9), TODAY),
        (30, dt.date(2026, 10, 17), TODAY),
        ("90", dt.date(2026, 8, 18), TODAY),
        ("all", None, None),
    ],
)
def test_bounds_are_inclusive(name, lo, hi):
    assert forecasts.date_bounds(TODAY, name) == (lo, hi)


def test_unknown_range_rejected():
    with pytest.raises(ValueError):
        forecasts.date_bounds(TODAY, "14")


def test_range_filter_keeps_both_ends(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    rows = forecasts.relative_date_range(spark, src, today=dt.date(2026, 10, 1), range_name="7").collect()
    assert rows and all(dt.date(2026, 9, 25) <= r.valid_date <= dt.date(2026, 10, 1) for r in rows)


def test_run_values_come_in_valid_time_order(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    rows = forecasts.run_values_ordered(spark, src).collect()
    assert rows and [r.valid_at for r in rows] == sorted(r.valid_at for r in rows)
    assert len({r.run_id for r in rows}) == 1
    unknown = forecasts.run_values_ordered(spark, src, run_id="no-such-run")
    assert unknown.count() == 0 and unknown.columns[:2] == ["run_id", "valid_at"]
