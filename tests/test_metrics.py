"""Metric and conformal values on hand-worked rows."""

import pytest
from pyspark.sql import functions as F

from hourwise.functions.scoring import coverage, mae, mape, pinball
from hourwise.operators.runs import approx_conformal_adjustments, conformal_adjustments


def scored(spark, actual, predicted):
    return spark.createDataFrame([("a", float(y), float(p)) for y, p in zip(actual, predicted)],
                                 "series_id string, y double, p double")


def test_point_metrics(spark):
    df = scored(spark, [100, 200], [90, 220])
    row = df.agg(mae(F.col("y"), F.col("p")), mape(F.col("y"), F.col("p")), pinball(F.col("y"), F.col("p"), 0.5)).first()
    assert tuple(row) == pytest.approx((15.0, 10.0, 7.5))


def test_mape_with_zero_actual_is_null(spark):
    df = scored(spark, [0, 200], [90, 220])
    assert df.agg(mape(F.col("y"), F.col("p"))).first()[0] is None


def cal(spark):
    rows = [("a", 0.0, 2.0, 8.0), ("a", 10.0, 8.0, 12.0), ("a", 20.0, 18.0, 22.0), ("a", 30.0, 25.0, 26.0),
            ("b", 5.0, 0.0, 10.0)]
    return spark.createDataFrame(rows, "series_id string, actual_load_mw double, q10_forecast_mw double, "
                                       "q90_forecast_mw double")


def test_conformal_adjustment(spark):
    got = {r.series_id: r for r in conformal_adjustments(cal(spark), 0.75).collect()}
    assert got["a"].adjustment == 4.0 and got["a"].n == 4
    assert got["a"].coverage_before == 0.5 and got["a"].coverage_after == 1.0
    assert got["b"].adjustment == 0.0


def test_approx_conformal_matches_on_small_sets(spark):
    got = {r.series_id: r for r in approx_conformal_adjustments(cal(spark), 0.75).collect()}
    assert got["a"].adjustment in (2.0, 4.0) and got["a"].n == 4


def test_coverage_counts_missing_bound_as_outside(spark):
    df = spark.createDataFrame([(1.0, 0.0, 2.0), (1.0, None, 2.0)], "y double, lo double, hi double")
    assert df.agg(coverage(F.col("y"), F.col("lo"), F.col("hi"))).first()[0] == 0.5


def test_coverage_must_be_in_range(spark):
    with pytest.raises(ValueError):
        conformal_adjustments(cal(spark), 0.0)
