"""Clock-aligned lags on ordinary, spring and autumn days, and causality."""

import datetime as dt

from pyspark.sql import functions as F

from hourwise.operators import clock as clock_ops
from hourwise.operators.features import forecast_day_features, labeled_features
from hourwise.sources.tables import HOLIDAY_CALENDAR

from frames import AMS, hourly, local, utc

LAGS = ["load_lag_1d_same_clock_hour", "load_lag_7d_same_clock_hour", "load_mean_24_clock_hours_ending_1d_ago"]


def ramp(spark, sid="a", hours=240, start=None):
    start = start or local(2026, 1, 1)
    return hourly(spark, [(sid, start + dt.timedelta(hours=i), float(i)) for i in range(hours)])


def calendar(spark):
    return spark.createDataFrame([(dt.date(2026, 1, 1), "New Year")], HOLIDAY_CALENDAR)


def lag_rows(h):
    feats = clock_ops.series_lag_features(h)
    return clock_ops.attach_by_clock(h, feats, "observed_at")


def test_ramp_lags(spark):
    h = ramp(spark).unionByName(ramp(spark, "b").withColumn("actual_load_mw", F.col("actual_load_mw") * 1000))
    row = lag_rows(h).where((F.col("series_id") == "a") & (F.col("observed_at") == local(2026, 1, 9, 8))).first()
    assert (row[LAGS[0]], row[LAGS[1]], row[LAGS[2]]) == (176.0, 32.0, 164.5)


def test_ramp_labeled_rows(spark):
    out = labeled_features(ramp(spark), calendar(spark), None)
    assert out.count() == 72
    first = out.orderBy("valid_at").first()
    assert first.valid_at == local(2026, 1, 8).replace(tzinfo=None) or first.valid_at.date() == dt.date(2026, 1, 7)


def test_ramp_without_first_row_starts_a_day_later(spark):
    out = labeled_features(ramp(spark).where(F.col("actual_load_mw") > 0), calendar(spark), None)
    assert out.agg(F.min("valid_at")).first()[0] == local(2026, 1, 9).replace(tzinfo=None)


def day_values(spark, first_day, days, special=None):
    """Local days from `first_day` with value 100 * day of year + hour, some values replaced."""
    rows = []
    start = local(first_day.year, first_day.month, first_day.day)
    end = local(*(first_day + dt.timedelta(days=days)).timetuple()[:3])
    t = start
    while t < end:
        wall = t.astimezone(AMS)
        v = 100.0 * wall.timetuple().tm_yday + wall.hour
        if special and (wall.date(), wall.hour, wall.fold) in special:
            v = special[(wall.date(), wall.hour, wall.fold)]
        rows.append(("a", t, v))
        t += dt.timedelta(hours=1)
    return hourly(spark, rows)


def requests(spark, day):
    return spark.createDataFrame([("a", day)], "series_id string, forecast_date date")


def test_autumn_target_both_two_oclock_rows_share_lags(spark):
    special = {(dt.date(2026, 10, 24), 2, 0): 100.0, (dt.date(2026, 10, 18), 2, 0): 200.0}
    h = day_values(spark, dt.date(2026, 10, 15), 10, special)
    out = forecast_day_features(h, requests(spark, dt.date(2026, 10, 25)), calendar(spark), None)
    assert out.count() == 25
    two = out.where(F.col("hour") == 2).select(LAGS[0], LAGS[1]).collect()
    assert [(r[0], r[1]) for r in two] == [(100.0, 200.0), (100.0, 200.0)]


def test_autumn_repeated_hour_folds_to_mean(spark):
    special = {(dt.date(2026, 10, 25), 2, 0): 100.0, (dt.date(2026, 10, 25), 2, 1): 500.0}
    h = day_values(spark, dt.date(2026, 10, 18), 16, special)
    rows = lag_rows(h)
    d1 = rows.where(F.col("observed_at") == local(2026, 10, 26, 2)).first()
    d7 = rows.where(F.col("observed_at") == local(2026, 11, 1, 2)).first()
    assert d1[LAGS[0]] == 300.0 and d7[LAGS[1]] == 300.0


def test_spring_gap_filled_from_neighbours(spark):
    special = {(dt.date(2026, 3, 29), 1, 0): 100.0, (dt.date(2026, 3, 29), 3, 0): 300.0}
    h = day_values(spark, dt.date(2026, 3, 22), 16, special)
    rows = lag_rows(h)
    d1 = rows.where(F.col("observed_at") == local(2026, 3, 30, 2)).first()
    d7 = rows.where(F.col("observed_at") == local(2026, 4, 5, 2)).first()
    assert d1[LAGS[0]] == 200.0 and d7[LAGS[1]] == 200.0


def test_forecast_features_ignore_target_day_load(spark):
    base = day_values(spark, dt.date(2026, 3, 20), 12)
    day = dt.date(2026, 3, 30)
    changed = base.withColumn(
        "actual_load_mw",
        F.when(F.col("observed_at") >= local(2026, 3, 30), F.lit(float("nan"))).otherwise(F.col("actual_load_mw")),
    )
    a = forecast_day_features(base, requests(spark, day), calendar(spark), None).orderBy("valid_at").collect()
    b = forecast_day_features(changed, requests(spark, day), calendar(spark), None).orderBy("valid_at").collect()
    assert len(a) == 24 and a == b


def test_history_and_live_features_agree(spark):
    h = day_values(spark, dt.date(2026, 3, 20), 14)
    hist = labeled_features(h, calendar(spark), None).drop("actual_load_mw")
    live = forecast_day_features(h, requests(spark, dt.date(2026, 3, 31)), calendar(spark), None).drop("forecast_date")
    day = hist.where((F.col("valid_at") >= local(2026, 3, 31)) & (F.col("valid_at") < local(2026, 4, 1)))
    assert sorted(day.collect()) == sorted(live.collect())


def test_calendar_values(spark):
    from hourwise.operators.calendar import calendar_fields

    rows = hourly(spark, [("a", local(2026, 1, 1, 12), 1.0), ("a", local(2026, 3, 29, 12), 1.0),
                          ("a", local(2026, 10, 25, 12), 1.0)])
    got = calendar_fields(rows, calendar(spark), "observed_at").orderBy("observed_at").collect()
    assert [(r.day_of_week, r.month, r.weekend, r.is_holiday) for r in got] == [(3, 1, 0, 1), (6, 3, 1, 0), (6, 10, 1, 0)]
    assert got[0].holiday_name == "New Year" and got[1].holiday_name == "none"
