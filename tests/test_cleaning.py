"""Cleaning and hourly means: junk, duplicates, conflicts and gaps."""

import datetime as dt
import re

from pyspark.sql import functions as F

from hourwise.operators.hourly import hour_states, hourly_load
from hourwise.operators.readings import conflicts_report, latest_revisions, raw_store

from frames import landed, quarter_hours, utc


def series_rows(sid, start, values):
    return [(sid, ts, v) for ts, v in zip(quarter_hours(start, values), values)]


def values_by_hour(df, sid):
    return [(r.observed_at.replace(tzinfo=None), r.actual_load_mw) for r in
            df.where(f"series_id = '{sid}'").orderBy("observed_at").collect()]


def test_partial_hour_mean_ignores_nan(spark):
    start = utc(2026, 1, 5, 10)
    rows = series_rows("a", start, ["100", "110", "120", "NaN", "1000", "1000", "1000", "1000"])
    rows += series_rows("b", start, ["1", "2", "3", "4"])
    got = values_by_hour(hourly_load(landed(spark, rows)), "a")
    assert [v for _, v in got] == [110.0, 1000.0]


def test_absent_hour_is_a_null_row(spark):
    rows = [("a", utc(2026, 1, 5, 10), "1"), ("a", utc(2026, 1, 5, 12), "3")]
    got = values_by_hour(hourly_load(landed(spark, rows)), "a")
    assert got == [(dt.datetime(2026, 1, 5, 10), 1.0), (dt.datetime(2026, 1, 5, 11), None),
                   (dt.datetime(2026, 1, 5, 12), 3.0)]


def test_bounds_give_every_hour(spark):
    rows = [("a", utc(2026, 1, 5, h), str(h)) for h in range(1, 23)]
    got = hourly_load(landed(spark, rows), utc(2026, 1, 5), utc(2026, 1, 6)).orderBy("observed_at").collect()
    assert len(got) == 24
    assert got[0].actual_load_mw is None and got[-1].actual_load_mw is None


def test_junk_and_infinity_are_missing(spark):
    start = utc(2026, 1, 5, 10)
    rows = series_rows("a", start, ["100", "bad", "inf", "120", None, None, None, None])
    got = values_by_hour(hourly_load(landed(spark, rows)), "a")
    assert [v for _, v in got] == [110.0, None]


def test_unusual_numbers_are_valid(spark):
    # Made-up readings in landed text forms.
    rows = [("a", utc(2026, 1, 5, 10), " 12.5 "), ("a", utc(2026, 1, 5, 11), "1.2e3"),
            ("a", utc(2026, 1, 5, 12), "1,234.5"), ("a", utc(2026, 1, 5, 13), "−5"),
            ("a", utc(2026, 1, 5, 14), "-Infinity")]
    got = [r.actual_load_mw for r in raw_store(landed(spark, rows)).orderBy("observed_at").collect()]
    assert got == [12.5, 1200.0, None, None, None]


def test_repeated_rows_collapse_and_conflicts_exclude(spark):
    start = utc(2026, 1, 5, 10)
    base = series_rows("a", start, ["100", "110", "120", "130"])
    repeated = list(reversed(base + [base[0]]))
    assert [v for _, v in values_by_hour(hourly_load(landed(spark, repeated)), "a")] == [115.0]
    conflicting = base + [("a", base[0][1], "999")] + series_rows("b", start, ["5"])
    df = landed(spark, conflicting)
    assert hourly_load(df).where("series_id = 'a'").count() == 0
    assert hourly_load(df).where("series_id = 'b'").count() == 1
    report = conflicts_report(df).collect()
    assert [(r.series_id, r.n_values, list(r.values)) for r in report] == [("a", 2, ["100", "999"])]


def test_later_revision_wins_even_when_null(spark):
    ts = utc(2026, 1, 5, 10)
    rows = [("a", ts, "100", utc(2026, 1, 6)), ("a", ts, None, utc(2026, 1, 7)),
            ("a", ts, "300", utc(2026, 1, 6, 12))]
    got = raw_store(landed(spark, rows)).collect()
    assert len(got) == 1 and got[0].actual_load_mw is None


def test_hourly_load_reads_no_provenance(spark, tmp_path):
    """Area and source don't decide an hour's load, so they are neither read nor shuffled with its readings."""
    path = str(tmp_path / "readings")
    spark.sql(
        "select 's' series_id, timestamp'2026-01-05 10:00:00' + make_interval(0, 0, 0, 0, 0, 15 * id) observed_at, "
        "element_at(array('10', ' 20\t', 'n/a', '1,5'), cast(id + 1 as int)) actual_load_mw, 'a' area_code, 'x' source, "
        "timestamp'2026-01-06' source_fetched_at from range(4)"
    ).write.parquet(path)
    found = hourly_load(spark.read.parquet(path))
    assert [(r.actual_load_mw, r.valid_readings) for r in found.collect()] == [(15.0, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "actual_load_mw" in plan and "area_code" not in plan and "source#" not in plan


def test_readings_are_sorted_by_a_number_for_each_hour(spark):
    """Names that begin alike make sorting slow, so they must not lead; one hour of one series stays one group."""
    rows = series_rows("meter-1", utc(2026, 1, 5, 10), ["1", "2", "3", None, "5"]) + series_rows("meter-2", utc(2026, 1, 5, 10), ["1"])
    latest = latest_revisions(landed(spark, rows), by_hour=True)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Sort \[(\w+)#", plan) == ["place"]
    groups = latest.groupBy("place").agg(F.countDistinct("series_id", "hour").alias("hours"), F.count("*").alias("n")).collect()
    assert sorted((r.hours, r.n) for r in groups) == [(1, 1), (1, 1), (1, 4)]


def test_a_missing_text_beside_a_value_is_a_conflict(spark):
    at = utc(2026, 1, 5, 10)
    rows = [("a", at, "1"), ("a", at, None), ("b", at, None), ("b", at, None), ("c", at, "1"), ("c", at, "1")]
    for by_hour in (False, True):
        found = latest_revisions(landed(spark, rows), by_hour).orderBy("series_id").collect()
        assert [r.conflict for r in found] == [True, False, False]


def test_instants_are_counted_in_the_pass_that_makes_hourly_means(spark):
    at, later = utc(2026, 1, 5, 10), utc(2026, 2, 1)
    rows = [("a", at, "1"), ("a", at, "3", later), ("a", utc(2026, 1, 5, 10, 30), "5"), ("a", utc(2026, 1, 5, 11), "7")]
    revised = F.count_if(F.col("first_fetch") != F.col("source_fetched_at")).alias("revised")
    found = hour_states(landed(spark, rows), revised, F.count("*").alias("instants")).orderBy("hour").collect()
    assert [(r.actual_load_mw, r.revised, r.instants) for r in found] == [(4.0, 1, 2), (7.0, 0, 1)]
