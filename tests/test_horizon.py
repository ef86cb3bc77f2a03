"""Horizon integrity of stored runs on hand-built runs, one rule each."""

import datetime as dt

from hourwise.plans.forecasts import horizon_violations
from hourwise.sources.tables import FORECAST_RUNS, FORECAST_VALUES

from frames import local, utc


def run(run_id, day, start=None, end=None):
    d = dt.date.fromisoformat(day)
    nxt = d + dt.timedelta(days=1)
    return (run_id, "s", "m", d, utc(2026, 1, 1), start or local(d.year, d.month, d.day),
            end or local(nxt.year, nxt.month, nxt.day))


def hours(run_id, day):
    d = dt.date.fromisoformat(day)
    t, end = local(d.year, d.month, d.day), local(*(d + dt.timedelta(days=1)).timetuple()[:3])
    out = []
    while t < end:
        out.append((run_id, t, 1.0, 0.5, 1.0, 1.5))
        t += dt.timedelta(hours=1)
    return out


def test_each_rule(spark):
    runs = [run("clean", "2026-10-25"), run("gaps", "2026-03-29"), run("bounds", "2026-06-01", start=utc(2026, 6, 1)),
            run("empty", "2026-06-02")]
    values = hours("clean", "2026-10-25") + hours("bounds", "2026-06-01")
    gap_hours = hours("gaps", "2026-03-29")
    missing = gap_hours.pop(3)
    values += gap_hours
    values.append(gap_hours[0])                                          # the same hour twice
    values.append(("gaps", utc(2026, 3, 29, 5, 30), 1.0, 0.5, 1.0, 1.5))  # off the whole hour
    values.append(("gaps", utc(2026, 3, 30, 12), 1.0, 0.5, 1.0, 1.5))     # outside the local day
    out = horizon_violations(spark.createDataFrame(runs, FORECAST_RUNS), spark.createDataFrame(values, FORECAST_VALUES))
    got = {(r.run_id, r.rule) for r in out.collect()}
    assert ("clean", "missing_hour") not in got and not any(r == "clean" for r, _ in got)
    assert {("gaps", "missing_hour"), ("gaps", "duplicate"), ("gaps", "not_whole_hour"), ("gaps", "extra_hour"),
            ("bounds", "bad_bounds"), ("empty", "missing_hour")} <= got
    empty_rows = out.where("run_id = 'empty'").count()
    assert empty_rows == 24
    missed = [r.valid_at for r in out.where("run_id = 'gaps' AND rule = 'missing_hour'").collect()]
    assert missed == [missing[1].replace(tzinfo=None)]
