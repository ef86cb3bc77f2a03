"""Fixed-lead weather payloads: lead rules, units, rejections and the store."""

import json

import pytest

from hourwise.sources import payloads
from hourwise.sources.tables import WEATHER_PAYLOADS

from frames import utc
import datetime as dt


def payload(hourly=None, units=None, drop=None):
    # Made-up weather response in the provider's parallel-array shape.
    h = {
        "time": ["2026-01-01T00:00", "2026-01-01T01:00"],
        "apparent_temperature": [999, 999],
        "dew_point_2m": [999, 999],
        "apparent_temperature_previous_day2": [10, None],
        "dew_point_2m_previous_day2": [5, 6],
    }
    u = {k: "°C" for k in h if k != "time"}
    if hourly:
        h.update(hourly)
    if units:
        u.update(units)
    for k in drop or []:
        h.pop(k)
    return json.dumps({"hourly": h, "hourly_units": u})


def frame(spark, bodies):
    rows = [(i, "s", dt.date(2026, 1, 1), dt.date(2026, 1, 1), utc(2026, 1, 2, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, WEATHER_PAYLOADS)


def test_lead_two_values_never_unsuffixed(spark):
    got = payloads.weather_store(frame(spark, [payload()]), 2).orderBy("observed_at").collect()
    assert [(r.apparent_temperature, r.dew_point_2m) for r in got] == [(10.0, 5.0), (None, 6.0)]


def test_rejections_in_rule_order(spark):
    bodies = [
        payload(),
        json.dumps({"error": True, "reason": "made up"}),
        payload(drop=["dew_point_2m_previous_day2"]),
        payload(units={"apparent_temperature_previous_day2": "°F"}),
        payload(hourly={"dew_point_2m_previous_day2": [5]}),
    ]
    got = {r.payload_id: r.reason for r in payloads.payload_errors(frame(spark, bodies), 2).collect()}
    assert got == {1: "no_hourly", 2: "missing_field", 3: "bad_unit", 4: "uneven_arrays"}


@pytest.mark.parametrize("lead", [0, 1, 8, 2.5, True])
def test_bad_leads_fail(lead):
    with pytest.raises(ValueError):
        payloads.check_lead(lead)


def test_newest_fetch_wins(spark):
    old = payload()
    new = payload(hourly={"apparent_temperature_previous_day2": [11, 12]})
    rows = [(1, "s", dt.date(2026, 1, 1), dt.date(2026, 1, 1), utc(2026, 1, 3), new),
            (2, "s", dt.date(2026, 1, 1), dt.date(2026, 1, 1), utc(2026, 1, 2), old)]
    got = payloads.weather_store(spark.createDataFrame(rows, WEATHER_PAYLOADS), 2).orderBy("observed_at").collect()
    assert [r.apparent_temperature for r in got] == [11.0, 12.0]


def test_fields_that_hold_no_array_disturb_no_others(spark):
    odd = payload(hourly={"elevation": 3, "note": "made up", "model": {"name": "x"}, "nothing": None})
    required = payload(hourly={"dew_point_2m_previous_day2": 5})
    rows = frame(spark, [odd, required])
    assert [(r.payload_id, r.reason) for r in payloads.payload_errors(rows, 2).collect()] == [(1, "missing_field")]
    assert [r.apparent_temperature for r in payloads.weather_store(rows, 2).orderBy("observed_at").collect()] == [10.0, None]
    assert {r.field for r in payloads.decode(rows).where("payload_id = 0").collect()} == set(json.loads(payload())["hourly"]) - {"time"}


def test_each_payload_is_parsed_once(spark, capsys):
    payloads.weather_store(frame(spark, [payload()]).checkpoint(), 2).explain()
    # One call reads the payload, the other one its arrays.
    assert capsys.readouterr().out.count("from_json(") == 2
