"""Column expressions for the two time axes.

Instants are `TimestampType` in UTC. Local wall-clock labels are
`TimestampNTZType` and exist only for lookups. Labels are always derived
from instants, never the reverse, so the ambiguous autumn hour never has to
be resolved from a label. All expressions assume the session zone is UTC
(see `hourwise.session.prepare`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourwise.config import ZONE



def one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_clock(ts: Column | str, zone: str = ZONE) -> Column:
    """Local wall-clock label (timestamp_ntz) of a UTC instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def local_date(ts: Column | str, zone: str = ZONE) -> Column:
    """Local calendar date of a UTC instant."""
    return F.to_date(local_clock(ts, zone))


def local_midnight(d: Column | str, zone: str = ZONE) -> Column:
    """UTC instant at which the local date `d` begins."""
    return F.to_utc_timestamp(_col(d).cast("timestamp"), zone)


def utc_offset_minutes(ts: Column | str, zone: str = ZONE) -> Column:
    """Offset of local time from UTC at an instant, in minutes."""
    wall = F.from_utc_timestamp(_col(ts), zone)
    return ((F.unix_micros(wall) - F.unix_micros(_col(ts))) / F.lit(60_000_000)).cast("int")


def label_existed(clock: Column | str, zone: str = ZONE) -> Column:
    """False only for local labels that never existed (the spring-forward hour)."""
    c = _col(clock)
    back = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.convert_timezone(F.lit(zone), F.lit("UTC"), c))
    return back == c


def hour_sequence(start: Column, end: Column) -> Column:
    """Whole hours in [start, end) as an array; empty when end <= start."""
    return F.when(end > start, F.sequence(start, end - one_hour(), one_hour())).otherwise(
        F.array().cast("array<timestamp>")
    )


def clock_sequence(start: Column, end_inclusive: Column) -> Column:
    """Whole-hour wall-clock labels from start to end, both included."""
    return F.when(
        end_inclusive >= start, F.sequence(start, end_inclusive, one_hour())
    ).otherwise(F.array().cast("array<timestamp_ntz>"))


def date_sequence(start: Column, end_exclusive: Column) -> Column:
    """Dates in [start, end); empty when end <= start."""
    return F.when(
        end_exclusive > start, F.sequence(start, F.date_sub(end_exclusive, 1))
    ).otherwise(F.array().cast("array<date>"))


def day_hours(d: Column | str, zone: str = ZONE) -> Column:
    """Real hourly instants of local day `d`: 23, 24 or 25 of them."""
    d = _col(d)
    return hour_sequence(local_midnight(d, zone), local_midnight(F.date_add(d, 1), zone))


def real_hours_in_day(d: Column | str, zone: str = ZONE) -> Column:
    """Number of real hours of local day `d` (23, 24 or 25)."""
    d = _col(d)
    span = F.unix_seconds(local_midnight(F.date_add(d, 1), zone)) - F.unix_seconds(local_midnight(d, zone))
    return (span / F.lit(3600)).cast("int")


def is_whole_hour(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts)) == _col(ts)


def lit_date(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def lit_instant(value: dt.datetime | str) -> Column:
    """A literal UTC instant; naive values are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp")


def check_window(start, end) -> None:
    """Half-open window rule: when both bounds are given, start must precede end."""
    if start is not None and end is not None and not start < end:
        raise ValueError(f"window start {start} must precede end {end}")


def check_whole_hours(*bounds) -> None:
    for b in bounds:
        if b is None:
            continue
        if isinstance(b, str):
            b = dt.datetime.fromisoformat(b.replace("Z", "+00:00"))
        if isinstance(b, dt.datetime) and (b.minute or b.second or b.microsecond):
            raise ValueError(f"bound {b} is not on a whole hour")
