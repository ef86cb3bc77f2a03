"""Small hand-built frames for the golden-value tests."""

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import types as T

from hourwise.sources.tables import LOAD_READINGS

AMS = ZoneInfo("Europe/Amsterdam")
UTC = dt.timezone.utc
HOURLY = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("actual_load_mw", T.DoubleType()),
    ]
)


def utc(y, m, d, h=0, mi=0):
    return dt.datetime(y, m, d, h, mi, tzinfo=UTC)


def local(y, m, d, h=0, mi=0, fold=0):
    return dt.datetime(y, m, d, h, mi, tzinfo=AMS, fold=fold).astimezone(UTC)


FETCH = utc(2026, 1, 20, 6)


def landed(spark, rows):
    """Landed readings from (series_id, observed_at, text[, fetched_at]) tuples."""
    full = [
        (r[0], r[1], r[2], "GA-01", "scada", r[3] if len(r) > 3 else FETCH) for r in rows
    ]
    return spark.createDataFrame(full, LOAD_READINGS)


def hourly(spark, rows):
    return spark.createDataFrame(rows, HOURLY)


def quarter_hours(start, values):
    return [start + dt.timedelta(minutes=15 * i) for i in range(len(values))]
