"""Weather response payloads: JSON parallel arrays to rows.

A payload holds an `hourly` object of parallel arrays (`time` plus one array
per field) and an `hourly_units` map. The JSON is parsed once per payload
with an explicit schema; parallel arrays are zipped into rows, so the work
is spread over payloads and never passes through the driver. A time that can't
be read becomes a NULL instant and stops nothing else.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.config import WEATHER_FIELDS, WEATHER_LEAD_RANGE, WEATHER_SOURCE, WEATHER_UNIT, ZONE

PAYLOAD_SCHEMA = "hourly map<string,string>, hourly_units map<string,string>"
TIME_PATTERN = "yyyy-MM-dd'T'HH:mm"
ID_COLUMNS = ["payload_id", "series_id", "requested_start", "requested_end", "fetched_at"]


def parse(payloads: DataFrame) -> DataFrame:
    """Adds `hourly` and `units` maps parsed from the JSON text.

    Fields of `hourly` are read one by one: those that hold no array are left out and don't disturb the others.
    """
    # Few payloads fill a file, so they are dealt out before the slow part.
    tasks = 4 * payloads.sparkSession.sparkContext.defaultParallelism
    dealt = payloads.repartition(tasks, "series_id", "payload_id")
    parsed = _once(dealt.select(*ID_COLUMNS, F.from_json(F.col("payload"), PAYLOAD_SCHEMA).alias("json")), hourly="json.hourly", units="json.hourly_units")
    array = lambda _, text: F.when(text.startswith("["), F.from_json(text, "array<string>"))
    fields = F.map_filter(F.transform_values("hourly", array), lambda _, values: values.isNotNull())
    return _once(parsed, hourly=fields, units="units")


def _once(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Id columns and `columns`, computed once a row; a plain column would be parsed again wherever a later filter names it."""
    found = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()])
    return rows.select(*ID_COLUMNS, F.inline(F.array(found)))


def even_arrays(hourly: Column) -> Column:
    """True when `time` exists and every array has its length."""
    times = F.element_at(hourly, F.lit("time"))
    return times.isNotNull() & F.forall(F.map_values(hourly), lambda a: F.coalesce(F.size(a) == F.size(times), F.lit(False)))


def decode(payloads: DataFrame) -> DataFrame:
    """Long rows (payload_id, series_id, fetched_at, observed_at, field, unit, value)."""
    parsed = parse(payloads)
    ok = parsed.where(F.col("hourly").isNotNull() & even_arrays(F.col("hourly")))
    fields = ok.select(
        "payload_id",
        "series_id",
        "fetched_at",
        "units",
        F.element_at("hourly", F.lit("time")).alias("times"),
        F.explode(F.map_filter("hourly", lambda k, v: k != F.lit("time"))).alias("field", "values"),
    )
    # Each row gets its own time and value, never the whole arrays.
    cells = fields.select(
        "payload_id", "series_id", "fetched_at", "field", F.element_at("units", F.col("field")).alias("unit"),
        F.inline(F.arrays_zip(F.col("times").alias("time"), F.col("values").alias("raw"))),
    )
    return cells.select(
        "payload_id",
        "series_id",
        "fetched_at",
        F.try_to_timestamp("time", F.lit(TIME_PATTERN)).alias("observed_at"),
        "field",
        "unit",
        F.col("raw").try_cast("double").alias("value"),
    )


def check_lead(lead) -> int:
    """The fixed lead N must be an integer from 2 to 7; anything else fails the job."""
    lo, hi = WEATHER_LEAD_RANGE
    if isinstance(lead, bool) or not isinstance(lead, int) or not lo <= lead <= hi:
        raise ValueError(f"weather lead must be an integer from {lo} to {hi}, got {lead!r}")
    return lead


def lead_fields(lead: int) -> list[str]:
    return [f"{name}_previous_day{lead}" for name in WEATHER_FIELDS]


def rejection_reason(hourly: Column, units: Column, lead: int) -> Column:
    """First failing rule of a payload, or NULL when it passes."""
    required = lead_fields(lead)
    times = F.element_at(hourly, F.lit("time"))
    arrays = [F.element_at(hourly, F.lit(f)) for f in required]
    missing = times.isNull()
    for a in arrays:
        missing = missing | a.isNull()
    bad_unit = F.lit(False)
    for f in required:
        bad_unit = bad_unit | F.coalesce(F.element_at(units, F.lit(f)) != F.lit(WEATHER_UNIT), F.lit(True))
    uneven = F.lit(False)
    for a in arrays:
        uneven = uneven | (F.size(a) != F.size(times))
    return (
        F.when(hourly.isNull(), F.lit("no_hourly"))
        .when(missing, F.lit("missing_field"))
        .when(bad_unit, F.lit("bad_unit"))
        .when(uneven, F.lit("uneven_arrays"))
    )


def payload_errors(payloads: DataFrame, lead: int) -> DataFrame:
    """Payloads the fixed-lead ingest rejects: (payload_id, series_id, reason)."""
    lead = check_lead(lead)
    parsed = parse(payloads)
    reason = rejection_reason(F.col("hourly"), F.col("units"), lead)
    return parsed.select("payload_id", "series_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def _local_bound(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZoneInfo(ZONE))
    if value.minute or value.second or value.microsecond:
        raise ValueError(f"window bound {value} is not on a whole hour")
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def fixed_lead_rows(payloads: DataFrame, lead: int, start=None, end=None) -> DataFrame:
    """Hourly rows of accepted payloads from the lead-N fields only, inside each requested range."""
    lead = check_lead(lead)
    at_field, dp_field = lead_fields(lead)
    parsed = parse(payloads)
    ok = parsed.where(rejection_reason(F.col("hourly"), F.col("units"), lead).isNull())
    cells = ok.select(
        *ID_COLUMNS,
        F.inline(F.arrays_zip(*[F.element_at("hourly", F.lit(f)).alias(n) for f, n in (("time", "time"), (at_field, "at"), (dp_field, "dp"))])),
    )
    rows = cells.select(
        *ID_COLUMNS,
        F.try_to_timestamp("time", F.lit(TIME_PATTERN)).alias("observed_at"),
        F.col("at").try_cast("double").alias(WEATHER_FIELDS[0]),
        F.col("dp").try_cast("double").alias(WEATHER_FIELDS[1]),
    )
    lo = F.col("requested_start").cast("timestamp")
    hi = F.date_add("requested_end", 1).cast("timestamp")
    rows = rows.where((F.col("observed_at") >= lo) & (F.col("observed_at") < hi))
    if start is not None and end is not None and not _local_bound(start) < _local_bound(end):
        raise ValueError("weather window start must precede end")
    if start is not None:
        rows = rows.where(F.col("observed_at") >= F.lit(_local_bound(start).isoformat(sep=" ")).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("observed_at") < F.lit(_local_bound(end).isoformat(sep=" ")).cast("timestamp"))
    return rows.withColumn("lead_days", F.lit(lead).cast("int"))


def latest_fetch(rows: DataFrame) -> DataFrame:
    """Per (series_id, observed_at) the row of the newest fetch, then the greatest payload id."""
    cols = [*WEATHER_FIELDS, "lead_days", "payload_id", "fetched_at"]
    best = rows.groupBy("series_id", "observed_at").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "payload_id")).alias("w")
    )
    return best.select("series_id", "observed_at", *[F.col(f"w.{c}").alias(c) for c in cols])


def weather_store(payloads: DataFrame, lead: int, start=None, end=None) -> DataFrame:
    """The raw hourly weather store: fixed-lead values, newest fetch winning."""
    latest = latest_fetch(fixed_lead_rows(payloads, lead, start, end))
    return latest.select(
        "series_id",
        "observed_at",
        *WEATHER_FIELDS,
        "lead_days",
        F.lit(WEATHER_SOURCE).alias("source"),
        "payload_id",
        "fetched_at",
    )
