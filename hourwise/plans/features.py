"""Jobs that build and check model inputs: calendar and holidays, fixed-lead
weather, labeled and forecast-day features, temporal splits and the gates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.config import (
    DEFAULT_SPLITS,
    DEFAULT_WEATHER_LEAD,
    LABEL,
    LOAD_FEATURES,
    MODEL_FEATURES,
    WEATHER_FIELDS,
    SplitDefinition,
)
from hourwise.functions.numeric import is_finite
from hourwise.functions.timefn import date_sequence, is_whole_hour, local_date
from hourwise.operators import calendar as cal_ops
from hourwise.operators import features as feat_ops
from hourwise.operators.hourly import hourly_load as hourly_op
from hourwise.operators.sizing import broadcast_if_small
from hourwise.session import prepare, store_dir
from hourwise.sources import intake
from hourwise.sources import payloads as payload_ops
from hourwise.sources.tables import Tables


def _tables(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(prepare(spark), sf_dir)


def weather_store_of(t: Tables, lead: int = DEFAULT_WEATHER_LEAD, start=None, end=None) -> DataFrame:
    return payload_ops.weather_store(t.weather_payloads, lead, start, end)


def labeled_frame(t: Tables, readings: DataFrame | None = None, payloads: DataFrame | None = None) -> DataFrame:
    """Labeled features of the landed readings and payloads, or of those given."""
    hourly = hourly_op(t.load_readings if readings is None else readings).checkpoint()
    weather = payload_ops.weather_store(t.weather_payloads if payloads is None else payloads, DEFAULT_WEATHER_LEAD)
    return feat_ops.labeled_features(hourly, t.holiday_calendar, weather)


# ------------------------------------------------------------- calendar


def holiday_lookup(spark: SparkSession, sf_dir: str, start=dt.date(2019, 1, 1), end=dt.date(2041, 1, 1)) -> DataFrame:
    """Holiday flag and name for every local date of [start, end)."""
    return cal_ops.holiday_lookup(_tables(spark, sf_dir).holiday_calendar, start, end)


def holiday_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fixed holiday-name categories from the calendar, with stable 0-based codes."""
    return cal_ops.holiday_vocabulary(_tables(spark, sf_dir).holiday_calendar)


def calendar_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Local calendar and holiday features of every hourly row."""
    t = _tables(spark, sf_dir)
    rows = hourly_op(t.load_readings).select("series_id", "observed_at")
    return cal_ops.calendar_fields(rows, t.holiday_calendar, "observed_at").select(
        "series_id", "observed_at", "hour", "day_of_week", "month", "weekend", "is_holiday", "holiday_name"
    )


# -------------------------------------------------------------- weather


def decode_weather_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weather payloads as long rows of field, instant, unit and value."""
    return payload_ops.decode(_tables(spark, sf_dir).weather_payloads)


def weather_payload_errors(spark: SparkSession, sf_dir: str, lead=DEFAULT_WEATHER_LEAD) -> DataFrame:
    """Payloads the fixed-lead ingest rejects, with the first failing reason."""
    return payload_ops.payload_errors(_tables(spark, sf_dir).weather_payloads, lead)


def ingest_weather(spark: SparkSession, sf_dir: str, lead=DEFAULT_WEATHER_LEAD, start=None, end=None) -> DataFrame:
    """Raw hourly weather store from the fixed-lead fields, newest fetch winning.

    Payloads that break a rule go to the quarantine beside the store.
    """
    t, root = _tables(spark, sf_dir), store_dir(spark, sf_dir, "ingest_weather")
    rows = weather_store_of(t, lead, start, end)
    path = f"{root}/raw_weather/lead-{lead}_{start}_{end}".replace(":", "").replace(" ", "T")
    rows.write.mode("overwrite").parquet(path)
    intake.refuse_payloads(t.weather_payloads, lead, root, f"lead-{lead}")
    return t.spark.read.schema(rows.schema).parquet(path)


def weather_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly load with lead-2 weather at the exact instant; misses stay NULL."""
    t = _tables(spark, sf_dir)
    rows = hourly_op(t.load_readings).select("series_id", "observed_at", "actual_load_mw")
    return feat_ops.attach_weather(rows, weather_store_of(t), ts="observed_at").select(
        "series_id", "observed_at", "actual_load_mw", *WEATHER_FIELDS
    )


# -------------------------------------------------------------- features


def labeled_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labeled features for every real hour of every eligible local day of every series."""
    return labeled_frame(_tables(spark, sf_dir))


def forecast_day_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model inputs without label for each forecast request, from its seven prior days only."""
    t = _tables(spark, sf_dir)
    return feat_ops.forecast_day_features(
        hourly_op(t.load_readings), feat_ops.requests_of(t.forecast_runs), t.holiday_calendar, weather_store_of(t)
    )


CHECKED_COLUMNS = [*MODEL_FEATURES, LABEL]


def missing_values(frame: DataFrame, columns: list[str] = CHECKED_COLUMNS) -> DataFrame:
    """(series_id, valid_at, column) for every NULL, NaN or infinite checked value."""
    dtypes = dict(frame.dtypes)

    def bad(c: str) -> Column:
        col = F.col(c)
        if dtypes[c] in ("double", "float"):
            return ~is_finite(col)
        return col.isNull()

    flags = F.array(*[F.when(bad(c), F.lit(c)) for c in columns if c in dtypes])
    return frame.select(
        "series_id", "valid_at", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("column")
    )


def value_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing or non-finite model inputs and labels in the labeled feature table."""
    return missing_values(labeled_features(spark, sf_dir))


# ---------------------------------------------------------------- splits


def check_definition(definition: SplitDefinition) -> list[tuple[str, str]]:
    """(split, rule) for windows that run backwards or overlap another window."""
    bad = []
    rows = definition.rows()
    for name, _, start, end in rows:
        if not start < end:
            bad.append((name, "bad_window"))
    for i, (n1, _, s1, e1) in enumerate(rows):
        for n2, _, s2, e2 in rows[i + 1:]:
            if s1 < e2 and s2 < e1:
                bad.extend([(n1, "bad_window"), (n2, "bad_window")])
    return sorted(set(bad))


def split_windows(spark: SparkSession, definition: SplitDefinition) -> DataFrame:
    """One row per local date covered by the definition: (local_date, split, split_order)."""
    rows = [(n, o, s, e) for n, o, s, e in definition.rows() if s < e]
    windows = spark.createDataFrame(rows, "split string, split_order int, start date, stop date")
    return windows.select("split", "split_order", F.explode(date_sequence(F.col("start"), F.col("stop"))).alias("local_date"))


def assign_splits(frame: DataFrame, definition: SplitDefinition = DEFAULT_SPLITS) -> DataFrame:
    """Rows of `frame` whose local date lies in a split window, with the split name."""
    if check_definition(definition):
        raise ValueError("split windows overlap or run backwards")
    dates = broadcast_if_small(split_windows(frame.sparkSession, definition))
    return frame.withColumn("local_date", local_date("valid_at")).join(dates, on="local_date", how="inner").drop(
        "local_date", "split_order"
    )


def temporal_splits(spark: SparkSession, sf_dir: str, definition: SplitDefinition = DEFAULT_SPLITS) -> DataFrame:
    """Labeled-feature rows tagged with the temporal split whose window holds them."""
    return assign_splits(labeled_features(spark, sf_dir), definition).select("series_id", "valid_at", "split")


def split_violations(split_rows: DataFrame, series: DataFrame, definition: SplitDefinition) -> DataFrame:
    """Violations (series_id, split, rule) of split rows against their definition."""
    spark = split_rows.sparkSession
    names = definition.names()
    order = {n: i for i, n in enumerate(names)}
    w = Window.partitionBy("series_id", "split").orderBy("valid_at")
    gaps = split_rows.withColumn("prev", F.lag("valid_at").over(w)).groupBy("series_id", "split").agg(
        F.count_if(F.col("prev").isNotNull() & (F.col("valid_at") != F.col("prev") + F.expr("INTERVAL 1 HOUR")) & (F.col("valid_at") != F.col("prev"))).alias("gaps"),
        F.count_if(F.col("valid_at") == F.col("prev")).alias("dups"),
        F.min("valid_at").alias("first"),
        F.max("valid_at").alias("last"),
    )
    per_split = series.select("series_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("split"))
    checked = per_split.join(gaps, on=["series_id", "split"], how="left")
    rules = checked.select(
        "series_id",
        "split",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("first").isNull(), F.lit("empty")),
                    F.when(F.col("gaps") > 0, F.lit("gap_in_hours")),
                    F.when(F.col("dups") > 0, F.lit("duplicate")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("rule"),
    )
    order_expr = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(order[n]))])
    ranked = gaps.withColumn("split_order", order_expr[F.col("split")])
    seq = Window.partitionBy("series_id").orderBy("split_order")
    pairs = ranked.withColumn("next_first", F.lead("first").over(seq)).withColumn("next_split", F.lead("split").over(seq))
    misordered = pairs.where(F.col("next_first").isNotNull() & (F.col("last") >= F.col("next_first"))).select(
        "series_id", "next_split", F.lit("order").alias("rule")
    ).withColumnRenamed("next_split", "split")
    bad_def = check_definition(definition)
    out = rules.unionByName(misordered)
    if bad_def:
        defs = spark.createDataFrame(bad_def, "split string, rule string").select(
            F.lit(None).cast("string").alias("series_id"), "split", "rule"
        )
        out = out.unionByName(defs)
    return out.distinct()


def split_order_check(spark: SparkSession, sf_dir: str, definition: SplitDefinition = DEFAULT_SPLITS) -> DataFrame:
    """Split rows and definitions that overlap, run backwards or break hourly integrity.

    Rows can't be assigned by a faulty definition, so then only its faults are reported.
    """
    if faults := check_definition(definition):
        reported = spark.createDataFrame(faults, "split string, rule string")
        return reported.select(F.lit(None).cast("string").alias("series_id"), "split", "rule").distinct()
    frame = labeled_features(spark, sf_dir)
    rows = assign_splits(frame.select("series_id", "valid_at"), definition)
    series = frame.select("series_id").distinct()
    return split_violations(rows, series, definition).select("series_id", "split", "rule")


MODEL_SCHEMA = {
    "series_id": "string",
    "valid_at": "timestamp",
    **{c: "double" for c in LOAD_FEATURES},
    **{c: "smallint" for c in ("hour", "day_of_week", "month", "weekend", "is_holiday")},
    "holiday_name": "string",
    **{c: "double" for c in WEATHER_FIELDS},
    LABEL: "double",
}


def expected_schema(frame: DataFrame) -> bool:
    """True when the frame has exactly the model columns with their fixed types."""
    return {c: t for c, t in frame.dtypes if c != "split"} == MODEL_SCHEMA


def input_gate(frame: DataFrame, definition: SplitDefinition = DEFAULT_SPLITS) -> DataFrame:
    """Per series and split: rows, passed, and the sorted names of the failed rules."""
    split_rows = assign_splits(frame, definition)
    names = definition.names()
    schema_ok = expected_schema(frame)
    w = Window.partitionBy("series_id", "split").orderBy("valid_at")
    bad_value = F.lit(False)
    # A missing column fails the schema rule; the values of the others are still checked.
    for c in (c for c in CHECKED_COLUMNS if c in frame.columns):
        col = F.col(c)
        bad_value = bad_value | (~is_finite(col) if dict(frame.dtypes)[c] == "double" else col.isNull())
    stats = split_rows.withColumn("prev", F.lag("valid_at").over(w)).groupBy("series_id", "split").agg(
        F.count("*").alias("rows"),
        F.count_if(
            ~is_whole_hour(F.col("valid_at"))
            | (F.col("prev").isNotNull() & (F.col("valid_at") != F.col("prev") + F.expr("INTERVAL 1 HOUR")))
        ).alias("not_hourly"),
        F.count_if(bad_value).alias("missing"),
    )
    series = frame.select("series_id").distinct()
    per_split = series.select("series_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("split"))
    joined = per_split.join(stats, on=["series_id", "split"], how="left")
    rules = F.array(
        F.when(F.coalesce("rows", F.lit(0)) == 0, F.lit("empty")),
        F.when(F.col("missing") > 0, F.lit("missing_value")),
        F.when(F.col("not_hourly") > 0, F.lit("not_hourly")),
        F.lit(None if schema_ok else "schema").cast("string"),
    )
    failed = F.array_sort(F.filter(rules, lambda x: x.isNotNull()))
    return joined.select(
        "series_id",
        "split",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (F.size(failed) == 0).alias("passed"),
        failed.alias("failed_rules"),
    )


def model_input_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per series and split, whether its rows may enter training or scoring, with failed rules."""
    return input_gate(labeled_features(spark, sf_dir))




def weather_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per series and local month: hours with load, with both lead-2 weather values, and their share.

    A series can enter training only where every hour of a split has weather,
    so this shows which series and months the input gate will accept.
    """
    rows = weather_join(spark, sf_dir)
    month = F.trunc(local_date("observed_at"), "month")
    both = F.col("apparent_temperature").isNotNull() & F.col("dew_point_2m").isNotNull()
    load = F.col("actual_load_mw").isNotNull()
    agg = rows.groupBy("series_id", month.alias("local_month")).agg(
        F.count("*").alias("hours"),
        F.count_if(load).alias("load_hours"),
        F.count_if(both).alias("weather_hours"),
        F.count_if(load & both).alias("complete_hours"),
    )
    return agg.withColumn("complete_share", F.col("complete_hours") / F.col("hours"))
