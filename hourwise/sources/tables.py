"""Explicit schemas and readers of the landed and stored tables.

Every table is read with its schema stated, never inferred, so a changed
file surfaces as an error rather than as silently different types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAD_READINGS = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("actual_load_mw", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_fetched_at", T.TimestampType()),
    ]
)

WEATHER_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("requested_start", T.DateType()),
        T.StructField("requested_end", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

OPERATOR_FORECASTS = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("valid_at", T.TimestampType()),
        T.StructField("forecast_mw", T.DoubleType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

OPERATOR_QUANTILES = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("valid_at", T.TimestampType()),
        T.StructField("q10_mw", T.DoubleType()),
        T.StructField("q50_mw", T.DoubleType()),
        T.StructField("q90_mw", T.DoubleType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

SERIES_CATALOG = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("commissioned_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
    ]
)

HOLIDAY_CALENDAR = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)

TRAINING_ROUNDS = T.StructType(
    [
        T.StructField("point", T.IntegerType()),
        T.StructField("q10", T.IntegerType()),
        T.StructField("q50", T.IntegerType()),
        T.StructField("q90", T.IntegerType()),
    ]
)

MODEL_VERSIONS = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("artifact_uri", T.StringType()),
        T.StructField("training_start", T.DateType()),
        T.StructField("training_end", T.DateType()),
        T.StructField("training_rounds", TRAINING_ROUNDS),
        T.StructField("training_metrics", T.StringType()),
    ]
)

FORECAST_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("horizon_start", T.TimestampType()),
        T.StructField("horizon_end", T.TimestampType()),
    ]
)

FORECAST_VALUES = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("valid_at", T.TimestampType()),
        T.StructField("point_forecast_mw", T.DoubleType()),
        T.StructField("q10_forecast_mw", T.DoubleType()),
        T.StructField("q50_forecast_mw", T.DoubleType()),
        T.StructField("q90_forecast_mw", T.DoubleType()),
    ]
)

DAILY_METRICS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("valid_date", T.DateType()),
        T.StructField("evaluated_rows", T.IntegerType()),
        T.StructField("point_mae_mw", T.DoubleType()),
        T.StructField("point_mape_percent", T.DoubleType()),
        T.StructField("q10_pinball_loss", T.DoubleType()),
        T.StructField("q50_pinball_loss", T.DoubleType()),
        T.StructField("q90_pinball_loss", T.DoubleType()),
        T.StructField("interval_coverage", T.DoubleType()),
        T.StructField("computed_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "load_readings": LOAD_READINGS,
    "training_readings": LOAD_READINGS,
    "weather_payloads": WEATHER_PAYLOADS,
    "training_payloads": WEATHER_PAYLOADS,
    "operator_forecasts": OPERATOR_FORECASTS,
    "operator_quantiles": OPERATOR_QUANTILES,
    "series_catalog": SERIES_CATALOG,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "model_versions": MODEL_VERSIONS,
    "forecast_runs": FORECAST_RUNS,
    "forecast_values": FORECAST_VALUES,
    "daily_metrics": DAILY_METRICS,
}


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one landed table of `input_dir` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


class Tables:
    """Lazy access to the tables of one input folder: `Tables(spark, d).load_readings`."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.input_dir = input_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.input_dir, name)


LANDED_FORMATS = ("parquet", "csv", "json")


CSV_NULL = "\\N"


def read_landed(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Read landed exports of table `name` in Parquet, CSV (with header) or JSON lines.

    The schema is always the table's explicit schema; timestamps in text
    formats are ISO-8601 with an offset, so instants keep their meaning. CSV
    exports mark NULL as `\\N` by default, so an empty reading text stays
    distinct from a missing one.
    """
    if fmt not in LANDED_FORMATS:
        raise ValueError(f"landed format must be one of {LANDED_FORMATS}, got {fmt!r}")
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        reader = (
            reader.option("header", "true").option("nullValue", CSV_NULL).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)
