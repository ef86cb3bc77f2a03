"""Structured Streaming ingest of readings and weather payloads, and streaming reconciliation.

Late data is not dropped by an event-time watermark: a revision of any age
must replace the stored reading. State therefore lives in append-only
tables instead of operator state. Every micro-batch is written under its
batch id, so a replayed batch overwrites its own partition and a restart
from the checkpoint resumes where it stopped. Reads reduce the logs
(newest revision per instant, newest fetch per hour), so the result does not
depend on how the input was batched or in which order revisions arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.config import DEFAULT_WEATHER_LEAD
from hourwise.functions.timefn import local_date
from hourwise.operators import runs as run_ops
from hourwise.operators.hourly import densify_hours, hour_states, hourly_load
from hourwise.plans.load import actual_day_gate_frame
from hourwise.sources import payloads as payload_ops
from hourwise.sources import store
from hourwise.sources.tables import DAILY_METRICS, LOAD_READINGS, WEATHER_PAYLOADS, Tables, table_path

HOUR_STATE = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("actual_load_mw", T.DoubleType()),
        T.StructField("valid_readings", T.IntegerType()),
        T.StructField("has_conflict", T.BooleanType()),
    ]
)
WEATHER_ROWS = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("apparent_temperature", T.DoubleType()),
        T.StructField("dew_point_2m", T.DoubleType()),
        T.StructField("lead_days", T.IntegerType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
REJECTED = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


# Bytes of landed files that one micro-batch takes. A batch has a fixed cost, which many small files would each pay alone.
BATCH_BYTES = 1 << 30


def landed_stream(spark: SparkSession, input_dir: str, name: str, schema: T.StructType,
                  files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Stream of a landed table's files with an explicit schema, in batches of some files or, if given, some bytes."""
    pattern = table_path(input_dir, name).replace(".parquet", "*.parquet")
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(pattern)


def _log_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(store.BATCH, T.StringType())])


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not store.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(_log_schema(schema)).parquet(path).select(*schema.fieldNames())


def write_log(df: DataFrame, path: str, batch: str) -> None:
    """Write a micro-batch into its own partition; writing it again replaces it."""
    (
        df.withColumn(store.BATCH, F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(store.BATCH)
        .parquet(path)
    )


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop; the checkpoint makes reruns resume."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ----------------------------------------------------------------- readings


class LoadIngest:
    """Keeps a landed-readings log and per-hour states current; hourly load is read from the states.

    The landed log is partitioned by the UTC date of each reading, so the
    join with a micro-batch's touched hours reads only those dates (dynamic
    partition pruning). Only touched (series, hour) states are recomputed,
    from every revision of those hours ever landed, so a revision of any age
    replaces what was stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.landed = f"{root}/landed_load_readings"
        self.states = f"{root}/hour_states"
        self.checkpoint = f"{root}/_checkpoint"

    def handle(self, batch: DataFrame, epoch: int) -> None:
        name = f"epoch-{epoch:08d}"
        rows = batch.select(*LOAD_READINGS.fieldNames()).withColumn("observed_date", F.to_date("observed_at"))
        (
            rows.withColumn(store.BATCH, F.lit(name))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("observed_date", store.BATCH)
            .parquet(self.landed)
        )
        touched = (
            rows.where(F.col("observed_at").isNotNull())
            .select("series_id", F.date_trunc("hour", "observed_at").alias("hour"), "observed_date")
            .distinct()
        )
        schema = T.StructType(list(LOAD_READINGS.fields) + [T.StructField("observed_date", T.DateType()),
                                                            T.StructField(store.BATCH, T.StringType())])
        history = self.spark.read.schema(schema).parquet(self.landed).withColumn(
            "hour", F.date_trunc("hour", "observed_at")
        )
        relevant = history.join(touched, ["series_id", "observed_date", "hour"], "left_semi")
        write_log(hour_states(relevant.select(*LOAD_READINGS.fieldNames())), self.states, name)

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.handle, self.checkpoint)

    def current(self) -> DataFrame:
        """Hourly load from the newest state of every (series, hour)."""
        return self.current_for(None)

    def current_for(self, series: DataFrame | None) -> DataFrame:
        """Hourly load of the given series (all when None) from their newest hour states."""
        if not store.path_exists(self.spark, self.states):
            return self.spark.createDataFrame([], "series_id string, observed_at timestamp, actual_load_mw double, "
                                                  "valid_readings int")
        log = self.spark.read.schema(_log_schema(HOUR_STATE)).parquet(self.states)
        if series is not None:
            log = log.join(series, "series_id", "left_semi")
        cols = [c for c in HOUR_STATE.fieldNames() if c not in ("series_id", "hour")]
        newest = log.groupBy("series_id", "hour").agg(F.max_by(F.struct(*cols), F.col(store.BATCH)).alias("s"))
        return densify_hours(newest.select("series_id", "hour", *[F.col(f"s.{c}").alias(c) for c in cols]))


def streaming_load_ingest(spark: SparkSession, input_dir: str, root: str) -> DataFrame:
    ingest = LoadIngest(spark, root)
    ingest.run(landed_stream(spark, input_dir, "load_readings", LOAD_READINGS, bytes_per_batch=BATCH_BYTES))
    return ingest.current()


# ----------------------------------------------------------------- weather


class WeatherIngest:
    """Keeps fixed-lead weather rows and rejected payloads current."""

    def __init__(self, spark: SparkSession, root: str, lead: int = DEFAULT_WEATHER_LEAD):
        self.spark = spark
        self.lead = payload_ops.check_lead(lead)
        self.rows = f"{root}/weather_rows"
        self.rejected = f"{root}/rejected_payloads"
        self.checkpoint = f"{root}/_checkpoint"

    def handle(self, batch: DataFrame, epoch: int) -> None:
        name = f"epoch-{epoch:08d}"
        write_log(payload_ops.payload_errors(batch, self.lead), self.rejected, name)
        rows = payload_ops.fixed_lead_rows(batch, self.lead).select(*WEATHER_ROWS.fieldNames())
        write_log(rows, self.rows, name)

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.handle, self.checkpoint)

    def current(self) -> DataFrame:
        rows = read_log(self.spark, self.rows, WEATHER_ROWS)
        return payload_ops.latest_fetch(rows)

    def rejections(self) -> DataFrame:
        return read_log(self.spark, self.rejected, REJECTED)


def streaming_weather_ingest(spark: SparkSession, input_dir: str, root: str) -> DataFrame:
    ingest = WeatherIngest(spark, root)
    ingest.run(landed_stream(spark, input_dir, "weather_payloads", WEATHER_PAYLOADS, bytes_per_batch=BATCH_BYTES))
    return ingest.current().select("series_id", "observed_at", "apparent_temperature", "dew_point_2m", "payload_id")


# ------------------------------------------------------------- reconcile


class StreamingReconcile:
    """Reconciles stored runs as soon as their local day's actuals are complete."""

    def __init__(self, spark: SparkSession, input_dir: str, root: str):
        self.spark = spark
        self.tables = Tables(spark, input_dir)
        self.ingest = LoadIngest(spark, root)
        self.metrics = f"{root}/forecast_daily_metrics"
        self.values = f"{root}/forecast_actuals"
        self.checkpoint = f"{root}/_checkpoint"

    def handle(self, batch: DataFrame, epoch: int) -> None:
        name = f"epoch-{epoch:08d}"
        self.ingest.handle(batch, epoch)
        # A series is the unit of reconciliation: one new reading can turn a
        # series conflicting and so retract every one of its reconciled days.
        # Its hourly load is rebuilt from the stored per-hour states, not
        # from raw readings.
        touched_series = batch.select("series_id").distinct()
        hourly = self.ingest.current_for(touched_series)
        newest = run_ops.newest_runs(self.tables.forecast_runs).join(touched_series, "series_id", "left_semi")
        gate = actual_day_gate_frame(hourly, newest.select("series_id", "forecast_date"))
        judged = newest.join(gate.select("series_id", "forecast_date", "status"), ["series_id", "forecast_date"])
        complete = judged.where(F.col("status") == "complete")
        values = self.tables.forecast_values.join(complete.select("run_id"), "run_id", "left_semi")
        attached = run_ops.attach_actuals(values, complete, hourly)
        write_log(
            attached.select("run_id", "valid_at", "actual_load_mw", "actual_observed_at"), self.values, name
        )
        scores = run_ops.scorecards(attached).withColumn("retracted", F.lit(False))
        retract = judged.where(F.col("status") != "complete").select(
            "run_id",
            F.col("forecast_date").alias("valid_date"),
            *[F.lit(None).cast("int" if c == "evaluated_rows" else "double").alias(c) for c in run_ops.METRIC_COLUMNS],
            F.lit(True).alias("retracted"),
        )
        write_log(scores.unionByName(retract), self.metrics, name)

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.handle, self.checkpoint)

    def current(self) -> DataFrame:
        schema = T.StructType(
            [f for f in DAILY_METRICS.fields if f.name != "computed_at"] + [T.StructField("retracted", T.BooleanType())]
        )
        log = self.spark.read.schema(_log_schema(schema)).parquet(self.metrics) if store.path_exists(
            self.spark, self.metrics) else self.spark.createDataFrame([], _log_schema(schema))
        cols = [c for c in schema.fieldNames() if c not in ("run_id", "valid_date")]
        latest = log.groupBy("run_id", "valid_date").agg(
            F.max_by(F.struct(*cols), F.col(store.BATCH)).alias("m")
        )
        kept = latest.where(~F.col("m.retracted"))
        return kept.select("run_id", "valid_date", *[F.col(f"m.{c}").alias(c) for c in run_ops.METRIC_COLUMNS])


def streaming_reconcile(spark: SparkSession, input_dir: str, root: str) -> DataFrame:
    job = StreamingReconcile(spark, input_dir, root)
    job.run(landed_stream(spark, input_dir, "load_readings", LOAD_READINGS, bytes_per_batch=BATCH_BYTES))
    return job.current()
