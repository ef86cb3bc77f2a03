"""Stored tables on plain Parquet: versioned partitions and keyed upsert logs.

Two layouts cover every stored table:

* **Versioned tables** (hourly load, hourly weather, features) are
  partitioned by their version column. Writing a version replaces only that
  partition, also when the new version has no rows; other versions stay.
* **Keyed tables** (raw store, forecast values, daily metrics, runs) are
  append-only logs of batches. Each write lands in its own `_batch`
  partition, named by the caller from the content it writes, so a rerun or
  a replayed micro-batch overwrites the same partition and changes nothing.
  Reads take, per key and column, the value of the newest batch that
  supplied that column; a column a batch did not supply keeps its older value.

No file is ever rewritten in place, so a lost executor or an aborted job
leaves at most one batch to redo.
"""

from __future__ import annotations

import time
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"
SEQ = "_seq"
SUPPLIED = "_supplied"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_version(df: DataFrame, path: str, version_col: str, version: str) -> None:
    """Make `df` the whole content of one version; other versions stay."""
    df.drop(version_col).write.mode("overwrite").parquet(f"{path}/{version_col}={quote(version)}")


def read_version(spark: SparkSession, path: str, schema: T.StructType, version_col: str, version: str) -> DataFrame:
    """Rows of one version, with every column kept even when nothing is stored."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(path).where(F.col(version_col) == F.lit(version))
    return stored.select(*schema.fieldNames())


def append_batch(df: DataFrame, path: str, batch: str, columns: list[str] | None = None,
                 seq: int | None = None) -> None:
    """Write `df` as batch `batch` of a keyed log; `columns` names the supplied value columns."""
    supplied = columns if columns is not None else df.columns
    out = df.select(
        *df.columns,
        F.array(*[F.lit(c) for c in supplied]).alias(SUPPLIED),
        F.lit(int(time.time() * 1_000_000) if seq is None else seq).cast("long").alias(SEQ),
        F.lit(batch).alias(BATCH),
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_latest(spark: SparkSession, path: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """Current rows of a keyed log: per key and column, the newest batch that supplied it."""
    log_schema = T.StructType(
        list(schema.fields)
        + [
            T.StructField(SUPPLIED, T.ArrayType(T.StringType())),
            T.StructField(SEQ, T.LongType()),
            T.StructField(BATCH, T.StringType()),
        ]
    )
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    # Dealt out by key first: grouping would else sort all rows of a file in one task, and once more after the shuffle.
    log = spark.read.schema(log_schema).parquet(path).repartition(*key)
    order = F.struct(F.col(SEQ), F.col(BATCH))
    values = [c for c in schema.fieldNames() if c not in key]
    picked = log.groupBy(*key).agg(
        *[
            F.max_by(F.struct(F.col(c).alias("v")), F.when(F.array_contains(F.col(SUPPLIED), c), order)).alias(c)
            for c in values
        ]
    )
    return picked.select(*[F.col(c) if c in key else F.col(f"{c}.v").alias(c) for c in schema.fieldNames()])


def content_key(rows: DataFrame, *columns: str) -> str:
    """Stands for a set of rows, to name the batch that holds them."""
    found = rows.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*columns)).alias("h")).first()
    return f"{found.n}-{(found.h or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def seed_once(spark: SparkSession, path: str, df: DataFrame, batch: str = "base") -> None:
    """Write the first batch of a keyed log unless it is there.

    A batch's folder appears when its write is complete, so a log that a failed write left behind is seeded again.
    """
    if not path_exists(spark, f"{path}/{BATCH}={batch}"):
        append_batch(df, path, batch, seq=0)


def with_added(landed: DataFrame, path: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """Landed rows as they are, and those that a keyed log has under other keys."""
    spark = landed.sparkSession
    if not path_exists(spark, path):
        return landed
    added = read_latest(spark, path, schema, key).dropna(subset=key)
    return landed.unionByName(added.join(landed.select(*key), key, "left_anti").select(*landed.columns))
