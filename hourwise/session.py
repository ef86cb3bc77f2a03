"""Session settings every job relies on, and the shared folders it writes to."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings a job needs regardless of who built the session: instants are
# stored in UTC and must never be reinterpreted in a machine-local zone.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Tuning that only helps; applied when the caller has not chosen otherwise.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

STORE_CONF = "hourwise.store.dir"
# Bumped whenever the layout of stored tables changes.
STORE_LAYOUT = "v1"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs depend on and return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in TUNING_CONF.items():
        if key != "spark.sql.sources.partitionOverwriteMode" and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, required for lineage cuts.

    Where everything runs in one local process, a session without one gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourwise-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def store_dir(spark: SparkSession, input_dir: str, job: str) -> str:
    """Folder of the tables a job writes for one input folder.

    Defaults to a subfolder of the checkpoint folder, keyed by the input path,
    so two inputs never share stored rows; `hourwise.store.dir` overrides the root.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        # The configured folder is stable across sessions, unlike the
        # per-application subfolder Spark creates under it for checkpoints.
        base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        root = base.rstrip("/") + f"/hourwise-store-{STORE_LAYOUT}"
    key = hashlib.sha1(os.path.abspath(input_dir).encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{key}/{job}"
