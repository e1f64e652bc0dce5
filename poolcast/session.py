"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

AS_OF_CONF = "poolcast.asOf"


def ensure_utc(spark: SparkSession) -> None:
    """Instants are compared and rendered in UTC; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A result document that repeats a key is valid JSON; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def workspace(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Checkpoints and stored tables live below it, so they survive the loss of
    any executor. A local session that names no such folder (a laptop or a
    test run) gets a fresh local one; on a cluster that is an error, because
    every executor would write to its own disk.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="poolcast-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the workspace for one run of a job."""
    return os.path.join(workspace(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def sized(df: DataFrame, purpose: str = "dimension") -> DataFrame:
    """Write `df` to a new folder of the workspace and read it back.

    Spark then knows its real size, and broadcasts it in a join only if it is
    small. Use it for derived dimensions such as outcomes and deadlines, whose
    size cannot be estimated from their plan.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_of(spark: SparkSession, default: str) -> str:
    """The settlement instant of a run: the `poolcast.asOf` setting, else `default`."""
    return spark.conf.get(AS_OF_CONF, None) or default
