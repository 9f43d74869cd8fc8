"""Session settings and the shared work location.

Jobs write tables, staging copies and streaming checkpoints under one shared
folder that every executor can reach. It comes from the session's
``spark.checkpoint.dir``; a caller may pass another location explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000


def use_utc(spark: SparkSession) -> None:
    """Pull dates, work dates and audit times are all defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def tune(spark: SparkSession) -> None:
    """Runtime settings the jobs rely on: UTC, adaptive execution and skew splitting.

    Adaptive execution measures each shuffle before planning the next stage:
    it turns a join into a broadcast join only when the measured side is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``, coalesces small
    partitions, and splits skewed join partitions (one hot project or user).
    A task writes the parts of a table side by side, up to 64 of them, and need
    not hold all its rows to sort them by part first.
    """
    use_utc(spark)
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
        ("spark.sql.maxConcurrentOutputFileWriters", "64"),
    ):
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:  # a remote session has no SparkContext
            configured = None
    if not configured:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or pass a location explicitly"
        )
    return configured.rstrip("/")


def run_dir(spark: SparkSession, label: str, root: str | None = None) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    base = (root or shared_dir(spark)).rstrip("/")
    return f"{base}/syncframe-runs/{label}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *order: str) -> DataFrame:
    """``df`` dealt evenly over the session's shuffle partitions, each sorted by ``order``.

    JSON text packs into few small files, which as few tasks would parse. Rows
    in order let Parquet skip the pages that a filter on ``order`` rules out.
    """
    dealt = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return dealt.sortWithinPartitions(*order) if order else dealt


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, so that Spark knows its size before it plans a join."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored, and broadcast by joins if it has at most ``BROADCAST_ROWS`` rows.

    For short rows such as keys and ids, to be joined to many wide ones: a few
    hundred MB in memory spare a shuffle of all the others.
    """
    kept = stored(df, label)
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept
