"""Streaming jobs: apply the landed feeds as streams to stored targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncframe.jobs.common import RUN_CLOCK, landing
from syncframe.session import run_dir
from syncframe.sinks.tables import TableStore
from syncframe.streaming import pages, upsert


def _landed(tables_dir: str, table: str) -> str:
    """The landed table, a file or a folder of files; a stream takes a single file only from a pattern."""
    return f"{tables_dir}/{{{table}.parquet}}"


def stream_time_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed report rows into the time-entry target; equals the replayed sync."""
    t = landing(spark, tables_dir)
    root = run_dir(spark, "time-entries-stream")
    return upsert.stream_time_entries(
        spark,
        _landed(tables_dir, "time_entries"),
        t.people,
        t.projects,
        TableStore(spark, root),
        f"{root}/_checkpoints/time_entries",
        RUN_CLOCK,
    )


def stream_collection_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw collection pages into the collection targets; equals the replayed sync."""
    landing(spark, tables_dir)
    root = run_dir(spark, "collections-stream")
    return pages.stream_collection_pages(
        spark, _landed(tables_dir, "collection_pages"), TableStore(spark, root), f"{root}/_checkpoints/collection_pages"
    )
