"""Planning feeds: the target state after every pull is applied.

Pulls of a feed are ordered by their earliest ``pulled_at``, then ``pull_id``.
Each pull stages one row per id (greatest version, NULL versions last, ties to
the later ``(page, pos)``) and upserts it, so the final target holds, per id,
the staged row of the latest pull holding the id. ``current_records`` computes
that state with one window; ``syncframe.plans.sync`` replays it pull by pull.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.operators.dedup import top_one, version_column
from syncframe.sources.landed import LANDING_COLUMNS


def with_pull_start(df: DataFrame) -> DataFrame:
    """Add ``pull_start``, the earliest ``pulled_at`` of each pull.

    One small aggregate (one row per pull) joined back; the join side is
    bounded by the number of pulls, not by the data.
    """
    starts = df.groupBy("pull_id").agg(F.min("pulled_at").alias("pull_start"))
    return df.join(starts, "pull_id")


def source_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in LANDING_COLUMNS and c != "pull_start"]


def current_records(df: DataFrame, key: str = "id", version: str | None = None, keep_landing: bool = False) -> DataFrame:
    """One row per non-null key: latest pull first, then highest version, then later position."""
    cols = source_columns(df)
    version = version or version_column(cols, key)
    ordered = with_pull_start(df.where(F.col(key).isNotNull()))
    order = [
        F.col("pull_start").desc(),
        F.col("pull_id").desc(),
        F.col(version).desc_nulls_last(),
        F.col("page").desc(),
        F.col("pos").desc(),
    ]
    kept = top_one(ordered, [key], order)
    return kept if keep_landing else kept.select(*cols)
