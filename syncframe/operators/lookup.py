"""Lookups from planning records to ids: people by e-mail, projects by name.

A lookup is a two-column table unique on ``key``. When several valid rows
share a key the last one in arrival order wins, even if an earlier row has a
larger id or a later update time. ``by`` columns (for example a pull date)
build one lookup per group in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.functions import columns as C

ARRIVAL = ("pulled_at", "pull_id", "page", "pos")


def valid_keys(df: DataFrame, key: Column, id_col: str = "id") -> DataFrame:
    """Rows usable as lookup entries: a non-empty key and a non-null, non-zero id."""
    return (
        df.withColumn("key", key)
        .where(F.col("key").isNotNull() & (F.col("key") != ""))
        .where(F.col(id_col).isNotNull() & (F.col(id_col) != 0))
    )


def _last_by_arrival(df: DataFrame, by: tuple[str, ...], order: tuple[str, ...], id_col: str) -> DataFrame:
    # max_by keeps one value per key in the aggregation buffer, so repeated
    # keys collapse map-side before the shuffle.
    ordering = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*by, "key").agg(F.max_by(F.col(id_col), ordering).alias("id"))


def build_person_lookup(
    people: DataFrame, by: tuple[str, ...] = (), order: tuple[str, ...] = ARRIVAL
) -> DataFrame:
    """Stripped, lower-cased e-mail to person id; the last valid row wins."""
    valid = valid_keys(people, C.normalize_email("email"))
    return _last_by_arrival(valid, by, order, "id")


def build_project_lookup(
    projects: DataFrame, by: tuple[str, ...] = (), order: tuple[str, ...] = ARRIVAL
) -> DataFrame:
    """Stripped project name (case kept) to project id; the last valid row wins."""
    valid = valid_keys(projects, C.normalize_name("name"))
    return _last_by_arrival(valid, by, order, "id")


def lookup_person(entries: DataFrame, person_lookup: DataFrame, email: str = "userEmail") -> DataFrame:
    """Left join on the e-mail exactly as landed; adds ``plan_person_id`` and its flag."""
    lk = person_lookup.select(F.col("key").alias("_k"), F.col("id").alias("plan_person_id"))
    out = entries.join(lk, entries[email] == lk["_k"], "left").drop("_k")
    return out.withColumn("person_matched_by_email", F.col("plan_person_id").isNotNull())


def lookup_project(entries: DataFrame, project_lookup: DataFrame, name: str = "projectName") -> DataFrame:
    """Left join on the project name exactly as landed (case-sensitive)."""
    lk = project_lookup.select(F.col("key").alias("_k"), F.col("id").alias("plan_project_id"))
    out = entries.join(lk, entries[name] == lk["_k"], "left").drop("_k")
    return out.withColumn("project_matched_by_name", F.col("plan_project_id").isNotNull())
