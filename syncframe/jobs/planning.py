"""Jobs comparing planned work, availability and identities with tracked time.

Given a store that syncs keep current, they read its targets instead of working
out the current rows from every landing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.functions import columns as C
from syncframe.jobs.common import current_feed, current_time_entries, landing
from syncframe.operators import planning as PL
from syncframe.operators.anomalies import anomalous_entries
from syncframe.operators.anomalies import forecast_project_hours as forecast_hours
from syncframe.plans.collections import current_collections
from syncframe.plans.histories import extend_history
from syncframe.session import run_dir
from syncframe.sinks.tables import TableStore

# The work dates the landed history covers, and its months.
WORK_START = "2025-01-01"
WORK_END = "2025-06-30"
WORK_MONTHS = ["2025-01-01", "2025-02-01", "2025-03-01", "2025-04-01", "2025-05-01", "2025-06-01"]

PLANNING_FEEDS = ("people", "projects", "assignments", "time_offs", "roles", "holidays")


def planned_vs_actual_hours(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return PL.planned_vs_actual(current_feed(spark, tables_dir, "assignments", store), current_time_entries(spark, tables_dir, store))


def utilization_by_person_month(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return PL.utilization(
        current_feed(spark, tables_dir, "people", store),
        current_feed(spark, tables_dir, "time_offs", store),
        current_feed(spark, tables_dir, "holidays", store),
        current_time_entries(spark, tables_dir, store),
        WORK_START,
        WORK_END,
        WORK_MONTHS,
    )


def hours_on_time_off(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return PL.hours_on_time_off(
        current_time_entries(spark, tables_dir, store),
        current_feed(spark, tables_dir, "people", store),
        current_feed(spark, tables_dir, "time_offs", store),
        current_feed(spark, tables_dir, "holidays", store),
    )


def entries_without_assignment(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return PL.entries_without_assignment(
        current_time_entries(spark, tables_dir, store), current_feed(spark, tables_dir, "assignments", store)
    )


def overbooked_person_days(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return PL.overbooked_days(current_feed(spark, tables_dir, "assignments", store))


def timesheet_gaps(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Working days without any time of people who were available, as stretches."""
    people, time_offs, holidays = (current_feed(spark, tables_dir, t, store) for t in ("people", "time_offs", "holidays"))
    return PL.timesheet_gaps(people, time_offs, holidays, current_time_entries(spark, tables_dir, store), WORK_START, WORK_END)


def planning_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that a row of a planning feed has had, with the dates it held; each feed's history is a stored table."""
    landed, store = landing(spark, tables_dir), TableStore(spark, run_dir(spark, "planning-history"))
    histories = [
        extend_history(store, name, landed.read(name)).select(F.lit(name).alias("feed"), "id", "valid_from", "valid_to", "deleted")
        for name in PLANNING_FEEDS
    ]
    return reduce(DataFrame.unionByName, histories)


def overlapping_entries(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return PL.overlapping_pairs(current_time_entries(spark, tables_dir, store))


def resolve_person_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracker users and planning people sharing a normalised e-mail, grouped transitively."""
    t = landing(spark, tables_dir)
    raw = t.time_entries.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    tracker = raw.select(F.concat(F.lit("t:"), "userId").alias("node"), C.normalize_email("userEmail").alias("key"))
    people = t.people.where(F.col("id").isNotNull()).select(
        F.concat(F.lit("p:"), F.col("id").cast("string")).alias("node"), C.normalize_email("email").alias("key")
    )
    pairs = tracker.unionByName(people)
    nodes = pairs.select("node").distinct()
    links = pairs.where(F.col("key").isNotNull() & (F.col("key") != "")).distinct()
    labels = PL.connected_identities(links, nodes)
    counts = labels.where(F.col("node").startswith("p:")).groupBy("label").agg(F.count(F.lit(1)).alias("people_in_identity"))
    out = labels.join(counts, "label", "left")
    return out.select(
        "node", F.col("label").alias("identity"), F.coalesce("people_in_identity", F.lit(0)).cast("bigint").alias("people_in_identity")
    )


def detect_anomalous_entries(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Entries whose duration, start hour or billed rate is far from that user's usual on that project."""
    return anomalous_entries(current_time_entries(spark, tables_dir, store))


def forecast_project_hours(
    spark: SparkSession, tables_dir: str, last_week: str = "2025-06-23", store: TableStore | None = None
) -> DataFrame:
    """Weekly hours per planning project for the four weeks after the history ends."""
    assignments = current_feed(spark, tables_dir, "assignments", store)
    return forecast_hours(current_time_entries(spark, tables_dir, store), assignments, last_week)


def capacity_by_team_week(
    spark: SparkSession, tables_dir: str, first_monday: str = "2025-06-30", weeks: int = 13, store: TableStore | None = None
) -> DataFrame:
    """Staffing outlook: each team's available, planned and free time for the quarter after the latest pull."""
    people, time_offs, holidays, assignments = (
        current_feed(spark, tables_dir, t, store) for t in ("people", "time_offs", "holidays", "assignments")
    )
    if store is not None:
        teams = store.read("teams").select("id", "name")
    else:
        teams = current_collections(landing(spark, tables_dir).collection_pages).where("collection = 'teams'")
        teams = teams.select("id", F.get_json_object("record", "$.name").alias("name"))
    return PL.capacity_by_team_week(people, time_offs, holidays, assignments, teams, first_monday, weeks)
