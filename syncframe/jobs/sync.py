"""Sync jobs: replay landed pulls into stored targets and report on the merges.

Each job writes its tables under a fresh run folder inside the shared folder
(``spark.checkpoint.dir``) and returns the final target as read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.functions import columns as C
from syncframe.jobs import quality
from syncframe.jobs.common import RUN_CLOCK, SPLIT_DATE, current_time_entries, landing
from syncframe.operators import quality as Q
from syncframe.operators.dedup import dedup_keep_latest
from syncframe.operators.entries import flatten_entries, link_repairs, with_repaired_links
from syncframe.operators.lookup import build_person_lookup, build_project_lookup
from syncframe.operators.merge import merge_classes, merge_upsert as upsert, refresh_rows
from syncframe.plans import sync as S
from syncframe.plans.runs import sync_all as run_all
from syncframe.plans.runs import refresh_all, sync_late, sync_new
from syncframe.plans.time_entries import ARRIVAL
from syncframe.session import run_dir
from syncframe.sinks.tables import TableStore
from syncframe.sources.landed import LANDING_COLUMNS, distinct_landings


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, run_dir(spark, label))


def sync_time_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every report pull into the time-entry target and return the final target."""
    return sync_time_entries_with_metrics(spark, tables_dir).target


def sync_time_entries_with_metrics(spark: SparkSession, tables_dir: str) -> S.SyncResult:
    """The replayed sync, with each pull's profile, match rates and hour reconciliation stored beside the target."""
    t = landing(spark, tables_dir)
    store = _store(spark, "time-entries")
    reports = {
        "profile": quality.profile_billable,
        "match_rates": quality.match_rates,
        "reconciliation": quality.reconcile_hours,
    }
    # The reports read the landings alone, so they are made beside the replay.
    with ThreadPoolExecutor(len(reports)) as pool:
        metrics = {
            name: pool.submit(lambda name, report: TableStore(spark, store.root).write(f"_{name}", report(spark, tables_dir)), name, report)
            for name, report in reports.items()
        }
        result = S.sync_time_entries(store, t.time_entries, t.people, t.projects, RUN_CLOCK)
        result.metrics = {name: written.result() for name, written in metrics.items()}
    return result


def full_sync_time_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the time-entry target from the latest pull date alone."""
    t = landing(spark, tables_dir)
    store = _store(spark, "time-entries-full")
    days = S.pull_dates(t.time_entries)
    # An ordinary first load stands in for the target that the refresh replaces.
    S.sync_time_entries(store, t.time_entries, t.people, t.projects, RUN_CLOCK, days=days[:1])
    result = S.sync_time_entries(
        store, t.time_entries, t.people, t.projects, RUN_CLOCK, days=days[-1:], full_refresh=True
    )
    return result.target.select(
        "entry_id", "date", "duration_seconds", "duration_hours", "is_billable", "plan_person_id", "plan_project_id"
    )


def _sync_feed(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    landed = landing(spark, tables_dir).read(table)
    return S.sync_feed(_store(spark, table), table, landed).target


def sync_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sync_feed(spark, tables_dir, "people")


def sync_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sync_feed(spark, tables_dir, "projects")


def sync_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sync_feed(spark, tables_dir, "assignments")


def sync_time_offs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sync_feed(spark, tables_dir, "time_offs")


def sync_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sync_feed(spark, tables_dir, "roles")


def sync_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sync_feed(spark, tables_dir, "holidays")


def _project_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Projects split at the cut-over: an older target without ``budget``, newer staging without ``isTentative``."""
    projects = landing(spark, tables_dir).projects
    split = F.to_timestamp(F.lit(SPLIT_DATE))
    cols = [c for c in projects.columns if c not in LANDING_COLUMNS]

    def side(rows: DataFrame, drop: str) -> DataFrame:
        kept = dedup_keep_latest(rows, "id", "updatedAt", tiebreak=ARRIVAL)
        return kept.select(*[c for c in cols if c != drop])

    return (
        side(projects.where(F.col("pulled_at") < split), "budget"),
        side(projects.where(F.col("pulled_at") >= split), "isTentative"),
    )


PROJECT_COLUMNS = (
    "id", "name", "clientId", "isTentative", "isArchived", "pricingModel", "rateCardId", "budget", "tags",
    "createdAt", "updatedAt",
)


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert newer project rows into a stored older target whose columns differ."""
    target, staging = _project_sides(spark, tables_dir)
    store = _store(spark, "merge-upsert")
    store.write("projects", target, unique_on="id")
    store.write(S.staging_name("projects"), staging)
    merged = upsert(store.read("projects"), store.read(S.staging_name("projects")), "id")
    return store.write("projects", merged, unique_on="id").select(*PROJECT_COLUMNS)


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a stored project target's rows with the staged rows, keeping its columns."""
    target, staging = _project_sides(spark, tables_dir)
    store = _store(spark, "full-refresh")
    store.write("projects", target, unique_on="id")
    staged = store.write(S.staging_name("projects"), staging)
    if staged.isEmpty():
        return store.read("projects").select(*PROJECT_COLUMNS)
    refreshed = refresh_rows(store.schema("projects"), staged)
    return store.write("projects", refreshed, unique_on="id").select(*PROJECT_COLUMNS)


def compact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact a stored flat time-entry table holding repeats to one row per entry id."""
    rows = distinct_landings(landing(spark, tables_dir).time_entries)
    stored = flatten_entries(rows, RUN_CLOCK, keep=ARRIVAL)
    store = _store(spark, "compact")
    store.write("time_entries", stored)
    S.compact_table(store, "time_entries", "entry_id", version="updatedAt", tiebreak=ARRIVAL)
    return store.read("time_entries").select("entry_id", "pull_id", "page", "pos")


def merge_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    projects = landing(spark, tables_dir).projects
    split = F.to_timestamp(F.lit(SPLIT_DATE))
    t = projects.where(F.col("pulled_at") < split).where(F.col("id").isNotNull())
    s = projects.where(F.col("pulled_at") >= split)
    return merge_classes(t, s, "id")


def merge_match_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = landing(spark, tables_dir).time_entries
    split = F.to_timestamp(F.lit(SPLIT_DATE))
    t = raw.where(F.col("pulled_at") < split)
    s = raw.where(F.col("pulled_at") >= split)
    return merge_classes(t, s, "_id", null_safe=True)


def merge_counts_per_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, updated and untouched ids per report pull date, as the replay would count them.

    An id is inserted by the first pull date holding it and updated by every
    later one; the target after a pull holds every id first seen up to it.
    These follow from one grouped pass, without replaying the merges.
    """
    raw = landing(spark, tables_dir).time_entries
    staged = raw.select(F.to_date("pulled_at").alias("pull_date"), C.entry_key().alias("entry_id")).distinct()
    counts = Q.replay_counts(staged, "pull_date", "entry_id")
    return counts.select("pull_date", "inserted", "updated", "untouched", "target_rows")


def sync_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed feed, once per run date, in list order; rows submitted per feed and run."""
    return run_all(spark, landing(spark, tables_dir), _store(spark, "sync-all"), RUN_CLOCK)


def repair_entry_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link stored entries that failed to match, and return those that gained a link."""
    t = landing(spark, tables_dir)
    store = _store(spark, "link-repair")
    target = store.write("time_entries", current_time_entries(spark, tables_dir), unique_on="entry_id")
    people, projects = build_person_lookup(t.people), build_project_lookup(t.projects)
    repairs = store.write("_link_repairs", link_repairs(target, people, projects))
    store.write("time_entries", with_repaired_links(target, repairs), unique_on="entry_id")
    return repairs


def sync_new_pulls(spark: SparkSession, tables_dir: str, store: TableStore) -> DataFrame:
    """The daily run: apply the landed runs that ``store`` lacks, and report per feed and run what changed."""
    changes = sync_new(spark, landing(spark, tables_dir), store, RUN_CLOCK, count_changes=True)
    rows = [astuple(c) for c in changes]
    return spark.createDataFrame(
        rows,
        "run_date date, feed string, submitted bigint, inserted bigint, updated bigint, untouched bigint, target_rows bigint",
    )


def sync_late_pages(spark: SparkSession, tables_dir: str, store: TableStore) -> DataFrame:
    """Apply the pages that landed after ``store`` made their run, and report per feed which ids they changed."""
    changes = sync_late(spark, landing(spark, tables_dir), store, RUN_CLOCK)
    return spark.createDataFrame([astuple(c) for c in changes], "feed string, added bigint, replaced bigint, kept bigint")


def full_sync_all(spark: SparkSession, tables_dir: str, store: TableStore) -> DataFrame:
    """Replace every target in ``store`` by the latest run's rows, and report per feed what that removes."""
    changes = refresh_all(spark, landing(spark, tables_dir), store, RUN_CLOCK)
    return spark.createDataFrame(
        [astuple(c) for c in changes], "feed string, submitted bigint, removed bigint, kept bigint, added bigint"
    )


# Reference SQL (DuckDB) over the landed tables.
MERGE_MATCH_SQL = """
WITH t AS (SELECT DISTINCT id FROM projects WHERE pulled_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' AND id IS NOT NULL),
     s AS (SELECT DISTINCT id FROM projects WHERE pulled_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AND id IS NOT NULL)
SELECT COALESCE(s.id, t.id) AS id,
       CASE WHEN t.id IS NOT NULL AND s.id IS NOT NULL THEN 'matched' WHEN s.id IS NOT NULL THEN 'new' ELSE 'untouched' END
           AS match_class
FROM t FULL OUTER JOIN s ON t.id = s.id
"""

MERGE_MATCH_NULL_SAFE_SQL = """
WITH t AS (SELECT DISTINCT _id FROM time_entries WHERE pulled_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'),
     s AS (SELECT DISTINCT _id FROM time_entries
           WHERE pulled_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AND _id IS NOT NULL)
SELECT COALESCE(s._id, t._id) AS _id,
       CASE WHEN t._id IS NOT NULL AND s._id IS NOT NULL THEN 'matched'
            WHEN s._id IS NOT NULL THEN 'new' ELSE 'untouched' END AS match_class
FROM t FULL OUTER JOIN s ON t._id IS NOT DISTINCT FROM s._id AND s._id IS NOT NULL
"""
