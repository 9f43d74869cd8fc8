"""Pull-by-pull syncs into stored targets: stage, create or evolve, compact, upsert.

Each pull is one run: its rows are reduced to one row per key and written as
the staging table (replacing the previous one); the target is created from
the staging schema on first load, gains staging-only columns later, is
compacted if it holds repeated keys, and is rewritten with the merged rows.
The time-entry target is kept in parts by work month, of which a pull rewrites
only those that it touches.
Every table write goes through ``TableStore``, so a failed write leaves the
previous target readable, and re-applying a pull rewrites identical rows.

The loop runs over pulls, a list as long as the pull schedule; every step
inside it is a distributed Spark job.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.operators.dedup import dedup_keep_latest, duplicate_stats, row_places, rows_at, split_repeats, version_column
from syncframe.operators.merge import evolve_schema, merge_upsert, refresh_rows, untouched_rows
from syncframe.plans.time_entries import ARRIVAL, first_per_pull, flat_with_arrival, measured_lookups
from syncframe.operators.entries import FLAT_COLUMNS, link_entries
from syncframe.sinks.tables import TableStore
from syncframe.sources.landed import LANDING_COLUMNS


def staging_name(name: str) -> str:
    return f"_stg__{name}"


@dataclass
class PullResult:
    rows: int
    created: bool = False
    added_columns: tuple[str, ...] = ()
    compacted: bool = False


@dataclass
class SyncResult:
    target: DataFrame | None = None
    pulls: list[tuple[object, PullResult]] = field(default_factory=list)
    metrics: dict[str, DataFrame] = field(default_factory=dict)


def compact_table(
    store: TableStore,
    name: str,
    key: str,
    version: str | None = None,
    tiebreak: tuple[str, ...] = ARRIVAL,
    keep_null_keys: bool = False,
) -> bool:
    """Rewrite a stored table to one row per key if, and only if, a key repeats.

    A version that this store wrote with a recorded unique key skips the
    check. Without repeats the table is left as it is, NULL keys included.
    Returns whether the table was rewritten.
    """
    if not store.exists(name) or store.unique_on(name) == key:
        return False
    table = store.read(name)
    stats = duplicate_stats(table, key).first()
    if stats is None or not stats["surplus"]:
        return False
    ties = tuple(c for c in tiebreak if c in table.columns)
    version = version or version_column(table.columns, key)
    # Chosen by these columns alone; the rows themselves are only read and written.
    rows = table.select(*dict.fromkeys([key, version, *ties]), *row_places())
    kept = dedup_keep_latest(rows, key, version, tiebreak=ties, keep_null_keys=keep_null_keys)
    store.write(name, rows_at(table, kept), unique_on=None if keep_null_keys else key)
    store.release_superseded(name)
    return True


def work_month() -> Column:
    """The part of the time-entry target that holds a row."""
    return F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("undated"))


def touched_parts(store: TableStore, name: str, staged: DataFrame, key: str, part: Column) -> set[str] | None:
    """Parts that gain a staged row or hold its key so far, since an edit can move a row; None if there are no parts."""
    if store.parts(name) is None:
        return None
    held = store.read(name).select(key, part.alias("part")).join(staged.select(key), key, "left_semi")
    return {r["part"] for r in held.select("part").unionAll(staged.select(part.alias("part"))).distinct().collect()}


def merge_in_parts(
    store: TableStore,
    name: str,
    staged: DataFrame,
    key: str,
    part: Column,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    whole: bool = False,
) -> None:
    """Merge staged rows into a target, rewriting only the parts that they touch unless ``whole`` is set."""
    touched = None if whole else touched_parts(store, name, staged, key, part)
    store.write_parts(name, merge(store.read(name, touched), staged), part, touched, unique_on=key)


def apply_pull(
    store: TableStore,
    name: str,
    staged: DataFrame,
    key: str,
    compact: bool = False,
    full_refresh: bool = False,
    conform: bool = False,
    rows: int | None = None,
    part: Column | None = None,
) -> PullResult:
    """One run against one target. ``staged`` must already be one row per key.

    An empty pull changes nothing. With ``full_refresh`` the target's rows are
    replaced by the staged rows, keeping the target's columns; the new rows
    are written before the old version stops being current. ``rows``, when
    the caller already knows how many rows the pull stages, saves a count.
    With ``part`` the target is kept in parts, and only touched ones are rewritten.
    """
    if rows == 0:
        return PullResult(0)
    stg = staging_name(name)
    staging = store.write(stg, staged)
    store.release_superseded(stg)
    if rows is None:
        rows = staging.count()
    if rows == 0:
        return PullResult(0)
    if not store.exists(name):
        store.create_empty(name, staging.schema)
        created = True
    else:
        created = False
    target = store.read(name)
    evo = evolve_schema(target.schema, staging.schema)
    compacted = compact_table(store, name, key) if compact and not created else False
    alike = not evo.drifted and set(staging.columns) == set(target.columns) and store.unique_on(name) == key

    def merge(target: DataFrame, staging: DataFrame) -> DataFrame:
        if full_refresh:
            return refresh_rows(target.schema, staging)
        return merge_upsert(target, staging, key, conform=conform)

    if part is None:
        store.write(name, merge(store.read(name), staging), unique_on=key)
    elif full_refresh or created:
        # Nothing of the target stays, so there is nothing to merge with.
        rows = refresh_rows(target.schema, staging) if full_refresh else staging.where(F.col(key).isNotNull())
        store.write_parts(name, rows.where(F.lit(False)), part, unique_on=key, more=rows)
    elif alike:
        # Staged rows replace the target's as they are.
        touched = touched_parts(store, name, staging, key, part)
        kept = store.read(name, touched)
        if touched is None or touched.intersection(store.parts(name)):
            kept = untouched_rows(kept, staging, key)
        store.write_parts(name, kept, part, touched, unique_on=key, more=staging.where(F.col(key).isNotNull()))
    else:
        merge_in_parts(store, name, staging, key, part, merge, whole=bool(evo.drifted))
    store.release_superseded(name)
    return PullResult(rows, created, tuple(f.name for f in evo.added), compacted)


def ordered_pulls(rows: DataFrame) -> list[int]:
    """Pull ids by earliest ``pulled_at``, then id: the schedule, collected as a short list."""
    starts = rows.groupBy("pull_id").agg(F.min("pulled_at").alias("s")).orderBy("s", "pull_id")
    return [r["pull_id"] for r in starts.collect()]


def stage_records(rows: DataFrame, key: str = "id", version: str | None = None) -> DataFrame:
    """One pull's staging rows: non-null keys, latest version per key, landing columns dropped."""
    cols = [c for c in rows.columns if c not in LANDING_COLUMNS]
    version = version or version_column(cols, key)
    kept = dedup_keep_latest(rows, key, version, tiebreak=("page", "pos"))
    return kept.select(*cols)


def sync_feed(
    store: TableStore, name: str, landed: DataFrame, key: str = "id", version: str | None = None
) -> SyncResult:
    """Apply every pull of a planning feed, oldest first, to its target."""
    result = SyncResult()
    for pull in ordered_pulls(landed):
        staged = stage_records(landed.where(F.col("pull_id") == pull), key, version)
        result.pulls.append((pull, apply_pull(store, name, staged, key)))
    result.target = store.read(name)
    return result


def pull_dates(raw: DataFrame) -> list[_dt.date]:
    """Distinct UTC pull dates, oldest first (one per run of the schedule)."""
    dates = raw.select(F.to_date("pulled_at").alias("d")).distinct().orderBy("d")
    return [r["d"] for r in dates.collect()]


def _on_date(df: DataFrame, day: _dt.date) -> DataFrame:
    # A range on the raw column, so Parquet row groups outside the day are skipped.
    lo = F.to_timestamp(F.lit(day.isoformat()))
    hi = F.to_timestamp(F.lit((day + _dt.timedelta(days=1)).isoformat()))
    return df.where((F.col("pulled_at") >= lo) & (F.col("pulled_at") < hi))


def stage_time_entries(
    raw: DataFrame, people: DataFrame, projects: DataFrame, day: _dt.date, as_of: str | _dt.datetime
) -> DataFrame:
    """The staging rows of one pull date: flattened, first per entry id, linked with that date's lookups."""
    person_lk, project_lk = measured_lookups(_on_date(people, day), _on_date(projects, day))
    once, again = split_repeats(flat_with_arrival(_on_date(raw, day), as_of), ("pull_date", "entry_id"))
    first = once.unionAll(first_per_pull(again))
    return link_entries(first, person_lk, project_lk, by=("pull_date",)).select(*FLAT_COLUMNS)


def sync_time_entries(
    store: TableStore,
    raw: DataFrame,
    people: DataFrame,
    projects: DataFrame,
    as_of: str | _dt.datetime,
    name: str = "time_entries",
    days: list[_dt.date] | None = None,
    full_refresh: bool = False,
) -> SyncResult:
    """Replay report pulls into the time-entry target, oldest pull date first."""
    result = SyncResult()
    for day in days if days is not None else pull_dates(raw):
        staged = stage_time_entries(raw, people, projects, day, as_of)
        applied = apply_pull(
            store, name, staged, "entry_id", compact=True, full_refresh=full_refresh, part=work_month()
        )
        result.pulls.append((day, applied))
    result.target = store.read(name) if store.exists(name) else None
    return result
