"""Per-pull profiles, audits, dedup views and history of the landed report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncframe.functions import columns as C
from syncframe.jobs.common import RUN_CLOCK, current_time_entries, landing
from syncframe.jobs.sql_parts import DATED_LOOKUPS_CTE, FLAT_SELECT, hours_sql, hundredths_sql
from syncframe.operators import history as H
from syncframe.operators import quality as Q
from syncframe.operators.dedup import dedup_keep_latest as keep_latest
from syncframe.operators.dedup import duplicate_positions as repeat_positions
from syncframe.operators.dedup import duplicate_stats as dup_stats
from syncframe.operators.dedup import top_one
from syncframe.operators.entries import flatten_entries, link_entries
from syncframe.operators.model import LEVELS, score, train
from syncframe.plans.time_entries import dated_lookups, with_pull_date
from syncframe.session import run_dir
from syncframe.sinks.tables import TableStore
from syncframe.sources.landed import LANDING_COLUMNS, TIME_ENTRY_FIELDS, distinct_landings


def _rows(spark: SparkSession, tables_dir: str, table: str = "time_entries") -> DataFrame:
    return distinct_landings(landing(spark, tables_dir).read(table))


def profile_billable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.profile_billable(_rows(spark, tables_dir))


def profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.profile_distinct(_rows(spark, tables_dir))


def match_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rates per pull, with lookups from the planning rows pulled the same date."""
    t = landing(spark, tables_dir)
    flat = flatten_entries(with_pull_date(_rows(spark, tables_dir)), RUN_CLOCK, keep=("pull_id", "pull_date"))
    person_lk, project_lk = dated_lookups(t.people, t.projects)
    return Q.match_rates(link_entries(flat, person_lk, project_lk, by=("pull_date",)))


def _first_per_pull_flat(rows: DataFrame) -> DataFrame:
    flat = flatten_entries(rows, RUN_CLOCK, keep=("pull_id", "page", "pos"))
    return top_one(flat, ["pull_id", "entry_id"], [F.col("page").asc(), F.col("pos").asc()])


def reconcile_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir)
    return Q.reconcile_hours(_first_per_pull_flat(rows), Q.profile_billable(rows))


def duplicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key duplication of every landed table, one row per table."""
    t = landing(spark, tables_dir)
    parts = [dup_stats(distinct_landings(t.time_entries), C.entry_key()).withColumn("table_name", F.lit("time_entries"))]
    for name in ("people", "projects", "assignments", "time_offs", "roles", "holidays"):
        parts.append(dup_stats(t.read(name), "id").withColumn("table_name", F.lit(name)))
    parts.append(dup_stats(t.collection_pages, "page_id").withColumn("table_name", F.lit("collection_pages")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "key_rows", "distinct_keys", "surplus", "factor")


def _latest_pull_rows(rows: DataFrame) -> DataFrame:
    """Per entry id, the landed row of the latest pull holding it, first by (page, pos) there."""
    starts = H.pull_starts(rows)
    keyed = rows.join(starts, "pull_id").withColumn("entry_id", C.entry_key())
    order = [F.col("pull_start").desc(), F.col("pull_id").desc(), F.col("page").asc(), F.col("pos").asc()]
    return top_one(keyed, ["entry_id"], order)


def summary_by_user_project(
    spark: SparkSession, tables_dir: str, start: str = "2025-04-01", end: str = "2025-07-01"
) -> DataFrame:
    """Hours per tracker user and project with per-user subtotals and a grand total."""
    cur = _latest_pull_rows(_rows(spark, tables_dir))
    t0 = C.parse_instant(F.col("timeInterval.start"))
    in_range = cur.where((t0 >= F.to_timestamp(F.lit(start))) & (t0 < F.to_timestamp(F.lit(end))))
    secs = F.coalesce(F.col("timeInterval.duration"), F.lit(0).cast("bigint"))
    billable = F.coalesce(F.col("billable"), F.lit(False))
    agg = (
        in_range.select(
            F.coalesce("userId", F.lit("")).alias("user_id"),
            F.coalesce("projectId", F.lit("")).alias("project_id"),
            secs.alias("_s"),
            F.when(billable, secs).otherwise(F.lit(0)).alias("_b"),
        )
        .rollup("user_id", "project_id")
        .agg(F.sum("_s").alias("_s"), F.sum("_b").alias("_b"), F.grouping_id().alias("_g"))
    )
    level = F.when(F.col("_g") == 0, "project").when(F.col("_g") == 1, "user").otherwise("total")
    return agg.select(
        level.alias("level"),
        "user_id",
        "project_id",
        (F.col("_s") / F.lit(3600.0)).alias("hours"),
        (F.col("_b") / F.lit(3600.0)).alias("billable_hours"),
    )


def audit_billable_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.audit_billable_flag(_rows(spark, tables_dir))


def audit_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir)
    return Q.audit_transform(rows, flatten_entries(rows, RUN_CLOCK, keep=("pull_id",)))


def dedup_keep_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One planning person row per id across all pulls, newest update first."""
    people = landing(spark, tables_dir).people
    return keep_latest(people, "id", "updatedAt").select("id", "pull_id", "page", "pos", "updatedAt")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir).withColumn("entry_id", C.entry_key())
    first = top_one(rows, ["pull_id", "entry_id"], [F.col("page").asc(), F.col("pos").asc()])
    return first.select("pull_id", "entry_id", "page", "pos")


def duplicate_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir).select("pull_id", "page", "pos", C.entry_key().alias("entry_id"))
    numbered = Q.positions_in_pull(rows)
    return repeat_positions(numbered, ["pull_id"], "entry_id", "index")


def distinct_values_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = landing(spark, tables_dir).time_entries
    users = raw.select(F.lit("user").alias("kind"), F.lower("userEmail").alias("value"))
    projects = raw.select(F.lit("project").alias("kind"), F.col("projectName").alias("value"))
    values = users.unionByName(projects).where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    return Q.global_rank(values, "kind", "value")


def first_example_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull, the first raw entry flagged exactly true and the first exactly false."""
    rows = _rows(spark, tables_dir).where(F.col("billable").isNotNull())
    example = F.struct(
        F.col("page"), F.col("pos"), C.entry_key().alias("entry_key"), F.col("description"),
        F.col("timeInterval.duration").alias("duration"),
    )
    agg = rows.groupBy("pull_id", F.col("billable").alias("flag")).agg(
        F.min_by(example, F.struct("page", "pos")).alias("_e")
    )
    return agg.select("pull_id", "flag", "_e.page", "_e.pos", "_e.entry_key", "_e.description", "_e.duration")


def preview_entries(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Row count and the ``n`` earliest entries by start time of the time-entry target."""
    cur = current_time_entries(spark, tables_dir)
    total = cur.agg(F.count(F.lit(1))).scalar()
    order = [F.col("start_time").asc_nulls_last(), F.col("entry_id").asc()]
    # The top n is taken per partition and merged (a bounded top-k); only
    # those n rows are numbered.
    top = cur.orderBy(*order).limit(n)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "entry_id", "start_time")
    return ranked.withColumn("total_rows", total)


def late_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.late_entries(_rows(spark, tables_dir))


def entry_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each entry first appeared and every pull that changed it."""
    rows = _rows(spark, tables_dir)
    keyed = rows.join(H.pull_starts(rows), "pull_id").withColumn("entry_id", C.entry_key_or_null())
    # Dealt out once by entry, which serves both the choice within each pull and the comparison of pulls.
    keyed = keyed.where(F.col("entry_id").isNotNull()).repartition("entry_id")
    states = top_one(keyed, ["pull_id", "entry_id"], [F.col("page").asc(), F.col("pos").asc()])
    return H.change_log(states, "entry_id", ["pull_start", "pull_id"], TIME_ENTRY_FIELDS, "pull_id")


def deleted_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.deleted_entries(_rows(spark, tables_dir))


def people_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per planning person and pull date: appeared, changed, or vanished."""
    people = _rows(spark, tables_dir, "people").withColumn("pull_date", F.to_date("pulled_at"))
    order = [F.col(c).asc() for c in ("pulled_at", "pull_id", "page", "pos")]
    states = top_one(people.where(F.col("id").isNotNull()), ["id", "pull_date"], order)
    fields = [c for c in people.columns if c not in LANDING_COLUMNS and c not in ("id", "pull_date")]
    return H.presence_log(states, "id", "pull_date", fields)


def validate_time_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed entries that break an integrity rule; they are also written, raw rows included, to a quarantine table."""
    store = TableStore(spark, run_dir(spark, "entry-quarantine"))
    stored = store.write("quarantine_time_entries", Q.violations(_rows(spark, tables_dir)))
    return stored.select("pull_id", "page", "pos", "reason")


# Reference SQL (DuckDB) over the landed tables.
_LANDED = "(SELECT DISTINCT ON (pull_id, page, pos) * FROM time_entries)"
_SECS = "COALESCE(timeInterval.duration, 0)"

PROFILE_BILLABLE_SQL = f"""
SELECT pull_id, total_entries, billable_entries, total_entries - billable_entries AS non_billable_entries,
       {hours_sql('total_s')} AS total_hours, {hours_sql('billable_s')} AS billable_hours,
       {hours_sql('total_s - billable_s')} AS non_billable_hours,
       100.0 * billable_entries / total_entries AS billable_pct
FROM (SELECT pull_id, count(*) AS total_entries, CAST(count_if(billable) AS BIGINT) AS billable_entries,
             CAST(sum({_SECS}) AS BIGINT) AS total_s,
             CAST(sum(CASE WHEN billable THEN {_SECS} ELSE 0 END) AS BIGINT) AS billable_s
      FROM {_LANDED} GROUP BY pull_id)
"""

PROFILE_DISTINCT_SQL = f"""
SELECT pull_id,
       count(DISTINCT NULLIF(lower(userEmail), '')) AS unique_users,
       count(DISTINCT NULLIF(projectName, '')) AS unique_projects,
       count(DISTINCT COALESCE(NULLIF(_id, ''), NULLIF(id, ''))) AS unique_ids,
       count(COALESCE(NULLIF(_id, ''), NULLIF(id, ''))) - count(DISTINCT COALESCE(NULLIF(_id, ''), NULLIF(id, '')))
           AS duplicates,
       CAST(count_if(COALESCE(NULLIF(_id, ''), NULLIF(id, '')) IS NULL) AS BIGINT) AS no_id_rows
FROM {_LANDED} GROUP BY pull_id
"""

AUDIT_BILLABLE_FLAG_SQL = f"""
SELECT pull_id, CAST(count_if(billable) AS BIGINT) AS flag_true, CAST(count_if(NOT billable) AS BIGINT) AS flag_false,
       CAST(count_if(billable IS NULL) AS BIGINT) AS flag_missing
FROM {_LANDED} GROUP BY pull_id
"""

_FIRST_PER_PULL = f"""
(SELECT * FROM (SELECT pull_id, page, pos, {FLAT_SELECT} FROM {_LANDED})
 QUALIFY row_number() OVER (PARTITION BY pull_id, entry_id ORDER BY page, pos) = 1)
"""

RECONCILE_HOURS_SQL = f"""
WITH flat AS (
    SELECT pull_id, CAST(sum({hundredths_sql('duration_hours')}) AS BIGINT) AS t,
           CAST(sum(CASE WHEN is_billable THEN {hundredths_sql('duration_hours')} ELSE 0 END) AS BIGINT) AS b
    FROM {_FIRST_PER_PULL} GROUP BY pull_id
), prof AS ({PROFILE_BILLABLE_SQL})
SELECT flat.pull_id, t / 100.0 AS total_hours, b / 100.0 AS billable_hours, (t - b) / 100.0 AS non_billable_hours,
       prof.total_hours AS report_total_hours, abs(t / 100.0 - prof.total_hours) > 0.1 AS drift
FROM flat JOIN prof ON flat.pull_id = prof.pull_id
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT pull_id, entry_id, page, pos FROM (
    SELECT pull_id, page, pos, COALESCE(NULLIF(_id, ''), id, '') AS entry_id FROM {_LANDED})
QUALIFY row_number() OVER (PARTITION BY pull_id, entry_id ORDER BY page, pos) = 1
"""

DEDUP_KEEP_LATEST_SQL = """
SELECT id, pull_id, page, pos, updatedAt FROM people WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, pulled_at DESC, pull_id DESC,
                                                   page DESC, pos DESC) = 1
"""

DUPLICATE_POSITIONS_SQL = f"""
WITH n AS (
    SELECT pull_id, COALESCE(NULLIF(_id, ''), id, '') AS entry_id,
           row_number() OVER (PARTITION BY pull_id ORDER BY page, pos) - 1 AS idx
    FROM {_LANDED}
)
SELECT pull_id, entry_id, first_index, idx AS duplicate_index FROM (
    SELECT *, min(idx) OVER (PARTITION BY pull_id, entry_id) AS first_index FROM n)
WHERE idx > first_index
"""

DISTINCT_VALUES_SORTED_SQL = """
SELECT kind, value, row_number() OVER (PARTITION BY kind ORDER BY value) AS rank FROM (
    SELECT DISTINCT 'user' AS kind, lower(userEmail) AS value FROM time_entries
    WHERE userEmail IS NOT NULL AND userEmail <> ''
    UNION
    SELECT DISTINCT 'project', projectName FROM time_entries WHERE projectName IS NOT NULL AND projectName <> '')
"""

VALIDATE_TIME_ENTRIES_SQL = f"""
WITH t AS (
    SELECT pull_id, page, pos, _id, id, timeInterval AS ti,
           TRY_CAST(timeInterval.start AS TIMESTAMPTZ) AS s, TRY_CAST(timeInterval."end" AS TIMESTAMPTZ) AS e
    FROM {_LANDED}
), r AS (
    SELECT pull_id, page, pos, unnest([
        CASE WHEN COALESCE(NULLIF(_id, ''), NULLIF(id, '')) IS NULL THEN 'no_id' END,
        CASE WHEN ti IS NULL OR ti.start IS NULL OR s IS NULL THEN 'no_start' END,
        CASE WHEN ti.start IS NOT NULL AND (ti."end" IS NULL OR ti.duration IS NULL) THEN 'running' END,
        CASE WHEN ti.duration < 0 THEN 'negative_duration' END,
        CASE WHEN s IS NOT NULL AND e IS NOT NULL AND ti.duration IS NOT NULL
                  AND CAST(floor((epoch_us(e) - epoch_us(s)) / 1000000) AS BIGINT) <> ti.duration
             THEN 'duration_mismatch' END,
        CASE WHEN e < s THEN 'end_before_start' END]) AS reason
    FROM t
)
SELECT pull_id, page, pos, reason FROM r WHERE reason IS NOT NULL
"""

LATE_ENTRIES_SQL = f"""
SELECT entry_id, start_date, first_seen, CAST(first_seen - start_date AS INTEGER) AS lag_days FROM (
    SELECT COALESCE(NULLIF(_id, ''), NULLIF(id, '')) AS entry_id,
           TRY_CAST(split_part(timeInterval.start, 'T', 1) AS DATE) AS start_date,
           CAST(pulled_at AS DATE) AS first_seen
    FROM {_LANDED}
    WHERE COALESCE(NULLIF(_id, ''), NULLIF(id, '')) IS NOT NULL
      AND TRY_CAST(split_part(timeInterval.start, 'T', 1) AS DATE) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY COALESCE(NULLIF(_id, ''), NULLIF(id, ''))
                               ORDER BY pulled_at, pull_id, page, pos) = 1)
WHERE first_seen - start_date > 16
"""


def predict_billable_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the missing billable flag of current entries; ids ending in 'f' are held out from training."""
    cur = _latest_pull_rows(_rows(spark, tables_dir)).where(C.entry_key_or_null().isNotNull())
    # Stored, since each level of the model and the scoring read the current entries.
    store = TableStore(spark, run_dir(spark, "billable-flag"))
    cur = store.write("_current_entries", cur.select("entry_id", "billable", *LEVELS))
    held = F.col("entry_id").endswith("f")
    labelled = cur.where(F.col("billable").isNotNull())
    model = train(labelled.where(~held))
    targets = cur.where(F.col("billable").isNull() | held).withColumn(
        "held_out", F.col("billable").isNotNull()
    )
    return score(targets, model).select("entry_id", "held_out", "predicted")

MATCH_RATES_SQL = f"""
WITH {DATED_LOOKUPS_CTE},
rows AS (SELECT pull_id, CAST(pulled_at AS DATE) AS pull_date, userEmail, projectName FROM {_LANDED}),
linked AS (
    SELECT r.pull_id, pl.id IS NOT NULL AS pm, jl.id IS NOT NULL AS jm
    FROM rows r
    LEFT JOIN person_lk pl ON pl.pull_date = r.pull_date AND pl.key = r.userEmail
    LEFT JOIN project_lk jl ON jl.pull_date = r.pull_date AND jl.key = r.projectName
)
SELECT pull_id, count(*) AS rows,
       CAST(count_if(pm) AS BIGINT) AS people_matched, CAST(count(*) - count_if(pm) AS BIGINT) AS people_unmatched,
       100.0 * count_if(pm) / count(*) AS people_pct,
       CAST(count_if(jm) AS BIGINT) AS projects_matched, CAST(count(*) - count_if(jm) AS BIGINT) AS projects_unmatched,
       100.0 * count_if(jm) / count(*) AS projects_pct
FROM linked GROUP BY pull_id
"""
