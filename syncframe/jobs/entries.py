"""Row-level time-entry jobs: flatten, link, derive fields, filter and look up.

Landed rows are the distinct ``(pull_id, page, pos)``; whole rows landed twice
count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from syncframe.functions import columns as C
from syncframe.jobs.common import RUN_CLOCK, landing
from syncframe.jobs.sql_parts import FLAT_SELECT, RUN_CLOCK_SQL, hours_sql, strip_sql
from syncframe.operators import entries as E
from syncframe.operators.lookup import build_person_lookup, build_project_lookup, valid_keys
from syncframe.operators.lookup import lookup_person as join_person
from syncframe.operators.lookup import lookup_project as join_project
from syncframe.sources.landed import distinct_landings
from syncframe.sources.report_pages import scan_report_pages as scan_pages


def _rows(spark: SparkSession, tables_dir: str, table: str = "time_entries") -> DataFrame:
    return distinct_landings(landing(spark, tables_dir).read(table))


def flatten_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed entry as a 27-column flat row, without planning links."""
    return E.flatten_entries(_rows(spark, tables_dir), RUN_CLOCK)


def flatten_and_link_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows linked to planning people and projects by lookups over all planning rows."""
    t = landing(spark, tables_dir)
    flat = E.flatten_entries(_rows(spark, tables_dir), RUN_CLOCK)
    return E.link_entries(flat, build_person_lookup(t.people), build_project_lookup(t.projects))


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fields with typed defaults for missing or NULL values; present values untouched."""
    return _rows(spark, tables_dir).select(
        "pull_id",
        "page",
        "pos",
        F.coalesce("userEmail", F.lit("")).alias("user_email"),
        F.coalesce("projectName", F.lit("")).alias("project_name"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("billable", F.lit(False)).alias("is_billable"),
        F.coalesce("billableAmount", F.lit(0.0)).alias("billable_amount"),
        F.coalesce("costAmount", F.lit(0.0)).alias("cost_amount"),
        F.coalesce(F.col("timeInterval.duration"), F.lit(0).cast("bigint")).alias("duration_seconds"),
    )


def coalesce_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entry id chosen for each distinct pair of raw id fields."""
    raw = landing(spark, tables_dir).time_entries
    return raw.select("_id", "id").distinct().withColumn("entry_id", C.entry_key("_id", "id"))


def entry_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The work date of each distinct start text, read without time-zone conversion."""
    raw = landing(spark, tables_dir).time_entries
    starts = raw.select(F.col("timeInterval.start").alias("start")).distinct()
    return starts.withColumn("entry_date", C.entry_date("start", F.to_date(E.as_of_column(RUN_CLOCK))))


def duration_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct duration in whole minutes and in Python-rounded two-decimal hours."""
    raw = landing(spark, tables_dir).time_entries
    secs = raw.select(F.col("timeInterval.duration").alias("seconds")).where("seconds IS NOT NULL").distinct()
    return secs.select(
        "seconds", C.duration_minutes("seconds").alias("minutes"), C.duration_hours("seconds").alias("hours")
    )


def tag_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rows(spark, tables_dir).select("pull_id", "page", "pos", C.tag_names("tags").alias("tags"))


def audit_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    now = E.as_of_column(RUN_CLOCK)
    start = C.parse_instant(F.col("timeInterval.start"))
    end = C.parse_instant(F.col("timeInterval.end"))
    return _rows(spark, tables_dir).select(
        "pull_id",
        "page",
        "pos",
        C.audit_created(start, now).alias("createdAt"),
        C.audit_updated(start, end, now).alias("updatedAt"),
    )


def normalize_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised lookup keys of every distinct raw e-mail and project name."""
    t = landing(spark, tables_dir)
    emails = t.people.select(F.lit("email").alias("source"), F.col("email").alias("raw"))
    names = t.projects.select(F.lit("project_name").alias("source"), F.col("name").alias("raw"))
    keys = emails.unionByName(names).where(F.col("raw").isNotNull()).distinct()
    norm = F.when(F.col("source") == "email", C.normalize_email("raw")).otherwise(C.normalize_name("raw"))
    return keys.withColumn("normalized", norm)


def first_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First tag of each planning person row, NULL when it has none."""
    return _rows(spark, tables_dir, "people").select("pull_id", "page", "pos", C.first_element("tags").alias("first_tag"))


def struct_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rows(spark, tables_dir).select(
        "pull_id", "page", "pos", C.struct_to_json("timeInterval").alias("interval_json")
    )


def safe_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values cast to target types, NULL where a value does not convert."""
    return _rows(spark, tables_dir).select(
        "pull_id",
        "page",
        "pos",
        C.parse_instant(F.col("timeInterval.start")).alias("start_ts"),
        C.parse_instant(F.col("timeInterval.end")).alias("end_ts"),
        C.safe_cast(F.col("timeInterval.duration"), "int").alias("duration_int"),
        C.safe_cast(F.col("billableAmount"), "int").alias("amount_int"),
    )


# A warehouse schema that differs from the landed one in every way the
# coercion handles: scalars to text, text to numbers, lists and structs.
CONFORM_TARGET = StructType(
    [
        StructField("pull_id", LongType()),
        StructField("page", StringType()),
        StructField("pos", LongType()),
        StructField("_id", StringType()),
        StructField("billable", StringType()),
        StructField("billableAmount", LongType()),
        StructField("tags", StringType()),
        StructField("timeInterval", StringType()),
    ]
)


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.conform_to_schema(_rows(spark, tables_dir), CONFORM_TARGET)


def filter_lookback(spark: SparkSession, tables_dir: str, end_date: str = "2025-06-30", days: int = 90) -> DataFrame:
    """Entries whose start lies in the whole-day look-back window ending on ``end_date``."""
    kept = E.filter_lookback(_rows(spark, tables_dir), end_date, days)
    return kept.select("pull_id", "page", "pos", C.entry_key().alias("entry_id"), F.col("_start").alias("start_time"))


def filter_valid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planning people rows usable as lookup keys, with their normalised key."""
    people = _rows(spark, tables_dir, "people")
    return valid_keys(people, C.normalize_email("email")).select("pull_id", "page", "pos", "id", "key")


def filter_billable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rows(spark, tables_dir).select(
        "pull_id", "page", "pos", C.entry_key().alias("entry_id"), E.billable_class().alias("billable_class")
    )


def lookup_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = landing(spark, tables_dir)
    linked = join_person(_rows(spark, tables_dir), build_person_lookup(t.people))
    return linked.select(
        "pull_id", "page", "pos", F.col("userEmail").alias("user_email"), "plan_person_id", "person_matched_by_email"
    )


def lookup_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = landing(spark, tables_dir)
    linked = join_project(_rows(spark, tables_dir), build_project_lookup(t.projects))
    return linked.select(
        "pull_id", "page", "pos", F.col("projectName").alias("project_name"), "plan_project_id", "project_matched_by_name"
    )


def scan_report_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a paging reader consumes from each report pull, in report order."""
    return scan_pages(_rows(spark, tables_dir))


def build_person_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_person_lookup(landing(spark, tables_dir).people)


def build_project_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_project_lookup(landing(spark, tables_dir).projects)


# Reference SQL (DuckDB) over the landed tables.
_LANDED = "(SELECT DISTINCT ON (pull_id, page, pos) * FROM time_entries)"

FLATTEN_ENTRIES_SQL = f"""
SELECT pull_id, page, pos, {FLAT_SELECT},
       CAST(NULL AS BIGINT) AS plan_person_id, CAST(NULL AS BIGINT) AS plan_project_id,
       false AS person_matched_by_email, false AS project_matched_by_name
FROM {_LANDED}
"""

COALESCE_ID_SQL = "SELECT DISTINCT _id, id, COALESCE(NULLIF(_id, ''), id, '') AS entry_id FROM time_entries"

ENTRY_DATE_SQL = f"""
SELECT start, CASE WHEN start IS NULL OR start = '' THEN CAST({RUN_CLOCK_SQL} AS DATE)
                   ELSE TRY_CAST(split_part(start, 'T', 1) AS DATE) END AS entry_date
FROM (SELECT DISTINCT timeInterval.start AS start FROM time_entries)
"""

DURATION_UNITS_SQL = f"""
SELECT seconds, CAST(trunc(seconds / 60) AS BIGINT) AS minutes, {hours_sql('seconds')} AS hours
FROM (SELECT DISTINCT timeInterval.duration AS seconds FROM time_entries WHERE timeInterval.duration IS NOT NULL)
"""

FILL_DEFAULTS_SQL = f"""
SELECT pull_id, page, pos, COALESCE(userEmail, '') AS user_email, COALESCE(projectName, '') AS project_name,
       COALESCE(description, '') AS description, COALESCE(billable, false) AS is_billable,
       COALESCE(billableAmount, 0.0) AS billable_amount, COALESCE(costAmount, 0.0) AS cost_amount,
       CAST(COALESCE(timeInterval.duration, 0) AS BIGINT) AS duration_seconds
FROM {_LANDED}
"""

FILTER_LOOKBACK_SQL = f"""
SELECT pull_id, page, pos, COALESCE(NULLIF(_id, ''), id, '') AS entry_id,
       TRY_CAST(timeInterval.start AS TIMESTAMPTZ) AS start_time
FROM {_LANDED}
WHERE TRY_CAST(timeInterval.start AS TIMESTAMPTZ) >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
  AND TRY_CAST(timeInterval.start AS TIMESTAMPTZ) < TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""

FILTER_BILLABLE_SQL = f"""
SELECT pull_id, page, pos, COALESCE(NULLIF(_id, ''), id, '') AS entry_id,
       CASE WHEN billable THEN 'billable' ELSE 'non_billable' END AS billable_class
FROM {_LANDED}
"""

FILTER_VALID_KEYS_SQL = f"""
SELECT pull_id, page, pos, id, lower({strip_sql('email')}) AS key
FROM (SELECT DISTINCT ON (pull_id, page, pos) * FROM people)
WHERE email IS NOT NULL AND lower({strip_sql('email')}) <> '' AND id IS NOT NULL AND id <> 0
"""

BUILD_PERSON_LOOKUP_SQL = f"""
SELECT key, id FROM (
    SELECT lower({strip_sql('email')}) AS key, id,
           row_number() OVER (PARTITION BY lower({strip_sql('email')})
                              ORDER BY pulled_at DESC, pull_id DESC, page DESC, pos DESC) AS rn
    FROM people WHERE email IS NOT NULL AND lower({strip_sql('email')}) <> '' AND id IS NOT NULL AND id <> 0
) WHERE rn = 1
"""

BUILD_PROJECT_LOOKUP_SQL = f"""
SELECT key, id FROM (
    SELECT {strip_sql('name')} AS key, id,
           row_number() OVER (PARTITION BY {strip_sql('name')}
                              ORDER BY pulled_at DESC, pull_id DESC, page DESC, pos DESC) AS rn
    FROM projects WHERE name IS NOT NULL AND {strip_sql('name')} <> '' AND id IS NOT NULL AND id <> 0
) WHERE rn = 1
"""

LOOKUP_PERSON_SQL = f"""
WITH lk AS ({BUILD_PERSON_LOOKUP_SQL})
SELECT pull_id, page, pos, userEmail AS user_email, lk.id AS plan_person_id,
       lk.id IS NOT NULL AS person_matched_by_email
FROM {_LANDED} t LEFT JOIN lk ON lk.key = t.userEmail
"""

LOOKUP_PROJECT_SQL = f"""
WITH lk AS ({BUILD_PROJECT_LOOKUP_SQL})
SELECT pull_id, page, pos, projectName AS project_name, lk.id AS plan_project_id,
       lk.id IS NOT NULL AS project_matched_by_name
FROM {_LANDED} t LEFT JOIN lk ON lk.key = t.projectName
"""

SCAN_REPORT_PAGES_SQL = f"""
WITH rows AS {_LANDED},
pages AS (
    SELECT pull_id, page, count(*) AS n,
           row_number() OVER (PARTITION BY pull_id ORDER BY page) AS rk,
           COALESCE(sum(CASE WHEN count(*) < 1000 THEN 1 ELSE 0 END)
                    OVER (PARTITION BY pull_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS short_before
    FROM rows GROUP BY pull_id, page
),
kept AS (SELECT r.* FROM rows r JOIN pages p USING (pull_id, page) WHERE p.page = p.rk AND p.short_before = 0)
SELECT pull_id, page, pos, row_number() OVER (PARTITION BY pull_id ORDER BY page, pos) AS seq,
       COALESCE(NULLIF(_id, ''), id, '') AS entry_key, timeInterval.start AS start
FROM kept
"""
