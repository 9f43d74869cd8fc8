"""Report jobs over the current time-entry target, one function per report.

Each job takes the session and the folder of landed tables and returns a
lazy DataFrame. Given a store that syncs keep current, it reads the stored
targets instead of working out the current rows from every landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncframe.jobs.common import RUN_CLOCK, current_feed, current_time_entries, landing
from syncframe.jobs.sql_parts import CURRENT_ENTRIES_CTE, hundredths_sql
from syncframe.operators import reports as R
from syncframe.operators.lookup import build_person_lookup
from syncframe.plans.sync import pull_dates
from syncframe.plans.time_entries import first_per_pull, flat_with_arrival
from syncframe.sinks.tables import TableStore


def hours_by_person_project(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return R.hours_by_person_project(current_time_entries(spark, tables_dir, store))


def daily_hours_by_user(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return R.daily_hours_by_user(current_time_entries(spark, tables_dir, store))


def weekly_hours_by_person(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return R.weekly_hours_by_person(current_time_entries(spark, tables_dir, store))


def revenue_cost_by_project_month(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return R.revenue_cost_by_project_month(current_time_entries(spark, tables_dir, store))


def budget_burn_by_project(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return R.budget_burn_by_project(current_feed(spark, tables_dir, "projects", store), current_time_entries(spark, tables_dir, store))


def hours_by_tag(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return R.hours_by_tag(current_time_entries(spark, tables_dir, store))


def unmatched_emails(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    t = landing(spark, tables_dir)
    return R.unmatched_emails(current_time_entries(spark, tables_dir, store), build_person_lookup(t.people))


def unmatched_projects(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    t = landing(spark, tables_dir)
    return R.unmatched_projects(current_time_entries(spark, tables_dir, store), t.projects)


def approx_distinct_users_by_project_month(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return R.approx_distinct_users_by_project_month(current_time_entries(spark, tables_dir, store))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return R.approx_duration_quantiles(current_time_entries(spark, tables_dir, store))


def realization_by_project(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Billed amounts against billable hours at standard rates, per planning project."""
    people, roles = current_feed(spark, tables_dir, "people", store), current_feed(spark, tables_dir, "roles", store)
    return R.realization_by_project(current_time_entries(spark, tables_dir, store), people, roles)


def month_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each work month's totals moved with every pull, to judge when the month can be closed."""
    raw = landing(spark, tables_dir).time_entries
    return R.month_restatements(first_per_pull(flat_with_arrival(raw, RUN_CLOCK)), pull_dates(raw))


# Reference SQL (DuckDB) for the reports above, over the landed tables.
_H = hundredths_sql("duration_hours")

HOURS_BY_PERSON_PROJECT_SQL = f"""
WITH {CURRENT_ENTRIES_CTE}
SELECT plan_person_id, plan_project_id, count(*) AS entries,
       CAST(sum(CASE WHEN is_billable THEN {_H} ELSE 0 END) AS BIGINT) / 100.0 AS billable_hours,
       CAST(sum(CASE WHEN NOT is_billable THEN {_H} ELSE 0 END) AS BIGINT) / 100.0 AS non_billable_hours
FROM current_entries GROUP BY ALL
"""

DAILY_HOURS_BY_USER_SQL = f"""
WITH {CURRENT_ENTRIES_CTE}
SELECT user_id, date, count(*) AS entries,
       CAST(sum({_H}) AS BIGINT) / 100.0 AS hours,
       CAST(sum(CASE WHEN is_billable THEN {_H} ELSE 0 END) AS BIGINT) / 100.0 AS billable_hours
FROM current_entries GROUP BY ALL
"""

WEEKLY_HOURS_BY_PERSON_SQL = f"""
WITH {CURRENT_ENTRIES_CTE}
SELECT plan_person_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(sum({_H}) AS BIGINT) / 100.0 AS hours, count(DISTINCT date) AS days_logged
FROM current_entries WHERE plan_person_id IS NOT NULL GROUP BY ALL
"""

REVENUE_COST_BY_PROJECT_MONTH_SQL = f"""
WITH {CURRENT_ENTRIES_CTE}
SELECT project_id, month, revenue, cost, revenue - cost AS margin,
       CASE WHEN revenue <> 0 THEN 100.0 * (revenue - cost) / revenue END AS margin_pct
FROM (SELECT project_id, CAST(date_trunc('month', date) AS DATE) AS month,
             sum(billable_amount) AS revenue, sum(cost_amount) AS cost
      FROM current_entries GROUP BY ALL)
"""

HOURS_BY_TAG_SQL = f"""
WITH {CURRENT_ENTRIES_CTE}
SELECT tag, count(*) AS entries, CAST(sum({_H}) AS BIGINT) / 100.0 AS hours
FROM (SELECT unnest(list_distinct(tags)) AS tag, duration_hours FROM current_entries)
GROUP BY ALL
"""
