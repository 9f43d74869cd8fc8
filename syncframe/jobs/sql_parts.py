"""Reference SQL fragments (DuckDB dialect) that restate what the jobs compute.

Each job module composes these into a top-level ``*_SQL`` constant that
states its result over the landed tables, registered as views under their
table names. They serve as an independent check of the DataFrame plans.
"""

from __future__ import annotations

# Characters Python's str.strip removes: Unicode white space and U+001C..U+001F.
WS = (
    r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


RUN_CLOCK_SQL = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

# Python-compatible two-decimal hours: printf rounds the exact binary value.
def hours_sql(seconds: str) -> str:
    return f"CAST(printf('%.2f', ({seconds}) / 3600) AS DOUBLE)"


def hundredths_sql(hours: str) -> str:
    return f"CAST(round(({hours}) * 100) AS BIGINT)"


FLAT_SELECT = f"""
    COALESCE(NULLIF(_id, ''), id, '') AS entry_id,
    COALESCE(userId, '') AS user_id,
    COALESCE(projectId, '') AS project_id,
    COALESCE(clientId, '') AS client_id,
    COALESCE(userName, '') AS user_name,
    COALESCE(userEmail, '') AS user_email,
    COALESCE(projectName, '') AS project_name,
    COALESCE(clientName, '') AS client_name,
    CASE WHEN timeInterval.start IS NULL OR timeInterval.start = '' THEN CAST({RUN_CLOCK_SQL} AS DATE)
         ELSE TRY_CAST(split_part(timeInterval.start, 'T', 1) AS DATE) END AS date,
    TRY_CAST(timeInterval.start AS TIMESTAMPTZ) AS start_time,
    TRY_CAST(timeInterval."end" AS TIMESTAMPTZ) AS end_time,
    CAST(COALESCE(timeInterval.duration, 0) AS BIGINT) AS duration_seconds,
    CAST(trunc(COALESCE(timeInterval.duration, 0) / 60) AS BIGINT) AS duration_minutes,
    {hours_sql('COALESCE(timeInterval.duration, 0)')} AS duration_hours,
    COALESCE(billable, false) AS is_billable,
    COALESCE(billableAmount, 0.0) AS billable_amount,
    COALESCE(costAmount, 0.0) AS cost_amount,
    COALESCE(description, '') AS description,
    COALESCE(list_transform(tags, lambda t: COALESCE(t.name, '')), []::VARCHAR[]) AS tags,
    COALESCE(taskId, '') AS task_id,
    COALESCE(taskName, '') AS task_name,
    COALESCE(TRY_CAST(timeInterval.start AS TIMESTAMPTZ), {RUN_CLOCK_SQL}) AS createdAt,
    COALESCE(TRY_CAST(timeInterval."end" AS TIMESTAMPTZ), TRY_CAST(timeInterval.start AS TIMESTAMPTZ),
             {RUN_CLOCK_SQL}) AS updatedAt
"""

FLAT_NAMES = (
    "entry_id, user_id, project_id, client_id, user_name, user_email, project_name, client_name, "
    "date, start_time, end_time, duration_seconds, duration_minutes, duration_hours, is_billable, "
    "billable_amount, cost_amount, description, tags, task_id, task_name"
)

# Lookups per pull date: normalised key to the id of the last valid row.
DATED_LOOKUPS_CTE = f"""
person_lk AS (
    SELECT pull_date, key, id FROM (
        SELECT CAST(pulled_at AS DATE) AS pull_date, lower({strip_sql('email')}) AS key, id,
               row_number() OVER (PARTITION BY CAST(pulled_at AS DATE), lower({strip_sql('email')})
                                  ORDER BY pulled_at DESC, pull_id DESC, page DESC, pos DESC) AS rn
        FROM people
        WHERE email IS NOT NULL AND lower({strip_sql('email')}) <> '' AND id IS NOT NULL AND id <> 0
    ) WHERE rn = 1
),
project_lk AS (
    SELECT pull_date, key, id FROM (
        SELECT CAST(pulled_at AS DATE) AS pull_date, {strip_sql('name')} AS key, id,
               row_number() OVER (PARTITION BY CAST(pulled_at AS DATE), {strip_sql('name')}
                                  ORDER BY pulled_at DESC, pull_id DESC, page DESC, pos DESC) AS rn
        FROM projects
        WHERE name IS NOT NULL AND {strip_sql('name')} <> '' AND id IS NOT NULL AND id <> 0
    ) WHERE rn = 1
)"""

# The time-entry target after every pull: per entry id, the first arrival of
# the latest pull date holding it, linked with that date's lookups.
CURRENT_ENTRIES_CTE = f"""
flat_all AS (
    SELECT CAST(pulled_at AS DATE) AS pull_date, pulled_at, pull_id, page, pos, userEmail AS _email,
           projectName AS _project, {FLAT_SELECT}
    FROM time_entries
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY entry_id
                                     ORDER BY pull_date DESC, pulled_at, pull_id, page, pos) AS rn
        FROM flat_all
    ) WHERE rn = 1
),
{DATED_LOOKUPS_CTE},
current_entries AS (
    SELECT {FLAT_NAMES},
           pl.id AS plan_person_id, jl.id AS plan_project_id,
           pl.id IS NOT NULL AS person_matched_by_email, jl.id IS NOT NULL AS project_matched_by_name,
           createdAt, updatedAt
    FROM winners w
    LEFT JOIN person_lk pl ON pl.pull_date = w.pull_date AND pl.key = w._email
    LEFT JOIN project_lk jl ON jl.pull_date = w.pull_date AND jl.key = w._project
)"""
