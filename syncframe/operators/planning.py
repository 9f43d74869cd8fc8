"""Planning against actuals: assignments, availability, time off and overlaps.

Date ranges are handled without materialising a calendar where a count is
enough: weekdays between two dates follow from arithmetic, so an assignment
expands into one row per month it touches rather than one per day. Per-day
expansion is used only where a per-day total is the result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncframe.functions import columns as C
from syncframe.operators.components import connected_components
from syncframe.operators.reports import hundredths, sum_hours


def _monday_index(d: Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return (F.dayofweek(d) + 5) % 7


def _weekdays_before(x: Column) -> Column:
    # Weekdays among the first x days of a week that starts on Monday, repeated.
    return F.floor(x / 7) * 5 + F.least(x % 7, F.lit(5))


def weekdays_between(a: Column, b: Column) -> Column:
    """Monday-to-Friday dates from ``a`` to ``b`` inclusive; 0 when ``b`` is before ``a``."""
    n = F.datediff(b, a) + 1
    d0 = _monday_index(a)
    return F.when(n > 0, (_weekdays_before(d0 + n) - _weekdays_before(d0)).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def is_weekday(d: Column) -> Column:
    return _monday_index(d) < 5


def month_slices(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row per month a date range touches, with the range clipped to that month."""
    valid = df.where(F.col(end) >= F.col(start))
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    out = valid.withColumn("month", F.explode(months))
    return out.withColumn("_lo", F.greatest(F.col(start), F.col("month"))).withColumn(
        "_hi", F.least(F.col(end), F.last_day("month"))
    )


def planned_hours_by_month(assignments: DataFrame) -> DataFrame:
    """Planned hours per (person, project, month): minutes per day over its weekdays."""
    sliced = month_slices(assignments, "startDate", "endDate")
    sliced = sliced.withColumn("_days", weekdays_between(F.col("_lo"), F.col("_hi"))).where("_days > 0")
    minutes = F.col("minutesPerDay") * F.col("_days")
    return sliced.groupBy(
        F.col("personId").alias("person_id"), F.col("projectId").alias("project_id"), "month"
    ).agg((F.sum(minutes) / F.lit(60.0)).alias("planned_hours"))


def planned_vs_actual(assignments: DataFrame, current: DataFrame) -> DataFrame:
    planned = planned_hours_by_month(assignments)
    actual = (
        current.where(F.col("plan_person_id").isNotNull() & F.col("plan_project_id").isNotNull())
        .groupBy(
            F.col("plan_person_id").alias("person_id"),
            F.col("plan_project_id").alias("project_id"),
            F.trunc("date", "month").alias("month"),
        )
        .agg(sum_hours().alias("actual_hours"))
    )
    both = planned.join(actual, ["person_id", "project_id", "month"], "full_outer")
    both = both.withColumn("planned_hours", F.coalesce("planned_hours", F.lit(0.0))).withColumn(
        "actual_hours", F.coalesce("actual_hours", F.lit(0.0))
    )
    return both.withColumn("diff_hours", F.col("actual_hours") - F.col("planned_hours"))


def _dates_between(start: Column, end: Column) -> Column:
    return F.when(end >= start, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def off_dates(people: DataFrame, time_offs: DataFrame, holidays: DataFrame, lo: str, hi: str) -> DataFrame:
    """Distinct (person, weekday) pairs in [lo, hi] that are a holiday of the person's group or time off."""
    lo_d, hi_d = F.to_date(F.lit(lo)), F.to_date(F.lit(hi))
    clipped = time_offs.select(
        F.col("personId").alias("person_id"),
        F.explode(_dates_between(F.greatest("startDate", lo_d), F.least("endDate", hi_d))).alias("date"),
    )
    group_days = holidays.where(F.col("date").between(lo_d, hi_d)).select(
        F.col("holidayGroupId").alias("_g"), "date"
    )
    person_groups = people.select(F.col("id").alias("person_id"), F.col("holidaysGroupId").alias("_g"))
    on_holiday = person_groups.join(group_days, "_g").select("person_id", "date")
    return clipped.unionByName(on_holiday).where(is_weekday(F.col("date"))).distinct()


def utilization(
    people: DataFrame,
    time_offs: DataFrame,
    holidays: DataFrame,
    current: DataFrame,
    lo: str,
    hi: str,
    months: list[str],
    hours_per_day: float = 8.0,
) -> DataFrame:
    """Billable hours over available hours per person and month."""
    month_col = F.explode(F.array(*[F.to_date(F.lit(m)) for m in months])).alias("month")
    grid = people.select(F.col("id").alias("person_id"), month_col)
    lo_d, hi_d = F.to_date(F.lit(lo)), F.to_date(F.lit(hi))
    grid = grid.withColumn(
        "_days", weekdays_between(F.greatest(F.col("month"), lo_d), F.least(F.last_day("month"), hi_d))
    )
    off = off_dates(people, time_offs, holidays, lo, hi).groupBy("person_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_off")
    )
    billable = (
        current.where(F.col("is_billable") & F.col("plan_person_id").isNotNull() & F.col("date").between(lo_d, hi_d))
        .groupBy(F.col("plan_person_id").alias("person_id"), F.trunc("date", "month").alias("month"))
        .agg(sum_hours().alias("billable_hours"))
    )
    out = grid.join(off, ["person_id", "month"], "left").join(billable, ["person_id", "month"], "left")
    available = (F.col("_days") - F.coalesce("_off", F.lit(0))) * F.lit(hours_per_day)
    out = out.withColumn("available_hours", available.cast("double")).withColumn(
        "billable_hours", F.coalesce("billable_hours", F.lit(0.0))
    )
    util = F.when(F.col("available_hours") != 0, F.col("billable_hours") / F.col("available_hours"))
    return out.select("person_id", "month", "available_hours", "billable_hours", util.alias("utilization"))


def hours_on_time_off(current: DataFrame, people: DataFrame, time_offs: DataFrame, holidays: DataFrame) -> DataFrame:
    """Hours logged by people on their own time-off or holiday dates."""
    days = (
        current.where(F.col("plan_person_id").isNotNull())
        .groupBy("plan_person_id", "date")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum(hundredths()).alias("_h"))
    )
    offs = time_offs.select(F.col("personId").alias("plan_person_id"), "startDate", "endDate")
    on_leave = (
        days.join(offs, "plan_person_id")
        .where(F.col("date").between(F.col("startDate"), F.col("endDate")))
        .select("plan_person_id", "date")
        .distinct()
        .withColumn("_leave", F.lit(True))
    )
    groups = people.select(F.col("id").alias("plan_person_id"), F.col("holidaysGroupId").alias("_g"))
    hol = holidays.select(F.col("holidayGroupId").alias("_g"), "date").distinct().withColumn("_hol", F.lit(True))
    on_holiday = groups.join(hol, "_g").select("plan_person_id", "date", "_hol")
    tagged = days.join(on_leave, ["plan_person_id", "date"], "left").join(on_holiday, ["plan_person_id", "date"], "left")
    reason = F.when(F.col("_leave"), "time_off").when(F.col("_hol"), "holiday")
    return tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "plan_person_id", "date", "reason", "entries", C.hundredths_to_hours(F.col("_h")).alias("hours")
    )


def entries_without_assignment(current: DataFrame, assignments: DataFrame) -> DataFrame:
    """Tracked time on dates no assignment of the person to that project covers."""
    days = (
        current.where(F.col("plan_person_id").isNotNull() & F.col("plan_project_id").isNotNull())
        .groupBy("plan_person_id", "plan_project_id", "date")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(hundredths()).alias("_h"))
    )
    a = assignments.select(
        F.col("personId").alias("_p"), F.col("projectId").alias("_j"), "startDate", "endDate"
    )
    cond = (
        (days["plan_person_id"] == a["_p"])
        & (days["plan_project_id"] == a["_j"])
        & days["date"].between(a["startDate"], a["endDate"])
    )
    uncovered = days.join(a, cond, "left_anti")
    return uncovered.groupBy("plan_person_id", "plan_project_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("_n").alias("entries"), C.hundredths_to_hours(F.sum("_h")).alias("hours")
    )


def overbooked_days(assignments: DataFrame, limit_minutes: int = 480) -> DataFrame:
    """Person-days whose planned minutes exceed a working day."""
    days = assignments.select(
        "personId", "minutesPerDay", "isNonWorkingDay", F.explode(_dates_between(F.col("startDate"), F.col("endDate"))).alias("date")
    )
    counted = days.where(F.coalesce(F.col("isNonWorkingDay"), F.lit(False)) | is_weekday(F.col("date")))
    per_day = counted.groupBy("personId", "date").agg(
        F.sum("minutesPerDay").alias("planned_minutes"), F.count(F.lit(1)).alias("assignments")
    )
    return per_day.where(F.col("planned_minutes") > limit_minutes)


def overlapping_pairs(current: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Pairs of one user's entries whose half-open intervals share at least one second.

    Intervals are cut into fixed time buckets and joined on (user, bucket), so
    only entries close in time are compared. A pair is kept in the bucket
    holding the start of its overlap, so each pair appears once.
    """
    rows = current.where(
        F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") > F.col("start_time"))
        & (F.col("user_id") != "")
    ).select("user_id", "entry_id", F.unix_seconds("start_time").alias("s"), F.unix_seconds("end_time").alias("e"))
    b0 = F.floor(F.col("s") / bucket_seconds)
    b1 = F.floor((F.col("e") - 1) / bucket_seconds)
    bucketed = rows.withColumn("bucket", F.explode(F.sequence(b0, b1)))
    a = bucketed.select(*[F.col(c).alias("a_" + c) for c in bucketed.columns])
    b = bucketed.select(*[F.col(c).alias("b_" + c) for c in bucketed.columns])
    cond = (
        (F.col("a_user_id") == F.col("b_user_id"))
        & (F.col("a_bucket") == F.col("b_bucket"))
        & (F.col("a_entry_id") < F.col("b_entry_id"))
        & (F.col("a_s") < F.col("b_e"))
        & (F.col("b_s") < F.col("a_e"))
    )
    joined = a.join(b, cond)
    start = F.greatest("a_s", "b_s")
    overlap = F.least("a_e", "b_e") - start
    kept = joined.where(F.floor(start / bucket_seconds) == F.col("a_bucket")).where(overlap >= 1)
    return kept.select(
        F.col("a_user_id").alias("user_id"),
        F.col("a_entry_id").alias("entry_id_a"),
        F.col("b_entry_id").alias("entry_id_b"),
        overlap.cast("bigint").alias("overlap_seconds"),
    )


def connected_identities(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected components of nodes linked through shared keys, labelled by their smallest node.

    ``links`` holds (node, key) pairs; ``nodes`` every node. Each node is linked
    to the smallest node of its keys, so a key shared by many costs one link each.
    """
    hubs = links.groupBy("key").agg(F.min("node").alias("hub"))
    roots = connected_components(links.join(hubs, "key").select("node", "hub"))
    return nodes.select("node").distinct().join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("label")
    )


def capacity_by_team_week(
    people: DataFrame, time_offs: DataFrame, holidays: DataFrame, assignments: DataFrame, teams: DataFrame,
    first_monday: str, weeks: int, minutes_per_day: int = 480,
) -> DataFrame:
    """Available, planned and free minutes of each team and week.

    Staff are people who are not archived. Dates that are a holiday of their
    group or time off are neither available nor planned. ``teams`` has ``id``
    and ``name``. Date ranges are clipped to the weeks before they are listed.
    """
    lo = F.to_date(F.lit(first_monday))
    hi = F.date_add(lo, 7 * weeks - 3)
    last_day = (_dt.date.fromisoformat(first_monday) + _dt.timedelta(days=7 * weeks - 3)).isoformat()
    staff = people.where(~F.col("isArchived") & F.col("teamId").isNotNull())
    member = staff.select(F.col("id").alias("person_id"), F.col("teamId").alias("team_id"))
    week = F.trunc("date", "week").alias("week_start")
    off = off_dates(staff, time_offs, holidays, first_monday, last_day)
    lost = off.join(member, "person_id").groupBy("team_id", week).agg(F.count(F.lit(1)).alias("_off"))
    planned = (
        assignments.select(
            F.col("personId").alias("person_id"),
            F.explode(_dates_between(F.greatest("startDate", lo), F.least("endDate", hi))).alias("date"),
            "minutesPerDay",
        )
        .where(is_weekday(F.col("date")))
        .groupBy("person_id", "date")
        .agg(F.sum("minutesPerDay").alias("_planned"))
        .join(off, ["person_id", "date"], "left_anti")
        .join(member, "person_id")
        .groupBy("team_id", week)
        .agg(F.sum("_planned").alias("_planned"))
    )
    mondays = F.explode(F.sequence(lo, F.date_add(lo, 7 * (weeks - 1)), F.expr("INTERVAL 7 DAYS")))
    grid = member.groupBy("team_id").agg(F.count(F.lit(1)).alias("people")).withColumn("week_start", mondays)
    names = teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    out = (
        grid.join(lost, ["team_id", "week_start"], "left")
        .join(planned, ["team_id", "week_start"], "left")
        .join(names, "team_id", "left")
        .withColumn("available_minutes", minutes_per_day * (5 * F.col("people") - F.coalesce("_off", F.lit(0))))
        .withColumn("planned_minutes", F.coalesce("_planned", F.lit(0).cast("bigint")))
    )
    return out.select(
        "team_id", "week_start", "team_name", "people", "available_minutes", "planned_minutes",
        (F.col("available_minutes") - F.col("planned_minutes")).alias("free_minutes"),
    )


def timesheet_gaps(people: DataFrame, time_offs: DataFrame, holidays: DataFrame, current: DataFrame, lo: str, hi: str) -> DataFrame:
    """Longest stretches of working days in [lo, hi] on which an available person logged no time.

    Weekends, holidays and days off neither count nor break a stretch. Archived
    people are left out, and nobody is available before being created.
    """
    active = people.where(~F.coalesce("isArchived", F.lit(False)))
    since = F.greatest(F.to_date(F.lit(lo)), F.to_date("createdAt"))
    days = active.select(F.col("id").alias("person_id"), F.explode(_dates_between(since, F.to_date(F.lit(hi)))).alias("date"))
    available = days.where(is_weekday(F.col("date"))).join(off_dates(active, time_offs, holidays, lo, hi), ["person_id", "date"], "left_anti")
    logged = current.where("plan_person_id is not null").select(F.col("plan_person_id").alias("person_id"), "date", F.lit(True).alias("logged"))
    marked = available.join(logged.distinct(), ["person_id", "date"], "left")
    # Days with time before a missing one are the same for all of a stretch.
    before = Window.partitionBy("person_id").orderBy("date")
    stretches = marked.withColumn("stretch", F.count("logged").over(before)).where("logged is null").groupBy("person_id", "stretch")
    return stretches.agg(
        F.min("date").alias("gap_start"), F.max("date").alias("gap_end"), F.count(F.lit(1)).alias("missing_days")
    ).drop("stretch")
