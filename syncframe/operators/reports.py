"""Analytics over the current time-entry target.

Hours are summed exactly: every flat ``duration_hours`` holds whole
hundredths, so sums run over integer hundredths and convert back once.
Every report here is a grouped aggregate, which Spark computes partially on
each map task before the shuffle, so a hot project or user costs one
pre-aggregated row per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncframe.functions import columns as C


def hundredths(hours: Column | str = "duration_hours") -> Column:
    """A two-decimal hours value as whole hundredths (exact)."""
    return F.round(C.col_of(hours) * F.lit(100.0)).cast("bigint")


def sum_hours(cond: Column | None = None, hours: str = "duration_hours") -> Column:
    """Exact sum of two-decimal hours, optionally over rows meeting ``cond``."""
    h = hundredths(hours)
    if cond is not None:
        h = F.when(cond, h).otherwise(F.lit(0).cast("bigint"))
    return C.hundredths_to_hours(F.sum(h))


def hours_by_person_project(current: DataFrame) -> DataFrame:
    """Billable and non-billable hours per planning person and project; unmatched under NULL."""
    billable = F.col("is_billable")
    return current.groupBy("plan_person_id", "plan_project_id").agg(
        F.count(F.lit(1)).alias("entries"),
        sum_hours(billable).alias("billable_hours"),
        sum_hours(~billable).alias("non_billable_hours"),
    )


def daily_hours_by_user(current: DataFrame) -> DataFrame:
    """Timesheet view: hours per tracker user and work date."""
    return current.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("entries"),
        sum_hours().alias("hours"),
        sum_hours(F.col("is_billable")).alias("billable_hours"),
    )


def weekly_hours_by_person(current: DataFrame) -> DataFrame:
    """Hours and days logged per linked planning person and ISO week (Monday start)."""
    return (
        current.where(F.col("plan_person_id").isNotNull())
        .withColumn("week_start", F.trunc("date", "week"))
        .groupBy("plan_person_id", "week_start")
        .agg(sum_hours().alias("hours"), F.count_distinct("date").alias("days_logged"))
    )


def revenue_cost_by_project_month(current: DataFrame) -> DataFrame:
    """Billed amount, cost and margin per tracker project and month."""
    agg = (
        current.withColumn("month", F.trunc("date", "month"))
        .groupBy("project_id", "month")
        .agg(F.sum("billable_amount").alias("revenue"), F.sum("cost_amount").alias("cost"))
    )
    margin = F.col("revenue") - F.col("cost")
    return agg.select(
        "project_id",
        "month",
        "revenue",
        "cost",
        margin.alias("margin"),
        F.when(F.col("revenue") != 0, F.lit(100.0) * margin / F.col("revenue")).alias("margin_pct"),
    )


def budget_burn_by_project(projects_current: DataFrame, current: DataFrame) -> DataFrame:
    """Share of each planning project's budget used by billed tracked time."""
    billed = (
        current.where(F.col("plan_project_id").isNotNull())
        .groupBy(F.col("plan_project_id").alias("project_id"))
        .agg(F.sum("billable_amount").alias("billed"))
    )
    p = projects_current.select(F.col("id").alias("project_id"), "budget")
    out = p.join(billed, "project_id", "left").withColumn("billed", F.coalesce("billed", F.lit(0.0)))
    budget = F.col("budget")
    return out.select(
        "project_id",
        "budget",
        "billed",
        F.when(budget.isNotNull() & (budget != 0), F.lit(100.0) * F.col("billed") / budget).alias("burn_pct"),
        (budget - F.col("billed")).alias("remaining"),
    )


def hours_by_tag(current: DataFrame) -> DataFrame:
    """Entries and hours per tag name; a row counts once per distinct tag it carries."""
    return (
        current.select(F.explode(F.array_distinct("tags")).alias("tag"), "duration_hours")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("entries"), sum_hours().alias("hours"))
    )


def unmatched_emails(current: DataFrame, person_lookup: DataFrame) -> DataFrame:
    """E-mails that failed to link, with volume and whether a normalised match exists."""
    misses = (
        current.where(~F.col("person_matched_by_email"))
        .groupBy("user_email")
        .agg(F.count(F.lit(1)).alias("entries"), sum_hours().alias("hours"))
    )
    keys = person_lookup.select(F.col("key").alias("_k")).distinct()
    probe = misses.withColumn("_probe", C.normalize_email("user_email"))
    joined = probe.join(keys, probe["_probe"] == keys["_k"], "left")
    return joined.select("user_email", "entries", "hours", F.col("_k").isNotNull().alias("near_match"))


def unmatched_projects(current: DataFrame, projects: DataFrame) -> DataFrame:
    """Project names that failed to link, and whether they differ only in case or padding."""
    misses = (
        current.where(~F.col("project_matched_by_name"))
        .groupBy("project_name")
        .agg(F.count(F.lit(1)).alias("entries"), sum_hours().alias("hours"))
    )
    names = (
        projects.select(F.lower(C.strip_space("name")).alias("_k"))
        .where(F.col("_k").isNotNull() & (F.col("_k") != ""))
        .distinct()
    )
    probe = misses.withColumn("_probe", F.lower(C.strip_space("project_name")))
    joined = probe.join(names, probe["_probe"] == names["_k"], "left")
    return joined.select("project_name", "entries", "hours", F.col("_k").isNotNull().alias("near_match"))


def approx_distinct_users_by_project_month(current: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct tracker users per project and month.

    Uses a mergeable HLL sketch (fixed-size buffer per group, merged map-side).
    The sketch keeps exact coupons while a group is small, so small counts come
    out exact; with ``lg_k = 14`` the relative error of large counts is under 1%.
    """
    user = F.nullif(F.col("user_id"), F.lit(""))
    return (
        current.withColumn("month", F.trunc("date", "month"))
        .groupBy("project_id", "month")
        .agg(F.hll_sketch_agg(user, lg_k).alias("_sk"))
        .select("project_id", "month", F.round(F.hll_sketch_estimate("_sk")).cast("bigint").alias("users"))
    )


def approx_duration_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of entry duration per tracker project.

    ``percentile_approx`` returns actual values with rank error at most
    ``n / accuracy``; its summary is a fixed-size, mergeable buffer.
    """
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    return (
        current.groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("project_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def realization_by_project(current: DataFrame, people: DataFrame, roles: DataFrame) -> DataFrame:
    """What each planning project was billed, against its billable hours at the standard rates of people's roles.

    Entries are summed per person first, so the joins see one row for each
    person and project. Hours of people without a rate are unpriced.
    """
    worked = (
        current.where(F.col("is_billable") & F.col("plan_project_id").isNotNull())
        .groupBy("plan_project_id", "plan_person_id")
        .agg(F.sum(hundredths()).alias("_h"), F.sum("billable_amount").alias("_billed"))
    )
    rates = people.select(F.col("id").alias("plan_person_id"), "roleId").join(
        roles.select(F.col("id").alias("roleId"), F.col("standardRate").alias("_rate")), "roleId"
    )
    priced = F.col("_rate").isNotNull()
    totals = (
        worked.join(rates, "plan_person_id", "left")
        .groupBy("plan_project_id")
        .agg(
            C.hundredths_to_hours(F.sum("_h")).alias("billable_hours"),
            C.hundredths_to_hours(F.sum(F.when(priced, 0).otherwise(F.col("_h")))).alias("unpriced_hours"),
            F.coalesce(F.sum(F.col("_h") * F.col("_rate")) / 100, F.lit(0.0)).alias("standard_value"),
            F.coalesce(F.sum(F.when(priced, F.col("_billed"))), F.lit(0.0)).alias("billed"),
        )
    )
    pct = F.when(F.col("standard_value") != 0, F.lit(100.0) * F.col("billed") / F.col("standard_value"))
    return totals.withColumn("realization_pct", pct)


def month_restatements(staged: DataFrame, pull_dates: list[_dt.date]) -> DataFrame:
    """Each work month's hours and billed amount after every pull, and how they changed.

    ``staged`` has one row per pull date and entry id. A pull takes the
    entry's previous values out of their month and adds the new ones, so the
    state after each pull is a running sum of these changes. No pull is
    replayed. ``pull_dates`` is the schedule, oldest first.
    """
    hours = hundredths()
    values = F.struct(
        F.trunc("date", "month").alias("month"),
        hours.alias("hours"),
        F.when(F.col("is_billable"), hours).alias("billable"),
        F.col("billable_amount").cast("decimal(28,6)").alias("billed"),
    )
    before = F.lag("new").over(Window.partitionBy("entry_id").orderBy("pull_date"))
    versions = staged.select("pull_date", "entry_id", values.alias("new")).withColumn("old", before)
    sides = [F.struct(F.lit(sign).alias("sign"), F.col(side).alias("v")) for sign, side in ((1, "new"), (-1, "old"))]
    moved = versions.select("pull_date", F.inline(F.array(*sides))).where(F.col("v").isNotNull())
    measures = ("hours", "billable", "billed")
    changes = moved.groupBy(F.col("v.month").alias("month"), "pull_date").agg(
        F.sum("sign").alias("n"), *[F.sum(F.col("sign") * F.col(f"v.{m}")).alias(m) for m in measures]
    )
    every_pull = F.explode(F.array(*[F.lit(d) for d in pull_dates])).alias("pull_date")
    grid = changes.select("month").distinct().select("month", every_pull)
    by_month = Window.partitionBy("month").orderBy("pull_date")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = grid.join(changes, ["month", "pull_date"], "left").select(
        "month", "pull_date", *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).alias(m) for m in ("n", *measures)]
    )
    state = state.withColumn("billed", F.round("billed", 2))
    for m in ("hours", "billed"):
        state = state.withColumn(f"{m}_change", F.col(m) - F.coalesce(F.lag(m).over(by_month), F.lit(0)))
    return state.where("n > 0").select(
        "month",
        "pull_date",
        C.hundredths_to_hours(F.col("hours")).alias("hours"),
        C.hundredths_to_hours(F.col("billable")).alias("billable_hours"),
        F.col("billed").cast("double").alias("billed"),
        C.hundredths_to_hours(F.col("hours_change")).alias("hours_change"),
        F.col("billed_change").cast("double").alias("billed_change"),
    )
