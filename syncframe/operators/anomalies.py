"""Unusual time entries and project-hour forecasts from the current entries.

Outliers are judged with robust statistics, the median and the median absolute
deviation (MAD), of duration, start hour and billed amount per hour. An entry
is compared with those of its own user and project; where they are too few,
with the user's, then the project's, then everyone's. The medians come from mergeable
quantile sketches, so a group holding a third of all rows is summarised
map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.operators.reports import sum_hours

#: Whom an entry is compared with, in order of preference.
PEERS = (("user_id", "project_id"), ("user_id",), ("project_id",), ("everyone",))
#: The measures by the reason they give.
MEASURES = {"duration": "duration", "start_hour": "time_of_day", "rate": "amount_rate"}


def _distance(measure: str, typical: Column) -> Column:
    if measure == "start_hour":
        # An hour before midnight is close to an hour after it.
        apart = F.abs(F.col(measure) - typical)
        return F.least(apart, F.lit(24.0) - apart)
    # Durations and rates spread by factors: many are short, and a few ordinary ones long.
    return F.abs(F.ln(F.try_divide(F.col(measure), typical)))


def _usual(rows: DataFrame, keys: tuple[str, ...], accuracy: int = 10000) -> DataFrame:
    """Per group and measure: number of values, median and MAD, as one struct named after both."""
    middle = rows.groupBy(*keys).agg(
        *[F.percentile_approx(m, 0.5, accuracy).alias(f"{m}_median") for m in MEASURES],
        *[F.count(m).alias(f"{m}_n") for m in MEASURES],
    )
    spread = rows.join(middle, list(keys)).groupBy(*keys).agg(
        *[F.percentile_approx(_distance(m, F.col(f"{m}_median")), 0.5, accuracy).alias(f"{m}_mad") for m in MEASURES]
    )
    stats = [
        F.struct(F.col(f"{m}_n").alias("n"), F.col(f"{m}_median").alias("median"), F.col(f"{m}_mad").alias("mad"))
        .alias("_".join((m, *keys)))
        for m in MEASURES
    ]
    return middle.join(spread, list(keys)).select(*keys, *stats)


def anomalous_entries(current: DataFrame, threshold: float = 3.5, min_entries: int = 8) -> DataFrame:
    """One row per (entry, reason): duration, start hour or billed rate far from what is usual.

    Far means over ``threshold`` standard deviations, estimated from the MAD
    and taken as one hour of the day, or about a tenth of the median, at least.
    Durations and rates are compared on a log scale, so empty ones are not
    judged. A group of under ``min_entries`` entries tells nothing, nor does one
    whose usual duration is empty; the next larger one is taken instead.
    """
    rate = F.col("billable_amount") * 3600.0 / F.col("duration_seconds")
    rows = current.where(F.col("user_id") != "").select(
        "entry_id",
        "user_id",
        "project_id",
        F.lit(0).alias("everyone"),
        F.col("duration_seconds").cast("double").alias("duration"),
        F.hour("start_time").cast("double").alias("start_hour"),
        F.when((F.col("duration_seconds") > 0) & (F.col("billable_amount") > 0), rate).alias("rate"),
    ).checkpoint()
    scored = rows
    for keys in PEERS:
        scored = scored.join(_usual(rows, keys), list(keys), "left")
    checks = []
    for measure, reason in MEASURES.items():
        peers = [F.col("_".join((measure, *keys))) for keys in PEERS]
        # Nothing is a multiple of an empty duration, while midnight is an hour like others.
        telling = [(p["n"] >= min_entries) & (F.lit(measure == "start_hour") | (p["median"] > 0)) for p in peers]
        usual = F.coalesce(*[F.when(t, p) for t, p in zip(telling, peers)])
        least = F.lit(1.0 if measure == "start_hour" else 0.1)
        # 1.4826 scales the MAD to a standard deviation for normally spread values.
        far = _distance(measure, usual["median"]) > threshold * F.greatest(1.4826 * usual["mad"], least)
        found = F.struct(F.lit(reason).alias("reason"), F.col(measure).alias("value"), usual["median"].alias("typical"))
        checks.append(F.when(far, found))
    flagged = scored.select("entry_id", "user_id", "project_id", F.explode(F.array_compact(F.array(*checks))).alias("_c"))
    return flagged.select("entry_id", "user_id", "project_id", "_c.reason", "_c.value", "_c.typical")


def forecast_project_hours(
    current: DataFrame, assignments: DataFrame, last_week: str, weeks_ahead: int = 4, history_weeks: int = 8
) -> DataFrame:
    """Weekly hours per planning project after ``last_week``, blending recent actuals with planned hours.

    The history rate is the mean of the project's last ``history_weeks``
    weekly totals (weeks without entries count as zero). When assignments plan
    hours for a forecast week, the forecast is the mean of the two; otherwise
    it is the history rate alone. Projects that are only planned have no history hours.
    """
    end = F.to_date(F.lit(last_week))
    start = F.date_sub(end, 7 * (history_weeks - 1))
    weekly = (
        current.where(F.col("plan_project_id").isNotNull())
        .withColumn("week_start", F.trunc("date", "week"))
        .where(F.col("week_start").between(start, end))
        .groupBy(F.col("plan_project_id").alias("project_id"))
        .agg((sum_hours() / F.lit(float(history_weeks))).alias("history_hours"))
    )
    weeks = F.sequence(F.date_add(end, 7), F.date_add(end, 7 * weeks_ahead), F.expr("INTERVAL 7 DAYS"))
    ahead = F.date_add(end, 7), F.date_add(end, 7 * weeks_ahead + 6)
    overlapping = (F.col("endDate") >= F.greatest(F.col("startDate"), ahead[0])) & (F.col("startDate") <= ahead[1])
    days = assignments.where(overlapping).select(
        F.col("projectId").alias("project_id"), "minutesPerDay",
        F.explode(F.sequence(F.greatest("startDate", F.date_add(end, 7)),
                             F.least("endDate", F.date_add(end, 7 * weeks_ahead + 6)))).alias("day"),
    ).where((F.dayofweek("day") >= 2) & (F.dayofweek("day") <= 6) & (F.col("day") >= F.date_add(end, 7)))
    planned = days.groupBy("project_id", F.trunc("day", "week").alias("week_start")).agg(
        (F.sum("minutesPerDay") / 60.0).alias("planned_hours")
    )
    projects = weekly.join(planned.select("project_id").distinct(), "project_id", "full_outer")
    grid = projects.select("project_id", F.coalesce("history_hours", F.lit(0.0)).alias("history_hours"), F.explode(weeks).alias("week_start"))
    out = grid.join(planned, ["project_id", "week_start"], "left")
    forecast = F.when(F.col("planned_hours").isNotNull(), (F.col("history_hours") + F.col("planned_hours")) / 2.0).otherwise(
        F.col("history_hours")
    )
    return out.select("project_id", "week_start", "history_hours", "planned_hours", forecast.alias("forecast_hours"))
