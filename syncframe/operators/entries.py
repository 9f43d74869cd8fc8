"""Time-entry operators: flatten raw report entries, link them, filter them.

A raw entry is the tracker's nested record (interval, tags, money). The flat
entry is a fixed 27-column fact row that analytics and the warehouse target
use. Flattening is one projection over the struct fields; linking adds two
equi-joins against small lookup tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from syncframe.functions import columns as C
from syncframe.sources.landed import ROW_IDENTITY

# The 27 columns of a flat time entry, in stored order.
FLAT_COLUMNS = (
    "entry_id",
    "user_id",
    "project_id",
    "client_id",
    "user_name",
    "user_email",
    "project_name",
    "client_name",
    "date",
    "start_time",
    "end_time",
    "duration_seconds",
    "duration_minutes",
    "duration_hours",
    "is_billable",
    "billable_amount",
    "cost_amount",
    "description",
    "tags",
    "task_id",
    "task_name",
    "plan_person_id",
    "plan_project_id",
    "person_matched_by_email",
    "project_matched_by_name",
    "createdAt",
    "updatedAt",
)

LINK_COLUMNS = ("plan_person_id", "plan_project_id", "person_matched_by_email", "project_matched_by_name")


def as_of_column(as_of: str | _dt.datetime) -> Column:
    """The run clock as a timestamp literal (UTC)."""
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.astimezone(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.to_timestamp(F.lit(as_of))


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def flat_projection(as_of: str | _dt.datetime) -> list[Column]:
    """The 27 flat-entry expressions over a raw entry, without planning links."""
    now = as_of_column(as_of)
    start_txt = F.col("timeInterval.start")
    start_time = C.parse_instant(start_txt)
    end_time = C.parse_instant(F.col("timeInterval.end"))
    seconds = F.col("timeInterval.duration")
    return [
        C.entry_key("_id", "id").alias("entry_id"),
        _text("userId").alias("user_id"),
        _text("projectId").alias("project_id"),
        _text("clientId").alias("client_id"),
        _text("userName").alias("user_name"),
        _text("userEmail").alias("user_email"),
        _text("projectName").alias("project_name"),
        _text("clientName").alias("client_name"),
        C.entry_date(start_txt, F.to_date(now)).alias("date"),
        start_time.alias("start_time"),
        end_time.alias("end_time"),
        F.coalesce(seconds, F.lit(0).cast("bigint")).alias("duration_seconds"),
        C.duration_minutes(seconds).alias("duration_minutes"),
        C.duration_hours(seconds).alias("duration_hours"),
        F.coalesce(F.col("billable"), F.lit(False)).alias("is_billable"),
        F.coalesce(F.col("billableAmount"), F.lit(0.0)).alias("billable_amount"),
        F.coalesce(F.col("costAmount"), F.lit(0.0)).alias("cost_amount"),
        _text("description").alias("description"),
        C.tag_names("tags").alias("tags"),
        _text("taskId").alias("task_id"),
        _text("taskName").alias("task_name"),
        F.lit(None).cast("bigint").alias("plan_person_id"),
        F.lit(None).cast("bigint").alias("plan_project_id"),
        F.lit(False).alias("person_matched_by_email"),
        F.lit(False).alias("project_matched_by_name"),
        C.audit_created(start_time, now).alias("createdAt"),
        C.audit_updated(start_time, end_time, now).alias("updatedAt"),
    ]


def flatten_entries(
    raw: DataFrame, as_of: str | _dt.datetime, keep: tuple[str, ...] = ROW_IDENTITY
) -> DataFrame:
    """One flat row per raw entry; ``keep`` columns (landing identity) come first."""
    return raw.select(*[F.col(k) for k in keep], *flat_projection(as_of))


def link_entries(
    flat: DataFrame,
    person_lookup: DataFrame,
    project_lookup: DataFrame,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Attach planning ids by exact key equality; never changes the row count.

    The entry side is compared as landed (no trimming or case folding); the
    lookups are already normalised and unique per key (and per ``by`` columns,
    for example the pull date). Both joins are left many-to-one equi-joins.
    The lookups hold one row per person or project, so adaptive execution
    broadcasts them once it has measured them under the broadcast threshold,
    and falls back to a sort-merge join (with skew splitting) if it has not.
    """
    out_cols = [c for c in flat.columns]
    people = person_lookup.select(*by, F.col("key").alias("user_email"), F.col("id").alias("_person_id"))
    projects = project_lookup.select(*by, F.col("key").alias("project_name"), F.col("id").alias("_project_id"))
    joined = (
        flat.drop(*LINK_COLUMNS)
        .join(people, [*by, "user_email"], "left")
        .join(projects, [*by, "project_name"], "left")
        .withColumn("plan_person_id", F.col("_person_id"))
        .withColumn("plan_project_id", F.col("_project_id"))
        .withColumn("person_matched_by_email", F.col("_person_id").isNotNull())
        .withColumn("project_matched_by_name", F.col("_project_id").isNotNull())
    )
    return joined.select(*out_cols)


def lookback_window(end_date: str, days: int = 90) -> tuple[Column, Column]:
    """Whole-day window: ``end - days`` at 00:00 UTC up to, not including, the day after ``end``."""
    end = F.to_date(F.lit(end_date))
    lo = F.to_timestamp(F.date_sub(end, days))
    hi = F.to_timestamp(F.date_add(end, 1))
    return lo, hi


def filter_lookback(raw: DataFrame, end_date: str, days: int = 90) -> DataFrame:
    """Entries whose start instant lies in the look-back window; no start, no row."""
    lo, hi = lookback_window(end_date, days)
    start = C.parse_instant(F.col("timeInterval.start"))
    return raw.withColumn("_start", start).where((F.col("_start") >= lo) & (F.col("_start") < hi))


def billable_class(billable: Column | str = "billable") -> Column:
    """``billable`` when the flag is true; false and missing are ``non_billable``."""
    flag = F.coalesce(C.col_of(billable), F.lit(False))
    return F.when(flag, F.lit("billable")).otherwise(F.lit("non_billable"))


def filter_billable(df: DataFrame, billable: bool = True, flag: str = "billable") -> DataFrame:
    """Rows of one billing class; a missing flag counts as non-billable."""
    cond = F.coalesce(F.col(flag), F.lit(False))
    return df.where(cond if billable else ~cond)


def conform_to_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Coerce columns to a target schema, keeping names.

    A list with a scalar target takes its first element (NULL when empty); a
    struct with a string target becomes compact JSON with NULL fields kept;
    anything else is cast, giving NULL where a value does not convert.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in target.fields:
        c = F.col(field.name)
        dt = source[field.name]
        if isinstance(dt, ArrayType) and not isinstance(field.dataType, ArrayType):
            c = C.first_element(c)
            dt = dt.elementType
        if isinstance(dt, StructType) and isinstance(field.dataType, StringType):
            c = C.struct_to_json(c)
        elif dt.simpleString() != field.dataType.simpleString():
            c = C.safe_cast(c, field.dataType)
        out.append(c.alias(field.name))
    return df.select(*out)


def link_repairs(entries: DataFrame, person_lookup: DataFrame, project_lookup: DataFrame) -> DataFrame:
    """Entries that gain a planning person or project once their own e-mail and project name are normalised too.

    Existing links stay. Returns ``entry_id``, both ids as they are after the
    repair, and which of them are new.
    """
    person = person_lookup.select(F.col("key").alias("_email"), F.col("id").alias("_person"))
    project = project_lookup.select(F.col("key").alias("_name"), F.col("id").alias("_project"))
    unlinked = entries.where("plan_person_id is null or plan_project_id is null").select(
        "entry_id",
        "plan_person_id",
        "plan_project_id",
        F.when(F.col("plan_person_id").isNull(), C.normalize_email("user_email")).alias("_email"),
        F.when(F.col("plan_project_id").isNull(), C.normalize_name("project_name")).alias("_name"),
    )
    found = unlinked.join(person, "_email", "left").join(project, "_name", "left")
    return found.where("_person is not null or _project is not null").select(
        "entry_id",
        F.coalesce("plan_person_id", "_person").alias("plan_person_id"),
        F.coalesce("plan_project_id", "_project").alias("plan_project_id"),
        F.col("_person").isNotNull().alias("person_repaired"),
        F.col("_project").isNotNull().alias("project_repaired"),
    )


def with_repaired_links(entries: DataFrame, repairs: DataFrame) -> DataFrame:
    """The entries with the ids and match flags of :func:`link_repairs` filled in."""
    new = repairs.select(
        "entry_id", F.col("plan_person_id").alias("_person"), F.col("plan_project_id").alias("_project")
    )
    joined = entries.join(new, "entry_id", "left")
    person, project = F.coalesce("plan_person_id", "_person"), F.coalesce("plan_project_id", "_project")
    return joined.withColumns({
        "plan_person_id": person,
        "plan_project_id": project,
        "person_matched_by_email": person.isNotNull(),
        "project_matched_by_name": project.isNotNull(),
    }).select(*entries.columns)
