"""Landed feeds, read with declared schemas.

Each feed is landed as Parquet: one row per record per page read, with the
landing columns ``pull_id``, ``pulled_at``, ``page`` and ``pos`` that record the
arrival order. Reading with a declared schema (instead of trusting the file
footer) keeps the types stable across landings and lets Spark prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from syncframe.operators.dedup import split_repeats

LANDING_COLUMNS = ("pull_id", "pulled_at", "page", "pos")
ROW_IDENTITY = ("pull_id", "page", "pos")


def _landing() -> list[StructField]:
    return [
        StructField("pull_id", LongType()),
        StructField("pulled_at", TimestampType()),
        StructField("page", IntegerType()),
        StructField("pos", IntegerType()),
    ]


TAG = StructType([StructField("name", StringType())])
ID_TAG = StructType([StructField("id", LongType()), StructField("name", StringType())])
TIME_INTERVAL = StructType(
    [
        StructField("start", StringType()),
        StructField("end", StringType()),
        StructField("duration", LongType()),
    ]
)

# A raw time entry of the tracker's detailed report, as landed.
TIME_ENTRY = StructType(
    [
        StructField("_id", StringType()),
        StructField("id", StringType()),
        StructField("userId", StringType()),
        StructField("userName", StringType()),
        StructField("userEmail", StringType()),
        StructField("projectId", StringType()),
        StructField("projectName", StringType()),
        StructField("clientId", StringType()),
        StructField("clientName", StringType()),
        StructField("billable", BooleanType()),
        StructField("billableAmount", DoubleType()),
        StructField("costAmount", DoubleType()),
        StructField("description", StringType()),
        StructField("tags", ArrayType(TAG)),
        StructField("timeInterval", TIME_INTERVAL),
        StructField("taskId", StringType()),
        StructField("taskName", StringType()),
        *_landing(),
    ]
)

# Source fields of a time entry, from ``_id`` to ``taskName``.
TIME_ENTRY_FIELDS = tuple(f.name for f in TIME_ENTRY.fields if f.name not in LANDING_COLUMNS)

PEOPLE = StructType(
    [
        StructField("id", LongType()),
        StructField("firstName", StringType()),
        StructField("lastName", StringType()),
        StructField("email", StringType()),
        StructField("isArchived", BooleanType()),
        StructField("teamId", LongType()),
        StructField("roleId", LongType()),
        StructField("holidaysGroupId", LongType()),
        StructField("tags", ArrayType(ID_TAG)),
        StructField("createdAt", TimestampType()),
        StructField("updatedAt", TimestampType()),
        *_landing(),
    ]
)

PROJECTS = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("clientId", LongType()),
        StructField("isTentative", BooleanType()),
        StructField("isArchived", BooleanType()),
        StructField("pricingModel", StringType()),
        StructField("rateCardId", LongType()),
        StructField("budget", DoubleType()),
        StructField("tags", ArrayType(ID_TAG)),
        StructField("createdAt", TimestampType()),
        StructField("updatedAt", TimestampType()),
        *_landing(),
    ]
)

ASSIGNMENTS = StructType(
    [
        StructField("id", LongType()),
        StructField("personId", LongType()),
        StructField("projectId", LongType()),
        StructField("roleId", LongType()),
        StructField("startDate", DateType()),
        StructField("endDate", DateType()),
        StructField("minutesPerDay", LongType()),
        StructField("isBillable", BooleanType()),
        StructField("isNonWorkingDay", BooleanType()),
        StructField("note", StringType()),
        StructField("updatedAt", TimestampType()),
        *_landing(),
    ]
)

TIME_OFFS = StructType(
    [
        StructField("id", LongType()),
        StructField("personId", LongType()),
        StructField("kind", StringType()),
        StructField("startDate", DateType()),
        StructField("endDate", DateType()),
        StructField("minutesPerDay", LongType()),
        StructField("note", StringType()),
        StructField("createdAt", TimestampType()),
        StructField("updatedAt", TimestampType()),
        *_landing(),
    ]
)

ROLES = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("defaultHourCost", DoubleType()),
        StructField("standardRate", DoubleType()),
        StructField("isArchived", BooleanType()),
        StructField("updated_at", TimestampType()),
        *_landing(),
    ]
)

HOLIDAYS = StructType(
    [
        StructField("id", LongType()),
        StructField("holidayGroupId", LongType()),
        StructField("holidayGroupName", StringType()),
        StructField("name", StringType()),
        StructField("date", DateType()),
        *_landing(),
    ]
)

COLLECTION_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("collection", StringType()),
        StructField("pull_id", LongType()),
        StructField("pulled_at", TimestampType()),
        StructField("request_cursor", StringType()),
        StructField("body", StringType()),
    ]
)

FEEDS = StructType(
    [
        StructField("name", StringType()),
        StructField("path", StringType()),
        StructField("source", StringType()),
        StructField("retired", BooleanType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "time_entries": TIME_ENTRY,
    "people": PEOPLE,
    "projects": PROJECTS,
    "assignments": ASSIGNMENTS,
    "time_offs": TIME_OFFS,
    "roles": ROLES,
    "holidays": HOLIDAYS,
    "collection_pages": COLLECTION_PAGES,
    "feeds": FEEDS,
}


GROWING = ("people", "projects", "assignments", "time_offs", "roles", "holidays")


def read_landed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one landed feed from Parquet under its declared schema.

    Planning feeds gain fields over time. Fields that any of their files has
    beyond the declared ones are read too, so they reach the targets.
    """
    schema = SCHEMAS[table]
    if table in GROWING:
        landed = spark.read.option("mergeSchema", "true").parquet(path).schema
        schema = StructType([*schema.fields, *[f for f in landed.fields if f.name not in schema.names]])
    return spark.read.schema(schema).parquet(path)


class Landing:
    """The landed feeds of one location, ``<root>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return read_landed(self.spark, self.path(table), table)

    def __getattr__(self, table: str) -> DataFrame:
        if table in SCHEMAS:
            return self.read(table)
        raise AttributeError(table)


def distinct_landings(df: DataFrame, identity: tuple[str, ...] = ROW_IDENTITY) -> DataFrame:
    """One row per landed row: whole rows landed twice share ``(pull_id, page, pos)``.

    The copies are identical, so keeping any one of them is exact. Few rows
    land twice, and only those are shuffled.
    """
    once, again = split_repeats(df, identity)
    return once.unionAll(again.dropDuplicates(list(identity)))


def pull_date(c: str | Column = "pulled_at") -> Column:
    """The UTC calendar date of a pull time; the session time zone must be UTC."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)
