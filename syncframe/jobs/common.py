"""Shared inputs of the jobs: the landed tables and the current targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncframe.plans.planning import current_records
from syncframe.plans.time_entries import current_entries
from syncframe.session import tune
from syncframe.sinks.tables import TableStore
from syncframe.sources.landed import Landing

# The run clock of a replay over the landed history: midnight UTC of the last
# pull date. Flat entries without a start take their date and audit times from it.
RUN_CLOCK = "2025-07-01T00:00:00Z"

# Cut-over used to split a feed into an older target and a newer staging side.
SPLIT_DATE = "2025-04-01"


def landing(spark: SparkSession, tables_dir: str) -> Landing:
    tune(spark)
    return Landing(spark, tables_dir)


def current_time_entries(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The time-entry target: read from ``store`` if it is given, else worked out from all landed pulls."""
    if store is not None:
        return store.read("time_entries")
    t = landing(spark, tables_dir)
    return current_entries(t.time_entries, t.people, t.projects, RUN_CLOCK)


def current_feed(spark: SparkSession, tables_dir: str, table: str, store: TableStore | None = None) -> DataFrame:
    """The target of a planning feed, from ``store`` or from all landed pulls."""
    if store is not None:
        return store.read(table)
    return current_records(landing(spark, tables_dir).read(table))
