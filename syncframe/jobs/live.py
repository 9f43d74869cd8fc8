"""Jobs over live services: read feeds through a fetcher, and reload past work dates into a stored target."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.operators.entries import FLAT_COLUMNS, link_entries
from syncframe.operators.lookup import build_person_lookup, build_project_lookup
from syncframe.plans.sync import apply_pull, work_month
from syncframe.plans.time_entries import first_per_pull, flat_with_arrival
from syncframe.session import run_dir, tune
from syncframe.sinks.tables import TableStore
from syncframe.sources.cursor_pages import explode_records, parse_landings
from syncframe.sources.live import Fetch, live_collections


def fetch_live_pages(
    spark: SparkSession, fetch: Fetch, collections: Sequence[str], wait: Callable[[float], None] = time.sleep
) -> DataFrame:
    """Read collections live and return their records; the pages are landed once, in the shared folder."""
    tune(spark)
    store = TableStore(spark, run_dir(spark, "live-pages"))
    pages = store.write("pages", live_collections(spark, fetch, collections, wait))
    return explode_records(parse_landings(pages)).select("collection", "page", "value_index", "id", "attempts", "record")


def backfill_time_entries(
    entries: DataFrame, people: DataFrame, projects: DataFrame, store: TableStore, first: dt.date, last: dt.date,
    as_of: str | dt.datetime, name: str = "time_entries",
) -> DataFrame:
    """Reload the work dates from ``first`` to ``last`` into the stored target, and tell per date what that changed.

    ``entries`` are raw report entries with ``work_date`` and the landing
    columns. Only the asked dates are read of them. Entries that the answer
    lacks stay as they are. Asking again changes nothing.
    """
    spark = entries.sparkSession
    tune(spark)
    asked = entries.where(F.col("work_date").between(F.lit(first), F.lit(last)))
    flat = first_per_pull(flat_with_arrival(asked, as_of))
    staged = link_entries(flat, build_person_lookup(people), build_project_lookup(projects)).select(*FLAT_COLUMNS)
    staged = store.write("_backfill", staged)
    counted = staged.select("entry_id", "date", F.struct(*FLAT_COLUMNS).alias("new"))
    if store.exists(name):
        held = store.read(name).select("entry_id", F.struct(*FLAT_COLUMNS).alias("old"))
        counted = counted.join(held, "entry_id", "left")
    else:
        counted = counted.withColumn("old", F.lit(None).cast(counted.schema["new"].dataType))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("work_date"))
    changes = counted.groupBy(F.col("date").alias("work_date")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
    )
    # Written before the merge, which replaces the rows that are compared.
    report = store.write("_backfill_report", days.join(changes, "work_date", "left").fillna(0))
    apply_pull(store, name, staged, "entry_id", compact=True, part=work_month())
    return report
