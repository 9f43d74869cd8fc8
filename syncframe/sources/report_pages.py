"""Landed report pages of the tracker: which pages a paging reader consumes.

A report pull is read page by page from page 1 and stops at the first page
holding fewer rows than the page size, or at a missing page. Which pages
count follows from the per-page row counts, a table as small as the number
of pages, so the report rows themselves are never gathered per pull.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncframe.functions import columns as C
from syncframe.operators.quality import positions_in_pull


def readable_pages(rows: DataFrame, page_size: int = 1000) -> DataFrame:
    """(pull_id, page) pairs a reader consumes: every earlier page exists and is full."""
    pages = rows.groupBy("pull_id", "page").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("pull_id").orderBy("page")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    full = (F.col("_n") >= page_size).cast("int")
    marked = pages.withColumn("_rank", F.row_number().over(w)).withColumn(
        "_short_before", F.coalesce(F.sum(1 - full).over(before), F.lit(0))
    )
    # No gap up to this page (its number equals its rank) and no short page before it.
    ok = (F.col("page") == F.col("_rank")) & (F.col("_short_before") == 0)
    return marked.where(ok).select("pull_id", "page")


def scan_report_pages(rows: DataFrame, page_size: int = 1000) -> DataFrame:
    """Rows of the pages a reader consumes, numbered within the pull from 1."""
    read = rows.join(readable_pages(rows, page_size), ["pull_id", "page"], "left_semi")
    numbered = positions_in_pull(read)
    return numbered.select(
        "pull_id",
        "page",
        "pos",
        (F.col("index") + 1).alias("seq"),
        C.entry_key().alias("entry_key"),
        F.col("timeInterval.start").alias("start"),
    )
