"""Feeds read live from their services, through a fetcher that the caller supplies.

The fetcher sends one request and returns its status and body; it knows the
address and the credentials. Paging, retries and waiting are done here, in
Spark tasks: one for each collection, which is a single chain of cursors, and
one for each work date of a report. Land what is read before using it twice,
since every action sends the requests again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from syncframe.sources.landed import LANDING_COLUMNS, TIME_ENTRY

#: A service that is down for longer than these attempts take ends the read.
ATTEMPTS = 10
#: Seconds to wait before the second attempt and at most, and what a refusal for too many requests adds.
FIRST_WAIT, LONGEST_WAIT, RATE_WAIT = 1, 30, 2


@dataclass(frozen=True)
class Request:
    """One page of a feed. ``token`` is a cursor, '' for the first page, or a page number from 1."""

    feed: str
    token: str
    attempt: int = 1
    work_date: dt.date | None = None


Fetch = Callable[[Request], tuple[int, str | None]]


class LiveReadError(RuntimeError):
    """A page could not be read."""


def fetch_page(fetch: Fetch, request: Request, wait: Callable[[float], None] = time.sleep) -> tuple[dict | list, str, int]:
    """A page's parsed body, its text and the attempts it took.

    Refusals for too many requests, failures of the server and bodies that are
    cut short are tried again, with growing waits; other failures are final.
    """
    for attempt in range(1, ATTEMPTS + 1):
        status, body = fetch(replace(request, attempt=attempt))
        if status == 200:
            try:
                page = json.loads(body or "")
                if isinstance(page, (dict, list)):
                    return page, body, attempt
            except ValueError:
                pass
        elif status != 429 and status < 500:
            raise LiveReadError(f"{request.feed}, page {request.token!r}: status {status}")
        if attempt < ATTEMPTS:
            wait(min(FIRST_WAIT * 2 ** (attempt - 1), LONGEST_WAIT) + RATE_WAIT * (status == 429))
    raise LiveReadError(f"{request.feed}, page {request.token!r}: no good answer in {ATTEMPTS} attempts")


def follow_cursors(fetch: Fetch, feed: str, wait: Callable[[float], None] = time.sleep) -> Iterator[tuple]:
    """All pages of a collection. An empty page with a cursor does not end it; a bare list is a single page."""
    cursor, seen, number = "", set(), 0
    while cursor not in seen:
        seen.add(cursor)
        number += 1
        page, body, attempts = fetch_page(fetch, Request(feed, cursor), wait)
        yield feed, number, cursor or None, body, attempts
        cursor = page.get("nextCursor") if isinstance(page, dict) else None
        if not cursor:
            return
    raise LiveReadError(f"{feed}: the cursor {cursor!r} leads back to an earlier page")


def follow_numbers(
    fetch: Fetch, feed: str, page_size: int, work_date: dt.date | None = None, wait: Callable[[float], None] = time.sleep
) -> Iterator[tuple]:
    """The pages of a report from 1 on, up to the first one that is not full."""
    number = 0
    while True:
        number += 1
        page, body, attempts = fetch_page(fetch, Request(feed, str(number), work_date=work_date), wait)
        entries = page.get("timeentries") or [] if isinstance(page, dict) else page
        if entries:
            yield feed, work_date, number, body, attempts
        if len(entries) < page_size:
            return


class _Part(InputPartition):
    """A collection or a work date."""


def page_by_page(pages: Iterator[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    """Each page as a batch of its own, so that a task holds one page, however many its collection or date has."""
    fields = to_arrow_schema(schema)
    for page in pages:
        yield pa.RecordBatch.from_arrays([pa.array([value], f.type) for value, f in zip(page, fields)], schema=fields)


def _loaded(spark: SparkSession, source: type[DataSource]) -> DataFrame:
    spark.dataSource.register(source)
    return spark.read.format(source.name()).load()


def live_collections(
    spark: SparkSession, fetch: Fetch, collections: Sequence[str], wait: Callable[[float], None] = time.sleep
) -> DataFrame:
    """The cursor pages of several collections, each read by a task of its own."""

    class Reader(DataSourceReader):
        def __init__(self, schema):
            self.schema = schema

        def partitions(self):
            return [_Part(name) for name in collections]

        def read(self, partition):
            return page_by_page(follow_cursors(fetch, partition.value, wait), self.schema)

    class Pages(DataSource):
        @classmethod
        def name(cls):
            return "live_collections"

        def schema(self):
            return "collection string, page int, request_cursor string, body string, attempts int"

        def reader(self, schema):
            return Reader(schema)

    return _loaded(spark, Pages)


def _days(filters: list[Filter], first: dt.date, last: dt.date) -> tuple[dt.date, dt.date, list[Filter]]:
    """The range of work dates that filters leave, and the filters that say more than that."""
    day, rest = dt.timedelta(days=1), []
    for f in filters:
        if getattr(f, "attribute", None) != ("work_date",) or not isinstance(getattr(f, "value", None), dt.date):
            rest.append(f)
        elif isinstance(f, EqualTo):
            first, last = max(first, f.value), min(last, f.value)
        elif isinstance(f, GreaterThanOrEqual):
            first = max(first, f.value)
        elif isinstance(f, GreaterThan):
            first = max(first, f.value + day)
        elif isinstance(f, LessThanOrEqual):
            last = min(last, f.value)
        elif isinstance(f, LessThan):
            last = min(last, f.value - day)
        else:
            rest.append(f)
    return first, last, rest


def live_report(
    spark: SparkSession, fetch: Fetch, feed: str, first: dt.date, last: dt.date, page_size: int = 1000,
    wait: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """The pages of a report by ``work_date``, each date read by a task of its own.

    Filters on ``work_date`` reach the service: other dates are never asked for.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")

    class Reader(DataSourceReader):
        def __init__(self, schema):
            self.schema, self.first, self.last = schema, first, last

        def pushFilters(self, filters):
            self.first, self.last, rest = _days(filters, self.first, self.last)
            return rest

        def partitions(self):
            days = (self.last - self.first).days + 1
            # A source has one partition at least.
            return [_Part(self.first + dt.timedelta(days=i)) for i in range(days)] or [_Part(None)]

        def read(self, partition):
            if partition.value is None:
                return iter(())
            return page_by_page(follow_numbers(fetch, feed, page_size, partition.value, wait), self.schema)

    class Report(DataSource):
        @classmethod
        def name(cls):
            return "live_report"

        def schema(self):
            return "feed string, work_date date, page int, body string, attempts int"

        def reader(self, schema):
            return Reader(schema)

    return _loaded(spark, Report)


def report_entries(pages: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The raw time entries of report pages, typed, with their work date, page and position.

    ``also`` names further fields of the service's entries, such as "invoice: string".
    """
    fields = [f for f in TIME_ENTRY.fields if f.name not in LANDING_COLUMNS]
    entry = ", ".join([*(f"`{f.name}`: {f.dataType.simpleString()}" for f in fields), *also])
    entries = F.from_json("body", f"struct<timeentries: array<struct<{entry}>>>")["timeentries"]
    return pages.select("work_date", "page", F.posexplode(entries).alias("pos", "entry")).select("entry.*", "work_date", "page", "pos")
