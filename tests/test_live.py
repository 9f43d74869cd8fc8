"""Live reads over made-up services that fail, page oddly and count what they are asked."""

import datetime as dt
import json
import sys

import pytest
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncframe.jobs.live import backfill_time_entries, fetch_live_pages
from syncframe.session import run_dir
from syncframe.sinks.tables import TableStore
from syncframe.sources.landed import SCHEMAS
from syncframe.sources.live import ATTEMPTS, LiveReadError, Request, fetch_page, follow_numbers, live_report, page_by_page, report_entries

CLOCK = "2025-03-01T00:00:00Z"

# Tasks cannot import this file, so its fetchers are sent to them whole.
register_pickle_by_value(sys.modules[__name__])


def no_wait(seconds):
    pass


def page(records, following=None):
    return 200, json.dumps({"values": [{"id": i} for i in records], "nextCursor": following})


ANSWERS = {
    ("people", ""): [(502, None), (429, "slow down"), (200, '{"values": [{"id"'), page([1, 2], "a")],
    ("people", "a"): [page([], "b")],
    ("people", "b"): [page([3], "")],
    ("teams", ""): [(200, '[{"id": 7}]')],
    ("empty", ""): [page([])],
}


def answer(request):
    return ANSWERS[request.feed, request.token][request.attempt - 1]


def test_collections_are_read_whole_past_failures_and_empty_pages(spark):
    records = fetch_live_pages(spark, answer, ["people", "teams", "empty"], no_wait)
    found = {(r.collection, r.page, r.value_index, r.id, r.attempts) for r in records.collect()}
    assert found == {("people", 1, 0, 1, 4), ("people", 1, 1, 2, 4), ("people", 3, 0, 3, 1), ("teams", 1, 0, 7, 1)}


def test_waits_grow_and_a_page_that_never_comes_ends_the_read():
    waits = []
    with pytest.raises(LiveReadError, match="no good answer"):
        fetch_page(lambda r: (429 if r.attempt == 2 else 503, None), Request("people", ""), waits.append)
    assert waits == [1, 4, 4, 8, 16, 30, 30, 30, 30] and len(waits) == ATTEMPTS - 1
    with pytest.raises(LiveReadError, match="status 401"):
        fetch_page(lambda r: (401, None), Request("people", ""), waits.append)


def _service(folder):
    """Two entries a day on pages of two, so that each day ends with an empty page; every request leaves a file."""

    def fetch(request):
        (folder / f"{request.work_date}_{request.token}").touch()
        day, n = request.work_date, 2 if request.token == "1" else 0
        entries = [{"_id": f"{day}-{i}", "userEmail": "a@x", "timeInterval": {"start": f"{day}T0{i}:00:00Z", "duration": 60}} for i in range(n)]
        return 200, json.dumps({"timeentries": entries})

    return fetch


def test_only_the_asked_dates_of_a_report_are_fetched(spark, tmp_path):
    report = live_report(spark, _service(tmp_path), "report", dt.date(2025, 1, 1), dt.date(2025, 12, 31), 2, no_wait)
    days = report_entries(report.where("work_date > date'2025-02-01' and work_date <= date'2025-02-03'"))
    assert sorted(r._id for r in days.collect()) == ["2025-02-02-0", "2025-02-02-1", "2025-02-03-0", "2025-02-03-1"]
    assert {f.name for f in tmp_path.iterdir()} == {f"2025-02-0{d}_{p}" for d in (2, 3) for p in (1, 2)}
    assert report.where("work_date > date'2026-02-01'").isEmpty()


def test_a_task_holds_one_page_at_a_time():
    asked = []

    def fetch(request):
        asked.append(request.token)
        return 200, json.dumps({"timeentries": [{"_id": request.token}] if int(request.token) < 4 else []})

    schema = StructType.fromDDL("feed string, work_date date, page int, body string, attempts int")
    batches = page_by_page(follow_numbers(fetch, "report", 1, dt.date(2025, 2, 1), no_wait), schema)
    first = next(batches)
    assert asked == ["1"] and first.to_pylist() == [
        {"feed": "report", "work_date": dt.date(2025, 2, 1), "page": 1, "body": '{"timeentries": [{"_id": "1"}]}', "attempts": 1}
    ]
    assert [(b.num_rows, b["page"][0].as_py()) for b in batches] == [(1, 2), (1, 3)]


def test_a_backfill_touches_only_its_dates(spark, tmp_path):
    report = live_report(spark, _service(tmp_path), "report", dt.date(2025, 1, 1), dt.date(2025, 12, 31), 2, no_wait)
    entries = report_entries(report).withColumns({"pull_id": F.lit(1), "pulled_at": F.to_timestamp(F.lit(CLOCK))})
    people = spark.createDataFrame([(5, "a@x", 1, 1, 1)], "id long, email string, pull_id long, page int, pos int").withColumn("pulled_at", F.current_timestamp())
    projects = spark.createDataFrame([], SCHEMAS["projects"])
    store = TableStore(spark, run_dir(spark, "backfill"))

    def reload(first, last):
        changes = backfill_time_entries(entries, people, projects, store, dt.date(2025, 2, first), dt.date(2025, 2, last), CLOCK)
        return {(r.work_date.day, r.entries, r.added, r.changed) for r in changes.collect()}

    assert reload(1, 2) == {(1, 2, 2, 0), (2, 2, 2, 0)}
    held = store.read("time_entries").withColumn("description", F.lit("edited here"))
    store.write("time_entries", held)
    assert reload(2, 3) == {(2, 2, 0, 2), (3, 2, 2, 0)} and reload(2, 3) == {(2, 2, 0, 0), (3, 2, 0, 0)}
    rows = store.read("time_entries").collect()
    assert sorted((r.entry_id, r.description) for r in rows if r.description) == [(f"2025-02-01-{i}", "edited here") for i in (0, 1)]
    assert {r.plan_person_id for r in rows} == {5} and len(rows) == 6
