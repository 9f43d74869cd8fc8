import json
from syncframe.plans.collections import QUARANTINE
from syncframe.session import run_dir
from syncframe.sinks.tables import TableStore
from syncframe.sources import cursor_pages as P
from syncframe.streaming import pages

SCHEMA = "page_id long, collection string, pull_id long, pulled_at timestamp, request_cursor string, body string"


def _pages(spark, rows):
    import datetime as dt

    at = dt.datetime(2025, 2, 1, 3, 0)
    return spark.createDataFrame([(p, c, pull, at, cur, body) for p, c, pull, cur, body in rows], SCHEMA)


def test_chain_follows_cursors_through_empty_pages_and_skips_bad_landings(spark):
    # Made-up page landings: an empty page with a cursor, a truncated body and
    # its re-landing, a duplicate landing, a page off the chain and a bare list.
    rows = [
        (1, "teams", 7, None, json.dumps({"values": [], "nextCursor": "c1"})),
        (2, "teams", 7, "c1", '{"values": [{"id": 5}'),
        (3, "teams", 7, "c1", json.dumps({"values": [{"id": 5}, {"id": 6}], "nextCursor": "c2"})),
        (4, "teams", 7, "c1", json.dumps({"values": [{"id": 99}], "nextCursor": "c2"})),
        (5, "teams", 7, "c2", json.dumps({"values": [{"id": 5}], "nextCursor": None})),
        (6, "teams", 7, "zz", json.dumps({"values": [{"id": 42}]})),
        (7, "skills", 8, None, json.dumps([{"id": 1}, {"name": "x"}])),
    ]
    pages = _pages(spark, rows)
    got = sorted(tuple(r) for r in P.scan_cursor_pages(pages).select(
        "collection", "pull_id", "chain_page", "value_index", "page_id", "id").collect())
    assert got == [
        ("skills", 8, 1, 0, 7, 1), ("skills", 8, 1, 1, 7, None),
        ("teams", 7, 2, 0, 3, 5), ("teams", 7, 2, 1, 3, 6), ("teams", 7, 3, 0, 5, 5),
    ]
    reasons = {r.page_id: r.reason for r in P.rejected_landings(pages).collect()}
    assert reasons == {2: "unparseable", 4: "duplicate", 6: "unreachable"}


def test_streamed_pages_keep_targets_current_and_quarantine_bad_landings(spark):
    # Made-up landings of two collections: the chain of pull 1 ends in the second batch, after a truncated body.
    first = [
        (1, "teams", 1, None, json.dumps({"values": [{"id": 5}, {"id": 6}], "nextCursor": "c1"})),
        (2, "teams", 1, "c1", '{"values": [{"id": 7}'),
        (3, "skills", 2, None, json.dumps([{"id": 1}])),
    ]
    second = [
        (4, "teams", 1, "c1", json.dumps({"values": [{"id": 7}]})),
        (5, "teams", 3, None, json.dumps([{"id": 8}, {"id": 6}])),
    ]
    root = run_dir(spark, "page-stream")
    store = TableStore(spark, root)

    def land(rows):
        _pages(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        out = pages.stream_collection_pages(spark, f"{root}/landing", store, f"{root}/_checkpoints/pages")
        return sorted(tuple(r) for r in out.collect())

    assert land(first) == [("skills", 1, 3, 0, 2)]
    skills = store.read("skills").inputFiles()
    expected = [("skills", 1, 3, 0, 2), ("teams", 5, 1, 0, 1), ("teams", 6, 5, 1, 3), ("teams", 7, 4, 0, 1), ("teams", 8, 5, 0, 3)]
    assert land(second) == expected
    assert store.read("skills").inputFiles() == skills
    assert dict(store.read("teams").dtypes)["id"] == "bigint"
    assert land(first) == expected  # landed again
    assert [(r.page_id, r.reason) for r in store.read(QUARANTINE).collect()] == [(2, "unparseable")]
