"""Long chains, large pages, drifting types and new fields lose nothing."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from syncframe.operators.anomalies import forecast_project_hours
from syncframe.operators.merge import SchemaDrift, merge_upsert
from syncframe.operators.planning import connected_identities, planned_hours_by_month
from syncframe.sources.cursor_pages import parse_landings
from syncframe.sources.landed import read_landed


def test_a_chain_of_hundreds_is_one_identity(spark):
    rows = [(f"n{i:04}", f"k{i + d}") for i in range(400) for d in (0, 1)]
    links = spark.createDataFrame(rows, "node string, key string")
    nodes = links.select("node").unionByName(spark.createDataFrame([("alone",)], "node string"))
    found = {r.node: r.label for r in connected_identities(links, nodes).collect()}
    assert len(found) == 401 and found.pop("alone") == "alone"
    assert set(found.values()) == {"n0000"}


def test_pages_of_any_size_and_only_whole_ones_are_usable(spark):
    good = json.dumps({"values": [{"id": 1}], "nextCursor": "c"})
    rows = [(1, good), (2, good[:-4]), (3, good + "]"), (4, "[{\"id\": 2}]"), (5, "7"), (6, None), (7, "")]
    pages = spark.createDataFrame(rows, "page_id long, body string")
    wide = F.concat(F.lit('{"values": [{"id": 1, "note": "'), F.repeat(F.lit("x"), 9_000_000), F.lit('"}, {"id": 2, "note": "'),
                    F.repeat(F.lit("y"), 9_000_000), F.lit('"}], "nextCursor": "c"}'))
    pages = pages.unionByName(spark.range(1).select(F.lit(8).cast("long").alias("page_id"), wide.alias("body")))
    found = {r.page_id: (r.usable, r.next_cursor, r.n) for r in parse_landings(pages).select(
        "page_id", "usable", "next_cursor", F.size("records").alias("n")).collect()}
    assert found[1] == (True, "c", 1) and found[4][0] and found[8] == (True, "c", 2)
    assert not any(found[i][0] for i in (2, 3, 5, 6, 7))


def test_a_fraction_widens_its_column_and_text_is_refused(spark):
    target = spark.createDataFrame([(1, 30), (2, 40)], "id long, rate long")
    whole = merge_upsert(target, spark.createDataFrame([(2, 41.0)], "id long, rate double"), "id", conform=True)
    assert dict(whole.dtypes)["rate"] == "bigint"
    merged = merge_upsert(target, spark.createDataFrame([(2, 31.5)], "id long, rate double"), "id", conform=True)
    assert {r.id: r.rate for r in merged.collect()} == {1: 30.0, 2: 31.5}
    with pytest.raises(SchemaDrift):
        merge_upsert(target, spark.createDataFrame([(2, "high")], "id long, rate string"), "id", conform=True)


def test_new_fields_of_planning_feeds_are_read(spark, tmp_path):
    path = str(tmp_path / "people.parquet")
    spark.createDataFrame([(1, "Ana")], "id long, firstName string").write.parquet(path)
    spark.createDataFrame([(2, "Bo", "x")], "id long, firstName string, badge string").write.mode("append").parquet(path)
    assert {r.id: r.badge for r in read_landed(spark, path, "people").collect()} == {1: None, 2: "x"}


def _assignments(spark, *spans):
    rows = [(1, project, dt.date.fromisoformat(a), dt.date.fromisoformat(b), 480) for project, a, b in spans]
    return spark.createDataFrame(rows, "personId long, projectId long, startDate date, endDate date, minutesPerDay long")


def test_a_month_touched_on_a_weekend_only_has_no_plan(spark):
    # 1 March 2025 is a Saturday.
    planned = planned_hours_by_month(_assignments(spark, (7, "2025-02-27", "2025-03-02"))).collect()
    assert [(r.month, r.planned_hours) for r in planned] == [(dt.date(2025, 2, 1), 16.0)]


def test_forecasts_ignore_ended_work_and_include_projects_without_history(spark):
    entries = spark.createDataFrame([(1, dt.date(2025, 6, 24), 8.0)], "plan_project_id long, date date, duration_hours double")
    plans = _assignments(spark, (1, "2025-01-06", "2025-02-07"), (2, "2025-07-03", "2025-07-04"), (3, "2026-01-05", "2026-01-09"))
    rows = forecast_project_hours(entries, plans, "2025-06-23").collect()
    assert {r.project_id for r in rows} == {1, 2}
    assert {(r.project_id, str(r.week_start)): r.planned_hours for r in rows if r.planned_hours} == {(2, "2025-06-30"): 16.0}
    assert {r.forecast_hours for r in rows if r.project_id == 1} == {1.0}
