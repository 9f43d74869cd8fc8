"""Results of the jobs on a landing small enough to work them out by hand."""

import pytest
from pyspark.sql import functions as F

import small_landing
from small_landing import MONDAY, day
from syncframe.jobs import common, entries, planning, reports
from syncframe.session import run_dir
from syncframe.sinks.tables import TableStore

JUNE = day("2025-06-01")
PULLS = (day("2025-06-16"), day("2025-07-01"))


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    return small_landing.land(spark, tmp_path_factory.mktemp("small"))


@pytest.fixture(scope="module")
def targets(spark, landed):
    store = TableStore(spark, run_dir(spark, "stored-targets"))
    store.write("time_entries", common.current_time_entries(spark, landed))
    for feed in ("people", "projects", "assignments", "time_offs", "holidays"):
        store.write(feed, common.current_feed(spark, landed, feed))
    return store


STORED = [reports.budget_burn_by_project, reports.approx_duration_quantiles, reports.approx_distinct_users_by_project_month,
          planning.hours_on_time_off, planning.entries_without_assignment, planning.overbooked_person_days]


def test_entries_are_linked_as_typed(spark, landed):
    links = entries.flatten_and_link_entries(spark, landed).select("entry_id", "plan_person_id", "plan_project_id")
    assert {tuple(r) for r in links.collect()} == {("e1", 1, 10), ("e2", None, None), ("e3", 1, None), ("e4", 1, 10)}


def test_columns_conform_to_a_schema_of_other_types(spark, landed):
    rows = {(r.pull_id, r.page, r.pos): r for r in entries.conform_to_schema(spark, landed).collect()}
    first, second = rows[1, "1", 0], rows[1, "1", 1]
    assert first[3:] == ("e1", "true", 50, '{"name":"dev"}', f'{{"start":"{MONDAY}T09:00:00Z","end":null,"duration":3600}}')
    assert second[3:7] == ("e2", None, None, None) and len(rows) == 7


def test_utilisation_leaves_out_holidays_and_days_off(spark, landed):
    # June 2025 has 21 working days: one is a holiday, and Ann has one more off.
    june = planning.utilization_by_person_month(spark, landed).where(F.col("month") == F.lit(JUNE))
    assert {(r.person_id, r.available_hours, r.billable_hours) for r in june.collect()} == {(1, 152.0, 1.5), (2, 160.0, 0.0)}
