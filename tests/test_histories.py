"""Stretches of dates: states of planning rows, and working days without time."""

import datetime as dt

from syncframe.operators.planning import timesheet_gaps
from syncframe.plans.histories import extend_history
from syncframe.session import run_dir
from syncframe.sinks.tables import TableStore


def day(d):
    return dt.date(2025, 3, d)


def at(d):
    return dt.datetime(2025, 3, d, 3, tzinfo=dt.timezone.utc)


def test_a_history_grows_with_later_pulls_as_if_all_had_come_at_once(spark):
    # Row 1 changes and goes back, row 2 goes and returns unchanged, row 3 has another update time only, row 4 comes last.
    states = {3: {1: "a", 2: "x", 3: "s"}, 10: {1: "b", 3: "s"}, 17: {1: "a", 2: "x", 3: "s"}, 24: {1: "a", 3: None, 4: "new"}}
    rows = [(i, v, at(d), d, at(d), 1, i) for d, ids in states.items() for i, v in ids.items()]
    rows += [(1, "older page", at(3), 3, at(3), 0, 1), (None, "no id", at(3), 3, at(3), 1, 9)]
    landed = spark.createDataFrame(rows, "id long, note string, updatedAt timestamp, pull_id long, pulled_at timestamp, page int, pos int")
    expected = {
        (1, "a", day(3), day(10), False), (1, "b", day(10), day(17), False), (1, "a", day(17), None, False),
        (2, "x", day(3), day(10), True), (2, "x", day(17), day(24), True), (3, "s", day(3), day(24), False),
        (3, None, day(24), None, False), (4, "new", day(24), None, False),
    }
    for steps in ([24], [3, 10, 24], [10, 10, 17, 24]):
        store = TableStore(spark, run_dir(spark, "history"))
        for last in steps:
            history = extend_history(store, "notes", landed.where(f"pull_id <= {last}"))
        assert {(r.id, r.note, r.valid_from, r.valid_to, r.deleted) for r in history.collect()} == expected, steps


def test_gaps_pass_over_weekends_holidays_and_days_off(spark):
    people = spark.createDataFrame(
        [(1, False, at(1), 7), (2, None, at(20), 8), (3, True, at(1), 8)], "id long, isArchived boolean, createdAt timestamp, holidaysGroupId long"
    )
    offs = spark.createDataFrame([(1, day(11), day(12))], "personId long, startDate date, endDate date")
    holidays = spark.createDataFrame([(7, day(17))], "holidayGroupId long, date date")
    entries = spark.createDataFrame([(1, day(5)), (1, day(18)), (1, day(18)), (1, day(9)), (None, day(3))], "plan_person_id long, date date")
    gaps = timesheet_gaps(people, offs, holidays, entries, "2025-03-03", "2025-03-21")
    # March 2025 begins on a Saturday; the 9th is a Sunday, so time on it breaks nothing.
    assert {tuple(r) for r in gaps.collect()} == {
        (1, day(3), day(4), 2), (1, day(6), day(14), 5), (1, day(19), day(21), 3), (2, day(20), day(21), 2),
    }
