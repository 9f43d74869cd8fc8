"""Capacity, realisation, month restatements, dangling references and repaired links, by hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F
from syncframe.operators import entries as E
from syncframe.operators import planning as PL
from syncframe.operators import reports as R

D = dt.date.fromisoformat


def test_month_restatements_follow_moves_and_unchanged_pulls(spark):
    rows = [
        (D("2025-02-01"), "a", D("2025-01-10"), 2.0, True, 10.1),
        (D("2025-02-01"), "b", D("2025-01-11"), 1.5, False, None),
        (D("2025-02-16"), "a", D("2025-02-10"), 3.0, True, 20.2),  # moved to another month
        (D("2025-03-01"), "b", D("2025-02-12"), 1.5, False, None),  # leaves January empty
    ]
    staged = spark.createDataFrame(
        rows, "pull_date date, entry_id string, date date, duration_hours double, is_billable boolean, billable_amount double"
    )
    pulls = [D("2025-02-01"), D("2025-02-16"), D("2025-03-01"), D("2025-03-16")]
    got = {(str(r[0]), str(r[1])): tuple(r)[2:] for r in R.month_restatements(staged, pulls).collect()}
    assert got == {
        ("2025-01-01", "2025-02-01"): (3.5, 2.0, 10.1, 3.5, 10.1),
        ("2025-01-01", "2025-02-16"): (1.5, 0.0, 0.0, -2.0, -10.1),
        ("2025-02-01", "2025-02-16"): (3.0, 3.0, 20.2, 3.0, 20.2),
        ("2025-02-01", "2025-03-01"): (4.5, 3.0, 20.2, 1.5, 0.0),
        ("2025-02-01", "2025-03-16"): (4.5, 3.0, 20.2, 0.0, 0.0),
    }


def test_realization_leaves_hours_without_a_rate_unpriced(spark):
    rows = [(1, 7, 2.0, True, 150.0), (1, 7, 1.0, True, None), (2, 7, 4.0, True, 9.0), (None, 7, 0.5, True, 9.0),
            (1, 7, 8.0, False, 9.0), (1, None, 8.0, True, 9.0), (2, 8, 1.0, True, 5.0)]
    current = spark.createDataFrame(
        rows, "plan_person_id long, plan_project_id long, duration_hours double, is_billable boolean, billable_amount double"
    )
    people = spark.createDataFrame([(1, 5), (2, 6)], "id long, roleId long")
    roles = spark.createDataFrame([(5, 100.0)], "id long, standardRate double")
    got = {r[0]: tuple(r)[1:] for r in R.realization_by_project(current, people, roles).collect()}
    assert got == {7: (7.5, 4.5, 300.0, 150.0, 50.0), 8: (1.0, 1.0, 0.0, 0.0, None)}


def test_capacity_counts_no_work_on_days_off(spark):
    people = spark.createDataFrame(
        [(1, 10, 3, False), (2, 10, 4, False), (3, 10, 3, True), (4, 11, 4, False)],
        "id long, teamId long, holidaysGroupId long, isArchived boolean",
    )
    span = "personId long, startDate date, endDate date"
    # The second time-off covers the holiday again; the third ends before it starts.
    time_offs = spark.createDataFrame(
        [(1, D("2025-07-01"), D("2025-07-02")), (1, D("2025-07-02"), D("2025-07-04")), (2, D("2025-07-03"), D("2025-07-01"))], span
    )
    holidays = spark.createDataFrame([(3, D("2025-07-04"))], "holidayGroupId long, date date")
    assignments = spark.createDataFrame(
        [(1, D("2025-06-01"), D("2025-07-07"), 60), (2, D("2025-07-05"), D("2025-07-08"), 600)], span + ", minutesPerDay long"
    )
    teams = spark.createDataFrame([(10, "Web")], "id long, name string")
    got = PL.capacity_by_team_week(people, time_offs, holidays, assignments, teams, "2025-06-30", 2)
    assert {(r[0], str(r[1])): tuple(r)[2:] for r in got.collect()} == {
        (10, "2025-06-30"): ("Web", 2, 480 * 6, 60, 480 * 6 - 60),
        (10, "2025-07-07"): ("Web", 2, 4800, 60 + 1200, 4800 - 1260),
        (11, "2025-06-30"): (None, 1, 2400, 0, 2400),
        (11, "2025-07-07"): (None, 1, 2400, 0, 2400),
    }


def test_repaired_links_keep_old_ones_and_need_no_second_repair(spark):
    rows = [("a", " Ana@X.org\t", "Site", None, None), ("b", "ana@x.org", " Site ", 9, None), ("c", "", "site", None, None),
            ("d", None, "Site", None, 4)]
    entries = spark.createDataFrame(
        rows, "entry_id string, user_email string, project_name string, plan_person_id long, plan_project_id long"
    ).withColumns({"person_matched_by_email": F.col("plan_person_id").isNotNull(),
                   "project_matched_by_name": F.col("plan_project_id").isNotNull()})
    people = spark.createDataFrame([("ana@x.org", 1)], "key string, id long")
    projects = spark.createDataFrame([("Site", 2)], "key string, id long")
    repairs = E.link_repairs(entries, people, projects)
    assert {tuple(r) for r in repairs.collect()} == {("a", 1, 2, True, True), ("b", 9, 2, False, True)}
    after = E.with_repaired_links(entries, repairs)
    assert {r.entry_id: (r.plan_person_id, r.plan_project_id) for r in after.collect()} == {
        "a": (1, 2), "b": (9, 2), "c": (None, None), "d": (None, 4)}
    assert E.link_repairs(after, people, projects).isEmpty()


def test_planted_outliers_are_flagged_and_ordinary_entries_are_not(spark):
    from syncframe.operators.anomalies import anomalous_entries

    # Made-up entries: (id, user, project, start hour, hours, hourly rate).
    usual = [(f"a{i}", "ann", "p", 8 + i % 3, 7 + i % 2, 100.0) for i in range(20)]
    planted = [("long", "ann", "p", 9, 60, 100.0), ("night", "ann", "p", 22, 7, 100.0), ("dear", "ann", "p", 9, 8, 900.0)]
    # Ann is new on q and is judged by her own habits; Bob is new everywhere but on a known project; Cy has no peers but all others.
    planted += [("new-long", "ann", "q", 9, 70, 100.0), ("bob-long", "bob", "p", 9, 50, 100.0), ("cy-long", "cy", "r", 9, 90, 100.0)]
    ordinary = [("new", "ann", "q", 9, 7, 100.0), ("bob", "bob", "p", 9, 7, 100.0), ("cy", "cy", "s", 9, 7, 100.0), ("unbilled", "ann", "p", 9, 8, None)]
    rows = [(i, u, p, f"2025-03-03 {h:02d}:00:00", n * 3600, None if r is None else r * n) for i, u, p, h, n, r in usual + planted + ordinary]
    entries = spark.createDataFrame(
        rows, "entry_id string, user_id string, project_id string, start string, duration_seconds long, billable_amount double"
    ).selectExpr("*", "timestamp(start) as start_time")
    found = sorted((r.entry_id, r.reason) for r in anomalous_entries(entries).collect())
    assert found == [("bob-long", "duration"), ("cy-long", "duration"), ("dear", "amount_rate"), ("long", "duration"), ("new-long", "duration"), ("night", "time_of_day")]


def test_groups_of_mostly_empty_entries_leave_the_judgement_to_larger_ones(spark):
    from syncframe.operators.anomalies import anomalous_entries

    # Made-up entries: Dee's timer mostly stops at once, so that only the others' entries tell what is long.
    rows = [(f"d{i}", "dee", "p", 0) for i in range(12)] + [("long", "dee", "p", 90 * 3600), ("fine", "dee", "p", 7 * 3600)]
    rows += [(f"a{i}", "ann", "p", (7 + i % 2) * 3600) for i in range(40)]
    entries = spark.createDataFrame(rows, "entry_id string, user_id string, project_id string, duration_seconds long").selectExpr(
        "*", "timestamp'2025-03-03 09:00:00' as start_time", "0.0d as billable_amount"
    )
    assert [(r.entry_id, r.reason) for r in anomalous_entries(entries).collect()] == [("long", "duration")]
