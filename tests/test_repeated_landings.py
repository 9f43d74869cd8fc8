import re

import small_landing
from syncframe.jobs import quality
from syncframe.sources.landed import distinct_landings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_rows_that_landed_twice_are_shuffled(spark):
    rows = [(1, 1, i, f"text {i}") for i in range(50)] + [(1, 1, 7, "text 7"), (None, 1, 7, "no pull"), (None, 1, 7, "no pull")]
    landed = spark.createDataFrame(rows, "pull_id long, page int, pos int, text string")
    found = distinct_landings(landed)
    assert "LeftAnti" in _plan(found) and _plan(found).count("Exchange hashpartitioning") == 1
    assert sorted(map(str, found.collect())) == sorted({str(r) for r in landed.collect()})


def test_the_change_log_deals_out_entries_once(spark, tmp_path):
    log = quality.entry_change_log(spark, small_landing.land(spark, tmp_path))
    assert not re.search(r"hashpartitioning\(pull_id#\d+L?, entry_id", _plan(log))
    assert sorted((r.entry_id, r.pull_id, r.change) for r in log.collect()) == [
        ("e1", 1, "inserted"), ("e1", 2, "updated"), ("e2", 1, "inserted"), ("e3", 1, "inserted"), ("e4", 2, "inserted")
    ]


def test_current_entries_are_worked_out_once_for_the_flag_model(spark, tmp_path):
    predicted = quality.predict_billable_flag(spark, small_landing.land(spark, tmp_path))
    assert "Window" not in _plan(predicted)
    assert [(r.entry_id, r.held_out, r.predicted) for r in predicted.collect()] == [("e2", False, False)]
