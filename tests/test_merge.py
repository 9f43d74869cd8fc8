import datetime as dt
import uuid

import pytest

from syncframe.operators.merge import SchemaDrift, merge_classes, merge_upsert, refresh_rows, untouched_rows
from syncframe.plans.sync import apply_pull, compact_table, work_month
from syncframe.session import run_dir
from syncframe.sinks.tables import TableStore


def _store(spark):
    return TableStore(spark, run_dir(spark, "test-" + uuid.uuid4().hex[:6]))


def _rows(df, key="id"):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_matched_row_takes_staged_values_even_older_or_null(spark):
    target = spark.createDataFrame([(1, "new", dt.datetime(2025, 3, 1)), (2, "keep", None)], "id long, v string, u timestamp")
    staged = spark.createDataFrame([(1, None, dt.datetime(2024, 1, 1)), (3, "ins", None)], "id long, v string, u timestamp")
    out = _rows(merge_upsert(target, staged, "id"))
    assert out == [(1, None, dt.datetime(2024, 1, 1)), (2, "keep", None), (3, "ins", None)]


def test_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, "t"), (1, "a")], "id long, v string")
    staged = spark.createDataFrame([(None, "s"), (1, "b")], "id long, v string")
    assert _rows(merge_upsert(target, staged, "id")) == [(1, "b"), (None, "t")]
    assert _rows(merge_upsert(target, staged, "id", null_safe=True)) == [(1, "b"), (None, "t")]


def test_each_side_keeps_its_own_columns(spark):
    target = spark.createDataFrame([(1, "t-only", "a"), (2, "t2", "b")], "id long, tcol string, v string")
    staged = spark.createDataFrame([(1, "z", "s-only")], "id long, v string, scol string")
    merged = merge_upsert(target, staged, "id")
    assert merged.columns == ["id", "tcol", "v", "scol"]
    assert _rows(merged) == [(1, "t-only", "z", "s-only"), (2, "t2", "b", None)]


def test_type_drift_fails_unless_conformed(spark):
    target = spark.createDataFrame([(1, 5)], "id long, n long")
    staged = spark.createDataFrame([(1, "7")], "id long, n string")
    with pytest.raises(SchemaDrift):
        merge_upsert(target, staged, "id")
    assert _rows(merge_upsert(target, staged, "id", conform=True)) == [(1, 7)]


def test_merge_is_idempotent_and_classifies_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    staged = spark.createDataFrame([(2, "B"), (3, "c")], "id long, v string")
    once = merge_upsert(target, staged, "id")
    assert _rows(merge_upsert(once, staged, "id")) == _rows(once)
    classes = dict((r.id, r.match_class) for r in merge_classes(target, staged, "id").collect())
    assert classes == {1: "untouched", 2: "matched", 3: "new"}


def test_full_refresh_keeps_target_columns_and_empty_feed_changes_nothing(spark):
    store = _store(spark)
    store.write("t", spark.createDataFrame([(1, "x", True)], "id long, v string, flag boolean"))
    staged = spark.createDataFrame([(2, "y")], "id long, v string")
    out = refresh_rows(store.schema("t"), staged)
    assert out.columns == ["id", "v", "flag"] and _rows(out) == [(2, "y", None)]
    before = store.current_version("t")
    result = apply_pull(store, "t", spark.createDataFrame([], "id long, v string"), "id", full_refresh=True)
    assert result.rows == 0 and store.current_version("t") == before


def test_compaction_only_when_keys_repeat(spark):
    store = _store(spark)
    store.write("t", spark.createDataFrame([("a", 1), (None, 2)], "k string, updatedAt long"))
    assert not compact_table(store, "t", "k", version="updatedAt", tiebreak=())
    assert store.read("t").count() == 2
    store.write("t", spark.createDataFrame([("a", 1), ("a", 5), (None, 2)], "k string, updatedAt long"))
    assert compact_table(store, "t", "k", version="updatedAt", tiebreak=())
    assert _rows(store.read("t")) == [("a", 5)]


def test_interrupted_write_leaves_the_previous_version_current(spark):
    store = _store(spark)
    store.write("t", spark.createDataFrame([(1,)], "id long"))
    # An interrupted rewrite: data files land, the commit marker never does.
    spark.createDataFrame([(9,)], "id long").write.parquet(store.version_dir("t", 2))
    assert [r.id for r in store.read("t").collect()] == [1]
    assert store.incomplete_versions("t") == [2]
    store.write("t", spark.createDataFrame([(3,)], "id long"))
    assert [r.id for r in store.read("t").collect()] == [3]


def test_rerunning_a_pull_leaves_the_target_unchanged(spark):
    store = _store(spark)
    staged = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    apply_pull(store, "t", staged, "id")
    first = _rows(store.read("t"))
    apply_pull(store, "t", staged, "id")
    assert _rows(store.read("t")) == first


def test_a_pull_rewrites_only_the_months_it_touches(spark):
    store = _store(spark)
    schema = "entry_id string, date date, hours long"

    def apply(rows):
        staged = spark.createDataFrame([(k, dt.date.fromisoformat(d) if d else None, h) for k, d, h in rows], schema)
        apply_pull(store, "t", staged, "entry_id", compact=True, part=work_month())
        return {p: sorted(store.read("t", [p]).inputFiles()) for p in store.parts("t")}

    before = apply([("a", "2025-01-05", 1), ("b", "2025-02-05", 2), ("c", "2025-03-05", 3), ("d", None, 4)])
    assert set(before) == {"2025-01", "2025-02", "2025-03", "undated"}
    # "b" moves from February, which it leaves empty, to January.
    moved = [("b", "2025-01-09", 5)]
    after = apply(moved)
    assert set(after) == {"2025-01", "2025-03", "undated"}
    assert after["2025-03"] == before["2025-03"] and after["undated"] == before["undated"]
    expected = [("a", dt.date(2025, 1, 5), 1), ("b", dt.date(2025, 1, 9), 5), ("c", dt.date(2025, 3, 5), 3), ("d", None, 4)]
    assert _rows(store.read("t")) == expected
    apply(moved)
    assert _rows(store.read("t")) == expected


def test_parts_written_before_a_column_existed_read_it_as_null(spark):
    store = _store(spark)
    old = spark.sql("select 'a' as k, date'2025-01-05' as date union all select 'b', date'2025-02-05'")
    apply_pull(store, "t", old, "k", part=work_month())
    apply_pull(store, "t", spark.sql("select 'b' as k, date'2025-02-06' as date, 7 as n"), "k", part=work_month())
    assert _rows(store.read("t")) == [("a", dt.date(2025, 1, 5), None), ("b", dt.date(2025, 2, 6), 7)]


def test_nested_columns_widen_by_element_and_field(spark):
    target = spark.sql("select 1L id, array(1L, 2L) n, named_struct('a', 1L, 'b', 'x') s, array(named_struct('c', 1L)) l")
    staged = spark.sql(
        "select 2L id, array(1.5D) n, named_struct('b', 'y', 'd', array(true), 'a', 2.5D) s, array(named_struct('e', 'new'), null) l"
    )
    merged = merge_upsert(target, staged, "id", conform=True)
    assert dict(merged.dtypes) == {
        "id": "bigint", "n": "array<double>", "s": "struct<a:double,b:string,d:array<boolean>>", "l": "array<struct<c:bigint,e:string>>"
    }
    rows = {r.id: r for r in merged.collect()}
    assert rows[1][1:] == ([1.0, 2.0], (1.0, "x", None), [(1, None)])
    assert rows[2][1:] == ([1.5], (2.5, "y", [True]), [(None, "new"), None])
    # Going back, values of the former types still fit.
    again = {r.id: r for r in merge_upsert(merged, target, "id", conform=True).collect()}
    assert again == rows


def test_an_upsert_keeps_its_untouched_rows_without_shuffling_the_target(spark):
    store = _store(spark)
    target = store.write("t", spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (None, "d")], "id long, v string"))
    staged = store.write("s", spark.createDataFrame([(1, "x"), (3, "y"), (None, "z")], "id long, v string"))
    kept = untouched_rows(target, staged, "id")
    assert _rows(kept) == [(2, "b"), (None, "c"), (None, "d")]
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_many_untouched_rows_are_kept_without_shuffling_the_target(spark):
    # Keys that do not compress, in more than one block of a file, with repeats and NULLs among them.
    rows = spark.range(0, 70000, 1, 2).selectExpr("if(id % 1000 = 1, null, sha2(string(id div 2), 256)) as id", "id as v")
    target = _store(spark).write("t", rows.coalesce(1))
    staged = target.where("v % 7 = 0").select("id").distinct()
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, 100_000)
    try:
        kept = untouched_rows(target, staged, "id")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        found = sorted(r.v for r in kept.select("v").collect())
    finally:
        spark.conf.set(limit, before)
    gone = {v // 2 for v in range(0, 70000, 7) if v % 1000 != 1}
    assert found == [v for v in range(70000) if v % 1000 == 1 or v // 2 not in gone]
    assert "Exchange hashpartitioning" not in plan


def test_pulls_into_parts_write_staged_rows_beside_the_kept_ones(spark):
    store, columns = _store(spark), "id long, date date, v string"
    january, march = dt.date(2025, 1, 5), dt.date(2025, 3, 5)
    for rows in ([(1, january, "a"), (2, january, "b"), (3, march, "c")], [(1, march, "moved"), (4, january, None)]):
        apply_pull(store, "t", spark.createDataFrame(rows, columns), "id", part=work_month())
    assert _rows(store.read("t")) == [(1, march, "moved"), (2, january, "b"), (3, march, "c"), (4, january, None)]
    assert sorted(store.parts("t")) == ["2025-01", "2025-03"]
