"""Syncs move and hold no more than they need when landings grow."""

import json
import uuid

import small_landing
from pyspark.sql import functions as F
from syncframe.plans import sync as S
from syncframe.session import run_dir, tune
from syncframe.sinks.tables import TableStore
from syncframe.sources.cursor_pages import chain_positions


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _store(spark):
    return TableStore(spark, run_dir(spark, "test-" + uuid.uuid4().hex[:6]))


def test_compaction_shuffles_no_other_columns_than_it_chooses_by(spark, monkeypatch):
    store, plans = _store(spark), []
    store.write("t", spark.sql("select id % 3 as k, id as updatedAt, repeat('x', 9) as note from range(10) union all select null, 1, 'no key'"))
    write = TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, name, df, **more: plans.append(_plan(df)) or write(self, name, df, **more))
    assert S.compact_table(store, "t", "k", "updatedAt", tiebreak=(), keep_null_keys=True)
    assert "hashpartitioning" not in plans[0]
    assert sorted(map(tuple, store.read("t").collect()), key=str) == [(0, 9, "x" * 9), (1, 7, "x" * 9), (2, 8, "x" * 9), (None, 1, "no key")]


def test_a_full_refresh_neither_shuffles_nor_sorts_the_rows_it_writes(spark, monkeypatch):
    tune(spark)
    store, moved = _store(spark), []
    write = TableStore.write_parts

    def noted(self, name, df, part, replaced=None, unique_on=None, more=None):
        moved.append(df.count())
        return write(self, name, df, part, replaced, unique_on, more)

    monkeypatch.setattr(TableStore, "write_parts", noted)
    first = spark.sql("select cast(id as string) as k, date_add(date'2025-01-01', cast(id as int) * 20) as date, 1 as old from range(5)")
    S.apply_pull(store, "t", first, "k", part=S.work_month())
    S.apply_pull(store, "t", first.where("k > '2'").select("k", "date", F.lit(2).alias("new")), "k", full_refresh=True, part=S.work_month())
    assert moved == [0, 0] and int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0
    assert sorted((r.k, r.old, r.new) for r in store.read("t").collect()) == [("3", None, 2), ("4", None, 2)]


def test_following_cursors_reads_the_pages_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(cursor):
        read.add(1)
        return cursor

    pages = [("c", 1, i, str(i) if i else None, str(i + 1)) for i in range(9)]
    nodes = spark.createDataFrame(pages, "collection string, pull_id long, page_id long, request_cursor string, next_cursor string")
    found = chain_positions(nodes.withColumn("next_cursor", counted("next_cursor")))
    assert sorted((r.page_id, r.pos) for r in found.collect()) == [(i, i) for i in range(9)]
    assert read.value <= 2 * len(pages)
