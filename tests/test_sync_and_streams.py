import os
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import small_landing
from compare import rows_of_spark
from syncframe.jobs import common, streams, sync
from syncframe.jobs.common import RUN_CLOCK
from syncframe.session import run_dir
from syncframe.sinks.tables import TableStore
from syncframe.sources.landed import Landing
from syncframe.streaming import upsert


def test_replayed_entry_sync_equals_the_closed_form(spark, sf_small):
    assert rows_of_spark(sync.sync_time_entries(spark, sf_small)) == rows_of_spark(
        common.current_time_entries(spark, sf_small)
    )


def test_replayed_feed_syncs_equal_the_closed_form(spark, odd_dir):
    for table in ("people", "roles", "holidays"):
        replayed = sync._sync_feed(spark, odd_dir, table)
        closed = common.current_feed(spark, odd_dir, table).select(*replayed.columns)
        assert rows_of_spark(replayed) == rows_of_spark(closed), table


def _land_by_pull(spark, tables_dir, folder, pulls):
    """Land each pull as one Parquet file in the watched folder, as a feed would arrive."""
    os.makedirs(folder, exist_ok=True)
    raw = Landing(spark, tables_dir).time_entries
    for p in pulls:
        table = raw.where(F.col("pull_id") == p).toArrow()
        pq.write_table(table, os.path.join(folder, f"pull-{p}-{uuid.uuid4().hex[:6]}.parquet"))


def test_stream_restart_and_replay_converge_to_the_sync(spark, sf_small):
    t = Landing(spark, sf_small)
    pulls = [r.pull_id for r in t.time_entries.select("pull_id").distinct().orderBy("pull_id").collect()]
    root = run_dir(spark, "stream-test")
    landing = f"{root}/landing"
    store = TableStore(spark, root)
    ckpt = f"{root}/_checkpoints/entries"

    def run():
        return upsert.stream_time_entries(
            spark, landing, t.people, t.projects, store, ckpt, RUN_CLOCK, file_glob="*.parquet",
            max_files_per_trigger=2,
        )

    half = len(pulls) // 2
    _land_by_pull(spark, sf_small, landing, pulls[:half])
    run()
    _land_by_pull(spark, sf_small, landing, pulls[half:])
    _land_by_pull(spark, sf_small, landing, pulls[:1])  # an old pull landed again
    got = rows_of_spark(run())
    assert got == rows_of_spark(common.current_time_entries(spark, sf_small))


def test_streams_read_tables_that_landed_in_several_files(spark, tmp_path):
    folder = small_landing.land(spark, tmp_path)
    assert rows_of_spark(streams.stream_time_entries(spark, folder)) == rows_of_spark(common.current_time_entries(spark, folder))
    assert {(r.collection, r.id) for r in streams.stream_collection_pages(spark, folder).collect()} == {("clients", i) for i in (1, 2, 3)}
