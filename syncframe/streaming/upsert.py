"""Streaming upserts of landed pulls into stored targets.

Landed files are read with ``readStream`` and every micro-batch is merged
into the target inside ``foreachBatch``, with progress checkpointed in the
shared folder. A micro-batch may hold several pulls, part of one, or a pull
already applied, so the merge is a last-writer-wins register: each row
carries a rank (later pull first; within a pull, first arrival first) and a
stored row is replaced only by a row of equal or higher rank. Applying the
same rows twice, in any split or order, yields the same target, so a restart
that re-runs a batch changes nothing. No row is dropped as late: an edit to
an old entry arriving weeks later still outranks what it replaces.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.operators.dedup import top_one
from syncframe.operators.entries import FLAT_COLUMNS, link_entries
from syncframe.plans.sync import merge_in_parts, staging_name, work_month
from syncframe.plans.time_entries import dated_lookups, flat_with_arrival
from syncframe.sinks.tables import TableStore
from syncframe.sources.landed import TIME_ENTRY

RANK = "_rank"


def merge_latest(target: DataFrame | None, staged: DataFrame, key: str, rank: str = RANK) -> DataFrame:
    """Keep, per key, the row with the highest rank among the target and the staged rows."""
    best = top_one(staged, [key], [F.col(rank).desc()])
    if target is None:
        return best
    t = target.select(*[F.col(c).alias("t__" + c) for c in target.columns])
    s = best.select(*[F.col(c).alias("s__" + c) for c in best.columns])
    joined = t.join(s, F.col("t__" + key) == F.col("s__" + key), "full_outer")
    take_s = F.col("t__" + key).isNull() | (F.col("s__" + key).isNotNull() & (F.col("s__" + rank) >= F.col("t__" + rank)))
    return joined.select(
        *[F.when(take_s, F.col("s__" + c)).otherwise(F.col("t__" + c)).alias(c) for c in target.columns]
    )


def entry_rank() -> Column:
    """Later pull date first; within a date, the earliest arrival."""
    return F.struct(
        F.col("pull_date"),
        (-F.unix_micros("pulled_at")).alias("a"),
        (-F.col("pull_id")).alias("b"),
        (-F.col("page")).alias("c"),
        (-F.col("pos")).alias("d"),
    )


def _apply_batch(store: TableStore, name: str, staged: DataFrame, key: str, part: Column) -> None:
    """Merge a micro-batch into its target; parts without its keys are not rewritten."""
    # Stored, since finding the touched parts and merging both read it.
    staged = store.write(staging_name(name), staged)
    store.release_superseded(staging_name(name))
    if not store.exists(name):
        store.create_empty(name, staged.schema)
    merge_in_parts(store, name, staged, key, part, lambda target, rows: merge_latest(target, rows, key))
    store.release_superseded(name)


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_time_entries(
    spark: SparkSession,
    source_dir: str,
    people: DataFrame,
    projects: DataFrame,
    store: TableStore,
    checkpoint: str,
    as_of: str | _dt.datetime,
    name: str = "time_entries",
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply landed report rows, as they arrive, to the time-entry target; returns the target."""
    reader = spark.readStream.schema(TIME_ENTRY).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    person_lk, project_lk = dated_lookups(people, projects)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        flat = flat_with_arrival(batch, as_of).withColumn(RANK, entry_rank())
        best = top_one(flat, ["entry_id"], [F.col(RANK).desc()])
        linked = link_entries(best, person_lk, project_lk, by=("pull_date",)).select(*FLAT_COLUMNS, RANK)
        _apply_batch(store, name, linked, "entry_id", work_month())

    _run(stream, apply, checkpoint)
    return store.read(name).select(*FLAT_COLUMNS)
