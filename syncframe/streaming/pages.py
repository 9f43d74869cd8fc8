"""Cursor pages applied as they land: open chains wait in the stream's state, whole ones reach typed targets.

The state of a pull names its pages and the cursors that join them, not their
records. Once a chain is whole, its pages are read from where they landed. So
a pull may arrive in any number of pieces and restarts, and nothing that has
landed is written again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from syncframe.operators.dedup import top_one
from syncframe.operators.inference import infer_fields, struct_of, typed_records
from syncframe.plans.collections import META, collection_versions, each_collection, quarantine_unparseable
from syncframe.plans.sync import apply_pull
from syncframe.sinks.tables import TableStore
from syncframe.sources import cursor_pages as P
from syncframe.sources.landed import COLLECTION_PAGES
from syncframe.streaming.upsert import RANK, _run

PULL = ("collection", "pull_id")
#: The earliest landing of a pull, and for each of its pages the cursor that leads there, the page and the cursor that it holds.
STATE = "started bigint, cursors array<string>, pages array<bigint>, following array<string>"
#: Pages of whole chains with their place, and pages that cannot be used, without one.
REACHED = "collection string, pull_id bigint, page_id bigint, chain_page int, started bigint"


def _follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add landed pages to a pull's chain, and give the chain out when it is whole."""
    started, *links = state.get if state.exists else (2**63 - 1, [], [], [])
    known = {cursor: (page, following) for cursor, page, following in zip(*links)}
    out = []
    for frame in frames:
        for row in frame.itertuples(index=False):
            started = min(started, int(row.landed))
            if not row.usable:
                out.append((int(row.page_id), None))
            elif row.request_cursor not in known or row.page_id < known[row.request_cursor][0]:
                known[row.request_cursor] = (int(row.page_id), row.next_cursor)
    state.update((started, list(known), [p for p, _ in known.values()], [n for _, n in known.values()]))

    chain, cursor, seen = [], "", set()
    while cursor in known and cursor not in seen:
        seen.add(cursor)
        page, cursor = known[cursor]
        chain.append((page, len(chain) + 1))
        if not cursor:
            out += chain
            break
    found = pd.DataFrame(out, columns=["page_id", "chain_page"]).astype({"page_id": "int64", "chain_page": "Int32"})
    found.insert(0, "collection", key[0])
    found.insert(1, "pull_id", key[1])
    yield found.assign(started=started)


def _stamp(version: Column, record: Column) -> Column:
    """A record's version as a number: microseconds of a time stamp, or the id itself."""
    at = F.when(version == "updatedAt", F.get_json_object(record, "$.updatedAt")).when(
        version == "updated_at", F.get_json_object(record, "$.updated_at")
    )
    return F.when(version == "id", P.record_id(record)).otherwise(F.unix_micros(F.try_to_timestamp(at)))


def _apply(store: TableStore, name: str, records: DataFrame, fields: list[tuple[str, str]]) -> None:
    """Merge one collection's records into its target, where a stored row gives way only to one of its own rank or above."""
    source = [F.col(c).alias(m) for c, m in zip(("pull_id", "page_id", "value_index"), META)]
    typed = typed_records(records.select(*source, RANK, "record"), struct_of(fields))
    best = top_one(typed, ["id"], [F.col(RANK).desc()])
    if store.exists(name):
        held = store.read(name).select("id", F.col(RANK).alias("held"))
        best = best.join(held, "id", "left").where(F.col("held").isNull() | (F.col(RANK) >= F.col("held"))).select(*typed.columns)
    apply_pull(store, name, best, "id", conform=True)


def stream_collection_pages(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply raw page landings as they arrive; a pull is applied once its chain is whole.

    Each collection has a typed target of its own in ``store``, which gains
    columns as fields appear. Later pulls win, and a batch that is run again
    changes nothing. Landings that do not parse go to a quarantine table.
    Returns one row per (collection, id).
    """
    landed = spark.read.schema(COLLECTION_PAGES).option("pathGlobFilter", file_glob)
    reader = spark.readStream.schema(COLLECTION_PAGES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    links = P.parse_landings(reader.parquet(source_dir)).select(
        *PULL, "page_id", "usable", F.unix_micros("pulled_at").alias("landed"),
        F.coalesce("request_cursor", F.lit("")).alias("request_cursor"), F.coalesce("next_cursor", F.lit("")).alias("next_cursor"),
    )
    reached = links.groupBy(*PULL).applyInPandasWithState(_follow, REACHED, STATE, "append", GroupStateTimeout.NoTimeout)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        # Stored, so that the state is worked out once.
        found = store.write("_reached_pages", batch)
        store.release_superseded("_reached_pages")
        pulls = [r["pull_id"] for r in found.select("pull_id").distinct().collect()]
        if not pulls:
            return
        # The pulls, as few as the schedule has, let Parquet skip the files of others.
        pages = landed.parquet(source_dir).where(F.col("pull_id").isin(pulls)).dropDuplicates(["page_id"])
        unusable = found.where("chain_page is null").select("page_id")
        quarantine_unparseable(store, pages.join(unusable, "page_id", "left_semi"))
        chain = P.parse_landings(pages).join(found.where("chain_page is not null").select("page_id", "chain_page", "started"), "page_id")
        records = P.explode_records(chain).where(F.col("id").isNotNull())
        records = store.write("_reached_records", records.select(*PULL, "page_id", "value_index", "chain_page", "started", "id", "record"))
        store.release_superseded("_reached_records")
        order = ("started", "pull_id", "version", "chain_page", "value_index")
        ranked = records.join(collection_versions(records), "collection").withColumn(
            "version", _stamp(F.col("version_column"), F.col("record"))
        ).withColumn(RANK, F.struct(*[F.col(c).cast("bigint").alias(c) for c in order]))
        types: dict[str, list[tuple[str, str]]] = {}
        for r in infer_fields(records.withColumn("pull_id", F.lit(0).cast("bigint"))).orderBy("field").collect():
            types.setdefault(r["collection"], []).append((r["field"], r["data_type"]))
        each_collection(types, lambda name: _apply(
            TableStore(spark, store.root), name, ranked.where(F.col("collection") == name), types[name]
        ))

    _run(reached, apply, checkpoint)
    names = [r["collection"] for r in landed.parquet(source_dir).select("collection").distinct().collect()]
    out = spark.createDataFrame([], "collection string, id bigint, page_id bigint, value_index int, pull_id bigint")
    for name in sorted(n for n in names if store.exists(n)):
        pull, page, index = (F.col(m) for m in META)
        out = out.unionByName(store.read(name).select(
            F.lit(name).alias("collection"), "id", page.alias("page_id"), index.cast("int").alias("value_index"), pull.alias("pull_id")
        ))
    return out
