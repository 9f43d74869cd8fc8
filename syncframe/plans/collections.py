"""Collection plans: pull order, per-pull typed staging and version columns.

Helpers shared by the collection syncs, the whole-run sync and the stream.
The plan of a sync (which pulls, in which order, with which schema) is
schema metadata, a handful of rows per pull, and is the only thing brought
to the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.operators.dedup import VERSION_CANDIDATES, top_one
from syncframe.operators.inference import struct_of, typed_records
from syncframe.sinks.tables import TableStore
from syncframe.sources.cursor_pages import parse_landings, scan_cursor_pages

QUARANTINE = "quarantine_collection_pages"
META = ("_src_pull_id", "_src_page_id", "_src_value_index")


def pull_order(pages: DataFrame) -> DataFrame:
    """Pulls of each collection with their earliest landing time, the order they are applied in."""
    return pages.groupBy("collection", "pull_id").agg(F.min("pulled_at").alias("pull_start"))


def quarantine_unparseable(store: TableStore, pages: DataFrame) -> None:
    """Add the landings that are no JSON page, bodies included, to the store's quarantine table, each once."""
    bad = parse_landings(pages).where(~F.col("usable")).select(
        "page_id", "collection", "pull_id", F.lit("unparseable").alias("reason"), "body"
    )
    if store.exists(QUARANTINE):
        bad = store.read(QUARANTINE).unionByName(bad)
    store.write(QUARANTINE, bad.dropDuplicates(["page_id"]))
    store.release_superseded(QUARANTINE)


def sync_plan(types: DataFrame, order: DataFrame) -> dict[str, list[tuple[int, list[tuple[str, str]]]]]:
    """Per collection, its pulls in order with their (field, type) lists: schema metadata only."""
    rows = (
        types.join(order, ["collection", "pull_id"])
        .orderBy("collection", "pull_start", "pull_id", "field")
        .select("collection", "pull_id", "field", "data_type")
        .collect()
    )
    plan: dict[str, list[tuple[int, list[tuple[str, str]]]]] = {}
    for r in rows:
        pulls = plan.setdefault(r["collection"], [])
        if not pulls or pulls[-1][0] != r["pull_id"]:
            pulls.append((r["pull_id"], []))
        pulls[-1][1].append((r["field"], r["data_type"]))
    return plan


def each_collection(plan: dict, fn) -> None:
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(plan)))) as pool:
        for f in [pool.submit(fn, c) for c in sorted(plan)]:
            f.result()


def staged_records(
    recs: DataFrame, collection: str, pull: int, fields: list[tuple[str, str]], version: str | None
) -> DataFrame:
    """One pull's staging rows: typed records, non-null ids, highest version per id."""
    rows = recs.where((F.col("collection") == collection) & (F.col("pull_id") == pull))
    typed = typed_records(
        rows.select(
            F.col("pull_id").alias("_src_pull_id"),
            F.col("page_id").alias("_src_page_id"),
            F.col("value_index").alias("_src_value_index"),
            "chain_page",
            "record",
        ),
        struct_of(fields),
    )
    if version is None:
        return typed.drop("chain_page")
    keyed = typed.where(F.col("id").isNotNull())
    order = [F.col(version).desc_nulls_last(), F.col("chain_page").desc(), F.col("_src_value_index").desc()]
    return top_one(keyed, ["id"], order).drop("chain_page")


def collection_versions(recs: DataFrame) -> DataFrame:
    """Version column of each collection from the keys its records carry."""
    keys = recs.select("collection", F.explode(F.json_object_keys("record")).alias("k"))
    flags = keys.groupBy("collection").agg(
        F.max((F.col("k") == "updatedAt").cast("int")).alias("_a"),
        F.max((F.col("k") == "updated_at").cast("int")).alias("_b"),
    )
    version = F.when(F.col("_a") == 1, "updatedAt").when(F.col("_b") == 1, "updated_at").otherwise("id")
    return flags.select("collection", version.alias("version_column"))


def current_collections(pages: DataFrame) -> DataFrame:
    """The collections' targets after every pull, with each record as JSON text, in one pass.

    One row per collection and id: from the latest pull that holds the id,
    its highest version there, ties to the later record in chain order.
    """
    recs = scan_cursor_pages(pages).where(F.col("id").isNotNull())
    recs = recs.select("collection", "pull_id", "page_id", "chain_page", "value_index", "id", "record")
    stamp = F.when(F.col("version_column") != "id", F.coalesce(
        *[F.when(F.col("version_column") == v, F.get_json_object("record", f"$.{v}")) for v in VERSION_CANDIDATES]
    ))
    order = [
        F.col("pull_start").desc(),
        F.col("pull_id").desc(),
        stamp.try_cast("timestamp").desc_nulls_last(),
        F.col("chain_page").desc(),
        F.col("value_index").desc(),
    ]
    known = recs.join(pull_order(pages), ["collection", "pull_id"]).join(collection_versions(recs), "collection")
    return top_one(known, ["collection", "id"], order).select(
        "collection", "id", "page_id", "value_index", "pull_id", "record"
    )
