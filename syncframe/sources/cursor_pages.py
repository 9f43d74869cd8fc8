"""Raw cursor pages of generic collections: parse, validate and follow the chains.

Each landing holds one page body, ``{"values": [...], "nextCursor": ...}``, or a
bare JSON list (one page with no next cursor). Landings that do not parse
are quarantined; repeated landings of the same request keep the smallest
``page_id``; the chain of a pull starts at the request without a cursor and
follows ``nextCursor``. An empty page that still has a cursor does not end it.

Chains are followed by pointer doubling: after round k every page knows the
page 2^k steps ahead, so a chain of L pages is ranked in about log2(L)
rounds of joins, with no chain collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = "struct<values: array<string>, nextCursor: string>"
CHAIN = ("collection", "pull_id")


def parse_landings(pages: DataFrame) -> DataFrame:
    """Add ``usable``, ``records`` (raw JSON text per record) and ``next_cursor``."""
    body = F.col("body")
    # In a list before another value, one whole JSON value makes two; pages of any size can be judged so.
    valid = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    head = F.substring(F.ltrim(body), 1, 1)
    as_page = F.from_json(body, PAGE_SCHEMA)
    as_list = F.from_json(body, "array<string>")
    records = F.when(valid & (head == "["), as_list).when(valid & (head == "{"), as_page.getField("values"))
    nxt = F.when(head == "{", F.nullif(as_page.getField("nextCursor"), F.lit("")))
    return (
        pages.withColumn("records", records)
        .withColumn("usable", F.col("records").isNotNull())
        .withColumn("next_cursor", F.when(F.col("usable"), nxt))
    )


def first_landings(parsed: DataFrame) -> DataFrame:
    """Usable landings, one per (collection, pull, request cursor): the smallest page id."""
    usable = parsed.where("usable")
    firsts = usable.groupBy(*CHAIN, "request_cursor").agg(F.min("page_id").alias("page_id"))
    return usable.join(firsts.select("page_id"), "page_id")


def _checkpoint(df: DataFrame) -> DataFrame:
    # Reliable checkpoint into the shared folder: cuts the lineage of the
    # doubling rounds and survives the loss of an executor.
    return df.checkpoint(eager=True)


def chain_positions(nodes: DataFrame) -> DataFrame:
    """Position (from 0) of every page on its pull's chain; pages off the chain are absent.

    ``nodes`` holds one page per (collection, pull, request cursor) with
    ``page_id``, ``request_cursor`` and ``next_cursor``.
    """
    # Checkpointed, so that following the cursors does not parse the pages again.
    n = _checkpoint(nodes.select(*CHAIN, "page_id", "request_cursor", "next_cursor"))
    u, v = n.alias("u"), n.alias("v")
    cond = (
        (F.col("u.collection") == F.col("v.collection"))
        & (F.col("u.pull_id") == F.col("v.pull_id"))
        & (F.col("v.request_cursor") == F.col("u.next_cursor"))
    )
    jump = u.join(v, cond).select(
        F.col("u.collection").alias("collection"),
        F.col("u.pull_id").alias("pull_id"),
        F.col("u.page_id").alias("src"),
        F.col("v.page_id").alias("dst"),
    )
    known = n.where(F.col("request_cursor").isNull()).select(*CHAIN, "page_id", F.lit(0).cast("bigint").alias("pos"))
    frontier = known
    step = 1
    while True:
        on = [
            frontier["collection"] == jump["collection"],
            frontier["pull_id"] == jump["pull_id"],
            frontier["page_id"] == jump["src"],
        ]
        new = frontier.join(jump, on).select(
            frontier["collection"], frontier["pull_id"], jump["dst"].alias("page_id"),
            (frontier["pos"] + F.lit(step)).alias("pos"),
        ).join(known.select(*CHAIN, "page_id"), [*CHAIN, "page_id"], "left_anti")
        new = _checkpoint(new)
        if new.isEmpty():
            break
        known = _checkpoint(known.unionByName(new))
        frontier = known
        a, b = jump.alias("a"), jump.alias("b")
        jump = _checkpoint(
            a.join(
                b,
                (F.col("a.collection") == F.col("b.collection"))
                & (F.col("a.pull_id") == F.col("b.pull_id"))
                & (F.col("a.dst") == F.col("b.src")),
            ).select("a.collection", "a.pull_id", "a.src", F.col("b.dst").alias("dst"))
        )
        step *= 2
    return known


def chain_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed landings and the chain pages of every pull, with ``chain_page`` from 1."""
    parsed = parse_landings(pages)
    nodes = first_landings(parsed)
    positions = chain_positions(nodes)
    on_chain = nodes.join(positions.select("page_id", "pos"), "page_id").withColumn(
        "chain_page", (F.col("pos") + 1).cast("int")
    )
    return parsed, on_chain.drop("pos")


def record_id(record: Column) -> Column:
    """A record's ``id`` as a long, NULL when missing or not integral."""
    return F.get_json_object(record, "$.id").try_cast("bigint")


def explode_records(pages: DataFrame) -> DataFrame:
    """One row per record of each page, with ``value_index`` from 0 and the record's ``id``."""
    out = pages.select("*", F.posexplode("records").alias("value_index", "record")).drop("records")
    return out.withColumn("value_index", F.col("value_index").cast("int")).withColumn("id", record_id(F.col("record")))


def scan_cursor_pages(pages: DataFrame) -> DataFrame:
    """Every record of every chain page, in chain order, repeats included."""
    _, on_chain = chain_pages(pages)
    return explode_records(on_chain)


def rejected_landings(pages: DataFrame) -> DataFrame:
    """Landings the scan must not use, with one reason: unparseable, duplicate or unreachable."""
    parsed, on_chain = chain_pages(pages)
    nodes = first_landings(parsed).select("page_id")
    chain_ids = on_chain.select("page_id")
    reason = (
        F.when(~F.col("usable"), "unparseable")
        .when(F.col("_first").isNull(), "duplicate")
        .when(F.col("_chain").isNull(), "unreachable")
    )
    tagged = (
        parsed.join(nodes.withColumn("_first", F.lit(True)), "page_id", "left")
        .join(chain_ids.withColumn("_chain", F.lit(True)), "page_id", "left")
        .withColumn("reason", reason)
    )
    return tagged.where(F.col("reason").isNotNull()).select("page_id", "collection", "pull_id", "reason", "body")


def union_pages(pages: DataFrame) -> DataFrame:
    """Records of every usable landing, duplicates and off-chain pages included."""
    usable = parse_landings(pages).where("usable")
    recs = explode_records(usable)
    return recs.select(
        "page_id", "value_index", "collection", "id", F.size(F.json_object_keys("record")).alias("n_fields")
    )
