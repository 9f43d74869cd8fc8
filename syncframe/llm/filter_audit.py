"""Audit of quality filters that overlap: what each removes in every order, counted by a stream of documents."""

from __future__ import annotations

import os
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncframe.session import run_dir
from syncframe.sinks.tables import TableStore

#: Filters by letter; the last one fails every copy of a text but the first. A document's mask has a bit for each it fails.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

SPACE = r"[\x20\x09-\x0D]+"
#: Stands for a null id, which is larger than all others.
LAST_ID = 2**63 - 1

#: What is told apart of a text's documents, and what is counted.
MEMBER = ("text_digest", "mask", "part", "good", "toxic")
COUNTER = ("part", "mask", "good", "toxic")


def failed_filters(text: Column) -> Column:
    """The mask of filters that a text fails by itself: A few words, B repetitive, C many capitals, D control characters."""
    words = F.array_remove(F.split(text, SPACE), "")
    n = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failures = (
        n < 200,
        F.size(F.array_distinct(words)) * 100 < n * 50,
        capitals * 100 > F.length(text) * 3,
        text.rlike("[#$%&*|]"),
    )
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failures)), F.lit(0)).cast("int")


def _arrived(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of each text: how many, and the smallest id with its number of rows.

    Rows are first summed up by id, then by text where they are read, so a
    text that most documents share is sent on as a few rows.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        "doc_id", F.unhex(F.sha2(text, 256)).alias("text_digest"), failed_filters(text).alias("mask"),
        F.coalesce("lang", F.lit("")).alias("part"),
    )
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    by_id = judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy("doc_id", *MEMBER).count()
    lowest = F.min(F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "count")).alias("lowest")
    members = by_id.groupBy(*MEMBER).agg(lowest, F.sum("count").alias("arrived"))
    return members.select(*MEMBER, F.col("lowest.id").alias("least"), F.col("lowest.count").alias("first"), "arrived")


def _recounted(before: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """The state of every text after a batch: its smallest id, and who had and who has the documents that count as first."""
    rows = arrived.withColumn("was_first", F.lit(0).cast("bigint"))
    if before is not None:
        held = before.where("first > 0").withColumns({"was_first": F.col("first"), "arrived": F.lit(0).cast("bigint")})
        rows = rows.unionByName(held)
    # A text has few rows here, one or two for each kind of member.
    low = F.min("least").over(Window.partitionBy("text_digest"))
    first = F.when(F.col("least") == F.col("low"), F.col("first")).otherwise(0)
    return rows.withColumn("low", low).groupBy(*MEMBER).agg(
        F.min("low").alias("least"), F.sum(first).alias("first"),
        F.sum("was_first").alias("was_first"), F.sum("arrived").alias("arrived"),
    )


def failure_counts(docs: DataFrame, labels: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Documents by part, failed filters and labels, counted by running a stream over all that has arrived.

    ``docs`` is a streaming table with ``doc_id``, ``text`` and ``lang``;
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Null texts and parts
    are empty; a null id is larger than all others and has no labels; of
    repeated labels any 1 counts; repeated rows of the smallest id all count as first.

    ``store`` keeps the smallest id of each text, and the counters. When a
    smaller id arrives, the documents counted as first so far are taken back
    and counted as copies. A restart goes on where the last run stopped, and a
    batch that is run again changes nothing: states are written by turns to
    two tables, so the one a batch started from is still there.
    """

    def apply(batch: DataFrame, number: int) -> None:
        counters = store.read("counters") if store.exists("counters") else None
        if counters is not None and not counters.where(F.col("batch") >= number).isEmpty():
            return
        last, own = f"texts_{(number + 1) % 2}", f"texts_{number % 2}"
        before = store.read(last) if store.exists(last) else None
        texts = store.write(own, _recounted(before, _arrived(batch, labels)))
        store.release_superseded(own)
        more = F.col("first") - F.col("was_first")
        change = F.explode(F.array(
            F.struct(F.col("mask").alias("failed"), more.alias("documents")),
            F.struct(F.col("mask").bitwiseOR(COPY).alias("failed"), (F.col("arrived") - more).alias("documents")),
        ))
        changes = texts.select("part", "good", "toxic", change.alias("c")).select(
            "part", F.col("c.failed").alias("mask"), "good", "toxic", "c.documents"
        )
        if counters is not None:
            changes = changes.unionByName(counters.drop("batch"))
        sums = changes.groupBy(*COUNTER).agg(F.sum("documents").alias("documents"))
        store.write("counters", sums.withColumn("batch", F.lit(number).cast("bigint")))
        store.release_superseded("counters")

    docs.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    if not store.exists("counters"):
        return store.spark.createDataFrame([], "part string, mask int, good int, toxic int, documents bigint")
    return store.read("counters").where("documents > 0").drop("batch")


def filter_interactions(counts: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: what that step keeps, removes and finds already removed.

    ``shapley`` is what the step's filter removes in all orders together. The
    orders are a short list that each of the few counters is set against.
    """
    steps = []
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            steps.append(f"named_struct('filter_order', '{name}', 'step', {step}, 'before', {before}, 'own', {1 << i})")
            before |= 1 << i
    n, mask, before, own = F.col("documents"), F.col("mask"), F.col("before"), F.col("own")
    fails, gone = mask.bitwiseAND(own) != 0, mask.bitwiseAND(before) != 0
    orders = len(steps) // len(FILTERS)

    def count(when: Column, of: Column = n) -> Column:
        return F.sum(F.when(when, of).otherwise(0)).cast("bigint")

    by_step = counts.select("*", F.explode(F.expr(f"array({', '.join(steps)})")).alias("at")).select("*", "at.*")
    return by_step.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"),
        count(fails & ~gone).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(mask == own).alias("unique_fails"),
        count(fails & ~gone & (F.col("good") == 1)).alias("good_lost"),
        count(fails & ~gone & (F.col("toxic") == 1)).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        count(fails, n * (F.lit(orders) / F.bit_count(mask)).cast("bigint")).alias("shapley"),
    )


def document_filter_interactions(spark: SparkSession, tables_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """How five quality filters overlap on the documents of each language."""
    path = os.path.join(tables_dir, "documents.parquet")
    schema = spark.read.parquet(path).select("doc_id", "text", "lang").schema
    # A stream takes a pattern for a single file as well as for a folder of files.
    pattern = os.path.join(tables_dir, "documents.{parquet}")
    docs = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    folder = run_dir(spark, "filter-audit")
    return filter_interactions(failure_counts(docs, labels, TableStore(spark, folder), f"{folder}/_progress"))
