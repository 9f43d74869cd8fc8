"""Stable assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows numbered together inside a shard.
BLOCK_ROWS = 50_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that wins a key: every shard draws a number from the key, the least wins.

    A draw is exponential with the shard's weight as its rate, so shards get
    keys in proportion to their weights. Draws do not depend on other shards:
    a new shard takes keys only into itself, and a removed shard's keys spread
    over the rest. Shards of weight 0 get nothing. A null key is a key too.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def numbered(rows: DataFrame, shard: str, key: str) -> DataFrame:
    """Add ``slot``: a number from 0 without gaps inside each shard, in no meaningful order.

    Shards are cut into hashed blocks of bounded size. Blocks are numbered
    side by side and then moved by the sizes of the blocks before them.
    """
    blocks = rows.count() // BLOCK_ROWS + 1
    cut = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(shard, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(shard, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(key))
    return (
        cut.withColumn("_place", place)
        .join(offsets, [shard, "_block"])
        .withColumn("slot", (F.col("_offset") + F.col("_place") - 1).cast("bigint"))
        .drop("_block", "_place", "_offset")
    )


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """The shard of every document by its id, and where it would go with one shard more."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return numbered(rows, "shard", "doc_id")
