"""Token counts of documents, kept in a cache that is keyed by content and tokenizer."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.bytes import slices
from syncframe.llm.encoders import encoder, tokenizer_file
from syncframe.session import run_dir

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, normalised: Column | None = None) -> DataFrame:
    """Count the tokens of every whole text: ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row.

    Null texts count as empty. ``normalised`` is the content that is counted
    and cached; by default the text as it is, since tokenizers tell even
    spaces apart. The cache is a Parquet folder that this function creates and
    appends to. Contents that it holds for this tokenizer file are not encoded
    again; each other distinct content is encoded once, on the row with the
    smallest ``doc_id`` (or all such rows). Ids may repeat or be null. Writers that add the same content at once
    do no harm. Other columns are ignored.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer_path)
    content = F.coalesce(normalised if normalised is not None else F.col("text"), F.lit(""))
    texts = docs.select("doc_id", content.alias("text"))
    keyed = texts.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("digest"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_dir)

    def known() -> DataFrame:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
        return cache.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    misses = keyed.groupBy("digest").agg(F.min("doc_id").alias("id")).join(known(), "digest", "left_anti")
    first = (F.col("content") == F.col("digest")) & F.col("doc_id").eqNullSafe(F.col("id"))
    encoded = (
        texts.withColumn("content", F.sha2("text", 256))
        .join(misses, first)
        .select("digest", "text")
        .mapInArrow(partial(_counted, path=tokenizer_path), "digest string, n_tokens bigint")
        .groupBy("digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    encoded.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_dir)
    return keyed.join(known(), "digest").select("doc_id", "n_bytes", "n_tokens")


def _counted(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encode = encoder(path)
    for part in slices(batches):
        counts = [len(ids) for ids in encode(part.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Token counts of all documents under the 32k piece vocabulary, and whether they exceed ``limit``."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    counts = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), run_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
