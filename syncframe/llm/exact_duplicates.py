"""Equal texts by polynomial fingerprints of their chunks, confirmed by comparing the texts themselves."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.storage import stored

#: Bytes that are hashed and compared in one piece.
CHUNK = 65_536
#: Texts of more bytes have their chunks dealt out to all tasks.
HUGE = 64 * CHUNK
#: Two primes under 2 ** 31, each with the base of its polynomial: products of remainders fit 64 bits.
LANES = ((2_147_483_647, 1_234_567_891), (2_147_483_629, 987_654_323))

FINGERPRINT = ("n_bytes", "hash_0", "hash_1")


@lru_cache
def _powers(prime: int, base: int) -> np.ndarray:
    out = np.ones(CHUNK, np.int64)
    for i in range(1, CHUNK):
        out[i] = int(out[i - 1]) * base % prime
    return out


def chunk_hash(chunk: bytes, start: int, prime: int, base: int) -> int:
    """What the bytes from ``start`` on add to a text's polynomial: their own one, shifted by the length before them."""
    data = np.frombuffer(chunk, np.uint8).astype(np.int64)
    return int(data @ _powers(prime, base)[: len(data)]) % prime * pow(base, start, prime) % prime


def _shifted_hash(lane: int, lanes: tuple[tuple[int, int], ...]):
    prime, base = lanes[lane]

    @F.arrow_udf("bigint")
    def shifted(chunks: pa.Array, numbers: pa.Array) -> pa.Array:
        pieces = zip(chunks, numbers.to_numpy())
        return pa.array([chunk_hash(c.as_buffer(), int(n) * CHUNK, prime, base) for c, n in pieces], pa.int64())

    return shifted


def single_spaced(text: str) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _chunks(rows: DataFrame) -> DataFrame:
    """One row for each chunk of ``normal``, numbered from 0; an empty text has one, empty chunk."""
    last = F.expr(f"greatest(octet_length(normal) - 1, 0) div {CHUNK}")
    cut = F.transform(F.sequence(F.lit(0).cast("bigint"), last), lambda n: F.substring(
        F.encode("normal", "UTF-8"), (n * CHUNK + 1).cast("int"), F.lit(CHUNK)
    ))
    return rows.select("*", F.posexplode(cut).alias("number", "chunk")).drop("normal")


def _fingerprints(docs: DataFrame, lanes: tuple[tuple[int, int], ...], huge: int) -> DataFrame:
    """One row for each document: what identifies it, and the fingerprint and digest of its text.

    A polynomial's value is the sum of its chunks' shifted hashes, so the
    chunks may be hashed by any task and added up in any order.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("raw_hash"), single_spaced("text").alias("normal"))
    rows = rows.select(
        "*", F.monotonically_increasing_id().alias("row"), F.octet_length("normal").cast("bigint").alias("n_bytes"),
        F.sha2("normal", 256).alias("text_sha256"),
    )
    spread = _chunks(rows.where(F.col("n_bytes") > huge)).repartition("row", "number")
    chunks = _chunks(rows.where(F.col("n_bytes") <= huge)).unionByName(spread)
    hashed = chunks.select(
        "row", "doc_id", "raw_hash", "n_bytes", "text_sha256",
        *[_shifted_hash(i, lanes)("chunk", "number").alias(f"hash_{i}") for i in range(len(lanes))],
    )
    sums = [(F.sum(f"hash_{i}") % prime).alias(f"hash_{i}") for i, (prime, _) in enumerate(lanes)]
    return hashed.groupBy("row", "doc_id", "raw_hash", "n_bytes", "text_sha256").agg(*sums)


def _unequal(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """Fingerprints under which different texts were found, comparing all texts that share one chunk by chunk.

    Each task keeps the least and the greatest version of a chunk, so copies
    meet where they are read, and one text of each group and task is sent on.
    """
    shared = prints.groupBy(*FINGERPRINT).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    # Distinct before the join, so that Spark can split a fingerprint that very many documents have.
    own = prints.select(F.col("doc_id").alias("own_id"), "raw_hash", *FINGERPRINT).distinct()
    # They grow with the documents, so they are dealt out like the texts at any size.
    suspects = stored(own.join(shared, list(FINGERPRINT), "left_semi"), "shared-fingerprints").hint("shuffle_hash")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("raw_hash")).join(
        suspects, F.col("doc_id").eqNullSafe(F.col("own_id")) & (suspects["raw_hash"] == F.xxhash64("text"))
    )
    chunks = _chunks(texts.select(*FINGERPRINT, single_spaced("text").alias("normal")))
    versions = chunks.groupBy(*FINGERPRINT, "number").agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
    return versions.where("least != greatest").select(*FINGERPRINT).distinct()


def exact_duplicates(docs: DataFrame, lanes: tuple[tuple[int, int], ...] = LANES, huge: int = HUGE) -> DataFrame:
    """For each document the one that stays of all with the same text, white space aside.

    ``docs`` has ``doc_id`` and ``text``. Returns one row for each row of it:
    ``doc_id``, ``keep_id`` (the smallest id with that text), ``group_size``,
    ``kept`` and ``text_sha256``. A null text is an empty one. A null id is
    larger than all others. Of repeated rows with the smallest id one is kept.

    ``lanes`` gives the primes and bases of the two hashes. Texts that share a
    fingerprint without being equal are told apart by their digests.
    """
    docs = docs.select("doc_id", "text")
    prints = stored(_fingerprints(docs, lanes, huge), "fingerprints")
    unequal = stored(_unequal(docs, prints), "unequal-fingerprints")
    keys = list(FINGERPRINT)
    if not unequal.isEmpty():
        keys.append("apart")
        marked = prints.join(unequal.withColumn("apart", F.lit(True)), list(FINGERPRINT), "left")
        prints = marked.withColumn("apart", F.when(F.col("apart"), F.col("text_sha256")).otherwise(""))
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")
    groups = prints.groupBy(*keys).agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
    # Stored, so that Spark can split a group that very many documents are in when it joins them.
    return prints.join(stored(groups, "text-groups"), keys).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents only repeat the text of an earlier one."""
    return exact_duplicates(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
