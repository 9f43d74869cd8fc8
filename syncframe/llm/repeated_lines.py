"""Lines that repeat across documents, also with a few typing differences."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.bytes import mixed, powers, slices
from syncframe.llm.edit_distance import within_edits
from syncframe.llm.linking import Similar, link_groups, shared_keys
from syncframe.llm.storage import stored

#: Lines are alike if at most so many single-character edits apart.
EDITS = 2
#: In shorter lines ("Yes.", "No.") two edits make another text, so only equal ones are alike.
LEAST_CHARS = 20
#: Lines without any such character are blank, and never repeats.
VISIBLE = r"(?U)\S"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
#: Seed of Spark's xxhash64, so that both sides give a line the same id.
_SEED = 42


def _segment_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every distinct line of a slice, keys of all substrings that a line within EDITS would share.

    A line is cut into EDITS + 1 segments. EDITS edits leave at least one whole
    in any similar line, at a place that moved by no more than the edits before
    and after it allow. So a line is looked up under its own length and the
    shorter ones within reach, for each segment at those places only.
    """
    for part in slices(batches):
        lines = {line for text in part.column("text").to_pylist() if text for line in text.split("\n")}
        lines = [line for line in lines if len(line) >= LEAST_CHARS]
        if not lines:
            continue
        ids = np.array([xxhash.xxh64_intdigest(line.encode("utf-8"), _SEED) for line in lines], np.uint64)
        length = np.array([len(line) for line in lines], np.int64)
        begin = np.cumsum(length) - length
        codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(codes) * powers(len(codes), _BASE), dtype=np.uint64)])
        back = powers(len(codes), _INVERSE)
        keys, owners = [], []
        for shorter in range(EDITS + 1):
            indexed = length - shorter
            base, longer = indexed // (EDITS + 1), indexed % (EDITS + 1)
            for segment in range(EDITS + 1):
                # The last ``longer`` segments have one character more.
                extra = np.maximum(segment - (EDITS + 1 - longer), 0)
                size = base + (segment >= EDITS + 1 - longer)
                low = max(-segment, shorter - (EDITS - segment))
                high = min(segment, shorter + (EDITS - segment))
                for moved in range(low, high + 1):
                    start = segment * base + extra + moved
                    fits = (start >= 0) & (start + size <= length) & (size > 0)
                    a = (begin + start)[fits]
                    value = (sums[a + size[fits]] - sums[a]) * back[a]
                    keys.append(mixed(value + mixed((indexed[fits] * (EDITS + 1) + segment).astype(np.uint64))))
                    owners.append(ids[fits])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c).view(np.int64)) for c in (keys, owners)], names=["key", "id"]
        )


def _codes(line: bytes) -> np.ndarray:
    return np.frombuffer(line.decode("utf-8").encode("utf-32-le"), np.uint32)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "left"):
        left, right = ([_codes(t.as_py().encode()) for t in part.column(c)] for c in ("left", "right"))
        yield pa.RecordBatch.from_arrays(
            [
                part.column("hub"),
                part.column("id"),
                pa.array(within_edits(left, right, EDITS)),
                part.column("right").cast(pa.binary()),
            ],
            names=["hub", "id", "similar", "payload"],
        )


def comparer(lines: list[bytes]) -> Similar:
    """Compare lines of one key: first how often characters occur, then their edit distance."""
    codes = [_codes(line) for line in lines]
    counts = np.stack([np.bincount(c & 15, minlength=16) for c in codes])

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        # One edit changes two of the counts by one at most.
        possible = np.flatnonzero(np.abs(counts[others] - counts[i]).sum(axis=1) <= 2 * EDITS)
        result = np.zeros(len(others), bool)
        if len(possible):
            near = [codes[j] for j in others[possible]]
            result[possible] = within_edits([codes[i]] * len(near), near, EDITS)
        return result

    return similar


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Find lines that stand for the second time or later in all of ``docs``.

    Lines of at least 20 characters are alike if two edits at most turn one
    into the other, or if a chain of such lines connects them. Shorter lines
    are alike if they are equal, and blank ones are left alone. The first of
    them by ``doc_id`` and line number is the original, and the others repeat
    it. Returns ``doc_id`` and ``lines`` (sorted numbers from 0) for documents
    with repeats. Null texts have no lines; other columns are ignored. Equal
    lines are one item with a 64-bit id, so copies cost no comparisons.
    """
    texts = docs.select("doc_id", "text")
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "content")).where(
        F.col("content").rlike(VISIBLE)
    )
    occurrences = stored(lines.select("doc_id", "line", F.xxhash64("content").alias("id")), "lines")
    buckets = stored(shared_keys(texts.mapInArrow(_segment_keys, "key bigint, id bigint")), "shared-segments")
    pairs = buckets.select("hub", "id").distinct()
    ids = buckets.select("id").distinct()
    contents = lines.where(F.char_length("content") >= LEAST_CHARS).select(F.xxhash64("content").alias("id"), "content").join(ids, "id", "left_semi")
    contents = stored(contents.dropDuplicates(["id"]), "candidate-lines")
    beside = pairs.join(contents.toDF("hub", "left"), "hub").join(contents.toDF("id", "right"), "id")
    measured = beside.select("hub", "id", "left", "right").mapInArrow(
        _measured, "hub bigint, id bigint, similar boolean, payload binary"
    )
    roots = link_groups(buckets, stored(measured, "measured-pairs"), comparer)

    place = F.struct("doc_id", "line")
    firsts = occurrences.groupBy("id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = firsts.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    originals = firsts.groupBy("root").agg(F.min("first").alias("original"), F.sum("n").alias("all")).where("all > 1")
    repeated = firsts.join(originals, "root").select("id", "original")
    return (
        occurrences.join(repeated, "id")
        .where(place != F.col("original"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("line")).alias("lines"))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Take repeated lines out of the texts, and documents that held nothing else but blank lines out of the table."""
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line, number: ~F.array_contains("lines", number))
    joined = docs.join(repeated_lines(docs), "doc_id", "left")
    changed = joined.withColumn("text", F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    return changed.where(F.col("lines").isNull() | F.col("text").rlike(VISIBLE)).select(docs.columns)


def document_line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many lines it has and which of them repeat an earlier line of any document."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    sizes = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).cast("bigint").alias("n_lines"))
    sizes = sizes.withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
    found = repeated_lines(docs).withColumnRenamed("lines", "repeated_lines")
    repeated = F.coalesce("repeated_lines", F.array().cast("array<int>"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_lines", F.size(repeated).cast("bigint").alias("n_repeated"), repeated.alias("repeated_lines")
    )
