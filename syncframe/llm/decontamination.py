"""Finding passages of evaluation benchmarks inside training documents."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.bytes import byte_class, slices, utf8, words
from syncframe.llm.fm_index import FMIndex

#: Words are runs of digits, letters and all characters beyond ASCII.
WORD_BYTES = byte_class(lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)
WINDOW_WORDS = 13
#: Benchmark text searched for in one pass over the documents. More text means more passes.
#: The driver needs some thirty times as much memory.
PASS_BYTES = 8_000_000

HITS_SCHEMA = (
    "doc_id bigint, digest bigint, n_words bigint, words array<struct<start:bigint,end:bigint>>, "
    "spans array<struct<start:bigint,end:bigint>>, items array<string>"
)


class Phrases(NamedTuple):
    """Benchmark windows as rows of word numbers, by length.

    ``owners[bounds[i] : bounds[i + 1]]`` are the places in ``items`` of those that hold window ``i``.
    """

    vocabulary: np.ndarray
    items: list[str]
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def phrases(items: list[tuple[str | None, str | None]]) -> Phrases:
    hashes, _, first = words(*utf8(pa.array([text for _, text in items], pa.string())), WORD_BYTES)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    numbers = (numbers + 2).astype(np.int32)
    names = sorted({item for item, _ in items if item is not None})
    place = {name: i for i, name in enumerate(names)}
    owner = np.array([place.get(item, -1) for item, _ in items], np.int64)
    sizes, by_length = np.diff(first), {}
    widths = np.minimum(sizes, WINDOW_WORDS)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        counts = sizes[own] - width + 1
        starts = np.repeat(first[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        patterns, which = np.unique(np.lib.stride_tricks.sliding_window_view(numbers, width)[starts], axis=0, return_inverse=True)
        held = np.stack([which.reshape(-1), np.repeat(owner[own], counts)], axis=1)
        held = np.unique(held[held[:, 1] >= 0], axis=0)
        by_length[width] = patterns, np.searchsorted(held[:, 0], np.arange(len(patterns) + 1)), held[:, 1]
    return Phrases(vocabulary, names, by_length)


def _joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping [start, end) spans."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:], len(new)) - 1]


def _search(batches: Iterator[pa.RecordBatch], wanted: Phrases) -> Iterator[pa.RecordBatch]:
    shortest = min(wanted.by_length, default=1)
    for part in slices(batches):
        data, offsets = utf8(part.column("text"))
        hashes, starts, first = words(data, offsets, WORD_BYTES)
        n = part.num_rows
        spans, chars, items = [[] for _ in range(n)], [[] for _ in range(n)], [set() for _ in range(n)]
        # A phrase lies within a run of benchmark words, so only such runs are indexed; 1 separates them.
        at = np.searchsorted(wanted.vocabulary, hashes)
        known = np.append(wanted.vocabulary, 0)[at] == hashes if len(wanted.vocabulary) else np.zeros(len(hashes), bool)
        breaks = np.zeros(len(hashes) + 1, bool)
        breaks[first] = True
        begin = np.flatnonzero(known & (breaks[:-1] | ~np.append(False, known[:-1])[: len(known)]))
        end = 1 + np.flatnonzero(known & (breaks[1:] | ~np.append(known[1:], False)[: len(known)]))
        long = end - begin >= shortest
        begin, end = begin[long], end[long]
        if len(begin):
            lengths = end - begin + 1
            heads = np.cumsum(lengths) - lengths
            origin = np.repeat(begin - heads, lengths) + np.arange(lengths.sum())
            inside = origin < np.repeat(end, lengths)
            sequence = np.where(inside, at[np.minimum(origin, len(at) - 1)] + 2, 1)
            index = FMIndex(sequence)
            for width, (patterns, bounds, owners) in wanted.by_length.items():
                low, high = index.search(patterns)
                hit = np.flatnonzero(high > low)
                counts = high[hit] - low[hit]
                rows = np.repeat(low[hit] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                places = origin[index.locate(rows)]
                docs = np.searchsorted(first, places, side="right") - 1
                for doc, phrase in set(zip(docs.tolist(), np.repeat(hit, counts).tolist())):
                    items[doc].update(owners[bounds[phrase] : bounds[phrase + 1]].tolist())
                for doc in np.unique(docs):
                    spans[doc].append(np.stack([places[docs == doc], places[docs == doc] + width]))
            for doc in range(n):
                if spans[doc]:
                    a, b = _joined(*np.concatenate(spans[doc], axis=1))
                    spans[doc] = [{"start": x, "end": y} for x, y in zip(a - first[doc], b - first[doc])]
                    own = data[offsets[doc] : offsets[doc + 1]]
                    char = np.concatenate([[0], np.cumsum(own & 0xC0 != 0x80)])
                    stop = np.append(np.flatnonzero(~WORD_BYTES[own]), len(own))
                    last = starts[b - 1] - offsets[doc]
                    chars[doc] = [
                        {"start": x, "end": y}
                        for x, y in zip(char[starts[a] - offsets[doc]], char[stop[np.searchsorted(stop, last)]])
                    ]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                part.column("digest"),
                pa.array(np.diff(first), pa.int64()),
                pa.array(spans, kind),
                pa.array(chars, kind),
                pa.array([[wanted.items[i] for i in sorted(s)] for s in items], pa.list_(pa.string())),
            ],
            names=["doc_id", "digest", "n_words", "words", "spans", "items"],
        )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find every benchmark window in every document.

    A window is 13 words in a row of an item, or all words of a shorter item;
    A-Z equal a-z, and what separates words does not matter. Returns for each
    row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``items`` (the sorted ids, as strings, of items with
    occurring windows) and ``spans`` (merged [start, end) character positions
    to remove). Null texts have no words; items without an id are searched for
    but not listed. Ids may repeat or be null. Other columns are ignored.

    Each task builds FM-indexes of its documents' benchmark-like passages. The
    benchmark travels to the tasks in blocks of bounded size, one pass each.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    texts, found = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("digest")), None
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k) if passes > 1 else items
        wanted = phrases([tuple(row) for row in block.collect()])
        hits = texts.mapInArrow(partial(_search, wanted=wanted), HITS_SCHEMA).withColumn("pass", F.lit(k))
        found = hits if found is None else found.unionByName(hits)
    if passes > 1:
        # Rows with equal ids and texts have equal hits: one stands for all of them, and is repeated at the end.
        alike = ["doc_id", "digest", "n_words"]
        hits = ["words", "spans", "items"]
        once = found.groupBy(*alike, "pass").agg(*[F.first(c).alias(c) for c in hits], F.count(F.lit(1)).alias("copies"))
        found = (
            once.groupBy(*alike)
            .agg(F.max("copies").alias("copies"), *[F.flatten(F.collect_list(c)).alias(c) for c in hits])
            .withColumns({c: _merged(c) for c in ("words", "spans")} | {"items": F.array_sort(F.array_distinct("items"))})
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
        )
    hit = F.aggregate("words", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "items", "spans")


def _merged(column: str) -> Column:
    """Merge an array of spans that may overlap."""
    kind = "array<struct<start:bigint,end:bigint>>"

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = (F.size(done) == 0) | (F.get(done, F.size(done) - 1)["end"] < span["start"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
        )

    return F.aggregate(F.array_sort(column), F.array().cast(kind), add)


#: Documents count as contaminated from this share of hit words on: one in twenty.
WORDS_PER_HIT = 20


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and which items it holds."""
    read = lambda name: spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    return benchmark_hits(read("documents"), read("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "spans",
    )
