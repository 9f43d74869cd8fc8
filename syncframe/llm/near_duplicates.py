"""Near-duplicate documents by b-bit MinHash signatures over word shingles."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.bytes import byte_class, mixed, powers, slices, utf8, windows, words
from syncframe.llm.linking import Similar, link_groups, shared_keys
from syncframe.llm.storage import stored

#: Everything but white space belongs to a word.
WORD_BYTES = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)

SHINGLE_WORDS = 5
#: 36 bands of 5 minima: a pair of similarity 0.8 shares no band with odds under one in a million.
BANDS, ROWS = 36, 5
#: Bits kept of each minimum. Two different minima agree in them once in 2 ** BITS.
BITS = 4
#: Standard errors that an estimate may lie under the threshold before the pair is dismissed.
MARGIN = 6

_FACTORS = (mixed(np.arange(BANDS * ROWS, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mixed(np.arange(1000, 1000 + BANDS * ROWS, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
#: How many of the two packed values agree, by the XOR of two signature bytes.
_AGREEING = np.array([(b >> BITS == 0) + (b & (2**BITS - 1) == 0) for b in range(256)], np.uint8)

SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, bands array<bigint>"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, sorted."""
    hashes, _, first = words(*utf8(texts), WORD_BYTES)
    shingles, begin = windows(hashes, first, SHINGLE_WORDS)
    return [np.unique(shingles[a:b]) for a, b in zip(begin[:-1], begin[1:])]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minima for each non-empty set, one column for each hash function."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    heads = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(values * a + b, heads) for a, b in zip(_FACTORS, _SHIFTS)], axis=1)


def packed_bits(low: np.ndarray) -> np.ndarray:
    """The low bits of all minima, two of them to a byte."""
    bits = (low & np.uint32(2**BITS - 1)).astype(np.uint8)
    return (bits[:, 0::2] << BITS) | bits[:, 1::2]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scale = powers(ROWS + 1)[1:]
    for part in slices(batches):
        sets = shingle_sets(part.column("text"))
        sizes = np.array([len(s) for s in sets], np.int64)
        full = sizes > 0
        bands = [None] * len(sets)
        if full.any():
            low = minima([s for s in sets if len(s)])
            keys = (low.reshape(len(low), BANDS, ROWS).astype(np.uint64) * scale).sum(axis=2, dtype=np.uint64)
            keys = mixed(keys + np.arange(BANDS, dtype=np.uint64) * powers(2)[1]).view(np.int64)
            for i, k in zip(np.flatnonzero(full), keys):
                bands[i] = k
        digests = [[int(s.sum(dtype=np.uint64).view(np.int64)), int(mixed(s).sum(dtype=np.uint64).view(np.int64))] for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array(sizes),
                pa.array([d[0] for d in digests], pa.int64()),
                pa.array([d[1] for d in digests], pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands"],
        )


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from the share of agreeing low bits, corrected for chance agreement."""
    chance = 2.0**-BITS
    share = _AGREEING[a ^ b].sum(axis=1, dtype=np.int64) / (BANDS * ROWS)
    return (share - chance) / (1 - chance)


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Words are runs without white space, with A-Z lower-cased; a shingle is
    five words in a row, or a shorter text as a whole. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (true for that document), one row per document.
    Texts that are null or without words have no shingles and no links.
    Equal sets form one class whose smallest document stands for it, so exact
    copies cost no pairs. Other columns of ``docs`` are ignored.

    Candidates share a band of minima. Signatures' low bits dismiss those far
    under the threshold, and full sets decide on the rest.
    """
    texts = docs.select("doc_id", "text")
    features = stored(texts.mapInArrow(_signatures, SIGNATURE_SCHEMA), "signatures")
    digests = ["digest_a", "digest_b", "n_shingles"]
    firsts = features.where("n_shingles > 0").groupBy(digests).agg(F.min("doc_id").alias("first"))
    firsts = stored(firsts, "distinct-sets")
    members = (
        features.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
        .select(F.explode("bands").alias("key"), F.col("doc_id").alias("id"))
    )
    buckets = stored(shared_keys(members), "shared-bands")
    ids = buckets.select(F.col("id").alias("doc_id")).distinct()
    contents = stored(texts.join(ids, "doc_id", "left_semi"), "candidate-texts")
    pairs = buckets.select("hub", "id").distinct()
    beside = pairs.join(contents.toDF("hub", "left"), "hub").join(contents.toDF("id", "right"), "id")
    measured = beside.select("hub", "id", "left", "right").mapInArrow(
        partial(_measured, percent=percent), "hub bigint, id bigint, similar boolean, payload binary"
    )
    roots = link_groups(buckets, stored(measured, "measured-pairs"), partial(comparer, percent=percent))
    classes = features.select("doc_id", *digests).join(firsts, digests, "left")
    component = F.coalesce("root", "first", "doc_id")
    return classes.join(roots.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def _measured(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare full sets, and keep for each document its size, its difference to the hub and its signature."""
    for part in slices(batches, "left"):
        hubs, sets = shingle_sets(part.column("left")), shingle_sets(part.column("right"))
        similar, payloads = [], []
        for hub, own, bits in zip(hubs, sets, packed_bits(minima(sets))):
            apart = np.setxor1d(hub, own, assume_unique=True)
            both = len(hub) + len(own)
            similar.append(100 * (both - len(apart)) >= percent * (both + len(apart)))
            payloads.append(np.int64(len(own)).tobytes() + apart.tobytes() + bits.tobytes())
        yield pa.RecordBatch.from_arrays(
            [part.column("hub"), part.column("id"), pa.array(similar), pa.array(payloads, pa.binary())],
            names=["hub", "id", "similar", "payload"],
        )


def comparer(payloads: list[bytes], percent: int) -> Similar:
    """Compare documents of one hub: first by their signatures' bits, then exactly by their differences to the hub.

    Two sets differ in those shingles that just one of them has different from the hub.
    """
    width = BANDS * ROWS * BITS // 8
    bits = np.frombuffer(b"".join(p[-width:] for p in payloads), np.uint8).reshape(len(payloads), width)
    sizes = np.frombuffer(b"".join(p[:8] for p in payloads), np.int64)
    apart = [np.frombuffer(p[8:-width], np.uint64) for p in payloads]
    share = percent / 100
    least = share - MARGIN * (share * (1 - share) / (BANDS * ROWS)) ** 0.5

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        possible = np.flatnonzero(estimate(bits[others], bits[i]) >= least)
        result = np.zeros(len(others), bool)
        if len(possible):
            near = [apart[j] for j in others[possible]]
            lengths = np.array([len(x) for x in near])
            among = np.concatenate([np.isin(np.concatenate(near), apart[i]), [False]])
            ends = np.cumsum(lengths)
            counts = np.concatenate([[0], np.cumsum(among)])
            common = counts[ends] - counts[ends - lengths]
            differ = lengths + len(apart[i]) - 2 * common
            both = sizes[others[possible]] + sizes[i]
            result[possible] = 100 * (both - differ) >= percent * (both + differ)
        return result

    return similar


def deduplicated(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents that stand for their group: all columns, one row of each group."""
    kept = near_duplicate_groups(docs, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return near_duplicate_groups(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")), percent=85)
