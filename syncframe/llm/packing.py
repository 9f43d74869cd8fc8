"""Packing of tokenised documents into training sequences of fixed capacity."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncframe.llm.bytes import slices
from syncframe.llm.encoders import encoder, tokenizer_file
from syncframe.llm.storage import stored

#: Pieces that one task packs together.
TASK_PIECES = 50_000
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise every text, add ``end_id``, and cut documents over ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``tokens`` (little-endian 32-bit ids). Of a cut document all
    pieces but the first are full. A null or empty text is just ``end_id``.
    """
    cut = partial(_cut, path=tokenizer_path, end_id=end_id, capacity=capacity)
    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def _cut(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(path)
    for part in slices(batches):
        rows = []
        texts = part.column("text").fill_null("").to_pylist()
        for doc, ids in zip(part.column("doc_id").to_pylist(), encode(texts)):
            data, n = np.append(ids, end_id).astype("<u4").tobytes(), len(ids) + 1
            cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
            rows += [(doc, k, a, b - a, data[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "piece", "start", "length", "tokens"]
        )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces with a ``length`` into as few sequences as possible.

    Returns all columns of ``pieces`` with ``sequence_id`` and ``offset``; offsets fill a sequence
    from 0 without gaps. Full pieces are sequences of their own. The others are
    spread over tasks, and each task packs its share best-fit decreasing.
    Lower bounds from dual-feasible functions certify how many sequences a
    share needs. A share keeps what is certified, and hands on its emptiest
    sequence plus, if it used more than the bound, the emptiest among the
    rest; these pieces meet in fewer tasks and are packed again, until one
    task holds all that is left or an exchange frees nothing more.
    """
    full = pieces.where(F.col("length") >= capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    done, rest, turn = [stored(full, "full-sequences")], pieces.where(F.col("length") < capacity), 0
    schema = T.StructType([*full.schema.fields, T.StructField("open", T.BooleanType())])
    left = rest.count()
    while left:
        tasks = -(-left // TASK_PIECES)
        fill = partial(_fill, capacity=capacity, turn=turn, last=tasks == 1)
        packed = stored(rest.repartition(tasks).mapInPandas(fill, schema), "packed")
        rest = packed.where("open").select(pieces.columns)
        before, left = left, rest.count()
        if left > before // 2:
            done.append(packed.drop("open"))
            break
        done.append(packed.where("not open").drop("open"))
        turn += 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that pieces of these lengths need at least, as the best of several dual-feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    total, many = np.cumsum(counts * np.arange(capacity + 1)), np.cumsum(counts)
    cut = np.arange(1, capacity // 2 + 1)  # pieces under cut count nothing, those over capacity - cut fill a sequence
    tokens = capacity * (many[-1] - many[capacity - cut]) + total[capacity - cut] - total[cut - 1]
    best = -(-int(tokens.max()) // capacity)
    size = np.arange(capacity + 1)
    for k in range(1, 21):
        steps, exact = size * (k + 1) // capacity, size * (k + 1) % capacity == 0
        weight = np.where(exact, size * k, steps * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -(-int((counts * weight).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and each sequence's free space."""
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, used = 0, 0  # spaces has bit s set while some sequence has s tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, sequence = capacity, used
            used += 1
        where[i], offset[i] = sequence, capacity - space
        by_space[space - size].append(sequence)
        spaces |= 1 << (space - size)
    free = np.zeros(used, np.int64)
    for space, sequences in enumerate(by_space):
        free[sequences] = space
    return where, offset, free


def _fill(frames: Iterator[pd.DataFrame], capacity: int, turn: int, last: bool) -> Iterator[pd.DataFrame]:
    shares = [frame for frame in frames if len(frame)]
    if not shares:
        return
    frame = pd.concat(shares, ignore_index=True)
    lengths = frame["length"].to_numpy()
    where, offset, free = best_fit(lengths, capacity)
    gap = len(free) - lower_bound(lengths, capacity)
    handed = np.zeros(len(free), bool)
    if not last:
        emptiest = np.argsort(-free, kind="stable")[: 1 + 8 * gap]
        handed[emptiest[free[emptiest] > 0]] = True
    first = (turn << 56) + (TaskContext.get().partitionId() << 32)
    yield frame.assign(sequence_id=first + where, offset=offset, open=handed[where])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, each placed in a sequence of at most 1,024 tokens."""
    return packed_sequences(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))


def packed_sequences(docs: DataFrame, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where every piece of ``docs`` lies, with a checksum of its token ids."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")
    )
    pieces = stored(pieces, "token-pieces")
    return pack(pieces, capacity)
