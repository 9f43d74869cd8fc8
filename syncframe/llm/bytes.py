"""Vectorised text work on Arrow batches: UTF-8 bytes, words, hashes.

Texts are handled as the byte buffers Arrow delivers, in slices of bounded
size, so memory follows the slice and not the batch. Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``size`` text bytes, or a single longer text."""
    for batch in batches:
        ends = utf8(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in a row, and the offsets of its texts (one more than texts)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = _MULTIPLIER) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


#: A random 64-bit value for each byte, with A-Z taking the values of a-z.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]


def byte_class(is_member: Callable[[int], bool]) -> np.ndarray:
    return np.array([is_member(b) for b in range(256)])


def words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word: a longest run of ``members`` bytes inside one text, A-Z read as a-z.

    Returns the words' hashes, their first bytes, and for each text the number
    of the first word (one more entry than texts).
    """
    inside = members[data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, first
    at = np.flatnonzero(inside)
    heads = np.searchsorted(at, starts)
    lengths = np.diff(np.append(heads, len(at)))
    place = np.arange(len(at)) - np.repeat(heads, lengths)
    hashes = np.add.reduceat(BYTE_VALUES[data[at]] * powers(int(lengths.max()))[place], heads)
    return mixed(hashes), starts, first


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words inside a text; a shorter text, if not empty, is one run.

    Returns the runs' hashes and for each text the number of its first run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    heads = np.repeat(first[:-1], runs) + np.arange(begin[-1]) - np.repeat(begin[:-1], runs)
    scale, out = powers(width + 1), np.zeros(len(heads), np.uint64)
    lengths = np.repeat(np.minimum(counts, width), runs)
    for k in range(width):
        has = lengths > k
        out[has] += hashes[heads[has] + k] * scale[k + 1]
    return mixed(out + lengths.astype(np.uint64)), begin
