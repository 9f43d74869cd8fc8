"""Language identification with interpolated Kneser-Ney models over characters."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.bytes import slices
from syncframe.llm.storage import stored

#: Characters of an n-gram; four fit one 64-bit key.
ORDER = 4
DISCOUNT = 0.75
SPACE, EDGE = 0x20, 0
UNKNOWN = "und"

#: One in so many labelled texts is kept from a first fit, to see how well each language foresees unseen texts.
HELD_OUT = 4
#: Limits are set for lengths of 1, 2, 4 ... letters, from at least so many texts where there are as many.
SIZES, LEAST_TEXTS = 32, 20
#: A limit lies at this quantile of the texts' entropies at least.
QUANTILE = 0.99
#: Texts may quote other languages: this share of a text may be no better foreseen than by a blind guess.
QUOTED = 0.4
#: Entropies are counted in steps of this part of a nat.
STEPS = 50

SCORE_SCHEMA = "doc_id bigint, lang_pred string, score double, entropy double, accepted boolean"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself if a letter, else a space. Letters past the basic plane share one symbol."""
    table = np.array([c if chr(c).isalpha() else SPACE for c in range(0x110000)], np.uint32)
    table[(table > 0xFFFF)] = 0xFFFF
    table[EDGE] = EDGE
    return table.astype(np.uint64)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams that end at each letter or gap of the texts, and each text's first (one more than texts).

    Texts are lower-cased, and each run of other characters than letters is one
    gap. Texts do not see each other: each begins after edge symbols.
    """
    edge = chr(EDGE) * (ORDER - 1)
    joined = edge.join(["", *[(t or "").lower().replace(chr(EDGE), " ") for t in texts], ""])
    symbols = _letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    keep = symbols != SPACE
    keep[1:] |= symbols[:-1] > SPACE
    symbols = symbols[keep]
    keys = symbols.copy()
    for k in range(1, ORDER):
        keys[k:] |= symbols[:-k] << np.uint64(16 * k)
    edges = np.flatnonzero(symbols == EDGE)
    inside = symbols != EDGE
    first = np.cumsum(inside)[edges[ORDER - 2 :: ORDER - 1]]
    return keys[inside], first


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams by language over all of a task's texts, merging counts whenever they pile up."""
    waiting: dict[str, list] = {}

    def merged(parts: list) -> list:
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return [(keys, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64))]

    for part in slices(batches):
        keys, first = ngrams(part.column("text").to_pylist())
        langs = np.array(part.column("lang").to_pylist())
        for lang in np.unique(langs):
            own = np.concatenate([keys[a:b] for a, b in zip(first[:-1][langs == lang], first[1:][langs == lang])])
            parts = waiting.setdefault(str(lang), [])
            parts.append(np.unique(own, return_counts=True))
            if sum(len(k) for k, _ in parts) > 2_000_000:
                waiting[str(lang)] = merged(parts)
    for lang, parts in waiting.items():
        keys, counts = merged(parts)[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)], names=["lang", "key", "n"]
        )


class _Level:
    """Counts of one n-gram length in one language: sorted keys, and the sums of their contexts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts.astype(np.float64)
        contexts, first = np.unique(keys >> np.uint64(16), return_index=True)
        self.contexts = contexts
        self.totals = np.add.reduceat(self.counts, first) if len(first) else np.zeros(0)
        self.kinds = np.diff(np.append(first, len(keys))).astype(np.float64)


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, wanted), max(len(table) - 1, 0))
    return at, (table[at] == wanted) if len(table) else np.zeros(len(wanted), bool)


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of a character after up to three others."""

    def __init__(self, ngrams: pd.DataFrame):
        self.levels = []
        for length in range(ORDER, 0, -1):
            own = ngrams[ngrams["length"] == length]
            keys, counts = own["key"].to_numpy().view(np.uint64), own["n"].to_numpy()
            order = np.argsort(keys)
            self.levels.append(_Level(keys[order], counts[order]))
        self.letters = len(self.levels[-1].keys) + 1

    def probability(self, keys: np.ndarray, level: int = 0) -> np.ndarray:
        if level == ORDER:
            return np.full(len(keys), 1 / self.letters)
        counts = self.levels[level]
        shorter = self.probability(keys & np.uint64((1 << 16 * (ORDER - level - 1)) - 1), level + 1)
        at, seen = _find(counts.contexts, keys >> np.uint64(16))
        if not len(counts.keys):
            return shorter
        place, found = _find(counts.keys, keys)
        own = np.where(found, np.maximum(counts.counts[place] - DISCOUNT, 0), 0)
        return np.where(seen, (own + DISCOUNT * counts.kinds[at] * shorter) / counts.totals[at], shorter)


class LanguageModels:
    """Models of all languages over one sorted array of the n-grams that any of them knows."""

    def __init__(self, ngrams: pd.DataFrame):
        self.langs = sorted(ngrams["lang"].unique())
        self.known = np.unique(ngrams["key"][ngrams["length"] == ORDER].to_numpy().view(np.uint64))
        self.models = [CharacterModel(ngrams[ngrams["lang"] == lang]) for lang in self.langs]
        self.logs = self._logs(self.known)

    def _logs(self, keys: np.ndarray) -> np.ndarray:
        if not self.models:
            return np.zeros((len(keys), 0), np.float32)
        return np.stack([np.log(m.probability(keys)) for m in self.models], axis=1).astype(np.float32)

    def surprises(self, keys: np.ndarray) -> np.ndarray:
        """Negative log-probability of each n-gram's last character, one column for each language."""
        at, found = _find(self.known, keys)
        logs = self.logs[at]
        new, place = np.unique(keys[~found], return_inverse=True)
        if len(new):
            logs[~found] = self._logs(new)[place]
        return -logs


@dataclass(frozen=True)
class StoredModels:
    """Where the n-grams of all languages lie, and the limits of :func:`limits`."""

    files: tuple[str, ...]
    limits: np.ndarray = field(default_factory=lambda: np.zeros((0, SIZES)))


@lru_cache(maxsize=1)
def _loaded(files: tuple[str, ...]) -> LanguageModels:
    """Read all n-grams from the shared folder, once for each worker process."""
    parts = []
    for file in files:
        # Hadoop's names for S3 are its own.
        system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file))
        parts.append(pq.read_table(path, filesystem=system, partitioning=None, read_dictionary=["lang"]))
    return LanguageModels(pa.concat_tables(parts).unify_dictionaries().to_pandas())


def entropies(surprises: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean surprise per character, one row for each text and one column for each language."""
    sums = np.add.reduceat(np.vstack([surprises, np.zeros((1, surprises.shape[1]), np.float32)]), first[:-1], dtype=np.float64)
    lengths = np.diff(first)
    return np.where(lengths[:, None] > 0, sums, 0) / np.maximum(lengths, 1)[:, None]


def _beginnings(batches: Iterator[pa.RecordBatch], stored_models: StoredModels) -> Iterator[pa.RecordBatch]:
    """Entropies of the first 1, 2, 4 ... characters of labelled texts under their own language.

    Texts that resemble another language more than their own are left out, since their label may be wrong.
    """
    models = _loaded(stored_models.files)
    for part in slices(batches):
        keys, first = ngrams(part.column("text").to_pylist())
        if not len(keys) or not models.langs:
            continue
        surprises = models.surprises(keys)
        langs = np.array(part.column("lang").to_pylist())
        best = entropies(surprises, first).argmin(axis=1)
        right = np.array(models.langs)[best] == langs
        own = surprises[np.arange(len(keys)), np.repeat(best, np.diff(first))]
        sums = np.append(0, np.cumsum(own, dtype=np.float64))
        for size in range(SIZES):
            has = right & (np.diff(first) >= 1 << size)
            start = first[:-1][has]
            steps = np.ceil((sums[start + (1 << size)] - sums[start]) / (1 << size) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs[has], pa.string()), pa.array(np.full(len(start), size)), pa.array(steps)],
                names=["lang", "size", "step"],
            )


def limits(letters: dict[str, int], seen: pd.DataFrame) -> np.ndarray:
    """The highest entropy of a text that passes for each language (rows, sorted) and each size (columns).

    ``letters`` has the number of different characters of each language.
    ``seen`` counts held-out texts (``n``) by ``lang``, ``size`` and entropy
    ``step``. Sizes with few texts borrow those of the next shorter sizes. A
    language without held-out texts passes what it foresees better than a
    blind guess does.
    """
    result = np.zeros((len(letters), SIZES))
    for row, lang in enumerate(sorted(letters)):
        result[row] = blind = np.log(letters[lang] + 1)
        own = seen[seen["lang"] == lang]
        if not len(own):
            continue
        counts = np.zeros((SIZES, own["step"].max() + 1), np.int64)
        counts[own["size"], own["step"]] = own["n"]
        for size in range(SIZES):
            least = size
            while least and counts[least : size + 1].sum() < LEAST_TEXTS:
                least -= 1
            up_to = counts[least : size + 1].sum(axis=0).cumsum()
            middle, high = np.searchsorted(up_to, np.array([0.5, QUANTILE]) * up_to[-1]) / STEPS
            result[row, size] = max(high, middle + QUOTED * (blind - middle))
    return result


def _scored(batches: Iterator[pa.RecordBatch], stored_models: StoredModels) -> Iterator[pa.RecordBatch]:
    models = _loaded(stored_models.files)
    for part in slices(batches):
        keys, first = ngrams(part.column("text").to_pylist())
        letters = np.append(0, np.cumsum(keys & np.uint64(0xFFFF) != SPACE))
        lettered = letters[first[1:]] > letters[first[:-1]]
        n = part.num_rows
        langs, score, entropy, accepted = [UNKNOWN] * n, np.zeros(n), np.full(n, np.nan), np.zeros(n, bool)
        if models.langs:
            bits = entropies(models.surprises(keys), first)
            best = bits.argmin(axis=1)
            least = bits[np.arange(n), best]
            length = np.maximum(np.diff(first), 1)
            # Confidence is the share of the best language in the likelihood per character.
            score = np.where(lettered, 1 / np.exp(least[:, None] - bits).sum(axis=1), 0.0)
            accepted = lettered & (least <= stored_models.limits[best, np.log2(length).astype(int)])
            entropy = np.where(lettered, least, np.nan)
            langs = [models.langs[b] if has else UNKNOWN for b, has in zip(best, lettered)]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(langs), pa.array(score), pa.array(entropy, from_pandas=True), pa.array(accepted)],
            names=["doc_id", "lang_pred", "score", "entropy", "accepted"],
        )


def train(labelled: DataFrame) -> StoredModels:
    """Fit one model for each ``lang`` on every ``text``; rows without either are ignored.

    All texts are counted where they lie, and all n-grams stay in the shared
    folder, from which tasks read them. A first fit on three quarters of the
    texts scores the others, which sets the entropies that texts of each
    language and length may have.
    """
    held_out = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    texts = labelled.where("text is not null and lang is not null").select("text", "lang", held_out.alias("held_out"))
    count = lambda part: stored(_summed(part.mapInArrow(_counted, "lang string, key bigint, n bigint")), "ngram-counts")
    most, rest = count(texts.where("not held_out")), count(texts.where("held_out"))
    first = StoredModels(tuple(_all_lengths(most).inputFiles()))
    scored = texts.where("held_out").mapInArrow(partial(_beginnings, stored_models=first), "lang string, size bigint, step bigint")
    seen = scored.groupBy("lang", "size", "step").agg(F.count(F.lit(1)).alias("n")).toPandas()
    ngrams = _all_lengths(_summed(most.union(rest)))
    letters = {r["lang"]: r["count"] for r in ngrams.where("length = 1").groupBy("lang").count().collect()}
    return StoredModels(tuple(ngrams.inputFiles()), limits(letters, seen))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _all_lengths(counts: DataFrame) -> DataFrame:
    """Add the shorter n-grams, which count in how many different characters come before them."""
    levels = [counts.select("lang", "key", "n")]
    for length in range(ORDER - 1, 0, -1):
        ending = F.col("key").bitwiseAND(F.lit((1 << 16 * length) - 1)).alias("key")
        levels.append(levels[-1].select("lang", ending).groupBy("lang", "key").agg(F.count(F.lit(1)).alias("n")))
    rows = [level.withColumn("length", F.lit(ORDER - k)) for k, level in enumerate(levels)]
    return stored(reduce(DataFrame.union, rows), "ngrams")


def identify(docs: DataFrame, models: StoredModels) -> DataFrame:
    """The most likely language of every whole text, by the lowest entropy per character.

    Returns ``doc_id``, ``lang_pred``, ``score`` (confidence from 0 to 1),
    ``entropy`` and ``accepted``: false for texts that even the best model
    foresees clearly worse than unseen texts of its language and of their
    length. Null texts and texts without a letter are ``und`` with score 0 and are not accepted; so is everything if there are no
    models. Ties go to the first language in sorted order.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(_scored, stored_models=models), SCORE_SCHEMA)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that is never learned from, chosen by a checksum of the id.
    """
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    held_out = lambda: F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = train(docs.where(~held_out()))
    found = identify(docs, models)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "entropy", "accepted")
