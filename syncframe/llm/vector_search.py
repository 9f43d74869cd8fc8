"""Exact top-k inner-product search that prunes blocks of vectors by upper bounds."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncframe.llm.storage import stored

#: Vectors of one block, which share upper bounds.
BLOCK = 128
#: Vectors that are packed into one row, and queries that meet them there together.
PACK, QUERIES = 8192, 2048
#: Packs that one group of queries visits in one task, where there are enough of them to keep all tasks busy.
BAND, FEWEST_BANDS = 16, 64

PACK_SCHEMA = "dims int, ids binary, vectors binary"
FOUND_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def integer_vector(vector: Column, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down; null if any component is null, infinite or not a number."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, whole)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors of equal dimension in an order that puts similar ones into the same block."""
    for batch in batches:
        lists = batch.column("vector")
        sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        ids = batch.column("vec_id").to_numpy()
        rows = []
        for dims in np.unique(sizes[sizes > 0]):
            own = np.flatnonzero(sizes == dims)
            vectors = values[starts[own][:, None] + np.arange(dims)]
            vectors, own = vectors[order := _by_direction(vectors)], own[order]
            for a in range(0, len(own), PACK):
                rows.append((dims, ids[own[a : a + PACK]].tobytes(), vectors[a : a + PACK].tobytes()))
        if rows:
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["dims", "ids", "vectors"])


def _by_direction(vectors: np.ndarray) -> np.ndarray:
    """Sort vectors by the signs of a few fixed random projections."""
    planes = np.random.default_rng(7).standard_normal((vectors.shape[1], 16))
    signs = (vectors.astype(np.float64) @ planes > 0) @ (1 << np.arange(16))
    return np.argsort(signs, kind="stable")


def best_of(query: np.ndarray, own: int, ids: np.ndarray, blocks: list[np.ndarray], bounds: np.ndarray, k: int):
    """Ids and scores of the query's k best vectors, ties to the smaller id, without ``own``.

    An id that repeats counts once, with its best score.

    ``bounds`` holds for each block no less than its best score. Blocks are
    scored from the highest bound on, until a bound falls below the k-th score.
    """
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for b in np.argsort(-bounds, kind="stable"):
        if len(best) == k and bounds[b] < best[-1]:
            break
        new = ids[b * BLOCK : (b + 1) * BLOCK]
        keep = new != own
        best_ids, best = np.append(best_ids, new[keep]), np.append(best, (blocks[b] @ query)[keep])
        order = np.lexsort((best_ids, -best))
        order = order[np.sort(np.unique(best_ids[order], return_index=True)[1])[:k]]
        best_ids, best = best_ids[order], best[order]
    return best_ids, best


def _of_size(queries: pa.StructArray, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the queries with ``dims`` components."""
    lists = queries.field("vector")
    own = queries.filter(pa.array(lists.value_lengths().to_numpy() == dims))
    return own.field("vec_id").to_numpy(), own.field("vector").flatten().to_numpy().reshape(-1, dims)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            dims, ids, vectors, queries = (batch.column(c)[row] for c in ("dims", "ids", "vectors", "queries"))
            ids = np.frombuffer(ids.as_buffer(), np.int64)
            vectors = np.frombuffer(vectors.as_buffer(), np.int64).reshape(len(ids), -1)
            asked, wanted = _of_size(queries.values, dims.as_py())
            if not len(asked):
                continue
            # Doubles add integers exactly up to 2 ** 53 and multiply matrices faster.
            large = float(np.abs(vectors).max()) * float(np.abs(wanted).max()) * vectors.shape[1] >= 2.0**52
            kind = np.int64 if large else np.float64
            vectors, wanted = vectors.astype(kind), wanted.astype(kind)
            heads = np.arange(0, len(ids), BLOCK)
            highest, lowest = np.maximum.reduceat(vectors, heads), np.minimum.reduceat(vectors, heads)
            bounds = np.maximum(wanted, 0) @ highest.T + np.minimum(wanted, 0) @ lowest.T
            blocks = [vectors[h : h + BLOCK] for h in heads]
            found = [best_of(q, own, ids, blocks, b, k) for q, own, b in zip(wanted, asked, bounds)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(asked, [len(f[0]) for f in found]), pa.int64()),
                    pa.array(np.concatenate([f[0] for f in found]), pa.int64()),
                    pa.array(np.concatenate([f[1] for f in found]).astype(np.int64)),
                ],
                names=["query_id", "vec_id", "score"],
            )


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for every query, itself excluded, by exact search.

    Both tables hold ``vec_id`` and ``vector`` (array of bigint); null vectors
    take no part, and vectors of different dimension do not meet. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the
    smaller ``vec_id``; fewer than k rows if there are fewer vectors. Rows with
    equal ids count as one, whose score is the best among them.

    Vectors are packed into blocks with the range of every component. Bands of
    packs meet groups of queries on a grid, so that the work of a task is
    bounded however many there are of either. A query scores a pack's blocks
    by falling upper bound, and stops when no block can reach its k-th.
    """
    packs = vectors.where("vector is not null").select("vec_id", "vector").mapInArrow(_packed, PACK_SCHEMA)
    packs = stored(packs, "vector-packs")
    wanted = queries.where("vector is not null").select("vec_id", "vector")
    groups, count = wanted.count() // QUERIES + 1, packs.count()
    bands = min(count + 1, FEWEST_BANDS + count // BAND)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    asked = (
        wanted.groupBy(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(groups)).alias("group"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
        .withColumn("band", every(bands))
    )
    meeting = packs.withColumn("band", F.pmod(F.xxhash64("ids"), F.lit(bands))).withColumn("group", every(groups))
    # Merged, since a broadcast would take all copies of one side through the driver. A cell of the
    # grid takes long for its size, so tasks are not merged by size.
    cell, tasks = ["band", "group"], min(2 * bands * groups, 4096)
    pairs = meeting.repartition(tasks, *cell).hint("merge").join(asked.repartition(tasks, *cell), cell)
    found = pairs.select(*packs.columns, "queries").mapInArrow(partial(_search, k=k), FOUND_SCHEMA)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """The most similar vectors for every embedding whose id is divisible by ``every``, among all others."""
    table = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))
    vectors = table.select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0), k)
