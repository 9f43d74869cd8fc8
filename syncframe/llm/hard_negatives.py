"""Hard negatives for contrastive training: other-label vectors that score just below an anchor's positives."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncframe.llm.storage import stored
from syncframe.llm.vector_search import integer_vector

#: Vectors of one pack and anchors of one group; each pack meets each group once.
PACK, ANCHORS = 4096, 8192
#: Packs that share one copy of a group of anchors, where there are enough of them to keep all tasks busy.
BAND, FEWEST_BANDS = 16, 64
#: Dimensions that are read between two looks at the candidates.
STEP = 8

#: Tells from the least and the highest score that each candidate can still reach which ones to keep.
Narrow = Callable[[np.ndarray, np.ndarray], np.ndarray]


def vertical_scan(columns: np.ndarray, query: np.ndarray, candidates: np.ndarray, narrow: Narrow):
    """Positions and exact inner products of the candidates that ``narrow`` leaves.

    ``columns`` has a row for each dimension, ``candidates`` a bit for each vector.
    Dimensions are read in the falling order of the query's magnitudes. What
    the unread ones can add at least and at most follows from their ranges.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    ends = query[:, None] * np.stack([columns.min(axis=1), columns.max(axis=1)], axis=1)
    least, most = (np.append(np.cumsum(side[order][::-1])[::-1], 0) for side in (ends.min(axis=1), ends.max(axis=1)))
    candidates = candidates.copy()
    at = np.flatnonzero(candidates)
    scores = np.zeros(len(at), columns.dtype)
    for begin in range(0, len(order), STEP):
        read = order[begin : begin + STEP]
        scores = scores + query[read] @ columns[np.ix_(read, at)]
        done = begin + len(read)
        keep = narrow(scores + least[done], scores + most[done])
        candidates[at[~keep]] = False
        at, scores = np.flatnonzero(candidates), scores[keep]
        if not len(at):
            break
    return at, scores


def _could_be_best(k: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    if len(least) <= k:
        return np.ones(len(least), bool)
    return most >= np.partition(least, -k)[-k]


def _could_be_best_within(bands: list[tuple[int, int]], k: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    keep = np.zeros(len(least), bool)
    for low, high in bands:
        inside = (most >= low) & (least <= high)
        sure = least[(least >= low) & (most <= high)]
        if len(sure) > k:
            inside &= most >= np.partition(sure, -k)[-k]
        keep |= inside
    return keep


def _packed(rows: pa.Table) -> pa.Table:
    """Lay the vectors of one slot out by dimension, apart for each length."""
    slot, lists = rows.column("slot")[0].as_py(), rows.column("vector").combine_chunks()
    sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    ids, labels = (rows.column(c).to_numpy().astype(np.int64) for c in ("vec_id", "label"))
    packs = []
    for dims in np.unique(sizes[sizes > 0]):
        own = np.flatnonzero(sizes == dims)
        columns = values[starts[own] + np.arange(dims)[:, None]]
        packs.append((slot, int(dims), ids[own].tobytes(), labels[own].tobytes(), columns.tobytes()))
    return pa.Table.from_pylist([dict(zip(PACKS.names, p)) for p in packs], PACKS)


PACKS = pa.schema([("slot", pa.int64()), ("dims", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()), ("columns", pa.binary())])
FOUND = "anchor_id bigint, positive_score bigint, vec_id bigint, score bigint"


def _meet(batches: Iterator[pa.RecordBatch], k: int, shares: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
    """The k best vectors of a pack for each anchor: of its own label, or of other labels in its score bands."""
    for batch in batches:
        for pack in range(batch.num_rows):
            dims, anchors = batch.column("dims")[pack].as_py(), batch.column("anchors")[pack].as_py()
            ids, labels, columns = (
                np.frombuffer(batch.column(c)[pack].as_buffer(), np.int64) for c in ("ids", "labels", "columns")
            )
            columns = columns.reshape(dims, len(ids))
            anchors = [a for a in anchors if len(a["vector"]) == dims]
            highest = max((abs(x) for a in anchors for x in a["vector"]), default=0)
            # Doubles add integers exactly up to 2 ** 53, and faster.
            kind = np.float64 if float(np.abs(columns).max()) * highest * dims < 2.0**52 else np.int64
            columns, found = columns.astype(kind), []
            for a in anchors:
                query, same = np.array(a["vector"], kind), labels == a["label"]
                if shares is None:
                    at, scores = vertical_scan(columns, query, same & (ids != a["vec_id"]), partial(_could_be_best, k))
                    parts = [(None, np.ones(len(at), bool))]
                else:
                    bands = [(-(-shares[0] * s // 100), shares[1] * s // 100) for s in a["scores"]]
                    at, scores = vertical_scan(columns, query, ~same, partial(_could_be_best_within, bands, k))
                    parts = [(s, (scores >= low) & (scores <= high)) for s, (low, high) in zip(a["scores"], bands)]
                for positive_score, inside in parts:
                    own, reached = ids[at[inside]], scores[inside].astype(np.int64)
                    best = np.lexsort((own, -reached))[:k]
                    found += [(a["vec_id"], positive_score, int(i), int(s)) for i, s in zip(own[best], reached[best])]
            columns_out = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns_out], names=["anchor_id", "positive_score", "vec_id", "score"]
            )


def _best_in_packs(packs: DataFrame, anchors: DataFrame, slots: int, k: int, shares: tuple[int, int] | None) -> DataFrame:
    """Let every pack meet every group of anchors, on a grid of tasks.

    Both sides are copied for the grid, so they are shuffled whatever their size
    was before: as a broadcast, all copies would pass through the driver.
    """
    groups, bands = anchors.count() // ANCHORS + 1, min(slots, FEWEST_BANDS + slots // BAND)
    grouped = anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("part")).agg(
        F.collect_list(F.struct(*anchors.columns)).alias("anchors")
    )

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    cell = ["band", "part"]
    # A cell takes long for its size, so tasks are not merged by size.
    tasks = min(2 * bands * groups, 4096)
    copies = packs.withColumn("band", F.col("slot") % bands).withColumn("part", each(groups)).repartition(tasks, *cell)
    pairs = copies.hint("merge").join(grouped.withColumn("band", each(bands)).repartition(tasks, *cell), cell)
    return pairs.select("dims", "ids", "labels", "columns", "anchors").mapInArrow(partial(_meet, k=k, shares=shares), FOUND)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, shares: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor and each of its best positives, the best other-label vectors in a band below the positive's score.

    ``vectors`` has ``vec_id``, ``label`` (integers) and ``vector`` (array of
    bigint); ``anchors`` has the ``vec_id`` of those to mine for. Scores are
    inner products, ties go to the smaller id. An anchor's positives are its
    best other vectors of the same label. A negative's score lies between the
    two ``shares``, in percent, of the positive's score.

    Rows with a null take no part, nor do anchors without a vector. Of several
    rows with one ``vec_id`` the one with the smallest label, then vector,
    counts. Vectors of different length do not meet.
    """
    usable = vectors.where("vec_id is not null and label is not null and vector is not null")
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    one = stored(one, "labelled-vectors")
    slots = one.count() // PACK + 1
    packs = one.withColumn("slot", F.pmod(F.xxhash64("vec_id"), F.lit(slots))).groupBy("slot").applyInArrow(
        _packed, "slot bigint, dims int, ids binary, labels binary, columns binary"
    )
    packs = stored(packs, "vector-columns")
    asked = one.join(anchors.select("vec_id"), "vec_id", "left_semi")

    def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    near = ranked(_best_in_packs(packs, asked, slots, positives, None), ["anchor_id"], positives)
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    bands = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    below = ranked(
        _best_in_packs(packs, asked.join(bands, "vec_id"), slots, negatives, shares), ["anchor_id", "positive_score"], negatives
    )
    return near.join(below, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """Hard negatives for every embedding whose id is divisible by ``every``, among all others.

    The label of each seventh id is moved on by one, so that some labels are
    wrong as they are in practice.
    """
    table = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table.select("vec_id", label.alias("label"), integer_vector(F.col("embedding"), 256).alias("vector"))
    return hard_negatives(vectors, table.where(F.col("vec_id") % every == 0))
