"""Groups of similar items, found through shared keys without listing all pairs of a key."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncframe.llm.storage import stored
from syncframe.operators.components import connected_components

#: Tells which of the given positions are similar to one position.
Similar = Callable[[int, np.ndarray], np.ndarray]

#: Members of one key that are compared in one piece; larger keys are cut into a grid of pieces.
PIECE = 2048


def shared_keys(members: DataFrame) -> DataFrame:
    """Keep the (key, id) rows whose key has at least two ids, with the key's smallest id as ``hub``."""
    by_key = Window.partitionBy("key").orderBy("id")
    following = F.lead("id").over(by_key)
    hub = F.first("id").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        members.select("key", "id", hub.alias("hub"), following.alias("following"))
        .where((F.col("id") != F.col("hub")) | (F.col("following") != F.col("id")))
        .select("key", "id", "hub")
    )


def link_groups(buckets: DataFrame, measured: DataFrame, prepare: Callable[[list[bytes]], Similar]) -> DataFrame:
    """Connected components under an exact similarity, over (key, id, hub) rows of :func:`shared_keys`.

    Two similar ids must share a key. ``measured`` has one row for each
    distinct (hub, id) of the buckets, the hubs themselves included: whether
    the two are ``similar``, and a ``payload`` from which ids of one hub can be
    compared with each other. ``prepare`` takes payloads of one hub and returns
    a function that tells which of some positions are similar to a given one.

    The hubs' links join most of a large group with one pair per member. Only
    keys whose ids still lie in different components are looked at again. Their
    ids are compared inside the task, and just the links that join components
    leave it: at most one per id, however large the group. Returns
    (node, root) like :func:`connected_components`.
    """
    links = measured.where("similar").select("hub", "id")
    roots = connected_components(links)
    labelled = buckets.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "hub", "id", F.coalesce("root", "id").alias("root")
    )
    split = (
        labelled.groupBy("key")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"))
        .where(F.col("low") != F.col("high"))
        .select("key", F.ceil(F.col("n") / PIECE).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pieces = (
        labelled.distinct()
        .join(split, "key")
        .join(measured.select("hub", "id", "payload"), ["hub", "id"])
        .select("key", "id", "root", "payload", block.alias("block"), other.alias("other"))
        .select("key", "id", "root", "payload", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"))
    )
    columns = ["key", "p", "q"]

    def join_components(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for piece in _runs(frames, columns):
            ids, labels = piece["id"].to_numpy(), piece["root"].to_numpy().copy()
            similar = prepare(list(piece["payload"]))
            for i in range(len(ids) - 1):
                others = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
                if len(others):
                    for j in others[similar(i, others)]:
                        if labels[j] != labels[i]:
                            found.append((ids[i], ids[j]))
                            labels[labels == labels[j]] = labels[i]
        yield pd.DataFrame(found, columns=["hub", "id"], dtype="int64")

    laid = pieces.repartition(*columns).sortWithinPartitions(*columns)
    more = stored(laid.mapInPandas(join_components, "hub bigint, id bigint"), "links")
    if more.isEmpty():
        return roots
    return connected_components(roots.select("root", "node").union(more))


def _runs(frames: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Split sorted frames into runs of equal ``columns``, also across frames."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        keys = frame[columns].to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
        for start, stop in zip(cuts, cuts[1:]):
            yield frame.iloc[start:stop]
        rest = frame.iloc[cuts[-1] :]
    if rest is not None and len(rest):
        yield rest
