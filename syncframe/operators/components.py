"""Connected components of any graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where(F.col("node") != F.col("root")).distinct()


def _toward_minimum(pairs: DataFrame) -> DataFrame:
    """Attach to every (node, other) pair the smallest ``other`` of that node.

    The minimum is a grouped aggregate joined back, so a node with very many
    links is combined before the shuffle and its join can be split.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds two columns of one orderable type, read as undirected
    links; nulls and self-links are ignored. The result has ``node`` and
    ``root``, one row for each node that has a link to another node. Nodes
    without links are absent: they are their own component.

    Every pass rewires nodes first to the smallest neighbour of their larger
    neighbours, then of their smaller ones. Distances shrink by a factor each
    time, so passes grow with the logarithm of the longest chain. The loop
    ends only when a pass changes nothing. Each pass is checkpointed.
    """
    a, b = links.columns[:2]
    current = _distinct_links(
        links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
            F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
        )
    ).checkpoint(eager=True)
    seen = _fingerprint(current)
    while seen[0]:
        both = current.select("node", F.col("root").alias("other")).unionByName(
            current.select(F.col("root").alias("node"), F.col("node").alias("other"))
        )
        large = _distinct_links(
            _toward_minimum(both)
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.least("node", "least").alias("root"))
        )
        small = _toward_minimum(large.select("node", F.col("root").alias("other")))
        current = _distinct_links(
            small.select("node", F.col("least").alias("root")).unionByName(
                small.select(F.col("other").alias("node"), F.col("least").alias("root"))
            )
        ).checkpoint(eager=True)
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    return current


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free hash sums that tell whether a pass changed the links."""
    wide = "decimal(38,0)"
    return tuple(
        links.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("node", "root").cast(wide)),
            F.sum(F.xxhash64("root", "node").cast(wide)),
        ).first()
    )
