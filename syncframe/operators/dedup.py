"""Deduplication: keep the first arrival or the latest version per key.

Both reductions are ``row_number() == 1`` over a window partitioned by the key.
Spark plans a partial ``WindowGroupLimit`` before the shuffle, so each map
task forwards at most one row per key: a hot key (all entries without an id
share ``''``) reaches the reducer as one row per map task, not as a third of
the table. The order always ends in a unique tiebreak, so the survivor never
depends on how the data is split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncframe.session import broadcast_if_small, stored

VERSION_CANDIDATES = ("updatedAt", "updated_at")


def top_one(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def split_repeats(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key occurs once, and those whose key repeats; NULLs count as equal.

    Where few rows repeat, only these need a shuffle to choose among them.
    Which keys repeat is found from the keys alone and counted, so that few of
    them are broadcast. ``df`` is read several times.
    """
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        *[F.col(c).alias(f"_{i}") for i, c in enumerate(keys)]
    )
    repeated = broadcast_if_small(repeated, "repeated-keys")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(keys)])
    return df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first arrival of each key, arrival given by ascending ``order`` columns."""
    return top_one(df, keys, [F.col(c).asc() for c in order])


def version_column(columns: Sequence[str], key: str = "id") -> str:
    """The version used to pick the latest row: ``updatedAt``, else ``updated_at``, else the key."""
    for name in VERSION_CANDIDATES:
        if name in columns:
            return name
    return key


def dedup_keep_latest(
    df: DataFrame,
    key: str,
    version: str | None = None,
    tiebreak: Sequence[str] = ("pulled_at", "pull_id", "page", "pos"),
    keep_null_keys: bool = False,
) -> DataFrame:
    """One row per non-null key, highest version first.

    NULL versions sort below every value; ties go to the later arrival under
    ``tiebreak`` (descending). Rows with a NULL key are dropped unless
    ``keep_null_keys`` is set, in which case they pass through untouched.
    """
    version = version or version_column(df.columns, key)
    order = [F.col(version).desc_nulls_last(), *[F.col(c).desc() for c in tiebreak]]
    keyed = df.where(F.col(key).isNotNull())
    kept = top_one(keyed, [key], order)
    if keep_null_keys:
        kept = kept.unionByName(df.where(F.col(key).isNull()))
    return kept


def row_places() -> list[Column]:
    """Where a row of a table read from Parquet files lies: its file, and a bit for it among the bits of a block."""
    at = F.col("_metadata.row_index")
    return [F.col("_metadata.file_path").alias("_file"), F.bitmap_bucket_number(at).alias("_block"), F.bitmap_bit_position(at).alias("_bit")]


def rows_at(table: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of a table read from Parquet files that lie at ``places`` (see :func:`row_places`).

    So rows can be chosen by a few columns, and the others need no shuffle. The
    places are stored as one bit for each row of a file and broadcast: a
    billion rows take 125 MB.
    """
    marks = stored(places.groupBy("_file", "_block").agg(F.bitmap_construct_agg("_bit").alias("_marks")), "marked-rows")
    byte = F.conv(F.hex(F.substring("_marks", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = table.select("*", *row_places()).join(F.broadcast(marks), ["_file", "_block"])
    return found.where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).select(*table.columns)


def duplicate_positions(df: DataFrame, group: Sequence[str], key: str, index: str) -> DataFrame:
    """One row per repeat of a key within a group: its first index and the repeat's index.

    ``index`` numbers the rows of a group in arrival order. The first index of
    each key is a grouped minimum (partial aggregation), joined back on the
    group and key.
    """
    first = df.groupBy(*group, key).agg(F.min(index).alias("first_index"))
    return (
        df.join(first, [*group, key])
        .where(F.col(index) > F.col("first_index"))
        .select(*group, key, "first_index", F.col(index).alias("duplicate_index"))
    )


def duplicate_stats(df: DataFrame, key: Column | str) -> DataFrame:
    """Rows, distinct keys, surplus rows and duplication factor over non-null keys."""
    k = F.col(key) if isinstance(key, str) else key
    agg = df.select(k.alias("_k")).agg(
        F.count("_k").alias("key_rows"), F.count_distinct("_k").alias("distinct_keys")
    )
    return agg.select(
        "key_rows",
        "distinct_keys",
        (F.col("key_rows") - F.col("distinct_keys")).alias("surplus"),
        F.try_divide(F.col("key_rows").cast("double"), F.nullif(F.col("distinct_keys"), F.lit(0))).alias("factor"),
    )
