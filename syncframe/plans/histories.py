"""Histories of planning feeds: every state that a row has had, and the dates between which it held.

A feed is seen as it stood on each date on which it was pulled. A state lasts
over consecutive dates on which the row is there and equal in all columns but
its update times. The table of a feed is extended by later pulls; only states
that still hold are looked at again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncframe.operators.dedup import VERSION_CANDIDATES, top_one, version_column
from syncframe.plans.planning import source_columns, with_pull_start
from syncframe.sinks.tables import TableStore

DATES = "_history_dates"
SPAN = ("valid_from", "valid_to", "deleted")


def dated_states(landed: DataFrame, key: str = "id") -> DataFrame:
    """One row per pull date and key: the latest pull's highest version, under ``feed_date``."""
    rows = with_pull_start(landed.where(F.col(key).isNotNull())).withColumn("feed_date", F.to_date("pull_start"))
    version = version_column(landed.columns, key)
    order = [F.col(c).desc_nulls_last() for c in ("pull_start", "pull_id", version, "page", "pos")]
    columns = [c for c in source_columns(landed) if c not in VERSION_CANDIDATES]
    return top_one(rows, ["feed_date", key], order).select("feed_date", *columns)


def extend_history(store: TableStore, name: str, landed: DataFrame, key: str = "id") -> DataFrame:
    """Add the pull dates that the feed's stored history lacks, and return the history."""
    table = f"{name}_history"
    known = store.read(DATES).where(F.col("feed") == name) if store.exists(DATES) else None
    last = known.agg(F.max("feed_date")).first()[0] if known is not None else None
    states = dated_states(landed, key)
    if last is not None:
        states = states.where(F.col("feed_date") > F.lit(last))
    # The schedule of pulls, a short list.
    starts = with_pull_start(landed.select("pull_id", "pulled_at")).select(F.to_date("pull_start").alias("d")).distinct().collect()
    dates = sorted(r["d"] for r in starts if last is None or r["d"] > last)
    if not dates:
        return store.read(table)
    listed = F.array(*[F.lit(d) for d in dates])
    columns = [c for c in states.columns if c != "feed_date"]
    rows = states.withColumns({"at": F.array_position(listed, F.col("feed_date")), "since": F.col("feed_date")}).drop("feed_date")
    over = None
    if store.exists(table):
        held = store.read(table)
        over = held.where("valid_to is not null")
        # What still held stands before the first new date.
        still = held.where("valid_to is null").withColumns({"at": F.lit(0).cast("bigint"), "since": F.col("valid_from")}).drop(*SPAN)
        rows = rows.unionByName(still, allowMissingColumns=True)
        columns = [c for c in rows.columns if c not in ("at", "since")]

    by_date = Window.partitionBy(key).orderBy("at")
    state = F.struct(*columns)
    goes_on = (F.lag("at").over(by_date) == F.col("at") - 1) & F.lag(state).over(by_date).eqNullSafe(state)
    numbered = rows.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    stretches = numbered.withColumn("stretch", F.sum("starts").over(by_date))
    ended = stretches.withColumn("end", F.max("at").over(Window.partitionBy(key, "stretch"))).where("starts = 1")
    following = F.lead("at").over(by_date)
    valid_to = F.get(listed, F.col("end").cast("int"))
    history = ended.select(
        *columns, F.col("since").alias("valid_from"), valid_to.alias("valid_to"),
        (valid_to.isNotNull() & ~F.coalesce(following == F.col("end") + 1, F.lit(False))).alias("deleted"),
    )
    if over is not None:
        history = over.unionByName(history, allowMissingColumns=True)
    written = store.write(table, history)
    more = store.spark.createDataFrame([(name, d) for d in dates], "feed string, feed_date date")
    store.write(DATES, more if not store.exists(DATES) else store.read(DATES).unionByName(more))
    return written
