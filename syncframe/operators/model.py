"""A billable-flag model learned with grouped aggregates.

The flag is mostly a property of the project (client work is billed,
internal work is not), with the client and the user as weaker signals. The
model is the majority flag per project, backed off to the client, then the
user, then the overall majority when a key was not seen in training. Each
level is one grouped aggregate over the training rows, and prediction is a
left join per level, so training and scoring scale with the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ("projectName", "clientName", "userId")


def train(examples: DataFrame, label: str = "billable", levels: tuple[str, ...] = LEVELS) -> dict[str, DataFrame]:
    """Per level, the share of true labels per key; '*' holds the overall share."""
    model = {}
    y = F.col(label).cast("double")
    for lvl in levels:
        model[lvl] = examples.where(F.col(lvl).isNotNull()).groupBy(lvl).agg(
            F.avg(y).alias(f"_p_{lvl}"), F.count(F.lit(1)).alias(f"_n_{lvl}")
        )
    model["*"] = examples.agg(F.avg(y).alias("_p_all"))
    return model


def score(rows: DataFrame, model: dict[str, DataFrame], levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Rows with ``predicted`` set by the most specific level that saw their key."""
    out = rows
    for lvl in levels:
        out = out.join(model[lvl], lvl, "left")
    overall = model["*"].select(F.col("_p_all")).scalar()
    p = F.coalesce(*[F.col(f"_p_{lvl}") for lvl in levels], overall)
    return out.withColumn("predicted", p >= F.lit(0.5))
