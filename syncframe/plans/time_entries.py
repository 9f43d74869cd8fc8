"""Time-entry plans: staged rows per pull and the current target in one pass.

A pull is one UTC calendar date of ``pulled_at``. Within a pull the first row
per entry id in arrival order ``(pulled_at, pull_id, page, pos)`` is staged.
Applying the pulls oldest first as upserts leaves, for every entry id, the
staged row of the latest pull that held it. ``current_entries`` computes that
final state directly with one window over all pulls; the replayed sync in
``syncframe.plans.sync`` produces the same table through real upserts.

Linking to planning people and projects uses lookups built from the planning
rows pulled on the same date. The winning row is chosen before linking, so
the two lookup joins run over current rows only, not over every landing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.operators.dedup import top_one
from syncframe.operators.entries import FLAT_COLUMNS, flatten_entries, link_entries
from syncframe.operators.lookup import build_person_lookup, build_project_lookup
from syncframe.session import broadcast_if_small
from syncframe.sources.landed import pull_date

ARRIVAL = ("pulled_at", "pull_id", "page", "pos")
CARRY = ("pull_date", *ARRIVAL)


def with_pull_date(df: DataFrame) -> DataFrame:
    return df.withColumn("pull_date", pull_date("pulled_at"))


def dated_lookups(people: DataFrame, projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Person and project lookups, one per pull date, built in one aggregate each."""
    return (
        build_person_lookup(with_pull_date(people), by=("pull_date",)),
        build_project_lookup(with_pull_date(projects), by=("pull_date",)),
    )


def measured_lookups(people: DataFrame, projects: DataFrame) -> list[DataFrame]:
    """:func:`dated_lookups` for a sync: stored and broadcast unless they are large, so that linking shuffles no entries."""
    return [broadcast_if_small(lookup, "lookup") for lookup in dated_lookups(people, projects)]


def flat_with_arrival(raw: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Flat entries carrying their pull date and arrival columns."""
    return flatten_entries(with_pull_date(raw), as_of, keep=CARRY)


def first_per_pull(flat: DataFrame) -> DataFrame:
    """Within each pull date, the first arrival of every entry id ('' is one id)."""
    return top_one(flat, ["pull_date", "entry_id"], [F.col(c).asc() for c in ARRIVAL])


def staged_entries(
    raw: DataFrame, people: DataFrame, projects: DataFrame, as_of: str | _dt.datetime
) -> DataFrame:
    """The rows each pull submits to staging: flattened, first per id, linked."""
    person_lk, project_lk = dated_lookups(people, projects)
    return link_entries(first_per_pull(flat_with_arrival(raw, as_of)), person_lk, project_lk, by=("pull_date",))


def current_entries(
    raw: DataFrame,
    people: DataFrame,
    projects: DataFrame,
    as_of: str | _dt.datetime,
    keep_arrival: bool = False,
) -> DataFrame:
    """The time-entry target after every pull is applied: one row per entry id.

    The row comes from the latest pull date holding the id and, within that
    pull, from its first arrival. ``keep_arrival`` keeps the pull date and
    arrival columns for callers that need to know where a row came from.
    """
    flat = flat_with_arrival(raw, as_of)
    order = [F.col("pull_date").desc(), *[F.col(c).asc() for c in ARRIVAL]]
    winners = top_one(flat, ["entry_id"], order)
    person_lk, project_lk = dated_lookups(people, projects)
    linked = link_entries(winners, person_lk, project_lk, by=("pull_date",))
    return linked if keep_arrival else linked.select(*FLAT_COLUMNS)
