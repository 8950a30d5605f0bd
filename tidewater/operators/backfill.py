"""Current versions as of past instants, from the commit history of loads.

A version becomes visible when its load commits (the ledger's
``inserted_at``). The current version of a key at instant ``D`` is the best
version, in upsert order, among those committed by ``D``. Rather than
re-running the upsert once per instant, each key's commits are scanned once:

1. each (key, commit) pair keeps its best version (a partial aggregation, so
   a key with very many versions is reduced on the map side);
2. a running minimum over the key's commits gives the version current from
   each commit until the next one: an interval ``[commit, next_commit)``;
3. each interval is expanded to the instants of interest it covers.

The expansion is bounded by the number of instants asked for, and intervals
that end before the first instant are dropped before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import load_number
from tidewater.functions.numbers import LOAD_NUMBER_TYPE
from tidewater.functions.times import utc_literal

LONG_MAX = 2**63 - 1
# Greater than any negated load number: versions without one sort last.
LOAD_SENTINEL = "9" * 28


def upsert_rank_key(cursor: str = "updated_at", load_col: str = "_load_id",
                    row_id: str = "_row_id") -> Column:
    """A struct whose ascending order is the upsert order, best version first.

    Greatest cursor first (NULL last), then greatest load number, then the
    smallest row id; ``min`` of it picks the version an upsert keeps.
    """
    neg_cursor = F.coalesce(-F.unix_micros(F.col(cursor)), F.lit(LONG_MAX))
    neg_load = F.coalesce(-load_number(load_col), F.lit(LOAD_SENTINEL).cast(LOAD_NUMBER_TYPE))
    return F.struct(neg_cursor.alias("c"), neg_load.alias("l"), F.col(row_id).alias("r"))


def current_intervals(rows: DataFrame, payload: list[str], key: str = "id",
                      commit: str = "committed_at") -> DataFrame:
    """Per key: ``(commit, next_commit, v)`` where ``v`` is the version current
    from ``commit`` until ``next_commit`` (NULL: still current).

    ``v`` is a struct of the ``payload`` columns of that version.
    """
    best = F.min(F.struct(upsert_rank_key().alias("k"), F.struct(*payload).alias("v")))
    per_commit = rows.groupBy(key, commit).agg(best.alias("b"))
    so_far = Window.partitionBy(key).orderBy(commit).rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy(key).orderBy(commit)
    return per_commit.select(
        key,
        commit,
        F.lead(commit).over(nxt).alias("next_commit"),
        F.min("b").over(so_far)["v"].alias("v"),
    )


def expand_to_instants(intervals: DataFrame, first: dt.datetime, last: dt.datetime,
                       commit: str = "committed_at", out: str = "as_of") -> DataFrame:
    """One row per interval and midnight ``D`` in ``[first, last]`` it covers.

    ``D`` is covered when ``commit <= D < next_commit``.
    """
    lo = utc_literal(first)
    hi = utc_literal(last)
    live = intervals.filter(
        (F.col(commit) <= hi) & (F.col("next_commit").isNull() | (F.col("next_commit") > lo))
    )
    start = F.greatest(F.to_date(commit), F.to_date(lo))
    end = F.least(F.to_date(F.coalesce("next_commit", hi)), F.to_date(hi))
    days = live.withColumn("_d", F.explode(F.sequence(start, end)))
    instant = F.col("_d").cast("timestamp")
    covered = (instant >= F.col(commit)) & (
        F.col("next_commit").isNull() | (instant < F.col("next_commit"))
    ) & (instant >= lo) & (instant <= hi)
    return days.filter(covered).withColumn(out, instant).drop("_d")
