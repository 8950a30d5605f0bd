"""Key-based upsert: one current row per primary key.

A repository id has many versions across loads. The current version is the
one with the greatest ``updated_at``, then the greatest load id read as a
number, then the smallest row id. Later loads therefore replace earlier ones,
and a late row with an older ``updated_at`` never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import load_number


def version_order(
    cursor: str = "updated_at", load_col: str = "_load_id", row_id: str = "_row_id"
) -> list[Column]:
    """Ordering of versions from newest to oldest (NULL cursors last)."""
    return [
        F.col(cursor).desc_nulls_last(),
        load_number(load_col).desc_nulls_last(),
        F.col(row_id).asc_nulls_last(),
    ]


def history_order(
    cursor: str = "updated_at", load_col: str = "_load_id", row_id: str = "_row_id"
) -> list[Column]:
    """Ordering of versions for a history: cursor, load number, row id, ascending.

    Versions sharing a cursor value and a load are ordered by row id, so the
    order is total and repeatable.
    """
    return [
        F.col(cursor).asc_nulls_first(),
        load_number(load_col).asc_nulls_first(),
        F.col(row_id).asc_nulls_first(),
    ]


def latest_per_key(
    df: DataFrame,
    key: str = "id",
    cursor: str = "updated_at",
    load_col: str = "_load_id",
    row_id: str = "_row_id",
) -> DataFrame:
    """Keep the current version of every key.

    ``row_number() == 1`` over a window partitioned by the key. Spark plans a
    partial group limit before the shuffle, so each map task sends at most one
    row per key: a key holding a large share of all rows does not overload the
    task that receives it.
    """
    w = Window.partitionBy(key).orderBy(*version_order(cursor, load_col, row_id))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
