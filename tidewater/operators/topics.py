"""Topic lists: the ``raw_repo_topics`` child table and its parents.

Each parent row's list is stored as child rows ``(value, _parent_id,
_list_idx, _row_id)``. Rebuilding lists joins the parents to their child rows
and groups them by parent; lists are bounded by the API's topic limit, so
collecting one list per parent never gathers an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_lists(parents: DataFrame, topics: DataFrame, row_id: str = "_row_id") -> DataFrame:
    """Add ``topics`` (``[]`` when none) to ``parents`` by their row id.

    ``parents`` has one row per row id. Orphan child rows, whose parent is not
    among them, are dropped by the join, and copies of a child row count once.
    The join has dealt the rows by parent, so grouping them needs no second
    shuffle.
    """
    child = F.struct("_list_idx", F.col("_row_id").alias("child_id"), "value")
    children = topics.select(F.col("_parent_id").alias(row_id), child.alias("_child"))
    grouped = parents.select(row_id, F.struct(*parents.columns).alias("_parent")).join(children, row_id, "left").groupBy(row_id).agg(
        F.first("_parent").alias("_parent"), F.array_sort(F.collect_set("_child")).alias("_children")
    )
    return grouped.select("_parent.*", F.col("_children")["value"].alias("topics"))
