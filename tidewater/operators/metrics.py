"""Grouped metrics: top-N per group, shares of a total, frequent values, quantiles.

Every operator here is a partial-then-final aggregation or a window with a
per-partition limit, so a group holding a large share of the rows is reduced
on the map side before the shuffle and never gathered into one task.
Totals are scalar subqueries, computed once by Spark and never collected by
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: str, order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every ``group`` by ``order``, numbered 1..n without gaps.

    ``order`` must be total (end with a unique column) for a repeatable
    result. Spark plans a partial group limit on the map side, so each task
    ships at most ``n`` rows per group to the shuffle.
    """
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= n)


def count_with_share(df: DataFrame, group: Column | str, name: str,
                     count_col: str = "repo_count", share_col: str = "share") -> DataFrame:
    """Rows per group and the group's share of all rows.

    The total is a scalar subquery that adds up the groups' counts, so the
    input is read once; no cross join.
    """
    grouped = df.groupBy(F.col(group).alias(name) if isinstance(group, str) else group.alias(name))
    counts = grouped.agg(F.count(F.lit(1)).alias(count_col))
    total = counts.select(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, F.col(count_col) / total)


def frequent_values(df: DataFrame, value: str, min_share: float, name: str = "value",
                    count_col: str = "approx_count") -> DataFrame:
    """Values occurring in at least ``min_share`` of the rows, with their counts.

    Counting is a partial aggregation: each map task sends one row per
    distinct value it saw, so even a value carried by a third of all rows
    costs one shuffled row per task. The counts are therefore exact; the
    threshold is a scalar subquery over these counts.
    """
    counts = df.groupBy(F.col(value).alias(name)).agg(F.count(F.lit(1)).alias(count_col))
    total = counts.select(F.sum(count_col)).scalar()
    return counts.filter(F.col(count_col) >= F.lit(min_share) * total)


def approx_distinct(df: DataFrame, group: Column, name: str, key: str, out: str,
                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``key`` per group (relative sd ``rsd``).

    Each task keeps one sketch per group; sketches, not keys, are shuffled.
    """
    return df.groupBy(group.alias(name)).agg(
        F.approx_count_distinct(key, rsd).cast("bigint").alias(out)
    )


def approx_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: non-NULL count ``n`` and approximate quantiles of ``value``.

    Greenwald-Khanna summaries merged across tasks; the rank error is at most
    ``n / accuracy``. Groups without values get NULL quantiles.
    """
    qs = F.percentile_approx(value, list(probs), accuracy)
    agg = df.groupBy(group).agg(F.count(value).alias("n"), qs.alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
