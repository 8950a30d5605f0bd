"""Marts: lookback window, per-language metrics and daily activity.

The lookback keeps rows updated on or after ``as_of - lookback_days``
(inclusive, no upper bound; NULL times drop out). ``as_of`` is passed in and
fixed once per run, so every mart of a run sees the same window.

Means are exact: sums and counts are aggregated as integers and rounded half
away from zero at the end (see ``functions.mean_rounded``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import mean_rounded, utc_date
from tidewater.functions.times import utc_literal

DEFAULT_LOOKBACK_DAYS = 7


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def cutoff_literal(df: DataFrame, col: str, as_of: dt.datetime, lookback_days: int) -> Column:
    """``as_of - lookback_days`` as a literal of ``col``'s own timestamp type.

    A literal of the column's type keeps the comparison a plain column
    predicate, which Parquet scans receive as a pushed filter.
    """
    return utc_literal(as_of - dt.timedelta(days=lookback_days), df.schema[col].dataType.simpleString())


def lookback(
    df: DataFrame,
    as_of: dt.datetime | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    col: str = "updated_at",
) -> DataFrame:
    """Rows with ``col >= as_of - lookback_days``."""
    as_of = as_of or now_utc()
    return df.filter(F.col(col) >= cutoff_literal(df, col, as_of, lookback_days))


def repos_per_language(window_rows: DataFrame) -> DataFrame:
    """Per language: rows, and mean stars and forks to one decimal."""
    return window_rows.groupBy("language").agg(
        F.count("repo_id").alias("repo_count"),
        mean_rounded(F.sum("stars"), F.count("stars"), 1).alias("avg_stars"),
        mean_rounded(F.sum("forks"), F.count("forks"), 1).alias("avg_forks"),
    )


def by_count_desc(mart: DataFrame) -> DataFrame:
    return mart.orderBy(F.col("repo_count").desc(), F.col("language").asc())


def language_totals(window_rows: DataFrame) -> DataFrame:
    """Per language: rows, total stars and total forks (NULL when all NULL)."""
    return window_rows.groupBy("language").agg(
        F.count("repo_id").alias("repo_count"),
        F.sum(F.col("stars").cast("bigint")).alias("total_stars"),
        F.sum(F.col("forks").cast("bigint")).alias("total_forks"),
    )


def daily_counts(window_rows: DataFrame, *keys: str) -> DataFrame:
    """Rows per UTC push date (NULL dates form one group), per ``keys``."""
    return window_rows.groupBy(*keys, utc_date("pushed_at").alias("push_date")).agg(
        F.count("repo_id").alias("push_count")
    )


def trailing_row_mean(daily: DataFrame, *keys: str, rows: int = 7) -> DataFrame:
    """Mean of ``push_count`` over this row and up to ``rows - 1`` before it.

    Rows are ordered by date with NULL first; missing days are not filled, so
    the frame spans rows, not days. Without ``keys`` the window has a single
    partition, which is fine because it runs on one row per date.
    """
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col("push_date").asc_nulls_first())
        .rowsBetween(-(rows - 1), Window.currentRow)
    )
    return daily.withColumn(
        "rolling_7d_avg",
        mean_rounded(F.sum("push_count").over(w), F.count("push_count").over(w), 2),
    )


def trailing_day_mean(daily: DataFrame, *keys: str, days: int = 7) -> DataFrame:
    """Mean of ``push_count`` over the dated rows in ``[date - days + 1, date]``.

    Rows with a NULL date are left out; days without rows do not count.
    """
    dated = daily.filter(F.col("push_date").isNotNull())
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("push_date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return dated.withColumn(
        "rolling_7d_avg",
        mean_rounded(F.sum("push_count").over(w), F.count("push_count").over(w), 2),
    )


def daily_activity(window_rows: DataFrame) -> DataFrame:
    """Rows per push date and their trailing mean over up to seven dated rows."""
    return trailing_row_mean(daily_counts(window_rows)).select(
        "push_date", "push_count", "rolling_7d_avg"
    )


def by_date(mart: DataFrame) -> DataFrame:
    return mart.orderBy(F.col("push_date").asc_nulls_first())
