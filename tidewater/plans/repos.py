"""The repository lake's shared row sets, built from a folder of tables.

Most queries start from the same three row sets: committed raw rows, the
current version per repository, and the staged table. They are defined once
here so every query applies exactly the same rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.marts import DEFAULT_LOOKBACK_DAYS, lookback

from tidewater.operators.raw import committed, committed_raw
from tidewater.operators.staging import stage
from tidewater.operators.upsert import latest_per_key
from tidewater.sources.tables import Lake


def lake(spark: SparkSession, folder) -> Lake:
    return folder if isinstance(folder, Lake) else Lake(spark, folder)


def raw_rows(spark: SparkSession, folder, dedupe: bool = True) -> DataFrame:
    """Committed rows of both raw tables aligned by name, one per row id."""
    lk = lake(spark, folder)
    return committed_raw(lk.raw_repos, lk.raw_repos_early, lk.load_ledger, dedupe=dedupe)


def current_rows(spark: SparkSession, folder) -> DataFrame:
    """The current raw version of every repository id (all raw columns)."""
    return latest_per_key(raw_rows(spark, folder, dedupe=False))


def staged_rows(spark: SparkSession, folder) -> DataFrame:
    """The staged table in upsert mode: current versions, renamed and cast."""
    return stage(current_rows(spark, folder))


def staged_append_rows(spark: SparkSession, folder) -> DataFrame:
    """The staged table in append mode: every committed version."""
    return stage(raw_rows(spark, folder))


def recent_raw_rows(spark: SparkSession, folder, as_of: dt.datetime,
                    lookback_days: int = DEFAULT_LOOKBACK_DAYS, dedupe: bool = True) -> DataFrame:
    """Committed raw rows updated on or after ``as_of - lookback_days``.

    The cutoff is a plain column predicate, so both raw scans receive it as
    a pushed filter and skip row groups of older versions.
    """
    return lookback(raw_rows(spark, folder, dedupe=dedupe), as_of, lookback_days)


def staged_window_rows(spark: SparkSession, folder, as_of: dt.datetime,
                       lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The staged rows in the lookback window, reading only recent versions.

    Equal to filtering the staged table: a repository's current version has
    its greatest ``updated_at``, so a repository is in the window exactly
    when its current version is among its rows at or after the cutoff, and
    the upsert over those rows picks the same version.
    """
    return stage(latest_per_key(recent_raw_rows(spark, folder, as_of, lookback_days, False)))


def staged_append_window_rows(spark: SparkSession, folder, as_of: dt.datetime,
                              lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Append-mode staged rows in the lookback window (every recent version)."""
    return stage(recent_raw_rows(spark, folder, as_of, lookback_days, True))


def committed_state(lk: Lake) -> DataFrame:
    """Cursor state rows of committed loads only."""
    return committed(lk.cursor_state, lk.load_ledger, load_col="load_id")
