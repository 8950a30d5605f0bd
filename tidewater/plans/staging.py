"""Queries over the raw and staging layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.raw import align_by_name, committed, once_per_row_id, with_source_table
from tidewater.operators.topics import topic_lists
from tidewater.operators.upsert import latest_per_key
from tidewater.plans.jobs import SKIPPED, run_staging, staging_path
from tidewater.plans.repos import lake, raw_rows, staged_append_rows, staged_rows
from tidewater.session import fresh_dir


def _staging_query(spark: SparkSession, folder, mode: str, out_root: str | None) -> DataFrame:
    lk = lake(spark, folder)
    out_root = out_root or fresh_dir(spark, f"staging-{mode}")
    result = run_staging(lk, out_root, mode=mode)
    if result.status == SKIPPED:
        # Nothing to stage: the previous staged table (if any) stays as it is.
        try:
            return spark.read.parquet(staging_path(out_root))
        except Exception:
            return (staged_rows if mode == "upsert" else staged_append_rows)(spark, lk)
    return spark.read.parquet(staging_path(out_root))


def stage_repos(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Build and overwrite the staged table (current version per repository).

    Returns the staged table as written under ``out_root`` (a fresh working
    folder when not given).
    """
    return _staging_query(spark, folder, "upsert", out_root)


def stage_repos_append(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Build and overwrite the staged table in append mode (every version)."""
    return _staging_query(spark, folder, "append", out_root)


def union_raw_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw tables as one, aligned by name, 32-bit counts widened.

    No ledger filter and no deduplication: every landed row appears.
    """
    lk = lake(spark, folder)
    return align_by_name(lk.raw_repos, lk.raw_repos_early)


def committed_rows_only(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rows readers may see: committed loads only, one per row id."""
    lk = lake(spark, folder)
    cols = ["_row_id", "_load_id", "id", "updated_at", "source_table"]
    tagged = with_source_table(lk.raw_repos.select(cols[:-1]), "raw_repos").unionByName(
        with_source_table(lk.raw_repos_early.select(cols[:-1]), "raw_repos_early")
    )
    return once_per_row_id(committed(tagged, lk.load_ledger)).select(cols)


def upsert_latest_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """The current row per repository with that version's own topic list.

    Topics are looked up by the surviving row id only, so an upserted parent
    carries exactly its new list and an older version's topics never leak in.
    """
    lk = lake(spark, folder)
    current = latest_per_key(raw_rows(spark, lk, dedupe=False)).select(
        "id", "_row_id", "_load_id", "updated_at"
    )
    return topic_lists(current, lk.raw_repo_topics).select(
        "id", "_row_id", "_load_id", "updated_at", "topics"
    )
