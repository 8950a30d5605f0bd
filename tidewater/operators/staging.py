"""Staging: the typed, renamed, defaulted table the marts read.

Raw columns are renamed and cast strictly: a star or fork count beyond the
INT range fails the job rather than wrapping. Missing descriptions become the
empty string and missing languages ``'Unknown'``; rows without a name are not
repositories the marts can use and are dropped. Text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import strict_int, utc_wallclock

STAGED_COLUMNS = (
    "repo_id",
    "repo_name",
    "repo_full_name",
    "description",
    "stars",
    "forks",
    "language",
    "created_at",
    "updated_at",
    "pushed_at",
)

UNKNOWN_LANGUAGE = "Unknown"


def default_language(c: str = "language"):
    return F.coalesce(F.col(c), F.lit(UNKNOWN_LANGUAGE))


def stage(raw_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename, cast and default raw repository rows; drop rows without a name.

    ``keep`` names raw columns (such as ``_row_id``) carried through unchanged
    after the staged columns, for callers that join back to child tables.
    """
    return raw_rows.filter(F.col("name").isNotNull()).select(
        F.col("id").cast("bigint").alias("repo_id"),
        F.col("name").cast("string").alias("repo_name"),
        F.col("full_name").cast("string").alias("repo_full_name"),
        F.coalesce(F.col("description").cast("string"), F.lit("")).alias("description"),
        strict_int("stargazers_count").alias("stars"),
        strict_int("forks_count").alias("forks"),
        default_language().alias("language"),
        utc_wallclock("created_at").alias("created_at"),
        utc_wallclock("updated_at").alias("updated_at"),
        utc_wallclock("pushed_at").alias("pushed_at"),
        *keep,
    )


def recent_first(staged: DataFrame) -> DataFrame:
    """Newest update first, ties by repository id (a range-partitioned sort)."""
    return staged.orderBy(F.col("updated_at").desc_nulls_last(), F.col("repo_id").asc())
