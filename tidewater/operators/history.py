"""Version history of keys: type-2 intervals, deltas, changes and sessions.

Versions of a key are ordered by cursor, then load number, then row id (see
``upsert.history_order``). Windows are partitioned by the key, so one task
sees all versions of a repository; versions per repository are bounded by the
number of loads of its organisation, not by the size of the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.upsert import history_order


def _versions(key: str) -> Window:
    return Window.partitionBy(key).orderBy(*history_order())


def numbered_versions(rows: DataFrame, key: str = "id") -> DataFrame:
    """Add ``version_no`` (1, 2, ...) and the previous version's columns' access."""
    return rows.withColumn("version_no", F.row_number().over(_versions(key)).cast("int"))


def type2_history(rows: DataFrame, key: str = "id", cursor: str = "updated_at") -> DataFrame:
    """Each version with ``valid_from``, ``valid_to`` (next version's cursor) and ``is_current``."""
    w = _versions(key)
    whole = Window.partitionBy(key)
    return (
        rows.withColumn("version_no", F.row_number().over(w).cast("int"))
        .withColumn("valid_from", F.col(cursor))
        .withColumn("valid_to", F.lead(cursor).over(w))
        .withColumn("is_current", F.col("version_no") == F.count(F.lit(1)).over(whole))
    )


def version_deltas(rows: DataFrame, key: str = "id", cursor: str = "updated_at") -> DataFrame:
    """One row per version after the first with star/fork deltas and hours elapsed."""
    w = _versions(key)
    micros = F.unix_micros(F.col(cursor))
    return (
        rows.select(
            key,
            F.row_number().over(w).cast("int").alias("version_no"),
            F.lag("stargazers_count").over(w).alias("prev_stars"),
            F.col("stargazers_count").alias("stars"),
            (F.col("forks_count") - F.lag("forks_count").over(w)).alias("fork_delta"),
            ((micros - F.lag(micros).over(w)) / F.lit(3_600_000_000.0)).alias("hours_between"),
        )
        .filter(F.col("version_no") > 1)
        .select(
            key,
            "version_no",
            "prev_stars",
            "stars",
            (F.col("stars") - F.col("prev_stars")).alias("star_delta"),
            "fork_delta",
            "hours_between",
        )
    )


def value_changes(rows: DataFrame, col: str, key: str = "id", cursor: str = "updated_at") -> DataFrame:
    """Versions whose ``col`` differs from the previous version's (NULL is a value)."""
    w = _versions(key)
    return (
        rows.select(
            key,
            "_row_id",
            F.col(cursor).alias("changed_at"),
            F.lag(col).over(w).alias(f"old_{col}"),
            F.col(col).alias(f"new_{col}"),
            F.row_number().over(w).alias("_n"),
        )
        .filter((F.col("_n") > 1) & ~F.col(f"old_{col}").eqNullSafe(F.col(f"new_{col}")))
        .drop("_n")
    )


def sessions(
    rows: DataFrame, gap_hours: float, key: str = "id", cursor: str = "updated_at"
) -> DataFrame:
    """Group each key's versions into sessions split by gaps over ``gap_hours``.

    A version starts a new session when its time exceeds the previous one's by
    more than the gap. Versions with a NULL time are skipped.
    """
    timed = rows.filter(F.col(cursor).isNotNull())
    w = Window.partitionBy(key).orderBy(F.col(cursor))
    micros = F.unix_micros(F.col(cursor))
    gap = int(gap_hours * 3_600_000_000)
    starts = timed.select(
        key,
        F.col(cursor).alias("_t"),
        F.coalesce((micros - F.lag(micros).over(w)) > F.lit(gap), F.lit(True)).cast("int").alias("_new"),
    )
    running = Window.partitionBy(key).orderBy("_t", F.desc("_new")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = starts.withColumn("_session", F.sum("_new").over(running))
    return numbered.groupBy(key, "_session").agg(
        F.min("_t").alias("session_start"),
        F.max("_t").alias("session_end"),
        F.count(F.lit(1)).alias("versions"),
    ).drop("_session")


def running_prior_max(
    rows: DataFrame, group: str, order_col: str, value: str, load_col: str = "_load_id"
) -> DataFrame:
    """Per (group, load): the greatest ``value`` over the group's earlier loads.

    Aggregates to one row per (group, load) first, so the window runs over
    loads, not rows: a group holding a large share of the rows adds only as
    many window rows as it has loads.
    """
    per_load = rows.groupBy(group, load_col).agg(
        F.max(value).alias("_load_max"), F.first(order_col).alias("_order")
    )
    w = Window.partitionBy(group).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    return per_load.select(group, load_col, F.max("_load_max").over(w).alias("prior_max"))
