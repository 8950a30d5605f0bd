"""Queries over the history of repository versions and loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import load_number
from tidewater.operators import history as H
from tidewater.operators import sequence as S
from tidewater.operators.raw import align_by_name, committed, once_per_row_id
from tidewater.operators.upsert import latest_per_key, version_order
from tidewater.plans.repos import lake, raw_rows


def repo_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every committed version with the interval in which it was current."""
    hist = H.type2_history(raw_rows(spark, folder))
    return hist.select(
        "id", "version_no", "_row_id", "_load_id", "valid_from", "valid_to",
        "stargazers_count", "is_current",
    )


def star_growth_between_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Star and fork growth from each committed version to the next."""
    return H.version_deltas(raw_rows(spark, folder))


def language_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a repository's language between consecutive versions.

    Only the current-schema table carries a language.
    """
    lk = lake(spark, folder)
    rows = once_per_row_id(committed(lk.raw_repos, lk.load_ledger))
    return H.value_changes(rows, "language")


def repeated_versions(spark: SparkSession, folder: str) -> DataFrame:
    """(id, updated_at) pairs landed more than once, and whether the copies agree."""
    content = F.struct("name", "stargazers_count", "forks_count")
    grouped = raw_rows(spark, folder).groupBy("id", "updated_at").agg(
        F.countDistinct("_load_id").alias("loads"),
        F.count(F.lit(1)).alias("rows"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    )
    return grouped.filter(F.col("rows") > 1).select(
        "id", "updated_at", "loads", "rows", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content")
    )


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows older than what earlier loads of the same organisation reached."""
    rows = raw_rows(spark, folder).filter(F.col("owner__login").isNotNull())
    rows = rows.withColumn("source", F.col("owner__login")).withColumn("_order", load_number())
    prior = H.running_prior_max(rows, "source", "_order", "updated_at")
    late = rows.join(prior, ["source", "_load_id"]).filter(F.col("updated_at") < F.col("prior_max"))
    return late.select(
        "_row_id", "_load_id", "id", "source", "updated_at", F.col("prior_max").alias("prior_cursor")
    )


def snapshot_as_of(
    spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2025, 7, 1)
) -> DataFrame:
    """The current version of every repository as the lake saw it at ``as_of`` (UTC)."""
    lk = lake(spark, folder)
    ledger = lk.load_ledger.filter(F.col("inserted_at") <= F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp"))
    rows = committed(align_by_name(lk.raw_repos, lk.raw_repos_early), ledger)
    return latest_per_key(rows).select(
        "id", "_row_id", "_load_id", "updated_at", "name", F.col("stargazers_count").cast("bigint")
    )


def repo_update_sessions(spark: SparkSession, folder: str, gap_hours: float = 72) -> DataFrame:
    """Each repository's updates grouped into sessions split by quiet gaps."""
    return H.sessions(raw_rows(spark, folder), gap_hours)


def load_survivors(spark: SparkSession, folder: str) -> DataFrame:
    """Per committed load: rows landed and rows still current in staging."""
    lk = lake(spark, folder)
    rows = raw_rows(spark, lk)
    w = Window.partitionBy("id").orderBy(*version_order())
    flagged = rows.select(
        "_load_id",
        ((F.row_number().over(w) == 1) & F.col("name").isNotNull()).cast("int").alias("_kept"),
    )
    per_load = flagged.groupBy("_load_id").agg(
        F.count(F.lit(1)).alias("landed"), F.sum("_kept").alias("surviving")
    )
    ledger = lk.load_ledger.select(F.col("load_id"))
    out = ledger.join(per_load.withColumnRenamed("_load_id", "load_id"), "load_id", "left")
    return out.select(
        "load_id",
        F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
        F.coalesce("surviving", F.lit(0)).cast("bigint").alias("surviving"),
    )


def replay_loads_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Apply committed loads one at a time and record how the table grows.

    Rather than looping over loads, each id's first step is computed once:
    after step k the table holds every id whose first step is at most k, and
    the ids a load replaces are those it carries that appeared at an earlier
    step. The final table is the single upsert of all loads.
    """
    lk = lake(spark, folder)
    rows = raw_rows(spark, lk)
    loads_with_rows = rows.select("_load_id").distinct()
    ordered = lk.load_ledger.join(
        loads_with_rows.withColumnRenamed("_load_id", "load_id"), "load_id", "left_semi"
    )
    steps = S.running_totals(
        ordered.select("load_id", "inserted_at"),
        [F.col("inserted_at").asc_nulls_last(), load_number("load_id").asc_nulls_last()],
        {"step": F.lit(1)},
    ).select(F.col("load_id").alias("_load_id"), F.col("step").cast("int").alias("step"))
    stepped = rows.select("_load_id", "_row_id", "id").join(steps, "_load_id")
    first = stepped.groupBy("id").agg(F.min("step").alias("first_step"))
    per_pair = stepped.select("_load_id", "step", "id").distinct().join(first, "id")
    per_load = per_pair.groupBy("_load_id", "step").agg(
        F.sum((F.col("first_step") < F.col("step")).cast("int")).alias("replaced"),
        F.sum((F.col("first_step") == F.col("step")).cast("int")).alias("_new_ids"),
    )
    counts = stepped.groupBy("_load_id").agg(F.countDistinct("_row_id").alias("rows_in_load"))
    growth = S.running_totals(per_load, [F.col("step")], {"ids_after": F.col("_new_ids")})
    return growth.join(counts, "_load_id").select(
        F.col("_load_id").alias("load_id"),
        "step",
        F.col("rows_in_load").cast("bigint"),
        F.col("ids_after").cast("bigint"),
        F.col("replaced").cast("bigint"),
    )


def repository_retention(
    spark: SparkSession, folder: str, first: dt.date = dt.date(2025, 1, 1), last: dt.date = dt.date(2025, 9, 1)
) -> DataFrame:
    """Per month of creation, the share of repositories updated in that and each later month.

    ``first`` and ``last`` are the first days of the months covered. Months
    without any activity are included.
    """
    lk = lake(spark, folder)

    def month(name: str):
        return F.to_date(F.date_trunc("month", name))

    covered = F.col("month").between(F.lit(first), F.lit(last))
    rows = raw_rows(spark, lk, dedupe=False).select("id", "created_at", "updated_at", "_load_id", "_row_id")
    created = latest_per_key(rows).select("id", month("created_at").alias("month")).filter(covered)
    cohorts = created.withColumnRenamed("month", "cohort")
    updated = rows.select("id", month("updated_at").alias("month")).filter(covered).distinct()
    active = updated.join(cohorts, "id").groupBy("cohort", "month").agg(F.count("*").alias("active"))
    months = F.explode(F.sequence("cohort", F.lit(last), F.expr("INTERVAL 1 MONTH")))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("repositories")).withColumn("month", months)
    return sizes.join(active, ["cohort", "month"], "left").fillna(0, ["active"]).select(
        "cohort", "month", "repositories", "active", (F.col("active") / F.col("repositories")).alias("share")
    )
