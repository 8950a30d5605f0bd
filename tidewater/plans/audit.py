"""Audit queries: ledger, cursors, keys, casts, orphans and stored schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.numbers import INT_MAX, INT_MIN
from tidewater.operators import cursors as C
from tidewater.operators.raw import align_by_name, committed, once_per_row_id
from tidewater.operators.schemas import column_changes, stored_columns
from tidewater.operators.topics import topic_lists
from tidewater.plans.repos import committed_state, lake, raw_rows


def orphan_topic_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Topic child rows whose parent row is not in the raw root table."""
    lk = lake(spark, folder)
    parents = lk.raw_repos.select(F.col("_row_id").alias("_parent_id"))
    orphans = once_per_row_id(lk.raw_repo_topics).join(parents, "_parent_id", "left_anti")
    return orphans.select("_row_id", "_parent_id", "_list_idx", "value")


def rebuild_topic_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw row's topic list rebuilt from the child table ([] when none)."""
    lk = lake(spark, folder)
    parents = lk.raw_repos.select("_row_id").distinct()
    return topic_lists(parents, lk.raw_repo_topics).select("_row_id", "topics")


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL primary keys and repeated row ids in the raw tables."""
    lk = lake(spark, folder)
    parts = []
    for name, df in (("raw_repos", lk.raw_repos), ("raw_repos_early", lk.raw_repos_early)):
        parts.append(
            df.filter(F.col("id").isNull())
            .groupBy()
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 0)
            .select(
                F.lit(name).alias("table_name"),
                F.lit("null_id").alias("kind"),
                F.lit(None).cast("string").alias("value"),
                "occurrences",
            )
        )
    for name, df in (
        ("raw_repos", lk.raw_repos),
        ("raw_repos_early", lk.raw_repos_early),
        ("raw_repo_topics", lk.raw_repo_topics),
    ):
        parts.append(
            df.groupBy("_row_id")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.lit("duplicate_row_id").alias("kind"),
                F.col("_row_id").alias("value"),
                "occurrences",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def strict_cast_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Committed counts the staging casts to INT would reject."""
    rows = raw_rows(spark, folder)
    cells = rows.select(
        "_row_id",
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("stargazers_count").alias("column_name"), F.col("stargazers_count").cast("bigint").alias("value")),
                F.struct(F.lit("forks_count").alias("column_name"), F.col("forks_count").cast("bigint").alias("value")),
            )
        ).alias("c"),
    ).select("_row_id", "id", "c.column_name", "c.value")
    return cells.filter(~F.col("value").between(INT_MIN, INT_MAX))


def load_ledger_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every load seen in the raw tables or the ledger, with counts and schema."""
    lk = lake(spark, folder)
    raw = align_by_name(lk.raw_repos.select("_row_id", "_load_id"), lk.raw_repos_early.select("_row_id", "_load_id"))
    raw = raw.dropDuplicates(["_row_id"])
    topics = once_per_row_id(lk.raw_repo_topics).select(F.col("_row_id").alias("_child"), "_parent_id")
    child_counts = (
        topics.join(raw.withColumnRenamed("_row_id", "_parent_id"), "_parent_id")
        .groupBy("_load_id")
        .agg(F.count(F.lit(1)).alias("topic_rows"))
    )
    root_counts = raw.groupBy("_load_id").agg(F.count(F.lit(1)).alias("root_rows"))
    versions = lk.schema_versions.select(
        F.col("version_hash").alias("schema_version_hash"), F.col("version").alias("schema_version")
    )
    # The schema table holds one row per schema change: a small, bounded side.
    ledger = lk.load_ledger.join(F.broadcast(versions), "schema_version_hash", "left").select(
        F.col("load_id").alias("_load_id"),
        (F.col("status") == 0).alias("_ok"),
        "inserted_at",
        "schema_version",
    )
    loads = (
        raw.select("_load_id").union(ledger.select("_load_id")).distinct()
    )
    out = (
        loads.join(ledger, "_load_id", "left")
        .join(root_counts, "_load_id", "left")
        .join(child_counts, "_load_id", "left")
    )
    return out.select(
        F.col("_load_id").alias("load_id"),
        F.coalesce("_ok", F.lit(False)).alias("committed"),
        F.coalesce("root_rows", F.lit(0)).cast("bigint").alias("root_rows"),
        F.coalesce("topic_rows", F.lit(0)).cast("bigint").alias("topic_rows"),
        "inserted_at",
        "schema_version",
    )


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads whose data landed without a ledger row, and the cursor a restart keeps."""
    lk = lake(spark, folder)
    raw = align_by_name(
        lk.raw_repos.select("_row_id", "_load_id", "owner__login"),
        lk.raw_repos_early.select("_row_id", "_load_id", "owner__login"),
    )
    ledger_ids = lk.load_ledger.select(F.col("load_id").alias("_load_id"))
    pending = raw.join(ledger_ids, "_load_id", "left_anti")
    per_load = pending.groupBy("_load_id").agg(
        F.countDistinct("_row_id").alias("rows"),
        F.countDistinct("owner__login").alias("_sources"),
        F.max("owner__login").alias("_any_source"),
    )
    per_load = per_load.select(
        F.col("_load_id").alias("load_id"),
        "rows",
        F.when(F.col("_sources") == 1, F.col("_any_source")).alias("source"),
    )
    cursors = C.current_cursors(committed_state(lk)).select("source", "cursor")
    return per_load.join(cursors, "source", "left").select("load_id", "rows", "source", "cursor")


def verify_cursor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each source's stored cursor with the newest committed raw row."""
    lk = lake(spark, folder)
    stored = C.state_rows(committed_state(lk)).groupBy("source").agg(F.max("_cursor").alias("stored"))
    observed = (
        raw_rows(spark, lk)
        .filter(F.col("owner__login").isNotNull())
        .groupBy(F.col("owner__login").alias("source"))
        .agg(F.max("updated_at").alias("observed"))
    )
    both = stored.join(observed, "source", "full")
    return both.select(
        "source",
        "stored",
        "observed",
        F.coalesce(F.col("stored") == F.col("observed"), F.lit(False)).alias("agrees"),
    )


def cursor_current_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """The current cursor of every source from the stored state history."""
    return C.cursor_history_summary(committed_state(lake(spark, folder)))


def stored_schema_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored schema version as (table, column, type, nullability) rows."""
    return stored_columns(lake(spark, folder).schema_versions).select(
        "version", "table_name", "column_name", "data_type", "nullable"
    )


def schema_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Columns each stored schema version added, dropped or typed."""
    return column_changes(stored_columns(lake(spark, folder).schema_versions))
