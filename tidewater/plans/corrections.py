"""Taking data out of the lake again: loads that were wrong and repositories that became private.

Both jobs write the corrected tables, the staged table and both marts into
``out_root``. Files of the given lake are never changed or deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import load_number
from tidewater.functions.times import utc_literal
from tidewater.operators.raw import align_by_name, committed
from tidewater.operators.upsert import latest_per_key
from tidewater.plans.jobs import run_marts, run_staging, staging_path
from tidewater.plans.loads import LAKE_AS_OF
from tidewater.plans.repos import current_rows, lake
from tidewater.session import fresh_dir
from tidewater.sources.tables import (
    CURSOR_STATE, LOAD_LEDGER, RAW_REPO_TOPICS, RAW_REPOS, RAW_REPOS_EARLY, Lake, table_path,
)

VERSION = ("id", "updated_at", "_load_id", "_row_id")
KEPT, REPLACED = "kept", "replaced"


def rebuild(lk: Lake, out_root: str, as_of: dt.datetime) -> None:
    """Write the staged table and both marts of ``lk``."""
    run_staging(lk, out_root)
    run_marts(lk.spark, staging_path(out_root), out_root, as_of)


def cursors_before(state: DataFrame, sources: DataFrame) -> DataFrame:
    """The cursor state without what each of ``sources`` stored at or after its load number ``first``.

    The state left is that before the load, boundary ids included, so the next
    visit asks again for everything the load had brought.
    """
    return state.join(sources, "source", "left").filter(
        F.col("first").isNull() | (load_number("load_id") < F.col("first"))
    ).select(state.columns)


def roll_back_loads(
    spark: SparkSession, folder: str, out_root: str | None = None,
    since: dt.datetime = dt.datetime(2025, 9, 15), until: dt.datetime = dt.datetime(2025, 9, 22),
    as_of: dt.datetime = LAKE_AS_OF,
) -> DataFrame:
    """Take back the loads committed from ``since`` to before ``until``; later loads stay.

    Their ledger rows are withdrawn, which hides their rows from every reader,
    and each of their sources gets back the cursor it had before. Returns the
    repositories these loads had touched: ``gone``, ``reverted`` to an earlier
    or other version, or ``kept``, with the update time before and after.
    """
    lk = lake(spark, folder)
    out_root = out_root or fresh_dir(lk.spark, "rolled-back")
    wrong = F.col("inserted_at").isNotNull() & (F.col("inserted_at") >= utc_literal(since)) & (F.col("inserted_at") < utc_literal(until))
    taken_back, remaining = lk.load_ledger.filter(wrong), lk.load_ledger.filter(~wrong)
    raw = align_by_name(lk.raw_repos, lk.raw_repos_early)
    touched = committed(raw.select("id", "owner__login", "_load_id"), taken_back)

    stored = committed(lk.cursor_state, taken_back, "load_id").select("source", "load_id")
    sources = stored.union(touched.select("owner__login", "_load_id")).filter("source IS NOT NULL")
    first = sources.groupBy("source").agg(F.min(load_number("load_id")).alias("first"))
    cursors_before(lk.cursor_state, first).write.mode("overwrite").parquet(table_path(out_root, CURSOR_STATE))
    remaining.write.mode("overwrite").parquet(table_path(out_root, LOAD_LEDGER))
    rebuild(lk.with_tables(load_ledger=lk.spark.read.parquet(table_path(out_root, LOAD_LEDGER))), out_root, as_of)

    versions = raw.select(*VERSION).join(touched.select("id").distinct(), "id", "left_semi")
    before = latest_per_key(committed(versions, lk.load_ledger)).select("id", F.struct("updated_at", "_row_id").alias("old"))
    after = latest_per_key(committed(versions, remaining)).select("id", F.struct("updated_at", "_row_id").alias("new"))
    change = F.when(F.col("new").isNull(), "gone").when(F.col("new._row_id") != F.col("old._row_id"), "reverted").otherwise("kept")
    return before.join(after, "id", "left").select(
        "id", change.alias("change"), F.col("old.updated_at").alias("before"), F.col("new.updated_at").alias("after")
    )


def erase_rows(spark: SparkSession, path: str, key: str, erased: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """The table at ``path`` without the rows whose ``key`` is in ``erased``, and its files with their row counts.

    Only files that hold such rows are written anew, to ``out_path``; the others
    stay part of the table where they are. The second result has one row per
    file: ``path``, ``rows``, ``erased`` and ``state`` (``kept`` or ``replaced``).
    """
    table = spark.read.parquet(path)
    marked = table.select(key, F.col("_metadata.file_path").alias("path")).join(
        erased.select(F.col(key), F.lit(1).alias("hit")).distinct(), key, "left"
    )
    files = marked.groupBy("path").agg(F.count("*").alias("rows"), F.count("hit").alias("erased"))
    files = files.withColumn("state", F.when(F.col("erased") > 0, REPLACED).otherwise(KEPT))
    files.write.parquet(f"{out_path}-files")
    files = spark.read.parquet(f"{out_path}-files")
    # One name per file, as Spark's own listing of the table holds them.
    names = {state: [r.path for r in files.filter(F.col("state") == state).select("path").collect()] for state in (KEPT, REPLACED)}
    reader = spark.read.schema(table.schema).option("basePath", path.rsplit("/", 1)[0])
    left = reader.parquet(*names[REPLACED]).join(erased, key, "left_anti") if names[REPLACED] else table.limit(0)
    left.select(table.columns).write.parquet(out_path)
    rest = spark.read.schema(table.schema).parquet(out_path)
    return (rest.unionByName(reader.parquet(*names[KEPT])) if names[KEPT] else rest), files


def erase_private_repositories(
    spark: SparkSession, folder: str, out_root: str | None = None, as_of: dt.datetime = LAKE_AS_OF,
) -> DataFrame:
    """Erase every version of the repositories whose current version is private, with their topics.

    Rows of interrupted loads go too. Afterwards the staged table and both marts are
    built again. The files to delete once readers use the new tables are those
    ``replaced`` in ``<table>.parquet-files``. Returns each table's rows before, erased and after.
    """
    lk = lake(spark, folder)
    spark, source = lk.spark, lk.out
    out_root = out_root or fresh_dir(spark, "erased")
    current_rows(spark, lk).filter("private").select("id").write.parquet(f"{out_root}/erased_ids")
    ids = spark.read.parquet(f"{out_root}/erased_ids")
    rows = align_by_name(lk.raw_repos.select("id", "_row_id"), lk.raw_repos_early.select("id", "_row_id"))
    parents = rows.join(ids, "id", "left_semi").select(F.col("_row_id").alias("_parent_id"))
    left, counts = {}, []
    for name, key, erased in ((RAW_REPOS, "id", ids), (RAW_REPOS_EARLY, "id", ids), (RAW_REPO_TOPICS, "_parent_id", parents)):
        left[name], files = erase_rows(spark, table_path(source, name), key, erased, table_path(out_root, name))
        counts.append(files.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("before"), F.coalesce(F.sum("erased"), F.lit(0)).alias("erased"))
                      .select(F.lit(name).alias("table_name"), F.col("before").alias("rows_before"), "erased",
                              (F.col("before") - F.col("erased")).alias("rows_after")))
    rebuild(lk.with_tables(**left), out_root, as_of)
    return counts[0].union(counts[1]).union(counts[2])
