"""Checking loads before readers may see them.

New loads are first copied to a working table, judged row by row, and only then
committed: rows that were loaded before or that staging cannot take go to the
``quarantine`` table with the reason, the others to the raw table, and the ledger
rows come last. All loads checked together form one batch with one folder a
table, so the number of files follows the size of the data, not the number of
loads, and a run that stops half-way is replaced by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import load_number
from tidewater.functions.numbers import INT_MAX, INT_MIN
from tidewater.operators.raw import align_by_name, committed
from tidewater.plans.repos import lake
from tidewater.session import fresh_dir
from tidewater.sources.tables import LOAD_LEDGER, RAW_REPOS, Lake, read_if_exists, table_path

QUARANTINE, LOAD_CHECKS = "quarantine", "load_checks"
REPEATED_ROW, UNCASTABLE, REPEATED_VERSION = "repeated_rows", "uncastable", "repeated_versions"
BATCH = "check_batch"


def set_aside(rows: DataFrame, known_rows: DataFrame | None = None, known_versions: DataFrame | None = None) -> DataFrame:
    """The ``arrival`` numbers of rows that may not be loaded, each with the first ``reason`` that applies.

    A row id that came before is a repeated row; a count outside the 32-bit range
    is uncastable; an ``id`` and ``updated_at`` that an accepted row already has is
    a repeated version, where NULL times equal each other. ``known_rows`` and
    ``known_versions`` hold the row ids and accepted versions of earlier batches.
    Groups of repeats are reduced before they are shuffled, whatever their size.
    """
    place = F.struct(load_number().alias("load"), "_load_id", "arrival")
    too_large = [~F.coalesce(F.col(c).between(INT_MIN, INT_MAX), F.lit(True)) for c in ("stargazers_count", "forks_count")]
    narrow = F.struct("id", "updated_at", (too_large[0] | too_large[1]).alias("uncastable"))
    first = rows.groupBy("_row_id").agg(F.min(F.struct(place.alias("place"), narrow.alias("row"))).alias("first"))
    if known_rows is not None:
        first = first.join(known_rows, "_row_id", "left_anti")
    first = first.select("first.place", "first.row.*")
    accepted = first.filter(~F.col("uncastable")).groupBy("id", "updated_at").agg(F.min("place").alias("place"))
    if known_versions is not None:
        known = known_versions.select(F.col("id").alias("known_id"), F.col("updated_at").alias("known_at"))
        same = F.col("id").eqNullSafe(F.col("known_id")) & F.col("updated_at").eqNullSafe(F.col("known_at"))
        accepted = accepted.join(known, same, "left_anti")
    # Every arrival number is unique, so no key of these joins is larger than another.
    judged = first.select("place.arrival", "uncastable").join(
        accepted.select("place.arrival", F.lit(True).alias("accepted")), "arrival", "left"
    )
    reason = F.when(F.col("uncastable").isNull(), REPEATED_ROW).when(F.col("uncastable"), UNCASTABLE).otherwise(REPEATED_VERSION)
    return rows.select("arrival", "_load_id").join(judged, "arrival", "left").filter("accepted IS NULL").select(
        "arrival", "_load_id", reason.alias("reason")
    )


def check_new_loads(lk: Lake, out_root: str) -> DataFrame:
    """Check and commit the loads of ``lk`` that ``out_root`` does not hold yet; return the counts of each.

    Loads have to come in order: those of one call are later than those of the
    calls before it. Earlier batches are read by their keys only.
    """
    spark = lk.spark
    ledger = read_if_exists(spark, table_path(out_root, LOAD_LEDGER))
    new, batch, known_rows, known_versions = lk.load_ledger, 1, None, None
    if ledger is not None:
        new = new.join(ledger.select("load_id"), "load_id", "left_anti")
        batch = 1 + ledger.agg(F.max(F.col(BATCH).cast("int"))).first()[0]
        earlier = F.col(BATCH).cast("int") < batch
        taken, refused = (read_if_exists(spark, table_path(out_root, name)).filter(earlier) for name in (RAW_REPOS, QUARANTINE))
        known_rows, known_versions = taken.select("_row_id").union(refused.select("_row_id")), taken.select("id", "updated_at")

    def write(df: DataFrame, name: str) -> DataFrame:
        path = f"{table_path(out_root, name)}/{BATCH}={batch}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    # Written once, so that every row keeps its number however often a task is repeated.
    work = fresh_dir(spark, "arrived")
    arrived = committed(align_by_name(lk.raw_repos, lk.raw_repos_early), new)
    arrived.withColumn("arrival", F.monotonically_increasing_id()).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    set_aside(rows, known_rows, known_versions).write.parquet(f"{work}/aside")
    aside = spark.read.parquet(f"{work}/aside")
    write(rows.join(aside.select("arrival"), "arrival", "left_anti").drop("arrival"), RAW_REPOS)
    write(rows.join(aside.select("arrival", "reason"), "arrival").drop("arrival"), QUARANTINE)
    reasons = (REPEATED_ROW, UNCASTABLE, REPEATED_VERSION)
    refused = aside.groupBy("_load_id").agg(*[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    counts = rows.groupBy("_load_id").agg(F.count("*").alias("rows")).join(refused, "_load_id", "left").fillna(0, list(reasons))
    accepted = F.col("rows") - sum(F.col(r) for r in reasons)
    report = write(counts.select(F.col("_load_id").alias("load_id"), "rows", accepted.alias("accepted"), *reasons), LOAD_CHECKS)
    # The ledger goes last: until it is written the loads do not exist.
    write(new, LOAD_LEDGER)
    return report


def check_loads_before_commit(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Commit a lake's loads anew, each only after its check: rows accepted and set aside, by load."""
    lk = lake(spark, folder)
    return check_new_loads(lk, out_root or fresh_dir(lk.spark, "checked"))
