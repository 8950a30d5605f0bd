"""The load job and the whole-pipeline jobs built on it.

``run_load`` turns every waiting, complete page walk into one committed load
in a lake folder. The commit order makes a load all-or-nothing for readers:
root rows, child rows and the advanced cursor are appended first, and the
ledger row last. Readers only see loads with a ledger row, and cursors are
read only from committed state, so a job that dies part-way leaves nothing
visible and no cursor moved. Rerunning a load replaces its rows instead of
adding a second copy, see ``write_loads``.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cursors as C
from tidewater.operators import loader as LD
from tidewater.operators import marts as M
from tidewater.operators import walk_cursors as WC
from tidewater.operators import walks as W
from tidewater.operators.raw import committed, once_per_row_id
from tidewater.operators.records import record_time
from tidewater.operators.topics import topic_lists
from tidewater.plans.jobs import SKIPPED, WRITTEN, StepResult, report, run_marts, run_staging
from tidewater.plans.jobs import staging_path
from tidewater.plans.repos import committed_state
from tidewater.sources.pages import page_index
from tidewater.sources.tables import (
    API_PAGES, CURSOR_STATE, LOAD_LEDGER, RAW_REPO_TOPICS, RAW_REPOS, Lake, table_path,
)
from tidewater.session import fresh_dir

LAKE_AS_OF = dt.datetime(2025, 10, 1)


def run_load(lk: Lake, clock: dt.datetime | None = None,
             cursor_per_walk: bool = True) -> StepResult:
    """Load every complete waiting walk into ``lk.out`` as one load per walk.

    The walks of an organisation are taken in order of their last response,
    each against the cursor the earlier ones left, so a record returned by
    two walks is loaded once. Without ``cursor_per_walk`` every walk is
    admitted against the stored cursor.
    Returns the number of root rows written, or ``skipped`` when no walk
    admits a record (nothing is written then and every cursor stays).
    """
    clock = clock or M.now_utc()
    now = F.lit(clock.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    pages = lk.api_pages
    # Bodies are parsed once to find the walks and once for their records.
    index = page_index(pages).persist(StorageLevel.MEMORY_AND_DISK)
    walked = W.walked_records(pages, index)
    state = committed_state(lk)
    recs = walked.withColumn("updated_at", record_time("updated_at"))
    if cursor_per_walk:
        recs = recs.persist(StorageLevel.MEMORY_AND_DISK)
        stored = C.current_cursors(state).withColumnRenamed("source", "org")
        order = WC.walk_order(pages)
        admitted = WC.admit_walk_by_walk(recs, order, stored)
    else:
        admitted = C.admit_new(C.with_cursor(recs, state))
    loads = LD.walk_loads(pages, index).persist(StorageLevel.MEMORY_AND_DISK)
    rows = LD.admitted_with_loads(admitted, loads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One pass materialises the admitted records; every write reads them back.
        admitted_rows = rows.count()
        if admitted_rows == 0:
            return StepResult("ingest", SKIPPED, 0)
        out = lk.out
        LD.write_loads(LD.root_rows(rows), table_path(out, RAW_REPOS))
        LD.write_loads(LD.child_rows(rows), table_path(out, RAW_REPO_TOPICS))
        advanced = None
        if cursor_per_walk:
            # The organisations come from the stored rows, so that nothing is admitted a second time.
            advanced = WC.cursors_after(recs, stored, rows.select("org").distinct()).withColumnRenamed("org", "source")
        new_state = LD.state_rows_for(rows, lk.cursor_state, now, advanced)
        LD.write_loads(new_state, table_path(out, CURSOR_STATE), "load_id")
        # The ledger goes last: until it is written the loads do not exist.
        # Walks that admitted nothing leave no load.
        loaded = loads.join(rows.select("fetch_id").distinct(), "fetch_id", "left_semi")
        ledger = LD.ledger_rows(loaded, lk.schema_versions, now)
        ledger.write.mode("append").parquet(table_path(out, LOAD_LEDGER))
        return StepResult("ingest", WRITTEN, admitted_rows)
    finally:
        rows.unpersist()
        loads.unpersist()
        recs.unpersist()
        index.unpersist()


def loaded_records(lk: Lake) -> DataFrame:
    """Rows of committed loads written by :func:`run_load` into ``lk.out``, per walk."""
    out = Lake(lk.spark, lk.out)
    if not out.has(LOAD_LEDGER):
        return None
    roots = once_per_row_id(committed(out.raw_repos, out.load_ledger))
    with_topics = topic_lists(roots, out.raw_repo_topics)
    walks = lk.api_pages.select("fetch_id", "org").dropDuplicates(["fetch_id"])
    return with_topics.withColumn("fetch_id", LD.walk_of_load("_load_id")).join(walks, "fetch_id")


def load_org_pages(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Load the waiting page walks as committed loads; return the admitted records.

    The loads are written to ``out_root`` (a fresh working folder when not
    given) next to the given lake, and the result is read back from there:
    only what was committed is returned.
    """
    out_root = out_root or fresh_dir(spark, "loads")
    lk = Lake(spark, [folder, out_root])
    run_load(lk)
    got = loaded_records(lk)
    cols = ["fetch_id", "id", "org", "name", "full_name", "language", "stargazers_count",
            "updated_at", "pushed_at", "topics"]
    if got is None:
        return spark.createDataFrame(
            [], "fetch_id bigint, id bigint, org string, name string, full_name string, "
                "language string, stargazers_count bigint, updated_at timestamp, "
                "pushed_at timestamp, topics array<string>")
    return got.select(*cols)


def run_full_refresh(
    spark: SparkSession,
    folder: str,
    out_root: str | None = None,
    as_of: dt.datetime = LAKE_AS_OF,
    lookback_days: int = M.DEFAULT_LOOKBACK_DAYS,
    skip_ingest: bool = False,
    clock: dt.datetime | None = None,
) -> DataFrame:
    """Load waiting pages, rebuild staging, rebuild the marts; one row per stage.

    Each stage reads what the previous one wrote. An exception in any stage
    propagates and stops the later ones.
    """
    out_root = out_root or fresh_dir(spark, "refresh")
    results = full_refresh(spark, folder, out_root, as_of, lookback_days, skip_ingest, clock)
    return report(spark, results, ("stage", "status", "rows"))


def full_refresh(spark, folder, out_root, as_of, lookback_days, skip_ingest=False, clock=None):
    lk = Lake(spark, [folder, out_root])
    ingest = StepResult("ingest", SKIPPED, 0) if skip_ingest else run_load(lk, clock)
    staging = run_staging(Lake(spark, [folder, out_root]), out_root)
    marts = run_marts(spark, staging_path(out_root), out_root, as_of, lookback_days)
    return [ingest, staging, *marts]


def layer_files(spark: SparkSession, roots: dict[str, list[str]]) -> DataFrame:
    """Parquet files and megabytes (bytes / 2^20) per layer; 0 for a missing layer.

    Listing and sizes come from the ``binaryFile`` source with only ``path``
    and ``length`` selected, so no file content is read.
    """
    parts = []
    for layer, paths in roots.items():
        for p in paths:
            try:
                files = (
                    spark.read.format("binaryFile")
                    .option("recursiveFileLookup", "true")
                    .option("pathGlobFilter", "*.parquet")
                    .load(p)
                    .select(F.lit(layer).alias("layer"), "path", "length")
                )
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err):
                    raise
                continue
            parts.append(files)
    names = spark.createDataFrame([(k,) for k in roots], "layer string")
    if not parts:
        sized = names.select("layer", F.lit(0).cast("bigint").alias("files"),
                             F.lit(0.0).alias("megabytes"))
        return sized
    listed = parts[0]
    for other in parts[1:]:
        listed = listed.unionByName(other)
    per = listed.dropDuplicates(["path"]).groupBy("layer").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("_bytes")
    )
    return names.join(per, "layer", "left").select(
        "layer",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.round(F.coalesce("_bytes", F.lit(0)) / float(2**20), 3).alias("megabytes"),
    )


def layer_summary(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Files and megabytes per lake layer after a full refresh of ``folder``.

    The raw layer is the given lake's tables plus the loads the refresh
    added; staging and marts are what the refresh wrote.
    """
    out_root = out_root or fresh_dir(spark, "layers")
    full_refresh(spark, folder, out_root, LAKE_AS_OF, M.DEFAULT_LOOKBACK_DAYS)
    raw_tables = [API_PAGES, RAW_REPOS, "raw_repos_early", RAW_REPO_TOPICS, LOAD_LEDGER,
                  CURSOR_STATE, "schema_versions"]
    raw = [table_path(folder, t) for t in raw_tables] + [table_path(out_root, t) for t in raw_tables]
    return layer_files(spark, {
        "raw": raw,
        "staging": [staging_path(out_root)],
        "marts": [f"{out_root}/marts"],
    })


def advance_cursor(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Each organisation's new cursor and boundary ids, as committed with its load.

    Runs the load into ``out_root`` (a fresh working folder when not given)
    and returns the cursor state rows written in the same commit as the load:
    only state of loads with a ledger row is read back.
    """
    out_root = out_root or fresh_dir(spark, "advance")
    run_load(Lake(spark, [folder, out_root]))
    out = Lake(spark, out_root)
    if not out.has(LOAD_LEDGER):
        return spark.createDataFrame([], "source string, last_value string, boundary_ids array<bigint>")
    return committed(out.cursor_state, out.load_ledger, load_col="load_id").select(
        "source", "last_value", "boundary_ids"
    )
