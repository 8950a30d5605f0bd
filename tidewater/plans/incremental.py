"""The per-language mart maintained run after run from newly committed loads only.

State kept between runs, under one root folder:

* ``current``         - the current version of every repository after each run, in
  buckets by id, of which a run rewrites only those that its loads touch;
* ``sums/v<k>``      - per language and update day: rows, and star and fork
  sums and counts (integers, so deltas are exact);
* ``processed/run=<k>`` - the load ids run k consumed;
* ``runs``           - one row per finished run or moved window, written last.

A run reads the ledger, subtracts the loads already processed, and reads
raw rows of the remaining loads only. Their best versions are merged into the
current table; what the touched buckets added to the sums before is subtracted,
and what they add now is added.
The mart is then rewritten from the sums of the days in the window; only the
day that the window's start cuts is read from the current table. The state does
not depend on the window, so each run may look back from another time, and a
run without new loads still moves the window. A run that dies before its
``runs`` row is simply repeated: everything it wrote is keyed by its number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import mean_rounded, utc_date
from tidewater.functions.times import utc_literal
from tidewater.operators import marts as M
from tidewater.operators.buckets import BUCKETS, BucketedTable
from tidewater.operators.raw import align_by_name, committed
from tidewater.operators.staging import default_language
from tidewater.plans.jobs import SKIPPED, StepResult, mart_path, write_observed
from tidewater.sources.tables import Lake, read_if_exists
from tidewater.session import fresh_dir

LAKE_AS_OF = dt.datetime(2025, 10, 1)
STATE_COLUMNS = ["id", "_row_id", "_load_id", "updated_at", "name", "language",
                 "stargazers_count", "forks_count"]
SUM_COLUMNS = ["repo_count", "sum_stars", "n_stars", "sum_forks", "n_forks"]
MART = "repos_per_language"
# Run boundaries used by the query: loads committed by each instant are
# processed in one run; a final run takes everything after the last one.
QUARTER_ENDS = (dt.datetime(2025, 4, 1), dt.datetime(2025, 7, 1), dt.datetime(2025, 9, 1))


def last_run(spark: SparkSession, root: str) -> tuple[int, int, str]:
    """The last run, the number of marts written from its state, and where the last one's window starts."""
    runs = read_if_exists(spark, f"{root}/runs")
    newest = runs.agg(F.max(F.struct("run", "mart", "start"))).first()[0] if runs is not None else None
    return tuple(newest) if newest else (0, 0, "")


def contributions(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Per language and update day, ``sign`` times what ``rows`` add to the sums."""
    dated = rows.filter(F.col("name").isNotNull() & F.col("updated_at").isNotNull())
    s = F.lit(sign)
    return dated.groupBy(default_language().alias("language"), utc_date("updated_at").alias("day")).agg(
        (F.count(F.lit(1)) * s).alias("repo_count"),
        (F.coalesce(F.sum("stargazers_count"), F.lit(0)) * s).alias("sum_stars"),
        (F.count("stargazers_count") * s).alias("n_stars"),
        (F.coalesce(F.sum("forks_count"), F.lit(0)) * s).alias("sum_forks"),
        (F.count("forks_count") * s).alias("n_forks"),
    )


def added_up(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])


def mart_of_window(sums: DataFrame, current: DataFrame, start: dt.datetime) -> DataFrame:
    """The mart over repositories updated at or after ``start``."""
    next_day = dt.datetime.combine(start.date(), dt.time()) + dt.timedelta(days=1)
    first_day = current.filter((F.col("updated_at") >= utc_literal(start)) & (F.col("updated_at") < utc_literal(next_day)))
    whole_days = sums.filter(F.col("day") >= F.lit(next_day.date().isoformat()).cast("date"))
    live = added_up(whole_days.unionByName(contributions(first_day)), "language").filter(F.col("repo_count") > 0)
    return live.select(
        "language",
        F.col("repo_count").cast("bigint").alias("repo_count"),
        mean_rounded("sum_stars", "n_stars", 1).alias("avg_stars"),
        mean_rounded("sum_forks", "n_forks", 1).alias("avg_forks"),
    )


def finish(spark: SparkSession, root: str, run: int, mart: int, start: dt.datetime) -> None:
    """Record a mart as done; until this row exists the run is repeated."""
    row = [(run, mart, start.isoformat())]
    spark.createDataFrame(row, "run int, mart int, start string").write.mode("append").parquet(f"{root}/runs")


def write_mart(current: BucketedTable, root: str, run: int, start: dt.datetime) -> StepResult:
    """Rewrite the mart from the state that ``run`` left."""
    sums = current.spark.read.parquet(f"{root}/sums/v{run}")
    return write_observed(mart_of_window(sums, current.read(run), start), mart_path(root, MART), MART)


def run_increment(
    lk: Lake,
    root: str,
    as_of: dt.datetime,
    lookback_days: int = M.DEFAULT_LOOKBACK_DAYS,
    until: dt.datetime | None = None,
    buckets: int = BUCKETS,
) -> StepResult:
    """Process the loads committed (by ``until``, if given) since the last run.

    Skipped when there are no new loads and the window has not moved.
    """
    spark = lk.spark
    prev, marts_written, last_start = last_run(spark, root)
    run = prev + 1
    raw = align_by_name(
        lk.raw_repos.select(*STATE_COLUMNS), lk.raw_repos_early.select(*[c for c in STATE_COLUMNS if c != "language"])
    ).select(*STATE_COLUMNS)
    current = BucketedTable(spark, f"{root}/current", raw.schema, buckets=buckets)
    ledger = lk.load_ledger
    if until is not None:
        ledger = ledger.filter(F.col("inserted_at") <= utc_literal(until))
    done = read_if_exists(spark, f"{root}/processed")
    new_loads = ledger.select("load_id")
    if done is not None:
        new_loads = new_loads.join(done.filter(F.col("run") <= prev).select("load_id"),
                                   "load_id", "left_anti")
    first_new = new_loads.agg(F.min("load_id")).first()[0]
    start = as_of - dt.timedelta(days=lookback_days)
    if first_new is None:
        if not prev or last_start == start.isoformat():
            return StepResult(MART, SKIPPED, 0)
        result = write_mart(current, root, prev, start)
        finish(spark, root, prev, marts_written + 1, start)
        return result

    # Load ids start with fixed-width epoch seconds and loads are appended in
    # that order, so a pushed lower bound on the id lets the scans skip files
    # and row groups of older loads; the semi join then keeps exactly the new
    # loads.
    incoming = committed(raw.filter(F.col("_load_id") >= first_new), new_loads)
    before, after = current.upsert(incoming, prev or None, run)

    delta = contributions(after).unionByName(contributions(before, -1))
    old_sums = read_if_exists(spark, f"{root}/sums/v{prev}") if prev else None
    if old_sums is not None:
        delta = old_sums.unionByName(delta)
    added_up(delta, "language", "day").write.mode("overwrite").parquet(f"{root}/sums/v{run}")
    result = write_mart(current, root, run, start)
    new_loads.withColumn("run", F.lit(run)).write.mode("overwrite").parquet(
        f"{root}/processed/run={run}"
    )
    finish(spark, root, run, 1, start)
    return result


def mart_repos_per_language_incremental(
    spark: SparkSession,
    folder: str,
    as_of: dt.datetime = LAKE_AS_OF,
    lookback_days: int = M.DEFAULT_LOOKBACK_DAYS,
    root: str | None = None,
    run_ends: tuple[dt.datetime, ...] = QUARTER_ENDS,
) -> DataFrame:
    """The per-language mart after processing every committed load in several runs.

    One run per instant in ``run_ends`` (loads committed by then), then one
    for the rest. The result equals a full rebuild of the mart.
    """
    root = root or fresh_dir(spark, "incremental-mart")
    lk = Lake(spark, folder)
    for until in (*run_ends, None):
        run_increment(lk, root, as_of, lookback_days, until)
    return spark.read.parquet(mart_path(root, MART))
