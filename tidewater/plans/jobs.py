"""Jobs that write the staging and mart layers.

Each output is replaced whole (``mode("overwrite")``); staging is skipped when
there are no raw rows and the marts are skipped when there is no staged table or
the lookback window is empty, leaving earlier outputs untouched. Row counts are
observed while writing, so no extra pass over the data is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import marts as M
from tidewater.operators.raw import committed_raw, once_per_row_id
from tidewater.operators.staging import recent_first, stage
from tidewater.operators.upsert import latest_per_key
from tidewater.session import configure
from tidewater.sources.tables import Lake, read_if_exists

WRITTEN = "written"
SKIPPED = "skipped"


@dataclass(frozen=True)
class StepResult:
    name: str
    status: str
    rows: int


def write_observed(df: DataFrame, path: str, name: str) -> StepResult:
    """Overwrite ``path`` with ``df`` and return the number of rows written."""
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return StepResult(name, WRITTEN, int(obs.get["rows"]))


def staging_path(root: str) -> str:
    return f"{root.rstrip('/')}/staging/repos"


def mart_path(root: str, mart: str) -> str:
    return f"{root.rstrip('/')}/marts/{mart}"


def run_staging(lake: Lake, out_root: str, mode: str = "upsert") -> StepResult:
    """Build the staged table from committed raw rows and overwrite it.

    ``mode="upsert"`` keeps the current version of each repository;
    ``mode="append"`` keeps every committed version.
    """
    if mode not in ("upsert", "append"):
        raise ValueError(f"unknown staging mode {mode!r}")
    rows = committed_raw(lake.raw_repos, lake.raw_repos_early, lake.load_ledger, dedupe=False)
    if rows.isEmpty():
        return StepResult("staging", SKIPPED, 0)
    current = latest_per_key(rows) if mode == "upsert" else once_per_row_id(rows)
    # Newest first: each file then covers a narrow range of update times, so
    # the marts' lookback filter skips every file but the newest ones.
    return write_observed(recent_first(stage(current)), staging_path(out_root), "staging")


# A mart is a function from the lookback window's rows to its table.
MartBuilder = Callable[[DataFrame], DataFrame]

def _sorted_repos_per_language(window: DataFrame) -> DataFrame:
    return M.by_count_desc(M.repos_per_language(window))


def _sorted_daily_activity(window: DataFrame) -> DataFrame:
    return M.by_date(M.daily_activity(window))


# Marts are small (one row per language or day), so sorting them before the
# write is cheap; readers still must not rely on file order.
DEFAULT_MARTS: dict[str, MartBuilder] = {
    "repos_per_language": _sorted_repos_per_language,
    "daily_activity": _sorted_daily_activity,
}


def run_marts(
    spark: SparkSession,
    staged: str | DataFrame,
    out_root: str,
    as_of: dt.datetime | None = None,
    lookback_days: int = M.DEFAULT_LOOKBACK_DAYS,
    marts: dict[str, MartBuilder] | None = None,
) -> list[StepResult]:
    """Apply the lookback once and overwrite every mart from the shared window.

    ``staged`` is the staged table's path (or an equivalent DataFrame).
    Users add marts by passing more builders. Missing staged input or an empty
    window skips every write and reports each mart as skipped.
    """
    return refresh_marts_counted(spark, staged, out_root, as_of, lookback_days, marts)[1]


def refresh_marts_counted(
    spark: SparkSession,
    staged: str | DataFrame,
    out_root: str,
    as_of: dt.datetime | None = None,
    lookback_days: int = M.DEFAULT_LOOKBACK_DAYS,
    marts: dict[str, MartBuilder] | None = None,
) -> tuple[int, list[StepResult]]:
    """:func:`run_marts`, also returning the number of rows in the window.

    The window is cached once (memory, spilling to disk) and counted, which
    both decides whether to skip and gives every mart the same input.
    """
    configure(spark)
    marts = marts or DEFAULT_MARTS
    as_of = as_of or M.now_utc()
    if isinstance(staged, str):
        staged = read_if_exists(spark, staged)
        if staged is None:
            return 0, [StepResult(name, SKIPPED, 0) for name in marts]
    window = M.lookback(staged, as_of, lookback_days).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = window.count()
        if n == 0:
            return 0, [StepResult(name, SKIPPED, 0) for name in marts]
        return n, [
            write_observed(build(window), mart_path(out_root, name), name)
            for name, build in marts.items()
        ]
    finally:
        window.unpersist()


def report(spark: SparkSession, results: list[StepResult], names=("name", "status", "rows")) -> DataFrame:
    """A job's step results as a small DataFrame."""
    schema = f"{names[0]} string, {names[1]} string, {names[2]} bigint"
    return spark.createDataFrame([(r.name, r.status, r.rows) for r in results], schema)
