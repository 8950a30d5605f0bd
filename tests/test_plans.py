"""Physical plans keep the properties large lakes depend on."""

from __future__ import annotations

import datetime as dt
import io
import tempfile
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from tidewater.operators import marts as M
from tidewater.operators.upsert import latest_per_key
from tidewater.plans import analytics, audit, history, ingest, repos, staging


def plan_of(df, mode="formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_lookback_cutoff_reaches_the_parquet_scan(spark, small_lake):
    path = tempfile.mkdtemp(prefix="staged-") + "/repos"
    repos.staged_rows(spark, small_lake).write.parquet(path)
    window = M.lookback(spark.read.parquet(path), dt.datetime(2025, 10, 1))
    plan = plan_of(window)
    assert "GreaterThanOrEqual(updated_at,2025-09-24" in plan


def test_staging_reads_only_the_columns_it_uses(spark, small_lake):
    plan = plan_of(repos.staged_rows(spark, small_lake))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans
    for line in scans:
        assert "html_url" not in line and "node_id" not in line


def test_latest_version_is_limited_before_the_shuffle(spark, small_lake):
    plan = plan_of(latest_per_key(repos.raw_rows(spark, small_lake, dedupe=False)), "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan


QUERIES = [
    staging.stage_repos_append, staging.upsert_latest_per_repo,
    history.repo_version_history, history.replay_loads_in_order,
    audit.load_ledger_report, audit.verify_cursor_state, ingest.advanced_cursor_values,
    ingest.page_walk_health, analytics.top_repos_per_language, analytics.topic_repo_counts,
    analytics.approx_top_topics,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation_in_query_plans(spark, small_lake, query):
    plan = plan_of(query(spark, small_lake), "simple")
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_mart_window_reads_only_recent_raw_versions(spark, small_lake):
    window = repos.staged_window_rows(spark, small_lake, dt.datetime(2025, 10, 1))
    pushed = [line for line in plan_of(window, "simple").splitlines()
              if "FileScan" in line and "raw_repos" in line]
    assert len(pushed) == 2
    assert all("GreaterThanOrEqual(updated_at," in line for line in pushed)


@pytest.mark.parametrize("lake_name", ["sf0.001", "odd"])
def test_window_before_upsert_equals_window_after(spark, lake_name):
    from conftest import lake_folder, rows_of

    folder = lake_folder(lake_name)
    as_of = dt.datetime(2025, 10, 1)
    early = repos.staged_window_rows(spark, folder, as_of)
    late = M.lookback(repos.staged_rows(spark, folder), as_of)
    assert rows_of(early) == rows_of(late)


def test_rows_of_a_union_are_dealt_out_after_it(spark):
    # How the union's inputs are partitioned may change while the query runs.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loads, rows = spark.range(6), [spark.range(n).selectExpr("id % 7 AS id") for n in (20, 30)]
        counts = rows[0].union(rows[1]).join(loads, "id", "left_semi").groupBy("id").count()
        plan = [line.strip(" :+-") for line in plan_of(counts, "simple").splitlines()]
        assert counts.count() == 6
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert any(line.startswith("Exchange hashpartitioning") for line in plan[:plan.index("Union")]), plan
