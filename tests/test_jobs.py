"""Jobs that write: loads commit all-or-nothing, reruns change nothing, skips keep outputs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from conftest import duck_for, rows_of, sql_rows
from tidewater.plans import incremental, loads, repos, sql
from tidewater.plans.jobs import SKIPPED, WRITTEN, mart_path, run_marts
from tidewater.sources.tables import Lake


def fresh():
    return tempfile.mkdtemp(prefix="tidewater-job-")


def committed_roots(spark, out):
    lk = Lake(spark, out)
    if not lk.has("load_ledger"):
        return 0
    # Readers keep one copy per row id, so a retried load counts once.
    rows = lk.raw_repos.join(lk.load_ledger.select(F.col("load_id").alias("_load_id")),
                             "_load_id", "left_semi")
    return rows.select("_row_id").distinct().count()


def test_load_then_replay_admits_nothing_new(spark, small_lake):
    out = fresh()
    first = loads.run_load(Lake(spark, [small_lake, out]))
    assert first.status == WRITTEN and first.rows > 0
    again = loads.run_load(Lake(spark, [small_lake, out]))
    assert again.status == SKIPPED
    assert committed_roots(spark, out) == first.rows


def test_full_refresh_reports_every_stage(spark, small_lake):
    got = {r.stage: (r.status, r.rows) for r in loads.run_full_refresh(spark, small_lake).collect()}
    assert list(got) == ["ingest", "staging", "repos_per_language", "daily_activity"]
    assert all(status == WRITTEN for status, _ in got.values())
    skipped = loads.run_full_refresh(spark, small_lake, skip_ingest=True).collect()
    assert skipped[0].stage == "ingest" and skipped[0].status == SKIPPED and skipped[0].rows == 0


def test_empty_window_skips_and_keeps_old_marts(spark, small_lake):
    out = fresh()
    staged = repos.staged_rows(spark, small_lake)
    written = run_marts(spark, staged, out, dt.datetime(2025, 10, 1))
    assert all(r.status == WRITTEN for r in written)
    kept = rows_of(spark.read.parquet(mart_path(out, "repos_per_language")))
    later = run_marts(spark, staged, out, dt.datetime(2030, 1, 1))
    assert all(r.status == SKIPPED and r.rows == 0 for r in later)
    assert rows_of(spark.read.parquet(mart_path(out, "repos_per_language"))) == kept


def test_only_a_missing_staged_table_skips_the_marts(spark, tmp_path):
    assert {r.status for r in run_marts(spark, str(tmp_path / "none"), str(tmp_path))} == {SKIPPED}
    (tmp_path / "broken").mkdir()
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        run_marts(spark, str(tmp_path / "broken"), str(tmp_path))


def test_incremental_mart_equals_rebuild_and_rerun_skips(spark, small_lake):
    root = fresh()
    got = incremental.mart_repos_per_language_incremental(spark, small_lake, root=root)
    assert rows_of(got) == sql_rows(duck_for(small_lake), sql.MART_REPOS_PER_LANGUAGE_SQL)
    again = incremental.run_increment(Lake(spark, small_lake), root, dt.datetime(2025, 10, 1))
    assert again.status == SKIPPED


def test_incremental_mart_in_one_run_equals_many(spark, small_lake):
    one = incremental.mart_repos_per_language_incremental(spark, small_lake, root=fresh(),
                                                          run_ends=())
    many = incremental.mart_repos_per_language_incremental(spark, small_lake, root=fresh())
    assert rows_of(one) == rows_of(many)


def test_layer_summary_counts_files_and_zero_for_missing(spark, small_lake):
    got = {r.layer: r for r in loads.layer_summary(spark, small_lake).collect()}
    assert set(got) == {"raw", "staging", "marts"}
    assert got["raw"].files >= 7 and got["staging"].files >= 1 and got["marts"].files >= 2
    empty = loads.layer_files(spark, {"marts": [fresh() + "/nothing"]}).collect()
    assert [(r.layer, r.files, r.megabytes) for r in empty] == [("marts", 0, 0.0)]


def test_quarantine_keeps_unusable_bodies_unchanged(spark, odd_lake):
    from tidewater.plans import ingest

    out = fresh() + "/quarantine"
    listed = ingest.quarantine_bad_pages(spark, odd_lake, out_path=out)
    stored = spark.read.parquet(out)
    pages = Lake(spark, odd_lake).api_pages
    same = stored.join(pages.select("page_id", F.col("body").alias("_orig")), "page_id")
    assert same.count() == stored.count() == listed.count() > 0
    assert same.filter(F.col("body") != F.col("_orig")).count() == 0
    assert set(r.reason for r in listed.collect()) <= {"http_error", "unparseable"}


def test_staged_table_is_written_newest_first(spark, odd_lake):
    from tidewater.plans.jobs import run_staging, staging_path

    out = fresh()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        run_staging(Lake(spark, odd_lake), out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    staged = spark.read.parquet(staging_path(out)).select(
        F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("pos"), "updated_at"
    )
    by_file = {}
    for r in staged.collect():
        by_file.setdefault(r.f, []).append((r.pos, r.updated_at))
    ranges = []
    for name in sorted(by_file):
        times = [t for _, t in sorted(by_file[name]) if t is not None]
        assert times == sorted(times, reverse=True)
        if times:
            ranges.append((times[0], times[-1]))
    # Files in name order hold ever older rows: each file's newest row is no
    # newer than the previous file's oldest.
    for (_, low_of_previous), (high_of_next, _) in zip(ranges, ranges[1:]):
        assert high_of_next <= low_of_previous
