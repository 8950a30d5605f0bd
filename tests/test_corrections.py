"""Checked loads, loads taken back, erased repositories and star forecasts: the rules they must keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import duck_for, lake_folder, rows_of
from tidewater.functions import load_number
from tidewater.operators.raw import committed
from tidewater.plans import admission, corrections
from tidewater.plans.forecast import forecast_stars
from tidewater.plans.jobs import staging_path
from tidewater.plans.repos import lake, raw_rows, staged_rows
from tidewater.plans.sql import COMMITTED_RAW_CTE


@pytest.fixture(scope="module")
def given(spark):
    return lake(spark, lake_folder("sf0.01"))


def test_loads_checked_in_turns_count_as_those_checked_at_once(spark, given, tmp_path):
    together = rows_of(admission.check_new_loads(given, str(tmp_path / "once")))
    middle = given.load_ledger.select(F.percentile_approx(load_number("load_id"), 0.5)).first()[0]
    turns = str(tmp_path / "turns")
    early = given.with_tables(load_ledger=given.load_ledger.filter(load_number("load_id") < F.lit(middle)))
    first = rows_of(admission.check_new_loads(early, turns))
    # A run that stopped before its ledger rows were written leaves a batch that the next run replaces.
    spark.range(1).selectExpr("'made up' AS _row_id", "id", "'0.0' AS _load_id").write.parquet(f"{turns}/raw_repos.parquet/check_batch=2")
    second = rows_of(admission.check_new_loads(given, turns))
    assert first and second and sorted(first + second) == sorted(together)
    assert rows_of(admission.check_new_loads(given, turns)) == []
    kept, refused = (spark.read.parquet(f"{turns}/{name}.parquet") for name in ("raw_repos", "quarantine"))
    assert kept.count() == sum(r[2] for r in together) == kept.select("_row_id").distinct().count()
    assert kept.count() + refused.count() == sum(r[1] for r in together)
    assert rows_of(refused.groupBy("reason").count()) == sorted(
        (name, total) for name, total in zip(("repeated_rows", "uncastable", "repeated_versions"), map(sum, list(zip(*together))[3:])) if total)


def test_reasons_apply_in_order(spark):
    # Made-up rows: row a comes twice, b does not fit, c repeats a's version and d only b's, which was not accepted.
    rows = [(0, "a", "2.0", 1, 5), (1, "a", "2.0", 1, 5), (2, "b", "2.0", 2, 2**31), (3, "c", "10.0", 1, 6), (4, "d", "10.0", 2, None)]
    df = spark.createDataFrame(rows, "arrival long, _row_id string, _load_id string, id long, stargazers_count long").selectExpr(
        "*", "CAST(NULL AS timestamp) AS updated_at", "0L AS forks_count")
    got = {r.arrival: r.reason for r in admission.set_aside(df).collect()}
    assert got == {1: "repeated_rows", 2: "uncastable", 3: "repeated_versions"}


def test_lake_after_a_roll_back_is_as_if_the_loads_never_were(spark, given, tmp_path):
    corrections.roll_back_loads(spark, given, str(tmp_path))
    left = given.load_ledger.filter("inserted_at < '2025-09-15' OR inserted_at >= '2025-09-22'")
    assert left.count() < given.load_ledger.count()
    want = staged_rows(spark, given.with_tables(load_ledger=left))
    assert rows_of(spark.read.parquet(staging_path(str(tmp_path)))) == rows_of(want)
    state = spark.read.parquet(f"{tmp_path}/cursor_state.parquet")
    wrong = given.load_ledger.join(left, "load_id", "left_anti")
    back = committed(given.cursor_state, wrong, "load_id").groupBy("source").agg(F.min(load_number("load_id")).alias("first"))
    assert back.count() > 0
    assert state.join(back, "source").filter(load_number("load_id") >= F.col("first")).isEmpty()
    others = given.cursor_state.join(back, "source", "left_anti")
    assert rows_of(state.join(back, "source", "left_anti").select("source", "state_version")) == rows_of(others.select("source", "state_version"))


def test_erasing_rewrites_only_the_files_it_must(spark, given, tmp_path):
    source, out = str(tmp_path / "lake"), str(tmp_path / "out")
    for name in ("raw_repos", "raw_repos_early", "raw_repo_topics", "load_ledger"):
        table = given.table(name)
        dealt = table.repartitionByRange(40, "id") if "id" in table.columns else table
        dealt.write.parquet(f"{source}/{name}.parquet")
    counts = {r.table_name: r for r in corrections.erase_private_repositories(spark, source, out).collect()}
    files = spark.read.parquet(f"{out}/raw_repos.parquet-files")
    kept, replaced = files.filter("state = 'kept'"), files.filter("state = 'replaced'")
    assert kept.count() > 0 and replaced.count() > 0
    rewritten = spark.read.parquet(f"{out}/raw_repos.parquet")
    assert rewritten.count() == replaced.selectExpr("sum(rows - erased)").first()[0]
    untouched = spark.read.parquet(*[r.path for r in kept.collect()])
    assert untouched.count() + rewritten.count() == counts["raw_repos"].rows_after < counts["raw_repos"].rows_before
    erased = spark.read.parquet(f"{out}/erased_ids")
    want = staged_rows(spark, given).join(erased.withColumnRenamed("id", "repo_id"), "repo_id", "left_anti")
    assert rows_of(spark.read.parquet(staging_path(out))) == rows_of(want)


def test_forecast_beats_the_last_count_and_ignores_the_future(spark, given):
    got = forecast_stars(spark, given)
    con = duck_for(lake_folder("sf0.01"))
    con.register("forecasts", got.toPandas())
    seen, last, ours = con.execute(COMMITTED_RAW_CTE + """, later AS (
        SELECT id, max_by(stargazers_count, updated_at) AS stars FROM raw_rows
        WHERE stargazers_count IS NOT NULL AND updated_at >= TIMESTAMPTZ '2025-09-24 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
        GROUP BY id)
        SELECT count(*), sum(abs(stars - last_stars)), sum(abs(stars - forecast)) FROM forecasts JOIN later USING (id)""").fetchone()
    assert seen >= 50 and ours <= 0.8 * float(last)
    past = given.with_tables(**{name: given.table(name).filter("updated_at <= '2025-09-01'") for name in ("raw_repos", "raw_repos_early")})
    assert rows_of(forecast_stars(spark, past)) == rows_of(got)
    assert got.filter("forecast IS NULL OR forecast < 0").isEmpty()
    nothing = forecast_stars(spark, given, as_of=dt.datetime(1990, 1, 1))
    assert nothing.isEmpty() and raw_rows(spark, given).count() > 0
