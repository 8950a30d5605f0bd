"""Discovery reports and upkeep jobs on a small made-up lake, with results worked out by hand."""

from __future__ import annotations

import pytest

from conftest import rows_of
from tidewater.plans import discovery

EARLY = ("_row_id string, _load_id string, id long, name string, full_name string, description string, owner__login string, "
         "stargazers_count int, forks_count int, created_at timestamp, updated_at timestamp, pushed_at timestamp")
LATER = EARLY.replace(" int", " long") + (", language string, visibility string, default_branch string, license__key string, "
                                          "license__name string, license__spdx_id string")


def repo(row, load, id, day, stars, org="acme", created="2020-01-01", **more):
    base = {"_row_id": row, "_load_id": load, "id": id, "name": f"r{id}", "full_name": f"{org}/r{id}", "owner__login": org,
            "stargazers_count": stars, "forks_count": 0, "created_at": created, "updated_at": day}
    return base | more


@pytest.fixture(scope="module")
def made_up_lake(spark, tmp_path_factory):
    """Made-up rows: load 9.0 never committed, row c was landed twice, repository 4 is new in September."""
    folder = str(tmp_path_factory.mktemp("lake"))

    def write(name, rows, schema):
        columns = [c.split() for c in schema.split(", ")]
        text = spark.createDataFrame([tuple(None if r.get(c) is None else str(r[c]) for c, _ in columns) for r in rows],
                                     ", ".join(f"{c} string" for c, _ in columns))
        text.selectExpr(*[f"CAST({c} AS {t}) AS {c}" for c, t in columns]).write.parquet(f"{folder}/{name}.parquet")

    write("raw_repos_early", [repo("a", "1.0", 1, "2025-02-01", 10), repo("b", "1.0", 2, "2025-02-01", 5)], EARLY)
    c = repo("c", "2.0", 1, "2025-09-20", 40, language="C", license__key="mit")
    write("raw_repos", [
        c, c,
        repo("d", "2.0", 3, "2025-09-20", 900, org="zeta"),
        repo("e", "10.0", 4, "2025-09-25", 7, created="2025-09-10", language=""),
        repo("f", "10.0", 1, "2025-09-25", 41, language="Rust"),
        repo("g", "9.0", 2, "2025-09-30", 10_000),
    ], LATER)
    write("load_ledger", [
        {"load_id": "1.0", "inserted_at": "2025-02-02"}, {"load_id": "2.0", "inserted_at": "2025-09-21"},
        {"load_id": "10.0", "inserted_at": "2025-09-26"}], "load_id string, inserted_at timestamp")
    write("raw_repo_topics", [
        {"_row_id": f"{p}{v}", "_parent_id": p, "value": v, "_list_idx": 0}
        for p, v in [("f", "web"), ("f", "cli"), ("e", "web"), ("d", "cli"), ("d", "web"), ("c", "old"), ("g", "web"), ("b", "db")]
    ], "_row_id string, _parent_id string, value string, _list_idx long")
    pages = [(1, 1, "acme", 1, 200, '[{"id": 1}, {"id": 4}]'), (2, 1, "acme", 2, 200, "[ ]"),
             (3, 2, "zeta", 1, 500, ""), (4, 2, "zeta", 2, 200, "[]")]
    write("api_pages", [dict(zip(("page_id", "fetch_id", "org", "page_no", "status", "body"), p), fetched_at="2025-10-02")
                        for p in pages],
          "page_id long, fetch_id long, org string, page_no int, status int, body string, fetched_at timestamp")
    return folder


def test_trending_counts_new_repositories_whole_and_skips_those_with_an_unknown_past(spark, made_up_lake):
    got = [tuple(r) for r in discovery.trending_repositories(spark, made_up_lake).collect()]
    assert got == [(1, 1, "acme/r1", "Rust", 41, 31), (2, 4, "acme/r4", "", 7, 7), (3, 2, "acme/r2", "Unknown", 5, 0)]


def test_related_topics_use_current_versions_only(spark, made_up_lake):
    # Four current repositories have topics: web on three of them, cli on two, both on two.
    assert rows_of(discovery.related_topics(spark, made_up_lake)) == [("cli", "web", 2, round(2 * 4 / (2 * 3), 6))]


def test_a_failed_walk_removes_nothing(spark, made_up_lake):
    got = discovery.removed_repositories(spark, made_up_lake).select("id", "org", "stargazers_count").collect()
    assert [tuple(r) for r in got] == [(2, "acme", 5)]


def test_requests_are_planned_longest_waiting_first(spark, made_up_lake):
    got = discovery.plan_api_requests(spark, made_up_lake, per_hour=3).drop("last_loaded_at")
    assert rows_of(got) == [("acme", 3, 2, 0, 1), ("zeta", 1, 2, 0, 0)]
