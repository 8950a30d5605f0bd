"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest

from conftest import duck_for, lake_folder
from tidewater.plans import analytics, sql


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def folder(request):
    return lake_folder(request.param)


def test_distinct_repos_within_five_percent(spark, folder):
    got = {r.language: r.approx_repos
           for r in analytics.approx_distinct_repos_per_language(spark, folder).collect()}
    exact = dict(duck_for(folder).execute(sql.DISTINCT_REPOS_PER_LANGUAGE_SQL).fetchall())
    assert set(got) == set(exact)
    for lang, n in exact.items():
        assert abs(got[lang] - n) <= 0.05 * n, lang


def test_star_quantiles_within_one_percent_of_rank(spark, folder):
    con = duck_for(folder)
    got = {r.language: r for r in
           analytics.approx_star_quantiles_per_language(spark, folder).collect()}
    exact = {r[0]: r for r in con.execute(sql.STAR_QUANTILE_RANKS_SQL).fetchall()}
    values = {}
    for lang, stars in con.execute(
        sql.STAGED_CTE + "SELECT language, list(stars ORDER BY stars) FROM staged "
        "WHERE stars IS NOT NULL GROUP BY 1"
    ).fetchall():
        values[lang] = stars
    for lang, row in got.items():
        if lang not in exact:
            assert row.n == 0 and row.p50 is None
            continue
        n = exact[lang][1]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(values[lang]) if s == v]
            assert ranks, (lang, q, v)
            slack = 0.01 * n
            assert min(abs(r - target) for r in ranks) <= max(slack, 0.5), (lang, q)
