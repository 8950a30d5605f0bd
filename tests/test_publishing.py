"""Marts are published together or not at all."""

from __future__ import annotations

import datetime as dt

import pytest

from tidewater.plans.jobs import DEFAULT_MARTS
from tidewater.plans.publishing import publish_marts, published_marts
from tidewater.plans.repos import staged_rows

NAMES = ("repos_per_language", "daily_activity")


def test_a_failed_refresh_changes_nothing(spark, small_lake, tmp_path):
    staged, root = staged_rows(spark, small_lake).persist(), str(tmp_path)

    def totals():
        languages, days = published_marts(spark, root, *NAMES)
        return languages.agg({"repo_count": "sum"}).first()[0], days.agg({"push_count": "sum"}).first()[0]

    def fails(window):
        raise OSError("lost")

    with pytest.raises(LookupError):
        published_marts(spark, root, *NAMES)
    late, early = dt.datetime(2025, 10, 1), dt.datetime(2025, 7, 1)
    assert publish_marts(staged, root, late) == 0
    first = totals()
    assert first[0] == first[1] > 0
    with pytest.raises(OSError, match="lost"):
        publish_marts(staged, root, early, marts=DEFAULT_MARTS | {"daily_activity": fails})
    assert totals() == first
    assert publish_marts(staged, root, dt.datetime(2030, 1, 1)) is None
    assert totals() == first
    assert publish_marts(staged, root, early) == 1
    second = totals()
    assert second[0] == second[1] > first[0]
    staged.unpersist()
