"""Small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from tidewater.operators.marts import lookback
from tidewater.plans.loads import advance_cursor
from tidewater.sources.live_api import is_empty_page
from tidewater.sources.pages import page_index


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_the_lookback_cutoff_is_utc_in_every_driver_zone(spark, monkeypatch, zone, kind):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        rows = spark.sql("SELECT explode(array('2025-09-23 23:59:59', '2025-09-24 00:00:00', '2025-09-24 03:00:00')) AS t")
        kept = lookback(rows.selectExpr(f"CAST(t AS {kind}) AS updated_at"), dt.datetime(2025, 10, 1), 7)
        assert kept.count() == 2
    finally:
        monkeypatch.undo()
        time.tzset()


def test_pages_with_anything_but_objects_are_unusable(spark):
    bodies = ['[{"id": 1}, {"id": 2}]', "[]", "[\n\n]", '[{"id": 1}, 5]', '[{"id": 1}] junk', '{"id": 1}', "[null]", '[{"id"', None]
    rows = [(i, 1, "o", i, None, 200, b) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, fetch_id long, org string, page_no int, fetched_at timestamp, status int, body string")
    got = [(r.usable, r.n_records) for r in page_index(pages).orderBy("page_id").collect()]
    assert got == [(True, 2), (True, 0), (True, 0)] + [(False, None)] * 6


def test_an_empty_page_may_hold_white_space():
    assert is_empty_page("[\n\n]") and is_empty_page(" [ ]\n") and not is_empty_page("[{}]")


def test_a_load_that_died_before_its_ledger_row_leaves_one_cursor_per_source(spark, small_lake, tmp_path):
    first = advance_cursor(spark, small_lake, str(tmp_path)).collect()
    os.rename(tmp_path / "load_ledger.parquet", tmp_path / "lost")
    again = advance_cursor(spark, small_lake, str(tmp_path)).collect()
    assert sorted(r.source for r in again) == sorted(r.source for r in first)
