"""Properties: exact rounding, partition-count independence, list round trips."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows_of
from tidewater.functions import mean_rounded
from tidewater.plans import repos


def half_away(total: int, n: int, digits: int) -> float:
    q = Decimal(total) / Decimal(n)
    return float(q.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 50)), min_size=1, max_size=40),
       st.sampled_from([1, 2]))
def test_mean_rounded_is_exact_half_away_from_zero(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "t bigint, n bigint")
    got = [r.m for r in df.select(mean_rounded("t", "n", digits).alias("m")).collect()]
    assert got == [half_away(t, n, digits) for t, n in pairs]


def test_mean_of_nothing_is_null(spark):
    df = spark.createDataFrame([(0, 0), (None, 0)], "t bigint, n bigint")
    assert [r.m for r in df.select(mean_rounded("t", "n", 1).alias("m")).collect()] == [None, None]


def test_staged_window_matches_staged_table_on_every_lake_day(spark, small_lake):
    import datetime as dt

    from tidewater.operators import marts as M

    for day in (1, 15, 28):
        as_of = dt.datetime(2025, 9, day)
        early = repos.staged_window_rows(spark, small_lake, as_of, 3)
        late = M.lookback(repos.staged_rows(spark, small_lake), as_of, 3)
        assert rows_of(early) == rows_of(late)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(-50, 50)), min_size=1, max_size=60,
                unique_by=lambda t: t[0]),
       st.integers(1, 7))
def test_running_totals_equal_a_single_window(spark, rows, slices):
    from pyspark.sql import Window

    from tidewater.operators.sequence import running_totals

    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = running_totals(df, [F.col("k")], {"pos": F.lit(1), "total": F.col("v")}, slices)
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "v", F.count(F.lit(1)).over(w).alias("pos"), F.sum("v").over(w).alias("total"))
    assert sorted(got.select("k", "v", "pos", "total").collect()) == sorted(want.collect())
