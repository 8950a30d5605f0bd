"""Hard negatives on small hand-made tables and against a search through all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.hard_negatives import SortedLists, hard_negatives, score_window

SCHEMA = "vec_id long, label int, embedding array<double>, score int"


def mined(df, **options):
    return [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 100 == 0, **options).orderBy("anchor_id", "positive_id", "rank").collect()]


def brute(rows, positives=5, negatives=10):
    found = []
    vectors = {i: [int(np.floor(x * 256)) for x in v] for i, _, v in rows}
    for who, label, _ in rows:
        if who % 100:
            continue
        score = {i: sum(a * b for a, b in zip(vectors[who], vectors[i], strict=True)) for i in vectors}
        order = sorted(rows, key=lambda r: (-score[r[0]], r[0]))
        for p in [i for i, other, _ in order if other == label and i != who][:positives]:
            fitting = [i for i, other, _ in order if other != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(who, p, n, i, score[p], score[i]) for n, i in enumerate(fitting[:negatives], 1)]
    return sorted(found)


def test_random_rows_in_blocks(spark):
    rng = np.random.default_rng(4)
    # Few distinct values, so that many scores tie.
    rows = [(i, int(rng.integers(3)), (rng.integers(-2, 4, 6) / 4).tolist()) for i in range(0, 1500, 5)]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    assert mined(df) == mined(df, block_rows=40) == brute(rows)


def test_one_vector_with_many_copies(spark):
    rows = [(i, i % 2, [0.5, 0.25] if i % 3 else [0.5, -0.25]) for i in range(600)]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    assert mined(df) == brute(rows)


def test_odd_rows(spark):
    big = 2.0**22
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 9.0]), (2, 2, [0.5, 9.0]), (3, None, [0.5, 0.0]), (4, 2, None), (5, 2, [0.5, None]),
            (6, 2, [float("nan"), 0.0]), (None, 2, [0.5, 0.0]), (7, 2, [0.5]), (100, 3, []), (200, 4, [0.0, 0.0]), (201, 4, [1.0, 1.0]),
            (300, 5, [big, 1 / 256, 0.0]), (301, 5, [big, 0.0, 0.0]), (302, 6, [big / 2, 1 / 256, 0.0])]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = mined(df)
    assert (0, 1, 1, 2, 65536, 32768) in got
    assert {r[3] for r in got if r[0] == 0} == {2}
    # A zero anchor scores zero with everything.
    assert [r[1:] for r in got if r[0] == 200] == [(201, 1, 0, 0, 0), (201, 2, 1, 0, 0), (201, 3, 2, 0, 0)]
    assert [r[3] for r in got if r[0] == 300] == [302]
    assert mined(df.limit(0)) == []


def test_search_stops_early():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.standard_normal((20_000, 2)) * 256)
    lists = SortedLists(np.arange(20_000), np.zeros(20_000, int), vectors)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            found = super().__getitem__(key)
            Counted.read += isinstance(key, np.ndarray) and len(found)
            return found

    lists.vectors = lists.vectors.view(Counted)
    [(rows, _)] = lists.best(np.array([200.0, -30.0]), np.ones(20_000, bool), [(-np.inf, np.inf)], 5)
    assert rows.tolist() == np.lexsort((np.arange(20_000), -(vectors @ [200, -30])))[:5].tolist()
    assert Counted.read < 4_000


def test_windows_take_whole_percentages():
    assert score_window(101, 30, 90) == (31, 90)
    assert score_window(0, 30, 90) == (0, 0)
    low, high = score_window(-100, 30, 90)
    assert low > high
