"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import lake_folder
from tidewater.llm.neighbours import nearest


def brute(rows, k=5):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for i, v in zip(ids, x, strict=True):
        if i % 50 == 0:
            score = np.round(x @ v, 12)
            out[int(i)] = [int(j) for j in ids[np.lexsort((ids, -score))] if j != i][:k]
    return out


def test_recall_on_all_queries(spark):
    df = spark.read.parquet(f"{lake_folder('sf0.1')}/embeddings.parquet")
    want = brute([(r.vec_id, r.embedding) for r in df.collect()])
    got = {}
    for r in nearest(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.keys() == want.keys()
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (7, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 1.0]), (50, [0.0, 2.0]),
            (5, None), (6, [0.0, 0.0]), (8, [float("nan"), 1.0]), (9, [None, 1.0]), (None, [1.0, 0.0]), (3, [1.0, 0.0]), (10, []), (11, [1.0])]
    df = spark.createDataFrame([(v, i, 0) for i, v in rows], "embedding array<float>, vec_id long, score int")
    got = [(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in nearest(df, F.col("vec_id") % 50 == 0, 3).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 3, 1.0), (0, 3, 7, 1.0), (50, 1, 4, 1.0), (50, 2, 0, 0.0), (50, 3, 1, 0.0)]
    assert nearest(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
