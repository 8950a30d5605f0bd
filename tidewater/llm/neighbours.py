"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected to a few dimensions by a fixed Gaussian matrix, which
keeps distances up to a chi-square factor. A kd-tree over the projections gives
a query its neighbours there leaf by leaf, nearest first, and each is verified
on the original vectors. The search of a query stops when a vector closer than
its present k-th neighbour would lie this far away in the projection with a
probability of less than one percent.

The index and the queries are dealt into blocks of fixed size, and each pair of
blocks is one task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 8  # of the projection; even, so that the chi-square test has a closed form
CONFIDENCE = 0.99
LEAF = 256
INDEX_BLOCK, QUERY_BLOCK = 20_000, 5_000


def chi_square(x: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The chi-square distribution function for an even number of dimensions."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(dimensions // 2))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of the kd-tree's leaves: halves at the median of the widest dimension."""
    pending, found = [np.arange(len(points))], []
    while pending:
        rows = pending.pop()
        if len(rows) <= LEAF:
            found.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        order = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
        pending += [order[: len(rows) // 2], order[len(rows) // 2 :]]
    return found


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each pair of rows, the same for equal rows wherever they stand."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest found: query positions, row positions and cosines, unordered."""
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest.
    order = np.argsort(ids, kind="stable")
    _, group = np.unique(vectors[order], axis=0, return_inverse=True)
    by_group = np.argsort(group.ravel(), kind="stable")
    first = np.searchsorted(group.ravel()[by_group], group.ravel()[by_group])
    rows = order[by_group[np.arange(len(order)) - first <= k]]

    unit = vectors[rows] / np.linalg.norm(vectors[rows], axis=1, keepdims=True)
    asked = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    matrix = np.random.default_rng(11).standard_normal((vectors.shape[1], DIMENSIONS))
    points, at = unit @ matrix, asked @ matrix
    tree = leaves(points)
    low, high = (np.array([f(points[leaf], axis=0) for leaf in tree]) for f in (np.min, np.max))
    away = np.stack([(np.maximum(0, np.maximum(a - at, at - b)) ** 2).sum(1) for a, b in zip(low, high, strict=True)], 1)
    best = np.full((len(queries), k), -2.0)
    found: list[tuple[np.ndarray, ...]] = []

    def verify(leaf: int, who: np.ndarray) -> None:
        if not len(who):
            return
        members = tree[leaf]
        score = asked[who] @ unit[members].T
        score[query_ids[who][:, None] == ids[rows[members]][None, :]] = -3
        q, m = np.nonzero(score >= np.maximum(best[who, :1], -2) - 1e-9)
        found.append((who[q], members[m], score[q, m]))
        both = np.concatenate((best[who], np.partition(score, -min(k, len(members)), axis=1)[:, -min(k, len(members)) :]), 1)
        best[who] = np.sort(both, axis=1)[:, -k:]

    nearest_leaf = away.argmin(1)
    for leaf in range(len(tree)):
        verify(leaf, np.flatnonzero(nearest_leaf == leaf))
    for leaf in np.argsort(away.mean(0)):
        distance = np.maximum(2 - 2 * best[:, 0], 1e-12)
        going = (chi_square(away[:, leaf] / distance) < CONFIDENCE) & (nearest_leaf != leaf)
        verify(leaf, np.flatnonzero(going))
    q, m, score = (np.concatenate(x) for x in zip(*found, strict=True))
    keep = score >= best[q, 0] - 1e-9
    q, m = q[keep], rows[m[keep]]
    return q, m, cosine(vectors[m], queries[q])


def _search_blocks(k: int):
    def run(table: pa.Table) -> pa.Table:
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
        vectors = np.array(table["vector"].to_pylist(), float)
        q, m, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        if asks.any() and not asks.all():
            q, m, score = search(ids[~asks], vectors[~asks], ids[asks], vectors[asks], k)
        top = np.lexsort((ids[~asks][m], -score, q))
        top = top[np.arange(len(top)) - np.searchsorted(q[top], q[top]) < k]
        return pa.table({"query_id": ids[asks][q[top]], "vec_id": ids[~asks][m[top]], "score": score[top]})

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows by cosine for every row that ``is_query`` picks.

    Reads ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine in double precision; ties go to the
    smaller ``vec_id``. A query's own id is no candidate. Rows without an id,
    and vectors that are NULL, empty, zero or hold NULL or non-finite numbers,
    take no part; only vectors of one length are compared. Repeated rows count
    once. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("asks")).where(
        "vec_id IS NOT NULL AND vector IS NOT NULL"
        " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)"
    ).dropDuplicates()
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    index_blocks, query_blocks = (max(1, -(-n // size)) for n, size in zip(sizes, (INDEX_BLOCK, QUERY_BLOCK), strict=True))

    def dealt(df: DataFrame, asks: bool, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select(
            "vec_id", "vector", F.size("vector").alias("length"), F.lit(asks).alias("asks"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks).cast("long")).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
        )

    pairs = dealt(rows, False, "i", index_blocks, "q", query_blocks).unionByName(
        dealt(rows.where("asks"), True, "q", query_blocks, "i", index_blocks)
    )
    found = pairs.groupBy("length", "i", "q").applyInArrow(_search_blocks(k), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
