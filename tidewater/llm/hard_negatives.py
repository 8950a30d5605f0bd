"""Hard negatives for contrastive training, by the threshold algorithm.

For every anchor the best rows of its own label are positives, and the best rows
of other labels that score well below a positive, yet not far below, are the
hard negatives to train against.

Each task holds one block of the table with its rows sorted by every dimension.
An anchor reads these lists side by side, from the end that its sign favours,
and scores each new row exactly. No unread row can score more than the sum over
the values last read; once this threshold is strictly below the last score kept
in every window, the search ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import fresh_dir

SCALE = 256
#: Rows of one block. Anchors pass through a block a batch at a time.
BLOCK_ROWS = 50_000
FIRST_STEP = 32
LARGEST = (1 << 63) - 1


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers of 1/256, rounded down.

    They stay doubles while every inner product of two rows is exact in them,
    and become Python integers beyond that.
    """
    scaled = np.nan_to_num(np.floor(vectors * SCALE))
    if scaled.size and np.abs(scaled).max() ** 2 * scaled.shape[1] >= 2**53:
        return np.vectorize(int, otypes=[object])(scaled)
    return scaled


class SortedLists:
    """A block's rows, and their order by every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        # A last dimension of zeros gives rows to anchors without any other.
        self.ids, self.labels, self.vectors = ids, labels, np.pad(vectors, ((0, 0), (0, 1)))
        self.order = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32).T.copy()

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (lowest, highest), its ``k`` best allowed rows and their scores."""
        anchor = np.append(anchor, 0)
        n, used = len(self.ids), np.flatnonzero(anchor)
        used = used if len(used) else np.array([len(anchor) - 1])
        weights = anchor[used]
        falls = (weights > 0)[:, None]
        seen, rows, scores = ~allowed, np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        depth, step = 0, FIRST_STEP
        while depth < n:
            at = np.arange(depth, min(depth + step, n))
            read = self.order[used[:, None], np.where(falls, n - 1 - at, at)]
            new = np.zeros(n, bool)
            new[read.ravel()] = True
            new = np.flatnonzero(new & ~seen)
            seen[new] = True
            rows, scores = np.concatenate((rows, new)), np.concatenate((scores, self.vectors[new] @ anchor))
            depth, step = depth + len(at), step * 2
            threshold = self.vectors[read[:, -1], used] @ weights
            if all(threshold < self._last_kept(scores, window, k) for window in windows):
                break
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            inside = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))][:k]
            found.append((rows[inside], scores[inside]))
        return found

    @staticmethod
    def _last_kept(scores: np.ndarray, window: tuple, k: int):
        inside = scores[(scores >= window[0]) & (scores <= window[1])]
        return np.sort(inside)[-k] if len(inside) >= k else window[0]


def score_window(positive: int, low: int, high: int) -> tuple[int, int]:
    """The scores of ``low`` to ``high`` percent of a positive score, both included."""
    return -(-low * positive // 100), high * positive // 100


def _matrix(rows: pa.RecordBatch | pa.Table, length: int) -> np.ndarray:
    parts = [part.flatten().to_numpy() for part in getattr(rows["vector"], "chunks", [rows["vector"]])]
    return np.concatenate(parts).reshape(len(rows), length)


def _search(k: int, percents: tuple[int, int] | None):
    """Find an anchor's positives, or its negatives in a window for each positive."""

    def answers(lists: SortedLists, batch: pa.RecordBatch, anchors: np.ndarray) -> Iterator[tuple]:
        known = batch["positives"].to_pylist()
        for who, label, anchor, positives in zip(batch["vec_id"].to_pylist(), batch["label"].to_pylist(), anchors, known, strict=True):
            if percents is None:
                windows, allowed, positives = [(-np.inf, np.inf)], (lists.labels == label) & (lists.ids != who), [{}]
            else:
                windows, allowed = [score_window(p["score"], *percents) for p in positives], lists.labels != label
            for positive, (rows, scores) in zip(positives, lists.best(anchor, allowed, windows, k), strict=True):
                for vec_id, score in zip(lists.ids[rows].tolist(), scores.tolist(), strict=True):
                    yield who, positive.get("vec_id"), positive.get("score"), vec_id, max(-LARGEST, min(LARGEST, int(score)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, lists = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "block", "asks")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if start == stop:
                    continue
                part, here = batch.slice(start, stop - start), tuple(keys[start, :2])
                if here != place:
                    place, held, lists = here, [], None
                if not keys[start, 2]:
                    held.append(part)
                    continue
                if lists is None and held:
                    table = pa.Table.from_batches(held)
                    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
                    lists, held = SortedLists(ids, labels, whole_numbers(_matrix(table, place[0]))), []
                if lists is not None:
                    anchors = whole_numbers(_matrix(part, place[0]))
                    if object in (anchors.dtype, lists.vectors.dtype) or _inexact(anchors, lists.vectors):
                        anchors, lists.vectors = (np.vectorize(int, otypes=[object])(x) if x.size else x for x in (anchors, lists.vectors))
                    columns = list(zip(*answers(lists, part, anchors), strict=True)) or [()] * 5
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
                    )

    return run


def _inexact(a: np.ndarray, b: np.ndarray) -> bool:
    return bool(a.size and b.size and np.abs(a).max() * np.abs(b).max() * b.shape[1] >= 2**53)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percents: tuple[int, int] = (30, 90),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Hard negatives of every anchor that ``is_anchor`` picks, for each of its positives.

    Reads ``vec_id``, ``embedding`` and ``label``. Scores are inner products of
    the components in whole 1/256, rounded down; higher ones come first, ties by
    the smaller ``vec_id``. An anchor's positives are its first ``positives``
    other rows of the same label. For each, the first ``negatives`` rows of other
    labels are returned that score from the first to the second of ``percents``
    percent of the positive's score: ``anchor_id``, ``positive_id``, ``rank`` from
    1, ``negative_id``, ``positive_score``, ``negative_score``. Fewer are returned
    where there are no more, none for a positive with a negative score.

    Rows without an id or a label, and vectors that are NULL or hold NULL or
    non-finite numbers, take no part; only vectors of one length are compared.
    Repeated rows count once. Scores beyond 64 bits are returned as the largest
    such number. Other columns are ignored.
    """
    spark = vectors.sparkSession
    path = fresh_dir(spark, "negatives")
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"
        " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    ).dropDuplicates()
    # Of equal rows only those with the smallest ids can be chosen; the rest still ask as anchors.
    alike = Window.partitionBy("label", "vector").orderBy("vec_id")
    rows.where("anchor").write.parquet(f"{path}/anchors")
    rows.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= max(positives + 1, negatives)).write.parquet(f"{path}/rows")
    anchors, index = spark.read.parquet(f"{path}/anchors"), spark.read.parquet(f"{path}/rows")
    n_blocks = max(1, -(-index.count() // block_rows))

    def searched(anchors: DataFrame, k: int, percents: tuple[int, int] | None) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
        kept = ["vec_id", "label", "vector", F.size("vector").alias("length")]
        found = F.lit(None).cast("array<struct<vec_id:long,score:long>>").alias("positives")
        asked = anchors.select(*kept, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), "positives", F.lit(True).alias("asks"))
        return (
            index.select(*kept, block.alias("block"), found, F.lit(False).alias("asks")).union(asked)
            .repartition("length", "block")
            .sortWithinPartitions("length", "block", "asks")
            .mapInArrow(_search(k, percents), "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
        )

    def first(found: DataFrame, k: int, *keys: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    none = F.lit(None).cast("array<struct<vec_id:long,score:long>>")
    near = first(searched(anchors.withColumn("positives", none), positives, None), positives, "anchor_id")
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = first(searched(anchors.join(near, "vec_id"), negatives, percents), negatives, "anchor_id", "positive_id")
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
