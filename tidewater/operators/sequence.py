"""Global sequence numbers and running totals without a single-task window.

A window with an ``ORDER BY`` and no ``PARTITION BY`` runs in one task. Here
the rows are instead range-partitioned by the order (each partition holds one
contiguous slice), numbered or summed inside each partition, and shifted by
the totals of the partitions before it; only those per-partition totals (one
row per partition) are combined in one place. The range-partitioned rows are
checkpointed first, so a recomputed task cannot move a row to another slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import work_root


def _slices(df: DataFrame, order: Sequence[Column], slices: int | None) -> DataFrame:
    work_root(df.sparkSession)  # makes sure a checkpoint folder is set
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id())
    return ranged.checkpoint()


def running_totals(df: DataFrame, order: Sequence[Column], values: dict[str, Column],
                   slices: int | None = None) -> DataFrame:
    """Add, for each ``name: value``, the running total of ``value`` in ``order``.

    ``order`` must be total (no ties) for the totals to be well defined.
    A value of ``F.lit(1)`` gives the 1-based position.
    """
    sliced = _slices(df.select("*", *[v.alias(f"_v_{k}") for k, v in values.items()]), order, slices)
    inside = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.select(
        "*", *[F.sum(f"_v_{k}").over(inside).alias(f"_r_{k}") for k in values]
    )
    per_slice = sliced.groupBy("_slice").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    # One row per slice: the only single-task step, bounded by the slice count.
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "_slice", *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}")
                    for k in values]
    )
    out = local.join(F.broadcast(offsets), "_slice")
    for k in values:
        out = out.withColumn(k, F.col(f"_r_{k}") + F.col(f"_o_{k}"))
    helpers = [c for c in out.columns if c.startswith(("_v_", "_r_", "_o_"))] + ["_slice"]
    return out.drop(*helpers)
