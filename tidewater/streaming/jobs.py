"""Streaming jobs over arrivals of committed raw rows.

Each arrival holds the committed raw rows of one or more whole loads, with
the load's commit time as ``committed_at``. Loads are ordered by
``committed_at`` and then their load id as a number. Every job is correct
for any grouping of loads into micro-batches: the handlers apply the per-load
rules inside a batch, so one load per batch and many loads per batch give
the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import load_number
from tidewater.operators.buckets import BUCKETS, BucketedTable
from tidewater.operators.raw import once_per_row_id
from tidewater.operators.staging import default_language, stage
from tidewater.streaming.batches import BatchLog, exactly_once, run_until_caught_up

CURRENT = "current"
LANGUAGE_COUNTS = "language_counts"
DAILY = "daily_counts"
WATERMARK = "watermark"
SLIDING = "sliding_sums"


def _languages(rows: DataFrame, sign: int) -> DataFrame:
    named = rows.filter(F.col("name").isNotNull())
    return named.groupBy(default_language().alias("language")).agg((F.count(F.lit(1)) * F.lit(sign)).alias("repo_count"))


def _merge_step(log: BatchLog, current: BucketedTable, with_counts: bool):
    def step(batch: DataFrame, batch_id: int, prev: int | None) -> None:
        before, after = current.upsert(batch, prev, batch_id)
        if not with_counts:
            return
        counts = _languages(after, 1).unionByName(_languages(before, -1))
        old = log.read(LANGUAGE_COUNTS, prev)
        counts = counts if old is None else counts.unionByName(old)
        log.write(counts.groupBy("language").agg(F.sum("repo_count").alias("repo_count")), LANGUAGE_COUNTS, batch_id)

    return step


def _merged(spark: SparkSession, stream: DataFrame, root: str, buckets: int, with_counts: bool) -> tuple[BatchLog, BucketedTable]:
    log = BatchLog(spark, root)
    current = BucketedTable(spark, f"{root}/{CURRENT}", stream.drop("committed_at").schema, buckets=buckets)
    writer = stream.writeStream.foreachBatch(exactly_once(log, _merge_step(log, current, with_counts)))
    run_until_caught_up(writer, f"{root}/_checkpoint")
    return log, current


def upsert_stream(spark: SparkSession, stream: DataFrame, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Keep the staged table current as loads arrive; returns it when caught up.

    Each batch is merged into the current versions: per id the greatest
    ``updated_at`` wins, then the greater load number, then the smaller row id.
    Only the buckets that hold the batch's ids are read and rewritten.
    """
    log, current = _merged(spark, stream, root, buckets, with_counts=False)
    return stage(current.read(log.latest()))


def language_count_stream(spark: SparkSession, stream: DataFrame, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Current repositories per language, maintained by deltas as loads arrive.

    A repository whose current version changes language leaves its old
    group and joins the new one in the same batch.
    """
    log, _ = _merged(spark, stream, root, buckets, with_counts=True)
    counts = log.read_latest(LANGUAGE_COUNTS)
    return counts.filter(F.col("repo_count") > 0).select(
        "language", F.col("repo_count").cast("bigint").alias("repo_count")
    )


def _daily_step(log: BatchLog, delay_days: int):
    def step(batch: DataFrame, batch_id: int, prev: int | None) -> None:
        rows = once_per_row_id(batch)
        old_wm = log.read(WATERMARK, prev)
        seen = old_wm.first()["max_event"] if old_wm is not None else None
        seen_lit = F.lit(seen).cast("timestamp")
        # Per load: the greatest event time of the loads before it, kept or dropped.
        per_load = rows.groupBy("_load_id", "committed_at").agg(
            F.max("pushed_at").alias("load_max")
        )
        order = Window.orderBy("committed_at", load_number("_load_id")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        limits = per_load.withColumn(
            "watermark",
            F.greatest(seen_lit, F.max("load_max").over(order))
            - F.make_interval(days=F.lit(delay_days)),
        )
        kept = rows.filter(F.col("pushed_at").isNotNull()).join(
            limits.select("_load_id", "watermark"), "_load_id"
        ).filter(F.col("watermark").isNull() | (F.col("pushed_at") >= F.col("watermark")))
        delta = kept.groupBy(F.to_date("pushed_at").alias("push_date")).agg(
            F.count(F.lit(1)).alias("versions")
        )
        old = log.read(DAILY, prev)
        if old is not None:
            delta = old.select("push_date", "versions").unionByName(delta)
        new_max = per_load.agg(F.greatest(seen_lit, F.max("load_max")).alias("max_event"))
        log.write(new_max, WATERMARK, batch_id)
        now_wm = log.read(WATERMARK, batch_id).first()["max_event"]
        closes = F.lit(now_wm).cast("timestamp") - F.make_interval(days=F.lit(delay_days))
        totals = delta.groupBy("push_date").agg(F.sum("versions").alias("versions"))
        # A day is final once the watermark has passed its end.
        final = F.date_add("push_date", 1).cast("timestamp") <= closes
        log.write(totals.withColumn("final", F.coalesce(final, F.lit(False))), DAILY, batch_id)

    return step


def daily_push_count_stream(spark: SparkSession, stream: DataFrame, root: str,
                            delay_days: int = 3) -> DataFrame:
    """Versions per push day, dropping rows more than ``delay_days`` behind.

    The watermark before a load is the greatest ``pushed_at`` of all earlier
    loads minus the delay; rows of the load older than it are late and
    dropped. Rows without ``pushed_at`` are dropped. Each day carries
    ``final`` once the watermark has passed its end.
    """
    log = BatchLog(spark, root)
    writer = stream.writeStream.foreachBatch(exactly_once(log, _daily_step(log, delay_days)))
    run_until_caught_up(writer, f"{root}/_checkpoint")
    return log.read_latest(DAILY)


def hourly_load_volume_stream(spark: SparkSession, loads: DataFrame, root: str) -> DataFrame:
    """Hourly tumbling windows of load commits: loads and root rows per hour.

    ``loads`` streams one row per committed load ``(load_id, committed_at,
    root_rows)``. A plain streaming aggregation in complete mode; its state
    is one row per hour.
    """
    counts = loads.groupBy(F.window("committed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("loads"), F.sum("root_rows").alias("root_rows")
    )
    out = f"{root}/hourly"
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: df.write.mode("overwrite").parquet(out)
    )
    run_until_caught_up(writer, f"{root}/_checkpoint")
    return spark.read.parquet(out).select(
        F.col("w.start").alias("window_start"),
        F.col("loads").cast("bigint").alias("loads"),
        F.coalesce("root_rows", F.lit(0)).cast("bigint").alias("root_rows"),
    )


def _sliding_step(log: BatchLog, length: str, slide: str):
    def step(batch: DataFrame, batch_id: int, prev: int | None) -> None:
        rows = once_per_row_id(batch).filter(F.col("updated_at").isNotNull())
        delta = rows.groupBy(F.window("updated_at", length, slide)["start"].alias("window_start")).agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("stargazers_count").alias("sum_stars"),
            F.count("stargazers_count").alias("n_stars"),
        )
        old = log.read(SLIDING, prev)
        if old is not None:
            delta = old.unionByName(delta)
        totals = delta.groupBy("window_start").agg(
            *[F.sum(c).alias(c) for c in ("versions", "sum_stars", "n_stars")]
        )
        log.write(totals, SLIDING, batch_id)

    return step


def sliding_star_avg_stream(spark: SparkSession, stream: DataFrame, root: str,
                            length: str = "7 days", slide: str = "1 day") -> DataFrame:
    """Sliding windows of versions by update time: count and mean stars.

    Windows are ``[d, d + length)`` for every ``slide`` step from the epoch
    (UTC midnights for a one-day slide); a version falls into every window
    containing its ``updated_at``. Sums and counts are kept per window, so
    the mean is exact whatever the batching.
    """
    log = BatchLog(spark, root)
    writer = stream.writeStream.foreachBatch(exactly_once(log, _sliding_step(log, length, slide)))
    run_until_caught_up(writer, f"{root}/_checkpoint")
    sums = log.read_latest(SLIDING)
    return sums.select(
        "window_start",
        F.col("versions").cast("bigint").alias("versions"),
        (F.col("sum_stars") / F.col("n_stars")).alias("avg_stars"),
    )
