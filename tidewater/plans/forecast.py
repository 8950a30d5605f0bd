"""Forecasting how many stars repositories will have."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import utc_literal
from tidewater.operators.upsert import latest_per_key
from tidewater.plans.repos import raw_rows

SECONDS_A_DAY = 86_400
MOST_GROWTH_A_DAY = 0.02


def forecast_stars(
    spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2025, 9, 1), days: int = 30, prior: float = 30_000.0,
) -> DataFrame:
    """Stars each repository is expected to have ``days`` after ``as_of``, from versions up to ``as_of`` only.

    A repository grows by a constant share a day: the stars it gained, divided by
    its mean stars times the days observed. Repositories with a short or small
    history lean on the growth of all repositories together, which counts as much as
    ``prior`` star-days of their own. A falling count is forecast to stay.
    """
    known = raw_rows(spark, folder, dedupe=False).filter(
        (F.col("updated_at") <= utc_literal(as_of)) & F.col("stargazers_count").isNotNull()
    ).select("id", "updated_at", "_load_id", "_row_id", F.col("stargazers_count").cast("bigint").alias("stars"))
    last = latest_per_key(known).select("id", F.col("stars").alias("last_stars"), F.col("updated_at").alias("last_at"))
    history = known.groupBy("id").agg(
        F.min(F.struct("updated_at", "stars")).alias("first"), F.avg("stars").alias("mean_stars")
    )
    watched = (F.unix_timestamp("last_at") - F.unix_timestamp("first.updated_at")) / SECONDS_A_DAY
    repos = last.join(history, "id").select(
        "id", "last_stars", "last_at", F.greatest(F.lit(0), F.col("last_stars") - F.col("first.stars")).alias("gained"),
        (F.greatest(F.lit(0.0), "mean_stars") * watched).alias("star_days"),
    )
    overall = repos.agg(F.coalesce(F.try_divide(F.sum("gained"), F.sum("star_days")), F.lit(0.0))).scalar()
    share = F.least(F.lit(MOST_GROWTH_A_DAY), (F.col("gained") + prior * overall) / (F.col("star_days") + prior))
    ahead = (F.unix_timestamp(utc_literal(as_of + dt.timedelta(days=days))) - F.unix_timestamp("last_at")) / SECONDS_A_DAY
    return repos.select(
        "id", "last_stars", (F.greatest(F.lit(0), "last_stars") * F.exp(share * ahead)).alias("forecast")
    )
