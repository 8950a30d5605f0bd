"""Reports over the current repositories and their committed versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import mean_rounded
from tidewater.operators import metrics as MX
from tidewater.operators.classify import predict_labels, repository_text
from tidewater.operators.raw import committed, once_per_row_id
from tidewater.operators.staging import default_language, stage
from tidewater.operators.topics import topic_lists
from tidewater.session import work_root
from tidewater.plans.repos import current_rows, lake, raw_rows, staged_rows


def top_repos_per_language(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most-starred current repositories of each language."""
    rated = staged_rows(spark, folder).filter(F.col("stars").isNotNull())
    top = MX.top_n_per_group(rated, "language", [F.col("stars").desc(), F.col("repo_id").asc()], n)
    return top.select("language", "rank", "repo_id", "repo_full_name", "stars")


def current_named_rows(spark: SparkSession, folder) -> DataFrame:
    """Current raw versions of repositories that have a name."""
    return current_rows(spark, folder).filter(F.col("name").isNotNull())


def topic_repo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: current repositories carrying it and their total stars.

    A topic listed twice by one repository counts once for it.
    """
    lk = lake(spark, folder)
    staged = stage(current_rows(spark, lk), keep=("_row_id",)).select("repo_id", "stars", "_row_id")
    # Copies of a child row carry the same topic and parent, so the one
    # deduplication on (topic, repository) also removes them.
    children = lk.raw_repo_topics.select(
        F.col("_parent_id").alias("_row_id"), F.col("value").alias("topic")
    )
    carried = children.join(staged, "_row_id").dropDuplicates(["topic", "repo_id"])
    return carried.groupBy("topic").agg(
        F.count(F.lit(1)).alias("repo_count"),
        F.sum(F.col("stars").cast("bigint")).alias("total_stars"),
    )


def org_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per organisation: current repositories, total stars, latest update, archived."""
    rows = current_named_rows(spark, folder)
    return rows.groupBy(F.col("owner__login").alias("owner_login")).agg(
        F.count(F.lit(1)).alias("repo_count"),
        F.sum("stargazers_count").alias("total_stars"),
        F.max("updated_at").alias("last_updated_at"),
        F.count(F.when(F.col("archived"), 1)).alias("archived_count"),
    )


def license_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current repositories under each license (``'none'`` without one)."""
    rows = current_named_rows(spark, folder)
    lic = F.coalesce(F.col("license__key"), F.lit("none"))
    return MX.count_with_share(rows.select(lic.alias("license")), "license", "license")


def approx_distinct_repos_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct repositories that ever had each language, all versions."""
    rows = raw_rows(spark, folder, dedupe=False)
    return MX.approx_distinct(rows, default_language(), "language", "id", "approx_repos")


def approx_star_quantiles_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile stars of current repositories."""
    staged = staged_rows(spark, folder)
    return MX.approx_quantiles(
        staged, "language", "stars", (0.5, 0.9, 0.99), ("p50", "p90", "p99")
    )


def approx_top_topics(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    """Topics carried by at least ``min_share`` of committed topic rows, with counts."""
    lk = lake(spark, folder)
    parents = committed(lk.raw_repos.select("_row_id", "_load_id"), lk.load_ledger)
    rows = once_per_row_id(lk.raw_repo_topics).join(
        parents.select(F.col("_row_id").alias("_parent_id")), "_parent_id", "left_semi"
    )
    return MX.frequent_values(rows, "value", min_share, name="topic")



def language_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged repositories with their topic list and one text column."""
    lk = lake(spark, folder)
    staged = stage(current_rows(spark, lk), keep=("_row_id",))
    with_topics = topic_lists(staged, lk.raw_repo_topics)
    return with_topics.withColumn("text", repository_text())


def predict_missing_language(spark: SparkSession, folder: str,
                             holdout_modulus: int = 5) -> DataFrame:
    """Predict every current repository's language from its name, description and topics.

    The model learns from repositories with a known language, leaving out
    those with ``repo_id % holdout_modulus == 0`` so they can measure it.
    """
    work_root(spark)  # makes sure a checkpoint folder is set
    # Indexing, fitting and scoring read the prepared rows; they are made once.
    rows = language_training_rows(spark, folder).checkpoint()
    train = rows.filter(
        (F.col("language") != "Unknown") & (F.col("repo_id") % holdout_modulus != 0)
    )
    scored = predict_labels(train, rows, "text", "language", "predicted_language")
    return scored.select("repo_id", "predicted_language")


def fork_share_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: current repositories, how many are forks, and mean stars of each kind.

    Means are of non-NULL star counts, rounded to one decimal half away from
    zero; NULL when a kind has no stars recorded.
    """
    rows = current_named_rows(spark, folder)
    lang = default_language()
    fork = F.col("fork")
    return rows.groupBy(lang.alias("language")).agg(
        F.count(F.lit(1)).alias("repo_count"),
        F.count(F.when(fork, 1)).alias("fork_count"),
        (F.count(F.when(fork, 1)) / F.count(F.lit(1))).alias("fork_share"),
        mean_rounded(F.sum(F.when(fork, F.col("stargazers_count"))),
                     F.count(F.when(fork, F.col("stargazers_count"))), 1).alias("avg_stars_forks"),
        mean_rounded(F.sum(F.when(~fork, F.col("stargazers_count"))),
                     F.count(F.when(~fork, F.col("stargazers_count"))), 1)
        .alias("avg_stars_sources"),
    )


STALE_AFTER_DAYS = 180


def stale_repositories(spark: SparkSession, folder: str, as_of=None,
                       idle_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Current, not archived repositories with no update for ``idle_days`` before ``as_of``.

    One row per such repository with its organisation, stars, last update
    and whole days idle, for clean-up reports per organisation.
    """
    import datetime as dt

    as_of = as_of or dt.datetime(2025, 10, 1)
    instant = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    rows = current_named_rows(spark, folder).filter(
        ~F.coalesce(F.col("archived"), F.lit(False))
        & (F.col("updated_at") < instant - F.make_interval(days=F.lit(idle_days)))
    )
    return rows.select(
        F.col("owner__login").alias("owner_login"),
        F.col("id").alias("repo_id"),
        F.col("full_name").alias("repo_full_name"),
        F.col("stargazers_count").alias("stars"),
        "updated_at",
        F.floor((F.unix_micros(instant) - F.unix_micros("updated_at")) / 86_400_000_000)
        .cast("bigint").alias("days_idle"),
    )
