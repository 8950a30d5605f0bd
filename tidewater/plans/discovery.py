"""Reports for people who follow repositories: what is rising, what belongs together, what is gone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.times import utc_literal
from tidewater.operators import sequence as S
from tidewater.operators.staging import default_language
from tidewater.operators.upsert import latest_per_key
from tidewater.operators.walks import walked_pages
from tidewater.plans.repos import current_rows, lake, raw_rows
from tidewater.session import work_root
from tidewater.sources.pages import page_index

LAKE_AS_OF = dt.datetime(2025, 10, 1)
PAGE_SIZE = 100
REQUESTS_PER_HOUR = 60


def trending_repositories(spark: SparkSession, folder: str, as_of: dt.datetime = LAKE_AS_OF,
                          days: int = 30, n: int = 25) -> DataFrame:
    """The ``n`` repositories that gained the most stars in the ``days`` before ``as_of``.

    A repository first seen inside the period counts with all its stars if it
    was created in it, and is left out otherwise: its earlier count is unknown.
    """
    start = utc_literal(as_of - dt.timedelta(days=days))
    rows = raw_rows(spark, folder, dedupe=False).filter(
        (F.col("updated_at") <= utc_literal(as_of)) & F.col("stargazers_count").isNotNull()
    ).withColumn("recent", F.col("updated_at") > start)
    # One pass: the last version before the period and the last one inside it.
    ends = latest_per_key(rows, ["id", "recent"])
    version = F.struct("full_name", default_language().alias("language"), "stargazers_count", "created_at")
    both = ends.groupBy("id").agg(
        F.max_by(version, "recent").alias("now"),
        F.max(F.when(~F.col("recent"), F.col("stargazers_count"))).alias("before"),
    )
    stars = F.col("now.stargazers_count").cast("bigint")
    gained = F.when(F.col("before").isNotNull(), stars - F.col("before")).when(F.col("now.created_at") > start, stars)
    top = both.select(
        "id", "now.full_name", "now.language", stars.alias("stars"), gained.cast("bigint").alias("gained")
    ).filter(F.col("gained").isNotNull()).orderBy(F.col("gained").desc(), "id").limit(n)
    # Only the n rows of the report are numbered.
    rank = F.row_number().over(Window.orderBy(F.col("gained").desc(), "id"))
    return top.select(rank.alias("rank"), "id", "full_name", "language", "stars", "gained")


def related_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Topics found on the same current repositories, and how much more often than by chance.

    A repository has at most as many topics as the API allows, so its pairs
    are few however common one topic is. Pairs, single topics and the number of
    repositories are counted in one aggregation.
    """
    lk = lake(spark, folder)
    work_root(lk.spark)  # makes sure a checkpoint folder is set
    current = current_rows(spark, lk).filter(F.col("name").isNotNull()).select(F.col("_row_id").alias("_parent_id"))
    topics = lk.raw_repo_topics.filter(F.col("value").isNotNull()).join(current, "_parent_id", "left_semi")
    tagged = topics.groupBy("_parent_id").agg(F.array_sort(F.collect_set("value")).alias("topics"))
    # A topic paired with itself counts its repositories; the empty pair counts them all.
    pairs = tagged.select(
        F.explode(F.concat(F.array(F.lit(None).cast("string")), "topics")).alias("topic_a"), "topics"
    ).select("topic_a", F.explode(
        F.when(F.col("topic_a").isNull(), F.array(F.lit(None).cast("string")))
        .otherwise(F.filter("topics", lambda t: t >= F.col("topic_a")))
    ).alias("topic_b"))
    counts = pairs.groupBy("topic_a", "topic_b").agg(F.count(F.lit(1)).alias("both")).checkpoint()
    total = counts.filter(F.col("topic_a").isNull()).select("both").scalar()
    alone = counts.filter("topic_a = topic_b")
    return (
        counts.filter("topic_a < topic_b")
        .join(alone.select("topic_a", F.col("both").alias("with_a")), "topic_a")
        .join(alone.select("topic_b", F.col("both").alias("with_b")), "topic_b")
        .select("topic_a", "topic_b", "both",
                (F.col("both").cast("double") * total / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"))
    )


def removed_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Current repositories that no complete page walk returns any more.

    Only organisations with a complete walk are judged, so a failed fetch
    never makes a repository look removed. A repository found under another
    organisation has moved within reach and is not listed.
    """
    lk = lake(spark, folder)
    walked = walked_pages(page_index(lk.api_pages))
    walks = walked.select("fetch_id", "org").distinct()
    checked = lk.api_pages.select("fetch_id", "fetched_at").join(walks, "fetch_id").groupBy("org").agg(
        F.max("fetched_at").alias("checked_at")
    )
    returned = lk.api_pages.join(walked.select("page_id"), "page_id", "left_semi").select(
        F.explode(F.from_json("body", "array<struct<id: bigint>>")["id"]).alias("id")
    )
    current = current_rows(spark, lk).withColumn("org", F.col("owner__login"))
    return current.join(checked, "org").join(returned, "id", "left_anti").select(
        "id", "org", "full_name", F.col("stargazers_count").cast("bigint").alias("stargazers_count"),
        "updated_at", "checked_at",
    )


def plan_api_requests(spark: SparkSession, folder: str, per_hour: int = REQUESTS_PER_HOUR) -> DataFrame:
    """When each organisation's next fetch runs if the API allows ``per_hour`` requests.

    The organisation that has waited longest comes first. A fetch needs one
    request for each full or part page and one for the empty page that ends it.
    """
    lk = lake(spark, folder)
    org = F.col("owner__login").alias("org")
    sizes = current_rows(spark, lk).filter(F.col("owner__login").isNotNull()).groupBy(org).agg(
        F.count(F.lit(1)).alias("repositories")
    )
    loads = raw_rows(spark, lk, dedupe=False).select(org, F.col("_load_id").alias("load_id")).distinct()
    loaded = loads.join(lk.load_ledger.select("load_id", "inserted_at"), "load_id").groupBy("org").agg(
        F.max("inserted_at").alias("last_loaded_at")
    )
    plan = sizes.join(loaded, "org").withColumn(
        "requests", F.ceil(F.col("repositories") / PAGE_SIZE).cast("bigint") + 1
    )
    queue = S.running_totals(plan, [F.col("last_loaded_at").asc(), F.col("org").asc()], {"upto": F.col("requests")})

    def hour(request):
        return F.floor(request / per_hour).cast("bigint")

    return queue.select(
        "org", "repositories", "requests", "last_loaded_at",
        hour(F.col("upto") - F.col("requests")).alias("first_hour"), hour(F.col("upto") - 1).alias("last_hour"),
    )
