"""Queries over the landing zone of API responses and the incremental cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import iso_utc_text, utc_date, utc_wallclock
from tidewater.operators import cursors as C
from tidewater.operators import normalize as N
from tidewater.operators import walks as W
from tidewater.operators.records import NESTED_TYPE, record_time, topics_or_empty
from tidewater.operators.raw import committed
from tidewater.plans.repos import lake, raw_rows
from tidewater.session import fresh_dir
from tidewater.sources.pages import array_length, is_usable, page_index, parsed_records


def _pages(spark: SparkSession, folder) -> DataFrame:
    return lake(spark, folder).api_pages


def parse_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every readable response, in page order, no dedup."""
    recs = parsed_records(_pages(spark, folder))
    return recs.select(
        "page_id",
        "position",
        F.col("rec.id").alias("id"),
        F.col("rec.name").alias("name"),
        F.col("rec.full_name").alias("full_name"),
        F.col("rec.owner.login").alias("owner_login"),
        F.col("rec.language").alias("language"),
        F.col("rec.stargazers_count").alias("stargazers_count"),
        record_time("updated_at").alias("updated_at"),
        record_time("pushed_at").alias("pushed_at"),
        topics_or_empty().alias("topics"),
        F.col("rec.license.key").alias("license_key"),
    )


def unusable_pages(pages: DataFrame) -> DataFrame:
    """Responses that cannot be loaded, with the reason; bodies unchanged."""
    reason = (
        F.when(F.col("status") != 200, F.lit("http_error"))
        .when(array_length("body").isNull(), F.lit("unparseable"))
    )
    return pages.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def quarantine_bad_pages(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Set aside unusable responses, with the reason, in a quarantine table.

    The unusable rows, bodies unchanged, are appended to ``out_path`` (a
    fresh working folder when not given); the result lists what was set
    aside, read back from there.
    """
    out_path = out_path or fresh_dir(spark, "quarantine") + "/api_pages"
    unusable_pages(_pages(spark, folder)).write.mode("append").parquet(out_path)
    bad = spark.read.parquet(out_path)
    return bad.select(
        "page_id", "fetch_id", "org", "page_no", "status", "reason",
        F.length("body").cast("int").alias("body_chars"),
    )


def walk_pages_until_empty(spark: SparkSession, folder: str) -> DataFrame:
    """The pages each walk reads: page 1 upward to the first empty page."""
    return W.walked_pages(page_index(_pages(spark, folder)))


def page_walk_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per walk: responses, errors, unreadable bodies, repeats and what it read."""
    return W.walk_health(page_index(_pages(spark, folder)))


def walked_with_cursor(spark: SparkSession, folder) -> DataFrame:
    """Walked records with their organisation's stored cursor and boundary ids."""
    lk = lake(spark, folder)
    recs = W.walked_records(lk.api_pages).withColumn("updated_at", record_time("updated_at"))
    # Only state of committed loads counts: a load that died before its
    # ledger row must not move the cursor.
    state = committed(lk.cursor_state, lk.load_ledger, load_col="load_id")
    return C.with_cursor(recs, state)


def incremental_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Walked records at or after their organisation's cursor (ties stay)."""
    return C.at_or_after_cursor(walked_with_cursor(spark, folder)).select(
        "fetch_id", "org", "id", "updated_at", "cursor"
    )


def admitted_records(spark: SparkSession, folder) -> DataFrame:
    """Walked records new to the cursor: newer, or at it and not yet loaded."""
    return C.admit_new(walked_with_cursor(spark, folder))


def incremental_boundary_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted records: ties at the cursor already loaded are dropped."""
    return admitted_records(spark, folder).select("fetch_id", "org", "id", "updated_at", "cursor")


def advanced_cursor_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each organisation's new cursor text and boundary ids, computed without loading.

    :func:`tidewater.plans.loads.advance_cursor` stores the same values with
    the load that admits the records.
    """
    adv = C.advanced_cursors(admitted_records(spark, folder))
    return adv.select("source", iso_utc_text("cursor").alias("last_value"), "boundary_ids")


def pending_records_per_org(spark: SparkSession, folder: str) -> DataFrame:
    """How far each organisation's waiting pages run ahead of its stored cursor."""
    lk = lake(spark, folder)
    recs = walked_with_cursor(spark, lk)
    per_org = recs.groupBy("org").agg(
        F.first("cursor").alias("cursor"),
        F.max("updated_at").alias("newest_seen"),
        F.count(F.when(F.col("updated_at") > F.col("cursor"), 1)).alias("pending"),
    )
    fetched = lk.api_pages.groupBy("org").agg(F.max("fetched_at").alias("last_fetched_at"))
    return per_org.join(fetched, "org", "left").select(
        "org", "cursor", "newest_seen", "pending", "last_fetched_at"
    )


def normalize_timestamps_utc(spark: SparkSession, folder: str) -> DataFrame:
    """ISO time strings (Z or offsets) as UTC wall-clock timestamps and dates."""
    recs = parsed_records(_pages(spark, folder))
    instant = record_time("updated_at")
    return recs.select(
        "page_id",
        "position",
        F.col("rec.updated_at").alias("updated_at_text"),
        utc_wallclock(instant).alias("updated_at_utc"),
        utc_date(instant).alias("updated_date"),
    )


def infer_record_schema(spark: SparkSession, folder: str) -> DataFrame:
    """A typed column list inferred from the records in the landed pages."""
    usable = _pages(spark, folder).filter(is_usable())
    return N.infer_columns(usable, key="page_id")


def detect_timestamp_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Which top-level string fields hold ISO-8601 date-times throughout."""
    usable = _pages(spark, folder).filter(is_usable())
    return N.timestamp_fields(usable, key="page_id")


def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    """Nested owner, license and permissions objects as parent__child columns."""
    recs = parsed_records(_pages(spark, folder))
    return recs.select(
        "page_id", "position", F.col("rec.id").alias("id"), *N.flat_columns(NESTED_TYPE, col="rec")
    )


def explode_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's topic list as child rows (page_id, position, list_idx, value)."""
    recs = parsed_records(_pages(spark, folder))
    return N.explode_list(recs, F.col("rec.topics"), ["page_id", "position"])


def assign_lineage_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A deterministic unique row id per record and one load id per walk."""
    pages = _pages(spark, folder)
    walk_end = pages.groupBy("fetch_id").agg(F.max("fetched_at").alias("_last"))
    recs = parsed_records(pages).join(walk_end, "fetch_id")
    load_id = N.walk_load_id(F.col("_last"), F.col("fetch_id"))
    return recs.select(
        "page_id",
        "position",
        F.col("rec.id").alias("id"),
        N.row_id(load_id, "page_id", "position").alias("row_id"),
        load_id.alias("load_id"),
    )


def cursor_lag_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per organisation: newest committed update, newest waiting record, and the lag.

    ``lag_hours`` is how far the waiting pages run ahead of what the lake
    holds (NULL when either side is missing): a freshness alert for loads
    that fall behind. Both sides are per-organisation aggregates joined once.
    """
    lk = lake(spark, folder)
    named = raw_rows(spark, lk, dedupe=False).filter(F.col("owner__login").isNotNull())
    committed_top = named.groupBy(F.col("owner__login").alias("source")).agg(
        F.max("updated_at").alias("newest_committed")
    )
    waiting_top = W.walked_records(lk.api_pages).groupBy(F.col("org").alias("source")).agg(
        F.max(record_time("updated_at")).alias("newest_waiting")
    )
    both = committed_top.join(waiting_top, "source", "full")
    lag = (F.unix_micros("newest_waiting") - F.unix_micros("newest_committed")) / 3.6e9
    return both.select("source", "newest_committed", "newest_waiting", lag.alias("lag_hours"))
