"""Page walks: which landed responses a walk over an organisation's pages reads.

A walk (``fetch_id``) requests pages 1, 2, ... until a page holds an empty
array. Retries and duplicates land several responses for one page number, and
pages may land after the end. The walk reads, for each page number from 1,
the usable response with the smallest ``page_id``, and stops after the first
empty one. A walk with a page number lacking a usable response before its
end, or with no empty page at all, is rejected whole.

The decision runs on page metadata only (no bodies), partitioned by walk:
pages per walk are bounded by the organisation's size divided by the page
size, so a busy organisation adds pages, not bodies, to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import iso_instant
from tidewater.sources.pages import RECORD_TYPE, page_index, parsed_records


def chosen_pages(index: DataFrame) -> DataFrame:
    """Per (walk, page number): the usable response with the smallest page id."""
    good = index.filter("usable")
    return good.groupBy("fetch_id", "page_no").agg(
        F.min(F.struct("page_id", "n_records", "org")).alias("p")
    ).select("fetch_id", "page_no", "p.page_id", "p.n_records", "p.org")


def walk_decisions(index: DataFrame) -> DataFrame:
    """Chosen pages with the walk's ``end_page`` and ``accepted`` flag."""
    pages = chosen_pages(index)
    walk = Window.partitionBy("fetch_id")
    end = F.min(F.when(F.col("n_records") == 0, F.col("page_no"))).over(walk)
    with_end = pages.withColumn("end_page", end)
    upto = F.sum(
        F.when((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("end_page")), 1).otherwise(0)
    ).over(walk)
    return with_end.withColumn(
        "accepted", F.col("end_page").isNotNull() & (upto == F.col("end_page"))
    )


def walked_pages(index: DataFrame) -> DataFrame:
    """Pages each accepted walk reads, including the empty end page."""
    d = walk_decisions(index)
    return d.filter(
        F.col("accepted") & (F.col("page_no") >= 1) & (F.col("page_no") <= F.col("end_page"))
    ).select("fetch_id", "org", "page_no", "page_id", F.col("n_records").alias("records"))


def walked_records(pages: DataFrame, index: DataFrame | None = None, newest: bool = False,
                   extra: bool = False) -> DataFrame:
    """Records of the pages accepted walks read, once per (walk, record id).

    A record shifted onto two pages of one walk keeps its first occurrence, or
    with ``newest`` the one updated last. ``index`` is the pages' index, if it is
    known already. Columns: walk and page keys, ``position``, the parsed
    ``rec`` struct and, if asked for, ``extra`` (see :func:`parsed_records`).
    """
    read = walked_pages(page_index(pages) if index is None else index).select("page_id", "page_no")
    bodies = pages.join(read.drop("page_no"), "page_id", "left_semi")
    recs = parsed_records(bodies, extra).withColumn("id", F.col("rec.id"))
    order = [F.desc_nulls_last(iso_instant("rec.updated_at"))] if newest else []
    first = Window.partitionBy("fetch_id", "id").orderBy(*order, "page_no", "position")
    return recs.withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n")


def walk_health(index: DataFrame) -> DataFrame:
    """Per walk: responses, errors, unreadable bodies, repeats, pages and records read."""
    per_walk = index.groupBy("fetch_id").agg(
        F.first("org").alias("org"),
        F.count(F.lit(1)).alias("responses"),
        F.sum((F.col("status") != 200).cast("int")).alias("errors"),
        F.sum(((F.col("status") == 200) & ~F.col("usable")).cast("int")).alias("unparseable"),
    )
    per_page = index.filter("usable").groupBy("fetch_id", "page_no").agg(
        F.count(F.lit(1)).alias("_good")
    )
    repeats = per_page.groupBy("fetch_id").agg(F.sum(F.col("_good") - 1).alias("repeats"))
    d = walk_decisions(index)
    read = d.filter((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("end_page")))
    reads = read.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("_pages"), F.sum("n_records").alias("_records")
    )
    accepted = d.groupBy("fetch_id").agg(F.max(F.col("accepted").cast("int")).alias("_ok"))
    out = (
        per_walk.join(repeats, "fetch_id", "left")
        .join(reads, "fetch_id", "left")
        .join(accepted, "fetch_id", "left")
    )
    ok = F.coalesce(F.col("_ok") == 1, F.lit(False))
    return out.select(
        "fetch_id",
        "org",
        "responses",
        "errors",
        "unparseable",
        F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"),
        F.when(ok, F.col("_pages")).otherwise(0).cast("bigint").alias("pages_read"),
        F.when(ok, F.col("_records")).otherwise(0).cast("bigint").alias("records_read"),
        (~ok).alias("rejected"),
    )


RECORD_FIELDS = [f.name for f in RECORD_TYPE.fields]
