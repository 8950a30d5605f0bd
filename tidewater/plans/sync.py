"""From the paged API to the marts in one run that is safe to repeat.

Every answer of the API is landed unchanged before anything is loaded. A visit is
one walk over an organisation's pages; bad answers are asked again. Each visit's
rows and the cursor it leaves are written under the visit's own load id and
become visible together with the load's ledger row, so a run that stops
half-way is repeated without harm and a second run over the same answers loads
nothing.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import iso_instant, iso_utc_text
from tidewater.operators import cursors as C
from tidewater.operators import loader as LD
from tidewater.operators import marts as M
from tidewater.operators import walk_cursors as WC
from tidewater.operators import walks as W
from tidewater.operators.normalize import walk_load_id
from tidewater.operators.records import record_time
from tidewater.plans.jobs import run_marts, run_staging, staging_path
from tidewater.plans.repos import committed_state
from tidewater.session import configure, fresh_dir
from tidewater.sources.live_api import read_pages
from tidewater.sources.pages import PAGE_KEYS, page_index
from tidewater.sources.tables import (
    API_PAGES, CURSOR_STATE, LOAD_LEDGER, RAW_REPO_TOPICS, RAW_REPOS, Lake, read_if_exists, read_table, table_path,
)

LOADED, UNCHANGED, FAILED = "loaded", "unchanged", "failed"
ANSWER_COLUMNS = ("page_id", "fetch_id", "org", "page_no", "fetched_at", "status", "body")


def land_answers(answers: DataFrame, out_root: str) -> DataFrame:
    """Append the answers that are not landed yet; return all landed ones of the same visits."""
    spark, path = answers.sparkSession, table_path(out_root, API_PAGES)
    landed = read_if_exists(spark, path)
    new = answers.select(*ANSWER_COLUMNS)
    if landed is not None:
        new = new.join(landed.select("page_id"), "page_id", "left_anti").select(*ANSWER_COLUMNS)
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path).join(answers.select("fetch_id").distinct(), "fetch_id", "left_semi")


def page_changes(pages: DataFrame, index: DataFrame) -> DataFrame:
    """The answers to read, without their bodies, and the time of each one's newest record in microseconds.

    A page with a record that lacks its id or update time is not usable, and no
    other answer replaces it.
    """
    chosen = pages.join(W.chosen_pages(index).select("page_id"), "page_id", "left_semi")
    keys = F.from_json("body", "array<struct<id:bigint,updated_at:string>>")
    return chosen.withColumn("keys", keys).select(
        *PAGE_KEYS, (~F.exists("keys", lambda r: r["id"].isNull() | r["updated_at"].isNull())).alias("usable"),
        F.unix_micros(F.array_max(F.transform("keys", lambda r: iso_instant(r["updated_at"])))).alias("newest"),
    )


def changed_pages(found: DataFrame, order: DataFrame, cursors: DataFrame) -> DataFrame:
    """The index of the pages ``found``, where ``n_records`` is 0 for a page without anything new to its visit.

    A visit then ends at its first such page. What is new depends on the cursor
    that the organisation's earlier visits left, so its pages are gone through in
    turn: one short row per page, whatever its records.
    """
    initial = iso_instant(F.lit(C.INITIAL_CURSOR))
    rows = found.select("fetch_id", "org", "page_no", "usable", "newest").join(order.select("fetch_id", "walk_end"), "fetch_id").join(
        cursors.select("org", "cursor"), "org", "left"
    ).withColumn("cursor", F.unix_micros(F.coalesce("cursor", initial)))

    def in_turn(pages):
        since, starts = int(pages["cursor"].iloc[0]), []
        for (_, visit), read in pages.sort_values("page_no").groupby(["walk_end", "fetch_id"]):
            starts.append((visit, since))
            newest = since
            for at, (number, usable, time) in enumerate(zip(read["page_no"], read["usable"], read["newest"]), 1):
                if number != at or not usable:
                    break  # the visit fails and leaves the cursor
                if not time >= since:
                    since = newest
                    break
                newest = max(newest, int(time))
        return type(pages)(starts, columns=["fetch_id", "since"])

    since = rows.where("page_no >= 1").groupBy("org").applyInPandas(in_turn, "fetch_id long, since long")
    return found.join(since, "fetch_id").select(*PAGE_KEYS, "usable", F.coalesce(F.col("newest") >= F.col("since"), F.lit(False)).cast("int").alias("n_records"))


def load_visits(lk: Lake, pages: DataFrame, clock: dt.datetime | None = None, only_changes: bool = False) -> DataFrame:
    """Load what is new in every complete visit of ``pages``; return one row per visit.

    Visits are taken in the order of their last answer, each against the cursor
    that the organisation's earlier ones left. A record counts once per visit,
    in its newest copy; fields that the raw table does not have become new text
    columns. The result holds ``fetch_id``, ``org``, ``status``, ``pages`` (read),
    ``loaded`` (records) and ``cursor``, the organisation's cursor afterwards.

    With ``only_changes`` a visit is complete at its first page that holds nothing
    new.
    """
    spark, work = lk.spark, fresh_dir(lk.spark, "visits")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    now = F.lit((clock or M.now_utc()).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    index = stored(page_index(pages), "index")
    order, cursors = WC.walk_order(index), C.current_cursors(committed_state(lk)).withColumnRenamed("source", "org")
    if only_changes:
        index = stored(changed_pages(stored(page_changes(pages, index), "changes"), order, cursors), "changed")
    complete = W.walked_pages(index).groupBy("fetch_id").agg(F.count("*").alias("pages"))
    records = stored(
        W.walked_records(pages, index, newest=True, extra=True).select("fetch_id", "org", "id", "rec", "extra", record_time("updated_at").alias("updated_at")), "records"
    )
    loads = order.select("fetch_id", walk_load_id(F.col("walk_end"), F.col("fetch_id")).alias("load_id"))
    rows = stored(LD.admitted_with_loads(WC.admit_walk_by_walk(records, order, cursors).select("fetch_id", "org", "id", "rec", "extra"), loads), "rows")
    left = WC.cursor_after_each(records, order, cursors)
    report = stored(
        left.join(rows.groupBy("fetch_id").agg(F.count("*").alias("loaded"), F.first("load_id").alias("load_id")), "fetch_id", "left")
        .join(complete, "fetch_id", "left"),
        "report",
    )
    loaded = report.filter("loaded > 0")
    if not loaded.isEmpty():
        LD.write_loads(LD.root_rows(rows, LD.new_fields(rows)), table_path(lk.out, RAW_REPOS))
        LD.write_loads(LD.child_rows(rows), table_path(lk.out, RAW_REPO_TOPICS))
        before = lk.cursor_state.agg(F.coalesce(F.max("state_version"), F.lit(0))).first()[0]
        numbered = F.lit(before + 1) + F.monotonically_increasing_id()
        LD.write_loads(loaded.select(
            numbered.alias("state_version"), F.lit(LD.PIPELINE_NAME).alias("pipeline_name"), F.lit(LD.RESOURCE).alias("resource"),
            F.col("org").alias("source"), F.lit(C.INITIAL_CURSOR).alias("initial_value"), iso_utc_text("cursor").alias("last_value"),
            "boundary_ids", "load_id", now.alias("created_at"),
        ), table_path(lk.out, CURSOR_STATE), "load_id")
        # The ledger goes last: until it is written the loads do not exist.
        LD.ledger_rows(loaded, lk.schema_versions, now).write.mode("append").parquet(table_path(lk.out, LOAD_LEDGER))
    status = F.when(F.col("loaded") > 0, LOADED).when(F.col("pages") > 0, UNCHANGED).otherwise(FAILED)
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("pages", "loaded")]
    return report.select("fetch_id", "org", status.alias("status"), *counts, "cursor")


def sync_answers(spark: SparkSession, answers: DataFrame, folder: str, out_root: str, as_of: dt.datetime | None = None,
                 only_changes: bool = False) -> DataFrame:
    """Land answers of the API, load what is new, and rebuild the staged table and both marts.

    ``answers`` holds ``page_id``, ``fetch_id`` (the visit), ``org``, ``page_no``,
    ``fetched_at``, ``status`` and ``body``. New loads go to ``out_root``, next
    to the lake in ``folder``. The marts look back from ``as_of``, by default the time
    of the newest answer. Returns one row per visit, see :func:`load_visits`.
    """
    configure(spark)
    pages = land_answers(answers, out_root)
    visits = load_visits(Lake(spark, [folder, out_root]), pages, only_changes=only_changes)
    run_staging(Lake(spark, [folder, out_root]), out_root)
    run_marts(spark, staging_path(out_root), out_root, as_of or pages.agg(F.max("fetched_at")).first()[0])
    return visits


def sync_orgs(
    spark: SparkSession, orgs: list[str], url_template: str, folder: str, out_root: str,
    strides: int = 4, attempts: int = 5, as_of: dt.datetime | None = None, only_changes: bool = False, **options,
) -> DataFrame:
    """Visit organisations at the live API and sync the lake with them.

    An organisation with a page that has no good answer after ``attempts``
    attempts fails and loads nothing; the others go on. With ``only_changes``
    every stride ends at its first page without anything new, so an unchanged
    organisation costs one request per stride. ``options`` are passed to the source. See :func:`sync_answers` for the rest.
    """
    configure(spark)
    known = read_if_exists(spark, table_path(out_root, API_PAGES))
    last = max((df.agg(F.max("fetch_id")).first()[0] or 0 for df in (known, Lake(spark, folder).api_pages) if df is not None))
    visits = spark.createDataFrame([(org, last + n) for n, org in enumerate(orgs, 1)], "org string, fetch_id bigint")
    if only_changes:
        cursors = C.current_cursors(committed_state(Lake(spark, [folder, out_root]))).where(F.col("source").isin(orgs))
        options["cursors"] = json.dumps({r.source: r.at for r in cursors.select("source", iso_utc_text("cursor").alias("at")).collect()})
    answers = read_pages(spark, orgs, url_template, strides, attempts=attempts, on_failure="stop", **options).join(F.broadcast(visits), "org")
    # A page's first good answer has the smallest id.
    page_id = F.shiftleft("fetch_id", 28) + F.col("page_no") * 256 + F.col("attempt")
    # The API is asked once: what it says is kept before it is used.
    path = fresh_dir(spark, "answers")
    answers.withColumn("page_id", page_id).write.parquet(path)
    return sync_answers(spark, spark.read.parquet(path), folder, out_root, as_of, only_changes)


def sync_orgs_from_api(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Sync the lake in ``folder`` with the API answers recorded in its landing zone."""
    visits = sync_answers(configure(spark), read_table(spark, folder, API_PAGES), folder, out_root or fresh_dir(spark, "sync"))
    return visits.drop("pages")


def fetch_only_changes(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Load what changed from the API answers recorded in a lake's landing zone, reading no page beyond.

    How far a visit reads depends on the cursor that the one before it left, see :func:`changed_pages`.
    """
    answers, out_root = read_table(configure(spark), folder, API_PAGES), out_root or fresh_dir(spark, "changes")
    pages = land_answers(answers, out_root)
    return load_visits(Lake(spark, [folder, out_root]), pages, only_changes=True).drop("cursor")
