"""Which topics are active week by week, from three streams that arrive in any order.

A topic row counts once its parent row and the ledger row of the parent's load
are there. Until then Spark's join state holds whichever came first, without a
time limit, in RocksDB on the executors' disks rather than in memory. Matches
are appended to a table exactly once; a stopped stream continues at its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import configure, fresh_dir
from tidewater.sources.tables import LOAD_LEDGER, RAW_REPO_TOPICS, RAW_REPOS, read_table, table_path
from tidewater.streaming.batches import run_until_caught_up

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# What the stream returns once all has arrived, in plain SQL (DuckDB).
WEEKLY_TOPICS_SQL = """
SELECT CAST(date_trunc('week', r.updated_at) AS DATE) AS week_start, t.value AS topic, count(DISTINCT r._row_id) AS repositories
FROM raw_repo_topics t JOIN raw_repos r ON r._row_id = t._parent_id JOIN load_ledger l ON l.load_id = r._load_id
WHERE t.value IS NOT NULL AND r.updated_at IS NOT NULL GROUP BY ALL
"""

MATCHED = "week_start date, topic string, parent_id string"


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A lake table as a stream of its files, those added later included."""
    schema = read_table(spark, folder, name).schema
    # The pattern matches a table that is one file as well as a folder of files.
    return spark.readStream.schema(schema).parquet(f"{table_path(folder, name)}*")


def matched_topics(parents: DataFrame, topics: DataFrame, ledger: DataFrame) -> DataFrame:
    """Topic rows of committed parents, with the Monday (UTC) of the parent's last update."""
    held = parents.where("updated_at IS NOT NULL").select("_row_id", "_load_id", "updated_at")
    return (
        topics.where("value IS NOT NULL").select("value", "_parent_id")
        .join(held, F.col("_parent_id") == F.col("_row_id"))
        .join(ledger.select("load_id"), F.col("_load_id") == F.col("load_id"))
        .select(F.to_date(F.date_trunc("week", "updated_at")).alias("week_start"), F.col("value").alias("topic"), F.col("_parent_id").alias("parent_id"))
    )


def weekly_topic_stream(parents: DataFrame, topics: DataFrame, ledger: DataFrame, root: str) -> DataFrame:
    """Process all that has arrived, then return the distinct parents per week and topic.

    ``parents``, ``topics`` and ``ledger`` are streams of the raw rows, their topic rows
    and the load ledger. ``root`` keeps the matches and the checkpoint; called with
    it again, the job goes on with what arrived since. Repeated rows count
    once; NULL topics and parents without an update time are skipped.
    """
    spark = parents.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = matched_topics(parents, topics, ledger).writeStream.format("parquet").option("path", f"{root}/matched")
        run_until_caught_up(writer, f"{root}/_checkpoint")
    finally:
        spark.conf.set(STATE_STORE, before)
    matched = spark.read.schema(MATCHED).parquet(f"{root}/matched")
    return matched.groupBy("week_start", "topic").agg(F.countDistinct("parent_id").alias("repositories"))


def stream_weekly_topic_counts(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Repositories per week and topic, from the lake's tables read as streams."""
    configure(spark)
    streams = [table_stream(spark, folder, name) for name in (RAW_REPOS, RAW_REPO_TOPICS, LOAD_LEDGER)]
    return weekly_topic_stream(*streams, out_root or fresh_dir(spark, "weekly-topics"))
