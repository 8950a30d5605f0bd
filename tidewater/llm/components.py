"""Connected components of very large graphs as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import fresh_dir


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to its smallest one.

    Each node's minimum is a partial aggregate; the join back to the neighbours
    is a plain equi-join, which adaptive execution splits at hub nodes.
    """
    ways = edges.select("a", "b")
    if larger:
        ways = ways.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = ways.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = ways.join(lowest, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        linked = linked.select("b", "low").union(lowest.select("a", "low")).toDF("a", "b")
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns ``a``, ``b``) with its component's smallest node.

    Alternates large-star and small-star steps until every edge points at its
    component's smallest node. Each round is written to the shared work folder, so the
    lineage stays short and a lost executor repeats one round at most. Edges
    with a NULL end and loops are ignored. Returns ``node``, ``component`` for
    every node but the smallest of each component.
    """
    spark = edges.sparkSession
    root = fresh_dir(spark, "components")
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, step = None, 0
    while True:
        path = f"{root}/{step}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        # Two sums of hashes tell whether the set of edges changed.
        state = edges.agg(
            F.count("*"),
            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
            F.sum(F.xxhash64("b", "a").cast("decimal(38,0)")),
        ).first()
        if state == seen or not state[0]:
            return edges.toDF("node", "component")
        seen, step = state, step + 1
        edges = _stars(_stars(edges, larger=True), larger=False)
