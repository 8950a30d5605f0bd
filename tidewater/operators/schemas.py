"""Stored schemas: exposing schema-version JSON as rows and diffing versions.

A stored schema is JSON ``{"tables": {<table>: {"columns": {<column>:
{"data_type": ..., "nullable": ...}}}}}``. Table and column names are map
keys, so the JSON is read with map types and exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STORED_SCHEMA_TYPE = (
    "struct<tables: map<string, struct<columns: map<string, "
    "struct<data_type: string, nullable: boolean>>>>>"
)


def stored_columns(versions: DataFrame) -> DataFrame:
    """One row per (schema_name, version, table_name, column_name)."""
    parsed = versions.select(
        "schema_name", "version", F.from_json("schema", STORED_SCHEMA_TYPE).alias("s")
    )
    tables = parsed.select(
        "schema_name", "version", F.explode("s.tables").alias("table_name", "t")
    )
    cols = tables.select(
        "schema_name", "version", "table_name", F.explode("t.columns").alias("column_name", "c")
    )
    return cols.select(
        "schema_name",
        "version",
        "table_name",
        "column_name",
        F.col("c.data_type").alias("data_type"),
        F.coalesce(F.col("c.nullable"), F.lit(True)).alias("nullable"),
    )


def column_changes(columns: DataFrame) -> DataFrame:
    """Changes of each version against the next lower version of its schema.

    ``added``: absent before; ``dropped``: absent now (with the old type);
    ``typed``: the data type changed or appeared. The first version adds
    every column.
    """
    versions = columns.select("schema_name", "version").distinct()
    w = Window.partitionBy("schema_name").orderBy("version")
    links = versions.select(
        "schema_name", "version", F.lead("version").over(w).alias("next_version")
    )
    keys = ["schema_name", "version", "table_name", "column_name"]
    now = columns.select(*keys, F.col("data_type").alias("now_type"), F.lit(True).alias("_now"))
    before = (
        columns.join(links, ["schema_name", "version"])
        .filter(F.col("next_version").isNotNull())
        .select(
            "schema_name",
            F.col("next_version").alias("version"),
            "table_name",
            "column_name",
            F.col("data_type").alias("old_type"),
            F.lit(True).alias("_before"),
        )
    )
    both = now.join(before, keys, "full")
    change = (
        F.when(F.col("_before").isNull(), F.lit("added"))
        .when(F.col("_now").isNull(), F.lit("dropped"))
        .when(~F.col("now_type").eqNullSafe(F.col("old_type")), F.lit("typed"))
    )
    return (
        both.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(
            "version",
            "table_name",
            "column_name",
            "change",
            F.when(F.col("change") == "dropped", F.col("old_type"))
            .otherwise(F.col("now_type"))
            .alias("data_type"),
        )
    )
