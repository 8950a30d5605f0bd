"""Loading a source whose records hold lists of objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.loader import COMPLETED, write_loads
from tidewater.operators.nested import split_records
from tidewater.operators.raw import committed
from tidewater.session import fresh_dir
from tidewater.sources.tables import LOAD_LEDGER, table_path


def load_json_records(texts: DataFrame, kind: StructType, out_root: str, name: str, load_id: str, *key: str) -> dict[str, DataFrame]:
    """Load JSON records of type ``kind`` from the column ``text`` into linked tables.

    ``key`` names the fields that identify a record within its load. Every table is
    written under ``load_id``, which a repeated run replaces; the load's ledger
    row comes last and makes all of them visible. Text that is no such record
    fails the load. Returns the committed tables by name.
    """
    spark = texts.sparkSession
    # Parsed once, then each table reads only the fields it needs.
    path = fresh_dir(spark, "nested")
    texts.select(F.from_json("text", kind, {"mode": "FAILFAST"}).alias("record")).select("record.*").write.parquet(path)
    tables = split_records(spark.read.schema(kind).parquet(path), name, load_id, *key)
    for table, rows in tables.items():
        # The rows come straight from files, so they are not moved again.
        write_loads(rows, table_path(out_root, table), shuffle=False)
    ledger = spark.range(1).select(
        F.lit(load_id).alias("load_id"), F.lit(name).alias("schema_name"), F.lit(COMPLETED).cast("bigint").alias("status"),
        F.current_timestamp().alias("inserted_at"),
    )
    write_loads(ledger, table_path(out_root, LOAD_LEDGER), "load_id")
    return committed_tables(spark, out_root, tables)


def committed_tables(spark: SparkSession, out_root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The committed rows of linked tables, read with the schemas of ``tables``."""
    ledger = spark.read.parquet(table_path(out_root, LOAD_LEDGER))
    return {
        name: committed(spark.read.schema(df.schema).parquet(table_path(out_root, name)).select(df.columns), ledger)
        for name, df in tables.items()
    }
