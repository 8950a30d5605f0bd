"""Loading a field whose type the source changes: whole numbers, then decimals, then text.

Each load's values are stored in the type that they were sent in, so files of
older loads stay as they are and no value loses a digit. The column's type is
the widest one sent so far; a load that widens it stores a new schema version in
its own commit. Readers see all values in the column's newest type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import load_number
from tidewater.operators.loader import COMPLETED, write_loads
from tidewater.operators.raw import committed
from tidewater.session import fresh_dir
from tidewater.sources.tables import LOAD_LEDGER, SCHEMA_VERSIONS, table_path

#: From narrow to wide: a column's declared type and how its values are stored.
WIDENING = {"bigint": "bigint", "double": "double", "text": "string"}


def sent_type(value: Column) -> Column:
    """The declared type that a JSON value needs; NULL for no value."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.isNull() | (kind == "VOID"), F.lit(None)).when(kind == "BIGINT", "bigint")
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), "double").otherwise("text")
    )


def plain_text(column: str, kind: str) -> Column:
    """A stored value as text, without exponents or needless zeros."""
    if kind != "double":
        return F.col(column).cast("string")
    plain = F.regexp_replace(F.col(column).try_cast("decimal(38,15)").cast("string"), r"\.?0+$", "")
    return F.coalesce(plain, F.col(column).cast("string"))


def load_changing_field(sent: DataFrame, field: str, out_root: str, table: str) -> DataFrame:
    """Load ``_row_id``, ``_load_id`` and ``field`` (JSON text, NULL for no value) of whole loads.

    Loads count in the order of their ids as numbers. Rows that repeat a
    ``_row_id`` are one. Returns the committed rows with ``column_type``, the
    column's type after the row's load (NULL while no load has sent a value), and
    ``field`` as text, in plain decimal notation.
    """
    spark, path = sent.sparkSession, table_path(out_root, table)
    # Rows are made once; the passes below read only what they need.
    typed = f"{fresh_dir(spark, 'typed')}/rows"
    sent.dropDuplicates(["_row_id"]).select("_row_id", "_load_id", field, sent_type(F.parse_json(field)).alias("kind")).write.parquet(typed)
    rows = spark.read.parquet(typed)
    # One row per type: the first load that sent it, unless a wider one came before.
    first = {r.kind: r.at for r in rows.where("kind IS NOT NULL").groupBy("kind").agg(F.min(load_number("_load_id")).alias("at")).collect()}
    widened, sofar = [], None
    for kind in reversed(WIDENING):
        if kind in first and (sofar is None or first[kind] < sofar):
            sofar = first[kind]
            widened.append((kind, sofar))
    declared = F.lit(None).cast("string")
    for kind, at in reversed(widened):
        declared = F.when(load_number("_load_id") >= F.lit(at), kind).otherwise(declared)
    rows = rows.withColumn("column_type", declared)

    for kind, stored in WIDENING.items():
        own = F.col("kind") == kind
        own = own | F.col("kind").isNull() if kind == "bigint" else own
        write_loads(rows.where(own).select(
            "_row_id", "_load_id", "column_type", F.variant_get(F.parse_json(field), "$", stored).alias(field)
        ), f"{path}/{kind}")
    versions = spark.createDataFrame(
        [(n, table, field, kind, at) for n, (kind, at) in enumerate(reversed(widened), 1)],
        "version bigint, schema_name string, column_name string, data_type string, at decimal(38,10)",
    )
    loads = rows.select("_load_id").distinct().withColumn("at", load_number("_load_id"))
    write_loads(versions.join(loads, "at").drop("at"), table_path(out_root, SCHEMA_VERSIONS))
    # The ledger goes last: until it is written neither rows nor schema versions exist.
    loads.select(
        F.col("_load_id").alias("load_id"), F.lit(table).alias("schema_name"), F.lit(COMPLETED).cast("bigint").alias("status"),
        F.current_timestamp().alias("inserted_at"),
    ).write.mode("overwrite").parquet(table_path(out_root, LOAD_LEDGER))
    return read_as_text(spark.read.parquet(table_path(out_root, LOAD_LEDGER)), field, path)


def read_as_text(ledger: DataFrame, field: str, path: str) -> DataFrame:
    """All committed values of a field whose widest type is text."""
    parts = []
    for kind, stored in WIDENING.items():
        schema = f"_row_id string, column_type string, `{field}` {stored}, _load_id string"
        rows = committed(ledger.sparkSession.read.schema(schema).parquet(f"{path}/{kind}"), ledger)
        parts.append(rows.select("_row_id", "column_type", plain_text(field, kind).alias(field)))
    return parts[0].union(parts[1]).union(parts[2])
