"""Records with lists of objects, at any depth, as linked flat tables and back.

Every list becomes a table of its own, named after the path to it. Its rows carry
their own id, their parent row's id and their position in the list, so the
records can be put together again exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tidewater.operators.normalize import SEPARATOR, row_id

#: Behind a list's name: how many elements it has, NULL for no list.
LENGTH = "_length"


def _fields(kind: StructType, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """The fields of a record that are no objects, with the names that lead to them."""
    for field in kind:
        if isinstance(field.dataType, StructType):
            yield from _fields(field.dataType, (*path, field.name))
        else:
            yield (*path, field.name), field.dataType


def _element(kind: ArrayType) -> StructType:
    """A list's element as a record; a plain value is a record with the field ``value``."""
    return kind.elementType if isinstance(kind.elementType, StructType) else StructType().add("value", kind.elementType)


def split_records(records: DataFrame, name: str, load_id: str | Column, *key: str) -> dict[str, DataFrame]:
    """The flat tables of nested ``records``, by table name; ``name`` is the root table's.

    ``key`` names the columns that identify a record within its load. Objects
    become ``parent__child`` columns. A record whose flattened names collide
    fails.
    """
    tables: dict[str, DataFrame] = {}

    def split(rows: DataFrame, table: str, kind: StructType, lineage: list[str]) -> None:
        columns, lists = [], []
        for path, data_type in _fields(kind):
            value, flat = F.col("record"), SEPARATOR.join(path)
            for part in path:
                value = value.getField(part)
            if isinstance(data_type, ArrayType):
                lists.append((f"{table}{SEPARATOR}{flat}", value, data_type))
                value, flat = F.when(value.isNotNull(), F.size(value)), flat + SEPARATOR + LENGTH
            columns.append((flat, value))
        names = [flat for flat, _ in columns] + lineage
        if len(set(map(str.lower, names))) < len(names) or table in tables:
            raise ValueError(f"fields of {table} collide when flattened: {sorted(names)}")
        tables[table] = rows.select(*lineage, *(value.alias(flat) for flat, value in columns))
        for child, value, data_type in lists:
            items = rows.select(F.col("_row_id").alias("_parent_id"), "_load_id", F.posexplode(value).alias("_list_idx", "item"))
            record = F.col("item") if isinstance(data_type.elementType, StructType) else F.struct(F.col("item").alias("value"))
            items = items.select(
                row_id("_parent_id", F.lit(child), "_list_idx").alias("_row_id"), "_load_id", "_parent_id", "_list_idx", record.alias("record")
            )
            split(items, child, _element(data_type), ["_row_id", "_load_id", "_parent_id", "_list_idx"])

    load = F.lit(load_id) if isinstance(load_id, str) else load_id
    root = records.select(row_id(load, F.lit(name), *key).alias("_row_id"), load.alias("_load_id"), F.struct(*records.columns).alias("record"))
    split(root, name, records.schema, ["_row_id", "_load_id"])
    return tables


def join_records(tables: dict[str, DataFrame], name: str, kind: StructType) -> DataFrame:
    """The nested records of type ``kind`` that :func:`split_records` made ``tables`` from.

    Lists come back with the same elements in the same order. Objects that were
    NULL come back with NULL in every field.
    """

    def join(table: str, kind: StructType) -> DataFrame:
        rows, made = tables[table], {}
        for path, data_type in _fields(kind):
            flat = SEPARATOR.join(path)
            if not isinstance(data_type, ArrayType):
                made[path] = F.col(flat)
                continue
            child, held = f"{table}{SEPARATOR}{flat}", f"_list_{len(made)}"
            items = join(child, _element(data_type))
            element = "record" if isinstance(data_type.elementType, StructType) else "record.value"
            lists = items.groupBy(F.col("_parent_id").alias("_row_id")).agg(
                F.array_sort(F.collect_list(F.struct("_list_idx", F.col(element).alias("item")))).alias(held)
            )
            rows = rows.join(lists, "_row_id", "left")
            length = F.col(flat + SEPARATOR + LENGTH)
            made[path] = F.when(length == 0, F.array().cast(data_type)).when(length > 0, F.col(held)["item"])

        def built(kind: StructType, path: tuple[str, ...] = ()) -> Column:
            return F.struct(*(
                (built(f.dataType, (*path, f.name)) if isinstance(f.dataType, StructType) else made[*path, f.name]).alias(f.name) for f in kind
            ))

        lineage = [c for c in ("_row_id", "_parent_id", "_list_idx") if c in rows.columns]
        return rows.select(*lineage, built(kind).alias("record"))

    return join(name, kind).select("record.*")


def joined_rows(tables: dict[str, DataFrame], *names: str) -> DataFrame:
    """One row per element of the deepest of ``names``, a chain of tables from the root down.

    Each table's columns follow its parent's. A row without children gives one row
    with NULL in the columns below it. Column names have to differ between the tables.
    """
    lineage = ("_row_id", "_load_id", "_parent_id", "_list_idx")
    rows = None
    for name in names:
        own = tables[name].withColumnRenamed("_row_id", name).drop("_load_id", "_list_idx")
        rows = own if rows is None else rows.join(own, rows[above] == own["_parent_id"], "left").drop("_parent_id")
        above = name
    return rows.drop(*names, *lineage)
