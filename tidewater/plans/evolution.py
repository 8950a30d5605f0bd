"""Loading records whose fields the lake does not know yet.

The columns come from the records themselves, at any depth. A field that
first brings a value becomes a typed column of the raw table, and the walk that
brought it stores a new schema version. Rows of earlier loads read NULL there.
"""

from __future__ import annotations

import copy
import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import loader as LD
from tidewater.operators import normalize as N
from tidewater.operators.walk_cursors import walk_order
from tidewater.operators.walks import walked_pages
from tidewater.plans.repos import lake
from tidewater.session import fresh_dir
from tidewater.sources.pages import page_index
from tidewater.sources.tables import LOAD_LEDGER, RAW_REPO_TOPICS, RAW_REPOS, SCHEMA_VERSIONS, Lake, table_path

EARLY_SCHEMA_VERSION = 2
SQL_TYPES = {"bigint": "bigint", "double": "double", "bool": "boolean", "timestamp": "timestamp", "text": "string"}
CHILD_TABLES = {"topics": RAW_REPO_TOPICS}


@dataclass
class Field:
    """A field of the records: where it lies, what it holds and which walk first had a value for it."""

    column: str
    paths: list[tuple[str, ...]]
    kinds: set[str]
    all_iso: bool
    first_walk: tuple[int, int]  # (last response in microseconds, walk id)

    @property
    def data_type(self) -> str:
        if self.kinds <= {"integer", "number"}:
            return "bigint" if self.kinds == {"integer"} else "double"
        if self.kinds == {"string"} and self.all_iso:
            return "timestamp"
        return "bool" if self.kinds == {"boolean"} else "text"


def _fields(records: DataFrame) -> tuple[list[Field], list[Field]]:
    """The fields that have a value, merged by column name: those that become columns, and the lists.

    Each level of objects takes one pass over the records, and only one row per
    field and type reaches the driver, about as many as the table has columns.
    """
    merged: dict[tuple[bool, str], Field] = {}
    parents: list[tuple[str, ...]] = [()]
    while parents:
        found = _fields_of(records, parents).collect()
        for r in found:
            if r.kind in ("object", "null"):
                continue
            names, is_list = (*parents[r.parent], r.name), r.kind == "array"
            column = N.SEPARATOR.join(N.snake_case(part) for part in names)
            new = Field(column, [names], {r.kind}, r.all_iso, tuple(r.walk))
            old = merged.get((is_list, column))
            if old:
                new = Field(column, sorted({*old.paths, names}), old.kinds | new.kinds, old.all_iso and new.all_iso,
                            min(old.first_walk, new.first_walk))
            merged[is_list, column] = new
        parents = sorted((*parents[r.parent], r.name) for r in found if r.kind == "object")
    in_order = sorted(merged.items())
    return [f for (is_list, _), f in in_order if not is_list], [f for (is_list, _), f in in_order if is_list]


def _fields_of(records: DataFrame, parents: list[tuple[str, ...]]) -> DataFrame:
    """Per field of the objects at ``parents`` and kind of value, null included: the first walk, and whether all are ISO times."""
    objects = F.array(*[
        F.struct(F.lit(i).alias("parent"), F.try_variant_get("record", _json_path(names), "map<string,variant>").alias("fields"))
        for i, names in enumerate(parents)
    ])
    values = records.select("ended", "fetch_id", F.explode(objects).alias("o")).select(
        "ended", "fetch_id", "o.parent", F.explode("o.fields").alias("name", "value")
    ).withColumn("type", N.value_type(F.col("value")))
    # Summed up per walk first: plain keys and flags need no sorting, and few rows are left.
    per_walk = values.groupBy("ended", "fetch_id", "parent", "name", "type").agg(
        F.min(F.when(F.col("type") == "STRING", N.is_iso(F.col("value")))).alias("iso")
    )
    # Nulls stay in: a filter on the kind would be moved down to the values, where telling it costs most.
    return per_walk.withColumn("kind", N.kind_of_type(F.col("type"))).groupBy("parent", "name", "kind").agg(
        F.coalesce(F.min("iso"), F.lit(False)).alias("all_iso"), F.min(F.struct("ended", "fetch_id")).alias("walk")
    )


def _json_path(names: tuple[str, ...]) -> str:
    return "$" + "".join(f'["{name}"]' if "'" in name else f"['{name}']" for name in names)


def _value(names: tuple[str, ...], kind: str) -> Column:
    """The record's value under ``names``; a value that does not fit its column fails the load."""
    got = F.variant_get("record", _json_path(names), "string" if kind == "timestamp" else kind)
    return got.cast("timestamp") if kind == "timestamp" else got


def _schema_versions(base, typed: list[Field], types: dict[str, str]) -> dict[tuple[int, int], tuple[int, str, str]]:
    """Per walk that typed a column: the new schema's version, hash and JSON text."""
    schema, out = json.loads(base.schema), {}
    previous = base.version_hash
    for number, walk in enumerate(sorted({f.first_walk for f in typed}), start=base.version + 1):
        schema = copy.deepcopy(schema)
        for f in typed:
            if f.first_walk == walk:
                schema["tables"][RAW_REPOS]["columns"][f.column] = {"data_type": types[f.column], "nullable": True}
        schema["previous_hashes"] = [previous, *schema.get("previous_hashes", [])]
        schema["version"] = number
        schema.pop("version_hash", None)
        previous = hashlib.sha256(json.dumps(schema, sort_keys=True).encode()).hexdigest()
        schema["version_hash"] = previous
        out[walk] = (number, previous, json.dumps(schema, sort_keys=True))
    return out


def load_with_new_columns(spark: SparkSession, folder: str, out_root: str | None = None,
                          stored_version: int = EARLY_SCHEMA_VERSION) -> DataFrame:
    """Load all complete walks into a lake whose schema is ``stored_version``, adding columns as fields appear.

    Returns the columns that got their first type, with the walk and the schema
    version that brought them. Root rows, list rows and schema versions are
    written first and the ledger last, each under its load or hash, so a
    repeated run replaces what an interrupted one left.
    """
    lk = lake(spark, folder)
    index = page_index(lk.api_pages).persist()
    ends = walk_order(lk.api_pages).select("fetch_id", F.unix_micros("walk_end").alias("ended"))
    loads = LD.walk_loads(lk.api_pages, index).join(ends, "fetch_id")
    bodies = lk.api_pages.select("page_id", "fetch_id", "body").join(walked_pages(index).select("page_id"), "page_id", "left_semi")
    # Parsed once; the search for fields and every table written read the parsed records.
    records = bodies.join(loads.select("fetch_id", "ended", F.col("load_id").alias("_load_id")), "fetch_id").select(
        "fetch_id", "ended", "page_id", "_load_id", F.posexplode(F.try_parse_json("body").cast("array<variant>")).alias("position", "record")
    ).withColumn("_row_id", N.row_id("_load_id", "page_id", "position")).persist()
    try:
        return _load_records(lk, out_root or fresh_dir(lk.spark, "new-columns"), stored_version, records, loads)
    finally:
        records.unpersist()
        index.unpersist()


def _load_records(lk: Lake, out_root: str, stored_version: int, records: DataFrame, loads: DataFrame) -> DataFrame:
    spark = lk.spark
    base = lk.schema_versions.filter(F.col("version") == stored_version).first()
    stored = {c: d.get("data_type") for c, d in json.loads(base.schema)["tables"][RAW_REPOS]["columns"].items()}
    fields, lists = _fields(records)
    types = {f.column: stored.get(f.column) or f.data_type for f in fields}
    typed = [f for f in fields if not stored.get(f.column)]
    versions = _schema_versions(base, typed, types)

    if fields:
        LD.write_loads(records.select("_row_id", "_load_id", *[
            F.coalesce(*[_value(p, SQL_TYPES[types[f.column]]) for p in f.paths]).alias(f.column) for f in fields
        ]), table_path(out_root, RAW_REPOS))
    for f in lists:
        table = CHILD_TABLES.get(f.column, f"{RAW_REPOS}{N.SEPARATOR}{f.column}")
        items = F.coalesce(*[F.try_variant_get("record", _json_path(p), "array<string>") for p in f.paths])
        rows = N.explode_list(records, items, [F.col("_row_id").alias("_parent_id"), "_load_id"])
        LD.write_loads(rows.select(
            "value", "_parent_id", F.col("list_idx").alias("_list_idx"),
            N.row_id("_parent_id", F.lit(table), "list_idx").alias("_row_id"), "_load_id",
        ), table_path(out_root, table))

    now = F.current_timestamp()
    stored_rows = [(n, base.engine_version, base.schema_name, h, text) for n, h, text in versions.values()]
    new_versions = spark.createDataFrame(
        stored_rows, "version bigint, engine_version bigint, schema_name string, version_hash string, schema string"
    ).withColumn("inserted_at", now)
    LD.write_loads(new_versions, table_path(out_root, SCHEMA_VERSIONS), "version_hash")
    # A load is read with the newest schema that it or an earlier walk stored.
    ended, schema_hash = F.col("ended"), F.lit(base.version_hash)
    for (at, walk), (_, digest, _) in sorted(versions.items()):
        since = (ended > at) | ((ended == at) & (F.col("fetch_id") >= walk))
        schema_hash = F.when(since, digest).otherwise(schema_hash)
    LD.write_loads(loads.select(
        "load_id", F.lit(base.schema_name).alias("schema_name"), F.lit(LD.COMPLETED).cast("bigint").alias("status"),
        now.alias("inserted_at"), schema_hash.alias("schema_version_hash"),
    ), table_path(out_root, LOAD_LEDGER), "load_id")
    return spark.createDataFrame(
        [(f.column, types[f.column], f.first_walk[1], versions[f.first_walk][0]) for f in typed],
        "column_name string, data_type string, fetch_id bigint, version bigint",
    )
