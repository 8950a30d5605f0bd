"""Nested records come back from their flat tables exactly as sent."""

from __future__ import annotations

import json

import pytest

from tidewater.operators.nested import join_records, joined_rows, split_records
from tidewater.plans.nested import load_json_records

KIND = "id long, owner struct<name:string,tags:array<string>>, orders array<struct<no:int,items:array<struct<part:string,sizes:array<array<int>>>>>>"


def plain(row):
    return row.asDict(recursive=True)


def test_lists_within_lists_rebuild(spark, tmp_path):
    item = {"part": "bolt", "sizes": [[1, 2], [], None, [None]]}
    records = [
        {"id": 1, "owner": {"name": " é\n", "tags": ["b", None, "a", "b"]}, "orders": [{"no": 2, "items": [item, item]}, {"no": 1, "items": []}, {"no": 2, "items": None}]},
        {"id": 2, "owner": {"name": None, "tags": []}, "orders": []},
        {"id": 3, "owner": {"name": "", "tags": None}, "orders": None},
    ]
    df = spark.createDataFrame(records, KIND)
    texts = spark.createDataFrame([(json.dumps(r),) for r in records], "text string").repartition(3)
    for _ in range(2):  # a repeated load replaces itself
        tables = load_json_records(texts, df.schema, str(tmp_path), "shops", "7", "id")
    assert set(tables) == {"shops", "shops__owner__tags", "shops__orders", "shops__orders__items", "shops__orders__items__sizes", "shops__orders__items__sizes__value"}
    got = join_records(tables, "shops", df.schema)
    assert got.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(plain, got.collect()), key=lambda r: r["id"]) == records
    flat = joined_rows(tables, "shops", "shops__orders", "shops__orders__items").select("id", "no", "part").collect()
    assert sorted(map(str, map(tuple, flat))) == sorted(map(str, [(1, 2, "bolt"), (1, 2, "bolt"), (1, 1, None), (1, 2, None), (2, None, None), (3, None, None)]))


def test_no_rows_and_colliding_names(spark, tmp_path):
    df = spark.createDataFrame([], KIND)
    tables = load_json_records(spark.createDataFrame([], "text string"), df.schema, str(tmp_path), "shops", "7", "id")
    assert join_records(tables, "shops", df.schema).count() == 0
    with pytest.raises(ValueError, match="collide"):
        split_records(spark.createDataFrame([], "a struct<b:int>, a__b int"), "t", "1", "a__b")


def test_loaded_rows_are_not_moved_between_partitions(spark, tmp_path):
    df = spark.createDataFrame([(n, [n]) for n in range(90)], "id long, sizes array<int>")
    texts = df.repartition(3).selectExpr("to_json(struct(*)) text")
    tables = load_json_records(texts, df.schema, str(tmp_path), "shops", "7", "id")
    for rows in tables.values():
        assert rows.count() == 90
        assert len(rows.inputFiles()) >= 3
