"""Updates of a bucketed table rewrite the buckets they touch and nothing else."""

from __future__ import annotations

import os

import pytest

from tidewater.operators.buckets import BucketedTable


def versions(spark, rows):
    return spark.createDataFrame(rows, "id long, updated_at string, _load_id string, _row_id string")


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


def test_a_small_update_rewrites_only_its_buckets(spark, tmp_path):
    first = versions(spark, [(i, "2025-01-01", "1", f"a{i}") for i in range(200)] + [(None, "2025-01-01", "1", "none")])
    table = BucketedTable(spark, str(tmp_path), first.schema, buckets=8)
    assert table.read(None).count() == 0
    table.write(first, table.touched_by(first), None, 1)
    assert len(table.index(1)) == 8
    before = files(tmp_path)

    update = versions(spark, [(7, "2025-02-01", "2", "b7"), (500, "2025-02-01", "2", "b500"), (7, "2024-01-01", "2", "late")])
    touched = table.touched_by(update)
    assert 1 <= len(touched) <= 2
    old, new = table.upsert(update, 1, 2)
    assert new.count() == old.count() + 1
    assert {p for p in files(f"{tmp_path}/rows/v2") if p.endswith(".parquet")}  # new files are the touched buckets' only
    assert sorted(int(d.split("=")[1]) for d in os.listdir(f"{tmp_path}/rows/v2") if "=" in d) == touched
    assert {p: t for p, t in files(tmp_path).items() if p in before} == before

    want = {i: f"a{i}" for i in range(200)} | {None: "none", 7: "b7", 500: "b500"}
    assert {r.id: r._row_id for r in table.read(2).collect()} == want and table.read(2).count() == len(want)
    assert table.read(1).count() == 201  # the earlier version can still be read


def test_repeated_and_empty_updates(spark, tmp_path):
    rows = versions(spark, [(1, "2025-01-01", "1", "a"), (2, "2025-01-01", "1", "b")])
    table = BucketedTable(spark, str(tmp_path), rows.schema, buckets=4)
    none = rows.limit(0)
    table.write(none, table.touched_by(none), None, 0)
    assert table.read(0).count() == 0
    for _ in range(2):  # the second time repeats an update that was interrupted
        table.write(rows, table.touched_by(rows), 0, 1)
    table.write(none, [], 1, 2)
    assert sorted(r.id for r in table.read(2).collect()) == [1, 2]
    with pytest.raises(ValueError, match="4 buckets"):
        BucketedTable(spark, str(tmp_path), rows.schema, buckets=5).read(2)
