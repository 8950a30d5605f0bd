"""A field that widens from whole numbers to text keeps every older value."""

from __future__ import annotations
from tidewater.plans.retyping import load_changing_field


def test_three_types_in_three_loads(spark, tmp_path):
    big = str(2**62 + 1)
    sent = [("a", "9.1", None), ("b", "10.1", big), ("c", "11.1", "2.5"), ("d", "11.1", "3"), ("e", "12.1", '"x"'), ("f", "13.1", "120000000.5"),
            ("g", "13.1", None), ("g", "13.1", None), ("h", "13.1", '"1.50"'), ("i", "13.1", "10")]
    df = spark.createDataFrame(sent, "_row_id string, _load_id string, n string")
    want = [("a", None, None), ("b", "bigint", big), ("c", "double", "2.5"), ("d", "double", "3"), ("e", "text", "x"), ("f", "text", "120000000.5"),
            ("g", "text", None), ("h", "text", "1.50"), ("i", "text", "10")]
    for _ in range(2):  # a repeated run replaces itself
        assert sorted(map(tuple, load_changing_field(df, "n", str(tmp_path), "t").collect())) == want
    versions = spark.read.parquet(f"{tmp_path}/schema_versions.parquet").orderBy("version").collect()
    assert [(r.version, r.data_type, r._load_id) for r in versions] == [(1, "bigint", "10.1"), (2, "double", "11.1"), (3, "text", "12.1")]


def test_no_values(spark, tmp_path):
    df = spark.createDataFrame([("a", "1", None)], "_row_id string, _load_id string, n string")
    assert [tuple(r) for r in load_changing_field(df, "n", str(tmp_path), "t").collect()] == [("a", None, None)]
    assert load_changing_field(df.limit(0), "n", f"{tmp_path}/none", "t").count() == 0
