"""New fields become raw columns with a schema version, on made-up pages."""

from __future__ import annotations

import json

from conftest import rows_of
from tidewater.operators.schemas import stored_columns
from tidewater.plans.evolution import _fields_of, load_with_new_columns
from tidewater.sources.tables import Lake


def page(page_id, walk, number, records, status=200):
    return page_id, walk, "acme", number, status, json.dumps(records), f"2025-10-0{walk} 00:00:00"


def test_new_fields_become_columns_and_older_rows_read_null(spark, tmp_path):
    folder, out = str(tmp_path / "lake"), str(tmp_path / "out")
    pages = [
        page(1, 1, 1, [{"id": 1, "mirror": None, "score": 1}]), page(2, 1, 2, []),
        page(3, 2, 1, [{"id": 2, "mirror": "m", "a": {"b": {"c": {"d": {"e": {"lastSeen": "2025-01-01T02:00:00+02:00"}}}}}}]),
        page(4, 2, 2, []),
        page(5, 3, 1, [{"id": 3, "lost": 1}, 5]), page(6, 3, 2, []),  # not only objects: the walk is rejected
        page(7, 4, 1, [{"id": 4, "mirror": "n", "score": 2.5, "topics": ["x", "y"]}]), page(8, 4, 2, []),
    ]
    columns = "page_id long, fetch_id long, org string, page_no int, status int, body string, fetched_at string"
    spark.createDataFrame(pages, columns).selectExpr("* EXCEPT (fetched_at)", "CAST(fetched_at AS timestamp) AS fetched_at").write.parquet(f"{folder}/api_pages.parquet")
    schema = {"tables": {"raw_repos": {"columns": {"id": {"data_type": "bigint"}, "mirror": {"nullable": True}}}}}
    spark.createDataFrame([(2, 1, "repos", "h2", json.dumps(schema))], "version long, engine_version long, schema_name string, version_hash string, schema string").write.parquet(f"{folder}/schema_versions.parquet")

    expected = [("a__b__c__d__e__last_seen", "timestamp", 2, 4), ("mirror", "text", 2, 4), ("score", "double", 1, 3)]
    assert rows_of(load_with_new_columns(spark, folder, out)) == expected
    # Again into the same lake: every load is replaced, none doubled.
    assert rows_of(load_with_new_columns(spark, folder, out)) == expected

    loaded = Lake(spark, out)
    rows = loaded.raw_repos.selectExpr("id", "mirror", "score", "CAST(a__b__c__d__e__last_seen AS string) AS seen")
    assert rows_of(rows) == [(1, None, 1.0, None), (2, "m", None, "2025-01-01 00:00:00"), (4, "n", 2.5, None)]
    assert rows_of(loaded.raw_repo_topics.select("_list_idx", "value")) == [(0, "x"), (1, "y")]
    used = loaded.load_ledger.join(loaded.schema_versions, loaded.load_ledger.schema_version_hash == loaded.schema_versions.version_hash)
    assert rows_of(used.select("load_id", "version").orderBy("load_id").select("version")) == [(3,), (4,), (4,)]
    assert stored_columns(loaded.schema_versions).filter("version = 4 AND data_type IS NOT NULL").count() == 4


def test_fields_are_found_in_parsed_records_and_each_value_is_typed_once(spark, capsys):
    bodies = spark.createDataFrame([(1, 7, '{"a": null, "b": {"c": 1}, "d": "2025-01-01T00:00:00Z"}'), (2, 8, '{"a": 1, "d": "x"}')], "ended long, fetch_id long, body string")
    records = bodies.selectExpr("ended", "fetch_id", "parse_json(body) AS record")
    found = _fields_of(records, [()])
    found.explain()
    assert capsys.readouterr().out.count("schemaOfVariant(") == 1
    assert rows_of(found.filter("kind != 'null'").select("name", "kind", "all_iso", "walk.fetch_id")) == [
        ("a", "integer", False, 8), ("b", "object", False, 7), ("d", "string", False, 7),
    ]
    assert rows_of(_fields_of(records, [("b",)]).select("name", "kind", "walk.fetch_id")) == [("c", "integer", 7)]
