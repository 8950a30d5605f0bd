"""Syncing organisations: against a visit-by-visit replay, repeated runs, bad answers."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests.conftest import duck_for, lake_folder
from tidewater.plans.sync import changed_pages, fetch_only_changes, sync_answers, sync_orgs, sync_orgs_from_api
from tidewater.sources.live_api import PagedApiReader

UTC = dt.timezone.utc


def replayed(folder):
    """Every visit's status, loaded records and cursor, one visit after another."""
    con = duck_for(folder)
    pages = con.execute("SELECT page_id, fetch_id, org, page_no, fetched_at, status, body FROM api_pages").fetchall()
    cursors = {}
    for source, value, ids in con.execute("SELECT source, last_value, boundary_ids FROM cursor_state").fetchall():
        if value is None:
            continue
        at = dt.datetime.fromisoformat(value)
        old, held = cursors.get(source, (at, set()))
        cursors[source] = (max(at, old), (held if old >= at else set()) | (set(ids or ()) if at >= old else set()))
    visits = {}
    for page in pages:
        visits.setdefault(page[1], []).append(page)
    found = []
    for fetch_id, answers in sorted(visits.items(), key=lambda v: (max(p[4] for p in v[1]), v[0])):
        org, good = answers[0][2], {}
        for page_id, _, _, page_no, _, status, body in sorted(answers):
            try:
                records = json.loads(body)
            except ValueError:
                continue
            if status == 200 and isinstance(records, list) and all(isinstance(r, dict) for r in records):
                good.setdefault(page_no, records)
        cursor, ids = cursors.get(org, (dt.datetime(2000, 1, 1, tzinfo=UTC), set()))
        newest, page_no = {}, 1
        while good.get(page_no):
            for r in good[page_no]:
                at = dt.datetime.fromisoformat(r["updated_at"])
                newest[r["id"]] = max(at, newest.get(r["id"], at))
            page_no += 1
        complete = page_no in good
        new = {i: at for i, at in newest.items() if complete and (at > cursor or (at == cursor and i not in ids))}
        if new and max(new.values()) > cursor:
            cursor, ids = max(new.values()), set()
        cursors[org] = cursor, ids | {i for i, at in new.items() if at == cursor}
        found.append((fetch_id, org, "loaded" if new else "unchanged" if complete else "failed", len(new), cursor.replace(tzinfo=None)))
    return sorted(found)


def rows(df):
    return sorted((r.fetch_id, r.org, r.status, r.loaded, r.cursor) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equal_to_one_visit_at_a_time(spark, tmp_path, name):
    want = replayed(lake_folder(name))
    assert rows(sync_orgs_from_api(spark, lake_folder(name), str(tmp_path))) == want
    again = rows(sync_orgs_from_api(spark, lake_folder(name), str(tmp_path)))
    assert {r[2] for r in again} <= {"unchanged", "failed"} and sum(r[3] for r in again) == 0
    landed, given = (spark.read.parquet(f"{folder}/api_pages.parquet") for folder in (str(tmp_path), lake_folder(name)))
    assert landed.exceptAll(given.select(landed.columns)).count() == 0 and landed.count() == given.count()
    assert spark.read.parquet(f"{tmp_path}/marts/repos_per_language").count() > 0


def record(number, day):
    # Made-up repository records.
    return {"id": number, "name": f"r{number}", "updated_at": f"2025-10-{day:02d}T00:00:00Z", "topics": ["x"], "owner": {"login": "acme"}}


def test_record_in_two_visits_loads_once(spark, small_lake, tmp_path):
    at = dt.datetime(2025, 10, 20, tzinfo=UTC)
    pages = [(1, 1, [record(1, 5), record(2, 5)]), (2, 2, []), (3, 1, [record(3, 6), record(1, 5), record(4, 5)]), (4, 2, []), (5, 1, [record(9, 9)])]
    answers = [(i, 900 + (i - 1) // 2, "acme-new", n, at + dt.timedelta(hours=i), 200, json.dumps(body)) for i, n, body in pages]
    df = spark.createDataFrame(answers, "page_id long, fetch_id long, org string, page_no int, fetched_at timestamp, status int, body string")
    got = sorted((r.fetch_id, r.status, r.loaded) for r in sync_answers(spark, df, small_lake, str(tmp_path)).collect())
    # The record that only ties with the cursor of the first visit and was not in it is new as well.
    assert got == [(900, "loaded", 2), (901, "loaded", 2), (902, "failed", 0)]


def test_live_visits_and_bad_answers(spark, small_lake, tmp_path):
    bodies = {"good/1": json.dumps([record(1, 5)]), "good/2": " [ ]\n", "login/1": "<html>Sign in</html>", "object/1": '{"message": "no"}'}
    for name, body in bodies.items():
        os.makedirs(f"{tmp_path}/api/{name.split('/')[0]}", exist_ok=True)
        with open(f"{tmp_path}/api/{name}", "w") as file:
            file.write(body)
    template = f"file://{tmp_path}/api/{{org}}/{{page}}"
    for org in ("login", "object"):
        reader = PagedApiReader({"orgs": org, "url_template": template, "strides": "1"})
        with pytest.raises(RuntimeError, match="no page of records"):
            list(reader.read(reader.partitions()[0]))
    out = f"{tmp_path}/out"
    for status, loaded in (("loaded", 1), ("unchanged", 0)):
        got = sync_orgs(spark, ["good", "login", "object"], template, small_lake, out, strides=1, attempts=2, retry_wait=0)
        assert sorted((r.org, r.status, r.loaded) for r in got.collect()) == [("good", status, loaded), ("login", "failed", 0), ("object", "failed", 0)]
    assert spark.read.parquet(f"{out}/api_pages.parquet").count() == 2 * (2 + 2 + 2)


def test_only_changed_pages_are_read(spark, small_lake, tmp_path):
    # Made-up visits: the third page of the second one is broken, but lies beyond the first page without changes.
    at = dt.datetime(2025, 10, 20, tzinfo=UTC)
    pages = [
        (1, 900, 1, json.dumps([record(1, 7) | {"newField": {"a": 1}}, record(2, 6)])), (2, 900, 2, json.dumps([record(3, 5)])), (3, 900, 3, "[]"),
        (4, 901, 1, json.dumps([record(2, 8), record(4, 7)])), (5, 901, 2, json.dumps([record(3, 5)])), (6, 901, 3, "<html>"),
        (7, 902, 1, json.dumps([record(9, 9), {"id": 5}])), (8, 902, 2, "[]"), (9, 903, 1, json.dumps([record(3, 5)])), (10, 904, 1, "{}"),
    ]
    answers = [(i, visit, "acme-new", n, at + dt.timedelta(hours=i), 200, body) for i, visit, n, body in pages]
    schema = "page_id long, fetch_id long, org string, page_no int, fetched_at timestamp, status int, body string"
    lake, out = f"{tmp_path}/lake", f"{tmp_path}/out"
    spark.createDataFrame(answers, schema).write.parquet(f"{lake}/api_pages.parquet")
    for name in ("cursor_state", "load_ledger", "schema_versions"):
        spark.read.parquet(f"{small_lake}/{name}.parquet").write.parquet(f"{lake}/{name}.parquet")
    got = sorted((r.fetch_id, r.status, r.pages, r.loaded) for r in fetch_only_changes(spark, lake, out).collect())
    assert got == [(900, "loaded", 3, 3), (901, "loaded", 2, 2), (902, "failed", 0, 0), (903, "unchanged", 1, 0), (904, "failed", 0, 0)]
    loaded = spark.read.option("mergeSchema", True).parquet(f"{out}/raw_repos.parquet")
    assert sorted((r.id, r.new_field) for r in loaded.where("new_field IS NOT NULL").collect()) == [(1, '{"a":1}')]
    assert {r.loaded for r in fetch_only_changes(spark, lake, out).collect()} == {0}


def test_a_stride_ends_where_nothing_is_new(tmp_path):
    for page, day in ((1, 9), (2, 5), (3, 4)):
        with open(f"{tmp_path}/{page}", "w") as file:
            json.dump([record(page, day)], file)
    reader = PagedApiReader({"orgs": "a", "url_template": f"file://{tmp_path}/{{page}}", "strides": "1", "cursors": '{"a": "2025-10-06T00:00:00Z"}'})
    assert [row[1] for row in reader.read(reader.partitions()[0])] == [1, 2]


def test_visits_of_one_organisation_are_judged_together(spark):
    # Made-up pages: visit, page, whether it is usable, newest record. Visit 3 fails at its second page and moves no cursor.
    pages = [(1, 1, True, 20), (1, 2, True, 9), (2, 1, True, 30), (2, 2, True, 20), (2, 3, True, 19), (3, 1, True, 99), (3, 2, False, 98), (4, 1, True, 30), (4, 2, True, None)]
    found = spark.createDataFrame(
        [(10 * v + n, v, "acme", n, dt.datetime(2025, 1, v, tzinfo=UTC), 200, ok, at) for v, n, ok, at in pages],
        "page_id long, fetch_id long, org string, page_no int, fetched_at timestamp, status int, usable boolean, newest long")
    order = found.selectExpr("fetch_id", "org", "fetched_at AS walk_end").distinct()
    cursors = spark.createDataFrame([("acme", 10)], "org string, at long").selectExpr("org", "timestamp_micros(at) AS cursor")
    got = {(r.fetch_id, r.page_no): r.n_records for r in changed_pages(found, order, cursors).collect()}
    assert got == {(1, 1): 1, (1, 2): 0, (2, 1): 1, (2, 2): 1, (2, 3): 0, (3, 1): 1, (3, 2): 1, (4, 1): 1, (4, 2): 0}
