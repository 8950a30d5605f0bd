"""The paged API source: strides, the empty end page, and saved-page transport."""

from __future__ import annotations

import os
import tempfile

from tidewater.sources.live_api import PagedApiReader, read_org_pages
from tidewater.sources.pages import page_index, parsed_records


def save_pages(bodies: dict[int, str]) -> str:
    root = tempfile.mkdtemp(prefix="pages-")
    os.makedirs(f"{root}/acme")
    for page, body in bodies.items():
        with open(f"{root}/acme/{page}.json", "w") as fh:
            fh.write(body)
    return root


def test_pages_after_the_first_empty_page_are_cut(spark):
    # Made-up pages: 1 and 2 hold records, 3 is empty, 4 is a stale non-empty page.
    root = save_pages({1: '[{"id": 1}]', 2: '[{"id": 2}]', 3: "[]", 4: '[{"id": 9}]'})
    for strides in (1, 2, 3):
        got = read_org_pages(spark, ["acme"], "file://" + root + "/{org}/{page}.json", strides)
        assert sorted(r.page_no for r in got.collect()) == [1, 2, 3]


def test_each_stride_stops_at_its_first_empty_page():
    root = save_pages({1: "[{}]", 2: "[{}]", 3: "[{}]", 4: "[]"})
    reader = PagedApiReader({"orgs": "acme", "url_template": "file://" + root + "/{org}/{page}.json",
                             "strides": "2"})
    parts = reader.partitions()
    assert [(p.org, p.first_page, p.step) for p in parts] == [("acme", 1, 2), ("acme", 2, 2)]
    fetched = [[row[1] for row in reader.read(p)] for p in parts]
    # Stride 1 reads 1, 3, then 5 (missing, so empty); stride 2 reads 2, then 4 (empty).
    assert fetched == [[1, 3, 5], [2, 4]]


def test_any_number_of_strides_is_honoured():
    reader = PagedApiReader({"orgs": "a,b", "url_template": "file:///none/{org}/{page}",
                             "strides": "1000"})
    assert len(reader.partitions()) == 2 * 1000


def test_many_organisations_share_tasks():
    root = save_pages({1: "[{}]", 2: "[]"})
    orgs = ["acme", *(f"o{n}" for n in range(1, 1000))]
    reader = PagedApiReader({"orgs": ",".join(orgs), "url_template": "file://" + root + "/{org}/{page}.json", "strides": "2"})
    parts = reader.partitions()
    assert len(parts) == 2 * 100
    rows = [(row[0], row[1]) for p in parts for row in reader.read(p)]
    assert sorted(rows) == sorted([(org, page) for org in orgs for page in (1, 2)] + [("acme", 3)])


def test_the_api_is_asked_once(spark):
    root = save_pages({1: '[{"id": 1}]', 2: "[]"})
    got = read_org_pages(spark, ["acme"], "file://" + root + "/{org}/{page}.json", 1)
    # A later answer of the API is not seen: it would belong to another listing.
    with open(f"{root}/acme/1.json", "w") as fh:
        fh.write("[]")
    assert sorted((r.page_no, r.body) for r in got.collect()) == [(1, '[{"id": 1}]'), (2, "[]")]


def test_only_whole_lists_of_objects_are_usable(spark):
    # Made-up bodies, most of them damaged on purpose.
    usable = {"[]": 0, ' [{"id": 1}] ': 1, '[{"id": "x", "size": 1.5}, {}]': 2, '[{"id": {"a": [1]}}]': 1}
    others = ["", " ", "null", "1", "{}", "[1]", "[null]", "[[]]", '[{"id": 1}, 2]', '[{"id": 1}', '[{"id": 1}] x', '[{"id": 1}]]', '[{"id": 1}],[]',
              "[]],[[]", '[{"id": 1,}]', "[{'id': 1}]", '[{"id": NaN}]', "<html>", None]
    rows = [(n, body) for n, body in enumerate([*usable, *others])]
    pages = spark.createDataFrame(rows, "page_id long, body string").selectExpr(
        "page_id", "1L fetch_id", "'acme' org", "1 page_no", "timestamp'2025-01-01' fetched_at", "200 status", "body")
    found = {r.page_id: r.n_records for r in page_index(pages).where("usable").collect()}
    assert found == dict(enumerate(usable.values()))
    for extra in (False, True):
        counts = {r.page_id: r["count"] for r in parsed_records(pages, extra).groupBy("page_id").count().collect()}
        assert counts == {page: n for page, n in found.items() if n}
