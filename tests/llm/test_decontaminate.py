"""Benchmark hits against a direct search for every n-gram."""

from __future__ import annotations

import re

from tests.conftest import lake_folder
from tidewater.llm.decontaminate import cut_passages, drop_contaminated, mark_contaminated

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(docs, items, n):
    grams = {}
    for i, text in items:
        w = words(text)
        size = min(n, len(w))
        for p in range(len(w) - size + 1 if w and i is not None else 0):
            grams.setdefault(tuple(w[p : p + size]), set()).add(str(i))
    out = []
    for d, text in docs:
        w, hit, ids = words(text), set(), set()
        for size in {len(g) for g in grams}:
            for p in range(len(w) - size + 1):
                if (g := tuple(w[p : p + size])) in grams:
                    hit.update(range(p, p + size))
                    ids |= grams[g]
        out.append((str(d), len(w), len(hit), tuple(sorted(ids)), bool(hit)))
    return sorted(out)


def found(docs, items, n=10):
    return sorted((str(r.doc_id), r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in mark_contaminated(docs, items, n).collect())


def pairs(df):
    return [tuple(r) for r in df.select(df.columns[0], "text").collect()]


def test_hits_equal_a_direct_search(spark):
    docs = spark.read.parquet(f"{lake_folder('sf0.01')}/documents.parquet")
    items = spark.read.parquet(f"{lake_folder('sf0.01')}/benchmark.parquet")
    want = expected(pairs(docs), pairs(items), 10)
    assert any(r[4] for r in want) and not all(r[4] for r in want)
    assert found(docs, items) == want


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(9000))
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "One, TWO three! four"), (3, "other"), (None, "x one two"), (4, long), (5, "É two"), (6, "ONE-two"), (7, "…two one")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame(
        [(1, "one two"), (12, "One two"), (2, None), (3, "..."), (4, "w4094 w4095 w4096 w4097"), (4, "w8998 w8999"), (None, "other"), (5, "é")],
        "item_id long, text string",
    )
    for n in (3, 10):
        assert found(docs, items, n) == expected(pairs(docs), pairs(items), n)
    assert found(docs, items.limit(0)) == expected(pairs(docs), [], 10)
    assert found(docs.limit(0), items) == []
    assert sorted(str(r.doc_id) for r in drop_contaminated(docs, items).collect()) == ["1", "2", "3", "5", "7"]
    cut = {str(r.doc_id): r.text for r in cut_passages(docs.where("doc_id in (1, 2, 6, 7) or doc_id is null"), items).collect()}
    assert cut == {"1": None, "2": "", "6": "", "7": "…two one", "None": "x "}
