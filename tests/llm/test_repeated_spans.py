"""Removal of repeated word spans against a direct comparison of all windows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.conftest import lake_folder
from tidewater.llm.repeated_spans import remove_repeated_spans


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(rows, window):
    first = {}
    for i, text in rows:
        w = words(text)
        for p in range(len(w) - window + 1):
            if i is not None:
                key = tuple(w[p : p + window])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        w = words(text)
        gone = set()
        for p in range(len(w) - window + 1):
            if i is not None and first[tuple(w[p : p + window])] < i:
                gone.update(range(p, p + window))
        out.append((str(i), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def found(df, window):
    return sorted((str(r.doc_id), r.n_words, r.n_removed, " ".join(words(r.text))) for r in remove_repeated_spans(df, window).collect())


def test_documents_lose_what_earlier_ones_have(spark):
    docs = spark.read.parquet(f"{lake_folder('sf0.01')}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sum(x[2] for x in expected(rows, 50)) > 1000
    assert found(docs, 50) == expected(rows, 50)


def test_branching_and_odd_rows(spark):
    a, b, c = ([f"{x}{i}" for i in range(40)] for x in "abc")
    rows = [
        (1, " ".join(a + b)), (2, "\n ".join(b + a)), (3, " ".join(a[10:] + b[:30])), (4, " ".join(a[:30] + c + b[5:])),
        (5, " ".join(c + c)), (5, " ".join(["x", *c])), (6, " ".join(["one"] * 100)), (7, " ".join(["one"] * 60)),
        (8, None), (9, ""), (10, " \t"), (None, " ".join(a)), (11, "é " + " ".join(a) + " "),
    ]
    docs = spark.createDataFrame([(t, i, 7) for i, t in rows], "text string, doc_id long, n_words int")
    for window in (12, 3, 50):
        assert found(docs, window) == expected(rows, window)
    out = remove_repeated_spans(docs.withColumn("extra", F.lit("kept")), 12)
    assert {r.extra for r in out.collect()} == {"kept"}
    assert [r.text for r in out.where("doc_id = 8").collect()] == [None]
    assert remove_repeated_spans(docs.limit(0)).count() == 0
