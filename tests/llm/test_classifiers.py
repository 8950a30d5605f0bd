"""Compression classifiers: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import lake_folder
from tidewater.llm import queries
from tidewater.llm.compression import telling_phrases
from tidewater.llm.quality import quality_scores
from tidewater.llm.toxicity import drop_toxic, toxicity_scores


@pytest.mark.parametrize(("scores", "label"), [(queries.toxic_documents, "toxic"), (queries.good_documents, "quality")])
def test_scores_rank_held_out_documents(spark, scores, label):
    folder = lake_folder("sf0.1")
    rows = scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    good = [r.score for r in rows if r[label] == 1]
    bad = [r.score for r in rows if r[label] == 0]
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert wins / len(good) / len(bad) > 0.9
    assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    # Made-up insults, so that the test needs no real ones.
    plain = [f"the {a} went to the {b} and saw {a}{b}" for a in ("cat", "dog", "cow") for b in ("barn", "tree", "pond", "hill")]
    texts = [(i, plain[i % 12] + (f" you {i} grumblefrotz {i}" if i % 4 == 0 else "")) for i in range(240)]
    rows = [*texts, (900, None), (901, ""), (None, "cat"), (5, "cat"), (902, "cat grumblefrotz " * 20000)]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(240)] + [(5, 1, 0), (None, 1, 1), (7, None, None)], "doc_id long, toxic int, quality int")
    scored = toxicity_scores(docs, labels).collect()
    assert len(scored) == len(rows)
    of = {r.doc_id: r.score for r in scored}
    assert of[900] == of[901] and of[902] > of[1]
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {r.score for r in kept.collect()} == {"x"}
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.5}
    for useless in (labels.limit(0), labels.where("toxic = 1"), labels.withColumn("doc_id", F.col("doc_id") + 5000)):
        assert drop_toxic(docs, useless).count() == len(rows)
    assert quality_scores(docs.limit(0), labels).count() == 0
    assert quality_scores(docs, labels.where(F.lit(False))).count() == len(rows)


def test_rare_phrases_tell():
    # Made-up words stand for insults; each is in about one of 100 marked texts.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(400)]
    rare, common = words[:100], words[100:]
    plain = [" ".join(rng.choices(common, k=40)).encode() for _ in range(2000)]
    marked = [" ".join([*rng.choices(common, k=20), rare[i % 100], *rng.choices(common, k=20)]).encode() for i in range(2000)]
    phrases = telling_phrases(marked, plain).decode()
    assert sum(word in phrases for word in rare) >= 95


@pytest.mark.parametrize("n", [5, 16, 40])
def test_few_labels_drop_no_document(spark, n):
    folder = lake_folder("sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    labels = labels.join(docs.select("doc_id"), "doc_id")
    few = labels.where("toxic = 1").orderBy("doc_id").limit(n).union(labels.where("toxic = 0").orderBy("doc_id").limit(n))
    assert drop_toxic(docs, few).count() == docs.count()
