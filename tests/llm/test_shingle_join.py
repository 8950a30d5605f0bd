"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from tests.conftest import lake_folder
from tidewater.llm import shingle_join
from tidewater.llm.shingle_join import linked_pairs, near_duplicate_components, near_duplicate_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < 4:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)}


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in rows if i is not None}
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and i is not None and j is not None and label[i] != label[j]:
                same = len(a & b)
                if 100 * same >= 85 * (len(a) + len(b) - same):
                    low, high = sorted((label[i], label[j]))
                    label = {x: low if y == high else y for x, y in label.items()}
    return sorted((str(i), len(s), label.get(i)) for i, s in sets)


def found(df):
    return sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in near_duplicate_components(df).collect())


def test_components_equal_a_comparison_of_all_pairs(spark):
    docs = spark.read.parquet(f"{lake_folder('sf0.01')}/documents.parquet")
    assert found(docs) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "ONE two"), (6, text), (7, text), (7, text), (None, text),
            (8, text.upper() + " more"), (9, "É é"), (10, "é é"), (4, "nine other words")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    assert found(docs) == expected(rows)
    assert near_duplicate_components(docs.limit(0)).count() == 0


def test_tree_links_what_brute_force_links():
    rng = random.Random(3)
    base = [rng.randrange(1 << 60) for _ in range(40)]
    sets = []
    for _ in range(150):
        keep = [x for x in base if rng.random() < 0.95] + [rng.randrange(1 << 60) for _ in range(rng.randrange(3))]
        sets.append(np.unique(np.array(keep, np.uint64)))
    blocks = np.array([i % 2 for i in range(len(sets))])

    def label(pairs):
        of = list(range(len(sets)))
        for i, j in pairs:
            of = [min(of[i], of[j]) if x in (of[i], of[j]) else x for x in of]
        return of

    every = [(i, j) for i in range(150) for j in range(i) if
             100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))]
    assert label(linked_pairs(sets, 85)) == label(every)
    assert label(linked_pairs(sets, 85, blocks)) == label([p for p in every if blocks[p[0]] != blocks[p[1]]])
    assert sorted(tuple(sorted(p, reverse=True)) for p in linked_pairs(sets, 85, every=True)) == sorted(every)


def test_counts_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 400)  # so that one group takes several tasks
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[rng.randrange(5) : 60 - rng.randrange(5)]) for _ in range(40)]
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[9]), (None, texts[0]), (50, None), (51, "one two"), (52, "ONE two")]
    sets = [shingles(t) if i is not None else set() for i, t in rows]
    want = [sum(100 * len(a & b) >= 85 * len(a | b) for j, b in enumerate(sets) if a and b and i != j) for i, a in enumerate(sets)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_shingles, r.n_links) for r in near_duplicate_counts(docs).collect())
    assert got == sorted((str(i), len(shingles(t)), n) for (i, t), n in zip(rows, want, strict=True))
