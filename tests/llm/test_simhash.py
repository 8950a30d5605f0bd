"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.conftest import lake_folder
from tidewater.llm import simhash
from tidewater.llm.queries import simhash_copies


def plain_print(text):
    """The fingerprint, bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints, radius=2):
    label = dict(zip(ids, ids, strict=True))
    pairs = [(a, b) for k, (a, x) in enumerate(zip(ids, prints, strict=True)) for b, y in zip(ids[k + 1 :], prints[k + 1 :], strict=True)
             if (x ^ y).bit_count() <= radius]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_documents(spark):
    rows = spark.read.parquet(f"{lake_folder('sf0.001')}/documents.parquet").collect()
    prints = [plain_print(r.text) for r in rows]
    want = plain_groups([r.doc_id for r in rows], prints)
    got = simhash_copies(spark, lake_folder("sf0.001")).collect()
    assert sorted(map(tuple, got)) == sorted((r.doc_id, f"{p:016x}", want[r.doc_id]) for r, p in zip(rows, prints, strict=True))


def test_tiles_miss_no_pair(spark, monkeypatch):
    monkeypatch.setattr(simhash, "DENSE_PAIRS", 64)
    rng = random.Random(3)
    prints = {0, 1, 3, (1 << 64) - 1}
    for _ in range(150):
        seed = rng.getrandbits(64)
        prints |= {seed, seed ^ 1 << rng.randrange(64), seed ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64), seed ^ 0b111 << rng.randrange(60)}
    prints = sorted(prints)
    array = np.array(prints, np.uint64)
    found = {(i, j) for a, b in simhash.close_pairs(array, array, 2) for i, j in zip(a.tolist(), b.tolist(), strict=True)}
    n = range(len(prints))
    assert found == {(i, j) for i in n for j in n if (prints[i] ^ prints[j]).bit_count() <= 2}

    want = plain_groups(prints, prints)
    df = spark.createDataFrame([(int(p),) for p in array.view(np.int64)], "print long")
    for parts in (2, 4):
        links = simhash.near_prints(df, 2, parts, block_rows=5).collect()
        label = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                a, b = a % (1 << 64), b % (1 << 64)
                label[a] = label[b] = min(label[a], label[b])
        assert label == want


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(200_000))
    rows = [(9, None, 1), (4, "", 1), (7, " \t\n", 1), (3, "One two", 1), (2, "one\ttwo ", 1), (2, "one two", 1), (8, long, 1), (6, long + " more", 1),
            (None, "alone here now", 1), (None, long, 1), (5, "école É", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_copies(df).collect()}
    assert {(9, "0" * 16, 4), (4, "0" * 16, 4), (7, "0" * 16, 4)} <= got
    assert {(i, c) for i, _, c in got if i} == {(9, 4), (4, 4), (7, 4), (3, 2), (2, 2), (8, 6), (6, 6), (5, 5)}
    assert {c for i, _, c in got if i is None} == {None, 6}
    assert {(f, c) for i, f, c in got if i == 5} == {(f"{plain_print('école É'):016x}", 5)}
    assert simhash.near_copies(df.limit(0)).count() == 0
    assert simhash.near_copies(df.withColumn("text", F.lit(None).cast("string"))).select("component_id").distinct().count() == 1
