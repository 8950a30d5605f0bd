"""Near copies by SimHash: 64-bit fingerprints compared tile by tile.

A tile holds fingerprints with the same population counts: how many bits are
set in each of a few equal parts. Two fingerprints differ in at least as many
bits as their counts differ in all, so a pair of tiles beyond the radius is
skipped whole. The other pairs are compared exactly, by exclusive-or and bit
counts; large tiles are first split by the counts of smaller parts.

Equal fingerprints are compared once, whatever the number of their documents,
and a task returns only the links that tie its fingerprints together, never
all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.components import connected_components
from tidewater.session import fresh_dir

HASH_SEED = 42
#: Fingerprints of one block; a task compares two blocks.
BLOCK_ROWS = 200_000
#: More distinct fingerprints than this are dealt to tasks by four counts instead of two.
COARSE_ROWS = 20_000_000
#: Pairs that are compared at once without splitting their tiles further.
DENSE_PAIRS = 1 << 18
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, n: int = 3) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Shingles are ``n`` words in a row, repeats included, with A-Z lower-cased;
    a text of fewer words is one shingle, and one without words gives zero.
    """
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return 0
    total = max(1, len(words) - n + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(n)), strict=False)) if len(words) >= n else iter([b" ".join(words)])
    hashes, ones = map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.zeros(64, np.int64)
    for done in range(0, total, HASHES_AT_ONCE):
        run = np.fromiter(hashes, "<u8", min(HASHES_AT_ONCE, total - done))
        ones += np.unpackbits(run.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int, parts: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of fingerprints that differ in ``radius`` bits or fewer."""
    if len(a) * len(b) <= DENSE_PAIRS or parts > 8:
        step = max(1, DENSE_PAIRS // max(1, len(b)))
        for row in range(0, len(a), step):
            i, j = np.nonzero(np.bitwise_count(a[row : row + step, None] ^ b) <= radius)
            yield i + row, j
        return
    tiles = []
    for prints in (a, b):
        counts = np.bitwise_count(prints.view(f"u{8 // parts}").reshape(-1, parts)).astype(np.int64)
        kinds, of = np.unique(counts, axis=0, return_inverse=True)
        order = np.argsort(of.ravel(), kind="stable")
        tiles.append((kinds, np.split(order, np.cumsum(np.bincount(of.ravel()))[:-1])))
    (kinds_a, rows_a), (kinds_b, rows_b) = tiles
    for kind, rows in zip(kinds_a, rows_a, strict=True):
        for near in np.flatnonzero(np.abs(kinds_b - kind).sum(1) <= radius):
            for i, j in close_pairs(a[rows], b[rows_b[near]], radius, parts * 2):
                yield rows[i], rows_b[near][j]


def spanning_links(n: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``n`` links that connect whatever the links between ``i`` and ``j`` connect."""
    label, before = np.arange(n), None
    while before is None or (label != before).any():
        before, low = label.copy(), np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
    linked = np.flatnonzero(label != np.arange(n))
    return linked, label[linked]


def _compare(radius: int):
    def compare(table: pa.Table) -> pa.Table:
        prints, second = table["print"].to_numpy().view(np.uint64), table["second"].to_numpy()
        order = np.argsort(second, kind="stable")
        prints, n_first = prints[order], int((~second).sum())
        a, b = (prints[:n_first], prints[n_first:]) if n_first < len(prints) else (prints, prints)
        found = [np.zeros((2, 0), np.int64)]
        for i, j in close_pairs(a, b, radius):
            found.append(np.stack((i, j if b is a else j + n_first)))
        links = spanning_links(len(prints), *np.concatenate(found, 1))
        return pa.table({name: prints[rows].view(np.int64) for name, rows in zip("ab", links, strict=True)})

    return compare


def near_prints(prints: DataFrame, radius: int, parts: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct longs in ``print``. They are dealt by the population
    counts of ``parts`` parts (two or four), and large tiles into blocks, so each task
    compares two blocks at most.
    """
    width = 64 // parts

    def ones(part: int) -> Column:
        return F.bit_count(F.shiftrightunsigned("print", part * width).bitwiseAND(F.lit((1 << width) - 1)))

    # Tiles are numbered by their counts as digits; a step beyond the last count names no tile.
    tile = sum((ones(part).cast("int") * 100**part for part in range(parts)), F.lit(0))
    steps = [
        sum(d * 100**part for part, d in enumerate(step))
        for step in product(range(-radius, radius + 1), repeat=parts) if sum(map(abs, step)) <= radius
    ]
    prints = prints.select("print", tile.cast("long").alias("tile"))
    blocks = prints.groupBy("tile").agg(F.ceil(F.count("*") / block_rows).alias("n_blocks"))

    def numbered(tile: str, block: Column) -> Column:
        return F.shiftleft(tile, 24) + block

    met = (
        prints.join(blocks, "tile")
        .select("print", "tile", numbered("tile", F.pmod(F.xxhash64("print"), "n_blocks")).alias("own"), F.explode(F.array(*map(F.lit, steps))).alias("step"))
        .select("print", "own", (F.col("tile") + F.col("step")).alias("tile"))
        .join(blocks, "tile")
        .select("print", "own", "tile", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"))
        .withColumn("other", numbered("tile", F.col("block")))
        .select("print", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("second"))
    )
    return met.groupBy("low", "high").applyInArrow(_compare(radius), "a long, b long")


def near_copies(docs: DataFrame, radius: int = 2, shingle_words: int = 3, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group documents whose fingerprints differ in ``radius`` bits or fewer, directly or over others.

    Reads ``doc_id`` and ``text`` and returns ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` of the
    group, one row per input row. Texts that are NULL, empty or without words
    have the fingerprint zero, which links like any other. Every row is judged
    by its own text, also where a ``doc_id`` repeats; rows without a ``doc_id``
    take part, and a group of such rows only has a NULL component. Other columns
    are ignored.
    """
    root = fresh_dir(docs.sparkSession, "simhash")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(made.view(np.int64))], names=["doc_id", "print"])

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return docs.sparkSession.read.parquet(f"{root}/{name}")

    marked = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(prints, "doc_id long, print long"), "prints"
    )
    classes = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "classes")
    parts = 2 if classes.count() <= COARSE_ROWS else 4
    linked = connected_components(near_prints(classes, radius, parts, block_rows)).toDF("print", "component")
    linked = linked.union(linked.select("component", "component").distinct())
    firsts = linked.join(classes, "print").groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(linked.join(firsts, "component"), "print", "left").select(
        "print", F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id")
    )
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
