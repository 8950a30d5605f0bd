"""Near-duplicate documents: an n-gram Jaccard self-join over signature trees.

The join runs in three steps.

1. One pass reduces every text to its set of word shingles: the set's size, a
   128-bit fingerprint and min-hash band keys. Documents with equal sets
   collapse to one representative.
2. Representatives that share a band key may be linked. Each key links its
   members to one hub, never to each other, and the connected components of
   these hints split the corpus into groups that are compared on their own. There
   are enough keys that a pair at the threshold shares none with a probability
   under 1e-9.
3. Inside a group a signature tree holds, per node, the OR of its documents'
   token bitmaps and their range of set sizes. A traversal of two nodes at a
   time drops every pair of nodes whose largest possible overlap is too small;
   what is left is compared exactly. Groups beyond a fixed size are cut into
   blocks, and every pair of blocks is a task of its own.

Links within an already linked set of documents add nothing to the components
and are skipped, so copies never expand into all pairs. Counting links compares
these pairs too, but only once per distinct set, and keeps numbers, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.bloom import matched_rows
from tidewater.llm.components import connected_components
from tidewater.llm.text import RangeHash, byte_codes, mixed, spaced_words, text_chunks, word_hashes, word_spans
from tidewater.session import fresh_dir

#: Min-hashes per band key, and the chance that a pair at the threshold shares no key.
BAND_ROWS, MISSED = 6, 1e-9
BITMAP_BITS = 4096
LEAF = 32
#: Shingles of all documents that one comparison task holds from each block.
BLOCK_SHINGLES = 1_000_000
#: What tells two shingle sets apart.
SAME = ["set_a", "set_b", "n_shingles"]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Each text's sorted distinct ``n``-word shingle hashes, A-Z lower-cased.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    starts, ends, first = word_spans(data, offsets, spaced_words())
    ranges = RangeHash(word_hashes(data, starts, ends, byte_codes(lower=True)))
    at = np.arange(len(starts))
    shingles = ranges(at, np.minimum(at + n, len(starts)))
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= n:
            sets.append(np.unique(shingles[a : b - n + 1]))
        else:
            sets.append(ranges(np.array([a]), np.array([b])) if b > a else shingles[:0])
    return sets


def _sketches(n: int, percent: int):
    n_bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS)) if percent < 100 else 1
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 32, n_bands * BAND_ROWS, np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, n_bands * BAND_ROWS, np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch["text"]):
                sets = shingle_sets(data, offsets, n)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                marks = np.zeros((2, len(sets)), np.uint64)
                keys = np.zeros((len(sets), n_bands), np.uint64)
                if len(full):
                    flat = np.concatenate([sets[i] for i in full])
                    begin = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                    marks[0, full] = np.add.reduceat(flat, begin)
                    marks[1, full] = np.add.reduceat(mixed(flat), begin)
                    short = (flat >> np.uint64(32)).astype(np.uint32)
                    for band in range(n_bands):
                        key = np.full(len(full), band, np.uint64)
                        for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                            low = np.minimum.reduceat(short * factors[k] + shifts[k], begin)
                            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + low)
                        keys[full, band] = key
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sets) + 1) * n_bands, pa.int32()), pa.array(keys.view(np.int64).ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(sets)), pa.array(sizes, pa.int64()),
                     pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64)), bands],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return sketch


class _Tree:
    """Documents in order of set size under nodes of OR-ed bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.bits = np.zeros((len(sets), BITMAP_BITS // 64), np.uint64)
        for i, s in enumerate(sets):
            held = np.zeros(BITMAP_BITS, bool)
            held[(s % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
            self.bits[i] = np.packbits(held).view(np.uint64)
        # Shingles that share a bit with another one can match more than once per bit.
        self.spare = self.sizes - np.bitwise_count(self.bits).sum(1)
        self.nodes: dict[tuple[int, int], tuple] = {}

    def node(self, a: int, b: int) -> tuple:
        """OR-ed bitmap, smallest size, largest size and most shared bits of documents ``a`` to ``b``."""
        if (a, b) not in self.nodes:
            self.nodes[a, b] = (np.bitwise_or.reduce(self.bits[a:b]), self.sizes[a], self.sizes[b - 1], self.spare[a:b].max())
        return self.nodes[a, b]


def linked_pairs(
    sets: list[np.ndarray], percent: int, block: np.ndarray | None = None, every: bool = False
) -> Iterator[tuple[int, int]]:
    """Links that connect all sets of a Jaccard similarity of ``percent`` or more.

    ``block``, where given, restricts the comparison to pairs of different
    blocks. Pairs that earlier links connect already are not compared, unless
    ``every`` link is asked for.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    block = None if block is None else block[order]
    tree, label = _Tree(sets), np.arange(len(sets))

    def leaves(a: int, b: int, c: int, d: int) -> Iterator[tuple[int, int]]:
        apart = label[a:b, None] != label[None, c:d]
        if a == c:
            apart &= np.triu(np.ones_like(apart), 1)
        if block is not None:
            apart &= block[a:b, None] != block[None, c:d]
        if not apart.any():
            return
        x, y = tree.sizes[a:b, None], tree.sizes[None, c:d]
        common = np.stack([np.bitwise_count(tree.bits[i] & tree.bits[c:d]).sum(1) for i in range(a, b)]).astype(np.int64)
        most = np.minimum(common + np.minimum(tree.spare[a:b, None], tree.spare[None, c:d]), np.minimum(x, y))
        apart &= 100 * most >= percent * (x + y - most)
        for i, j in np.argwhere(apart):
            if label[a + i] == label[c + j]:
                continue
            u, v = sets[a + i], sets[c + j]
            same = int((u[np.minimum(np.searchsorted(u, v), len(u) - 1)] == v).sum())
            if 100 * same >= percent * (len(u) + len(v) - same):
                yield int(order[a + i]), int(order[c + j])
                if not every:
                    label[label == label[c + j]] = label[a + i]

    pending = [(0, len(sets), 0, len(sets))]
    while pending:
        a, b, c, d = pending.pop()
        (bits_x, low_x, high_x, spare_x), (bits_y, low_y, high_y, spare_y) = tree.node(a, b), tree.node(c, d)
        if a != c:
            # No overlap exceeds the common bits plus the shingles that share bits, nor the smaller set.
            most = min(int(np.bitwise_count(bits_x & bits_y).sum()) + min(spare_x, spare_y), high_x, high_y)
            if 100 * most < percent * max(low_x, low_y) or 100 * high_x < percent * low_y:
                continue
            if (label[a:b] == label[a]).all() and (label[c:d] == label[a]).all():
                continue
        if max(b - a, d - c) <= LEAF:
            yield from leaves(a, b, c, d)
        elif a == c:
            m = (a + b) // 2
            pending += [(a, m, m, b), (m, b, m, b), (a, m, a, m)]
        elif b - a >= d - c:
            m = (a + b) // 2
            pending += [(a, m, c, d), (m, b, c, d)]
        else:
            m = (c + d) // 2
            pending += [(a, b, c, m), (a, b, m, d)]


def _compare(n: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, groups, blocks = (table[c].to_numpy() for c in ("doc_id", "component", "block"))
        crossed = table["other"][0].as_py() != table["block_pair"][0].as_py()
        sets = [s for _, data, offsets in text_chunks(table["text"].chunk(0)) for s in shingle_sets(data, offsets, n)]
        found: list[tuple[int, int]] = []
        order = np.argsort(groups, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            pairs = linked_pairs([sets[i] for i in rows], percent, blocks[rows] if crossed else None)
            found += [(ids[rows[i]], ids[rows[j]]) for i, j in pairs]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _count(n: int, percent: int):
    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, groups, blocks = (table[c].to_numpy() for c in ("doc_id", "component", "block"))
        crossed = table["other"][0].as_py() != table["block_pair"][0].as_py()
        # A document stands for the sets it represents; other texts under its id have their own representatives.
        copies = {(i, c["set_a"], c["set_b"]): c["copies"] for i, own in zip(ids, table["own"].to_pylist(), strict=True) for c in own}
        rows, sets, marks, weights = [], [], [], []
        texts = (s for _, data, offsets in text_chunks(table["text"].chunk(0)) for s in shingle_sets(data, offsets, n))
        for row, s in enumerate(texts):
            mark = int(s.sum().view(np.int64)), int(mixed(s).sum().view(np.int64))
            if weight := copies.pop((ids[row], *mark), 0):
                rows.append(row)
                sets.append(s)
                marks.append(mark)
                weights.append(weight)
        found = np.zeros(len(rows), np.int64)
        groups, blocks = groups[rows], blocks[rows]
        order = np.argsort(groups, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1) if rows else ():
            for i, j in linked_pairs([sets[k] for k in part], percent, blocks[part] if crossed else None, every=True):
                found[part[i]] += weights[part[j]]
                found[part[j]] += weights[part[i]]
        a, b = zip(*marks, strict=True) if marks else ((), ())
        sizes = pa.array([len(s) for s in sets], pa.int64())
        return pa.table({"set_a": pa.array(a, pa.int64()), "set_b": pa.array(b, pa.int64()), "n_shingles": sizes, "found": found})

    return count


def _groups(docs: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, ...]:
    """The sketches, those that can link, their classes of equal sets, and the representatives with and without their tasks."""
    spark = docs.sparkSession
    root = fresh_dir(spark, "shingles")
    docs.mapInArrow(
        _sketches(shingle_words, percent), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    ).write.parquet(f"{root}/sketches")
    sketches = spark.read.parquet(f"{root}/sketches")

    # One representative per distinct set: a partial minimum, whatever the number of copies.
    known = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = known.groupBy(*SAME).agg(F.min("doc_id").alias("representative"), F.count("*").alias("copies"))
    classes.write.parquet(f"{root}/classes")
    classes = spark.read.parquet(f"{root}/classes")
    keyed = known.join(classes.withColumnRenamed("representative", "doc_id"), [*SAME, "doc_id"], "left_semi").select(
        "doc_id", F.explode("bands").alias("key")
    )
    hubs = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    hints = keyed.join(hubs, "key").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(hints)

    sizes = known.select("doc_id", "n_shingles")
    members = groups.union(groups.select("component", "component").distinct()).toDF("doc_id", "component")
    members.join(sizes, "doc_id").groupBy("doc_id", "component").agg(
        F.max("n_shingles").alias("n_shingles")
    ).write.parquet(f"{root}/members")
    members = spark.read.parquet(f"{root}/members")
    totals = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n_blocks"))
    n_bins = F.lit(1 + (members.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES)
    # Small groups share tasks. A large group is cut into blocks; a document meets
    # every block of its group once.
    placed = (
        members.join(totals, "component")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(
            "doc_id", "component", "block",
            F.least("block", "partner").alias("block_pair"), F.greatest("block", "partner").alias("other"),
            F.when(F.col("n_blocks") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), n_bins)).alias("bin"),
        )
    )
    return sketches, known, classes, members, placed


def near_duplicate_components(docs: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` and ``text`` and returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable over links, one row per
    input row. Texts that are NULL, empty or without words have no shingles and
    link with nothing. Rows that repeat a ``doc_id`` are one document whose links
    add up. Rows without a ``doc_id`` come back with a NULL component and link
    nothing. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches, known, classes, members, placed = _groups(docs, shingle_words, percent)
    links = (
        matched_rows(docs, members, "doc_id")[0]
        .join(placed, "doc_id")
        .groupBy("bin", "block_pair", "other")
        .applyInArrow(_compare(shingle_words, percent), "a long, b long")
    )
    # Rows that repeat a doc_id are one document: they tie the classes of their texts together.
    repeated = (
        known.join(classes, SAME).groupBy("doc_id").agg(F.min("representative").alias("b"), F.max("representative").alias("a"))
    ).where("a <> b")
    links = links.union(repeated.select("doc_id", "a")).union(repeated.select("doc_id", "b"))
    linked = connected_components(links).toDF("representative", "component")
    named = classes.join(linked, "representative", "left").select(
        *SAME, F.coalesce("component", "representative").alias("component")
    )
    return sketches.select("doc_id", *SAME).join(named, SAME, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def near_duplicate_counts(docs: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """Count each document's near copies: the other rows whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` and ``n_links``, one row per input row.
    Rows without a ``doc_id`` or without words link with nothing. Every pair of
    distinct sets in a group is compared, so the time grows with the square of
    the number of differing near copies; exact copies only add to the numbers.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches, _, classes, members, placed = _groups(docs, shingle_words, percent)
    own = classes.groupBy(F.col("representative").alias("doc_id")).agg(F.collect_list(F.struct("set_a", "set_b", "copies")).alias("own"))
    found = (
        matched_rows(docs, members, "doc_id")[0]
        .join(placed.join(own, "doc_id"), "doc_id")
        .groupBy("bin", "block_pair", "other")
        .applyInArrow(_count(shingle_words, percent), "set_a long, set_b long, n_shingles long, found long")
        .groupBy(*SAME).agg(F.sum("found").alias("found"))
    )
    counted = classes.join(found, SAME, "left").select(*SAME, (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"))
    return sketches.select("doc_id", *SAME).join(counted, SAME, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links")
    )
