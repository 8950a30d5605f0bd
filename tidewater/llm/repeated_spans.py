"""Removal of long word spans that repeat across documents.

Every window of ``window`` words is an edge of the corpus's de Bruijn graph.
Writing all edges out would multiply the corpus, so consecutive windows that
share their smallest word k-mer travel as one compacted path: its k-mer (the
node the path runs through) and a fingerprint of all its words.

1. K-mers seen in one document only cannot hold a repeated window; a grouped
   minimum and maximum drops their paths.
2. Equal paths through a shared k-mer collapse to one, with the smallest
   document that has it. Every later document repeats the whole path.
3. Where different paths run through one k-mer the graph branches. There the
   first document of each path goes back to its source text, and its windows
   are compared one by one.
4. The documents are read again. Each window that an earlier document has marks
   its words, and the marked words are cut.

The smallest k-mer of a window depends on the window's words alone, so equal
windows always meet and no repeat is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.bloom import bloom_filter, matched_rows, might_contain, pair_key
from tidewater.llm.text import RangeHash, byte_codes, spaced_words, text_chunks, word_hashes, word_spans
from tidewater.session import fresh_dir

KMER = 10


class _Paths:
    """The compacted window paths of a run of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self.starts, self.ends, self.first = word_spans(data, offsets, spaced_words())
        words = word_hashes(data, self.starts, self.ends, byte_codes())
        self.window, n, k = window, len(words), min(KMER, window)
        self.hashes, at = RangeHash(words), np.arange(max(0, len(words) - window + 1))
        self.doc = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        if not len(at):
            self.begin = self.end = at
            self.node = self.path = np.zeros(0, np.uint64)
            return
        low, width, reach = self.hashes(np.arange(n - k + 1), np.arange(k, n + 1)), 1, window - k + 1
        while width * 2 <= reach:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[: len(at)], low[reach - width : reach - width + len(at)])
        whole = self.doc[at] == self.doc[at + window - 1]
        turn = np.concatenate(([True], (low[1:] != low[:-1]) | (whole[1:] != whole[:-1])))
        begin = np.flatnonzero(turn)
        end = np.append(begin[1:], len(at))
        self.begin, self.end = begin[whole[begin]], end[whole[begin]]
        self.node = low[self.begin]
        self.path = RangeHash(words, 1)(self.begin, self.end + window - 1)

    def windows(self, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start words of all windows on the paths ``of``, and the path of each."""
        size = self.end[of] - self.begin[of]
        skip = np.repeat(np.cumsum(size) - size, size)
        return np.repeat(self.begin[of], size) + np.arange(len(skip)) - skip, np.repeat(of, size)


def _longs(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c, pa.int64()) for c in columns]


def _paths(window: int):
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, data, offsets in text_chunks(batch["text"]):
                p = _Paths(data, offsets, window)
                yield pa.RecordBatch.from_arrays(
                    _longs(ids[row + p.doc[p.begin]], p.node, p.path), names=["doc_id", "node", "path"]
                )

    return paths


def _windows_of(window: int, wanted):
    """The windows of the paths that the broadcast filter ``wanted`` holds."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, data, offsets in text_chunks(batch["text"]):
                p = _Paths(data, offsets, window)
                owner = ids[row + p.doc[p.begin]].astype(np.int64)
                of = np.flatnonzero(might_contain(wanted.value, pair_key(owner.view(np.uint64), p.path)))
                at, path = p.windows(of)
                yield pa.RecordBatch.from_arrays(
                    _longs(owner[path], p.node[path], p.hashes(at, at + window)), names=["doc_id", "node", "path"]
                )

    return windows


def _cut(window: int, names: list[str]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = batch["_repeated"]
            for row, data, offsets in text_chunks(batch["text"]):
                rows = len(offsets) - 1
                p = _Paths(data, offsets, window)
                of_doc = np.searchsorted(p.begin, p.first)
                covered = np.zeros(len(p.starts) + 1, np.int64)
                for i in range(rows):
                    if (marks := repeated[row + i]).is_valid:
                        marks = np.asarray(marks.values).view(np.uint64)
                        of = np.arange(of_doc[i], of_doc[i + 1])
                        at, path = p.windows(of)
                        at = at[np.isin(p.path[of], marks)[path - of_doc[i]] | np.isin(p.hashes(at, at + window), marks)]
                        covered[at] += 1
                        np.subtract.at(covered, at + window, 1)
                gone = np.cumsum(covered[:-1]) > 0
                # A removed word goes with the white space behind it, up to its text's end.
                behind = np.append(p.starts[1:], len(data))
                last = p.first[1:][np.diff(p.first) > 0] - 1
                behind[last] = offsets[1:][np.diff(p.first) > 0]
                edge = np.zeros(len(data) + 1, np.int64)
                edge[p.starts[gone]] += 1
                np.subtract.at(edge, behind[gone], 1)
                kept = np.cumsum(edge[:-1]) == 0
                text = pa.Array.from_buffers(
                    pa.large_string(), rows,
                    [None, pa.py_buffer(np.concatenate(([0], np.cumsum(kept)))[offsets]), pa.py_buffer(data[kept])],
                )
                part = batch.slice(row, rows)
                text = pc.if_else(pc.is_valid(part["text"]), text.cast(pa.string()), None)
                removed = np.concatenate(([0], np.cumsum(gone)))[p.first]
                made = {"text": text, "n_words": _longs(np.diff(p.first))[0], "n_removed": _longs(np.diff(removed))[0]}
                yield pa.RecordBatch.from_arrays([made[n] if n in made else part[n] for n in names], names=names)

    return cut


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every word that lies in a ``window``-word run which a document of smaller ``doc_id`` also has.

    Words are separated by ASCII white space and compared unchanged. Runs are
    judged on the texts as given, not on what is left of them. Returns the rows
    of ``docs`` with the shortened ``text`` and the counts ``n_words`` (before)
    and ``n_removed``, which replace columns of those names; other columns stay.

    NULL texts stay NULL and have no words. Texts shorter than the window, and
    runs that repeat inside one document only, stay whole. Rows that repeat a
    ``doc_id`` are never earlier than one another. Rows without a ``doc_id``
    stay whole and take nothing from others.
    """
    spark = docs.sparkSession
    root = fresh_dir(spark, "repeated-spans")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    triple = "doc_id long, node long, path long"
    paths = texts.mapInArrow(_paths(window), triple)

    shared = paths.groupBy("node").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    paths.join(shared.select("node"), "node").write.parquet(f"{root}/shared")
    shared = spark.read.parquet(f"{root}/shared")

    shared.groupBy("node", "path").agg(F.min("doc_id").alias("earliest")).write.parquet(f"{root}/classes")
    classes = spark.read.parquet(f"{root}/classes")
    branches = classes.groupBy("node").agg(F.min("path").alias("low"), F.max("path").alias("high")).where("low <> high")
    checks = classes.join(branches.select("node"), "node").select("earliest", "path")
    keys = checks.mapInArrow(_pair_keys, "key long")
    wanted = spark.sparkContext.broadcast(bloom_filter(keys))
    texts.mapInArrow(_windows_of(window, wanted), triple).write.parquet(f"{root}/windows")
    windows = spark.read.parquet(f"{root}/windows")

    def later(found: DataFrame, first: DataFrame) -> DataFrame:
        return found.join(first, ["node", "path"]).where("doc_id > earliest").select("doc_id", "path")

    first = windows.groupBy("node", "path").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("high"))
    repeated = later(shared, classes).union(later(windows, first.where("earliest < high").drop("high")))
    # The list holds paths and windows of one document, so the document's length bounds it.
    repeated.groupBy("doc_id").agg(F.collect_set("path").alias("_repeated")).write.parquet(f"{root}/repeated")
    repeated = spark.read.parquet(f"{root}/repeated")

    docs = docs.drop("n_words", "n_removed")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "n_words long, n_removed long"])
    some, others = matched_rows(docs, repeated, "doc_id")
    marked = some.join(repeated, "doc_id", "left").unionByName(others, allowMissingColumns=True)
    return marked.mapInArrow(_cut(window, [*docs.columns, "n_words", "n_removed"]), schema)


def _pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (c.to_numpy().view(np.uint64) for c in batch.columns)
        yield pa.RecordBatch.from_arrays(_longs(pair_key(a, b)), names=["key"])
