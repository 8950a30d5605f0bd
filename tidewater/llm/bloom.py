"""Bloom filters built by Spark and read inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import mixed

BITS_PER_KEY = 16
#: The largest filter: 32 MB. More keys than it is made for let more rows through, never fewer.
MAX_BITS = 1 << 28


def bloom_filter(keys: DataFrame, max_bits: int = MAX_BITS) -> np.ndarray:
    """A Bloom filter of the long column ``key``, as 64-bit words of at most ``max_bits`` in all.

    Spark sets the bits of every word with a grouped OR; the driver receives
    the finished words only, whose number ``max_bits`` bounds.
    """
    count = keys.count()
    bits = 1 << max(10, min(int(max_bits).bit_length() - 1, int(count * BITS_PER_KEY).bit_length()))
    place = F.explode(F.array(F.col("key").bitwiseAND(F.lit(bits - 1)), F.shiftrightunsigned("key", 32).bitwiseAND(F.lit(bits - 1))))
    words = (
        keys.select(place.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("held"))
        .toArrow()
    )
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy()] = words["held"].to_numpy()
    return table.view(np.uint64)


def might_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (uint64) the filter may hold; no held key is missed."""
    last, found = np.uint64(len(table) * 64 - 1), np.ones(len(keys), bool)
    for bit in (keys & last, (keys >> np.uint64(32)) & last):
        found &= (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
    return found


def pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One key for a pair of 64-bit values."""
    return mixed(mixed(a) + b)


def matched_rows(df: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` before a join on ``column``: rows that may match ``keys``, and rows that cannot.

    A shuffled join with a few of many wide rows then moves those few only.
    """
    key = F.xxhash64(column).alias("_key")
    table = df.sparkSession.sparkContext.broadcast(bloom_filter(keys.select(key.alias("key"))))

    def kept(held: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = might_contain(table.value, batch["_key"].to_numpy().view(np.uint64))
                yield batch.drop_columns(["_key"]).filter(pa.array(found == held))

        return df.select("*", key).mapInArrow(run, df.schema)

    return kept(True), kept(False)
