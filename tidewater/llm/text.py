"""Vectorised text handling inside Arrow batches: words, hashes, ragged gathers.

Texts are read as bytes straight from the Arrow buffers, a few megabytes at a
time, so a task's memory follows one chunk (or one very long text), not the
batch or the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

#: Bytes that end a word when words are split at ASCII white space.
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_MULTIPLIERS = (0x9E3779B97F4A7C15 | 5, 0xD1342543DE82EF95)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``limit`` bytes.

    Yields the first row's position, the run's UTF-8 bytes and each row's
    offsets into them (one more than there are rows). NULL reads as empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def spaced_words() -> np.ndarray:
    """The byte table of words separated by ASCII white space."""
    table = np.ones(256, bool)
    table[list(SPACE_BYTES)] = False
    return table


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each row's first word (plus the total)."""
    inside = table[data]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse, modulo 2**64."""
    if which not in _powers or len(_powers[which][0]) < n:
        base = _MULTIPLIERS[which]
        size = 1 << max(16, int(n - 1).bit_length())
        both = np.ones((2, size), np.uint64)
        both[:, 1:] = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64)
        _powers[which] = tuple(np.cumprod(both, axis=1))
    return _powers[which]


class RangeHash:
    """64-bit hashes of any ranges of a sequence, from one pass of running sums."""

    def __init__(self, values: np.ndarray, which: int = 0):
        powers, self.inverse = _power_tables(len(values) + 1, which)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def byte_codes(lower: bool = False) -> np.ndarray:
    """A random-looking 64-bit code per byte; with ``lower``, A-Z count as a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, wherever it stands.

    Running sums take many times the text's own size, so a very long text is
    hashed in blocks of whole words.
    """
    hashes, word = np.empty(len(starts), np.uint64), 0
    while word < len(starts):
        begin = starts[word]
        stop = max(word + 1, int(np.searchsorted(ends, begin + CHUNK_BYTES // 2, "right")))
        block = RangeHash(codes[data[begin : ends[stop - 1]]])
        hashes[word:stop] = block(starts[word:stop] - begin, ends[word:stop] - begin)
        word = stop
    return hashes


def ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[s : s + n]`` of every start and length, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]
