"""Byte-level BPE encoding and decoding of whole document tables.

A text is cut into pre-tokens without a regular expression. Every code point is
looked up in an array of character classes; with the classes right after it, it
becomes a symbol, and each symbol is a function from the scanner's state before
it to the state behind it. Functions compose associatively, so blocks of text
are composed side by side, their results are combined by doubling, and a second
pass reads off where pre-tokens begin. Distinct pre-tokens are merged once, all
together, and kept in a bounded cache.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tidewater.llm.text import RangeHash, byte_codes, ragged, text_chunks

#: Merged slices a worker remembers while it reads one partition: about 20 MB.
CACHED_SLICES = 100_000
#: Longer slices are merged one by one with a heap, whose time grows almost linearly.
LONG_SLICE = 64
NONE = np.int64(1 << 40)

WHITE_SPACE = (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
LETTER, NUMBER, OTHER, SPACE = range(4)
# Symbols beyond the classes: white space with more of it (or the end) behind it is SPACE.
LAST_BLANK, LAST_SPACE, SHORT_ENDING, LONG_ENDING = 4, 5, 6, 7
#: Endings that split from a word after an apostrophe, by their number of letters.
ENDINGS = (("s", "t", "m", "d"), ("re", "ve", "ll"))
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)
FIRST = 8  # added to the symbol of a text's first character: the state before it does not count
PADDING, N_SYMBOLS = 16, 17
BLOCK = 64


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other.

    Python's own character database may be older or newer than the one that
    rank files are used with, so letters and numbers are asked from the
    ``tiktoken`` library: which code points are left when it keeps one class.
    """
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)))
    for kind, name in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        only = tiktoken.Encoding(name, pat_str=name, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        kept = bytes(only.encode_ordinary(every)).decode()
        table[np.frombuffer(kept.encode("utf-32-le"), np.uint32)] = kind
    table[list(WHITE_SPACE)] = SPACE
    return table


@lru_cache(maxsize=1)
def _scanner() -> tuple[np.ndarray, np.ndarray]:
    """For every symbol and state: the next state, and whether a pre-token begins."""
    joins = {
        LETTER: (IN_LETTERS, {IN_LETTERS, AFTER_BLANK}), NUMBER: (IN_NUMBERS, {IN_NUMBERS, AFTER_BLANK}),
        OTHER: (IN_OTHER, {IN_OTHER, AFTER_BLANK}), SPACE: (IN_SPACE, {IN_SPACE}),
        LAST_BLANK: (AFTER_BLANK, set()), LAST_SPACE: (FRESH, set()),
    }
    after, begins = np.zeros((N_SYMBOLS, 8), np.int64), np.zeros((N_SYMBOLS, 8), bool)
    for state in range(8):
        for symbol, (target, joined) in joins.items():
            after[symbol, state], begins[symbol, state] = target, state not in joined
        for symbol, target in ((SHORT_ENDING, ONE_LEFT), (LONG_ENDING, TWO_LEFT)):
            plain = state in (IN_OTHER, AFTER_BLANK)
            after[symbol, state], begins[symbol, state] = IN_OTHER if plain else target, not plain
        after[PADDING, state] = state
    for state, target in ((TWO_LEFT, ONE_LEFT), (ONE_LEFT, FRESH)):
        after[LETTER, state], begins[LETTER, state] = target, False
    after[FIRST:PADDING], begins[FIRST:PADDING] = after[:FIRST, :1], True
    return after, begins


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that symbols compose to: each one's states, and the number of "a, then b".

    Function ``i`` is that of symbol ``i`` for the first ``N_SYMBOLS``.
    """
    known = [tuple(f) for f in _scanner()[0].tolist()]
    number = {f: i for i, f in reversed(list(enumerate(known)))}
    for f in known:  # grows until composing adds nothing new
        for g in known[:N_SYMBOLS]:
            if (both := tuple(g[state] for state in f)) not in number:
                number[both] = len(known)
                known.append(both)
    return np.array(known), np.array([[number[tuple(g[state] for state in f)] for g in known] for f in known])


def _symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    kinds = character_classes()[points]
    symbols = kinds.copy()
    final = np.zeros(len(points), bool)
    final[first[1:][first[1:] > first[:-1]] - 1] = True
    behind = np.append(kinds[1:], np.uint8(SPACE))
    behind[final] = SPACE
    last = (kinds == SPACE) & (behind != SPACE)
    symbols[last] = np.where(points[last] == 32, LAST_BLANK, LAST_SPACE)
    for mark in np.flatnonzero((points == 39) & (behind == LETTER)):
        stop = first[np.searchsorted(first, mark, "right")]
        letters = "".join(map(chr, points[mark + 1 : min(mark + 3, stop)]))
        if letters[0] in ENDINGS[0]:
            symbols[mark] = SHORT_ENDING
        elif letters in ENDINGS[1]:
            symbols[mark] = LONG_ENDING
    symbols[first[:-1][first[1:] > first[:-1]]] += FIRST
    return symbols


def pretoken_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in the code points of texts that begin at ``first`` (plus the end)."""
    after, begins = _scanner()
    functions, then = _functions()
    rows = -(-len(points) // BLOCK)
    symbols = np.full(rows * BLOCK, PADDING, np.int64)
    symbols[: len(points)] = _symbols(points, first)
    symbols = np.ascontiguousarray(symbols.reshape(rows, BLOCK).T)
    # The function of each block, then of all blocks up to it.
    through = np.full(rows, PADDING)
    for column in symbols:
        through = then.take(through * len(then) + column)
    reach = 1
    while reach < rows:
        through[reach:] = then.take(through[:-reach] * len(then) + through[reach:])
        reach *= 2
    state = np.concatenate(([FRESH], functions[through[:-1], FRESH]))[:rows]
    marks = np.zeros(symbols.shape, bool)
    for k, column in enumerate(symbols):
        at = column * 8 + state
        marks[k], state = begins.take(at), after.take(at)
    return np.flatnonzero(marks.T.ravel()[: len(points)])


class Vocabulary:
    """Ranks of a byte-level BPE, as arrays, with a cache of merged slices."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, size = ranks, max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.begin = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {
            (ranks[t[:k]] << 32) | ranks[t[k:]]: rank
            for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks
        }
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()])
        self.forget()

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair of tokens merges to, or ``NONE``."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], NONE)

    def merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all slices at once, each its lowest-ranked leftmost pair per step."""
        long = np.flatnonzero(lengths > LONG_SLICE)
        done = [self._merge_long(data[starts[i] : starts[i] + lengths[i]]) for i in long]
        words, counts = [long], [np.array([len(x) for x in done], np.int64)]
        word = np.flatnonzero(lengths <= LONG_SLICE)
        ids, count = self.of_byte[ragged(data, starts[word], lengths[word])], lengths[word]
        pair = self.joined(ids, np.append(ids[1:], 0))
        while len(word):
            begin = np.cumsum(count) - count
            pair[begin + count - 1] = NONE
            best = np.minimum.reduceat((pair << 20) | (np.arange(len(pair)) - np.repeat(begin, count)), begin)
            final = best >> 20 >= NONE
            keep = np.repeat(~final, count)
            done.append(ids[~keep])
            words.append(word[final])
            counts.append(count[final])
            at = (begin + (best & 0xFFFFF))[~final]
            ids[at], keep[at + 1] = pair[at], False
            merged = np.cumsum(keep)[at] - 1
            ids, pair, word, count = ids[keep], pair[keep], word[~final], count[~final] - 1
            for left in (merged, merged[merged > 0] - 1):
                pair[left] = self.joined(ids[left], ids[np.minimum(left + 1, len(ids) - 1)])
        ids, words, counts = np.concatenate(done), np.concatenate(words), np.concatenate(counts)
        order = np.argsort(words)
        return ragged(ids, (np.cumsum(counts) - counts)[order], counts[order]), counts[order]

    def _merge_long(self, data: np.ndarray) -> np.ndarray:
        parts, n = [bytes([b]) for b in data], len(data)
        before, behind = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i, 2) for i in range(n - 1) if (r := self.ranks.get(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = behind[i]
            if not parts[i] or j >= n or len(parts[i]) + len(parts[j]) != size:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j], behind[i] = parts[i] + parts[j], b"", behind[j]
            if behind[i] < n:
                before[behind[i]] = i
            for a, b in ((before[i], i), (i, behind[i])):
                if a >= 0 and b < n and (r := self.ranks.get(parts[a] + parts[b])) is not None:
                    heapq.heappush(heap, (r, a, len(parts[a]) + len(parts[b])))
        return np.array([self.ranks[p] for p in parts if p], np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in ``data``, and each text's first id (plus the total)."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        places = np.flatnonzero((data & 0xC0) != 0x80)
        starts = places[pretoken_starts(points, np.searchsorted(places, offsets))]
        ends = np.append(starts[1:], len(data))
        keys, one, of = np.unique(RangeHash(byte_codes()[data])(starts, ends), return_index=True, return_inverse=True)
        if len(self.slots) > CACHED_SLICES:
            self.forget()
        slots = np.array([self.slots.get(k, -1) for k in keys.tolist()])
        new = np.flatnonzero(slots < 0)
        if len(new):
            ids, counts = self.merge(data, starts[one[new]], (ends - starts)[one[new]])
            slots[new] = np.arange(len(new)) + len(self.ends) - 1
            self.slots.update(zip(keys[new].tolist(), slots[new].tolist(), strict=True))
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(counts)))
        slots = slots[of]
        counts = self.ends[slots + 1] - self.ends[slots]
        ids = ragged(self.ids, self.ends[slots], counts)
        return ids, np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens, one after another."""
        return ragged(self.bytes, self.begin[ids], self.lengths[ids])


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    """The tables of a rank file, made once per Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``token_ids``, each whole text as the ids of a byte-level BPE.

    ``ranks_path`` names the rank file; it is read by the caller and sent to the
    executors. Special tokens are ordinary text. NULL and empty texts have no
    ids. All columns stay; one named ``token_ids`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    docs = docs.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(ranks.value)
        for batch in batches:
            for row, data, offsets in text_chunks(batch["text"]):
                ids, first = vocab.encode(data, offsets)
                made = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
                part = batch.slice(row, len(made))
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, "token_ids"])
        vocab.forget()  # workers live on, and later jobs need the memory

    return docs.mapInArrow(run, _schema(docs, "token_ids array<int>"))


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for; NULL ids give no bytes."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    tokens = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(ranks.value)
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                lists = part["token_ids"]
                ids = lists.flatten().to_numpy()
                counts = lists.value_lengths().fill_null(0).to_numpy()
                size = np.concatenate(([0], np.cumsum(vocab.lengths[ids])))[np.concatenate(([0], np.cumsum(counts)))]
                made = pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer(size.astype(np.int32)), pa.py_buffer(vocab.decode(ids))]
                )
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, "decoded"])

    return tokens.mapInArrow(run, _schema(tokens, "decoded binary"))


def _schema(df: DataFrame, more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), more])
