"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in the text, longest
first at each end. Dynamic programming over the ends keeps two numbers per
position: the best score of a segmentation up to it, and its number of pieces.
Pieces never span the start of a word, so each distinct word is solved once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tidewater.llm.text import RangeHash, byte_codes, text_chunks

WORD = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1_000_000


class PieceCounter:
    """Counts the pieces of words; ``pieces`` are the texts and scores that a text can be cut into.

    Ties follow the unigram tokenizers: of equally good segmentations the one
    whose last piece is longest wins, at every position. A character without a
    piece is unknown, costs more than any piece, and counts as its UTF-8 bytes
    where the vocabulary has byte pieces (``by_bytes``), else once per run.
    """

    def __init__(self, pieces: tuple[tuple[str, float], ...], by_bytes: bool):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.by_bytes = by_bytes
        self.known: dict[int, int] = {}

    def count(self, word: str) -> int:
        n = len(word)
        best, counts, open_run = [None] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        best[0], done, single = 0.0, 0, False

        def unknown(end: int) -> None:
            """Take the character before ``end`` as unknown if nothing else ends there better."""
            score = best[end - 1] + self.unknown
            if best[end] is None or score > best[end]:
                size = len(word[end - 1].encode()) if self.by_bytes else int(not open_run[end - 1])
                best[end], counts[end], open_run[end] = score, counts[end - 1] + size, True

        for last, (length, value) in self.automaton.iter(word):
            end = last + 1
            while done < end - 1:  # ends that no further match can reach
                done += 1
                if not single:
                    unknown(done)
                single = False
            single |= length == 1
            score = best[end - length] + value
            if best[end] is None or score > best[end]:
                best[end], counts[end], open_run[end] = score, counts[end - length] + 1, False
        while done < n:
            done += 1
            if not single:
                unknown(done)
            single = False
        return counts[n]

    def count_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of pieces of every text."""
        begins = data == 32
        mark = WORD.encode()
        if len(data) > 2:
            begins[:-2] |= (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
        begins[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        keys, one, of = np.unique(RangeHash(byte_codes()[data])(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        text, counts = data.tobytes(), np.zeros(len(keys), np.int64)
        for i, (key, k) in enumerate(zip(keys.tolist(), one.tolist(), strict=True)):
            n = self.known.get(key)
            if n is None:
                word = text[starts[k] : ends[k]].decode(errors="replace")
                n = self.known[key] = self.count(WORD + (word[1:] if word[0] in (" ", WORD) else word))
            counts[i] = n
        return np.diff(np.concatenate(([0], np.cumsum(counts[of])))[np.searchsorted(starts, offsets)])


def read_pieces(model_path: str) -> tuple[tuple[tuple[str, float], ...], bool]:
    """The pieces and scores of a sentencepiece model file, and whether it has byte pieces.

    Control, unknown and byte pieces are left out: a text that spells one, such
    as ``<s>``, is ordinary text.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    plain = (i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)))
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in plain), any(map(model.is_byte, ids))


@lru_cache(maxsize=2)
def counter(pieces: tuple[tuple[str, float], ...], by_bytes: bool) -> PieceCounter:
    """The counter of a vocabulary, made once per Python worker."""
    return PieceCounter(pieces, by_bytes)


def count_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_pieces``, the number of unigram pieces of each whole text.

    Spaces start words, as does the text itself. NULL and empty texts have no
    pieces. All columns stay; one named ``n_pieces`` is replaced.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path))
    docs = docs.drop("n_pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = counter(*pieces.value)
        for batch in batches:
            for row, data, offsets in text_chunks(batch["text"]):
                part = batch.slice(row, len(offsets) - 1)
                made = pa.array(words.count_texts(data, offsets), pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, "n_pieces"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "n_pieces long"])
    return docs.mapInArrow(run, schema)
