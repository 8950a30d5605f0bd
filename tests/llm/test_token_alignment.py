"""Token alignment against both tokenizer libraries and plain set operations."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.conftest import lake_folder
from tidewater.llm import token_alignment
from tidewater.llm.queries import aligned_tokens


class Plain:
    """Whole texts through the tokenizer libraries, offsets intersected as sets."""

    def __init__(self):
        folder = os.environ["TOKENIZER_DIR"]
        self.a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.bytes = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}

    def groups(self, text):
        if not text:
            return []
        a = self.a.encode(" " + text, add_special_tokens=False).ids
        b = self.b.encode(text)
        spelled_a = [bytes(self.bytes[c] for c in self.a.id_to_token(i)) for i in a]
        pieces = [self.b.id_to_piece(i) for i in b]
        spelled_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            return []
        ends_a, ends_b = (np.cumsum([len(t) for t in s]).tolist() for s in (spelled_a, spelled_b))
        found, x, y = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a.index(end, x) + 1, ends_b.index(end, y) + 1
            found.append((a[x:i], b[y:j]))
            x, y = i, j
        return found


@pytest.fixture(scope="module")
def plain():
    return Plain()


def expected(plain, rows):
    groups = {i: plain.groups(text) for i, text in rows}
    links = {i: Counter((x, y) for a, b in found for x in a for y in b) for i, found in groups.items()}
    held = Counter(pair for pairs in links.values() for pair in pairs)
    highest = {}
    for (x, _), n in held.items():
        highest[x] = max(n, highest.get(x, 0))
    for i, found in groups.items():
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        yield (
            i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(links[i].values()),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
            sum(n for pair, n in links[i].items() if held[pair] == highest[pair[0]]),
            sum(n * held[pair] for pair, n in links[i].items()),
        )


def test_documents(spark, plain):
    folder = lake_folder("sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = aligned_tokens(spark, folder)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted(map(tuple, got.collect())) == sorted(expected(plain, rows))


def test_odd_texts_and_rare_pairs_joined(spark, plain):
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  b   c", "x\ty\n z", "old <s>price</s> <|endoftext|>", "<0x41>", "▁", "a ▁ b", "中文字符和更多的文字", "é É 😀😀 ſ",
             "  　", "don't we'll", "\x00 a\x00b", "a" * 3000, "=-" * 2000, " " * 5000 + "x", "the the the end", "the end"]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "old", 5) for i, t in rows], "doc_id long, text string, groups string, n_a int")
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align(df, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    want = sorted((r[:5] + r[6:]) for r in expected(plain, rows))
    for sent in (1_000_000, 3, 0):
        got = token_alignment.with_pair_counts(aligned.drop("groups"), sent)
        assert sorted(map(tuple, got.collect())) == want
    assert token_alignment.with_pair_counts(aligned.limit(0)).count() == 0


ASCENDING = st.lists(st.integers(0, 300), unique=True).map(lambda x: np.array(sorted(x), np.int64))


@given(ASCENDING, ASCENDING)
def test_gallop(a, b):
    assert token_alignment.gallop(a, b).tolist() == np.searchsorted(b, a).tolist()
    at_a, at_b = token_alignment.common_ends(a, b)
    assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
