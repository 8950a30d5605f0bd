"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from tests.conftest import lake_folder
from tidewater.llm.byte_bpe import decode, encode, read_ranks, vocabulary

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary(read_ranks(ranks)).ranks, special_tokens={})


def check(df, ranks, reference):
    rows = decode(encode(df, ranks), ranks).collect()
    for r in rows:
        assert r.token_ids == reference.encode_ordinary(r.text or ""), r.text
        assert bytes(r.decoded).decode() == (r.text or "")
    return len(rows)


def test_documents(spark, ranks, reference):
    docs = spark.read.parquet(f"{lake_folder('sf0.01')}/documents.parquet")
    assert check(docs, ranks, reference) == docs.count()


def test_random_and_odd_texts(spark, ranks, reference):
    rng = random.Random(5)
    signs = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", " ", "a", "É", "中", "5", "٣", "!", "😀", "'S", "́"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(25))) for _ in range(3000)]
    texts += [None, "", " ", "a" * 5000, "ab" * 900 + "!" * 300, "<|endoftext|>"]
    # One text for many code points, so that their classes are compared too.
    texts += ["".join(f"a{chr(c)}a 1{chr(c)}1" for c in range(k, k + 4096) if not 0xD800 <= c < 0xE000) for k in range(0, 0x32000, 4096)]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, decoded int")
    assert check(df, ranks, reference) == len(texts)
    assert decode(encode(df.limit(0), ranks), ranks).count() == 0
