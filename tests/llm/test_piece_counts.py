"""Piece counts against a unigram tokenizer with the same vocabulary."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from tests.conftest import lake_folder
from tidewater.llm.piece_counts import WORD, PieceCounter, count_pieces, read_pieces


def reference(pieces, by_bytes=True):
    made = Tokenizer(models.Unigram(list(pieces), 0, byte_fallback=by_bytes))
    made.pre_tokenizer = pre_tokenizers.Metaspace(WORD, prepend_scheme="always", split=True)
    return lambda text: len(made.encode(text, add_special_tokens=False).ids) if text else 0


def test_documents_and_odd_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, by_bytes = read_pieces(path)
    assert by_bytes and not {"<s>", "<0x41>"} & {piece for piece, _ in pieces}
    names = [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    expected = reference([("<unk>", 0.0), *pieces, *names])
    docs = spark.read.parquet(f"{lake_folder('sf0.01')}/documents.parquet").select("text", "n_chars")
    odd = [None, "", " ", "  a  b ", "x\n\ny", f"{WORD}a {WORD}", "\U0001f980ก ᚠᚡᚢ", "old<s>price </s>", "a" * 3000]
    df = docs.union(spark.createDataFrame([(t, 0) for t in odd], docs.schema))
    for r in count_pieces(df, path).collect():
        assert r.n_pieces == expected(r.text), r.text
    # Byte pieces are ordinary text where a text spells them, which a vocabulary without them shows.
    spelled = spark.createDataFrame([("<0x41>", 0), ("x <0x41><s>", 0)], docs.schema)
    expected = reference([("<unk>", 0.0), *pieces], by_bytes=False)
    assert all(r.n_pieces == expected(r.text) for r in count_pieces(spelled, path).collect())
    assert count_pieces(df.limit(0), path).count() == 0


def test_ties_and_unknown_characters():
    pieces = (("<unk>", 0.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), (WORD, -1.0), (f"{WORD}a", -2.0), ("bc", -1.5))
    expected, counter, rng = reference(pieces, by_bytes=False), PieceCounter(pieces, False), random.Random(2)
    for _ in range(3000):
        word = "".join(rng.choices("aabbcd", k=rng.randrange(1, 12)))
        assert counter.count(WORD + word) == expected(word), word
