"""The whole cleaning job on a small corpus with copies, repeated ids and few labels."""

from __future__ import annotations

import os

import corpus_pipeline
from tidewater.llm.byte_bpe import decode


def test_stages_in_order(spark, tmp_path):
    def text(seed, n=80):
        return " ".join(f"w{(seed * 7919 + i * i) % 9973}" for i in range(n))

    passage = " ".join(f"question{i}" for i in range(12))
    rows = [
        (1, text(1)), (2, text(1)), (3, text(1, 79) + " other"),  # copies and a near copy
        (4, text(4, 60) + " " + text(5)), (5, text(6) + " " + text(4, 60)),  # 60 words in common
        (6, text(7) + " " + passage), (7, None), (8, ""), (9, text(9)), (9, text(9)), (None, text(10)),
    ]
    docs = spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (9, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    got = decode(tokens, os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.RANKS_FILE)).collect()
    kept = {(r.doc_id, bytes(r.decoded).decode()) for r in got}
    assert {i for i, _ in kept} == {1, 4, 5, 7, 8, 9, None}
    assert {t.split()[0] for i, t in kept if i == 5} == {text(6).split()[0]}
    assert all(len(t.split()) <= 81 for i, t in kept if i == 5)
    assert {t for i, t in kept if i == 1} == {text(1)}
