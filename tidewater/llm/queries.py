"""The corpus operators applied to a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    byte_bpe, compression, decontaminate, neighbours, page_text, piece_counts, quality, repeated_spans, shingle_join, simhash, token_alignment,
    toxicity,
)
from tidewater.session import configure
from tidewater.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(folder, name))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words inside benchmark passages, and which benchmark items they come from."""
    marked = decontaminate.mark_contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-word runs that an earlier document has."""
    kept = repeated_spans.remove_repeated_spans(_table(spark, folder, "documents"))
    # White space is evened out, so equal words give an equal digest.
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def tokenised_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Each document as byte-level BPE tokens and back: digests of the ids and of the decoded text.

    ``ranks_path`` defaults to the multilingual rank file in ``TOKENIZER_DIR``.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks_path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    digested = tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "token_ids")
    return byte_bpe.decode(digested, ranks_path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def _judged(spark: SparkSession, folder: str, scores, parts: int, part: int) -> DataFrame:
    """Scores of all documents, learned from the labels outside the held-out part."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = scores(docs.select("doc_id", "text"), labels.where(~compression.held_out(F.col("doc_id"), parts, part)))
    return scored.select(
        "doc_id", compression.held_out(F.col("doc_id"), parts, part).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return _judged(spark, folder, toxicity.toxicity_scores, 4, 2)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    return _judged(spark, folder, quality.quality_scores, 5, 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies: equal to 85 percent or more in their 4-word shingles."""
    return shingle_join.near_duplicate_components(_table(spark, folder, "documents"))


def simhash_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies: two differing bits or fewer."""
    return simhash.near_copies(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its token pairs are.

    The tokenizers default to a byte-level and a piece vocabulary in ``TOKENIZER_DIR``.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = token_alignment.align(_table(spark, folder, "documents").select("doc_id", "text"), ranks_path, model_path)
    digested = aligned.withColumn("groups_sha256", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")).drop("groups")
    return token_alignment.with_pair_counts(digested)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every 50th one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))


def document_piece_counts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Each document's number of pieces under a unigram vocabulary.

    ``model_path`` defaults to the sentencepiece model in ``TOKENIZER_DIR``.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_counts.count_pieces(_table(spark, folder, "documents").select("doc_id", "text"), model_path).drop("text")
