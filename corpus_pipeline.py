"""Clean a corpus for language-model training, stage by stage.

Every stage takes the documents that the one before it kept, and works on all
of them. Its result is written as Parquet in the shared work folder before the
next stage reads it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bloom import matched_rows
from tidewater.llm.byte_bpe import encode
from tidewater.llm.decontaminate import drop_contaminated
from tidewater.llm.repeated_spans import remove_repeated_spans
from tidewater.llm.shingle_join import near_duplicate_components
from tidewater.llm.toxicity import drop_toxic as without_toxic
from tidewater.session import configure, fresh_dir
from tidewater.sources.tables import table_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return without_toxic(docs, configure(spark).read.parquet(table_path(sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles are equal to 80 percent or more.

    The one with the smallest ``doc_id`` stays. Documents without an id stay.
    """
    configure(spark)
    groups = near_duplicate_components(docs, shingle_words=5, percent=80)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    some, others = matched_rows(docs, copies, "doc_id")
    return some.join(copies, "doc_id", "left_anti").select(docs.columns).union(others)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of 50 words that an earlier document has; drop documents of which nothing is left."""
    configure(spark)
    kept = remove_repeated_spans(docs).where("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold ten words in a row of a benchmark item."""
    return drop_contaminated(docs, configure(spark).read.parquet(table_path(sf_dir, "benchmark")))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document; the ids are ready for training."""
    configure(spark)
    tokens = encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated spans", cut_repeated_spans),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs, root = configure(spark).read.parquet(table_path(sf_dir, "documents")), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
