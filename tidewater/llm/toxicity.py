"""Toxic documents by compression distance.

One zstandard dictionary holds what ordinary texts share; the other one also
holds the phrases that mark toxic texts. A short window that shrinks further
with the second dictionary holds such a phrase, or a part of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.llm import compression

#: Documents with a score of at least this are toxic.
THRESHOLD = 0.3


def _dictionaries(ordinary: list[bytes], toxic: list[bytes]) -> compression.CompressionModel:
    ordinary, toxic = [t.lower() for t in ordinary], [t.lower() for t in toxic]
    shared = compression.common_dictionary(ordinary)
    telling = compression.telling_phrases(toxic, ordinary)
    return compression.CompressionModel(shared, telling + shared, window=96, lower=True, shortest=5)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic, to every document.

    Learns from the documents that ``labels`` marks in ``toxic``; scores whole
    texts and nothing else. NULL and empty texts score alike. Without usable
    labels every score is one half. A column ``score`` of ``docs`` is replaced.
    """
    return compression.scored(docs, compression.fit(docs, labels, "toxic", _dictionaries))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below :data:`THRESHOLD`, unchanged.

    All documents stay if ``labels`` marks no toxic or no other ones among them,
    or too few to learn from: what some labels teach has to tell other labelled
    documents apart far better than chance would.
    """
    model = compression.fit(docs, labels, "toxic", _dictionaries)
    if not model.learned:
        return docs
    scored = compression.scored(docs.withColumnsRenamed({"score": "_score"}), model)
    return scored.where(f"score < {THRESHOLD}").drop("score").withColumnsRenamed({"_score": "score"}).select(docs.columns)
