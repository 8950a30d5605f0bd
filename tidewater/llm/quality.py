"""Text quality by compressed size under dictionaries of good and of bad texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.llm import compression


def _dictionaries(bad: list[bytes], good: list[bytes]) -> compression.CompressionModel:
    return compression.CompressionModel(
        compression.common_dictionary(bad), compression.common_dictionary(good), window=192, lower=False, shortest=4
    )


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is good, to every document.

    Learns from the documents that ``labels`` marks in ``quality``; scores whole
    texts and nothing else. NULL and empty texts score alike. Without usable
    labels every score is one half. A column ``score`` of ``docs`` is replaced.
    """
    return compression.scored(docs, compression.fit(docs, labels, "quality", _dictionaries))
