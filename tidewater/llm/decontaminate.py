"""Benchmark decontamination: find benchmark passages in documents and take them out.

The benchmark's normalised word n-grams are the lookup side of a join; every
token window of the documents probes them by its words, so a hit is exact. The
n-grams are broadcast only after their size was measured; a larger benchmark is
joined by a shuffle instead. Everything runs as DataFrame expressions inside
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import fresh_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII letters and digits and all characters beyond ASCII make words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM = 10
#: Largest size of the benchmark's n-grams, in bytes, that is sent to every executor.
BROADCAST_BYTES = 64 << 20
#: Windows of a long text that are built at a time.
WINDOWS_AT_ONCE = 4096


def normalised_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for NULL."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, BETWEEN_WORDS), lambda w: w != "")


def benchmark_ngrams(benchmark: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """Each distinct n-gram (``gram``), its number of words (``width``) and the ``item_ids`` that hold it.

    An item of fewer words than ``ngram``, but not none, is one n-gram.
    """
    words = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), normalised_words(F.col("text")).alias("words"))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", F.least(F.size("words"), F.lit(ngram)).alias("width"), "words")
        .select("item_id", "width", F.explode(_grams("words", F.lit(1), F.size("words"), F.col("width"))).alias("gram"))
        .groupBy("gram", "width")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )


def _grams(words: str, start: Column, n_words: Column, width: Column) -> Column:
    """All ``width``-word windows from word ``start`` (from 1) to the last of ``n_words``, as text."""
    last = n_words - width + 1
    return F.when(
        last >= start, F.transform(F.sequence(start, last), lambda i: F.array_join(F.slice(words, i, width), " "))
    ).otherwise(F.array().cast("array<string>"))


def find_passages(docs: DataFrame, benchmark: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """The documents that hold benchmark n-grams.

    Returns, per distinct (``doc_id``, ``text_key``) with a hit, ``spans``
    (first and last hit word of each run, from 1), ``n_hit`` words and the
    sorted ``item_ids``. ``text_key`` is :func:`text_key` of the text, so rows
    that repeat a ``doc_id`` are told apart.
    """
    path = fresh_dir(docs.sparkSession, "benchmark-ngrams")
    benchmark_ngrams(benchmark, ngram).write.parquet(path)
    grams = docs.sparkSession.read.parquet(path)
    size = grams.agg(
        F.coalesce(F.sum(F.length("gram") + 64 + F.size("item_ids") * 24), F.lit(0)), F.collect_set("width")
    ).first()
    lookup = F.broadcast(grams) if size[0] <= BROADCAST_BYTES else grams
    words = docs.select("doc_id", text_key().alias("text_key"), normalised_words(F.col("text")).alias("words"))
    # Long texts are cut into overlapping pieces, so only some windows exist at a time.
    pieces = words.where(F.size("words") > 0).select(
        "doc_id", "text_key",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("words"), F.lit(WINDOWS_AT_ONCE)),
                lambda s: F.struct(s.alias("start"), F.slice("words", s, F.lit(WINDOWS_AT_ONCE + ngram - 1)).alias("words")),
            )
        ).alias("piece"),
    ).select("doc_id", "text_key", "piece.start", "piece.words")
    # Short items add at most ngram - 1 further widths.
    widths = F.array(*[F.lit(w) for w in sorted(size[1]) or [ngram]])
    n_words = F.least(F.size("words"), F.lit(WINDOWS_AT_ONCE - 1) + F.col("width"))
    hits = (
        pieces.withColumn("width", F.explode(widths))
        .select(
            "doc_id", "text_key", "start", "width",
            F.posexplode(_grams("words", F.lit(1), n_words, F.col("width"))).alias("at", "gram"),
        )
        .join(lookup, ["gram", "width"])
        .select("doc_id", "text_key", (F.col("start") + F.col("at")).alias("first"), "width", "item_ids")
    )
    # What is gathered per document is bounded by its own words and the benchmark's items.
    by_doc = hits.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("first", "width")).alias("hits"), F.collect_set("item_ids").alias("item_ids")
    )
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["first"] + h["width"] - 1))))
    by_doc = by_doc.select(
        "doc_id", "text_key", covered.alias("covered"), F.array_sort(F.array_distinct(F.flatten("item_ids"))).alias("item_ids")
    )
    begins = F.array_sort(F.array_except("covered", F.transform("covered", lambda w: w + 1)))
    ends = F.array_sort(F.array_except("covered", F.transform("covered", lambda w: w - 1)))
    return by_doc.select(
        "doc_id", "text_key", F.arrays_zip(begins.alias("first"), ends.alias("last")).alias("spans"),
        F.size("covered").cast("long").alias("n_hit"), "item_ids",
    )


def text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """Add to every document its benchmark hits.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any benchmark
    n-gram), ``item_ids`` (sorted as text), ``spans`` and ``contaminated``, one
    row per input row. NULL and wordless texts have no words and no hits; items
    without an id or words match nothing. Rows without a ``doc_id`` are judged
    like all others.
    """
    found = find_passages(docs, benchmark, ngram)
    counted = docs.select(
        "doc_id", text_key().alias("text_key"),
        F.size(F.filter(F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS), lambda w: w != "")).cast("long").alias("n_words"),
    )
    same = counted["doc_id"].eqNullSafe(found["doc_id"]) & (counted["text_key"] == found["text_key"])
    return counted.join(found, same, "left").select(
        counted["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "spans",
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """The documents that hold no benchmark n-gram, with all their columns."""
    found = find_passages(docs, benchmark, ngram).select("doc_id", "text_key")
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (text_key_of(docs) == found["text_key"])
    return docs.join(found, same, "left_anti")


def text_key_of(docs: DataFrame) -> Column:
    return F.xxhash64(F.coalesce(docs["text"], F.lit("")))


def cut_passages(docs: DataFrame, benchmark: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """All documents, with the words of benchmark n-grams cut from ``text``.

    Each hit word goes together with the characters behind it; the rest of the
    text and all other columns stay as they are.
    """
    found = find_passages(docs, benchmark, ngram).select(F.col("doc_id").alias("_id"), "text_key", "spans")
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (text_key_of(docs) == found["text_key"])
    # The text as its words, each with what follows it, behind whatever precedes the first word.
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    pieces = F.regexp_extract_all("text", F.lit(f"({word}{BETWEEN_WORDS[:-1]}*)"))
    kept = F.filter(pieces, lambda w, i: ~F.exists("spans", lambda s: (i + 1 >= s["first"]) & (i + 1 <= s["last"])))
    lead = F.regexp_extract("text", f"^({BETWEEN_WORDS[:-1]}*)", 1)
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(kept, "")))
    return docs.join(found, same, "left").select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
