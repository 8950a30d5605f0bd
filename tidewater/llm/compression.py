"""Text classification by compressed size under two zstandard dictionaries.

A dictionary knows the phrases of the texts it was made from, so a text shrinks
most with the dictionary of its own kind. Texts are cut into short windows at
white space; each window is compressed with both dictionaries, and how often
which difference occurs is calibrated to a probability on labelled texts that
the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import mixed, text_chunks
from tidewater.session import fresh_dir

#: Labelled documents of each class that a model is made from, and the most characters
#: that the dictionaries take from one of them. Scores always cover whole texts.
DOCS_PER_CLASS = 5000
EXCERPT = 4000
DICTIONARY_BYTES = 16 << 10
GRAM = 6
#: The fewest different places that a telling phrase is seen in, however many texts there are:
#: a phrase seen less often may be in marked texts by chance.
FEWEST = 10

#: Differences in bytes (for windows of 96), and compressed shares of a window, that are told apart.
DIFFERENCES = np.array([-6, -3, -1, 0, 1, 2, 3, 4, 6, 9])
SHARES = np.array([0.15, 0.25, 0.35, 0.45, 0.55, 0.65, 0.8])
N_FEATURES = 2 * len(DIFFERENCES) + len(SHARES) + 4


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the weights that turn size differences into a probability."""

    plain: bytes
    marked: bytes
    window: int
    lower: bool
    shortest: int  # the fewest bytes that zstandard copies from a dictionary
    weights: np.ndarray | None = None
    learned: bool = False  # whether the weights tell texts of both kinds apart that they do not come from

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=14, chain_log=14, search_log=3, min_match=self.shortest, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False,
        )
        return [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings
            )
            for d in (self.plain, self.marked)
        ]

    def features(self, data: np.ndarray, offsets: np.ndarray, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        """One row per text: how its windows spread over size differences and compressed shares."""
        n = len(offsets) - 1
        text = data.tobytes().lower() if self.lower else data.tobytes()
        blanks = np.flatnonzero(data <= 32)
        at = np.searchsorted(blanks, np.arange(self.window, len(data), self.window))
        cuts = np.unique(np.concatenate((blanks[at[at < len(blanks)]], offsets)))
        sizes = np.diff(cuts)
        windows = zstandard.BufferWithSegments(text, np.stack((cuts[:-1], sizes), 1).astype(np.uint64).tobytes()) if len(sizes) else ()
        plain, marked = (
            np.fromiter(map(len, c.multi_compress_to_buffer(windows, threads=1) if len(sizes) else ()), np.int64, len(sizes))
            for c in compressors
        )
        doc = np.searchsorted(offsets, cuts[:-1], "right") - 1
        total = np.bincount(doc, minlength=n)[:, None]

        def spread(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
            width = len(edges) + 1
            return np.bincount(doc * width + np.searchsorted(edges, values, "right"), minlength=n * width).reshape(n, width)

        differences, shares = spread(plain - marked, DIFFERENCES * self.window / 96), spread(np.minimum(plain, marked) / np.maximum(sizes, 1), SHARES)
        most = np.maximum(total, 1)
        return np.hstack((np.log1p(differences), differences / most, shares / most, np.log1p(total)))

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each text is of the marked kind."""
        mean, spread, weights = self.weights[:3]
        return 1 / (1 + np.exp(-np.clip((features - mean) / spread @ weights + self.weights[3, 0], -30, 30)))


def calibrated(features: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Logistic weights by Newton steps: rows of means, spreads, weights and the constant."""
    mean, spread = features.mean(0), np.maximum(features.std(0), 1e-3)
    x = np.column_stack(((features - mean) / spread, np.ones(len(features))))
    weights, penalty = np.zeros(x.shape[1]), np.append(np.ones(features.shape[1]), 1e-3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - marked) + penalty * weights
        weights -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), slope)
    return np.stack((mean, spread, weights[:-1], np.full(len(mean), weights[-1])))


def tells_apart(features: np.ndarray, marked: np.ndarray, folds: int = 5) -> bool:
    """Whether weights from some labelled texts rank the others far better than chance would."""
    order = np.argsort(mixed(np.arange(len(marked), dtype=np.uint64)))
    fold, scores = np.argsort(order) % folds, np.zeros(len(marked))
    for k in range(folds):
        rest = marked[fold != k]
        if len(np.unique(rest)) < 2:
            return False
        mean, spread, weights, constant = calibrated(features[fold != k], rest)
        scores[fold == k] = (features[fold == k] - mean) / spread @ weights + constant[0]
    a, b = np.sort(scores[marked == 0]), scores[marked == 1]
    # The share of pairs in the right order, half of the ties included, and its spread by chance.
    right = (np.searchsorted(a, b).mean() + np.searchsorted(a, b, "right").mean()) / 2 / len(a)
    return right - 0.5 > 3 * np.sqrt((len(a) + len(b) + 1) / (12 * len(a) * len(b)))


def common_dictionary(texts: list[bytes]) -> bytes:
    """The phrases that most texts of a kind share."""
    samples = [t[i : i + 256] for t in texts for i in range(0, len(t), 256)]
    if sum(map(len, samples)) < 40 * DICTIONARY_BYTES:  # too little to choose from
        return b" ".join(samples)[:DICTIONARY_BYTES]
    trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=64, d=8)
    return trained.as_bytes()


def runs(held: np.ndarray) -> np.ndarray:
    """The begin and end of every run of true values."""
    return np.flatnonzero(np.diff(np.concatenate(([False], held, [False])).astype(np.int8))).reshape(-1, 2)


def telling_phrases(marked: list[bytes], plain: list[bytes]) -> bytes:
    """Phrases that texts of the marked kind have much more often than plain ones.

    An occurrence counts once per different text before it, so what copies of
    one text share does not look common.
    """

    def grams(text: bytes) -> np.ndarray:
        codes = np.frombuffer(text, np.uint8).astype(np.uint64)
        n = max(0, len(codes) - GRAM + 1)
        return sum((codes[i : i + n] << np.uint64(8 * i) for i in range(GRAM)), np.zeros(n, np.uint64))

    def spread(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.zeros((2, 0), np.uint64)]
        for code in map(grams, texts):
            if len(code) > 2 * GRAM:
                before = mixed(code[: -2 * GRAM]) + code[GRAM:-GRAM]
                found.append(np.stack((code[2 * GRAM :], mixed(mixed(before) + code[2 * GRAM :]))))
        gram, context = np.concatenate(found, axis=1)
        return np.unique(gram[np.unique(context, return_index=True)[1]], return_counts=True)

    (grams_m, count_m), (grams_p, count_p) = spread(marked), spread(plain)
    at = np.minimum(np.searchsorted(grams_p, grams_m), max(0, len(grams_p) - 1))
    other = np.where(grams_p[at] == grams_m, count_p[at], 0) if len(grams_p) else np.zeros(len(grams_m))
    often = count_m >= FEWEST
    count_m[~often | (count_m / max(1, len(marked)) <= 8 * (other + 1) / max(1, len(plain)))] = 0
    # The last entry stands for all grams that tell nothing.
    telling, count_m = np.append(grams_m[count_m > 0], np.uint64(2**64 - 1)), np.append(count_m[count_m > 0], 0)
    phrases: Counter[bytes] = Counter()
    for text in marked:
        code = grams(text)
        at = np.searchsorted(telling, code)
        count = np.where(telling[at] == code, count_m[at], 0)
        # Of a run of telling grams only the core is kept, without the neighbours' letters.
        core = np.zeros(len(count), bool)
        for begin, end in runs(count > 0):
            core[begin:end] = 2 * count[begin:end] >= count[begin:end].max()
        phrases.update({text[begin : end + GRAM - 1] for begin, end in runs(core)})
    chosen, size = [], 0
    for phrase, n in phrases.most_common():
        if n < FEWEST / 2 or size + len(phrase) > DICTIONARY_BYTES:
            break
        if not any(phrase in c for c in chosen):
            chosen.append(phrase)
            size += len(phrase)
    return b"".join(chosen)


def fit(
    docs: DataFrame, labels: DataFrame, label: str, make: Callable[[list[bytes], list[bytes]], CompressionModel],
    docs_per_class: int = DOCS_PER_CLASS,
) -> CompressionModel:
    """Make a model of the 0/1 column ``label`` from at most ``docs_per_class`` labelled documents of each class.

    Every other chosen document goes into the dictionaries (an excerpt of at
    most ``EXCERPT`` characters each); the rest, whole, calibrate the score.
    Labels that are NULL or contradict one another are left out.
    """
    spark = docs.sparkSession
    one = labels.where(f"{label} in (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min(label).alias("kind"), F.max(label).alias("other")
    ).where("kind = other").select("doc_id", "kind")
    order = F.xxhash64("doc_id")
    parts = [one.where(F.col("kind") == k).orderBy(order, "doc_id").limit(docs_per_class) for k in (0, 1)]
    path = fresh_dir(spark, "labelled-sample")
    docs.select("doc_id", "text").join(F.broadcast(parts[0].union(parts[1])), "doc_id").write.parquet(path)
    sample = spark.read.parquet(path).withColumn("draw", F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 20)))
    begin = 1 + F.pmod("draw", F.greatest(F.length("text") - EXCERPT, F.lit(1)))
    excerpts = sample.where("draw % 2 = 0").select("kind", F.substring(F.col("text"), begin.cast("int"), F.lit(EXCERPT)).alias("text")).toArrow()
    texts = {k: [] for k in (0, 1)}
    for kind, text in zip(excerpts["kind"].to_pylist(), excerpts["text"].to_pylist(), strict=True):
        texts[kind].append((text or "").encode())
    model = make(texts[0], texts[1])
    seen = measured(sample.where("draw % 2 = 1").select("text", "kind"), model).select("kind", "features").toArrow()
    features = np.array(seen["features"].to_pylist(), float).reshape(len(seen), N_FEATURES)
    kinds = seen["kind"].to_numpy().astype(float)
    learned = all(texts.values()) and len(np.unique(kinds)) == 2 and tells_apart(features, kinds)
    if not len(kinds):  # nothing to learn from: every score is one half
        features, kinds = np.zeros((2, N_FEATURES)), np.array([0.0, 1.0])
    weights = calibrated(features, kinds)
    if learned:
        # The sample may hold more of the rarer kind than the labelled documents do.
        totals = {r.kind: r["count"] for r in one.groupBy("kind").count().collect()}
        weights[3] += np.log(totals[1] / totals[0]) - np.log(kinds.mean() / (1 - kinds.mean()))
    return replace(model, weights=weights, learned=learned)


def measured(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``features`` to every row."""
    return _apply(docs, model, "features array<double>", lambda f: pa.array(list(f), pa.list_(pa.float64())))


def scored(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``score``, from 0 to 1, to every row; NULL scores like an empty text."""
    return _apply(docs, model, "score double", lambda f: pa.array(model.score(f), pa.float64()))


def _apply(docs: DataFrame, model: CompressionModel, column: str, made: Callable[[np.ndarray], pa.Array]) -> DataFrame:
    name = column.split()[0]
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            for row, data, offsets in text_chunks(batch["text"]):
                part = batch.slice(row, len(offsets) - 1)
                values = made(model.features(data, offsets, compressors))
                yield pa.RecordBatch.from_arrays([*part.columns, values], names=[*part.schema.names, name])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), column])
    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part
