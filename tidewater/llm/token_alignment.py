"""Where the tokens of two tokenizers line up, and how usual each pair of tokens is.

Both tokenizers cut the same bytes. Byte offsets at which a token ends in both
cut a text into groups, the smallest stretches that both spell with whole
tokens. The common offsets are found by a galloping intersection: every end in
the shorter list is looked up in the longer one by steps that double, then by
halving the last step.

Neither tokenizer joins text across a single space between words, so a text is
aligned word by word and a repeated word only once.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.byte_bpe import Vocabulary, read_ranks
from tidewater.llm.text import ragged
from tidewater.session import fresh_dir

WORD_BREAK = re.compile(r"(?<=[^ ]) (?=[^ ])")
#: What a worker keeps of words seen before, and characters handled at once.
CACHED_WORDS, CHUNK_CHARACTERS = 200_000, 1 << 20
#: Pairs whose counts are sent to every executor; the counts of rarer pairs are joined.
SENT_PAIRS = 1_000_000
#: Pairs of one group beyond which repeated ones are counted instead of listed.
LISTED_PAIRS = 256


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short``, how many values of ``long`` are smaller. Both ascend.

    All searches run side by side. Each starts where it would end if the values
    were spread evenly, and doubles its steps away from there.
    """
    if not len(long):
        return np.zeros(len(short), np.int64)
    low = np.arange(len(short)) * len(long) // max(1, len(short))
    high, step = low.copy(), 1
    while len(back := np.flatnonzero((low > 0) & (long[np.maximum(low - 1, 0)] >= short))):
        high[back], low[back] = low[back] - 1, np.maximum(low[back] - step, 0)
        step *= 2
    step = 1
    while len(ahead := np.flatnonzero((high < len(long)) & (long[np.minimum(high, len(long) - 1)] < short))):
        low[ahead], high[ahead] = high[ahead] + 1, np.minimum(high[ahead] + step, len(long))
        step *= 2
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        smaller = long[middle] < short[open_]
        low[open_] = np.where(smaller, middle + 1, low[open_])
        high[open_] = np.where(smaller, high[open_], middle)
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of the values that both hold."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    at = gallop(short, long)
    held = np.flatnonzero(at < len(long))
    held = held[long[at[held]] == short[held]]
    return (held, at[held]) if short is a else (at[held], held)


def _linked(a: np.ndarray, b: np.ndarray, begin_a: np.ndarray, begin_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked pairs of all groups, how often each occurs, and the number of entries per group.

    Small groups list every pair; long ones, such as a sign repeated for pages, each distinct pair once.
    """
    n_a, n_b = np.diff(begin_a), np.diff(begin_b)
    counts = np.where(n_a * n_b <= LISTED_PAIRS, n_a * n_b, 0)
    met = np.repeat(np.where(counts, n_b, 0), n_a)
    pairs = np.repeat(a << 32, met) | ragged(b, np.repeat(begin_b[:-1], n_a), met)
    times, cuts = np.ones(len(pairs), np.int64), np.concatenate(([0], np.cumsum(counts)))
    pieces, done = [], 0
    for group in np.flatnonzero(n_a * n_b > LISTED_PAIRS):
        (x, nx), (y, ny) = (
            np.unique(ids[begin[group] : begin[group + 1]], return_counts=True) for ids, begin in ((a, begin_a), (b, begin_b))
        )
        pieces += [(pairs[done : cuts[group]], times[done : cuts[group]]), ((x[:, None] << 32 | y).ravel(), np.outer(nx, ny).ravel())]
        counts[group], done = len(x) * len(y), cuts[group]
    pairs, times = (np.concatenate(part) for part in zip(*pieces, (pairs[done:], times[done:]), strict=True))
    return pairs, times, counts


class Aligner:
    """Aligns words under a byte-level BPE and a sentencepiece model, and remembers them."""

    def __init__(self, ranks: bytes, model: bytes):
        self.first = Vocabulary({base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.second.get_piece_size())
        self.pieces = [
            bytes([int(self.second.id_to_piece(i)[3:-1], 16)]) if self.second.is_byte(i)
            else self.second.id_to_piece(i).replace("▁", " ").encode() for i in pieces
        ]
        self.piece_lengths = np.array([len(p) for p in self.pieces])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        #: Per word: tokens of both kinds, groups, links, and 1 if both spell it; then its first pair.
        self.facts, self.begin = np.zeros((0, 5), np.int64), np.zeros(1, np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Tokenise and align new words."""
        spelled = [b" " + word.encode() for word in words]
        offsets = np.concatenate(([0], np.cumsum([len(s) for s in spelled])))
        ids, first = self.first.encode(np.frombuffer(b"".join(spelled), np.uint8), offsets)
        self.first.forget()
        others = self.second.encode(words, num_threads=1)
        good = np.array([b"".join(map(self.pieces.__getitem__, other)) == s for other, s in zip(others, spelled, strict=True)])
        a = ragged(ids, first[:-1][good], np.diff(first)[good]).astype(np.int64)
        b = np.array([i for other, fits in zip(others, good, strict=True) if fits for i in other], np.int64)
        at_a, at_b = common_ends(np.cumsum(self.first.lengths[a]), np.cumsum(self.piece_lengths[b]))
        begin_a, begin_b = (np.concatenate(([0], at + 1)) for at in (at_a, at_b))
        n_a, n_b = np.diff(begin_a), np.diff(begin_b)
        # Words end at common offsets, so every group lies within one word.
        tokens = np.where(good, np.diff(first), 0)
        groups = np.searchsorted(begin_a, np.concatenate(([0], np.cumsum(tokens))))
        totals = np.concatenate((np.zeros((1, 3), np.int64), np.cumsum(np.stack((n_a, n_b, n_a * n_b), 1), 0)))[groups]
        self.facts = np.concatenate((self.facts, np.column_stack((np.diff(totals, axis=0)[:, :2], np.diff(groups), np.diff(totals[:, 2]), good))))
        self.texts += self._written(a, b, n_a, n_b, groups)

        pairs, times, counts = _linked(a, b, begin_a, begin_b)
        counts = np.concatenate(([0], np.cumsum(counts)))[groups]
        self.begin = np.concatenate((self.begin, self.begin[-1] + counts[1:]))
        self.pairs, self.times = np.concatenate((self.pairs, pairs)), np.concatenate((self.times, times))

    @staticmethod
    def _written(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, groups: np.ndarray) -> list[str]:
        """Each word's groups as text, from the ids in order with the sign behind each."""
        sizes = np.stack((n_a, n_b), 1).ravel()
        ends = np.cumsum(sizes)
        from_b = np.repeat(np.tile([False, True], len(n_a)), sizes)
        ids, signs = np.empty(len(from_b), np.int64), np.full(len(from_b), ",", object)
        ids[~from_b], ids[from_b] = a, b
        signs[ends[::2] - 1], signs[ends[1::2] - 1] = "|", ";"
        parts = [f"{i}{sign}" for i, sign in zip(ids.tolist(), signs.tolist(), strict=True)]
        cuts = np.concatenate(([0], ends[1::2]))[groups].tolist()
        return ["".join(parts[start:stop])[:-1] for start, stop in zip(cuts, cuts[1:], strict=False)]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text its facts and groups; then all distinct pairs, their times and each text's number of pairs."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        split = [WORD_BREAK.split(text) if text else [] for text in texts]
        if new := list(dict.fromkeys(word for words in split for word in words if word not in self.known)):
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.learn(new)
        facts, groups = np.zeros((len(texts), 5), np.int64), []
        seen, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row, words in enumerate(split):
            places = list(map(self.known.__getitem__, words))
            found = self.facts[places]
            if not places or not found[:, 4].all():
                groups.append("")
                continue
            facts[row] = found.sum(0)
            groups.append(";".join(map(self.texts.__getitem__, places)))
            seen.append(np.array(places))
            rows.append(np.full(len(places), row))
        seen, rows = np.concatenate(seen), np.concatenate(rows)
        sizes = self.begin[seen + 1] - self.begin[seen]
        pairs, times, rows = ragged(self.pairs, self.begin[seen], sizes), ragged(self.times, self.begin[seen], sizes), np.repeat(rows, sizes)
        kinds, code = np.unique(pairs, return_inverse=True)
        distinct, of = np.unique(rows * max(1, len(kinds)) + code, return_inverse=True)
        total = np.bincount(of, times, len(distinct)).astype(np.int64)
        rows, code = np.divmod(distinct, max(1, len(kinds)))
        return facts, groups, kinds[code], total, np.bincount(rows, minlength=len(texts))


def align(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Align the tokens of every text under a byte-level BPE (A) and a sentencepiece model (B).

    Both tokenise the text with a space before it; special tokens are plain text.
    ``ranks_path`` names A's rank file and ``model_path`` B's model. They are read by the caller
    and sent to the executors. Adds to ``docs``, in place of ``text``:

    - ``n_a``, ``n_b``, ``n_groups``: tokens of both kinds, and groups;
    - ``n_links``: pairs of an A and a B token in one group;
    - ``groups``: the ids of every group, as in ``11,12|7;13|8,9``;
    - ``pairs``: the distinct linked pairs of ids, A's times 2**32 plus B's, and
      ``times``, how often each occurs.

    Texts that are NULL, empty, or that either tokenizer does not spell byte by
    byte have no tokens: zeros, an empty ``groups`` and no pairs. Columns with
    one of these names are replaced.
    """
    added = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string", "pairs": "array<long>", "times": "array<long>"}
    context = docs.sparkSession.sparkContext
    ranks, model = context.broadcast(read_ranks(ranks_path)), context.broadcast(read_ranks(model_path))
    docs = docs.drop(*added)
    kept = [f for f in docs.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(ranks.value, model.value)
            start, sizes = 0, np.cumsum([len(t.as_py() or "") for t in batch["text"]])
            while start < len(batch):
                stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + CHUNK_CHARACTERS, "right")))
                part = batch.slice(start, stop - start)
                facts, groups, pairs, times, counts = aligner.align(part["text"].to_pylist())
                begin = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
                made = [pa.array(facts[:, k]) for k in range(4)]
                made += [pa.array(groups), pa.ListArray.from_arrays(begin, pa.array(pairs)), pa.ListArray.from_arrays(begin, pa.array(times))]
                yield pa.RecordBatch.from_arrays([part[f.name] for f in kept] + made, names=[f.name for f in kept] + list(added))
                start = stop

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{name} {kind}" for name, kind in added.items()])
    return docs.mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows each pair occurs (``held``), and whether no pair of the same A token occurs in more (``best``)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("held"))
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("held").alias("highest"))
    return counts.withColumn("a", F.shiftright("pair", 32)).join(highest, "a").select("pair", "held", (F.col("held") == F.col("highest")).alias("best"))


def with_pair_counts(aligned: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Put figures on how usual a row's links are in place of ``pairs`` and ``times``.

    ``n_best`` counts the links that are the most usual ones of their A token, ties
    included; ``count_sum`` adds up, over all links, the number of rows that hold the pair.

    The counts of the most frequent pairs, at most ``sent_pairs`` of them, go to every
    executor, so that pairs in almost every row are never shuffled. The other
    pairs are joined to their counts.
    """
    spark, root = aligned.sparkSession, fresh_dir(aligned.sparkSession, "alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    pair_counts(rows).write.parquet(f"{root}/counts")
    counts = spark.read.parquet(f"{root}/counts")

    # The smallest power of two that at most ``sent_pairs`` pairs reach.
    sizes = counts.groupBy(F.floor(F.log2("held")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    usual, total = 62, 0
    for size in sizes:
        total += size["count"]
        if total > sent_pairs:
            break
        usual = size.power
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("_row", "link.pairs", "link.times").toDF("_row", "pair", "times")
    figures = links.join(F.broadcast(counts.where(F.col("held") >= F.lit(1 << usual))), "pair")
    if total > sent_pairs:
        rare = counts.where(F.col("held") < F.lit(1 << usual))
        figures = figures.union(links.join(rare.hint("merge"), "pair"))
    figures = figures.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("held")).alias("count_sum")
    )
    zero = F.lit(0).cast("long")
    return rows.drop("pairs", "times").join(figures, "_row", "left").drop("_row").withColumns(
        {name: F.coalesce(name, zero) for name in ("n_best", "count_sum")}
    )
