"""A log-bilinear language model, trained with noise-contrastive estimation.

Words fall into classes: each of the most frequent words is one, and all others share
``ENDINGS`` classes by how they end.  The two words before a place predict the class that
comes there; within a class, a word's probability follows its count.  The score of class
``w`` after ``a`` and ``b`` is ``A[a].R[w] + B[b].R[w] + bias[w]``, so the sum that
normalises it, for all pairs of classes at once, is one product of two matrices.

Counts cover every distinct word of the training texts and stay distributed.  Only the
most frequent words, a fixed number, are held in memory; the others are joined.

Training passes once over all training texts: every task starts from the same parameters,
learns from its share, and the results are averaged by their number of tokens.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeframe.session import checkpoint_dir

# Words with a class of their own, classes for all others, and words whose counts are held
# in memory.  The last bounds what is broadcast; rarer words are joined.
OWN_CLASS = 960
ENDINGS = 63
HELD = 131_072

CLASSES = OWN_CLASS + ENDINGS

# Length of the class vectors; noise classes drawn per step; tokens per step; step width.
SIZE = 16
NOISE = 128
BATCH = 2048
RATE = 0.06

# Tokens of one task are counted in memory up to this many distinct words at a time.
COUNTED = 500_000

SMOOTHING = 0.1
END = b""  # the end of a text; no word is empty


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of bytes other than ASCII white space, then the end."""
    return [*(text or b"").lower().split(), END]


def ending(word: bytes) -> int:
    """Which of the shared classes a word belongs to, by its last two bytes."""
    return zlib.crc32(word[-2:]) % ENDINGS


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n`` for every distinct token of ``texts`` (``text``, binary)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    return texts.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words by rank with their counts, and totals of all words."""

    ranks: dict[bytes, int]
    counts: np.ndarray        # training tokens of each held word
    class_of: np.ndarray      # class of each held word
    class_tokens: np.ndarray  # training tokens of each class
    class_words: np.ndarray   # distinct words of each class

    @property
    def total(self) -> int:
        return int(self.class_tokens.sum())

    @property
    def distinct(self) -> int:
        return int(self.class_words.sum())

    def numbered(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Rank (-1 for a word that is not held) and class of every word."""
        get = self.ranks.get
        ranks = np.array([get(word, -1) for word in words], np.int64)
        classes = self.class_of[ranks]
        for at in np.flatnonzero(ranks < 0).tolist():
            classes[at] = OWN_CLASS + ending(words[at])
        return ranks, classes


def vocabulary(counts: DataFrame, held: int = HELD) -> Vocabulary:
    """The vocabulary of ``counts`` (``word``, ``n``).  What reaches the driver is bounded:
    up to ``held`` words, and totals of ``ENDINGS`` classes.

    Words are taken by level of frequency (steps of 2 %), as many whole levels as fit."""
    level = F.floor(F.log("n") * 50)
    sizes = sorted(counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True)
    fitting = [row["level"] for row, words in zip(sizes, accumulate(row["words"] for row in sizes)) if words <= held]
    top = sorted(counts.where(level >= fitting[-1]).collect(), key=lambda row: (-row["n"], row["word"])) if fitting else []
    words = [bytes(row["word"]) for row in top]
    own = min(OWN_CLASS, len(words))
    class_tokens, class_words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for at in range(own):
        class_tokens[at], class_words[at] = top[at]["n"], 1
    shared = counts.groupBy((F.crc32(F.expr("substring(word, -2)")) % ENDINGS).cast("int").alias("ending")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
    for row in shared.collect():
        class_tokens[OWN_CLASS + row["ending"]] = row["n"]
        class_words[OWN_CLASS + row["ending"]] = row["words"]
    for at in range(own):  # words with a class of their own leave the shared one
        class_tokens[OWN_CLASS + ending(words[at])] -= top[at]["n"]
        class_words[OWN_CLASS + ending(words[at])] -= 1
    class_of = np.array([*range(own), *(OWN_CLASS + ending(word) for word in words[own:]), 0], np.int64)
    return Vocabulary({word: rank for rank, word in enumerate(words)},
                      np.array([*(row["n"] for row in top), 0], np.float64), class_of, class_tokens, class_words)


def contexts(classes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two places before each; ends stand before the first."""
    padded = np.concatenate([[end, end], classes])
    return padded[1:-1], padded[:-2]


class Learner:
    """Class vectors and their training by noise-contrastive estimation.

    ``before[0]`` and ``before[1]`` hold the vectors of a class one and two places back,
    ``after`` those of the class to come, each with its bias in the last column.
    """

    def __init__(self, class_tokens: np.ndarray, seed: int = 0):
        self.noise = (class_tokens + SMOOTHING) / (class_tokens + SMOOTHING).sum()
        self.steps = np.cumsum(self.noise)
        self.log_noise = np.log(NOISE * self.noise).astype(np.float32)
        start = np.random.default_rng(0)
        self.table = (start.standard_normal((3, CLASSES, SIZE + 1)) * 0.1).astype(np.float32)
        self.table[:2, :, -1] = 0
        self.table[2, :, -1] = np.log(self.noise)
        self.squares = np.full((3, CLASSES, 1), 1e-2, np.float32)
        self.draw = np.random.default_rng(seed)

    def _move(self, part: int, classes: np.ndarray, slopes: np.ndarray) -> None:
        """Raise the vectors of ``classes`` along their summed ``slopes`` (Adagrad)."""
        order = np.argsort(classes.astype(np.int16), kind="stable")
        ordered = classes[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        sums, rows = np.add.reduceat(slopes[order], starts, axis=0), ordered[starts]
        self.squares[part, rows] += (sums * sums).mean(axis=1, keepdims=True)
        self.table[part, rows] += RATE * sums / np.sqrt(self.squares[part, rows])

    def learn(self, one: np.ndarray, two: np.ndarray, then: np.ndarray) -> None:
        """One step: tell the classes that came from ``NOISE`` classes drawn by frequency."""
        even = (np.arange(NOISE) + self.draw.random()) / NOISE
        drawn = np.minimum(np.searchsorted(self.steps, even), CLASSES - 1)
        context = self.table[0, one] + self.table[1, two]
        context[:, -1] = 1  # meets the bias
        came, noise = self.table[2, then], self.table[2, drawn]
        miss = 1 / (1 + np.exp((context * came).sum(axis=1) - self.log_noise[then]))
        fooled = 1 / (1 + np.exp(self.log_noise[drawn] - context @ noise.T))
        pull = miss[:, None] * came - fooled @ noise
        pull[:, -1] = 0
        self._move(2, np.concatenate([then, drawn]),
                   np.concatenate([miss[:, None] * context, -(fooled.T @ context)]))
        self._move(0, one, pull)
        self._move(1, two, pull)


def train(texts: DataFrame, words: Vocabulary) -> np.ndarray:
    """Vectors of all classes, learned from ``texts`` (``text``, binary) where they lie.

    Every task returns its parameters as rows; the weighted sums are made by Spark, so one
    row per class and part reaches the driver whatever the number of tasks."""
    shared = texts.sparkSession.sparkContext.broadcast(words)
    columns = [f"v{at}" for at in range(SIZE + 1)]

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, learner, n = shared.value, None, 0
        end = int(vocabulary.numbered([END])[1][0])
        waiting: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for text in batch.column(0):
                given = text.as_py()
                learner = learner or Learner(vocabulary.class_tokens, zlib.crc32(given or b""))
                classes = vocabulary.numbered(tokens(given))[1]
                waiting.append(np.stack([*contexts(classes, end), classes]))
                size += len(classes)
                if size >= BATCH:
                    stream = np.concatenate(waiting, axis=1)
                    whole = size - size % BATCH
                    for at in range(0, whole, BATCH):
                        learner.learn(*stream[:, at:at + BATCH])
                    waiting, size, n = [stream[:, whole:]], size - whole, n + whole
        if size:
            learner.learn(*np.concatenate(waiting, axis=1))
            n += size
        if n:
            values = learner.table.reshape(-1, SIZE + 1).astype(np.float64) * n
            yield pa.RecordBatch.from_pydict({"slot": np.arange(len(values), dtype=np.int32), "n": np.full(len(values), n),
                                              **{name: values[:, at] for at, name in enumerate(columns)}})

    kinds = ", ".join(f"{name} double" for name in columns)
    sums = texts.select("text").mapInArrow(learned, f"slot int, n long, {kinds}").groupBy("slot").agg(
        F.sum("n").alias("n"), *(F.sum(name).alias(name) for name in columns)).collect()
    table = Learner(words.class_tokens).table.reshape(-1, SIZE + 1)
    for row in sums:
        table[row["slot"]] = np.array(row[2:]) / row["n"]
    return table.reshape(3, CLASSES, SIZE + 1)


class Scorer:
    """Log probabilities (base 10) of tokens, normalised for every context."""

    def __init__(self, table: np.ndarray, words: Vocabulary):
        one, two, after = table
        self.words = words
        self.end = int(words.numbered([END])[1][0])
        self.first = one[:, :-1] @ after[:, :-1].T
        self.second = two[:, :-1] @ after[:, :-1].T + after[:, -1]
        tops = self.first.max(axis=1), self.second.max(axis=1)
        sums = np.exp(self.first - tops[0][:, None]) @ np.exp(self.second - tops[1][:, None]).T
        self.norm = np.log(sums) + tops[0][:, None] + tops[1][None, :]
        # What the counts of words are divided by, in their class and overall.
        self.share = np.log10(words.class_tokens + SMOOTHING * (words.class_words + 1))
        self.all = float(np.log10(words.total + SMOOTHING * (words.distinct + 1)))
        self.count_logs = np.log10(words.counts + SMOOTHING)

    def class_logs(self, classes: np.ndarray) -> np.ndarray:
        """Log probability of every class after the two before it."""
        one, two = contexts(classes, self.end)
        return (self.first[one, classes] + self.second[two, classes] - self.norm[one, two]) / np.log(10)

    def partial(self, text: bytes | None) -> tuple[int, int, float, float, list[bytes]]:
        """Number of tokens, how many are held, both scores without the counts of words
        that are not held, and these words."""
        given = tokens(text)
        ranks, classes = self.words.numbered(given)
        held = ranks >= 0
        counts = self.count_logs[ranks[held]].sum()
        shared = classes >= OWN_CLASS
        score = (self.class_logs(classes).sum() - self.share[classes[shared]].sum()
                 + self.count_logs[ranks[held & shared]].sum())
        rare = [given[at] for at in np.flatnonzero(~held).tolist()]
        return len(given), int(held.sum()), float(counts - len(given) * self.all), float(score), rare


def score_texts(texts: DataFrame, held: int = HELD) -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row.

    ``texts`` has ``id``, ``text`` and ``held_out``; the model learns from rows where
    ``held_out`` is false.  Scores are log10 probabilities of the whole text: ``score`` by
    the model, ``base_score`` by smoothed word counts alone.  A null text is empty and
    consists of its end; a null ``held_out`` counts as true.  Repeated rows are scored one
    by one.  Without training texts every token has the same base score, 0.
    """
    spark = texts.sparkSession
    checkpoint_dir(spark)
    rows = texts.select("id", F.coalesce("held_out", F.lit(True)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    training = rows.where("NOT held_out")
    counts = word_counts(training).checkpoint()
    words = vocabulary(counts, held)
    scorer = spark.sparkContext.broadcast(Scorer(train(training, words), words))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = list(zip(*(scorer.value.partial(text.as_py()) for text in batch.column(2))))
            if made:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(
                    pa.array(column, kind) for column, kind in zip(made, kinds))], names)

    names = ["id", "held_out", "n_tokens", "n_held", "base_part", "part", "rare"]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
    parts = rows.mapInArrow(scored, f"id {dict(rows.dtypes)['id']}, held_out boolean, n_tokens long, n_held long, "
                            "base_part double, part double, rare array<binary>") \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = parts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("rare_logs"))
    rest = F.coalesce("rare_logs", F.lit(0.0))
    return parts.drop("rare").join(rare, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("n_held") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("bigint").alias("train_tokens"),
        (F.col("base_part") + rest).alias("base_score"), (F.col("part") + rest).alias("score"))
