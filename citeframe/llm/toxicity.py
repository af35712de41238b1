"""Severity of toxic text by cumulative-link ordinal regression.

One weight vector over sparse text features is shared by all grades; ordered
thresholds cut its score into grades: P(grade <= k) = sigmoid(threshold_k - score).
The output is the expected severity and the most likely grade.

Features are the lower-cased words of a text and their first four, five and six
letters, which catch inflected forms.  A feature counts once per text.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeframe.llm.text import WordCache, map_rows
from citeframe.session import checkpoint_dir

# The model is fitted on at most this many labelled texts, those with the least
# hash of their id.  More labels do not change what is read or scored afterwards.
SAMPLE_ROWS = 20_000

# Features kept in the model: those most tied to toxic texts.
MAX_FEATURES = 4_096
MIN_TEXTS = 4
PREFIXES = (4, 5, 6)
EDGE = ".,;:!?\"'()[]{}<>*%&$#|-_"


def word_features(word: str) -> tuple[str, ...]:
    """The features of one lower-cased word: itself and its prefixes."""
    word = word.strip(EDGE)
    return (word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n)) if word else ()


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature, and the ordered thresholds between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, score: float) -> tuple[float, int]:
        """Expected grade, and the highest grade that is at least as likely as not."""
        above = [1 / (1 + math.exp(min(50.0, t - score))) for t in self.thresholds]
        return sum(above), sum(p >= 0.5 for p in above)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int,
                penalty: float = 1e-3, steps: int = 400, rate: float = 0.1):
    """Weights and thresholds from a sparse 0/1 matrix given as (row, column) pairs.

    Minimizes the mean negative log-likelihood plus an L2 penalty by Adam.  The
    thresholds are a first value and positive gaps, so they stay ordered.
    """
    top = int(grades.max())
    share = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-4, 1 - 1e-4)
    cuts = np.log((1 - share) / share)
    gaps = np.log(np.maximum(np.diff(cuts), 1e-2))
    values = np.concatenate([np.zeros(features), cuts[:1], gaps])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    texts = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights = values[:features]
        widths = np.exp(values[features + 1:])
        cuts = values[features] + np.concatenate([[0.0], np.cumsum(widths)])
        score = np.bincount(rows, weights[columns], len(grades))
        # P(grade <= k) for k = -1 .. top, with the ends fixed at 0 and 1.
        below = 1 / (1 + np.exp(-np.clip(cuts[None, :] - score[:, None], -50, 50)))
        below = np.hstack([np.zeros((len(grades), 1)), below, np.ones((len(grades), 1))])
        slope = below * (1 - below)
        chance = np.maximum(below[texts, grades + 1] - below[texts, grades], 1e-12)
        by_score = (slope[texts, grades + 1] - slope[texts, grades]) / chance / len(grades)
        by_cut = np.array([
            (np.where(grades == k, -slope[:, k + 1], 0) + np.where(grades == k + 1, slope[:, k + 1], 0))
            @ (1 / chance) for k in range(top)]) / len(grades)
        onward = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, by_score[rows], features) + penalty * weights,
                                   onward[:1], onward[1:] * widths])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    cuts = values[features] + np.concatenate([[0.0], np.cumsum(np.exp(values[features + 1:]))])
    return values[:features], cuts


def text_features(text: str | None, cache: WordCache) -> set[str]:
    """All features of a text, each once; null has none."""
    return set().union(*(cache[word] for word in set((text or "").lower().split())))


def fit_toxicity(texts: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel | None:
    """Fit on ``texts`` (``id``, ``text``) with ``labels`` (``id``, ``toxic`` 0 or 1).

    At most ``sample_rows`` labels are used, so they can be broadcast to the texts.

    Labels say only whether a text is toxic, so the grades above 0 come from how
    strongly: a toxic text is grade 2 if its count of toxic-only features is above
    the median of toxic texts, else grade 1.  Rows with a null label or text are
    left out.  Without both toxic and clean texts there is no model (None).
    """
    checkpoint_dir(texts.sparkSession)
    chosen = labels.where("toxic IS NOT NULL AND id IS NOT NULL").select("id", "toxic") \
        .orderBy(F.xxhash64("id"), "id", "toxic").limit(sample_rows)
    sample = texts.select("id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "id") \
        .select("text", "toxic").checkpoint()
    sizes = {row["bad"]: row["n"] for row in
             sample.groupBy((F.col("toxic") > 0).alias("bad")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return None

    def counts(batches):
        clean, toxic, cache = Counter(), Counter(), WordCache(word_features)
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label > 0 else clean).update(text_features(text, cache))
        names = list(clean.keys() | toxic.keys())
        for at in range(0, len(names), 50_000):
            part = names[at:at + 50_000]
            yield pd.DataFrame({"feature": part, "in_toxic": [toxic[f] for f in part],
                                "in_clean": [clean[f] for f in part]})

    # Log-odds of a feature's share of toxic and of clean texts, weighted by how many
    # toxic texts it would explain.
    odds = F.log((F.col("t") + 0.5) / (sizes[True] + 1)) - F.log((F.col("c") + 0.5) / (sizes[False] + 1))
    kept = sample \
        .mapInPandas(counts, "feature string, in_toxic long, in_clean long") \
        .groupBy("feature").agg(F.sum("in_toxic").alias("t"), F.sum("in_clean").alias("c")) \
        .where((F.col("t") >= MIN_TEXTS) & (odds > 1.5)) \
        .orderBy((odds * F.col("t")).desc(), "feature").limit(MAX_FEATURES).collect()
    index = {row["feature"]: at for at, row in enumerate(kept)}
    if not index:
        return None

    cache = WordCache(lambda word: tuple(f for f in word_features(word) if f in index))
    found = map_rows(sample, "toxic int, found array<int>",
                     lambda text, toxic: (int(toxic > 0), sorted(index[f] for f in text_features(text, cache))))
    texts = found.collect()
    toxic = np.array([row["toxic"] for row in texts])
    rows = np.repeat(np.arange(len(texts)), [len(row["found"]) for row in texts])
    columns = np.array([f for row in texts for f in row["found"]], dtype=np.int64)
    strength = np.bincount(rows, minlength=len(texts))
    grades = toxic * (1 + (strength > np.median(strength[toxic == 1])))
    weights, cuts = fit_ordinal(rows, columns, grades.astype(np.int64), len(index))
    return OrdinalModel({f: float(weights[at]) for f, at in index.items()}, tuple(map(float, cuts)))


def score_toxicity(texts: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """``id``, expected ``severity``, ``grade`` and ``toxic`` for each row (``id``, ``text``).

    ``toxic`` is true from grade 1 up.  Null and empty texts, and all texts without
    a model, have severity 0.  Repeated rows are scored alike; whole texts are read.
    """
    kind = dict(texts.dtypes)["id"]
    cache = WordCache(lambda word: tuple(f for f in word_features(word) if f in model.weights))

    def score(key, text):
        found = text_features(text, cache) if model else ()
        severity, grade = model.severity(sum(model.weights[f] for f in sorted(found))) if found else (0.0, 0)
        return key, severity, grade, grade > 0

    return map_rows(texts.select("id", "text"), f"id {kind}, severity double, grade int, toxic boolean", score)


def is_toxic(text: Column, model: OrdinalModel | None) -> Column:
    """A boolean column, true where ``text`` has grade 1 or more; false for null."""
    cache = WordCache(lambda word: tuple(f for f in word_features(word) if f in model.weights))

    @F.pandas_udf("boolean")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(found) and model.severity(sum(model.weights[f] for f in sorted(found)))[1] > 0
                          for found in (text_features(t, cache) for t in texts)], dtype=bool)

    return judge(text) if model else F.lit(False)
