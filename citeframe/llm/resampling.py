"""Select texts that look like a target by importance resampling.

Hashed counts of words and word pairs give a generative model of the target texts
and one of the raw texts.  A text's log weight is the log of the ratio of its
chances under the two; adding Gumbel noise and taking the greatest sums draws a
sample without replacement in proportion to the weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeframe.llm.text import WordCache, map_rows
from citeframe.session import checkpoint_dir

BUCKETS = 10_000

# The target model is fitted on at most this many labelled texts.
SAMPLE_ROWS = 20_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def ngram_buckets(text: str | None, cache: WordCache) -> np.ndarray:
    """Bucket of every word and of every pair of neighbouring words."""
    words = (text or "").lower().split()
    codes = np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))
    pairs = (codes[:-1] * _ODD) ^ (codes[1:] >> np.uint64(1))
    return (np.concatenate([codes, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Bucket counts over all rows of ``texts`` (``text``), summed in the tasks first."""
    def count(batches):
        cache, counts = WordCache(xxhash.xxh3_64_intdigest), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(ngram_buckets(text, cache), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts = np.zeros(BUCKETS)
    for row in texts.select("text").mapInPandas(count, "bucket int, n long") \
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def kth_greatest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th greatest value, by counting in ever finer ranges."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = (high - low) / 1000
        if low + step == low:
            break
        slot = F.least(F.floor((F.col(column) - low) / step), F.lit(999)).cast("int")
        counts = rows.where(F.col(column).between(low, high)).groupBy(slot.alias("slot")) \
            .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for row in sorted(counts, key=lambda r: -r["slot"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return high


def resample(texts: DataFrame, labels: DataFrame, seed: int = 0, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``id, log_weight, draw, kept`` for each row of ``texts`` (``id``, ``text``).

    ``labels`` (``id``, ``good`` 0 or 1) names the target texts; the sample's size is
    their share of the labels times the number of rows.  Rows tied at the edge all
    stay.  Null and empty texts weigh 0 (log).  Noise depends on id, text and
    ``seed`` alone, so a repeated run draws the same sample.  Without any good label
    nothing is kept.
    """
    checkpoint_dir(texts.sparkSession)
    kind = dict(texts.dtypes)["id"]
    chosen = labels.where("good IS NOT NULL AND id IS NOT NULL").select("id", "good") \
        .orderBy(F.xxhash64("id"), "id", "good").limit(sample_rows)
    share = chosen.agg(F.avg("good")).first()[0] or 0.0
    target = ngram_counts(texts.select("id", "text").join(F.broadcast(chosen.where("good > 0")), "id")) + 1
    raw = ngram_counts(texts) + 1
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum())
    cache = WordCache(xxhash.xxh3_64_intdigest)

    def weigh(key, text):
        weight = float(ratio[ngram_buckets(text, cache)].sum())
        uniform = (xxhash.xxh3_64_intdigest(f"{key} {text}".encode("utf-8", "replace"), seed) + 0.5) / 2**64
        return key, weight, weight - float(np.log(-np.log(min(uniform, 1 - 1e-16))))

    drawn = map_rows(texts.select("id", "text"), f"id {kind}, log_weight double, draw double", weigh).checkpoint()
    size = round(share * drawn.count())
    edge = kth_greatest(drawn, "draw", size) if size else float("inf")
    return drawn.withColumn("kept", F.col("draw") >= edge)
