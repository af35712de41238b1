"""Quality rules: plain counts, and divergence from what a language looks like.

A text's histogram of character classes and of common words is compared with the
pooled histograms of its language by Jensen-Shannon distance (0: equal, 1:
disjoint).  The references are sums over all texts of the language.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeframe.llm.text import map_rows

# Frequent function words by language code.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he this are or his from at".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au il ne se pas plus ce".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más".split(),
}
VOCABULARY = sorted(set().union(*COMMON_WORDS.values()))
SLOTS = {word: at for at, word in enumerate(VOCABULARY)}

SYMBOLS = "#*$%&|<>"
CLASSES = ("lower", "upper", "space", "digit", "punctuation", "symbol")
HISTOGRAM = len(CLASSES) + len(VOCABULARY) + 1

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

# Farther than this from its language a text fails.  The distance of common words
# is allowed the sampling noise of a text of its length on top, and texts with fewer
# words than the guard are not judged by them.
MAX_CLASS_DISTANCE = 0.18
MAX_WORD_DISTANCE = 0.2
WORD_GUARD = 50

SPACE = re.compile("[\x20\x09-\x0D]+")


def _class_table() -> np.ndarray:
    """The class of each code point of the basic plane."""
    def kind(char: str) -> str:
        if char.isspace():
            return "space"
        if char.isdigit():
            return "digit"
        if char.isalpha():
            return "upper" if char.isupper() else "lower"
        return "punctuation" if char in ".,;:!?'\"()-" else "symbol"
    return np.array([CLASSES.index(kind(chr(c))) for c in range(0x10000)], dtype=np.uint8)


_TABLE = _class_table()


def histogram(text: str, words: list[str]) -> np.ndarray:
    """Counts of character classes, then of common words, then of other words."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    classes = np.bincount(_TABLE[np.minimum(codes, 0xFFFF)], minlength=len(CLASSES))
    common = np.zeros(len(VOCABULARY) + 1, dtype=np.int64)
    for word in words:
        if (at := SLOTS.get(word)) is not None:
            common[at] += 1
    common[-1] = len(words) - common.sum()
    return np.concatenate([classes, common])


def split_words(text: str) -> list[str]:
    """Runs of characters other than ASCII white space."""
    return [word for word in SPACE.split(text) if word]


def js_distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance of two count vectors, base 2; 0 if either is empty."""
    if not a.sum() or not b.sum():
        return 0.0
    p, q = a / a.sum(), b / b.sum()
    middle = (p + q) / 2
    def entropy(x):
        return -(x[x > 0] * np.log2(x[x > 0])).sum()
    return float(np.sqrt(max(0.0, entropy(middle) - (entropy(p) + entropy(q)) / 2)))


def language_references(texts: DataFrame) -> dict[str, np.ndarray]:
    """Pooled histogram of every language of ``texts`` (``text``, ``lang``).

    Each task sums what it reads, so a few rows per task are shuffled and one short
    row per language reaches the driver.  A null language is the language "".
    """
    def pooled(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                sums[lang] = sums.get(lang, 0) + histogram(text, split_words(text.lower()))
        if sums:  # an empty frame would have no text column to convert
            yield pd.DataFrame({"lang": [lang for lang in sums for _ in range(HISTOGRAM)],
                                "slot": list(range(HISTOGRAM)) * len(sums),
                                "n": np.concatenate([*sums.values()]).astype(np.int64)})

    slots = texts.where("text IS NOT NULL").select("text", F.coalesce("lang", F.lit("")).alias("lang")) \
        .mapInPandas(pooled, "lang string, slot int, n long") \
        .groupBy("lang", "slot").agg(F.sum("n").alias("n")).collect()
    references: dict[str, np.ndarray] = {}
    for row in slots:
        references.setdefault(row["lang"], np.zeros(HISTOGRAM))[row["slot"]] = row["n"]
    return references


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice."""
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    # Number the runs of 1, 2, 4, ... words; equal numbers mean equal runs.
    width = 1
    while width < window:
        step = min(width, window - width)
        ids = ids[:-step] * (ids.max() + 1) + ids[step:]
        ids = np.unique(ids, return_inverse=True)[1]
        width += step
    repeated = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def word_noise(n_words: int) -> float:
    """The distance that chance alone gives a text of ``n_words``: the bins that hold
    a language's common words, over 8 ln 2 times the words, under the root."""
    return float(np.sqrt(len(COMMON_WORDS["en"]) / (8 * np.log(2) * n_words)))


def measure(text: str | None, lang: str | None, references: dict[str, np.ndarray]) -> tuple:
    """The counts, distances and verdicts of one text."""
    text = text or ""
    words = split_words(text)
    seen: set[str] = set()
    n_dup_lines = 0
    for line in text.split("\n"):
        if line in seen:
            n_dup_lines += 1
        elif SPACE.sub("", line):
            seen.add(line)
    n_repeat = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * len(words)
    own = histogram(text, [word.lower() for word in words])
    reference = references.get(lang or "", own)
    class_distance = js_distance(own[:len(CLASSES)], reference[:len(CLASSES)])
    word_distance = js_distance(own[len(CLASSES):], reference[len(CLASSES):])
    diverges = class_distance > MAX_CLASS_DISTANCE or (
        len(words) >= WORD_GUARD and word_distance > MAX_WORD_DISTANCE + word_noise(len(words)))
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), n_dup_lines, n_repeat,
            base_failed, not base_failed and not diverges, class_distance, word_distance)


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, class_distance double, word_distance double")


def judge_quality(texts: DataFrame, references: dict[str, np.ndarray]) -> DataFrame:
    """One row of measures and verdicts per row of ``texts`` (``id``, ``text``, ``lang``).

    A null text counts as empty and fails for its length; a language without a
    reference passes the divergence rules.  Repeated rows are judged alike.
    """
    kind = dict(texts.dtypes)["id"]
    return map_rows(texts.select("id", "text", "lang"), f"id {kind}, {MEASURES}",
                    lambda key, text, lang: (key, *measure(text, lang, references)))


def passes(text: Column, lang: Column, references: dict[str, np.ndarray]) -> Column:
    """A boolean column, true where the rules keep a text."""
    @F.pandas_udf("boolean")
    def judge(texts: pd.Series, langs: pd.Series) -> pd.Series:
        return pd.Series([measure(t, code, references)[6] for t, code in zip(texts, langs)], dtype=bool)

    return judge(text, lang)
