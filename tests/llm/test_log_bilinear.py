"""Language-model scores against plain counting, and what the model learns.

All texts are made up for the tests, or come from the small test tables.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from citeframe.llm import log_bilinear, queries


def by_counting(rows):
    """Per row: tokens, known tokens and base score, by counting all training tokens."""
    def tokens(text):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall("[^\x20\x09-\x0D]+", lowered), ""]
    counts = Counter(token for _, text, out in rows if not out for token in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    return total, [(len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)),
                    sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens(text)))
                   for _, text, _ in rows]


def paired_words(seed: int) -> str:
    """Text in which each first word is followed by one of two words that go with it."""
    draw = random.Random(seed)
    return " ".join(f"Left{n} right{n}{draw.choice('ab')}" for n in (draw.randrange(30) for _ in range(120)))


@pytest.mark.parametrize("held", [log_bilinear.HELD, 20])
def test_scores_follow_counts_and_context(spark, held):
    rows = [(n, paired_words(n), n % 10 == 0) for n in range(400)]
    rows += [(400, None, False), (401, "", True), (402, "Éa éa zz\x0bQ é\x1cé new", True), (402, "Éa", True), (None, "left1", False)]
    table = spark.createDataFrame([(*row, 1) for row in rows], "id long, text string, held_out boolean, n long")
    found = {(r.id, r.n_tokens): r for r in log_bilinear.score_texts(table, held).collect()}
    total, expected = by_counting(rows)
    assert len(found) == len(rows)
    for (key, *_), (n_tokens, n_known, base) in zip(rows, expected):
        row = found[key, n_tokens]
        assert (row.n_known, row.train_tokens) == (n_known, total)
        assert row.base_score == pytest.approx(base)
    held_out = [row for row in found.values() if row.held_out and row.n_tokens > 200]
    gain = sum(row.score - row.base_score for row in held_out) / sum(row.n_tokens for row in held_out)
    assert gain > 0.3  # knowing the first word of a pair leaves two choices of sixty for the other


def test_probabilities_of_all_classes_sum_to_one():
    draw = np.random.default_rng(1)
    tokens = draw.integers(0, 50, log_bilinear.CLASSES)
    words = log_bilinear.Vocabulary({b"": 0}, np.array([3.0, 0]), np.array([0, 0]), tokens, np.ones(log_bilinear.CLASSES, int))
    scorer = log_bilinear.Scorer(draw.normal(size=(3, log_bilinear.CLASSES, log_bilinear.SIZE + 1)), words)
    for one, two in ((3, 9), (0, 1022)):
        logs = [scorer.class_logs(np.array([two, one, then]))[2] for then in range(log_bilinear.CLASSES)]
        assert sum(10 ** x for x in logs) == pytest.approx(1)


def test_held_out_documents_score_above_their_counts(spark, odd_dir):
    rows = [(r.doc_id, r.text, zlib.crc32(str(r.doc_id).encode()) % 10 == 0)
            for r in queries.read(spark, odd_dir, "documents").select("doc_id", "text").collect()]
    total, expected = by_counting(rows)
    found = queries.language_model_scores(spark, odd_dir).collect()
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == \
        sorted((key, out, n, known, total, round(base, 4)) for (key, _, out), (n, known, base) in zip(rows, expected))
    held_out = [row for row in found if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_no_texts(spark):
    none = spark.createDataFrame([], "id long, text string, held_out boolean")
    assert log_bilinear.score_texts(none).count() == 0
    only = spark.createDataFrame([(1, "a b", True)], "id long, text string, held_out boolean")
    row = log_bilinear.score_texts(only).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score < 0
