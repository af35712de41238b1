"""Closed syncmers against a plain search of every run of characters.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from citeframe.llm import syncmers
from citeframe.llm.syncmers import EDGE, K, KEPT, S

ODD = [None, "", "a", "ab", "\0", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "漢字仮名交じり文で空白がない長い文章を指紋にする" * 3,
       "emoji 🙂🙃 and é, é\n\ttabs", " " * 50]


def signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def searched(text):
    if not text:
        return []
    whole = EDGE + text + EDGE
    found = []
    for at in range(len(whole) - K + 1):
        inner = [signed(xxhash.xxh64(whole[i:i + S].encode("utf-32-be"), 42).intdigest()) for i in range(at, at + K - S + 1)]
        if min(inner) in (inner[0], inner[-1]):
            code = 42
            for value in (inner[0], inner[-1]):
                code = xxhash.xxh64((value & (1 << 64) - 1).to_bytes(8, "little"), code).intdigest()
            found.append((at - len(EDGE), signed(code)))
    return found


@pytest.fixture(scope="module")
def marked(spark):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choice("abcdefgh ij\n") for _ in range(draw.randrange(3000))) for _ in range(12)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return syncmers.with_fingerprint(rows.withColumn("anchors", syncmers.anchors("text")), "text", "print").collect()


def test_anchors_equal_a_plain_search(marked):
    for row in marked:
        assert [tuple(anchor) for anchor in row.anchors] == searched(row.text)
        assert row["print"] == sorted({code for _, code in row.anchors})[:KEPT]
        assert bool(row.anchors) == bool(row.text)


def test_shared_passage_has_the_same_anchors_at_one_distance(spark):
    draw = random.Random(6)
    passage, before, after = ("".join(draw.choice("klmnopqr st") for _ in range(n)) for n in (400, 37, 90))
    first, second = (dict((a.code, a.place) for a in row.anchors) for row in spark.createDataFrame(
        [(passage + after,), (before + passage,)], "text string").select(syncmers.anchors("text").alias("anchors")).collect())
    shifts = [second[code] - place for code, place in first.items() if code in second and 0 <= place <= 400 - K]
    assert len(shifts) >= (400 - K) // (K - S) and set(shifts) == {len(before)}


def test_texts_with_a_changed_end_stay_alike(spark):
    draw = random.Random(7)
    texts = ["".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(n)) for n in (*range(7, 40), 500, 20_000)]
    rows = spark.createDataFrame([(t, t[:len(t) - len(t) // 4] + "x" * (len(t) // 4)) for t in texts], "text string, edited string")
    both = syncmers.with_fingerprint(syncmers.with_fingerprint(rows, "text", "a"), "edited", "b")
    found = both.select(F.length("text").alias("n"), syncmers.likeness("a", "b").alias("near"),
                        syncmers.likeness("a", "a").alias("same")).collect()
    assert all(row.near > 0 and row.same == 1 for row in found)
    assert all(row.near > 0.45 for row in found if row.n >= 500)
