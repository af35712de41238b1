"""Rearranged texts against plain string operations.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from citeframe.llm import fill_in_middle as fim
from citeframe.llm import queries
from tests.conftest import assert_same_rows


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_hand(key, text):
    """The expected row, with slices of the whole text."""
    text = text or ""
    digest = sha(f"1:{key}")
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return key, len(text), "plain", None, None, sha(text), sha(text)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 20 else \
        ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return key, len(text), form, a, b - a, sha(output), sha(text)


@given(st.text(alphabet="aé<PSM>😀\n", max_size=60), st.integers(1, 7), st.data())
def test_frames_select_find_and_join_like_strings(text, size, data):
    frames = fim.store(text, size)
    a, b = sorted((data.draw(st.integers(0, len(text))), data.draw(st.integers(0, len(text)))))
    part = fim.select(frames, a, b)
    assert "".join(fim.stream(part)) == text[a:b] and (part[-1][0] if part else 0) == b - a
    assert fim.find(frames, "<S>", a) == text.find("<S>", a)
    joined = fim.join([part, frames])
    assert "".join(fim.stream(fim.select(joined, 1, len(text)))) == (text[a:b] + text)[1:len(text)]


@given(st.integers(0, 300), st.text(alphabet="a<PSM>é", max_size=40), st.integers(1, 5))
def test_restores_every_text(key, text, size):
    form, *_, output = fim.rearrange(key, fim.store(text, size))
    assert "".join(fim.stream(fim.restore(form, output))) == text


def test_rearranged_rows_equal_slices(spark, odd_dir):
    draw = random.Random(7)
    rows = [(n, "".join(draw.choice("xyzé 😀\n") for _ in range(n * 37 % 500))) for n in range(200)]
    rows += [(200, None), (201, ""), (202, "a <P> b"), (203, "q" * 200_000), (5, rows[5][1]), (None, "no id here")]
    table = spark.createDataFrame([(*row, "x") for row in rows], "id long, text string, form string")
    found = fim.with_digests(fim.fill_in_middle(table)).collect()
    assert_same_rows(found, [by_hand(*row) for row in rows])
    assert fim.with_digests(fim.fill_in_middle(table.where("false"))).count() == 0
    documents = queries.read(spark, odd_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(queries.rearranged_documents(spark, odd_dir).collect(), [by_hand(*row) for row in documents])
