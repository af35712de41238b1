"""Combinations of treatments against plain intersections.  Trials are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from citeframe.operators.combinations import treatment_combinations
from tests.conftest import assert_same_rows

TRIALS = "nct_id string, intervention_names array<string>"


def expected(rows):
    by_trial = {}
    for trial, names in rows:
        if trial is not None:
            by_trial.setdefault(trial.strip().upper(), set()).update(n.strip().upper() for n in names or [] if n is not None)
    lists = list(map(frozenset, by_trial.values()))
    closed = set(lists)
    while more := {a & b for a, b in combinations(closed, 2)} - closed:
        closed |= more
    return [(sorted(names), sum(names <= held for held in lists), lists.count(names)) for names in closed if len(names) > 1]


def drawn_trials():
    draw = random.Random(3)
    return [(f"NCT{at}", draw.choices("abcdefgh", weights=[40, 9, 8, 7, 5, 3, 2, 1], k=draw.randrange(7))) for at in range(80)]


@pytest.mark.parametrize("rows", [
    [("NCT1", ["A", "b ", None]), ("nct1 ", ["c"]), ("NCT2", ["a", "B", "B"]), ("NCT3", ["A"]), (None, ["x", "y"]), ("NCT4", None)],
    [("NCT1", ["", "a"]), ("NCT2", ["", "a", "b"])],
    [(f"NCT{at}", ["always", *names]) for at, names in enumerate(["xy", "yz", "xz", "xyz", "xyz"])],
    drawn_trials(),
    [],
])
def test_combinations_equal_plain_intersections(spark, rows):
    assert_same_rows(treatment_combinations(spark.createDataFrame(rows, TRIALS)).collect(), expected(rows))
