"""Bursts of headings against a search of every choice of years."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product
from math import log

import pytest
from citeframe.operators.bursts import best_spans


def runs(chosen):
    found = []
    for at, taken in enumerate(chosen):
        if taken and at and chosen[at - 1]:
            found[-1] = (found[-1][0], at)
        elif taken:
            found.append((at, at))
    return found


def searched(gains, cost):
    return runs(max(product((0, 1), repeat=len(gains)), key=lambda chosen: (
        sum(gain for gain, taken in zip(gains, chosen) if taken) - cost * len(runs(chosen)), -sum(chosen))))


def test_spans_equal_a_search_of_all_choices():
    draw = random.Random(4)
    for _ in range(300):
        gains = [draw.randrange(-5, 6) + 0.5 * draw.randrange(2) for _ in range(draw.randrange(9))]
        cost = draw.choice([0.25, 1.0, 3.0])
        found, best = best_spans(gains, cost), searched(gains, cost)
        value = [(sum(sum(gains[a:b + 1]) - cost for a, b in spans), sum(b - a + 1 for a, b in spans)) for spans in (found, best)]
        assert value[0] == value[1]
