"""PageRank of author names against a matrix solution."""

from __future__ import annotations

import numpy as np
import pytest

from citeframe.operators import coauthors, search
from citeframe.operators.central_authors import pagerank
from citeframe.plans import analytics
from citeframe.sources.tables import read_table
from tests.conftest import shuffled


def solved(pairs):
    """Name to (records, co-authors, score), solving the whole system at once."""
    records = {}
    for record, name in pairs:
        records.setdefault(record, set()).add(name)
    names = sorted({name for _, name in pairs})
    member = np.array([[name in records[r] for r in records] for name in names], float)
    weight = member @ member.T
    n_records = np.diag(weight).copy()
    np.fill_diagonal(weight, 0)
    n = len(names)
    out = weight.sum(axis=1, keepdims=True)
    passing = np.where(out > 0, weight / np.where(out > 0, out, 1), 1 / n)
    score = np.linalg.solve(np.eye(n) - 0.85 * passing.T, np.full(n, 0.15 / n))
    return {name: (n_records[i], (weight[i] > 0).sum(), score[i]) for i, name in enumerate(names)}


def check(rows, expected):
    assert {row.author_name for row in rows} == expected.keys() and len(rows) == len(expected)
    for row in rows:
        n_records, n_coauthors, score = expected[row.author_name]
        assert (row.n_records, row.n_coauthors) == (n_records, n_coauthors)
        assert row.score == pytest.approx(score, rel=0.01)


def test_small_networks(spark):
    """A chain of records, a clique, a pair that meets twice and loners; made up for the test."""
    pairs = [(r, f"c{r + i}") for r in range(12) for i in (0, 1)] + [(20, n) for n in "abcd"] + \
        [(21, "a"), (21, "b"), (22, "alone"), (23, "alone"), (24, "single")]
    table = spark.createDataFrame(pairs, "record int, author_name string")
    check(pagerank(table).collect(), solved(pairs))
    assert pagerank(table.where("false")).count() == 0


def test_long_author_lists_are_not_shuffled_as_pairs(spark):
    """One record names 200 authors who each have a record of their own with one more."""
    pairs = [(0, f"n{n}") for n in range(200)] + [(n + 1, name) for n in range(200) for name in (f"n{n}", f"m{n}")]
    ranked = pagerank(spark.createDataFrame(pairs, "record int, author_name string"))
    assert shuffled(ranked) < 10 * len(pairs)
    check(ranked.collect(), solved(pairs))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_authors_on_the_listed_terms(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    hits = search.search_hits(read_table(spark, tables, "citations"), read_table(spark, tables, "search_terms"))
    pairs = [(tuple(row.record), row.author_name) for row in coauthors.record_names(hits).collect()]
    check(analytics.central_authors(spark, tables).collect(), solved(pairs))
