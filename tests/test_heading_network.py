"""Heading pairs, hidden links and related citations against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from citeframe.plans import analytics
from citeframe.sources.tables import read_table
from tests.conftest import assert_same_rows


def carried_headings(spark, tables):
    carried = defaultdict(set)
    for row in read_table(spark, tables, "citations").select("PMID", "MeshHeadingList").collect():
        for heading in (row.MeshHeadingList and row.MeshHeadingList.MeshHeading) or []:
            ui = heading and heading.DescriptorName and heading.DescriptorName._UI
            if ui is not None and row.PMID._VALUE is not None and row.PMID._Version is not None:
                carried[row.PMID._VALUE, row.PMID._Version].add(ui)
    return carried


def counted(carried):
    single = Counter(ui for headings in carried.values() for ui in headings)
    return single, Counter(pair for headings in carried.values() for pair in combinations(sorted(headings), 2))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cooccurrence_equals_counting(spark, data_root, folder):
    carried = carried_headings(spark, f"{data_root}/{folder}")
    single, both = counted(carried)
    total = len(carried)

    def chi(n11, na, nb):
        if total in (na, nb):
            return None
        cells = [(n11, na * nb), (na - n11, na * (total - nb)), (nb - n11, (total - na) * nb),
                 (total - na - nb + n11, (total - na) * (total - nb))]
        return sum((seen - product / total) ** 2 / (product / total) for seen, product in cells)
    found = {(r.heading_a, r.heading_b): r for r in analytics.heading_cooccurrence(spark, f"{data_root}/{folder}").collect()}
    assert found.keys() == both.keys()
    for (a, b), n in both.items():
        row = found[a, b]
        assert (row.n_a, row.n_b, row.n_both) == (single[a], single[b], n)
        assert row.lift == pytest.approx(n * total / single[a] / single[b])
        assert row.chi_squared == (None if chi(n, single[a], single[b]) is None else
                                   pytest.approx(chi(n, single[a], single[b]), abs=1e-9))


def citations_with(spark, headings):
    """Citations made up for the tests, from one list of heading ids each."""
    rows = [((at, 1), ([(( ui,),) for ui in given],)) for at, given in enumerate(headings)]
    return spark.createDataFrame(rows, "PMID struct<_VALUE: bigint, _Version: bigint>, MeshHeadingList struct<"
                                 "MeshHeading: array<struct<DescriptorName: struct<_UI: string>>>>")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hidden_links_equal_a_search_of_the_graph(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    carried = carried_headings(spark, tables)
    single, both = counted(carried)
    linked, met = defaultdict(set), defaultdict(set)
    for (a, b), n in both.items():
        for x, y in ((a, b), (b, a)):
            met[x].add(y)
            if n * len(carried) > single[a] * single[b]:
                linked[x].add(y)
    names = {r.descriptor_ui: r.descriptor_name for r in read_table(spark, tables, "mesh_descriptors").collect()}
    terms = {r.term.strip().lower() for r in read_table(spark, tables, "search_terms").collect()}
    expected = []
    for start in (ui for ui, name in names.items() if ui.lower() in terms or name.lower() in terms):
        ways = Counter(target for middle in linked[start] for target in linked[middle] if target != start)
        expected += [(start, names[start], target, names.get(target), n) for target, n in ways.items()
                     if target not in met[start]]
    assert expected
    assert_same_rows(analytics.hidden_heading_links(spark, tables).collect(), expected)


def test_related_citations_are_close_to_exact_lists(spark, data_root):
    tables = f"{data_root}/sf0.01"
    carried = carried_headings(spark, tables)
    single, _ = counted(carried)
    weight = {ui: math.log(len(carried) / n) for ui, n in single.items()}

    def similarity(a, b):
        either = sum(weight[ui] for ui in a | b)
        return sum(weight[ui] for ui in a & b) / either if either else 0.0
    found = defaultdict(list)
    for row in analytics.related_citations(spark, tables).collect():
        found[row.pmid, row.version].append((row.rank, (row.related_pmid, row.related_version), row.similarity))
    good, some = 0, 0
    for key, headings in carried.items():
        exact = sorted((s for other, theirs in carried.items() if other != key and (s := similarity(headings, theirs)) > 0),
                       reverse=True)[:20]
        given = sorted(found.get(key, []))
        assert [rank for rank, *_ in given] == list(range(1, len(given) + 1))
        assert len({other for _, other, _ in given} - {key}) == len(given)
        assert all(s == pytest.approx(similarity(headings, carried[other])) for _, other, s in given)
        some += bool(exact)
        good += bool(exact) and len(given) == len(exact) and all(s >= 0.9 * e for (*_, s), e in zip(given, exact))
    assert good >= 0.99 * some
