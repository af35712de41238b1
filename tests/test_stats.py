"""Statistics: approximations within their stated bounds, components against
a brute-force union-find, and profiles of awkward columns."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from citeframe.operators import coauthors, stats
from citeframe.operators.projections import publication_years
from citeframe.sources.tables import read_table


def test_distinct_authors_within_bound(spark, data_root):
    cit = read_table(spark, f"{data_root}/sf0.01", "citations")
    names = stats.author_names(cit)
    exact = {r.issn: r.n for r in names.groupBy("issn").agg(F.count_distinct("author_name").alias("n")).collect()}
    est = {r.issn: r.est_authors for r in stats.approx_distinct_authors(cit).collect()}
    assert set(est) == set(exact)
    for issn, n in exact.items():
        assert abs(est[issn] - n) <= (2 if n < 40 else 0.05 * n), (issn, n, est[issn])


def test_year_quantiles_within_rank_error(spark, data_root):
    cit = read_table(spark, f"{data_root}/sf0.01", "citations")
    years = collections.defaultdict(list)
    issn = {(r.source_file, r.record_no): r.issn for r in cit.select(
        "source_file", "record_no", F.col("Article.Journal.ISSN._VALUE").alias("issn")).collect()}
    for r in publication_years(cit).collect():
        if r.year is not None:
            years[issn[(r.source_file, r.record_no)]].append(r.year)
    for r in stats.year_quantiles(cit).collect():
        values = sorted(years[r.issn])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.year_at_p]
        assert ranks, (r.issn, r.year_at_p)
        assert min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1, (r.issn, r.p, r.year_at_p)


def _components(memberships):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_record = collections.defaultdict(list)
    for record, name in memberships:
        by_record[record].append(name)
        find(name)
    for names in by_record.values():
        for other in names[1:]:
            a, b = find(names[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for name in parent:
        groups[find(name)].append(name)
    return {name: (min(g), len(g)) for g in groups.values() for name in g}


def test_components_match_union_find(spark, odd_dir):
    cit = read_table(spark, odd_dir, "citations")
    pairs = [((r.source_file, r.record_no), r.author_name) for r in stats.author_names(cit).collect()]
    expected = _components(pairs)
    got = {r.author_name: (r.component, r.component_size)
           for r in coauthors.coauthor_components(cit).collect()}
    assert got == expected


def test_components_chain_and_singletons(spark):
    memberships = spark.createDataFrame(
        [("r1", "A"), ("r1", "B"), ("r2", "B"), ("r2", "C"), ("r3", "C"), ("r3", "D"),
         ("r4", "E"), ("r5", "F"), ("r5", "A")], "record string, author_name string")
    got = {r.author_name: (r.component, r.component_size)
           for r in coauthors.coauthor_groups(memberships).collect()}
    assert got == {n: ("A", 5) for n in "ABCDF"} | {"E": ("E", 1)}


def test_profile_handles_empty_and_null_columns(spark):
    df = spark.createDataFrame([("a", None), ("bb", None), ("a", None), ("", None)], "x string, y string")
    got = {r.column_name: tuple(r)[1:] for r in stats.profile_columns(df).collect()}
    assert got["x"] == (4, 0, 3, "", "bb", 0, 2)
    assert got["y"] == (0, 4, 0, None, None, None, None)


def test_approximate_profile_agrees_with_exact(spark, odd_dir):
    from citeframe.operators.authors import AUTHOR_COLUMNS, author_table
    table = author_table(read_table(spark, odd_dir, "citations"))
    exact = {r.column_name: r for r in stats.profile_columns(table, list(AUTHOR_COLUMNS)).collect()}
    approx = {r.column_name: r for r in stats.profile_columns_approx(table, list(AUTHOR_COLUMNS)).collect()}
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        assert (a.non_null, a.nulls, a.min_value, a.max_value, a.min_length, a.max_length) == (
            e.non_null, e.nulls, e.min_value, e.max_value, e.min_length, e.max_length)
        assert abs(a.distinct - e.distinct) <= max(2, 0.05 * e.distinct)
