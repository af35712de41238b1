"""Heading search: bounds, term normalisation, latest record, ties, errors."""

from __future__ import annotations

import datetime as dt

import pytest

from citeframe.operators import search

CIT_DDL = ("source_file string, record_no bigint, PMID struct<_VALUE: bigint, _Version: bigint>, "
           "Article struct<ArticleDate: struct<Day: bigint, Month: bigint, Year: bigint>, "
           "Journal: struct<JournalIssue: struct<PubDate: struct<Day: bigint, MedlineDate: string, "
           "Month: string, Season: string, Year: bigint>>>>, "
           "MeshHeadingList struct<MeshHeading: array<struct<DescriptorName: struct<_UI: string, _VALUE: string>>>>")


def cit(sf, rn, pmid, version, year, month, day, headings):
    return (sf, rn, (pmid, version), ((day, month, year), (((None, None, None, None, None),),)),
            ([((ui, name),) for ui, name in headings],))


@pytest.fixture()
def citations(spark):
    rows = [
        cit("f1", 1, 1, 1, 2013, 1, 1, [("D1", "Alpha"), ("D2", "Beta")]),
        cit("f2", 1, 1, 1, 2014, 6, 1, [("D1", "Alpha")]),          # later record of pmid 1
        cit("f1", 2, 2, 1, 2015, 12, 31, [("D3", "Gamma")]),
        cit("f1", 3, 3, 1, 2016, 1, 1, [("D1", "Alpha")]),          # after the upper bound
        cit("f1", 4, 4, 1, 2012, 12, 31, [("D1", "Alpha")]),        # before the lower bound
        cit("f1", 5, 5, 1, 2014, 2, 30, [("D1", "Alpha")]),         # impossible date
        cit("f1", 6, 6, 2, 2014, 3, 3, [("D2", "Beta"), ("D3", "gamma")]),
        cit("f1", 6, 6, 2, 2014, 3, 3, [("D2", "Beta"), ("D3", "gamma")]),  # landing copy
    ]
    return spark.createDataFrame(rows, CIT_DDL)


@pytest.fixture()
def terms(spark):
    return spark.createDataFrame([("ALPHA",), (" beta ",), ("d3",), ("alpha",), ("NONE",)], "term string")


def test_mesh_search(citations, terms):
    got = {(r.pmid, r.version): (r.publish_date, r.matched_terms)
           for r in search.mesh_search(citations, terms, "2013", "2015").collect()}
    assert got == {(1, 1): (dt.date(2014, 6, 1), 1), (2, 1): (dt.date(2015, 12, 31), 1),
                   (6, 2): (dt.date(2014, 3, 3), 2)}


def test_day_bounds_and_count(citations, terms):
    got = search.mesh_search(citations, terms, "2013/01/02", "2015/12/30").collect()
    assert {(r.pmid, r.version) for r in got} == {(1, 1), (6, 2)}
    assert search.mesh_search_count(citations, terms, "2013", "2015").first().n_citations == 3


def test_top_k_orders_by_score_then_id(citations, terms):
    got = [(r.rank, r.pmid, r.score) for r in search.search_top_k(citations, terms, "2013", "2015", 2).collect()]
    assert got == [(1, 6, 2), (2, 1, 1)]


def test_recent_window(citations, terms):
    got = search.search_recent(citations, terms, dt.date(2015, 12, 31), 30).collect()
    assert [(r.pmid, r.publish_date) for r in got] == [(2, dt.date(2015, 12, 31))]


def test_empty_terms_is_an_error(spark, citations):
    with pytest.raises(ValueError):
        search.mesh_search(citations, spark.createDataFrame([(" ",)], "term string"), "2013", "2015")


def test_bad_bound_is_an_error():
    with pytest.raises(ValueError):
        search.date_bound("13/2015", upper=False)


def test_join_path_matches_in_row_path(citations, terms, monkeypatch):
    def run():
        found = search.mesh_search(citations, terms, "2013", "2015").collect()
        per_year = search.citations_per_term_year(citations, terms).collect()
        hits = search.search_hits(citations, terms, "2013", "2015").select("source_file", "record_no")
        return sorted(map(tuple, found)), sorted(map(tuple, per_year)), sorted(map(tuple, hits.collect()))

    in_row = run()
    monkeypatch.setattr(search, "IN_ROW_TERM_LIMIT", 0)
    assert run() == in_row
