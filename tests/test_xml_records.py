"""Parsing raw citation records: golden values, dirty records, quarantine,
pruned reads, file reads, and a brute-force check with the standard library."""

from __future__ import annotations

import datetime as dt
import gzip
import re
import xml.etree.ElementTree as ET

import pytest

from citeframe.operators.authors import AUTHOR_COLUMNS, author_table
from citeframe.sources import xml_files, xml_records
from citeframe.sources.tables import land, read_table
from tests.xml_samples import (
    FOOTER, FULL_CITATION, FULL_CITATION_AUTHORS, FULL_CITATION_SHARED, HEADER, citation,
)

LANDED = dt.datetime(2026, 1, 5, 10, 0, 0)
RECORD_DDL = "source_file string, record_no bigint, landed_at timestamp_ntz, xml string"


def records(spark, xmls, source_file="cit26u00001.xml.gz"):
    rows = [(source_file, i + 1, LANDED, x) for i, x in enumerate(xmls)]
    return spark.createDataFrame(rows, RECORD_DDL)


def parsed(spark, tmp_path, xmls, **kw):
    return land(xml_records.parse_records(records(spark, xmls), **kw), str(tmp_path / "parsed"))


def test_full_citation_flattens_to_one_row_per_author(spark, tmp_path):
    table = author_table(xml_records.well_formed(parsed(spark, tmp_path, [HEADER + FULL_CITATION + FOOTER])))
    assert table.columns == list(AUTHOR_COLUMNS)
    rows = sorted((r.asDict() for r in table.collect()), key=lambda r: r["LastName"] or "")
    expected = [FULL_CITATION_SHARED | author for author in FULL_CITATION_AUTHORS]
    assert [{name: row[name] for name in want} for row, want in zip(rows, expected, strict=True)] == expected


def test_dirty_records_are_confined(spark, tmp_path):
    xmls = [
        HEADER + citation(1, title="Plain &amp; simple"),
        citation(2, title="A <i>marked</i> title with x<sup>2</sup>"),
        citation(3)[:70],  # cut off mid-element
        FOOTER + HEADER + citation(4, title="after a second root"),
        citation(5, year="2004a", extra="",
                 authors='<AuthorList><Author><LastName>Roe</LastName>'
                         '<Identifier Source="A">first</Identifier>'
                         '<Identifier Source="B">second</Identifier></Author></AuthorList>'),
        citation(6, keywords='<KeywordList Owner="NOTNLM"><Keyword MajorTopicYN="N"></Keyword>'
                             '<Keyword MajorTopicYN="N"> Édge </Keyword></KeywordList>') + FOOTER,
    ]
    p = parsed(spark, tmp_path, xmls)
    by_no = {r.record_no: r for r in p.collect()}
    assert by_no[3].problem == "ill_formed" and by_no[3].PMID is None
    assert by_no[5].problem == "bad_value"
    assert {n for n, r in by_no.items() if r.problem is None} == {1, 2, 4, 6}
    assert by_no[1].Article.ArticleTitle == "Plain & simple"
    assert by_no[2].Article.ArticleTitle == "A marked title with x2"
    assert by_no[4].PMID._VALUE == 4
    # A year that is not an integer is null, while the rest of the record stays.
    assert by_no[5].Article.Journal.JournalIssue.PubDate.Year is None
    assert by_no[5].PMID._VALUE == 5
    # A repeated element pinned as a struct keeps the last occurrence.
    assert by_no[5].Article.AuthorList.Author[0].Identifier._VALUE == "second"
    kws = [k._VALUE for k in by_no[6].KeywordList[0].Keyword]
    assert kws == [None, " Édge "]
    quarantine = {(r.record_no, r.reason) for r in xml_records.quarantine(p).collect()}
    assert quarantine == {(3, "ill_formed"), (5, "bad_value")}


def test_landing_copies_collapse(spark, tmp_path):
    recs = records(spark, [citation(1), citation(2)])
    doubled = recs.unionByName(recs)
    p = land(xml_records.parse_records(doubled), str(tmp_path / "p"))
    assert p.count() == 2


def _python_parse(xml: str):
    m = re.search(r"(?s)<MedlineCitation[\s>].*</MedlineCitation>", xml)
    if not m:
        return None
    text = re.sub(r"</?(?:i|b|u|sub|sup)>", "", m.group(0))
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    pmid = root.find("PMID")
    keywords = [[k.text for k in kl.findall("Keyword")] for kl in root.findall("KeywordList")]
    return (int(pmid.text), int(pmid.get("Version")), root.findtext("Article/ArticleTitle"),
            keywords or None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_matches_standard_library(spark, data_root, tmp_path, folder):
    recs = read_table(spark, f"{data_root}/{folder}", "citation_records")
    expected = {}
    for r in recs.collect():
        expected[(r.source_file, r.record_no)] = _python_parse(r.xml)
    p = land(xml_records.parse_records(recs), str(tmp_path / "p"))
    got = {}
    for r in p.collect():
        got[(r.source_file, r.record_no)] = None if r.problem == "ill_formed" else (
            r.PMID._VALUE, r.PMID._Version, r.Article.ArticleTitle,
            [[k._VALUE for k in kl.Keyword] if kl.Keyword else [] for kl in r.KeywordList]
            if r.KeywordList else None)
    assert got == expected


def test_reading_gzip_files_keeps_file_names(spark, tmp_path):
    for n, pmids in ((1, (11, 12)), (2, (21,))):
        body = HEADER + "".join(citation(p) for p in pmids) + FOOTER
        with gzip.open(tmp_path / f"cit26n{n:05d}.xml.gz", "wt", encoding="utf-8") as fh:
            fh.write(body)
    df = xml_files.read_xml_files(spark, str(tmp_path / "cit26n*.xml.gz"))
    got = sorted((r.source_file, r.PMID._VALUE) for r in df.select("source_file", "PMID").collect())
    assert got == [("cit26n00001.xml.gz", 11), ("cit26n00001.xml.gz", 12), ("cit26n00002.xml.gz", 21)]


def test_author_table_plan_is_narrow_and_jvm_only(spark, small_dir, tmp_path):
    p = land(xml_records.parse_records(read_table(spark, small_dir, "citation_records")),
             str(tmp_path / "p"))
    plan = author_table(xml_records.well_formed(p), collapse_copies=False)._jdf \
        .queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def _write_files(records_rows, folder, compress):
    by_file = {}
    for r in sorted(records_rows, key=lambda r: (r.source_file, r.record_no)):
        by_file.setdefault(r.source_file, []).append(r.xml)
    for name, parts in by_file.items():
        text = "".join(parts)
        if compress:
            with gzip.open(folder / name, "wt", encoding="utf-8") as fh:
                fh.write(text)
        else:
            (folder / name.replace(".gz", "")).write_text(text, encoding="utf-8")
    return by_file


@pytest.mark.parametrize("compress", [True, False])
def test_file_record_reader_round_trip(spark, small_dir, tmp_path, compress):
    recs = read_table(spark, small_dir, "citation_records").select("source_file", "record_no", "xml").distinct()
    rows = recs.collect()
    folder = tmp_path / "files"
    folder.mkdir()
    _write_files(rows, folder, compress)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        cut = xml_files.read_xml_file_records(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {(r.source_file.replace(".gz", ""), r.record_no): _python_parse(r.xml) for r in cut}
    want = {(r.source_file.replace(".gz", ""), r.record_no): _python_parse(r.xml) for r in rows}
    assert got == want


def test_file_record_reader_confines_damage(spark, tmp_path):
    text = HEADER + citation(1) + citation(2)[:80] + "\n" + citation(3) + FOOTER + HEADER + citation(4) + FOOTER
    (tmp_path / "cit26u00009.xml").write_text(text, encoding="utf-8")
    cut = xml_files.read_xml_file_records(spark, str(tmp_path / "cit26u00009.xml"))
    p = land(xml_records.parse_records(cut), str(tmp_path / "p"))
    got = sorted((r.record_no, r.problem, r.PMID._VALUE if r.PMID else None) for r in p.collect())
    assert got == [(1, None, 1), (2, "ill_formed", None), (3, None, 3), (4, None, 4)]


def test_whole_file_reader_stops_on_a_damaged_file(spark, tmp_path):
    # A record cut off mid-element, made up for the test.
    (tmp_path / "cit26n00003.xml").write_text(HEADER + citation(1) + citation(2)[:70] + citation(3) + FOOTER,
                                              encoding="utf-8")
    with pytest.raises(Exception):
        xml_files.read_xml_files(spark, str(tmp_path / "cit26n00003.xml")).collect()


def _python_problem(xml: str):
    m = re.search(r"(?s)<MedlineCitation[\s>].*</MedlineCitation>", xml)
    if not m:
        return "ill_formed"
    try:
        root = ET.fromstring(re.sub(r"</?(?:i|b|u|sub|sup)>", "", m.group(0)))
    except ET.ParseError:
        return "ill_formed"
    leaves = []
    pmid = root.findall("PMID")
    if pmid:
        leaves += [pmid[-1].text, pmid[-1].get("Version")]
    for path in ("Article/ArticleDate", "Article/Journal/JournalIssue/PubDate"):
        found = root.findall(path)
        if found:
            parts = ("Year", "Month", "Day") if path.endswith("ArticleDate") else ("Year", "Day")
            for part in parts:
                leaf = found[-1].findall(part)
                if leaf:
                    leaves.append(leaf[-1].text)
    for text in leaves:
        if text is not None and text.strip() != "" and not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
            return "bad_value"
    return None


def test_blank_numeric_leaf_is_no_value(spark, tmp_path):
    xmls = [citation(1, extra="<ArticleDate><Year>2001</Year><Month> </Month><Day></Day></ArticleDate>"),
            citation(2, extra="<ArticleDate><Year>2001</Year><Month> 7 </Month></ArticleDate>")]
    p = parsed(spark, tmp_path, xmls)
    got = {r.record_no: (r.problem, r.Article.ArticleDate.Month) for r in p.collect()}
    assert got == {1: (None, None), 2: (None, 7)}


def _python_keywords(xml: str):
    m = re.search(r"(?s)<MedlineCitation[\s>].*</MedlineCitation>", xml)
    if not m:
        return None
    try:
        root = ET.fromstring(re.sub(r"</?(?:i|b|u|sub|sup)>", "", m.group(0)))
    except ET.ParseError:
        return None
    lists = root.findall("KeywordList")
    values = [k.text for kl in lists for k in kl.findall("Keyword") if k.text not in (None, "")]
    pmid = root.find("PMID")
    return (int(pmid.text.strip()) if pmid is not None and pmid.text and pmid.text.strip().lstrip("+-").isdigit()
            else None, root.findtext("Article/ArticleTitle"), "|".join(values) if lists else None)
