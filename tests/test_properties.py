"""Properties that must hold whatever the data: schema choice does not change
the author table, flatten routes agree, and the author table plan is narrow."""

from __future__ import annotations

from pyspark.sql import functions as F

from citeframe.operators import keywords, projections
from citeframe.operators.authors import author_table
from citeframe.schemas import mini_citation_schema, prune_schema, simple_citation_schema
from citeframe.sources import xml_records
from citeframe.sources.tables import land, read_table
from tests.conftest import assert_same_rows

AUTHOR_PATHS = (
    "PMID._VALUE", "PMID._Version", "Article.ArticleDate", "Article.ArticleTitle",
    "Article.AuthorList.Author.AffiliationInfo.Affiliation", "Article.AuthorList.Author.ForeName",
    "Article.AuthorList.Author.Identifier", "Article.AuthorList.Author.Initials",
    "Article.AuthorList.Author.LastName", "Article.AuthorList.Author.Suffix",
    "Article.Journal.ISSN", "Article.Journal.JournalIssue.PubDate", "Article.Journal.Title",
    "KeywordList.Keyword._VALUE", "MedlineJournalInfo.Country",
    "MeshHeadingList.MeshHeading.DescriptorName._UI",
)


def test_every_schema_gives_the_same_author_table(spark, small_dir, tmp_path):
    recs = read_table(spark, small_dir, "citation_records")
    tables = []
    for name, schema in (("mini", mini_citation_schema()), ("simple", simple_citation_schema()),
                         ("pruned", prune_schema(mini_citation_schema(), AUTHOR_PATHS))):
        parsed = land(xml_records.parse_records(recs, schema), str(tmp_path / name))
        tables.append(author_table(xml_records.well_formed(parsed), collapse_copies=False).collect())
    assert tables[0]
    assert_same_rows(tables[1], tables[0])
    assert_same_rows(tables[2], tables[0])


def test_flatten_routes_agree_on_single_record_ids(spark, odd_dir):
    cit = read_table(spark, odd_dir, "citations")
    single = cit.groupBy(F.col("PMID._VALUE").alias("pmid")) \
        .agg(F.count_distinct("source_file", "record_no").alias("n")).where("n = 1")
    per_record = projections.keyword_values(cit).join(
        cit.select("source_file", "record_no", F.col("PMID._VALUE").alias("pmid")).distinct(),
        ["source_file", "record_no"]).join(single, "pmid")
    in_row = {r.pmid: [k for k in r.keywords if k is not None] or None if r.keywords is not None else None
              for r in per_record.collect()}
    by_key = {r.pmid: r.keywords for r in keywords.flatten_by_key(cit).join(single, "pmid").collect()}
    assert in_row == by_key


def test_author_table_moves_only_rows_of_files_with_copies(spark, odd_dir):
    citations = read_table(spark, odd_dir, "citations")
    plan = author_table(citations)._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "EvalPython" not in plan
    shuffles = [line for line in plan.split("\n") if "Exchange" in line]
    assert len(shuffles) == 1 and "hashpartitioning(source_file" in shuffles[0]
    once = author_table(citations.dropDuplicates(["source_file", "record_no"]).checkpoint())
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" in plan and "Exchange" not in plan


def _read_schemas(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(line for line in plan.split("\n") if "ReadSchema" in line)


def test_scans_read_only_the_fields_a_job_needs(spark, small_dir):
    from citeframe.plans import analytics, citation_reports
    search_scan = _read_schemas(analytics.mesh_search(spark, small_dir))
    assert "MeshHeading" in search_scan
    assert "AbstractText" not in search_scan and "AuthorList" not in search_scan
    ids_scan = _read_schemas(citation_reports.composite_id(spark, small_dir))
    assert "ISSN" in ids_scan
    assert "KeywordList" not in ids_scan and "MeshHeadingList" not in ids_scan
