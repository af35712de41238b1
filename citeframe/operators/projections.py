"""One-row-per-record views of a citation: projections, array paths, dates.

Each function drops landing copies without moving rows, selects only the
fields it needs (so the Parquet scan reads only those nested columns) and
computes its columns with built-in expressions: a narrow chain with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeframe.functions.arrays import array_size, composite_id, flatten_field, join_values
from citeframe.functions.dates import (
    article_date, best_publish_date, issue_date, medline_date, parse_date, parse_timestamp,
    publication_year,
)
from citeframe.operators.records import broadcast_if_small, drop_landing_copies

_KEY = ("source_file", "record_no")


def _pmid():
    return F.col("PMID._VALUE")


def _article():
    return F.col("Article")


def _pub_date():
    return F.col("Article.Journal.JournalIssue.PubDate")


def per_record(citations: DataFrame, *cols: Column) -> DataFrame:
    """``source_file, record_no`` plus ``cols``, one row per record."""
    return drop_landing_copies(citations).select(*_KEY, *cols)


def keyword_values(citations: DataFrame) -> DataFrame:
    """All keyword values of each record in document order (null entries kept)."""
    return per_record(citations, flatten_field(F.col("KeywordList"), "Keyword", "_VALUE")
                      .alias("keywords"))


def mesh_headings(citations: DataFrame) -> DataFrame:
    """Descriptor ids of each record pipe-joined in document order."""
    return per_record(citations, join_values(F.col("MeshHeadingList.MeshHeading.DescriptorName._UI"))
                      .alias("mesh_headings"))


def abstract_text(citations: DataFrame) -> DataFrame:
    """Abstract sections of each record pipe-joined, text kept exactly."""
    return per_record(citations, _pmid().alias("pmid"),
                      join_values(F.col("Article.Abstract.AbstractText._VALUE")).alias("abstract"))


def grants_and_chemicals(citations: DataFrame) -> DataFrame:
    """Grant numbers and substance identifiers of each record, pipe-joined."""
    return per_record(
        citations, _pmid().alias("pmid"),
        join_values(F.col("Article.GrantList.Grant.GrantID")).alias("grant_ids"),
        join_values(F.col("ChemicalList.Chemical.NameOfSubstance._UI")).alias("chemicals"))


def nested_project(citations: DataFrame) -> DataFrame:
    """Flat typed columns selected by dotted path; a null anywhere on a path gives null."""
    return per_record(
        citations,
        _pmid().alias("pmid"), F.col("PMID._Version").alias("version"),
        F.col("Article.ArticleTitle").alias("article_title"),
        F.col("Article.Journal.Title").alias("journal_title"),
        F.col("Article.Journal.ISSN._VALUE").alias("issn"),
        F.col("MedlineJournalInfo.Country").alias("country"),
        _pub_date()["Year"].try_cast("int").alias("pub_year"),
        F.col("Article.ArticleDate.Month").try_cast("int").alias("article_month"))


def array_path_project(citations: DataFrame) -> DataFrame:
    """Descriptor ids and names of each record, following a path through the
    heading array; both arrays have one entry per heading, null for a null one."""
    return per_record(
        citations,
        F.col("MeshHeadingList.MeshHeading.DescriptorName._UI").alias("descriptor_uis"),
        F.col("MeshHeadingList.MeshHeading.DescriptorName._VALUE").alias("descriptor_names"))


def filter_present(citations: DataFrame) -> DataFrame:
    """Records that have an author list, with their number of non-null authors."""
    authors = F.col("Article.AuthorList.Author")
    n_authors = F.coalesce(array_size(F.filter(authors, lambda a: a.isNotNull())), F.lit(0))
    return per_record(citations.where(F.col("Article.AuthorList").isNotNull()),
                      _pmid().alias("pmid"), n_authors.cast("int").alias("n_authors"))


def filter_has_topics(citations: DataFrame) -> DataFrame:
    """Records that carry keywords or subject headings (empty lists count)."""
    has_kw = F.col("KeywordList").isNotNull()
    has_mh = F.col("MeshHeadingList").isNotNull()
    return per_record(citations.where(has_kw | has_mh), _pmid().alias("pmid"),
                      has_kw.alias("has_keywords"), has_mh.alias("has_headings"))


def composite_ids(citations: DataFrame) -> DataFrame:
    """``pmid_version`` and ``issntype_issn`` keys of each record."""
    issn = F.col("Article.Journal.ISSN")
    return per_record(citations,
                      composite_id(_pmid(), F.col("PMID._Version")).alias("pmid_id"),
                      composite_id(issn["_IssnType"], issn["_VALUE"]).alias("issn_id"))


def article_dates(citations: DataFrame) -> DataFrame:
    """Each record's electronic article date as ``yyyy-MM-dd`` text."""
    return per_record(citations, article_date(F.col("Article.ArticleDate")).alias("article_date"))


def issue_dates(citations: DataFrame) -> DataFrame:
    """Each record's issue date (year, month or season, day) as ``yyyy-MM-dd`` text."""
    return per_record(citations, issue_date(_pub_date()).alias("pub_date"))


def medline_dates(citations: DataFrame) -> DataFrame:
    """Start dates of the free-text issue dates, for records that have one."""
    text = _pub_date()["MedlineDate"]
    return per_record(citations.where(text.isNotNull()), text.alias("medline_text"),
                      medline_date(text).alias("medline_date"))


def best_dates(citations: DataFrame) -> DataFrame:
    """Each record's best publication date: article date, else issue date, else free-text date."""
    return per_record(citations, _pmid().alias("pmid"),
                      best_publish_date(_article()).alias("publish_date"))


def publication_years(citations: DataFrame) -> DataFrame:
    """Each record's publication year as an integer (null when none)."""
    return per_record(citations, _pmid().alias("pmid"), publication_year(_article()).alias("year"))


def publish_timestamps(citations: DataFrame) -> DataFrame:
    """Best publication date as text and as a timestamp (null when impossible)."""
    text = best_publish_date(_article())
    return per_record(citations, text.alias("publish_date")) \
        .withColumn("publish_ts", parse_timestamp(F.col("publish_date")))


def record_dates(citations: DataFrame) -> DataFrame:
    """Per record: pmid, version, the best date as a calendar date, and the year."""
    return citations.select(
        *_KEY, _pmid().alias("pmid"), F.col("PMID._Version").alias("version"),
        parse_date(best_publish_date(_article())).alias("publish_date"),
        publication_year(_article()).alias("year"))


def fetch_by_id(citations: DataFrame, ids: DataFrame) -> DataFrame:
    """Full records whose PMID is in ``ids`` (a one-column frame of ids), all versions.

    A left-semi join, so an id listed twice adds nothing; the id list is
    broadcast only after its size is checked.
    """
    wanted = broadcast_if_small(ids.select(F.col(ids.columns[0]).alias("_id")).distinct())
    rows = drop_landing_copies(citations).select(
        *_KEY, _pmid().alias("pmid"), F.col("PMID._Version").alias("version"),
        F.col("Article.ArticleTitle").alias("article_title"),
        F.col("Article.Journal.Title").alias("journal_title"))
    return rows.join(wanted, rows["pmid"] == wanted["_id"], "left_semi")
