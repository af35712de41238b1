"""The author table and the other one-row-per-person views of a citation.

The author table has fifteen text columns and one row per (citation record,
author).  It is computed with one narrow chain (filter, project, explode,
project) after collapsing landing copies; per-citation values are computed
once per record, before the explode, not once per author.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeframe.functions.arrays import composite_id, flatten_field, join_values, str_cat
from citeframe.functions.dates import best_publish_date, publication_year_text
from citeframe.operators.records import drop_landing_copies

AUTHOR_COLUMNS = (
    "Year", "PMID", "Journal_ISSN", "Article_Title", "Journal_Title",
    "Journal_Publish_Date", "Journal_Country", "Mesh_Headings", "Keywords",
    "Affiliation", "Author_Identifier", "LastName", "ForeName", "Suffix", "Initials",
)

_CITATION_COLUMNS = AUTHOR_COLUMNS[:9]


def citation_columns(compat: bool = False) -> list[Column]:
    """The nine per-citation columns of the author table, from a nested citation row.

    ``compat=True`` applies the legacy date and year conventions (see
    :mod:`citeframe.functions.dates`)."""
    article = F.col("Article")
    journal = article["Journal"]
    return [
        publication_year_text(article, compat).alias("Year"),
        composite_id(F.col("PMID._VALUE"), F.col("PMID._Version")).alias("PMID"),
        composite_id(journal["ISSN"]["_IssnType"], journal["ISSN"]["_VALUE"]).alias("Journal_ISSN"),
        article["ArticleTitle"].alias("Article_Title"),
        journal["Title"].alias("Journal_Title"),
        best_publish_date(article, compat).alias("Journal_Publish_Date"),
        F.col("MedlineJournalInfo.Country").alias("Journal_Country"),
        join_values(F.col("MeshHeadingList.MeshHeading.DescriptorName._UI")).alias("Mesh_Headings"),
        join_values(flatten_field(F.col("KeywordList"), "Keyword", "_VALUE")).alias("Keywords"),
    ]


def author_columns(author: Column) -> list[Column]:
    """The six per-author columns of the author table."""
    return [
        join_values(author["AffiliationInfo"]["Affiliation"]).alias("Affiliation"),
        str_cat("_", author["Identifier"]["_Source"], author["Identifier"]["_VALUE"])
        .alias("Author_Identifier"),
        author["LastName"].alias("LastName"),
        author["ForeName"].alias("ForeName"),
        author["Suffix"].alias("Suffix"),
        author["Initials"].alias("Initials"),
    ]


def author_table(citations: DataFrame, keep_record_key: bool = False,
                 collapse_copies: bool = True, compat: bool = False) -> DataFrame:
    """Flatten nested citations to the fifteen-column author table.

    Records without an ``AuthorList`` give nothing; otherwise there is one row
    per non-null author, and a collective author keeps a row with null names.
    Distinct records are all kept, even when their content is equal.  With
    ``keep_record_key`` the result starts with ``source_file`` and ``record_no``.
    Only rows of files with landing copies are shuffled, to drop the copies (see
    :func:`~citeframe.operators.records.drop_landing_copies`); callers that already
    hold one row per record can skip that step with ``collapse_copies=False``.
    """
    if collapse_copies:
        citations = drop_landing_copies(citations)
    per_record = citations.where(F.col("Article.AuthorList").isNotNull()).select(
        "source_file", "record_no", *citation_columns(compat),
        F.col("Article.AuthorList.Author").alias("_authors"))
    exploded = per_record.select(
        "source_file", "record_no", *_CITATION_COLUMNS,
        F.explode("_authors").alias("_author")).where(F.col("_author").isNotNull())
    key = ["source_file", "record_no"] if keep_record_key else []
    return exploded.select(*key, *_CITATION_COLUMNS, *author_columns(F.col("_author")))


def author_positions(citations: DataFrame) -> DataFrame:
    """One row per non-null author with its 1-based position (nulls counted)."""
    records = drop_landing_copies(citations).select(
        "source_file", "record_no", F.col("PMID._VALUE").alias("pmid"),
        F.col("Article.AuthorList.Author").alias("_authors"))
    return records.select("source_file", "record_no", "pmid",
                          F.posexplode("_authors").alias("_pos", "_author")) \
        .where(F.col("_author").isNotNull()) \
        .withColumn("author_index", (F.col("_pos") + 1).cast("int")) \
        .drop("_pos")


def explode_authors(citations: DataFrame) -> DataFrame:
    """One row per non-null author with position and name parts."""
    a = F.col("_author")
    return author_positions(citations).select(
        "source_file", "record_no", "pmid", "author_index",
        a["LastName"].alias("last_name"), a["ForeName"].alias("fore_name"),
        a["Initials"].alias("initials"), a["CollectiveName"].alias("collective_name"))


def author_identifiers(citations: DataFrame) -> DataFrame:
    """Each author's identifier as ``source_value``, tolerating missing parts."""
    ident = F.col("_author.Identifier")
    return author_positions(citations).select(
        "source_file", "record_no", "author_index",
        str_cat("_", ident["_Source"], ident["_VALUE"]).alias("author_identifier"))


def authors_without_name(citations: DataFrame) -> DataFrame:
    """Author entries with a null last name: collective authors or damaged entries."""
    a = F.col("_author")
    return author_positions(citations).where(a["LastName"].isNull()).select(
        "source_file", "record_no", "author_index", "pmid",
        a["CollectiveName"].alias("collective_name"))


def explode_investigators(citations: DataFrame) -> DataFrame:
    """One row per non-null investigator; their affiliation is a single struct."""
    records = drop_landing_copies(citations).select(
        "source_file", "record_no", F.col("PMID._VALUE").alias("pmid"),
        F.col("InvestigatorList.Investigator").alias("_people"))
    p = F.col("_person")
    return records.select("source_file", "record_no", "pmid",
                          F.posexplode("_people").alias("_pos", "_person")) \
        .where(p.isNotNull()).select(
            "source_file", "record_no", "pmid",
            (F.col("_pos") + 1).cast("int").alias("investigator_index"),
            p["LastName"].alias("last_name"), p["ForeName"].alias("fore_name"),
            p["Initials"].alias("initials"), p["Suffix"].alias("suffix"),
            p["AffiliationInfo"]["Affiliation"].alias("affiliation"))


def filter_start_year(authors: DataFrame, start_year: int) -> DataFrame:
    """Keep author rows whose ``Year``, read as an integer, is at least ``start_year``.

    The comparison is numeric, so ``'999'`` does not pass ``2000``; a null or
    non-numeric year is dropped.
    """
    return authors.where(F.col("Year").try_cast("int") >= F.lit(start_year))
