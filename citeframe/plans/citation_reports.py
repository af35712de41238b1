"""Jobs over the parsed baseline citations (``citations`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeframe.operators import authors, keywords, projections
from citeframe.sources.tables import read_table

# Start year used when none is given.
DEFAULT_START_YEAR = 2000


def _citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "citations")


def normalize_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen-column author table: one row per author of each citation."""
    return authors.author_table(_citations(spark, tables_dir))


def filter_start_year(spark: SparkSession, tables_dir: str,
                      start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Author rows published in or after ``start_year``."""
    return authors.filter_start_year(normalize_citations(spark, tables_dir), start_year)


def explode_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-null author with position and name parts."""
    return authors.explode_authors(_citations(spark, tables_dir))


def str_cat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's identifier as ``source_value``, tolerating missing parts."""
    return authors.author_identifiers(_citations(spark, tables_dir))


def authors_without_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author entries without a last name: collective authors or damaged entries."""
    return authors.authors_without_name(_citations(spark, tables_dir))


def explode_investigators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-null investigator with name parts and affiliation."""
    return authors.explode_investigators(_citations(spark, tables_dir))


def explode_keep_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per keyword list, keeping one null row for a record without lists."""
    return keywords.explode_keep_null(_citations(spark, tables_dir))


def array_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's keyword values flattened across its keyword lists."""
    return projections.keyword_values(_citations(spark, tables_dir))


def array_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's descriptor ids pipe-joined in document order."""
    return projections.mesh_headings(_citations(spark, tables_dir))


def flatten_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keywords of all records of a PMID merged into one array, in record order."""
    return keywords.flatten_by_key(_citations(spark, tables_dir))


def regroup_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploded keyword rows regrouped per (pmid, version) in their original order."""
    return keywords.regroup_collect(_citations(spark, tables_dir))


def join_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with its PMID's pipe-joined keywords attached by a left join."""
    return keywords.join_by_key(_citations(spark, tables_dir))


def to_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword with its non-ASCII characters deleted."""
    return keywords.ascii_keywords(_citations(spark, tables_dir))


def abstract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's abstract sections pipe-joined, text kept exactly."""
    return projections.abstract_text(_citations(spark, tables_dir))


def grants_and_chemicals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's grant numbers and substance ids, pipe-joined."""
    return projections.grants_and_chemicals(_citations(spark, tables_dir))


def nested_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested citation fields selected by dotted path into flat typed columns."""
    return projections.nested_project(_citations(spark, tables_dir))


def array_path_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's descriptor ids and names as parallel arrays."""
    return projections.array_path_project(_citations(spark, tables_dir))


def filter_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with an author list, with their number of non-null authors."""
    return projections.filter_present(_citations(spark, tables_dir))


def filter_has_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records carrying keywords or headings, with which of the two they carry."""
    return projections.filter_has_topics(_citations(spark, tables_dir))


def composite_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's ``pmid_version`` and ``issntype_issn`` keys."""
    return projections.composite_ids(_citations(spark, tables_dir))


def date_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's electronic article date as ``yyyy-MM-dd`` text."""
    return projections.article_dates(_citations(spark, tables_dir))


def date_pub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's issue date as ``yyyy-MM-dd`` text."""
    return projections.issue_dates(_citations(spark, tables_dir))


def date_medline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The start date of each free-text issue date."""
    return projections.medline_dates(_citations(spark, tables_dir))


def date_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's best publication date."""
    return projections.best_dates(_citations(spark, tables_dir))


def publication_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's publication year."""
    return projections.publication_years(_citations(spark, tables_dir))


def str_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's best publication date as text and as a timestamp (null when impossible)."""
    return projections.publish_timestamps(_citations(spark, tables_dir))
