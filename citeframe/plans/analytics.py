"""Statistics, search, graph and model jobs over the baseline citations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from citeframe.operators import (
    authors, bursts, coauthors, evidence, heading_network, indexing, mentions, projections, search, stats,
)
from citeframe.operators.central_authors import pagerank
from citeframe.operators.identities import author_identities as identify_authors
from citeframe.plans.trial_reports import trials_table
from citeframe.sources.tables import read_table

# Defaults: inclusive search bounds, the recent-search day and window, the top-k
# size and the text-search year range.
SEARCH_START, SEARCH_END = "2013", "2015"
RECENT_AS_OF = dt.date(2026, 6, 30)
RECENT_DAYS = 1095
TOP_K = 20
TEXT_SEARCH_YEARS = (2016, 2018)


def _citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "citations")


def _terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_terms").select("term")


def year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest publication year, and record count, of each baseline file."""
    return stats.year_range(_citations(spark, tables_dir))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows as stored, distinct records and author-table rows: the reader comparison check."""
    return stats.row_count(_citations(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts, distinct values, extremes and lengths of every author-table column."""
    return stats.profile_author_table(authors.author_table(_citations(spark, tables_dir)))


def lookup_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each issue-month text with its two-digit month code and the records holding it."""
    return stats.month_lookup(_citations(spark, tables_dir))


def journal_author_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per journal: citations, records, author rows and title, over a skewed journal distribution."""
    return stats.journal_author_counts(_citations(spark, tables_dir))


def author_citation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author name: distinct citations and records, first and last year."""
    return stats.author_citation_counts(_citations(spark, tables_dir))


def heading_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct citations per heading and publication year, with the heading's preferred name."""
    return stats.heading_trends(_citations(spark, tables_dir),
                                read_table(spark, tables_dir, "mesh_descriptors"))


def affiliation_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affiliation entries and distinct citations per affiliation country."""
    return stats.affiliation_countries(_citations(spark, tables_dir))


def term_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed term: distinct citations with it as a heading and distinct
    trials with it as an intervention."""
    return evidence.term_evidence(_citations(spark, tables_dir), trials_table(spark, tables_dir),
                                  read_table(spark, tables_dir, "search_terms"))


def vocabulary_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headings whose names or synonyms occur in titles and abstracts, and whether the
    record carries them: finds citations that nobody has indexed."""
    return mentions.vocabulary_mentions(_citations(spark, tables_dir),
                                        read_table(spark, tables_dir, "mesh_descriptors"))


def trial_prior_literature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trial, the literature on its interventions published before it started."""
    return evidence.prior_literature(trials_table(spark, tables_dir), _citations(spark, tables_dir))


def heading_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headings carried together, with lift and chi-squared against chance."""
    return heading_network.heading_cooccurrence(_citations(spark, tables_dir))


def hidden_heading_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headings never cited with a searched heading, yet linked to it through others."""
    return heading_network.hidden_links(_citations(spark, tables_dir), _terms(spark, tables_dir),
                                        read_table(spark, tables_dir, "mesh_descriptors"))


def related_citations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` citations closest in subject to every citation."""
    return heading_network.related_citations(_citations(spark, tables_dir), k)


def heading_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of years in which a heading was far more frequent than it usually is."""
    return bursts.heading_bursts(_citations(spark, tables_dir), read_table(spark, tables_dir, "mesh_descriptors"))


def approx_distinct_authors_by_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct author names per journal (HyperLogLog++, 1% relative error)."""
    return stats.approx_distinct_authors(_citations(spark, tables_dir))


def approx_top_headings(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` headings found in the most records, with their record counts."""
    return stats.top_headings(_citations(spark, tables_dir), k)


def approx_year_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deciles and quartiles of publication year per journal from a percentile sketch."""
    return stats.year_quantiles(_citations(spark, tables_dir))


def coauthor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of author names linked by appearing in one record."""
    return coauthors.coauthor_components(_citations(spark, tables_dir))


def central_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every author of the literature on the listed terms, scored by their standing in its
    co-author network."""
    hits = search.search_hits(_citations(spark, tables_dir), _terms(spark, tables_dir))
    return pagerank(coauthors.record_names(hits))


def author_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A person id for every author entry, from names, places, senior authors and identifiers."""
    return identify_authors(_citations(spark, tables_dir))


def mesh_indexing_model(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Train the heading ranker and suggest ``k`` headings for every held-out citation."""
    return indexing.mesh_indexing(_citations(spark, tables_dir),
                                  read_table(spark, tables_dir, "mesh_descriptors"), k)


def mesh_search(spark: SparkSession, tables_dir: str, start: str = SEARCH_START,
                end: str = SEARCH_END) -> DataFrame:
    """Citations carrying any listed heading term, dated within the bounds, with matched-term counts."""
    return search.mesh_search(_citations(spark, tables_dir), _terms(spark, tables_dir), start, end)


def mesh_search_count(spark: SparkSession, tables_dir: str, start: str = SEARCH_START,
                      end: str = SEARCH_END) -> DataFrame:
    """Number of citations the heading search finds."""
    return search.mesh_search_count(_citations(spark, tables_dir), _terms(spark, tables_dir),
                                    start, end)


def search_recent(spark: SparkSession, tables_dir: str, as_of: dt.date = RECENT_AS_OF,
                  n_days: int = RECENT_DAYS) -> DataFrame:
    """Heading search limited to the ``n_days`` up to and including ``as_of``."""
    return search.search_recent(_citations(spark, tables_dir), _terms(spark, tables_dir),
                                as_of, n_days)


def search_top_k(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` best heading-search citations by matched terms, then pmid and version."""
    return search.search_top_k(_citations(spark, tables_dir), _terms(spark, tables_dir),
                               SEARCH_START, SEARCH_END, k)


def search_to_authors(spark: SparkSession, tables_dir: str, start: str = SEARCH_START,
                      end: str = SEARCH_END) -> DataFrame:
    """Citations found by a heading search, flattened to author rows."""
    hits = search.search_hits(_citations(spark, tables_dir), _terms(spark, tables_dir), start, end)
    return authors.author_table(hits)


def citations_per_term_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct citations per listed term and publication year: each term's yearly trend."""
    return search.citations_per_term_year(_citations(spark, tables_dir), _terms(spark, tables_dir))


def mesh_heading_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each heading id resolved to the vocabulary's preferred name and tree position."""
    return search.mesh_heading_names(_citations(spark, tables_dir),
                                     read_table(spark, tables_dir, "mesh_descriptors"))


def text_search(spark: SparkSession, tables_dir: str, words: Sequence[str],
                years: tuple[int, int] = TEXT_SEARCH_YEARS) -> DataFrame:
    """Records holding every word in title, abstract, keywords or heading names, within the years."""
    return search.text_search(_citations(spark, tables_dir), words, years[0], years[1])


def fetch_by_id(spark: SparkSession, tables_dir: str, ids: DataFrame) -> DataFrame:
    """Full records for the citation ids in ``ids`` (a one-column frame)."""
    return projections.fetch_by_id(_citations(spark, tables_dir), ids)
