"""Counts, profiles and approximate statistics over citations.

All aggregations here are mergeable (partial aggregation runs before the
shuffle), so a journal, file or heading that holds a large share of the rows
is combined map-side instead of being sent to one task.  Exact distinct counts
are planned by Spark as two aggregations (first on group + value, then on the
group), which keeps them skew-safe as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeframe.functions.dates import MONTH_CODES, publication_year
from citeframe.functions.arrays import array_size, lookup, strip_ws
from citeframe.operators.authors import AUTHOR_COLUMNS
from citeframe.operators.records import broadcast_if_small, drop_landing_copies

_KEY = ("source_file", "record_no")


def _issn():
    return F.col("Article.Journal.ISSN._VALUE")


def _n_authors():
    authors = F.col("Article.AuthorList.Author")
    counted = F.coalesce(array_size(F.filter(authors, lambda a: a.isNotNull())), F.lit(0))
    return F.when(F.col("Article.AuthorList").isNotNull(), counted).otherwise(F.lit(0))


def year_range(citations: DataFrame) -> DataFrame:
    """Earliest and latest publication year per file, and its number of records.

    min/max are unaffected by landing copies and the record count is distinct,
    so no copy collapse (and no extra shuffle) is needed.
    """
    return citations.select("source_file", "record_no",
                            publication_year(F.col("Article")).alias("year")) \
        .groupBy("source_file").agg(
            F.min("year").alias("min_year"), F.max("year").alias("max_year"),
            F.count_distinct("record_no").alias("n_records"))


def row_count(citations: DataFrame) -> DataFrame:
    """Rows as stored, distinct records, and author-table rows, in one row."""
    per_record = citations.select(*_KEY, _n_authors().alias("_n")) \
        .groupBy(*_KEY).agg(F.count(F.lit(1)).alias("_copies"), F.max("_n").alias("_n"))
    return per_record.agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_author_rows"))


# Relative standard deviation of the distinct-count sketch.  1% keeps every
# journal's estimate well inside 5% of the exact count; small cardinalities are
# counted almost exactly by the sketch's sparse mode.
DISTINCT_RSD = 0.01


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Profile text columns: counts, distinct values, extremes and lengths.

    The frame is unpivoted to ``(column_name, value)`` and counted per value
    first (map-side combined, so a very common value costs one row per task),
    then summarised per column.  Extremes are in code point order.
    """
    columns = list(columns or df.columns)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_p")).select("_p.*")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    value = F.col("value")
    summary = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(value.isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count(value).cast("bigint").alias("distinct"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"),
        F.min(F.length(value)).cast("int").alias("min_length"),
        F.max(F.length(value)).cast("int").alias("max_length"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(F.broadcast(summary), "column_name", "left").select(
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
        "min_value", "max_value", "min_length", "max_length")


def profile_columns_approx(df: DataFrame, columns: list[str] | None = None,
                           rsd: float = DISTINCT_RSD) -> DataFrame:
    """The same profile with distinct values estimated by HyperLogLog++.

    One aggregation over the frame, no unpivot: every task reduces its rows to
    a few counters and one sketch per column before the single, tiny shuffle,
    so the cost is one scan however skewed the values are.
    """
    columns = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("string")
        aggs += [F.count(v).alias(f"n{i}"), F.count_if(v.isNull()).alias(f"z{i}"),
                 F.approx_count_distinct(v, rsd).alias(f"d{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}"), F.min(F.length(v)).alias(f"ml{i}"),
                 F.max(F.length(v)).alias(f"xl{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("non_null"),
        F.col(f"z{i}").cast("bigint").alias("nulls"), F.col(f"d{i}").cast("bigint").alias("distinct"),
        F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
        F.col(f"ml{i}").cast("int").alias("min_length"), F.col(f"xl{i}").cast("int").alias("max_length"))
        for i, c in enumerate(columns)])
    return one.select(F.inline(rows))


def profile_author_table(authors: DataFrame) -> DataFrame:
    """Profile the fifteen columns of the author table."""
    return profile_columns(authors, list(AUTHOR_COLUMNS))


def month_lookup(citations: DataFrame) -> DataFrame:
    """Each distinct issue-month text, its two-digit code (null if not a month
    abbreviation) and the number of records holding it."""
    month = F.col("Article.Journal.JournalIssue.PubDate.Month")
    return citations.where(month.isNotNull()).select(*_KEY, month.alias("month_text")) \
        .groupBy("month_text").agg(F.count_distinct(*_KEY).alias("n_records")) \
        .select("month_text", lookup(MONTH_CODES, F.col("month_text")).alias("month_code"),
                "n_records")


def journal_author_counts(citations: DataFrame) -> DataFrame:
    """Per journal (ISSN; null is one group): citations, records, author rows and
    the greatest title.

    Copies are dropped without moving rows; the journal aggregation then
    combines map-side, so the journal holding a large share of all citations
    does not land whole in one task.
    """
    records = drop_landing_copies(citations).select(
        *_KEY, _issn().alias("issn"), F.col("Article.Journal.Title").alias("_title"),
        F.struct(F.col("PMID._VALUE").alias("pmid"), F.col("PMID._Version").alias("version"))
        .alias("_citation"), _n_authors().alias("_n"))
    return records.groupBy("issn").agg(
        F.max("_title").alias("journal_title"),
        F.count_distinct("_citation").alias("n_citations"),
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.sum("_n").cast("bigint").alias("n_author_rows"))


def author_names(citations: DataFrame) -> DataFrame:
    """``(source_file, record_no, issn, author_name)`` for every non-null author
    with a last name; the name is ``LastName + ' ' + Initials`` (null initials
    count as empty)."""
    authors = citations.select(*_KEY, _issn().alias("issn"),
                               F.explode("Article.AuthorList.Author").alias("_a"))
    a = F.col("_a")
    return authors.where(a.isNotNull() & a["LastName"].isNotNull()).select(
        *_KEY, "issn",
        F.concat(a["LastName"], F.lit(" "), F.coalesce(a["Initials"], F.lit(""))).alias("author_name"))


def approx_distinct_authors(citations: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct author names per journal with a HyperLogLog++ sketch.

    Sketches are built per task and merged, so the cost is one small sketch
    per journal per task regardless of skew; copies need no collapse because a
    repeated name does not change a distinct count.
    """
    return author_names(citations).groupBy("issn").agg(
        F.approx_count_distinct("author_name", rsd).cast("bigint").alias("est_authors"))


def top_headings(citations: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` descriptors found in the most records, with their record counts.

    Counts are exact: each record's distinct descriptor ids are taken in-row,
    then counted per descriptor with a two-phase distinct count (so a heading
    present in most records is combined map-side); the top ``k`` is a
    take-ordered over the per-descriptor counts.  Exact counts sit inside any
    stated estimation error.  Ties are broken by descriptor id.
    """
    uis = F.array_distinct(F.filter(F.col("MeshHeadingList.MeshHeading.DescriptorName._UI"),
                                    lambda u: u.isNotNull()))
    pairs = citations.select(*_KEY, F.explode(uis).alias("descriptor_ui"))
    counts = pairs.groupBy("descriptor_ui").agg(F.count_distinct(*_KEY).alias("est_records"))
    return counts.orderBy(F.col("est_records").desc(), F.col("descriptor_ui")).limit(k)


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# Accuracy of the percentile sketch: rank error at most n / 1000.
QUANTILE_ACCURACY = 1000


def year_quantiles(citations: DataFrame, probabilities=QUANTILES,
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of publication year per journal.

    One value per record (copies dropped without moving rows), then a
    mergeable percentile sketch per journal.
    """
    years = drop_landing_copies(citations).select(
        *_KEY, _issn().alias("issn"), publication_year(F.col("Article")).alias("year")) \
        .where(F.col("year").isNotNull())
    probs = [float(p) for p in probabilities]
    per_issn = years.groupBy("issn").agg(
        F.percentile_approx("year", probs, accuracy).alias("_q"))
    return per_issn.select("issn", F.posexplode("_q").alias("_i", "year_at_p")).select(
        "issn", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
        F.col("year_at_p").cast("int").alias("year_at_p"))


def author_citation_counts(citations: DataFrame) -> DataFrame:
    """Per author name (``LastName + ' ' + Initials``): distinct citations
    (pmid, version), distinct records, and the first and last publication year.

    Surnames follow a long-tailed distribution, so the distinct counts run as
    two-phase aggregations: a very common name is combined map-side.  Every
    aggregate ignores repeats, so landing copies need no separate step.
    """
    authors = citations.select(
        "source_file", "record_no", _issn().alias("issn"),
        F.struct(F.col("PMID._VALUE").alias("pmid"), F.col("PMID._Version").alias("version"))
        .alias("_citation"),
        publication_year(F.col("Article")).alias("year"),
        F.explode("Article.AuthorList.Author").alias("_a"))
    a = F.col("_a")
    named = authors.where(a.isNotNull() & a["LastName"].isNotNull()).select(
        "source_file", "record_no", "_citation", "year",
        F.concat(a["LastName"], F.lit(" "), F.coalesce(a["Initials"], F.lit(""))).alias("author_name"))
    return named.groupBy("author_name").agg(
        F.count_distinct("_citation").alias("n_citations"),
        F.count_distinct("source_file", "record_no").alias("n_records"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def heading_trends(citations: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Distinct citations (pmid, version) per heading and publication year, for
    every heading found in the citations, with the vocabulary's preferred name.

    The distinct count runs as two aggregations, so the heading present in most
    citations is combined map-side; the vocabulary is broadcast only after its
    size is checked.
    """
    uis = F.array_distinct(F.filter(F.col("MeshHeadingList.MeshHeading.DescriptorName._UI"),
                                    lambda u: u.isNotNull()))
    pairs = citations.select(
        F.struct(F.col("PMID._VALUE").alias("pmid"), F.col("PMID._Version").alias("version"))
        .alias("_citation"),
        publication_year(F.col("Article")).alias("year"), F.explode(uis).alias("descriptor_ui")) \
        .where(F.col("year").isNotNull())
    counts = pairs.groupBy("descriptor_ui", "year").agg(
        F.count_distinct("_citation").alias("n_citations"))
    vocab = broadcast_if_small(descriptors.select(F.col("descriptor_ui").alias("_ui"), "descriptor_name"))
    return counts.join(vocab, counts["descriptor_ui"] == vocab["_ui"], "left").select(
        "descriptor_ui", "descriptor_name", F.col("year").cast("int").alias("year"), "n_citations")


def affiliation_country(affiliation) -> F.Column:
    """The country of an affiliation: its last comma-separated part, cut at the
    first full stop (which drops a trailing ``. Electronic address: ...``) and
    trimmed; null when nothing is left."""
    last = F.element_at(F.split(affiliation, ","), -1)
    country = strip_ws(F.regexp_replace(last, r"\..*$", ""))
    return F.when(country != "", country)


def affiliation_countries(citations: DataFrame) -> DataFrame:
    """Per affiliation country: affiliation entries naming it and distinct
    citations (pmid, version) with at least one such entry."""
    authors = drop_landing_copies(citations).select(
        F.struct(F.col("PMID._VALUE").alias("pmid"), F.col("PMID._Version").alias("version"))
        .alias("_citation"), F.explode("Article.AuthorList.Author").alias("_a"))
    entries = authors.where(F.col("_a").isNotNull()).select(
        "_citation", F.explode("_a.AffiliationInfo").alias("_i")) \
        .select("_citation", affiliation_country(F.col("_i.Affiliation")).alias("country")) \
        .where(F.col("country").isNotNull())
    return entries.groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_affiliations"),
        F.count_distinct("_citation").alias("n_citations"))
