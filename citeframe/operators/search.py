"""Search citations by subject heading, words and dates.

A term matches a heading when the heading's descriptor name or descriptor id
equals it, ignoring case and edge white space.  Each record's headings give a
set of match keys (lower-cased ids and names).

When the term list is small (checked by counting it), the terms become a
literal array and each record is matched in-row with ``array_intersect``: no
join, no shuffle, and the filter runs inside the scan tasks, so a search over
the whole corpus reads it once and shuffles only the matching records.  Above
the bound, the records' match keys are exploded and equi-joined with the term
table, a shuffle join planned by Spark (adaptive execution splits a hot
heading's partition).  Matches are counted per record first and only then per
citation (pmid, version), with partial aggregation, so a citation with many
records is combined map-side.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeframe.functions.arrays import flatten_field, strip_ws
from citeframe.functions.dates import best_publish_date, parse_date, publication_year
from citeframe.operators.records import broadcast_if_small, drop_landing_copies

_KEY = ("source_file", "record_no")


def normalize_terms(terms: DataFrame, column: str = "term", upper: bool = False) -> DataFrame:
    """Distinct search terms, trimmed of edge white space and case-folded."""
    t = strip_ws(F.col(column))
    t = F.upper(t) if upper else F.lower(t)
    return terms.select(t.alias("term")).where(F.col("term").isNotNull() & (F.col("term") != "")) \
        .distinct()


def date_bound(text: str, upper: bool) -> dt.date:
    """``YYYY`` (widened to 1 January or 31 December) or ``YYYY/MM/DD``."""
    text = text.strip()
    if re.fullmatch(r"\d{4}", text):
        return dt.date(int(text), 12, 31) if upper else dt.date(int(text), 1, 1)
    m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})", text)
    if not m:
        raise ValueError(f"date bound must be YYYY or YYYY/MM/DD: {text!r}")
    return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))


# Term lists up to this size are matched in-row as a literal array.
IN_ROW_TERM_LIMIT = 10_000


def small_term_list(terms: DataFrame, limit: int | None = None) -> list[str] | None:
    """The normalized terms as a Python list when there are at most ``limit``
    (default :data:`IN_ROW_TERM_LIMIT`); ``None`` means use the join path."""
    limit = IN_ROW_TERM_LIMIT if limit is None else limit
    head = [r.term for r in terms.limit(limit + 1).collect()]
    return head if len(head) <= limit else None


def match_keys() -> Column:
    """Lower-cased descriptor ids and names of every heading of a record."""
    headings = F.col("MeshHeadingList.MeshHeading")
    empty = F.array().cast("array<string>")
    ids = F.coalesce(F.transform(headings, lambda h: F.lower(h["DescriptorName"]["_UI"])), empty)
    names = F.coalesce(F.transform(headings, lambda h: F.lower(h["DescriptorName"]["_VALUE"])), empty)
    return F.filter(F.array_distinct(F.concat(ids, names)), lambda k: k.isNotNull())


def record_matches(citations: DataFrame, term_list: list[str], lo: dt.date | None = None,
                   hi: dt.date | None = None) -> DataFrame:
    """Per record with at least one match in bounds: key, citation id, date,
    year and the matched terms, computed in-row."""
    terms = F.array(*[F.lit(t) for t in term_list]) if term_list else F.array().cast("array<string>")
    recs = citations.select(
        *_KEY, F.col("PMID._VALUE").alias("pmid"), F.col("PMID._Version").alias("version"),
        parse_date(best_publish_date(F.col("Article"))).alias("publish_date"),
        publication_year(F.col("Article")).alias("year"),
        F.array_intersect(match_keys(), terms).alias("matched"))
    if lo is not None:
        recs = recs.where(F.col("publish_date") >= F.lit(lo))
    if hi is not None:
        recs = recs.where(F.col("publish_date") <= F.lit(hi))
    return recs.where(F.size("matched") > 0)


def heading_keys(citations: DataFrame, lo: dt.date | None = None,
                 hi: dt.date | None = None) -> DataFrame:
    """One row per (record, lower-cased heading id or name) with the record's
    citation id, best publication date and year.

    Per-record values are computed, and the date bounds applied, before the
    explode, so they cost one evaluation per record rather than per heading.
    """
    records = citations.select(
        *_KEY, F.col("PMID._VALUE").alias("pmid"), F.col("PMID._Version").alias("version"),
        parse_date(best_publish_date(F.col("Article"))).alias("publish_date"),
        publication_year(F.col("Article")).alias("year"),
        F.col("MeshHeadingList.MeshHeading").alias("_hs"))
    if lo is not None:
        records = records.where(F.col("publish_date") >= F.lit(lo))
    if hi is not None:
        records = records.where(F.col("publish_date") <= F.lit(hi))
    heading = F.col("_h")
    keys = F.array(F.lower(heading["DescriptorName"]["_UI"]), F.lower(heading["DescriptorName"]["_VALUE"]))
    return records.select(*_KEY, "pmid", "version", "publish_date", "year",
                          F.explode("_hs").alias("_h")) \
        .select(*_KEY, "pmid", "version", "publish_date", "year",
                F.explode(F.array_distinct(F.filter(keys, lambda k: k.isNotNull()))).alias("match_key"))


def matched_records(citations: DataFrame, terms: DataFrame, lo: dt.date | None = None,
                    hi: dt.date | None = None) -> DataFrame:
    """Records with at least one matching heading within the date bounds, with
    the number of distinct terms each matches.

    ``terms`` must already be normalized (one lower-cased ``term`` column).
    Landing copies give identical rows, which the per-citation step absorbs.
    """
    term_list = small_term_list(terms)
    if term_list is not None:
        return record_matches(citations, term_list, lo, hi).select(
            *_KEY, "pmid", "version", "publish_date", F.size("matched").cast("int").alias("matched_terms"))
    keys = heading_keys(citations, lo, hi)
    hits = keys.join(terms, keys["match_key"] == terms["term"], "inner")
    return hits.groupBy(*_KEY, "pmid", "version", "publish_date").agg(
        F.count_distinct("term").cast("int").alias("matched_terms"))


def _require_terms(terms: DataFrame) -> None:
    if terms.isEmpty():
        raise ValueError("the term list is empty")


def mesh_search(citations: DataFrame, terms: DataFrame, start: str, end: str) -> DataFrame:
    """Citations (pmid, version) carrying any of ``terms`` dated ``start``..``end``.

    When a citation has several matching records, the one with the greatest
    ``(source_file, record_no)`` gives the date and the number of matched terms.
    """
    norm = normalize_terms(terms)
    _require_terms(norm)
    recs = matched_records(citations, norm, date_bound(start, False), date_bound(end, True))
    latest = F.max_by(F.struct("publish_date", "matched_terms"), F.struct(*_KEY))
    return recs.where(F.col("pmid").isNotNull() & F.col("version").isNotNull()) \
        .groupBy("pmid", "version").agg(latest.alias("_r")) \
        .select("pmid", "version", "_r.publish_date", "_r.matched_terms")


def mesh_search_count(citations: DataFrame, terms: DataFrame, start: str, end: str) -> DataFrame:
    """Number of citations :func:`mesh_search` finds, counted before any flattening."""
    return mesh_search(citations, terms, start, end).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_citations"))


def search_recent(citations: DataFrame, terms: DataFrame, as_of: dt.date,
                  n_days: int) -> DataFrame:
    """Heading search limited to ``as_of - n_days`` .. ``as_of``, both inclusive."""
    norm = normalize_terms(terms)
    _require_terms(norm)
    recs = matched_records(citations, norm, as_of - dt.timedelta(days=n_days), as_of)
    return recs.where(F.col("pmid").isNotNull() & F.col("version").isNotNull()) \
        .groupBy("pmid", "version").agg(F.max_by("publish_date", F.struct(*_KEY)).alias("publish_date"))


def search_top_k(citations: DataFrame, terms: DataFrame, start: str, end: str,
                 k: int = 20) -> DataFrame:
    """The ``k`` best citations of a heading search by matched terms, then pmid
    and version; a take-ordered keeps only ``k`` rows per task."""
    top = mesh_search(citations, terms, start, end) \
        .orderBy(F.col("matched_terms").desc(), F.col("pmid"), F.col("version")).limit(k)
    order = Window.orderBy(F.col("matched_terms").desc(), F.col("pmid"), F.col("version"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "pmid", "version",
                      F.col("matched_terms").alias("score"))


def search_hits(citations: DataFrame, terms: DataFrame, start: str | None = None,
                end: str | None = None) -> DataFrame:
    """The matching records themselves (all fields), for flattening downstream;
    without bounds, whatever their date.

    With a small term list this is a filter over the corpus (no shuffle); with
    a large one, the matching record keys are semi-joined back, broadcast
    when they are few.
    """
    norm = normalize_terms(terms)
    _require_terms(norm)
    lo, hi = start and date_bound(start, False), end and date_bound(end, True)
    term_list = small_term_list(norm)
    if term_list is not None:
        terms_col = F.array(*[F.lit(t) for t in term_list])
        found = F.size(F.array_intersect(match_keys(), terms_col)) > 0
        date = parse_date(best_publish_date(F.col("Article")))
        if lo:
            found = (date >= F.lit(lo)) & found
        if hi:
            found = (date <= F.lit(hi)) & found
        return citations.where(found)
    recs = matched_records(citations, norm, lo or None, hi or None).select(*_KEY).distinct()
    return citations.join(broadcast_if_small(recs), list(_KEY), "left_semi")


def citations_per_term_year(citations: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct citations per (upper-cased term, publication year).

    Distinct (term, year, citation) rows are formed first (one shuffle keyed by
    all four), then counted per (term, year) with partial aggregation, so the
    term found in most citations is combined map-side.
    """
    norm = normalize_terms(terms, upper=True).select(
        F.col("term").alias("term_upper"), F.lower("term").alias("term"))
    term_list = small_term_list(norm.select("term"))
    if term_list is not None:
        pairs = record_matches(citations, term_list).where(F.col("year").isNotNull()) \
            .select("pmid", "version", "year", F.explode("matched").alias("term")) \
            .join(F.broadcast(norm), "term")
    else:
        keys = heading_keys(citations).where(F.col("year").isNotNull())
        pairs = keys.join(norm, keys["match_key"] == norm["term"], "inner")
    hits = pairs.where(F.col("pmid").isNotNull() & F.col("version").isNotNull())
    return hits.select(F.col("term_upper").alias("term"), F.col("year").cast("int").alias("year"),
                       "pmid", "version").distinct() \
        .groupBy("term", "year").agg(F.count(F.lit(1)).cast("bigint").alias("n_citations"))


def mesh_heading_names(citations: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Each heading with a descriptor id, resolved to the vocabulary's preferred
    name and tree position (null when the id is not in the vocabulary)."""
    records = drop_landing_copies(citations).select(
        *_KEY, F.col("MeshHeadingList.MeshHeading").alias("_hs"))
    heads = records.select(*_KEY, F.posexplode("_hs").alias("_pos", "_h")) \
        .where(F.col("_h.DescriptorName._UI").isNotNull()).select(
            *_KEY, (F.col("_pos") + 1).cast("int").alias("heading_index"),
            F.col("_h.DescriptorName._UI").alias("descriptor_ui"),
            F.col("_h.DescriptorName._VALUE").alias("name_in_record"))
    vocab = broadcast_if_small(descriptors.select(
        F.col("descriptor_ui").alias("_ui"), "descriptor_name", "tree_number"))
    return heads.join(vocab, heads["descriptor_ui"] == vocab["_ui"], "left").drop("_ui")


def _searchable_text(citations: DataFrame) -> Column:
    """Lower-cased title, abstract sections, keywords and heading names of a record."""
    title = F.array(F.lower(F.col("Article.ArticleTitle")))
    abstract = F.transform(F.coalesce(F.col("Article.Abstract.AbstractText._VALUE"),
                                      F.array().cast("array<string>")), F.lower)
    kws = F.transform(F.coalesce(flatten_field(F.col("KeywordList"), "Keyword", "_VALUE"),
                                 F.array().cast("array<string>")), F.lower)
    names = F.transform(F.coalesce(F.col("MeshHeadingList.MeshHeading.DescriptorName._VALUE"),
                                   F.array().cast("array<string>")), F.lower)
    return F.filter(F.concat(title, abstract, kws, names), lambda s: s.isNotNull())


def _contains(word: str):
    return lambda s: F.instr(s, F.lit(word)) > 0


def text_search(citations: DataFrame, words: Sequence[str], first_year: int,
                last_year: int) -> DataFrame:
    """Records containing every word (lower-cased substring match) in the title,
    an abstract section, a keyword or a heading name, within a year range.

    The words are literals in the predicate, so the search is a filter inside
    each task.  Only the keys of hits are shuffled, to drop those of files that landed twice.
    """
    words = [w.lower() for w in words]
    if not words:
        raise ValueError("the word list is empty")
    text = _searchable_text(citations)
    all_found = F.lit(True)
    for w in words:
        all_found = all_found & F.exists(text, _contains(w))
    year = publication_year(F.col("Article"))
    return citations.where(year.between(first_year, last_year) & all_found).select(
        *_KEY, F.col("PMID._VALUE").alias("pmid"), F.col("PMID._Version").alias("version"),
        year.cast("int").alias("year")).dropDuplicates(list(_KEY))
