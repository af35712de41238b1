"""Keyword lists: explode, flatten, regroup and attach.

A citation carries a list of keyword lists (one per owner), each a list of
keyword elements.  The flattening here is done with array expressions inside
each row, which is cheaper than exploding and regrouping: no shuffle, no
Python.  Where the result must merge several records of one citation id, the
per-record arrays are computed first and only they travel through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeframe.functions.arrays import array_size, flatten_field, join_values, strip_markup, to_ascii
from citeframe.operators.records import drop_landing_copies

_KEY = ("source_file", "record_no")


def _pmid():
    return F.col("PMID._VALUE")


def explode_keep_null(citations: DataFrame) -> DataFrame:
    """One row per keyword list, a null list included; a record whose list of
    lists is null or empty keeps a single row with null list fields."""
    records = drop_landing_copies(citations).select(*_KEY, F.col("KeywordList").alias("_lists"))
    lst = F.col("_list")
    return records.select(*_KEY, F.posexplode_outer("_lists").alias("_pos", "_list")).select(
        *_KEY,
        F.when(F.col("_pos").isNotNull(), F.col("_pos") + 1).cast("int").alias("list_index"),
        lst["_Owner"].alias("owner"),
        array_size(lst["Keyword"]).cast("int").alias("n_keywords"))


def keyword_positions(citations: DataFrame, extra: tuple = ()) -> DataFrame:
    """One row per non-null keyword element of a non-null keyword list, with its
    1-based list and keyword positions (null entries counted).  ``extra``
    columns (expressions over the citation row) are carried along."""
    records = drop_landing_copies(citations).select(*_KEY, *extra, F.col("KeywordList").alias("_lists"))
    extra_names = [f for f in records.columns if f not in (*_KEY, "_lists")]
    lists = records.select(*_KEY, *extra_names, F.posexplode("_lists").alias("_li", "_list")) \
        .where(F.col("_list.Keyword").isNotNull())
    return lists.select(*_KEY, *extra_names, (F.col("_li") + 1).cast("int").alias("list_index"),
                        F.posexplode("_list.Keyword").alias("_ki", "_kw")) \
        .where(F.col("_kw").isNotNull()) \
        .select(*_KEY, *extra_names, "list_index",
                (F.col("_ki") + 1).cast("int").alias("keyword_index"),
                F.col("_kw._VALUE").alias("keyword"))


def ascii_keywords(citations: DataFrame) -> DataFrame:
    """Each keyword with its non-ASCII characters deleted."""
    return keyword_positions(citations).withColumn("keyword_ascii", to_ascii(F.col("keyword")))


def _record_keywords(citations: DataFrame) -> DataFrame:
    """Per record: pmid, title and its non-null keyword values in document order."""
    values = F.filter(flatten_field(F.col("KeywordList"), "Keyword", "_VALUE"),
                      lambda v: v.isNotNull())
    return drop_landing_copies(citations).select(
        *_KEY, _pmid().alias("pmid"), F.col("Article.ArticleTitle").alias("article_title"),
        values.alias("keywords"))


def flatten_by_key(citations: DataFrame) -> DataFrame:
    """Merge the keywords of all records sharing a PMID into one array per PMID.

    Records are ordered by ``(source_file, record_no)``; the title is that of
    the first record.  Each record's keywords are flattened in-row first, so
    the shuffle carries one small array per record, and the per-PMID merge is a
    sort of those arrays by record key.  The result is null when no record of
    the PMID has a keyword.
    """
    per_pmid = _record_keywords(citations).where(F.col("pmid").isNotNull()) \
        .groupBy("pmid").agg(
            F.array_sort(F.collect_list(F.struct(*_KEY, "keywords"))).alias("_recs"),
            F.min_by("article_title", F.struct(*_KEY)).alias("article_title"))
    # flatten() of an array holding a null entry is null, so records without
    # keyword lists contribute an empty array instead.
    merged = F.flatten(F.transform(
        "_recs", lambda r: F.coalesce(r["keywords"], F.array().cast("array<string>"))))
    return per_pmid.select("pmid", "article_title",
                           F.when(F.size(merged) > 0, merged).alias("keywords"))


def regroup_collect(citations: DataFrame) -> DataFrame:
    """Undo a keyword explode: regroup per (pmid, version) in original order.

    The exploded form has one row per non-null keyword value with its record
    key and list and keyword positions; regrouping sorts by those positions,
    so the original order is restored exactly, repeats kept.
    """
    exploded = keyword_positions(citations, extra=(
        _pmid().alias("pmid"), F.col("PMID._Version").alias("version"),
        F.col("Article.ArticleTitle").alias("article_title"))) \
        .where(F.col("keyword").isNotNull() & F.col("pmid").isNotNull()
               & F.col("version").isNotNull())
    grouped = exploded.groupBy("pmid", "version").agg(
        F.array_sort(F.collect_list(F.struct(*_KEY, "list_index", "keyword_index", "keyword")))
        .alias("_kw"),
        F.min_by("article_title", F.struct(*_KEY)).alias("article_title"),
        F.count_distinct(*_KEY).alias("n_records"))
    return grouped.select("pmid", "version", "article_title",
                          F.transform("_kw", lambda k: k["keyword"]).alias("keywords"),
                          "n_records")


def join_by_key(citations: DataFrame) -> DataFrame:
    """Attach each PMID's pipe-joined keywords to every record by a left join.

    The right side has one row per PMID with at least one keyword; a record
    with no match, or a null PMID, gets null.
    """
    recs = _record_keywords(citations)
    right = flatten_by_key(citations).where(F.col("keywords").isNotNull()).select(
        F.col("pmid").alias("_pmid"), join_values(F.col("keywords")).alias("keywords"))
    left = recs.select(*_KEY, "pmid", "article_title")
    return left.join(right, left["pmid"] == right["_pmid"], "left") \
        .select(*_KEY, "pmid", "article_title", "keywords")


def keywords_by_article(parsed: DataFrame) -> DataFrame:
    """Per parsed record: pmid, title without markup and the keyword values
    pipe-joined, skipping null or empty values and null lists.  Null when the
    record has no keyword list; '' when its lists hold no value."""
    values = F.filter(flatten_field(F.col("KeywordList"), "Keyword", "_VALUE"),
                      lambda v: v.isNotNull() & (v != ""))
    return parsed.select(*_KEY, _pmid().alias("pmid"),
                         strip_markup(F.col("Article.ArticleTitle")).alias("article_title"),
                         join_values(values).alias("keywords"))
