"""Baseline and update citations: union, upsert and revision history.

Baseline citations are the parsed baseline files (simple schema), in which a
file landed twice gives copies; updates are parsed update records (mini
schema), one row per record as the record parser returns them.  A citation is
a (pmid, version) pair.  Records of one citation are ordered baseline before
update, then by
``source_file`` (files are numbered in time order), then by ``record_no``; the
last one is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeframe.functions.arrays import strip_markup
from citeframe.operators.records import BROADCAST_ROW_LIMIT, broadcast_if_small, drop_landing_copies
from citeframe.session import checkpoint_dir
from citeframe.sources.xml_records import well_formed

BASELINE = "baseline"
UPDATE = "update"
_KEY = ("source_file", "record_no")


def union_by_name(baseline: DataFrame, updates: DataFrame) -> DataFrame:
    """Stack baseline rows and well-formed update records whose nested schemas
    differ, matching fields by name at every depth; a field missing on one side
    is null there.  Baseline repeats are kept; update copies are collapsed by
    the parser."""
    ups = well_formed(updates).drop("problem")
    return baseline.unionByName(ups, allowMissingColumns=True)


def union_summary(stacked: DataFrame) -> DataFrame:
    """Ids, title, languages and grant numbers of stacked citation rows."""
    return stacked.select(
        *_KEY, F.col("PMID._VALUE").alias("pmid"), F.col("PMID._Version").alias("version"),
        F.col("Article.ArticleTitle").alias("article_title"),
        F.col("Article.Language").alias("language"),
        F.col("Article.GrantList.Grant.GrantID").alias("grant_ids"))


def tagged_records(baseline: DataFrame, updates: DataFrame, *extra) -> DataFrame:
    """Every record of either side with ``origin`` and ``_rank`` (0 baseline,
    1 update), skipping ill-formed updates and records without a pmid or
    version.  ``baseline`` must hold one row per record (see
    :func:`~citeframe.operators.records.drop_landing_copies`).  A baseline
    frame that already carries ``origin`` (a previously merged table) keeps it."""
    def side(df: DataFrame, default_origin: str) -> DataFrame:
        origin = F.col("origin") if "origin" in df.columns else F.lit(default_origin)
        return df.select(
            origin.alias("origin"), *_KEY, "landed_at",
            F.col("PMID._VALUE").alias("pmid"), F.col("PMID._Version").alias("version"), *extra)

    both = side(baseline, BASELINE).unionByName(side(well_formed(updates), UPDATE))
    return both.where(F.col("pmid").isNotNull() & F.col("version").isNotNull()) \
        .withColumn("_rank", F.when(F.col("origin") == UPDATE, 1).otherwise(0))


def current_keys(records: DataFrame) -> DataFrame:
    """The current record of every citation: the greatest (rank, file, record).

    A ``max`` over a struct, so partial aggregation collapses a citation with
    very many records before the shuffle.
    """
    best = F.max(F.struct("_rank", *_KEY, "origin"))
    return records.groupBy("pmid", "version").agg(best.alias("_c")).select(
        "pmid", "version", F.col("_c.origin").alias("origin"),
        F.col("_c.source_file").alias("source_file"), F.col("_c.record_no").alias("record_no"))


def merge_updates(baseline: DataFrame, updates: DataFrame, collapse_copies: bool = True) -> DataFrame:
    """Upsert: one current record per citation, as (pmid, version, origin,
    source_file, record_no, article_title with markup removed)."""
    if collapse_copies:
        baseline = drop_landing_copies(baseline)
    records = tagged_records(baseline, updates,
                             strip_markup(F.col("Article.ArticleTitle")).alias("article_title"))
    keys = current_keys(records)
    titles = records.select("origin", *_KEY, "article_title")
    return keys.join(titles, ["origin", *_KEY], "left").select(
        "pmid", "version", "origin", "source_file", "record_no", "article_title")


def current_summary(merged: DataFrame) -> DataFrame:
    """(pmid, version, origin, source_file, record_no, article_title without
    markup) of a merged table written by :func:`merged_table`."""
    return merged.select(
        F.col("PMID._VALUE").alias("pmid"), F.col("PMID._Version").alias("version"), "origin",
        *_KEY, strip_markup(F.col("Article.ArticleTitle")).alias("article_title"))


def merged_table(baseline: DataFrame, updates: DataFrame, collapse_copies: bool = True,
                 row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The merged citation table holding every field of each current record,
    plus ``origin``.  Applying the same updates to the result again gives the
    same table, because the result keeps each row's origin and key.

    The choice of current records runs on key columns only.  The wide rows are
    then filtered by removing the superseded records, which are few (only
    citations revised more than once have any); when they fit the broadcast
    bound this is a broadcast anti-join and the wide rows never move.
    """
    base = drop_landing_copies(baseline) if collapse_copies else baseline
    records = tagged_records(base, updates)
    keys = current_keys(records).select("origin", *_KEY)
    checkpoint_dir(baseline.sparkSession)
    # Counted and then joined: computed once.
    stale = records.select("origin", *_KEY).join(keys, ["origin", *_KEY], "left_anti").checkpoint()
    if "origin" not in base.columns:
        base = base.withColumn("origin", F.lit(BASELINE))
    ups = well_formed(updates).drop("problem").withColumn("origin", F.lit(UPDATE))
    # Updates already merged into ``baseline`` (a previous result) are not added twice.
    merged_before = base.where(F.col("origin") == UPDATE).select(*_KEY)
    ups = ups.join(broadcast_if_small(merged_before), list(_KEY), "left_anti")
    full = base.unionByName(ups, allowMissingColumns=True) \
        .where(F.col("PMID._VALUE").isNotNull() & F.col("PMID._Version").isNotNull())
    if stale.count() <= row_limit:
        return full.join(F.broadcast(stale), ["origin", *_KEY], "left_anti")
    return full.join(keys, ["origin", *_KEY], "left_semi")


def revision_history(baseline: DataFrame, updates: DataFrame, collapse_copies: bool = True) -> DataFrame:
    """Every record of every citation with its revision number, the landing
    time of the next revision and whether it is current.

    Ordering a citation's records needs a window, and a window cannot split
    one partition.  To keep a citation with very many records from landing in
    one task, the order is computed in two levels: within each (citation,
    origin, file) segment by ``record_no``, then over the much smaller list of
    segments per citation, whose running counts give each segment's offset.
    """
    if collapse_copies:
        baseline = drop_landing_copies(baseline)
    recs = tagged_records(baseline, updates)
    seg_cols = ["pmid", "version", "_rank", "source_file"]
    in_file = Window.partitionBy(*seg_cols).orderBy("record_no")
    local = recs.select(
        "pmid", "version", "_rank", "origin", *_KEY, "landed_at",
        F.row_number().over(in_file).alias("_local"),
        F.lead("landed_at").over(in_file).alias("_next_in_file"),
        F.lead("record_no").over(in_file).alias("_next_record"))
    segments = recs.groupBy(*seg_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("landed_at", "record_no").alias("_first_landed"))
    per_citation = Window.partitionBy("pmid", "version").orderBy("_rank", "source_file")
    segments = segments.select(
        *seg_cols,
        F.coalesce(F.sum("_n").over(per_citation.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lead("_first_landed").over(per_citation).alias("_next_segment_landed"),
        F.lead("_n").over(per_citation).isNull().alias("_last_segment"))
    joined = local.join(segments, seg_cols, "inner")
    last_in_file = F.col("_next_record").isNull()
    return joined.select(
        "pmid", "version", (F.col("_offset") + F.col("_local")).cast("int").alias("revision"),
        "origin", *_KEY, "landed_at",
        F.when(last_in_file, F.col("_next_segment_landed")).otherwise(F.col("_next_in_file"))
        .alias("superseded_at"),
        (last_in_file & F.col("_last_segment")).alias("is_current"))
