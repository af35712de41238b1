"""Suggest subject headings for a citation from its title and abstract.

A learned ranker over candidate headings, trained with Spark ML on citations
that already carry headings:

* candidates: every heading whose preferred name occurs as a run of words in
  the title or the abstract (runs of words in the text equi-joined with the
  vocabulary's normalized names, so the work is linear in the text and no
  pairs are enumerated), plus the ``k`` headings most often assigned;
* features per (citation, candidate): name found in the title, name found in
  the abstract, and the log frequency of the heading among training citations;
* model: logistic regression predicting whether the heading is assigned; the
  ``k`` candidates with the highest probability are suggested.

Every record gets suggestions.  Citations without headings (the ones to index)
are scored by a model trained on all citations with headings.  Citations with
headings are scored out of fold: they are dealt to ``FOLDS`` folds by a hash of
the pmid (so all records of a citation share a fold), and each fold is scored
by a model trained on the other folds, with heading frequencies that exclude
its own fold.  Comparing those suggestions with the headings the citations
carry measures accuracy on citations the model has not seen.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeframe.operators.records import broadcast_if_small, drop_landing_copies, spread_for_cpu
from citeframe.session import checkpoint_dir

# Citations with headings are dealt to this many folds for out-of-fold scoring.
FOLDS = 5
FEATURES = ("in_title", "in_abstract", "log_frequency")
_KEY = ("source_file", "record_no")


def normalized_words(c: Column) -> Column:
    """Lower-cased words: letters and digits, anything else separates words."""
    return F.filter(F.split(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def text_words(citations: DataFrame) -> DataFrame:
    """Title words and abstract words of every row."""
    abstract = F.array_join(F.col("Article.Abstract.AbstractText._VALUE"), " ")
    return citations.select(*_KEY, normalized_words(F.col("Article.ArticleTitle")).alias("title_words"),
                            normalized_words(abstract).alias("abstract_words"))


def citation_texts(citations: DataFrame) -> DataFrame:
    """Per record: pmid and distinct heading ids."""
    uis = F.array_distinct(F.filter(F.col("MeshHeadingList.MeshHeading.DescriptorName._UI"),
                                    lambda u: u.isNotNull()))
    return drop_landing_copies(citations).select(
        *_KEY, F.col("PMID._VALUE").alias("pmid"),
        F.coalesce(uis, F.array().cast("array<string>")).alias("headings"))


def fold_of(pmid: Column, folds: int = FOLDS) -> Column:
    """The evaluation fold of a citation, from a hash of its pmid."""
    return F.pmod(F.xxhash64(pmid), F.lit(folds)).cast("int")


def vocabulary_names(descriptors: DataFrame) -> DataFrame:
    """``descriptor_ui, name_key``: each preferred name as normalized words."""
    return descriptors.select(
        "descriptor_ui", F.array_join(normalized_words(F.col("descriptor_name")), " ").alias("name_key")) \
        .where(F.col("name_key") != "")


def candidates(citations: DataFrame, records: DataFrame, names: DataFrame, lengths: list[int], popular: list[str]) -> DataFrame:
    """(record, heading) candidates with the match features; ``lengths`` are the numbers of
    words that ``names`` have.

    Each word is laid out beside the ones after it, so that runs of words are put together
    in generated code.  Copies of a record match the same names, so they change nothing."""
    def part(words: str, in_title: float) -> Column:
        return F.struct(F.col(words).alias("words"), F.lit(in_title).alias("in_title"), F.lit(1 - in_title).alias("in_abstract"))

    parts = text_words(spread_for_cpu(citations)).select(
        *_KEY, F.inline(F.array(part("title_words", 1.0), part("abstract_words", 0.0)))).where(F.size("words") > 0)
    beside = F.arrays_zip(*(F.slice("words", step + 1, F.size("words")).alias(f"w{step}") for step in range(max(lengths))))
    phrases = F.array(*(F.when(F.col(f"next.w{length - 1}").isNotNull(), F.concat_ws(
        " ", *(F.col(f"next.w{step}") for step in range(length)))) for length in lengths))
    found = parts.select(*_KEY, "in_title", "in_abstract", F.explode(beside).alias("next")) \
        .select(*_KEY, "in_title", "in_abstract", F.explode(phrases).alias("name_key")) \
        .join(names, "name_key").select(*_KEY, "descriptor_ui", "in_title", "in_abstract")
    popular_rows = records.select(*_KEY, F.explode(F.array(*[F.lit(u) for u in popular])).alias("descriptor_ui"),
                                  F.lit(0.0).alias("in_title"), F.lit(0.0).alias("in_abstract"))
    return found.unionByName(popular_rows).groupBy(*_KEY, "descriptor_ui").agg(
        F.max("in_title").alias("in_title"), F.max("in_abstract").alias("in_abstract"))


def mesh_indexing(citations: DataFrame, descriptors: DataFrame, k: int = 5,
                  folds: int = FOLDS) -> DataFrame:
    """``k`` suggested headings for every citation record.

    Records with headings are scored out of fold and marked with whether each
    suggestion is among their headings; records without headings are scored by
    a model trained on all records with headings (``is_assigned`` is null).
    """
    checkpoint_dir(citations.sparkSession)
    records = citation_texts(citations).withColumn(
        "fold", F.when(F.size("headings") > 0, fold_of(F.col("pmid"), folds))).checkpoint()
    labelled = records.where(F.col("fold").isNotNull())

    # Heading counts per fold; a row's frequency feature leaves out its own fold
    # (fold -1, for records without headings, uses every labelled citation).
    per_fold = labelled.select("fold", F.explode("headings").alias("descriptor_ui")) \
        .groupBy("descriptor_ui", "fold").agg(F.count(F.lit(1)).alias("_n"))
    docs = labelled.groupBy("fold").agg(F.count(F.lit(1)).alias("_docs"))
    n_all = labelled.count()
    totals = per_fold.groupBy("descriptor_ui").agg(F.sum("_n").alias("_total"))
    popular = [r.descriptor_ui for r in totals.orderBy(F.desc("_total"), "descriptor_ui").limit(k).collect()]
    # Every heading has a row for every fold, also where the fold does not use it.
    out_of_fold = totals.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1)))) \
        .join(per_fold, ["descriptor_ui", "fold"], "left").join(F.broadcast(docs), "fold", "left") \
        .select("descriptor_ui", "fold", (F.col("_total") - F.coalesce("_n", F.lit(0))).alias("_n_out"),
                (F.lit(n_all) - F.coalesce("_docs", F.lit(0))).alias("_docs_out"))
    everything = totals.select("descriptor_ui", F.lit(-1).alias("fold"), F.col("_total").alias("_n_out"),
                               F.lit(n_all).alias("_docs_out"))
    log_freq = out_of_fold.unionByName(everything).select(
        "descriptor_ui", "fold",
        F.log((F.col("_n_out") + 1) / (F.col("_docs_out") + 1)).alias("log_frequency"))
    unseen = math.log(1.0 / (n_all + 1))

    names = vocabulary_names(descriptors)
    # A handful of numbers, whatever the number of names.
    lengths = sorted(row[0] for row in names.select(F.size(F.split("name_key", " "))).distinct().collect()) or [1]
    names = broadcast_if_small(names)

    cands = candidates(citations, records, names, lengths, popular)
    featured = cands.join(records.select(*_KEY, "pmid", "headings", F.coalesce("fold", F.lit(-1)).alias("fold")),
                          list(_KEY)) \
        .join(broadcast_if_small(log_freq), ["descriptor_ui", "fold"], "left") \
        .fillna({"log_frequency": unseen})
    featured = featured.withColumn(
        "label", F.array_contains("headings", F.col("descriptor_ui")).cast("double")).checkpoint()

    # Rows with equal features and label count as one row with their number as weight:
    # the same model from far fewer rows.
    grouped = featured.where("fold >= 0").groupBy("fold", "label", *FEATURES) \
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    examples = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(grouped).checkpoint()

    def probability(fold: int) -> Column:
        model = LogisticRegression(maxIter=20, regParam=0.0, weightCol="weight") \
            .fit(examples.where(F.col("fold") != fold))
        logit = F.lit(float(model.intercept))
        for name, factor in zip(FEATURES, model.coefficients):
            logit = logit + F.col(name) * float(factor)
        return 1 / (1 + F.exp(-logit))

    all_scored = featured.withColumn("score", F.coalesce(
        *(F.when(F.col("fold") == fold, probability(fold)) for fold in range(-1, folds))))

    top = all_scored.groupBy(*_KEY, "pmid", "headings", "fold").agg(
        F.slice(F.array_sort(F.collect_list(F.struct(
            (-F.col("score")).alias("neg"), "descriptor_ui", "score"))), 1, k).alias("_top"))
    out = top.select(*_KEY, "pmid", "headings", "fold", F.posexplode("_top").alias("_r", "_s")).select(
        *_KEY, "pmid", (F.col("_r") + 1).cast("int").alias("rank"),
        F.col("_s.descriptor_ui").alias("descriptor_ui"), F.col("_s.score").alias("score"),
        F.when(F.col("fold") >= 0, F.array_contains("headings", F.col("_s.descriptor_ui")))
        .alias("is_assigned"))
    vocab = broadcast_if_small(descriptors.select(F.col("descriptor_ui").alias("_ui"), "descriptor_name"))
    return out.join(vocab, out["descriptor_ui"] == vocab["_ui"], "left").select(
        *_KEY, "pmid", "rank", "descriptor_ui", "descriptor_name", "score", "is_assigned")
