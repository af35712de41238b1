"""Every stage of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from citeframe.llm import queries


@pytest.fixture(scope="module")
def tables(spark, odd_dir, tmp_path_factory):
    """The small documents with planted copies and passages, and columns of clashing names."""
    folder = str(tmp_path_factory.mktemp("tables"))
    documents = queries.read(spark, odd_dir, "documents").where("length(text) BETWEEN 500 AND 5000").limit(60)
    rows = documents.collect()
    draw = random.Random(5)
    words = [word for row in rows if row.lang == "en" for word in row.text.split() if word.isalpha()]

    def prose(n):
        return " ".join(draw.choice(words) for _ in range(n)) + "."
    base, passage = prose(400), prose(60)
    planted = [(10_001, base), (10_002, base), (10_003, base.replace(".", "!")), (10_004, prose(200) + "\n" + passage),
               (10_005, prose(200) + "\n" + passage), (10_006, None), (10_007, ""), (10_008, "too short"), (None, prose(300))]
    extra = spark.createDataFrame([(key, text, "en", "made up", len(text or "")) for key, text in planted],
                                  "doc_id long, text string, lang string, source string, n_chars int")
    docs = documents.unionByName(extra.select(*(F.col(n).cast(t) for n, t in documents.dtypes)))
    for name in ("id", "_id", "_nth", "component", "code"):
        docs = docs.withColumn(name, F.lit(name))
    docs.write.parquet(f"{folder}/documents.parquet")
    queries.read(spark, odd_dir, "labels").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_decide_on_planted_documents(spark, tables):
    docs = queries.read(spark, tables, "documents")
    columns = docs.columns
    kept = corpus_pipeline.drop_toxic(spark, docs, tables).checkpoint()
    assert {10_001, 10_004, 10_006} <= {r.doc_id for r in kept.collect()}
    good = corpus_pipeline.drop_poor(spark, kept, tables).checkpoint()
    ids = {r.doc_id for r in good.collect()}
    assert {10_001, 10_002, 10_003, 10_004, 10_005, None} <= ids and not {10_006, 10_007, 10_008} & ids
    single = corpus_pipeline.drop_near_copies(spark, good, tables).checkpoint()
    ids = {r.doc_id for r in single.collect()}
    assert {10_001, 10_004, 10_005, None} <= ids and not {10_002, 10_003} & ids
    cut = corpus_pipeline.cut_repeats(spark, single, tables).checkpoint()
    texts = {r.doc_id: r for r in cut.collect()}
    before = {r.doc_id: r.text for r in single.collect()}
    assert texts[10_004].text == before[10_004] and len(texts[10_005].text) < len(before[10_005]) - 200
    assert texts[10_005].n_chars == len(texts[10_005].text) and texts[10_001]["_id"] == "_id"
    assert kept.columns == good.columns == single.columns == cut.columns == columns
    packed = corpus_pipeline.pack_sequences(spark, cut, tables).checkpoint()
    assert {r.doc_id for r in packed.collect()} == texts.keys()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_run_is_the_stages_in_a_row(spark, tables):
    docs = queries.read(spark, tables, "documents")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).checkpoint()

    def digest(rows):
        return hashlib.sha256(repr(sorted((str(r.doc_id), r.piece, r.length) for r in rows)).encode()).hexdigest()
    assert digest(corpus_pipeline.run(spark, tables).collect()) == digest(docs.collect())


def test_no_documents(spark, tables, tmp_path):
    queries.read(spark, tables, "documents").where("false").write.parquet(str(tmp_path / "documents.parquet"))
    queries.read(spark, tables, "labels").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
