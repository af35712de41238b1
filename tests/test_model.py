"""Heading suggestions: every record gets ``k`` suggestions, and on citations
the model has not seen they beat always suggesting the most frequent headings."""

from __future__ import annotations

from pyspark.sql import functions as F

from citeframe.operators import indexing
from citeframe.sources.tables import read_table


def test_suggestions_cover_every_record_and_beat_popularity(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cit = read_table(spark, folder, "citations")
    rows = indexing.mesh_indexing(cit, read_table(spark, folder, "mesh_descriptors"), k=5).collect()
    records = cit.select("source_file", "record_no").distinct().count()
    assert len({(r.source_file, r.record_no) for r in rows}) == records
    assert all(1 <= r.rank <= 5 for r in rows)

    judged = [r for r in rows if r.is_assigned is not None]
    model_precision = sum(r.is_assigned for r in judged) / len(judged)
    texts = indexing.citation_texts(cit).where(F.size("headings") > 0)
    popular = [r.h for r in texts.select(F.explode("headings").alias("h")).groupBy("h").count()
               .orderBy(F.desc("count"), "h").limit(5).collect()]
    labelled = texts.collect()
    baseline_precision = sum(len(set(popular) & set(r.headings)) for r in labelled) / (5 * len(labelled))
    assert model_precision > baseline_precision
    unlabelled = [r for r in rows if r.is_assigned is None]
    assert unlabelled, "records without headings get suggestions too"


def test_headings_named_in_a_text_are_suggested_first(spark):
    """Texts made up for the test; each names its heading, as the first or last words of title or abstract."""
    names = [f"{first} {second}" for first in ("red", "green", "blue", "grey") for second in ("cell", "bone", "leaf")]
    forms = [("{} in mice", "Nothing else."), ("A study of {}", None), ("Untitled", "{}: a long report."), (None, "On {}.")]
    rows = [("f", n, (n,), (form[0] and form[0].format(names[n % 12].title()), ([(form[1] and form[1].format(names[n % 12]),)],)),
             ([((f"D{n % 12}",),)],)) for n in range(240) for form in [forms[n // 12 % 4]]]
    citations = spark.createDataFrame(
        rows, "source_file string, record_no bigint, PMID struct<_VALUE: bigint>, Article struct<ArticleTitle: string, Abstract: "
        "struct<AbstractText: array<struct<_VALUE: string>>>>, MeshHeadingList struct<MeshHeading: array<struct<DescriptorName: "
        "struct<_UI: string>>>>")
    vocabulary = spark.createDataFrame([(f"D{n}", name) for n, name in enumerate(names)], "descriptor_ui string, descriptor_name string")
    best = indexing.mesh_indexing(citations, vocabulary, k=2).where("rank = 1").collect()
    assert len(best) == 240 and all(row.descriptor_ui == f"D{row.record_no % 12}" and row.is_assigned for row in best)
