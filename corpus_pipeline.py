"""Prepare a corpus for training: drop toxic and poor documents and near copies, cut
repeated passages, and pack what is left into token sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is
written as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeframe.llm import near_duplicates, packing, quality_rules, repeated_text, toxicity
from citeframe.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model does not grade as toxic.

    Null and empty texts are not toxic; repeated rows are graded alike."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select(F.col("doc_id").alias("id"), "toxic")
    model = toxicity.fit_toxicity(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return docs.where(~toxicity.is_toxic(F.col("text"), model))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null and empty texts fail for their length; repeated rows are judged alike."""
    return docs.where(quality_rules.passes(F.col("text"), F.col("lang"), quality_rules.language_references(docs)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id.

    Rows that repeat an id and text are one document; different texts under one id are
    kept or dropped together; rows without an id all stay.
    """
    found = near_duplicates.near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"))
    kept = found.where("id = component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]) \
        .unionByName(docs.where("doc_id IS NULL"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; emptied documents go, as do null
    and empty texts.

    A character cut in part goes as a whole, and ``n_chars`` follows the text.
    """
    def row(key, text, *values):
        *others, kept, _, _ = values
        left = kept.decode("utf-8", "ignore")
        return (key, left, *others) if left else None

    # Numbered, as a document may have columns of any name.
    others = {name: f"c{at}" for at, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    texts = docs.select(F.col("doc_id").alias("id"), "text", *(F.col(name).alias(to) for name, to in others.items()))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in texts.dtypes)
    cut = repeated_text.cut_repeats(texts, schema, row)
    columns = {"doc_id": F.col("id"), "text": F.col("text"), **{name: F.col(to) for name, to in others.items()}}
    if "n_chars" in others:
        columns["n_chars"] = F.length("text").cast(dict(docs.dtypes)["n_chars"])
    return cut.select(*(columns[name].alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens.

    A null or empty text is its end mark alone; repeated rows are packed one by one."""
    pieces = packing.token_pieces(docs.select(F.col("doc_id").alias("id"), "text"))
    return packing.pack(pieces).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus-pipeline")
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{at}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
