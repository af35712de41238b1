"""The text operators applied to the tables of a folder.

Every function takes (spark, folder of tables) and returns a DataFrame over the
whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeframe.llm import (
    fill_in_middle, log_bilinear, near_duplicates, packing, prefix_trie, quality_rules, repeated_text, resampling,
    sharding, toxicity, unigram_pieces,
)

SHARDS = 16


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected toxic severity, grade and verdict of every document."""
    texts = read(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), "toxic")
    return toxicity.score_toxicity(texts, toxicity.fit_toxicity(texts, labels)) \
        .withColumnRenamed("id", "doc_id")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    documents = read(spark, sf_dir, "documents")
    return quality_rules.judge_quality(documents.select(F.col("doc_id").alias("id"), "text", "lang"),
                                       quality_rules.language_references(documents)) \
        .withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A shard, a place in it, and the shard after growth by one, for every document."""
    rows = read(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", SHARDS, ("text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % of shared three-word shingles; the document
    with a group's least id is the one to keep."""
    texts = read(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    found = near_duplicates.near_duplicates(texts, width=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once 100-byte strings seen earlier are cut."""
    texts = read(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return repeated_text.cut_repeats(
        texts, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
        lambda key, text, kept, removed, spans:
            (key, len(text), removed, spans, hashlib.sha256(kept).hexdigest()))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    texts = read(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return packing.pack(packing.token_pieces(texts)).withColumnRenamed("id", "doc_id")


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance weight of every document towards those labelled good, and the sample."""
    texts = read(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    return resampling.resample(texts, labels).withColumnRenamed("id", "doc_id")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The unigram piece ids of every document, and the digest of the text they decode to."""
    texts = read(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return unigram_pieces.encode_and_decode(texts).withColumnRenamed("id", "doc_id")


def conversation_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each rebuilt on the head of another: a hash
    of its id says how many turns (0 to 8) it takes from the first conversation of its
    block of five."""
    turns = read(spark, sf_dir, "conversations").select(F.col("conv_id").alias("id"), "turn", "role", "text")
    plan = turns.select("id").distinct().select(
        "id", (F.col("id") - F.pmod("id", F.lit(5))).alias("base"),
        (F.crc32(F.col("id").cast("string").cast("binary")) % 9).alias("head"))
    return prefix_trie.prefix_trie(turns, plan).select(
        F.col("id").alias("conv_id"), "depth", F.col("parent_id").alias("parent_conv_id"),
        F.col("n_members").alias("n_convs"), "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), "ends_sha256")


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut in three and rearranged for fill-in-the-middle training, with
    digests of the result and of the text restored from it."""
    texts = read(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return fill_in_middle.with_digests(fill_in_middle.fill_in_middle(texts)).withColumnRenamed("id", "doc_id")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document by the log-bilinear model and by word counts; a
    tenth of the documents, chosen by id, is held out of the training."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10
    texts = read(spark, sf_dir, "documents").select(
        F.col("doc_id").alias("id"), "text", (remainder == 0).alias("held_out"))
    return log_bilinear.score_texts(texts).withColumnRenamed("id", "doc_id")
