"""The standing of authors in a co-author network, as PageRank.

Two names are joined by as many links as there are records naming both, but no pair is
made to pass scores: what a name passes on through a record reaches all others there, so
one sum per record stands for its links.  Long author lists cost as much as their length.

Names that occur in exactly the same records have the same score and the same co-authors.
They travel as one class with its size; records and classes travel as numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeframe.session import checkpoint_dir

DAMPING = 0.85

# Scores are final once all further rounds together would change none by more than this share.
TOLERANCE = 0.003

# Pairs of names to compare in one place, on average, when co-authors are counted.
PAIRS = 1_000_000


def coauthor_counts(linked: DataFrame, n_links: int) -> DataFrame:
    """``class, n_met``: the names outside each class that share a record with it.

    ``linked`` has ``class, size, record``, and ``n_links`` is the sum over its records of
    the ordered pairs of names.  Classes are dealt to blocks, and a record goes to each pair
    of blocks as two short lists.  All meetings of two classes are thus in one place, where
    pairs are made and compared; only the lists are shuffled, never the pairs."""
    blocks = max(4, math.ceil(math.sqrt(n_links / PAIRS)))
    parts = linked.withColumn("block", F.pmod("class", F.lit(blocks))).repartition("record") \
        .groupBy("record", "block").agg(F.collect_list(F.struct("class", "size")).alias("members")) \
        .groupBy("record").agg(F.collect_list(F.struct("block", "members")).alias("parts"))
    places = F.flatten(F.transform("parts", lambda a: F.transform(
        F.filter("parts", lambda b: b["block"] >= a["block"]), lambda b: F.struct(
            a["block"].alias("block_a"), b["block"].alias("block_b"), a["members"].alias("a"), b["members"].alias("b")))))
    place = ["block_a", "block_b"]
    pairs = parts.select(F.inline(places)).repartition(blocks * (blocks + 1) // 2, *place) \
        .select(*place, F.inline("a").alias("class_a", "size_a"), "b") \
        .select(*place, "class_a", "size_a", F.inline("b").alias("class_b", "size_b")) \
        .where("block_a < block_b OR class_a < class_b").distinct()
    return pairs.select(F.inline(F.array(F.struct(F.col("class_a").alias("class"), F.col("size_b").alias("size")),
                                         F.struct(F.col("class_b").alias("class"), F.col("size_a").alias("size"))))) \
        .groupBy("class").agg(F.sum("size").alias("n_met"))


def pagerank(named: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``author_name, n_records, n_coauthors, score`` for distinct pairs ``record,
    author_name``.

    A name passes its score to its co-authors in proportion to shared records, or evenly
    to all names if it has none; all scores sum to 1.  Rounds go on until the scores
    settle, however many that takes.  As co-authorship goes both ways, each round can
    build on the last two (Chebyshev iteration), which takes about a third of the rounds.
    """
    checkpoint_dir(named.sparkSession)
    lists = named.groupBy("record").agg(F.collect_list("author_name").alias("names")) \
        .select(F.monotonically_increasing_id().alias("record"), "names").checkpoint()
    named = lists.select("record", (F.size("names") - 1).alias("others"), F.explode("names").alias("author_name"))
    # Sums of two hashes tell which names share all their records, in bounded space.
    names = named.groupBy("author_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("others").alias("n_links"),
        F.sum(F.xxhash64("record").cast("decimal(20,0)")).alias("_one"),
        F.sum(F.xxhash64(F.lit(1), "record").cast("decimal(20,0)")).alias("_two"))
    names = names.withColumn("class", F.xxhash64("n_records", "_one", "_two")).drop("_one", "_two").checkpoint()
    classes = names.groupBy("class").agg(F.count(F.lit(1)).alias("size"), F.first("n_records").alias("n_records"),
                                         F.first("n_links").alias("n_links"), F.min("author_name").alias("author_name")).checkpoint()
    linked = named.join(classes.where("n_links > 0"), "author_name").select("class", "size", "record").checkpoint()
    members = linked.groupBy("record").agg(F.collect_list("class").alias("classes")).checkpoint()
    sources = linked.groupBy("class").agg(F.collect_list("record").alias("records")) \
        .join(classes.select("class", "size", "n_records", "n_links"), "class").checkpoint()

    total, alone, n_links = names.agg(F.count(F.lit(1)), F.count(F.when(F.col("n_links") == 0, 1)),
                                      F.coalesce(F.sum("n_links"), F.lit(0))).first()
    # Names without co-authors all score the same, so what they pass on is known beforehand.
    passed = alone * (1 - damping) / (total - damping * alone) if total else 0.0
    base = (1 - damping + damping * passed) / total if total else 0.0

    moving = sources.select("class", F.lit(1.0 / max(total, 1)).alias("score"), F.lit(0.0).alias("before"))
    # Each round shrinks the error at least to this share, in the long run.
    shrinks = damping / (1 + math.sqrt(1 - damping ** 2))
    step, rest = 1.0, 1.0
    while rest > tolerance:
        scored = sources.join(moving, "class")
        shares = scored.select(F.explode("records").alias("record"), (F.col("size") * F.col("score") / F.col("n_links")).alias("share")) \
            .groupBy("record").agg(F.sum("share").alias("share"))
        received = members.join(shares, "record").select(F.explode("classes").alias("class"), "share") \
            .groupBy("class").agg(F.sum("share").alias("received"))
        # A name's own share is in the sum of each of its records and does not come back.
        passed_on = F.lit(base) + damping * (F.col("received") - F.col("n_records") * F.col("score") / F.col("n_links"))
        moving = classes.select("class", "n_records", "n_links").join(moving, "class").join(received, "class").select(
            "class", (step * passed_on + (1 - step) * F.col("before")).alias("score"), F.col("score").alias("before")).checkpoint()
        change = moving.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.abs("score"))).first()[0] or 0.0
        rest = change / (1 - shrinks)
        step = 1 / (1 - damping ** 2 * step / (2 if step == 1.0 else 4))
    final = moving.join(coauthor_counts(linked, n_links), "class", "left").select("class", "score", "n_met")
    return names.join(classes.select("class", "size"), "class").join(final, "class", "left").select(
        "author_name", "n_records",
        F.when(F.col("n_links") > 0, F.col("size") - 1 + F.coalesce("n_met", F.lit(0))).otherwise(0).alias("n_coauthors"),
        F.coalesce("score", F.lit(base)).alias("score"))
