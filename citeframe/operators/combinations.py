"""Treatments that trials test together.

A combination is reported if no larger one is tested by exactly the same trials.  Such
combinations are grown name by name: the trials that hold a combination and one name more
are looked at together, and all names they have in common join at once.  A combination is
kept only where it is reached in the order of its names, so each is found a single time
and trials are never paired with one another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeframe.functions.arrays import strip_ws
from citeframe.session import checkpoint_dir


def name_sets(trials: DataFrame) -> DataFrame:
    """``names`` (sorted, at least two) and ``n``, the trials that list exactly these."""
    listed = trials.where("nct_id IS NOT NULL").select(
        F.upper(strip_ws(F.col("nct_id"))).alias("trial"), F.explode("intervention_names").alias("name")).dropna()
    return listed.groupBy("trial").agg(F.array_sort(F.collect_set(F.upper(strip_ws(F.col("name"))))).alias("names")) \
        .where("size(names) > 1").groupBy("names").agg(F.count(F.lit(1)).alias("n"))


def treatment_combinations(trials: DataFrame) -> DataFrame:
    """``interventions``, ``n_trials`` that test them together, and ``n_exact``, those of
    them that test nothing else.

    There are as many steps as the longest chain of ever larger combinations, at most the
    length of the longest list.  Trials without an id and null names are skipped.
    """
    checkpoint_dir(trials.sparkSession)
    sets = name_sets(trials).checkpoint()
    holding = sets.select(F.array().cast("array<string>").alias("base"), F.lit("").alias("last"), "names", "n")
    first, found = True, []
    while first or not holding.isEmpty():
        later = F.col("names") if first else F.filter("names", lambda name: name > F.col("last"))
        tried = holding.select("base", F.explode(F.array_except(later, "base")).alias("last"), "names", "n")
        counts = tried.select("base", "last", F.explode("names").alias("name"), "n") \
            .groupBy("base", "last", "name").agg(F.sum("n").alias("n_trials"))
        # The added name itself is in all of these trials, so the greatest count is theirs.
        together = counts.withColumn("all", F.max("n_trials").over(Window.partitionBy("base", "last"))) \
            .where("n_trials = all").groupBy("base", "last", "n_trials") \
            .agg(F.array_sort(F.collect_list("name")).alias("grown"))
        in_order = F.filter("grown", lambda name: name < F.col("last")) == F.filter("base", lambda name: name < F.col("last"))
        grown = together.where(in_order).checkpoint()
        found.append(grown.select(F.col("grown").alias("names"), "n_trials"))
        holding = tried.join(grown.drop("n_trials"), ["base", "last"]) \
            .select(F.col("grown").alias("base"), "last", "names", "n").where("size(names) > size(base)").checkpoint()
        first = False
    return reduce(DataFrame.unionByName, found).where("size(names) > 1").join(sets, "names", "left").select(
        F.col("names").alias("interventions"), "n_trials", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_exact"))
