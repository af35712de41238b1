"""Connected components of a graph given as edges, by alternating star steps.

In a large-star step every node links its greater neighbours to the least node it
knows; in a small-star step it links its lesser neighbours to that node.  The two
together shrink a component to a star around its least node in a number of rounds
that grows with the logarithm of its size, long chains included (Kiveris et al.,
"Connected Components in MapReduce and Beyond").  There is no round limit: the
steps end when every node is linked with the least node of its component alone.

A node with very many edges is safe: least neighbours are aggregated before the
shuffle, and the join back to the edges may be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeframe.session import checkpoint_dir


def _both_ways(edges: DataFrame, u: str, v: str, w: str) -> DataFrame:
    """Rows (``u``, ``w``) and (``v``, ``w``) for every row of ``edges``, as ``u`` and ``v``."""
    ends = F.array(F.struct(F.col(u).alias("u"), F.col(w).alias("v")),
                   F.struct(F.col(v).alias("u"), F.col(w).alias("v")))
    return edges.select(F.inline(ends))


def _relink(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Link both ends of every ``edges`` row (``u``, ``v``) to the least of ``u`` and its
    neighbours in ``source``, greater end first."""
    least = source.groupBy("u").agg(F.min(F.least("u", "v")).alias("least"))
    return _both_ways(edges.join(least, "u"), "u", "v", "least").where("u <> v") \
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether no node has two centres, a centre being its own."""
    centres = _both_ways(edges, "u", "v", "v").groupBy("u").agg((F.min("v") == F.max("v")).alias("one"))
    return centres.agg(F.bool_and("one")).first()[0] is not False


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's least node) for every node of
    ``edges`` (``a``, ``b``) that is linked to another; null ends are left out."""
    checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    while not _are_stars(edges):
        ways = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        # A node's edges to greater neighbours move to the least node it knows.
        linked = _relink(ways.where("v > u"), ways)
        edges = _relink(linked, linked).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
