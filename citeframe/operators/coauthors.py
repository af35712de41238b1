"""Connected components of the co-authorship graph.

Nodes are author names; two names are linked when they appear in one record.
Emitting every pair of co-authors would be quadratic in the size of an author
list (some records have hundreds), so each record is linked as a star to its
least name instead: the same components, with edges linear in the author rows.

Components come from :mod:`citeframe.operators.components`, which needs few rounds
on long chains too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeframe.operators.components import connected_components
from citeframe.operators.stats import author_names


def star_edges(memberships: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) linking each record's names to the record's least name.
    ``memberships`` has ``record`` and ``author_name``."""
    hubs = memberships.groupBy("record").agg(F.min("author_name").alias("b"))
    return memberships.join(hubs, "record").select(F.col("author_name").alias("a"), "b")


def coauthor_groups(memberships: DataFrame) -> DataFrame:
    """``author_name, component, component_size`` for every distinct name."""
    linked = connected_components(star_edges(memberships)).withColumnRenamed("node", "author_name")
    labels = memberships.select("author_name").distinct().join(linked, "author_name", "left") \
        .select("author_name", F.coalesce("component", "author_name").alias("component")).checkpoint()
    # With both sides stored, adaptive execution can split the rows of a giant component.
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return labels.join(sizes, "component").select("author_name", "component", "component_size")


def record_names(citations: DataFrame) -> DataFrame:
    """``record`` and ``author_name`` (``LastName + ' ' + Initials``), each pair once."""
    return author_names(citations).select(
        F.struct("source_file", "record_no").alias("record"), "author_name").distinct()


def coauthor_components(citations: DataFrame) -> DataFrame:
    """Components of author names linked by appearing in one record."""
    return coauthor_groups(record_names(citations))
