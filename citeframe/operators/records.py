"""Record identity and join-side helpers shared by the operators.

A citation *record* is identified by ``(source_file, record_no)``.  A file that
landed twice gives identical copies of its rows; every operator that reports per
record drops those copies first, with :func:`drop_landing_copies`, which shuffles
only the rows of files that hold copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ("source_file", "record_no")

# Row bound under which a lookup side is broadcast to every task.  Every side
# broadcast in this package is narrow (keys, ids, terms, names: at most three
# short columns), so the bound caps a broadcast at tens of megabytes.  Above it
# the join falls back to a shuffle join, which adaptive execution may still
# turn into a broadcast from runtime sizes.
BROADCAST_ROW_LIMIT = 1_000_000


def drop_landing_copies(df: DataFrame) -> DataFrame:
    """Keep one row per ``(source_file, record_no)``, shuffling only files with copies.

    One aggregation over the key columns finds the files in which a record occurs more
    than once.  Their rows are deduplicated by key (copies are identical rows); all other
    rows pass through in place.  The names of those files are a part of the input's file
    listing, which the planning process holds anyway.
    """
    copied = df.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1") \
        .select("source_file").distinct().collect()
    if not copied:
        return df
    again = F.lit(False)
    names = [row["source_file"] for row in copied if row["source_file"] is not None]
    if names:
        again = F.coalesce(F.col("source_file").isin(names), F.lit(False))
    if len(names) < len(copied):
        again = again | F.col("source_file").isNull()
    return df.where(~again).unionByName(df.where(again).dropDuplicates(list(RECORD_KEY)))


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Counts the rows (one cheap job over a small lookup table) and adds the
    broadcast hint when the count is within ``row_limit``; otherwise the frame
    is returned unchanged and Spark plans a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= row_limit else df


def needs_spread(df: DataFrame) -> bool:
    """True when ``df`` (ideally a plain scan) has fewer partitions than the
    cluster has cores.  Ask before adding joins: on a plan with broadcasts,
    adaptive execution would run those stages just to count partitions."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread_for_cpu(df: DataFrame, spread: bool | None = None) -> DataFrame:
    """Spread rows over all cores before a CPU-heavy step (XML or JSON parsing).

    A landed table can arrive as a few large files, each one scan task.  When
    the input has fewer partitions than the cluster has cores (``spread``,
    by default :func:`needs_spread` of ``df``), its rows are dealt round-robin
    to one partition per core, so the parse runs everywhere; on a large input
    (many more splits than cores) nothing changes.
    """
    if spread if spread is not None else needs_spread(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df
