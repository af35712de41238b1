"""Assign rows to shards by jump consistent hashing.

A key and the number of shards decide the shard; no ring table is kept.  When one
more shard is appended, a row either stays where it is or moves into the new
shard, and about one row in ``n + 1`` moves (Lamping and Veach, "A Fast, Minimal
Memory, Consistent Hash Algorithm").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The generator's multiplier, from the paper, and the modulus of 64-bit arithmetic.
MULTIPLIER = 2862933555777941757
MODULUS = str(2**64)

# A key of n shards takes ln(n) + 1 jumps on average; no 64-bit key needs this many
# even for millions of shards.
MAX_JUMPS = 128

# Each shard is numbered in this many independent parts, so that no task has to
# hold or sort a whole shard.
SLOT_PARTS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a 64-bit integer ``key``.

    Decimal arithmetic stands in for unsigned 64-bit products, which Spark's
    integers would reject as overflow.  A null key counts as 0.
    """
    unsigned = F.coalesce(key.cast("bigint"), F.lit(0)).cast("decimal(20,0)")
    start = F.struct(
        F.when(unsigned < 0, unsigned + F.lit(MODULUS).cast("decimal(20,0)"))
        .otherwise(unsigned).cast("decimal(20,0)").alias("state"),
        F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))

    def jump(at: Column, _: Column) -> Column:
        product = at["state"] * F.lit(MULTIPLIER).cast("decimal(19,0)") + F.lit(1)
        state = (product % F.lit(MODULUS).cast("decimal(20,0)")).cast("decimal(20,0)")
        draw = F.floor(state / F.lit(2**33)).cast("double") + 1
        moved = F.struct(state.alias("state"), at["next"].alias("shard"),
                         F.floor((at["next"] + 1) * (F.lit(float(2**31)) / draw)).alias("next"))
        return F.when(at["next"] < shards, moved).otherwise(at)

    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda at: at["shard"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int, order: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (with one more shard) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps, in no meaningful
    order.  Pass narrow rows: they are shuffled once.  A shard is numbered in
    parts: rows are ranked within (shard, part) by the key and the ``order``
    columns, and each part starts where the parts before it end, so a shard of any
    size is spread over many tasks.  The table of parts has at most ``shards`` x
    ``SLOT_PARTS`` rows, which bounds the broadcast.  Rows with a null key share
    shard and part.  Columns of these names that ``rows`` already has are replaced.
    """
    spread = F.xxhash64(F.col(key), *(F.col(c) for c in order))
    placed = rows.withColumns({
        "shard": jump_shard(F.xxhash64(key), shards),
        "grown_shard": jump_shard(F.xxhash64(key), shards + 1),
        "_part": F.pmod(spread, F.lit(SLOT_PARTS)).cast("int")})
    within = Window.partitionBy("shard", "_part").orderBy(key, *order)
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n")) \
        .select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return placed.withColumn("_rank", F.row_number().over(within)) \
        .join(F.broadcast(starts), ["shard", "_part"]) \
        .withColumn("slot", F.col("_start") + F.col("_rank") - 1) \
        .drop("_part", "_start", "_rank")
