"""The prefix trie of conversations that are put together from parts of others.

A rebuilt conversation is the head of a base conversation followed by the rest of its
own turns.  Its texts are never put together.  Every prefix has a fingerprint, the sum of
``code * BASE ** place`` over its turns modulo a prime; such sums compose, so the
fingerprint of a rebuilt prefix follows from those of the base's head and of its own
turns.  Prefixes with equal fingerprints are one node of the trie.

Equality is checked, not assumed: each row refers to its last turn by a code.  Two
different turns with one code, or a node whose members differ in their last turn or in
the node before it, make the work start again with other codes.
"""

from __future__ import annotations

import hashlib
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeframe.session import checkpoint_dir

# Primes below 2**31, so that products fit in 64 bits, and a base for each.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525)

NODE = ["depth", "h0", "h1"]


def _power(which: int, exponent: Column, inverse: bool = False) -> Column:
    """The base (or its inverse) to the power of ``exponent`` modulo the prime, by bits."""
    prime = PRIMES[which]
    base = pow(BASES[which], -1 if inverse else 1, prime)
    squares = F.array(*(F.struct(F.lit(1 << bit).cast("bigint").alias("bit"),
                                 F.lit(pow(base, 1 << bit, prime)).cast("bigint").alias("square"))
                        for bit in range(40)))
    return F.aggregate(squares, F.lit(1).cast("bigint"), lambda product, step: F.when(
        exponent.bitwiseAND(step["bit"]) != 0, product * step["square"] % prime).otherwise(product))


def numbered_turns(turns: DataFrame, seed: int) -> DataFrame:
    """``id, place, code, n_bytes, total_bytes, h0, h1`` per turn: its place from 1, its
    code, and the bytes and fingerprint of the turns up to it.

    Turns are sorted in ranges.  Sums run within a range and are then shifted by what
    lies before it, so even one conversation of any length is spread over tasks.
    """
    order = ("turn", "role", "text")
    # Texts are shuffled once; from then on a row's number in its range keeps the order.
    ranges = turns.where("id IS NOT NULL").select(
        "id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in order[1:])) \
        .repartitionByRange("id", *order).sortWithinPartitions("id", *order).select(
            "id", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("nth"),
            F.xxhash64(F.lit(seed), "role", "text").alias("code"),
            F.octet_length("text").cast("bigint").alias("n_bytes")).checkpoint()
    inner = Window.partitionBy("range", "id").orderBy("nth")
    local = ranges.withColumn("place", F.row_number().over(inner).cast("bigint"))
    running = inner.rowsBetween(Window.unboundedPreceding, 0)
    for k, prime in enumerate(PRIMES):
        term = F.pmod("code", F.lit(prime)) * _power(k, F.col("place")) % prime
        local = local.withColumn(f"t{k}", term)
    local = local.select("range", "id", "place", "code", "n_bytes", F.sum("n_bytes").over(running).alias("total_bytes"),
                         *((F.sum(f"t{k}").over(running) % p).alias(f"h{k}") for k, p in enumerate(PRIMES)))
    last = F.max_by(F.struct("place", "total_bytes", "h0", "h1"), "place").alias("last")
    before = Window.partitionBy("id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)

    def earlier(column: str) -> Column:
        return F.coalesce(F.sum(column).over(before), F.lit(0)).cast("bigint")

    starts = local.groupBy("id", "range").agg(last).select("id", "range", "last.*") \
        .withColumn("places", earlier("place"))
    for k, prime in enumerate(PRIMES):
        starts = starts.withColumn(f"h{k}", F.col(f"h{k}") * _power(k, F.col("places")) % prime)
    starts = starts.select("id", "range", "places", earlier("total_bytes").alias("bytes"),
                           *((earlier(f"h{k}") % p).alias(f"s{k}") for k, p in enumerate(PRIMES)))
    return local.join(starts, ["id", "range"]).select(
        "id", (F.col("places") + F.col("place")).alias("place"), "code", "n_bytes",
        (F.col("bytes") + F.col("total_bytes")).alias("total_bytes"),
        *(((F.col(f"s{k}") + _power(k, F.col("places")) * F.col(f"h{k}") % p) % p).alias(f"h{k}")
          for k, p in enumerate(PRIMES)))


def rebuilt_prefixes(numbered: DataFrame, plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every prefix of every rebuilt conversation, and the whole conversations.

    ``numbered`` comes from :func:`numbered_turns`; ``plan`` has ``id``, ``base`` and
    ``head`` per conversation.  Both results have ``id``, the node's key and
    ``total_bytes``; prefixes also have ``code`` and ``n_bytes`` of the last turn.
    """
    sums = ("place", "total_bytes", "h0", "h1")
    # A right side with other column names, so that the joins are free of clashes.
    bases = numbered.select(F.col("id").alias("base"), "place", "code", "n_bytes", "total_bytes", "h0", "h1")
    heads = plan.join(bases, "base").where("place <= head").select("id", "code", "n_bytes", *sums)
    own = numbered.join(plan.select("id", "head"), "id")
    joint = heads.groupBy("id").agg(F.max_by(F.struct(*sums), "place").alias("of_base"))
    cuts = own.groupBy("id").agg(
        F.max_by(F.struct(*sums), F.when(F.col("place") <= F.col("head"), F.col("place"))).alias("at_cut"),
        F.max_by(F.struct(*sums), "place").alias("at_end"))
    zero = F.struct(*(F.lit(0).cast("bigint").alias(name) for name in sums))
    parts = plan.select("id", "head").join(joint, "id", "left").join(cuts, "id", "left").select(
        "id", "head", *(F.coalesce(name, zero).alias(name) for name in ("of_base", "at_cut", "at_end")))

    def composed(place: Column, total: Column, hashes: list[Column]) -> list[Column]:
        """Key and bytes of the base's head followed by the own turns from the cut to ``place``."""
        made = [(F.col("of_base.place") + place - F.col("head")).alias("depth")]
        for k, prime in enumerate(PRIMES):
            rest = F.pmod(hashes[k] - F.col(f"at_cut.h{k}"), F.lit(prime))
            moved = rest * _power(k, F.col("head") - F.col("of_base.place"), inverse=True) % prime
            made.append(((F.col(f"of_base.h{k}") + moved) % prime).alias(f"h{k}"))
        return [*made, (F.col("of_base.total_bytes") + total - F.col("at_cut.total_bytes")).alias("total_bytes")]

    rest = own.where("place > head").drop("head").join(parts, "id").select(
        "id", "code", "n_bytes", *composed(F.col("place"), F.col("total_bytes"), [F.col("h0"), F.col("h1")]))
    root = parts.select("id", F.lit(None).cast("bigint").alias("code"), F.lit(0).cast("bigint").alias("n_bytes"),
                        *(F.lit(0).cast("bigint").alias(name) for name in (*NODE, "total_bytes")))
    prefixes = heads.withColumnRenamed("place", "depth").unionByName(rest).unionByName(root)
    end = F.col("at_end")
    has_rest = end["place"] > F.col("head")
    full = composed(end["place"], end["total_bytes"], [end["h0"], end["h1"]])
    names = (*NODE, "total_bytes")
    whole = parts.select("id", *(F.when(has_rest, column).otherwise(F.col("of_base")[name]).alias(to) for column, name, to
                                 in zip(full, ("place", "h0", "h1", "total_bytes"), names)))
    return prefixes, whole


def id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each node of ``members``.

    Ids are joined in short runs first; a node's runs then pass through one hash in
    order, so no task holds all ids of a node.
    """
    run = F.array_join(F.sort_array(F.collect_list("id")), ",")
    runs = members.groupBy(*NODE, F.shiftright("id", 12).alias("run")).agg(run.alias("ids")) \
        .repartition(*NODE).sortWithinPartitions(*NODE, "run")

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "digest"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], [*NODE, "digest"])

    return runs.select(*NODE, "ids").mapInArrow(digest, "depth long, h0 long, h1 long, digest string")


def _one_to_one(turns: DataFrame, seed: int) -> bool:
    """Whether no two different turns have the same code."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    codes = turns.groupBy(F.xxhash64(F.lit(seed), role, text).alias("code")).agg(
        (F.min(F.struct(role, text)) == F.max(F.struct(role, text))).alias("one"))
    return codes.agg(F.bool_and("one")).first()[0] is not False


def prefix_trie(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per node of the trie of rebuilt conversations.

    ``turns`` has ``id``, ``turn``, ``role`` and ``text``; ``plan`` has, once per
    conversation, ``id``, ``base`` and ``head``: it becomes the first ``head`` turns of
    ``base`` (all if there are fewer, none if it is absent) and its own turns after the
    first ``head``.  Turns are ordered by ``turn``, null first, then role and text; null roles
    and texts are empty, rows without an id are left out, further columns are ignored.

    Result: ``id`` (least member), ``depth``, ``parent_id``, ``n_members``, ``n_children``,
    ``n_leaves``, ``saved_bytes`` (bytes of last texts that members share, over the
    subtree) and ``ends_sha256`` (of the ids of members that end here).  The root stands
    for the empty prefix.  An empty plan gives no rows.

    Sums over subtrees need no walk.  The least member of a node is its owner, so every
    conversation owns the lower end of its path: what lies above is shared with a lesser
    one.  Each member adds to a node its shared bytes below it and its own leaf, if any.
    """
    checkpoint_dir(turns.sparkSession)
    plan = plan.where("id IS NOT NULL").select("id", "base", F.col("head").cast("bigint").alias("head")).checkpoint()
    for seed in count():
        if not _one_to_one(turns, seed):
            continue
        prefixes, whole = rebuilt_prefixes(numbered_turns(turns, seed).checkpoint(), plan)
        before = [F.when(F.col("depth") > 0, F.pmod(
            F.col(f"h{k}") - F.pmod("code", F.lit(p)) * _power(k, F.col("depth")) % p, F.lit(p))).alias(f"p{k}")
            for k, p in enumerate(PRIMES)]
        prefixes = prefixes.select("*", *before).checkpoint()
        last = F.struct("p0", "p1", "code")
        nodes = prefixes.groupBy(*NODE).agg(
            F.min("id").alias("owner"), F.count(F.lit(1)).alias("n_members"), F.min(last).alias("last"),
            (F.min(last) == F.max(last)).alias("same"),
            F.min(F.col("total_bytes") - F.col("n_bytes")).alias("bytes_before")).checkpoint()
        if nodes.agg(F.bool_and("same")).first()[0] is not False:
            break

    parent = [(F.col("depth") - 1).alias("depth"), F.col("last.p0").alias("h0"), F.col("last.p1").alias("h1")]
    children = nodes.where("depth > 0").groupBy(*parent).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    owned = nodes.groupBy(F.col("owner").alias("id")).agg(
        F.min(F.struct("depth", "bytes_before")).alias("top"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    shares = whole.join(owned, "id", "left").select(
        "id", F.coalesce("top.depth", F.col("depth") + 1).alias("own_depth"),
        F.coalesce("top.bytes_before", "total_bytes").alias("shared_bytes"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    saved = F.when(F.col("own_depth") > F.col("depth"),
                   F.col("shared_bytes") - F.col("total_bytes") + F.col("n_bytes")).otherwise(0)
    below = prefixes.select("id", *NODE, "total_bytes", "n_bytes").join(shares, "id").groupBy(*NODE).agg(
        F.sum("leaf").alias("n_leaves"), F.sum(saved).alias("saved_bytes"))
    above = nodes.select(F.col("owner").alias("parent_id"), (F.col("depth") + 1).alias("depth"),
                         F.col("h0").alias("p0"), F.col("h1").alias("p1"))
    return nodes.join(below, NODE).join(id_digests(whole), NODE, "left") \
        .select("*", "last.p0", "last.p1").join(above, ["depth", "p0", "p1"], "left").select(
            F.col("owner").alias("id"), "depth", "parent_id", "n_members", "n_children", "n_leaves", "saved_bytes",
            F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
