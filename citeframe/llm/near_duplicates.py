"""Near-duplicate texts by bottom-k sketches of word shingles.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a
threshold.  One hash function orders all shingles, and a text's sketch keeps its
``SKETCH`` least hashes:

1. Texts with equal shingle sets collapse into one representative.
2. Inverted lists of the retained values bring similar texts together.  A text enters
   only the lists of its rarest values, as many as two linked texts cannot both miss,
   so a passage that countless texts share makes no long list.
3. In a list, the sketch of the union of two texts estimates their similarity; texts
   that might be similar, directly or through others, form a group.
4. In a group, links are decided on the full shingle sets.

Long lists and groups are cut into blocks and every two blocks meet in one task, so
no task holds more than two blocks.  Tasks report just enough links to connect what
they found connected, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeframe.llm.text import WordCache, map_rows
from citeframe.operators.components import connected_components
from citeframe.session import checkpoint_dir

SKETCH = 32

# Texts of a long list, and shingles of a large group, that go into one block.  Each text
# travels once per block of its list or group, so blocks are as large as a task can hold.
LIST_BLOCK = 4096
GROUP_BLOCK = 400_000

# How many standard deviations a sketch may stray from the true similarity before a
# link is lost: less than one link in ten million.
SIGMAS = 5.2

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def shingle_hashes(text: str | None, width: int, cache: WordCache) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words.

    A-Z count as a-z; words end at ASCII white space.  A text with fewer words is one
    shingle; a text without words (or null) has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - width + 1)
    hashes = np.full(runs, min(len(words), width), np.uint64)
    for at in range(min(len(words), width)):
        hashes = (hashes * _ODD) ^ codes[at:at + runs]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return np.unique(hashes ^ (hashes >> np.uint64(29)))


def least_overlap(share: float, size: int) -> int:
    """Values that the sketch of a set of ``size`` shares with that of any linked set."""
    if size > SKETCH:
        return max(1, math.floor(share * SKETCH - 1.25 * SIGMAS * math.sqrt(SKETCH * share * (1 - share))))
    return max(1, math.ceil(share * size) - max(0, math.floor(size / share) - SKETCH))


def connect(sets: list[np.ndarray], linked: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> list[int]:
    """For each set the place of the first set that it is connected with.

    ``linked(i, others, shared)`` tells which ``others`` are linked with set ``i``,
    given how many values each shares with it.  A set that is reached leaves the search,
    so a group of near copies takes little more than one pass.
    """
    places = np.arange(len(sets))
    if len(sets) < 2:
        return places.tolist()
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(values), np.int32)
    rest = places.copy()  # the sets not reached yet, and their values in ``codes``
    while len(rest) > 1:
        first, waiting, reached = rest[0], [rest[0]], np.arange(len(rest)) == 0
        while len(rest):
            if reached.any():
                codes = codes[np.repeat(~reached, sizes[rest])]
                rest = rest[~reached]
            if not waiting or not len(rest):
                break
            i = waiting.pop()
            marked[own[i]] = 1
            shared = np.add.reduceat(marked[codes], np.cumsum(sizes[rest]) - sizes[rest])
            marked[own[i]] = 0
            some = np.flatnonzero(shared)
            found = some[linked(i, rest[some], shared[some])]
            reached = np.isin(np.arange(len(rest)), found)
            places[rest[found]] = first
            waiting.extend(rest[found].tolist())
    return places.tolist()


def connect_sketches(share: float, sizes: np.ndarray, sketches: list[np.ndarray]) -> list[int]:
    """Connect the sets whose union's sketch allows a similarity of ``share``."""
    full = np.uint64(2**64 - 1)
    padded = np.full((len(sketches), SKETCH), full)
    for at, sketch in enumerate(sketches):
        padded[at, :len(sketch)] = sketch
    tops = np.where(sizes > SKETCH, padded[:, -1], full)

    def linked(i: int, others: np.ndarray, shared: np.ndarray) -> np.ndarray:
        # Both sketches are complete up to the lesser of their greatest values.
        limit = np.minimum(tops[i], tops[others])
        own = np.searchsorted(sketches[i], limit, "right")
        theirs = ((padded[others] <= limit[:, None]) & (padded[others] < full)).sum(axis=1)
        union = own + theirs - shared
        slack = np.where(limit < full, SIGMAS * np.sqrt(share * (1 - share) / union), 1e-9)
        return shared / union >= share - slack

    return connect(sketches, linked)


def connect_sets(percent: int, sets: list[np.ndarray]) -> list[int]:
    """Connect the sets whose similarity is ``percent`` or more, exactly."""
    sizes = np.array([len(s) for s in sets])

    def linked(i: int, others: np.ndarray, shared: np.ndarray) -> np.ndarray:
        return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

    return connect(sets, linked)


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a stream sorted by ``keys``, holding one frame and one group at most."""
    rest: pd.DataFrame | None = None
    for frame in frames:
        if not len(frame):
            continue
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        turns = np.flatnonzero((frame[keys].to_numpy()[1:] != frame[keys].to_numpy()[:-1]).any(axis=1)) + 1
        edges = [0, *turns.tolist()]
        for start, end in zip(edges, edges[1:]):
            yield frame.iloc[start:end]
        rest = frame.iloc[edges[-1]:]
    if rest is not None:
        yield rest


def links_within(rows: DataFrame, key: str, weight: str, columns: list[str], schema: str,
                 block: int, connected: Callable[[pd.DataFrame], list[int]]) -> DataFrame:
    """Links ``a``, ``b`` between the ids that ``connected`` joins in each group ``key``.

    ``weight`` is the column with the group's size; larger groups are cut into blocks of about ``block``
    and every two blocks are compared in a task of their own.
    """
    blocks = F.ceil(F.col(weight) / block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    paired = rows.withColumn("_own", own).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .select(F.col(key).alias("_key"), F.least("_own", "_other").alias("_low"),
                F.greatest("_own", "_other").alias("_high"), "id", *columns)
    keys = ["_key", "_low", "_high"]

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = [], []
        for group in whole_groups(frames, keys):
            if len(group) > 1:
                ids = group["id"].to_numpy()
                for at, place in enumerate(connected(group)):
                    if place != at:
                        first.append(ids[place])
                        second.append(ids[at])
        yield pd.DataFrame({"a": first, "b": second})

    return paired.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(links, schema)


def near_duplicates(texts: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` for each row of ``texts`` (``id``, ``text``).

    ``component`` is the least id reachable over links.  Texts without words, null
    ones included, are linked with nothing and keep their own id; so do rows without
    an id.  Rows that repeat an id are judged each by its own text.
    """
    checkpoint_dir(texts.sparkSession)
    texts = texts.select("id", "text")
    kind = dict(texts.dtypes)["id"]
    share = percent / 100
    codes = WordCache(xxhash.xxh3_64_intdigest)

    def sketch(key, text):
        hashes = shingle_hashes(text, width, codes)
        return (key, len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None,
                hashes[:SKETCH].view(np.int64).tolist())

    sketched = map_rows(texts.select("id", "text"),
                        f"id {kind}, size long, signature binary, sketch array<long>", sketch).checkpoint()
    distinct = sketched.where("signature IS NOT NULL AND id IS NOT NULL").groupBy("signature") \
        .agg(F.min(F.struct("id", "size", "sketch")).alias("r")) \
        .select("signature", "r.id", "r.size", "r.sketch").checkpoint()

    # How many of its rarest retained values a text is listed under, by its set's size.
    least = F.element_at(F.array(*(F.lit(least_overlap(share, n)) for n in range(1, SKETCH + 2))),
                         F.least("size", F.lit(SKETCH + 1)).cast("int"))
    retained = distinct.select("id", F.explode("sketch").alias("value"))
    repeated = retained.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = retained.join(repeated, "value").groupBy("id") \
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("found")) \
        .join(distinct.drop("signature"), "id") \
        .withColumn("_take", F.size("found") - least + 1).where("_take > 0") \
        .select("id", "size", "sketch", F.explode(F.slice("found", F.lit(1), F.col("_take"))).alias("at")) \
        .select("id", "size", "sketch", "at.n", "at.value")
    maybe = links_within(
        listed, "value", "n", ["size", "sketch"], f"a {kind}, b {kind}", LIST_BLOCK,
        lambda group: connect_sketches(share, group["size"].to_numpy(),
                                       [s.view(np.uint64) for s in group["sketch"]]))
    groups = connected_components(maybe)
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    grouped = groups.join(distinct.select(F.col("id").alias("node"), "signature", "size"), "node")
    grouped = grouped.join(grouped.groupBy("component").agg(F.sum("size").alias("n")), "component")

    def full_set(key, text, signature, group, n):
        hashes = shingle_hashes(text, width, codes).tobytes()
        return (key, hashes, group, n) if xxhash.xxh3_128_digest(hashes) == signature else None

    sets = map_rows(texts.join(grouped, texts["id"] == grouped["node"])
                    .select("id", "text", "signature", "component", "n"),
                    f"id {kind}, hashes binary, component {kind}, n long", full_set)
    links = links_within(
        sets, "component", "n", ["hashes"], f"a {kind}, b {kind}", GROUP_BLOCK,
        lambda group: connect_sets(percent, [np.frombuffer(h, np.uint64) for h in group["hashes"]]))
    components = connected_components(links)
    classes = distinct.select("signature", F.col("id").alias("node")).join(components, "node", "left") \
        .select("signature", F.coalesce("component", "node").alias("component"))
    return sketched.join(classes, "signature", "left").select(
        "id", F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))
