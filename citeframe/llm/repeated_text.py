"""Find and cut byte strings that occur earlier in the collection.

A string of ``LENGTH`` bytes that also starts earlier (in a text with a lesser id, or
further left in the same text) is a repeat.  Steps:

0. Of equal texts all but the first are repeats as a whole and need no search.
1. In every ``LENGTH``-byte window the ``GRAM``-byte substring with the least hash is
   its anchor.  Equal windows have equal anchors at equal places, so only text around
   anchors that occur more than once can repeat.
2. The pieces around equal anchors are aligned and meet in one task, where the
   suffixes of all pieces are sorted column by column, from the last to the first.
   Each round puts one more symbol in front of every piece's suffix, takes the new
   order from the old by a stable sort of that column, and updates how far neighbours
   agree.  Neighbours that agree on ``LENGTH`` bytes hold a repeat.
3. An anchor that occurs too often for one task is handled in parts.  Windows that are
   the first of their kind in a part meet again in narrower groups, whose pieces agree
   on 92 bytes and then on all 100, so no task holds more than ``PART`` pieces.
4. The repeats found are gathered per text, merged and cut.

Pieces have a fixed width, so the number of rounds does not depend on text length.
Sorted columns stream from one shuffle, which takes the place of files kept between
rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeframe.llm.text import map_rows

LENGTH = 100
GRAM = 32
REACH = LENGTH - GRAM  # bytes of a window that can lie before its anchor

# Pieces of one group that a task compares together.
PART = 500_000

# Windows of a piece start up to this many bytes before what the pieces of a group have in
# common: around anchors, and in the two narrower groupings of anchors that fill several parts.
REACHES = (REACH, 8, 0)

PIECES = "id long, code long, gram long, place int, piece binary"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LOW = np.uint64(0xFFFFFFFF)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the anchors of all windows of ``text``, in order."""
    if len(text) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    codes = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    width, factor = 1, _ODD
    with np.errstate(over="ignore"):
        while width < GRAM:  # hashes of 2, 4, ... bytes; GRAM is a power of two
            codes = codes[:-width] * factor + codes[width:]
            factor = factor * factor
            width *= 2
        codes = (codes ^ (codes >> np.uint64(32))) * _MIX
        codes ^= codes >> np.uint64(32)
    # The least hash of each window; the leftmost of equal ones.
    least = (codes & ~_LOW) | np.arange(len(codes), dtype=np.uint64)
    width = 1
    while width <= REACH:
        step = min(width, REACH + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    places = (least & _LOW).astype(np.int32)
    places = places[np.concatenate([[True], places[1:] != places[:-1]])]
    return codes[places].view(np.int64), places


def repeated_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose ``gram`` occurs elsewhere, of a stream sorted by ``gram``, ``code``,
    ``place`` and ``id``.  Of equal texts only the first one's rows count."""
    held, last, seen = None, None, None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("gram", "code", "place")])
        before = np.concatenate([keys[:, :1] + 1 if seen is None else seen, keys[:, :-1]], axis=1)
        seen = keys[:, -1:] if batch.num_rows else seen
        batch = batch.filter(pa.array((keys != before[:, :batch.num_rows]).any(axis=0)))
        if not batch.num_rows:
            continue
        grams = batch.column("gram").to_numpy()
        same = grams[1:] == grams[:-1]
        keep = np.zeros(len(grams), bool)
        keep[1:] |= same
        keep[:-1] |= same
        if last is not None and grams[0] == last:
            keep[0] = True
            if held is not None:
                yield held
        # Whether the last row repeats may show only in the next batch.
        held = None if keep[-1] else batch.slice(batch.num_rows - 1)
        last = grams[-1]
        if keep.any():
            yield batch.filter(pa.array(keep))


def repeats(pieces: np.ndarray, starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Which windows of aligned pieces repeat one of a lesser rank.

    ``pieces`` has one row of equal width per piece, of which columns ``starts`` to
    ``ends`` are text.  The result has a column for each window start.
    """
    count, width = pieces.shape
    reach = width - LENGTH
    columns = np.ascontiguousarray(pieces.T)
    order = np.arange(count)
    # differ[r]: the first column where the r-th suffix and the one before it differ.
    differ = np.full(count + 1, width, np.int16)
    found = np.zeros((count, reach + 1), bool)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        following = np.full(count + 1, column, np.int16)
        if len(same):
            spans = np.empty(2 * len(same), np.int64)
            spans[0::2], spans[1::2] = moved[same - 1] + 1, moved[same] + 1
            following[same] = np.minimum.reduceat(differ, spans)[0::2]
        order, differ = order[moved], following
        if column > reach:
            continue
        whole = (starts[order] <= column) & (column + LENGTH <= ends[order])
        runs = np.flatnonzero(differ[:count] - column < LENGTH)
        if len(runs) == count or not whole.any():
            continue
        ranked = np.where(whole, ranks[order], count)
        first = np.repeat(np.minimum.reduceat(ranked, runs), np.diff(np.append(runs, count)))
        found[order[whole & (ranked > first)], column] = True
    return found


def complete_groups(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[tuple[pa.Table, bool]]:
    """The groups of a stream sorted by ``gram``, all that end in a batch together.

    A group of ``part`` rows or more comes in parts of its own, marked True.
    """
    rest: list[pa.RecordBatch] = []
    current, large = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        grams = batch.column("gram").to_numpy()
        turns = np.flatnonzero(grams[1:] != grams[:-1]) + 1
        if grams[0] != current:
            if rest:
                yield pa.Table.from_batches(rest), large
            rest, large = [], False
        elif large and len(turns):
            yield pa.Table.from_batches([*rest, batch.slice(0, turns[0])]), True
            batch, turns = batch.slice(turns[0]), turns[1:] - turns[0]
            rest, large = [], False
        if len(turns):
            yield pa.Table.from_batches([*rest, batch.slice(0, turns[-1])]), False
            batch, rest = batch.slice(turns[-1]), []
        rest.append(batch)
        current = grams[-1]
        if sum(held.num_rows for held in rest) >= part:
            yield pa.Table.from_batches(rest), True
            rest, large = [], True
    if rest:
        yield pa.Table.from_batches(rest), large


def compare(rows: pa.Table, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Aligned pieces of ``rows``, where their text starts and ends, and their repeats."""
    grams, ids, places = (rows.column(c).to_numpy() for c in ("gram", "id", "place"))
    starts = reach - np.minimum(places, reach)
    pieces = np.zeros((len(grams), reach + LENGTH), np.uint8)
    ends = starts.copy()
    for at, piece in enumerate(rows.column("piece").to_pylist()):
        ends[at] += len(piece)
        pieces[at, starts[at]:ends[at]] = np.frombuffer(piece, np.uint8)
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (ids[1:] != ids[:-1]) | (places[1:] != places[:-1])
    return pieces, starts, ends, repeats(pieces, starts, ends, np.cumsum(new) - 1)


def repeated_stretches(batches: Iterator[pa.RecordBatch], reach: int, part: int) -> Iterator[pa.RecordBatch]:
    """``id, code, begin, end`` of the repeats in a stream of pieces sorted by ``gram``,
    ``id`` and ``place``; of a group in parts, the repeats within each part."""
    for rows, _ in complete_groups(batches, part):
        found = compare(rows, reach)[-1]
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        offset = rows.column("place").to_numpy()[row] - reach
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows.column("id").to_numpy()[row]), pa.array(rows.column("code").to_numpy()[row]),
             pa.array((offset + begin).astype(np.int32)),
             pa.array((offset + end - 1 + LENGTH).astype(np.int32))], ["id", "code", "begin", "end"])


def undecided_pieces(batches: Iterator[pa.RecordBatch], reach: int, narrower: int,
                     part: int) -> Iterator[pa.RecordBatch]:
    """Narrower pieces for the windows that are the first of their kind in one part of a
    large group, keyed by what all windows of such a piece have in common."""
    for rows, large in complete_groups(batches, part):
        if not large:
            continue
        pieces, starts, ends, found = compare(rows, reach)
        columns = np.arange(reach + 1)
        open_windows = ~found & (starts[:, None] <= columns) & (columns + LENGTH <= ends[:, None])
        for first in range(0, reach + 1, narrower + 1):
            first = min(first, reach - narrower)
            chosen = np.flatnonzero(open_windows[:, first:first + narrower + 1].any(axis=1))
            common = [xxhash.xxh3_64_intdigest(pieces[at, first + narrower:first + LENGTH].tobytes()) for at in chosen]
            texts = [pieces[at, max(starts[at], first):min(ends[at], first + narrower + LENGTH)].tobytes()
                     for at in chosen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows.column("id").to_numpy()[chosen]), pa.array(rows.column("code").to_numpy()[chosen]),
                 pa.array(np.array(common, np.uint64).view(np.int64)),
                 pa.array((rows.column("place").to_numpy()[chosen] - reach + first + narrower).astype(np.int32)),
                 pa.array(texts, pa.binary())], ["id", "code", "gram", "place", "piece"])


def find_stretches(pieces: DataFrame, part: int) -> DataFrame:
    """``id, code, begin, end`` of all repeats among ``pieces`` with equal ``gram``.

    Both uses of a grouping read one shuffle.  The last grouping needs no parts: of equal
    windows it gets one for each part before.
    """
    found = None
    for reach, narrower in zip(REACHES, (*REACHES[1:], None)):
        grouped = pieces.repartition("gram").sortWithinPartitions("gram", "id", "place")
        size = part if narrower is not None else 2**62
        here = grouped.mapInArrow(lambda batches, reach=reach, size=size: repeated_stretches(batches, reach, size),
                                  "id long, code long, begin int, end int")
        found = here if found is None else found.unionByName(here)
        if narrower is not None:
            pieces = grouped.mapInArrow(
                lambda batches, reach=reach, narrower=narrower: undecided_pieces(batches, reach, narrower, part),
                PIECES)
    return found


def merged(stretches: list | None) -> list[tuple[int, int]]:
    """Maximal runs covered by ``stretches`` (``begin``, ``end``), which may overlap."""
    runs: list[list[int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in stretches or ()):
        if runs and begin <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([begin, end])
    return [tuple(run) for run in runs]


def cut_repeats(texts: DataFrame, schema: str, row: Callable, part: int = PART) -> DataFrame:
    """Apply ``row(*columns, kept, removed, spans)`` to every row of ``texts``.

    ``texts`` has an integer ``id``, a ``text`` and any other columns; ``row`` gets them
    in order, the text as UTF-8 bytes, then the bytes that are left, how many were
    removed and in how many runs, and returns a row of ``schema``.  A null text counts
    as empty.  Rows that repeat an id and text are one text; a null id comes last.
    ``part`` bounds the pieces that a task compares together, not what is found.
    """
    order = texts.columns
    # Numbered fields, so that columns of any name pass through.
    others = {name: f"c{at}" for at, name in enumerate(order) if name != "text"}
    rows = texts.select(
        F.coalesce(F.col("id").cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.struct(*(F.col(name).alias(field) for name, field in others.items())).alias("others")) \
        .withColumn("code", F.xxhash64("text"))

    marked = map_rows(rows.select("id", "code", "text"), "id long, code long, grams array<long>, places array<int>",
                      lambda key, code, text: (key, code, *anchors(text)))
    places = marked.select("id", "code", F.explode(F.arrays_zip("grams", "places")).alias("at")) \
        .select("id", "code", F.col("at.grams").alias("gram"), F.col("at.places").alias("place")) \
        .repartition("gram").sortWithinPartitions("gram", "code", "place", "id") \
        .mapInArrow(repeated_only, "id long, code long, gram long, place int") \
        .groupBy("id", "code").agg(F.collect_set(F.struct("place", "gram")).alias("anchors"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, code, text, found in zip(*(batch.column(c) for c in ("id", "code", "text", "anchors"))):
                whole, found = text.as_py(), found.values
                at = found.field("place").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(at), pa.int64()), pa.array([code.as_py()] * len(at), pa.int64()),
                     found.field("gram"), found.field("place"),
                     pa.array([whole[max(0, p - REACH):p + LENGTH] for p in at.tolist()], pa.binary())],
                    ["id", "code", "gram", "place", "piece"])

    same = ["code", F.crc32("text").alias("check"), F.octet_length("text").alias("end")]
    first = rows.select("id", *same).where(F.col("end") >= LENGTH).groupBy("code", "check", "end") \
        .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = rows.select("id", *same).join(first, ["code", "check", "end"]).where("id > first") \
        .select("id", "code", F.lit(0).alias("begin"), "end")

    # Both joins take the same columns of the texts, so Spark shuffles the texts once.
    stretches = find_stretches(rows.join(places, ["id", "code"]).mapInArrow(pieces, PIECES), part) \
        .unionByName(copies) \
        .groupBy("id", "code").agg(F.collect_list(F.struct("begin", "end")).alias("stretches"))

    def cut(text, fields, stretches):
        runs = merged(stretches)
        kept, at = [], 0
        for begin, end in runs:
            kept.append(text[at:begin])
            at = end
        kept = b"".join([*kept, text[at:]])
        given = (text if name == "text" else fields[others[name]] for name in order)
        return row(*given, kept, len(text) - len(kept), len(runs))

    return map_rows(rows.join(stretches, ["id", "code"], "left").select("text", "others", "stretches"), schema, cut)
