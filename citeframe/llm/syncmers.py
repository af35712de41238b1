"""Anchors and fingerprints of texts from closed syncmers of characters.

A run of ``K`` characters is a closed syncmer if, among the hashes of its inner runs of
``S`` characters, the least is that of the first or the last one.  The choice depends on
the run alone, so a passage that two texts share has the same anchors in both, at the same
distances.  Every ``K - S`` runs in a row hold at least one.  Texts are read with ``K - 1``
blank marks on either side, so texts of any length and in any script have anchors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 16
S = 11
KEPT = 64
EDGE = "\0" * (K - 1)
UNIT = 4  # bytes of a character in UTF-32


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time per row even where ``use``
    refers to it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column | str) -> Column:
    """All closed syncmers of ``text`` in order, as an array of ``place`` and ``code``.

    ``place`` counts characters from 0 and is negative where a run begins in the marks
    before the text; ``code`` is the run's hash.  Null and empty texts have none.
    """
    filled = F.when(F.length(text) > 0, F.encode(F.concat(F.lit(EDGE), text, F.lit(EDGE)), "UTF-32"))

    def inner_hashes(units: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(units) - S * UNIT + 1, F.lit(UNIT)),
                           lambda at: F.xxhash64(F.substring(units, at, F.lit(S * UNIT))))

    def chosen(inner: Column) -> Column:
        runs = F.filter(F.sequence(F.lit(0), F.size(inner) - (K - S) - 1), lambda at: F.least(
            inner[at], inner[at + K - S]) <= F.least(*(inner[at + step] for step in range(1, K - S))))
        return F.transform(runs, lambda at: F.struct(
            (at - len(EDGE)).alias("place"), F.xxhash64(inner[at], inner[at + K - S]).alias("code")))

    found = once(filled, lambda units: once(inner_hashes(units), chosen))
    return F.coalesce(found, F.array().cast("array<struct<place: int, code: bigint>>"))


def with_fingerprint(rows: DataFrame, text: str, into: str) -> DataFrame:
    """``rows`` with a short fingerprint of column ``text`` as column ``into``: the ``KEPT``
    least distinct codes of its anchors, a sample that is the same for equal texts.

    Null and empty texts have an empty fingerprint.  Rows are neither merged nor dropped.
    """
    return rows.withColumn(into, F.slice(F.sort_array(F.array_distinct(anchors(text)["code"])), 1, KEPT))


def likeness(a: str, b: str) -> Column:
    """Estimated share (0 to 1) of the anchors of two texts that both have; two empty
    fingerprints are alike."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, KEPT)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union)).cast("double")


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(fingerprint, lambda code: F.lpad(F.hex(code), 16, "0")), "")
