"""Array, string and lookup helpers over citation columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inline markup allowed inside titles and abstracts; the tags are dropped and
# their text kept.
INLINE_MARKUP_TAGS = ("i", "b", "u", "sub", "sup")
INLINE_MARKUP_RE = r"</?(?:" + "|".join(INLINE_MARKUP_TAGS) + r")>"

# Edge white space of any kind (Spark's trim removes only the space character).
_EDGE_WS_RE = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, _EDGE_WS_RE, "")


def strip_markup(c: Column) -> Column:
    """Drop inline markup tags (``<i>``, ``<sup>``...) and keep their text."""
    return F.regexp_replace(c, INLINE_MARKUP_RE, "")


def join_values(values: Column, sep: str = "|") -> Column:
    """Join an array of strings in order, skipping null entries.

    A null array gives null and an array with nothing left gives ''.  Unlike
    ``concat_ws``, a null array is not turned into ''.
    """
    return F.array_join(values, sep)


def flatten_field(outer: Column, inner: str, leaf: str) -> Column:
    """Flatten ``outer[*].inner[*].leaf`` to one array, in document order.

    Null entries of ``outer`` and null ``inner`` lists are skipped, as are null
    entries of an inner list; a null ``leaf`` of a present entry stays as a null
    entry.  A null ``outer`` gives null, and nothing left gives an empty array.
    This is the one-pass, no-shuffle way to select a leaf across two array levels.
    """
    kept = F.filter(outer, lambda o: o[inner].isNotNull())
    return F.flatten(F.transform(
        kept, lambda o: F.transform(F.filter(o[inner], lambda e: e.isNotNull()),
                                    lambda e: e[leaf])))


def array_size(values: Column) -> Column:
    """Number of entries of an array; null for a null array in any session
    (``size`` alone returns -1 for null when ANSI mode is off)."""
    return F.when(values.isNotNull(), F.size(values))


def composite_id(left: Column, right: Column, sep: str = "_") -> Column:
    """``left`` + sep + ``right`` as text; null when either part is null."""
    return F.concat(left.cast("string"), F.lit(sep), right.cast("string"))


def str_cat(sep: str, *cols: Column) -> Column:
    """Join the non-null parts with ``sep``; null when every part is null."""
    return F.when(F.coalesce(*cols).isNotNull(), F.concat_ws(sep, *cols))


def lookup(mapping: Mapping[str, str], c: Column, default: Column | None = None) -> Column:
    """Map ``c`` through a constant dictionary; ``default`` (null) for a miss.

    The dictionary becomes a literal map, so the lookup is folded into generated
    code rather than called through Python.
    """
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(table, c)
    return hit if default is None else F.coalesce(hit, default)


def to_ascii(c: Column) -> Column:
    """Delete every character above U+007F; nothing is transliterated or replaced."""
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")
