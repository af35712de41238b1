"""Fill-in-the-middle training texts, from texts kept as seekable compressed frames.

A text is a list of frames: up to ``FRAME`` code points each, compressed on their own,
with the number of code points up to the frame's end.  A cut at any place opens only the
frame it falls into; all other frames move to their new place as they are.  Digests and
the restored text read frames in order, one open at a time.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import zstandard
from pyspark.sql import DataFrame

from citeframe.llm.text import map_rows

FRAME = 65_536
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

Frames = list[tuple[int, bytes]]

FRAMES = "array<struct<`end`: long, data: binary>>"

_pack = zstandard.ZstdCompressor(level=1).compress
_unpack = zstandard.ZstdDecompressor().decompress


def store(text: str, size: int = FRAME) -> Frames:
    """``text`` as frames of up to ``size`` code points; none for an empty text."""
    return [(min(at + size, len(text)), _pack(text[at:at + size].encode("utf-8", "surrogatepass")))
            for at in range(0, len(text), size)]


def open_frame(data: bytes) -> str:
    return _unpack(data).decode("utf-8", "surrogatepass")


def select(frames: Frames, start: int, end: int) -> Frames:
    """Code points ``start`` to ``end``; only frames that are cut get opened.

    The ends in the result count from its own start."""
    chosen, origin = [], start
    at = bisect_left(frames, start + 1, key=lambda frame: frame[0])
    while start < end:
        stop, data = frames[at]
        first = frames[at - 1][0] if at else 0
        if first < start or end < stop:
            data = _pack(open_frame(data)[start - first:end - first].encode("utf-8", "surrogatepass"))
        chosen.append((min(stop, end) - origin, data))
        start, at = stop, at + 1
    return chosen


def join(parts: Iterable[Frames]) -> Frames:
    """The frames of all ``parts`` in a row, counted anew; none is opened."""
    joined: Frames = []
    for part in parts:
        before = joined[-1][0] if joined else 0
        joined.extend((before + stop, data) for stop, data in part)
    return joined


def stream(frames: Frames) -> Iterator[str]:
    """The text, one frame at a time."""
    return (open_frame(data) for _, data in frames)


def find(frames: Frames, mark: str, start: int = 0) -> int:
    """Place of the first ``mark`` from ``start`` on, also across frames; -1 if there is none."""
    at = bisect_left(frames, start + 1, key=lambda frame: frame[0])
    kept, begin = "", start
    for number in range(at, len(frames)):
        first = frames[number - 1][0] if number else 0
        piece = kept + open_frame(frames[number][1])[max(0, start - first):]
        if (found := piece.find(mark)) >= 0:
            return begin + found
        kept = piece[-(len(mark) - 1):]
        begin += len(piece) - len(kept)
    return -1


def draws(key: int, seed: int = 1) -> list[int]:
    """Four numbers that depend on ``seed`` and ``key`` alone."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]


def rearrange(key: int, frames: Frames) -> tuple[str, int | None, int | None, Frames]:
    """Form, lengths of prefix and middle, and the rearranged text of ``frames``."""
    n = frames[-1][0] if frames else 0
    one, two, plain, order = draws(key)
    if not n or plain % 100 >= 100 - PLAIN_PERCENT or any(find(frames, mark) >= 0 for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", None, None, frames
    first, second = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = select(frames, 0, first), select(frames, first, second), select(frames, second, n)
    prefix, middle, suffix = join([store(PREFIX), prefix]), join([store(MIDDLE), middle]), join([store(SUFFIX), suffix])
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return "spm", first, second - first, join([suffix, prefix, middle])
    return "psm", first, second - first, join([prefix, suffix, middle])


def restore(form: str, frames: Frames) -> Frames:
    """The text that :func:`rearrange` gave as ``frames``, read from its marks."""
    if form == "plain":
        return frames
    n, width = frames[-1][0], len(PREFIX)
    second = find(frames, SUFFIX if form == "psm" else PREFIX, width)
    third = find(frames, MIDDLE, second + width)
    parts = [select(frames, width, second), select(frames, second + width, third)]
    prefix, suffix = parts if form == "psm" else reversed(parts)
    return join([prefix, select(frames, third + width, n), suffix])


def digest(frames: Frames) -> str:
    """SHA-256 of the text in UTF-8."""
    state = hashlib.sha256()
    for piece in stream(frames):
        state.update(piece.encode("utf-8", "surrogatepass"))
    return state.hexdigest()


def fill_in_middle(texts: DataFrame) -> DataFrame:
    """``id, n, form, prefix_chars, middle_chars, output`` per row of ``texts`` (``id``, ``text``).

    ``output`` holds the rearranged text as frames.  The form is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``: the text as it is, for a share
    of the ids, for empty texts (null counts as empty) and for texts that contain a mark.
    The id alone decides, so repeated rows are treated alike; ids are whole numbers, and a
    null id is drawn like any other.  Further columns are ignored.
    """
    kind = dict(texts.dtypes)["id"]

    def row(key, text):
        frames = store(text or "")
        form, prefix, middle, output = rearrange(key, frames)
        return (key, len(text or ""), form, prefix, middle, [{"end": stop, "data": data} for stop, data in output])

    return map_rows(texts.select("id", "text"), f"id {kind}, n long, form string, prefix_chars long, "
                    f"middle_chars long, output {FRAMES}", row)


def with_digests(rearranged: DataFrame) -> DataFrame:
    """The rows of :func:`fill_in_middle` with the digest of the output, and of the text
    restored from it, in place of the output."""
    kind = dict(rearranged.dtypes)["id"]

    def row(*values):
        *given, output = values
        frames = [(frame["end"], frame["data"]) for frame in output]
        return (*given, digest(frames), digest(restore(given[2], frames)))

    return map_rows(rearranged, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, "
                    "output_sha256 string, restored_sha256 string", row)
