"""Pack token sequences of a fixed length with as little waste as possible.

Documents longer than a sequence are cut; the pieces are placed by best fit and then
improved by local search: pieces move, or are exchanged one for one or two for one,
from an emptier sequence into the gaps of fuller ones.  Every step raises the sum of
squared fills, so emptier sequences drain until they are gone.

Pieces are packed in groups of bounded size.  What lies in the few sequences that a
group leaves partly empty is packed again with that of other groups, until one group
holds the rest.  If many stay partly empty, as when all pieces are longer than half a
sequence, only the emptiest are packed again, so that the rest shrinks every time.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeframe.llm.text import map_rows
from citeframe.session import checkpoint_dir

CAPACITY = 2048
END_OF_TEXT = 0
END_MARK = "<|endoftext|>"
GROUP = 20_000

# A sequence filled less than this after the search is packed again with others.
FULL_SHARE = 0.98

# A group passes on at most this share of its pieces.
AGAIN_SHARE = 0.5

# The search ends after this many sequences in a row that could not be emptied.
PATIENCE = 8

# How the vocabulary's ranks expect text to be split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level encoding of a file of base64 tokens and ranks, read once a process.
    The id after the last rank is the end mark's."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_MARK: len(ranks)})


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(texts: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``id, piece, start, length, ids_crc32`` for the pieces of each row (``id``, ``text``).

    A text's ids and an end mark are one document.  If it is longer than ``CAPACITY``,
    its first piece takes what is left over from whole pieces.  A null text is empty;
    ``END_MARK`` written in a text is one token, as in the vocabulary's own tokenizer.
    """
    ranks_file = ranks_file or default_ranks()
    kind = dict(texts.dtypes)["id"]

    def cut(key, text):
        ids = np.array([*encoding(ranks_file).encode(text or "", allowed_special="all"), END_OF_TEXT], "<u4")
        starts = [0, *range(len(ids) % CAPACITY or CAPACITY, len(ids), CAPACITY)]
        ends = [*starts[1:], len(ids)]
        return key, [{"piece": at, "start": start, "length": end - start, "ids_crc32": zlib.crc32(ids[start:end])}
                     for at, (start, end) in enumerate(zip(starts, ends))]

    pieces = map_rows(texts.select("id", "text"), f"id {kind}, pieces array<struct<piece: int, start: long, "
                      "length: long, ids_crc32: long>>", cut)
    return pieces.select("id", F.inline("pieces"))


def best_fit(sizes: list[int]) -> list[list[int]]:
    """Places of ``sizes`` by sequence: largest first, each into the tightest gap."""
    bins: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(CAPACITY + 1)]
    gaps = 0  # bit g is set while some sequence has a gap of g
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[at]
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            where = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
            bins[where].append(at)
        else:
            gap, where = CAPACITY, len(bins)
            bins.append([at])
        by_gap[gap - size].append(where)
        if gap > size:
            gaps |= 1 << (gap - size)
    return bins


def best_exchange(own: np.ndarray, donor: np.ndarray, gap: int) -> tuple[int, tuple, tuple]:
    """The exchange that fills most of ``gap``: how much, places given back, places taken."""
    best: tuple[int, tuple, tuple] = (0, (), ())
    single = np.where(donor <= gap, donor, 0)
    if single.max() > best[0]:
        best = (int(single.max()), (), (int(single.argmax()),))
    if best[0] < gap:
        rise = donor[None, :] - own[:, None]
        rise = np.where(rise <= gap, rise, 0)
        if rise.max() > best[0]:
            x, y = divmod(int(rise.argmax()), len(donor))
            best = (int(rise.max()), (x,), (y,))
    if best[0] < gap and len(donor) > 1:
        one, two = np.triu_indices(len(donor), 1)
        rise = (donor[one] + donor[two])[None, :] - own[:, None]
        rise = np.where(rise <= gap, rise, 0)
        if rise.max() > best[0]:
            x, y = divmod(int(rise.argmax()), len(one))
            best = (int(rise.max()), (x,), (int(one[y]), int(two[y])))
    return best


def drain(sizes: list[int], bins: list[list[int]]) -> list[list[int]]:
    """Move pieces from the emptiest sequences into the gaps of fuller ones.

    A sequence is worth draining only while the gaps elsewhere could hold it.
    """
    fills = [sum(sizes[i] for i in members) for members in bins]
    order = sorted(range(len(bins)), key=fills.__getitem__)
    failed = 0
    for donor in order:
        if failed == PATIENCE:
            break
        slack = sum(CAPACITY - fill for at, fill in enumerate(fills) if bins[at] and at != donor)
        if slack < fills[donor]:
            break
        for at in reversed(order):
            if not bins[donor]:
                break
            if at == donor or not bins[at] or fills[at] == CAPACITY or fills[at] < fills[donor]:
                continue
            while bins[donor] and fills[at] < CAPACITY:
                own = np.array([sizes[i] for i in bins[at]])
                rise, back, taken = best_exchange(own, np.array([sizes[i] for i in bins[donor]]), CAPACITY - fills[at])
                if not rise:
                    break
                given, got = [bins[at][i] for i in back], [bins[donor][i] for i in taken]
                bins[at] = [i for i in bins[at] if i not in given] + got
                bins[donor] = [i for i in bins[donor] if i not in got] + given
                fills[at] += rise
                fills[donor] -= rise
        failed = failed + 1 if bins[donor] else 0
    return [members for members in bins if members]


def pack(pieces: DataFrame, group_size: int = GROUP) -> DataFrame:
    """``pieces`` (with a ``length`` up to ``CAPACITY``) with ``sequence_id`` and ``offset``.

    Offsets in a sequence have no gaps; sequence ids are distinct but otherwise
    arbitrary.  Columns of these names, and ``_group``, are replaced.  About
    ``group_size`` pieces are packed together.
    """
    checkpoint_dir(pieces.sparkSession)
    schema = pieces.drop("sequence_id", "offset", "_group").schema.add("sequence_id", "long") \
        .add("offset", "long").add("_open", "boolean")
    columns = schema.fieldNames()
    spread = F.xxhash64(*(c for c in columns[:-3]))

    def place(number: int):
        def placed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            sizes = group["length"].tolist()
            bins = drain(sizes, best_fit(sizes))
            group = group.iloc[[i for members in bins for i in members]].copy()
            counts = [len(members) for members in bins]
            lengths = group["length"].to_numpy()
            bin_of = np.repeat(np.arange(len(bins)), counts)
            fills = np.bincount(bin_of, lengths, len(bins)).astype(np.int64)
            group["sequence_id"] = (number << 56) + (int(key[0]) << 20) + bin_of
            group["offset"] = np.cumsum(lengths) - lengths - (np.cumsum(fills) - fills)[bin_of]
            emptiest = np.argsort(fills, kind="stable")
            again = np.empty(len(bins), bool)
            again[emptiest] = np.cumsum(np.array(counts)[emptiest]) <= AGAIN_SHARE * len(group)
            group["_open"] = (again & (fills < FULL_SHARE * CAPACITY))[bin_of]
            return group[columns]
        return placed

    done: list[DataFrame] = []
    rest, number = pieces.select(*columns[:-3]).checkpoint(), 0
    while True:
        groups = max(1, -(-rest.count() // group_size))
        packed = rest.withColumn("_group", F.pmod(spread, F.lit(groups))) \
            .groupBy("_group").applyInPandas(place(number), schema).checkpoint()
        if groups == 1:
            done.append(packed)
            break
        done.append(packed.where("NOT _open"))
        rest, number = packed.where("_open").select(*columns[:-3]), number + 1
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole.drop("_open")
