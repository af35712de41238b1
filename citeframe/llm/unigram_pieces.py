"""Encode text into pieces of a unigram model, and decode it.

A double-array trie finds all pieces that start at a place; the Viterbi algorithm
takes the cut with the greatest sum of log scores.  Characters that no piece covers
fall back to byte pieces.  White space is written as a marker, with one more marker
in front of the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache
from math import inf

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from citeframe.llm.text import WordCache, map_rows

MARK = "▁"
UNKNOWN_PENALTY = 10.0

# No piece has a marker after another character, so text can be cut before markers.
CHUNK = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class DoubleArray:
    """A trie over bytes: the child of node ``n`` by byte ``b`` is ``base[n] + b + 1``, if
    ``check`` there is ``n``.  ``value`` is the piece that ends at a node, or -1."""

    def __init__(self, pieces: dict[bytes, int]):
        tree: dict = {}
        for piece, number in pieces.items():
            node = tree
            for byte in piece:
                node = node.setdefault(byte, {})
            node[-1] = number
        self.base, self.check, self.value = array("i", [0]), array("i", [0]), array("i", [-1])
        # Nodes with one child fill the holes; the others start where the last one went.
        free, open_end, waiting = 257, 0, [(0, tree)]
        while waiting:
            node, children = waiting.pop()
            self.value[node] = children.pop(-1, -1)
            if not children:
                continue
            keys = sorted(children)
            while len(keys) == 1 and free < len(self.check) and self.check[free] >= 0:
                free += 1
            start = max(0, free - keys[0] - 1) if len(keys) == 1 else open_end
            while True:
                self._grow(start + 257)
                if all(self.check[start + key + 1] < 0 for key in keys):
                    break
                start += 1
            self.base[node] = start
            if len(keys) > 1:
                open_end = start
            for key in keys:
                self.check[start + key + 1] = node
                waiting.append((start + key + 1, children[key]))
        # Lists are read faster.  All 256 places after any base exist, so lookups need no bounds check.
        self.base, self.check, self.value = self.base.tolist(), self.check.tolist(), self.value.tolist()

    def _grow(self, size: int) -> None:
        missing = size - len(self.check)
        if missing > 0:
            self.base.extend([0] * missing)
            self.check.extend([-1] * missing)
            self.value.extend([-1] * missing)


class UnigramModel:
    """Pieces with log scores, read from a sentencepiece model file."""

    def __init__(self, model_file: str):
        source = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(source.get_piece_size())
        self.pieces = [source.id_to_piece(i) for i in ids]
        self.scores = [source.get_score(i) for i in ids]
        plain = [i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i)
                                        or source.is_unused(i))]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if source.is_byte(i)}
        self.written = [piece.encode() for piece in self.pieces]
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])
        self.trie = DoubleArray({self.pieces[i].encode(): i for i in plain})
        self.unknown = min(self.scores[i] for i in plain) - UNKNOWN_PENALTY

    def cut(self, chunk: str) -> bytes:
        """The best pieces of a chunk, as 32-bit ids."""
        text = chunk.encode("utf-8", "replace")
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        size = len(text)
        best = [-inf] * (size + 1)
        origin, last = [0] * (size + 1), [-1] * (size + 1)
        best[0] = 0.0
        start = 0
        while start < size:
            first = text[start]
            end = start + (1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
            so_far, node, at, single = best[start], 0, start, False
            for byte in text[start:]:
                child = base[node] + byte + 1
                if check[child] != node:
                    break
                node = child
                at += 1
                piece = value[node]
                if piece >= 0:
                    single = single or at == end
                    score = so_far + scores[piece]
                    if score > best[at]:
                        best[at], origin[at], last[at] = score, start, piece
            if not single and so_far + self.unknown > best[end]:
                best[end], origin[end], last[end] = so_far + self.unknown, start, -1
            start = end
        ids: list[int] = []
        while size:
            start, piece = origin[size], last[size]
            ids.extend([piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[start:size])])
            size = start
        return array("i", reversed(ids)).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the marker in front is dropped."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")[1:]


@lru_cache(maxsize=1)
def read_model(model_file: str) -> UnigramModel:
    """The model of a file, read once a process."""
    return UnigramModel(model_file)


@lru_cache(maxsize=1)
def cutter(model_file: str) -> WordCache:
    """The pieces of chunks, remembered for all tasks of a process."""
    return WordCache(read_model(model_file).cut, 1_000_000)


def piece_ids(text: str | None, model_file: str) -> np.ndarray:
    chunks = CHUNK.findall(MARK + text.replace(" ", MARK)) if text else []
    return np.frombuffer(b"".join(map(cutter(model_file).__getitem__, chunks)), np.int32)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(texts: DataFrame, model_file: str | None = None) -> DataFrame:
    """``id``, ``n_pieces`` and ``piece_ids`` for each row of ``texts`` (``id``, ``text``).

    Null and empty texts have no pieces.  A marker character in a text decodes as a
    space.
    """
    model_file = model_file or default_model()
    kind = dict(texts.dtypes)["id"]

    def encode(key, text):
        ids = piece_ids(text, model_file)
        return key, len(ids), ids

    return map_rows(texts.select("id", "text"), f"id {kind}, n_pieces long, piece_ids array<int>", encode)


def encode_and_decode(texts: DataFrame, model_file: str | None = None) -> DataFrame:
    """The columns of ``encode_pieces``, and ``decoded_sha256`` of the text that the ids
    decode to.  Both ways run in one process, which holds the model once."""
    model_file = model_file or default_model()
    kind = dict(texts.dtypes)["id"]

    def there_and_back(key, text):
        ids = piece_ids(text, model_file)
        decoded = read_model(model_file).decode(ids.tolist())
        return key, len(ids), ids, hashlib.sha256(decoded.encode()).hexdigest()

    return map_rows(texts.select("id", "text"), f"id {kind}, n_pieces long, piece_ids array<int>, "
                    "decoded_sha256 string", there_and_back)


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``id`` and ``text`` for each row of ``encoded`` (``id``, ``piece_ids``); null gives ''."""
    model = UnigramModel(model_file or default_model())
    kind = dict(encoded.dtypes)["id"]
    return map_rows(encoded.select("id", "piece_ids"), f"id {kind}, text string",
                    lambda key, ids: (key, model.decode(ids or [])))
