"""The text operators against brute force on small rows.

All texts, labels and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from citeframe.llm import (
    near_duplicates, packing, preferences, quality_rules, queries, repeated_text, resampling, sharding, syncmers,
    toxicity, unigram_pieces,
)
from pyspark.sql import functions as F

WORDS = "stone river lamp cloud paper wheel garden winter silver bridge candle forest market harbor".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def texts(spark):
    base = prose(1, 400)
    rows = [(1, base), (2, base), (2, base), (3, base.replace("lamp", "lump", 1)), (4, prose(2, 300) + base[:700]),
            (5, None), (6, ""), (7, "  \n"), (8, "one two"), (9, "One  two"), (10, "é" * 9000), (None, "one two"),
            (11, prose(3, 9000))]
    return spark.createDataFrame(rows, "id long, text string")


def test_near_duplicates(texts, spark):
    found = {(r.id, r.n_shingles): r.component for r in near_duplicates.near_duplicates(texts, 3, 85).collect()}
    by_id = {key[0]: component for key, component in found.items()}
    assert by_id == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11, None: None}
    assert near_duplicates.near_duplicates(texts.where("false")).count() == 0


def without_repeats(rows: list[tuple[int, str]]) -> dict[int, bytes]:
    """What is left of each text, by looking up every window."""
    seen: dict[bytes, tuple] = {}
    for key, text in rows:
        data = text.encode()
        for at in range(len(data) - 99):
            seen.setdefault(data[at:at + 100], (key, at))
    left = {}
    for key, text in rows:
        data = text.encode()
        gone = {i for at in range(len(data) - 99) if seen[data[at:at + 100]] < (key, at) for i in range(at, at + 100)}
        left[key] = bytes(b for i, b in enumerate(data) if i not in gone)
    return left


def test_repeats_are_cut(texts):
    rows = sorted({(r.id if r.id is not None else 99, r.text or "") for r in texts.collect()})
    got = repeated_text.cut_repeats(texts, "id long, kept binary", lambda key, text, kept, removed, runs: (key, kept))
    assert {r.id if r.id is not None else 99: bytes(r.kept) for r in got.collect()} == without_repeats(rows)


def test_repeats_of_frequent_passages_are_cut_in_parts(spark):
    passage, draw = prose(7, 40), random.Random(8)
    rows = []
    for key in range(120):
        start = draw.randrange(60)
        shared = passage[start:start + draw.choice((95, 100, 101, 130, 200))]
        rows.append((key, prose(key % 50 + 100, 12) + shared + prose(key % 30 + 200, 12)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = repeated_text.cut_repeats(spark.createDataFrame(rows, "id long, text string"), "id long, kept binary",
                                        lambda key, text, kept, removed, runs: (key, kept), part=10).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.id: bytes(r.kept) for r in got} == without_repeats(rows)


def test_pieces_pack_without_gaps(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    placed = packing.pack(packing.token_pieces(texts)).toPandas().sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= packing.CAPACITY
    ids = np.array([*tokenizer.encode(prose(3, 9000), add_special_tokens=False).ids, 0], "<u4")
    own = placed[placed["id"] == 11].sort_values("piece")
    assert own["length"].sum() == len(ids)
    assert [zlib.crc32(ids[s:s + n]) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()


def test_pieces_that_cannot_share_a_sequence_are_all_packed(spark):
    draw = random.Random(4)
    long = [draw.randrange(1050, 1400) for _ in range(300)]
    for lengths, least in ((long, 300), (long + [600] * 100, 300), ([1100] * 100 + [300] * 600, 150)):
        pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
        placed = packing.pack(pieces, group_size=50).toPandas().sort_values(["sequence_id", "offset"])
        assert dict(zip(placed["id"], placed["length"])) == dict(enumerate(lengths)) and len(placed) == len(lengths)
        ends = placed.groupby("sequence_id")["length"].cumsum()
        assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= packing.CAPACITY
        assert least <= placed["sequence_id"].nunique() <= 1.05 * least


def test_ids_equal_those_of_the_tokenizers_library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = packing.encoding(packing.default_ranks())
    for text in ("", "a\n\n  b\t\tc  ", "one <|endoftext|> two<|endoftext|>", "don't WE'LL é\u3000\x85 1\u0660² \U0001f600"):
        assert encoding.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


def test_jump_shards(spark, texts):
    def plain(key, shards):
        key, shard, after = key % 2**64, -1, 0
        while after < shards:
            shard, key = after, (key * sharding.MULTIPLIER + 1) % 2**64
            after = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
        return shard

    keys = [0, -1, 2**63 - 1, -2**63, *(random.Random(5).randrange(-2**63, 2**63) for _ in range(200))]
    got = spark.createDataFrame([(k,) for k in keys], "k long").select("k", sharding.jump_shard(F.col("k"), 17)).collect()
    assert all(shard == plain(key, 17) for key, shard in got)
    placed = sharding.assign_shards(texts, "id", 4, ("text",)).collect()
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 4) for r in placed)


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, prose(i, 30) + (" vileword oafish" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("id", "text"), table.where("id < 120").select("id", "toxic"))
    assert list(model.thresholds) == sorted(model.thresholds)
    graded = {r.id: r.toxic for r in toxicity.score_toxicity(table, model).collect()}
    assert all(graded[i] == bool(toxic) for i, _, toxic in rows)
    assert toxicity.fit_toxicity(table, table.where("toxic = 0")) is None


def test_quality_measures():
    text = "a b c d e f g h i\na b c d e f g h j\nx\nx\n \n \n# <"
    measured = quality_rules.measure(text, "en", {})
    assert measured[:6] == (22, 22, 2, 1, 16, True)
    assert quality_rules.measure(None, None, {})[:7] == (0, 0, 0, 0, 0, True, False)
    assert quality_rules.js_distance(np.array([1, 0]), np.array([0, 1])) == 1


def test_resampling_prefers_the_target(spark):
    rows = [(i, prose(i, 40) if i % 2 else " ".join(["zap", "zip"] * 20), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "id long, text string, good int")
    drawn = resampling.resample(table.select("id", "text"), table.where("id < 100").select("id", "good")).collect()
    assert {r.id for r in drawn if r.kept} == {i for i in range(200) if i % 2}


def test_pieces_have_the_best_score_and_decode(texts):
    model = unigram_pieces.UnigramModel(unigram_pieces.default_model())
    known = {piece: model.scores[i] for i, piece in enumerate(model.pieces)}

    def best(word):
        totals = [0.0] + [-1e18] * len(word)
        for end in range(1, len(word) + 1):
            totals[end] = max(totals[at] + known.get(word[at:end], -1e18) for at in range(end))
        return totals[-1]

    for word in ("▁the", "▁harbor", "▁paperwheel", "▁winterish"):
        ids = np.frombuffer(model.cut(word), np.int32)
        assert sum(model.scores[i] for i in ids) == best(word)
    encoded = unigram_pieces.encode_pieces(texts)
    assert sorted(r.text for r in unigram_pieces.decode_pieces(encoded).collect()) == sorted(
        r.text or "" for r in texts.collect())


def test_pieces_of_documents_decode_to_their_text(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    decoded = [(r.doc_id, r.decoded_sha256) for r in queries.document_pieces(spark, odd_dir).collect()]
    assert Counter(decoded) == Counter(
        (r.doc_id, hashlib.sha256((r.text or "").replace("▁", " ").encode()).hexdigest()) for r in documents)


def test_syncmer_likeness(texts):
    marked = syncmers.with_fingerprint(texts, "text", "print")
    pairs = marked.alias("a").join(marked.where("id = 1").select(F.col("print").alias("first")))
    alike = {r.id: r.likeness for r in pairs.select("id", syncmers.likeness("print", "first").alias("likeness")).collect()}
    assert alike[1] == alike[2] == 1 and alike[3] > 0.9 and alike[11] < 0.1 and alike[5] == 0


def test_preference_prompt_is_the_common_start(spark):
    same = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "go on")]
    rows = [(1, side, *turn) for side in (True, False) for turn in same]
    rows += [(1, True, 3, "assistant", "yes"), (1, False, 3, "assistant", "no"), (1, False, 4, "user", None),
             (2, True, 0, "user", "only one side")]
    found = {r.id: r for r in preferences.format_preferences(
        spark.createDataFrame(rows, "id long, chosen boolean, turn long, role string, text string")).collect()}
    assert found[1].n_prompt_turns == 3 and found[1].prompt.count("<|end|>") == 3
    assert [tuple(s) for s in found[1].chosen] == [("<|assistant|>\nyes<|end|>\n", True)]
    assert [s.trained for s in found[1].rejected] == [True, False]
    assert found[2].n_prompt_turns == 0 and found[2].rejected == []


def test_quality_rules_take_tables_and_tasks_without_rows(spark):
    one = spark.createDataFrame([(1, prose(4, 60), "en")], "id long, text string, lang string")
    assert quality_rules.language_references(one.where("false")) == {}
    spread = one.repartition(3)
    references = quality_rules.language_references(spread)
    assert references["en"].sum() > 0
    assert quality_rules.judge_quality(spread, references).count() == 1
