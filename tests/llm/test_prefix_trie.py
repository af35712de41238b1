"""The trie of rebuilt conversations against one built turn by turn.

All turns are made up for the tests, or come from the small test tables.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

from citeframe.llm import prefix_trie, queries
from tests.conftest import assert_same_rows


def trie_by_hand(rows, plan):
    """Nodes of the trie from ``(id, turn, role, text)`` rows and ``(id, base, head)``."""
    turns = defaultdict(list)
    for key, turn, role, text in rows:
        turns[key].append((turn is not None, turn or 0, role or "", text or ""))
    own = {key: [(role, text) for *_, role, text in sorted(given)] for key, given in turns.items()}
    rebuilt = {key: tuple(own.get(base, [])[:head] + own.get(key, [])[head:]) for key, base, head in plan}
    members = defaultdict(list)
    for key in sorted(rebuilt):
        for depth in range(len(rebuilt[key]) + 1):
            members[rebuilt[key][:depth]].append(key)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        below = [sums[child] for child in children[node]]
        weight = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        sums[node] = (sum(b[0] for b in below) or 1, weight + sum(b[1] for b in below))
    return [(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *sums[n],
             hashlib.sha256(",".join(str(k) for k in members[n] if rebuilt[k] == n).encode()).hexdigest())
            for n in members]


def test_trie_equals_one_built_turn_by_turn(spark):
    rows = [(1, 0, "user", "hello"), (1, 1, "bot", "hé"), (1, 2, "user", "bye"), (2, 0, "user", "hello"),
            (2, 1, "bot", "hé"), (2, None, None, "first"), (3, 0, "user", "hello"), (3, 1, "bot", "hé"), (3, 2, "user", "bye"),
            (4, 0, None, None), (4, 0, None, None), (5, 0, "user", "x"), (7, 0, "userh", "ello"), (None, 0, "user", "lost")]
    plan = [(1, 1, 0), (2, 1, 2), (3, 9, 1), (4, 1, 8), (5, 99, 3), (7, 2, 1), (8, 1, 2)]
    table = spark.createDataFrame([(*row, 0) for row in rows], "id long, turn int, role string, text string, depth int")
    found = prefix_trie.prefix_trie(table, spark.createDataFrame(plan, "id long, base long, head int"))
    assert_same_rows(found.collect(), trie_by_hand([row for row in rows if row[0] is not None], plan))


def test_long_conversation_is_numbered_across_ranges(spark):
    rows = [(1, n, "user", str(n % 7)) for n in range(3000)] + [(2, n, "user", str(n % 7)) for n in range(2990)]
    table = spark.createDataFrame(rows, "id long, turn int, role string, text string").repartition(4)
    plan = [(1, 1, 3), (2, 5, 2)]
    found = prefix_trie.prefix_trie(table, spark.createDataFrame(plan, "id long, base long, head int"))
    assert_same_rows(found.collect(), trie_by_hand(rows, plan))


def test_conversation_trie_of_the_odd_table(spark, odd_dir):
    rows = [tuple(r) for r in queries.read(spark, odd_dir, "conversations").select("conv_id", "turn", "role", "text").collect()]
    plan = [(c, c - c % 5, zlib.crc32(str(c).encode()) % 9) for c in {row[0] for row in rows}]
    assert_same_rows(queries.conversation_trie(spark, odd_dir).collect(), trie_by_hand(rows, plan))


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], "id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(turns, turns.selectExpr("id", "id AS base", "turn AS head")).count() == 0
