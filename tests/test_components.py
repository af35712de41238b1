"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from citeframe.operators.components import connected_components


def by_union(edges):
    member = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if member[a] is not member[b]:
            member[a] |= member[b]
            for node in member[b]:
                member[node] = member[a]
    return {node: min(nodes) for node, nodes in member.items() if len(nodes) > 1}


def test_long_chain_and_random_graph(spark):
    order = [1, *range(500, 1, -1)]
    chain = list(zip(order, order[1:]))
    draw = random.Random(3)
    loose = [(1000 + draw.randrange(300), 1000 + draw.randrange(300)) for _ in range(180)]
    edges = [*chain, *loose, (5000, 5000)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} | {c: c for c in {r.component for r in found}} == by_union(edges)
