"""Connected components against a union-find, and the number of rounds on long chains."""

import random

from podium.operators.components import connected_components


def union_find(edges):
    root = {}

    def find(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {node: find(node) for node in root}


def components(spark, edges, **options):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), **options).collect()}


def test_a_chain_of_a_thousand_ends_within_fifteen_rounds(spark):
    assert components(spark, [(i, i + 1) for i in range(1000)], max_rounds=15) == dict.fromkeys(range(1001), 0)


def test_random_graphs_equal_a_union_find(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(260)] + [(1000, i) for i in range(1001, 1200)]
    edges += edges[:20]
    assert components(spark, [*edges, (None, 3), (77777, None), (5000, 5000)]) == union_find([e for e in edges if e[0] != e[1]])


def test_no_edges_have_no_components(spark):
    assert components(spark, []) == {}
