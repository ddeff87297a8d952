"""Connected components against union-find on small made-up graphs."""

import random

from opsmetrics.operators.graph import connected_components


def _expected(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root if find(x) != x}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.label for r in got} == _expected(pairs) and len(got) == len(_expected(pairs))


def test_long_chain_and_empty_input(spark):
    order = list(range(600))
    random.Random(2).shuffle(order)
    chain = list(zip(order, order[1:]))
    got = connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert {(r.label) for r in got.collect()} == {0} and got.count() == 599
    assert connected_components(spark.createDataFrame([(1, None), (3, 3)], "a long, b long")).count() == 0
