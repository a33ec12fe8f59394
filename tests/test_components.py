"""Components of chains, stars, loops and empty link tables."""

import random

from lendlake.operators.components import connected_components


def labels(spark, pairs):
    df = spark.createDataFrame(pairs, "src long, dst long")
    return {r["node"]: r["label"] for r in connected_components(df).collect()}


def test_long_shuffled_chains_each_become_one_component(spark):
    pairs, want = [], {}
    for first, length in ((0, 500), (10_000, 5_000)):
        nodes = list(range(first, first + length))
        random.Random(length).shuffle(nodes)
        pairs += zip(nodes, nodes[1:])
        want.update(dict.fromkeys(nodes, first))
    random.Random(1).shuffle(pairs)
    assert labels(spark, pairs) == want


def test_star_loop_repeat_and_null(spark):
    pairs = [(9, k) for k in range(1, 9)] + [(20, 20), (31, 30), (30, 31), (31, 30), (None, 3), (4, None)]
    assert labels(spark, pairs) == {**dict.fromkeys(range(1, 10), 1), 30: 30, 31: 30}


def test_no_links(spark):
    assert labels(spark, []) == {}
