"""Clusters over chains and stars of keys, against a union-find."""

import random

from cinelink.operators.fuzzy import connected_components


def union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {v: root(v) for v in vertices}


def labels(spark, edges, vertices):
    v = spark.createDataFrame([(x,) for x in vertices], "k string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return {r.k: r.label for r in connected_components(v, e, "k").collect()}


def test_long_chain_in_random_order_is_one_cluster(spark):
    keys = [f"k{i:04d}" for i in range(400)]
    random.Random(5).shuffle(keys)
    got = labels(spark, list(zip(keys, keys[1:])), keys)
    assert set(got.values()) == {"k0000"} and len(got) == 400


def test_random_graph_equals_union_find(spark):
    rng = random.Random(9)
    keys = [f"n{i}" for i in range(300)]
    edges = [(rng.choice(keys), rng.choice(keys)) for _ in range(170)] + [("n1", f"n{i}") for i in range(250, 290)]
    assert labels(spark, edges, keys) == union_find(edges, keys)


def test_no_edges(spark):
    assert labels(spark, [], ["a", "b"]) == {"a": "a", "b": "b"}
