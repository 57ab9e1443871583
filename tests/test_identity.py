"""Connected components equal union-find on fixed and random graphs."""

import random

import pytest

from adlens.operators.identity import connected_components


def union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def run(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    return {r["id"]: r["component"] for r in connected_components(spark, df).collect()}


def test_demo_graph_has_two_components(spark):
    pairs = [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 138), (44, 138), (21, 138), (5, 158), (7, 158)]
    edges = [(f"v{a:03d}", f"v{b:03d}") for a, b in pairs]
    got = run(spark, edges)
    assert set(got.values()) == {"v001", "v005"}
    assert {v for v, c in got.items() if c == "v005"} == {"v005", "v007", "v158"}


def test_self_loops_only(spark):
    got = run(spark, [("b", "b"), ("a", "a")])
    assert got == {"a": "a", "b": "b"}


def test_long_chain_is_one_component(spark):
    names = [f"n{i:04d}" for i in range(1000)]
    random.Random(1).shuffle(names)
    edges = list(zip(names, names[1:]))
    got = run(spark, edges)
    assert set(got.values()) == {min(names)}


@pytest.mark.parametrize("seed", [3, 7])
def test_random_graphs_match_union_find(spark, seed):
    rng = random.Random(seed)
    vertices = [f"id{rng.randrange(10**6):06d}" for _ in range(400)]
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(300)]
    # A hub linked to many vertices, like a placeholder identifier.
    edges += [("MC: 02:00:00:00:00:00", v) for v in vertices[:60]]
    all_v = sorted({x for e in edges for x in e})
    assert run(spark, edges) == union_find(edges, all_v)


def test_colliding_hash_values_stay_apart(spark):
    # "Aa" and "BB" share a 32-bit string hash; identifiers are compared whole.
    got = run(spark, [("IM: Aa", "IM: Aa"), ("IM: BB", "IM: BB")])
    assert got == {"IM: Aa": "IM: Aa", "IM: BB": "IM: BB"}


def test_the_events_behind_the_edges_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y")], "src string, dst string").mapInPandas(counted, "src string, dst string")
    labels = {tuple(r) for r in connected_components(spark, edges).collect()}
    assert labels == {("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "x")}
    assert read.value == 3
