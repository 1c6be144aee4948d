"""Graph algorithms against plain-Python versions on random multigraphs.

The graphs have parallel edges, self-loops, sinks and isolated vertices, and
results must not depend on how Spark partitions them.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from ridelake.operators import algorithms


def brute_pagerank(n, edges, reset=0.15, rounds=10):
    w = Counter(edges)
    out = Counter()
    for (u, _v), c in w.items():
        out[u] += c
    r = {v: 1.0 for v in range(n)}
    for _ in range(rounds):
        s = defaultdict(float)
        for (u, v), c in w.items():
            s[v] += r[u] * c / out[u]
        r = {v: reset + (1 - reset) * s[v] for v in range(n)}
    total = sum(r.values())
    return {v: r[v] * n / total for v in range(n)}


def brute_labels(n, edges, rounds=10):
    votes = Counter()
    for u, v in edges:
        votes[(u, v)] += 1
        votes[(v, u)] += 1
    label = {v: v for v in range(n)}
    for _ in range(rounds):
        tally = defaultdict(Counter)
        for (frm, to), c in votes.items():
            tally[to][label[frm]] += c
        label = {
            v: (min(tally[v].items(), key=lambda kv: (-kv[1], kv[0]))[0] if tally[v] else label[v]) for v in range(n)
        }
    return label


def brute_components(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in range(n):
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def random_graph(seed):
    rng = random.Random(seed)
    n = rng.randint(8, 40)
    clusters = rng.randint(1, 4)
    edges = []
    for _ in range(rng.randint(0, 4 * n)):
        u = rng.randrange(n - 2)  # the last two vertices stay isolated
        same = [v for v in range(n - 2) if v % clusters == u % clusters]
        edges.append((u, rng.choice(same)))
    return n, edges


def frames(spark, n, edges, partitions):
    vertices = spark.createDataFrame([(v, f"s{v}") for v in range(n)], "id long, name string").repartition(partitions)
    e = spark.createDataFrame(edges, "src long, dst long").repartition(partitions) if edges else spark.createDataFrame([], "src long, dst long")
    return vertices, e


@pytest.mark.parametrize("seed", range(4))
def test_pagerank_matches_brute_force(spark, seed):
    n, edges = random_graph(seed)
    expected = brute_pagerank(n, edges)
    for parts in (1, 5):
        vertices, e = frames(spark, n, edges, parts)
        got = {r.id: r.pagerank for r in algorithms.pagerank(vertices, e).collect()}
        assert got.keys() == expected.keys()
        assert all(got[v] == pytest.approx(expected[v], rel=1e-9) for v in got)


@pytest.mark.parametrize("seed", range(4))
def test_label_propagation_matches_brute_force(spark, seed):
    n, edges = random_graph(seed)
    expected = brute_labels(n, edges)
    for parts in (1, 5):
        vertices, e = frames(spark, n, edges, parts)
        got = {r.id: r.label for r in algorithms.label_propagation(vertices, e).collect()}
        assert got == expected


@pytest.mark.parametrize("seed", range(6))
def test_components_match_union_find(spark, seed):
    n, edges = random_graph(seed)
    vertices, e = frames(spark, n, edges, 3)
    got = {r.id: r.component for r in algorithms.connected_components(vertices, e).collect()}
    assert got == brute_components(n, edges)


def test_components_on_a_long_path(spark):
    # A path needs many rounds of plain minimum propagation; the star rounds need few.
    n = 200
    order = list(range(n))
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:]))
    vertices, e = frames(spark, n, edges, 4)
    got = {r.component for r in algorithms.connected_components(vertices, e).collect()}
    assert got == {0}


def test_components_raise_when_round_limit_is_hit(spark):
    n = 64
    edges = [(i, i + 1) for i in range(n - 1)]
    vertices, e = frames(spark, n, edges, 2)
    with pytest.raises(RuntimeError):
        algorithms.connected_components(vertices, e, max_rounds=1).collect()


def test_state_joined_by_a_shuffle_gives_the_same_results(spark):
    n, edges = 12, [(i % 9, i * 5 % 10) for i in range(40)]
    vertices, links = spark.range(n), spark.createDataFrame(edges, "src long, dst long")
    ranks = {r.id: r.pagerank for r in algorithms.pagerank(vertices, links, max_iter=4, broadcast_vertices=0).collect()}
    assert ranks == pytest.approx(brute_pagerank(n, edges, rounds=4))
    labels = algorithms.label_propagation(vertices, links, max_iter=3, broadcast_vertices=0)
    assert dict(map(tuple, labels.collect())) == brute_labels(n, edges, rounds=3)


def test_no_round_leaves_all_ranks_equal(spark):
    links = spark.createDataFrame([(0, 1), (1, 1)], "src long, dst long")
    assert {r.pagerank for r in algorithms.pagerank(spark.range(3), links, max_iter=0).collect()} == {1.0}
