"""Tests for shortest paths and betweenness against a pure-Python breadth-first search."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest

from linkloom.operators.betweenness import betweenness
from linkloom.operators.paths import PathSearch, shortest_paths
from tests.brute_force import SmallGraph
from tests.support import collect_by_key, edge_table, node_table, collect_sorted, table
from tests.test_estimates import load

PAIR_SCHEMA = "src bigint, dst bigint"
DIAMOND_EDGES = [(0, 1), (0, 2), (1, 3), (2, 3)]
# Three of the four shortest paths from 0 to 9 pass through 4, and one through 6.
ASYMMETRIC_EDGES = [
    (0, 1),
    (0, 2),
    (0, 3),
    (1, 4),
    (2, 4),
    (3, 4),
    (4, 9),
    (0, 5),
    (5, 6),
    (6, 9),
]


def exact_betweenness(graph: SmallGraph) -> dict[int, float]:
    scores = dict.fromkeys(graph.ids, 0.0)
    for source in graph.ids:
        hops = graph.hops(source, graph.successors)
        bfs_order = sorted(hops, key=hops.get)[1:]
        parents, path_counts, dependency = {}, {source: 1}, Counter()
        for node in bfs_order:
            parents[node] = [
                n for n in graph.predecessors[node] if hops.get(n) == hops[node] - 1
            ]
            path_counts[node] = sum(path_counts[parent] for parent in parents[node])
        for node in reversed(bfs_order):
            scores[node] += dependency[node]
            for parent in parents[node]:
                dependency[parent] += (
                    (1 + dependency[node]) * path_counts[parent] / path_counts[node]
                )
    pair_count = max(1, (len(scores) - 1) * (len(scores) - 2))
    return {node: score / pair_count for node, score in scores.items()}


def assert_close(actual: dict[int, float], expected: dict[int, float]) -> None:
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[n] - expected[n]) <= 0.01 + 0.15 * expected[n] for n in expected
    )
    assert all(actual[n] == 0 for n in expected if not expected[n])
    assert sum(actual.values()) == pytest.approx(
        sum(expected.values()), rel=0.15, abs=0
    )


def test_paths_are_shortest_and_independent_of_partitioning(as_if_large):
    rng = random.Random(0)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(70)]
    edges += [
        *edges[:5],
        *((n, 7) for n in range(0, 40, 2)),
        *((11, n) for n in range(25, 40)),
    ]
    graph = SmallGraph(range(42), edges)
    pairs = list(product(range(42), repeat=2))
    pairs_df = table([*pairs, *pairs[:9], (None, 1)], PAIR_SCHEMA)
    *paths, null_src_row = collect_sorted(shortest_paths(edge_table(edges), pairs_df))

    assert null_src_row == (None, 1, None, None) and [row[:2] for row in paths] == pairs
    for src, dst, hops, route in paths:
        assert hops == graph.hops(src, graph.successors).get(dst)
        if hops is not None:
            assert (route[0], route[-1]) == (src, dst) and set(pairwise(route)) <= set(
                edges
            )
    rerun_df = shortest_paths(edge_table(edges[::-1]), pairs_df.repartition(5))
    assert collect_sorted(rerun_df) == [*paths, null_src_row]


def test_tied_shortest_paths_are_sampled_uniformly(spark):
    searches = spark.range(4000).selectExpr(
        "id AS search", "id AS luck", "0L AS src", "9L AS dst"
    )
    with PathSearch(edge_table(ASYMMETRIC_EDGES)) as path_search:
        route_counts = Counter(
            tuple(row.route) for row in path_search.between(searches).collect()
        )
        pass_counts = collect_by_key(path_search.passes_from(searches.drop("dst")))
    assert list(route_counts.values()) == pytest.approx([1000] * 4, rel=0.1)
    assert (pass_counts[4], pass_counts[6]) == pytest.approx((3000, 1000), rel=0.1)


def test_search_does_not_expand_hub(monkeypatch):
    row_counts, original_save = [], PathSearch.save

    def save_and_record_count(path_search, state, name="state"):
        saved = original_save(path_search, state, name)
        row_counts.append(saved.count())
        return saved

    monkeypatch.setattr(PathSearch, "save", save_and_record_count)
    star_edges = [edge for leaf in range(1, 2000) for edge in ((0, leaf), (leaf, 0))]
    paths_df = shortest_paths(
        edge_table(star_edges), table([(1, 2), (0, 3)], PAIR_SCHEMA)
    )
    assert collect_sorted(paths_df) == [(0, 3, 1, [0, 3]), (1, 2, 2, [1, 0, 2])]
    assert max(row_counts) < 10


@pytest.mark.parametrize(
    "node_count, edges",
    [
        (0, []),
        (2, [(0, 1), (1, 0)]),
        (3, list(product(range(3), repeat=2))),
        (4, DIAMOND_EDGES),
        (3000, [*DIAMOND_EDGES, *((n, n + 1) for n in range(10, 2000, 2))]),
        (1200, [e for n in range(1200) for e in ((n, n - n % 100), (n - n % 100, n))]),
    ],
    ids=[
        "no nodes",
        "two nodes",
        "all linked",
        "diamond",
        "one path among many edges",
        "islands",
    ],
)
def test_betweenness_on_edge_case_graphs(node_count, edges):
    graph = SmallGraph(range(node_count), edges)
    actual = collect_by_key(betweenness(edge_table(edges), node_table(graph.ids)))
    assert_close(actual, exact_betweenness(graph))
