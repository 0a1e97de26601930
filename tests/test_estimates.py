"""Test approximate queries against exact results, on edge-case data and on a typical crawl."""

import math

import numpy as np
import pytest

from linkloom.operators.profile import find_heavy_hitters
from linkloom.operators.spectral import top_singular_values
from linkloom.operators.walks import monte_carlo_pagerank, related_nodes
from linkloom.queries import sql, streams
from tests.brute_force import SmallGraph, l1_distance
from tests.support import (
    collect_by_key,
    collect_by_pair,
    edge_table,
    node_table,
    run_sql,
)


def load(crawl_dir: str, edge_table_name: str) -> SmallGraph:
    ids = run_sql("SELECT id FROM graph_nodes", crawl_dir)["id"].to_pylist()
    rows = run_sql(
        f"WITH {sql.CHANGED_GRAPH} SELECT src, dst, weight FROM {edge_table_name}",
        crawl_dir,
    )
    return SmallGraph(ids, zip(*rows.to_pydict().values()))


def test_streaming_pagerank_approximates_exact_ranks(spark, odd_crawl):
    ranks = collect_by_key(streams.stream_pagerank(spark, odd_crawl))
    assert l1_distance(ranks, load(odd_crawl, "changed_graph").pagerank()) <= 0.01


def test_random_walks_through_hub_are_unbiased_and_deterministic(as_if_large):
    fan_edges = [(1, leaf, 1) for leaf in range(10, 400)] + [
        (leaf, 3) for leaf in range(10, 200)
    ]
    graph = SmallGraph(range(400), [(0, 1), (1, 2, 300), *fan_edges])
    edges = edge_table(graph.edges)
    nodes = node_table(graph.ids)

    scores = collect_by_key(
        related_nodes(edges, node_table([0]), 0.02).drop("source_id")
    )
    assert scores == pytest.approx(
        {n: graph.personalised([0])[0][n] for n in range(4)}, abs=0.015
    )
    ranks = collect_by_key(monte_carlo_pagerank(edges, nodes))
    assert l1_distance(ranks, graph.pagerank()) < 0.02
    assert collect_by_key(monte_carlo_pagerank(edges.repartition(3), nodes)) == ranks


def test_related_node_scores_are_independent_of_other_sources():
    ring = SmallGraph(range(108), [(n, (n + 1) % 10) for n in range(10)])
    single_source_scores = collect_by_pair(
        related_nodes(edge_table(ring.edges), node_table([0]), 0.02)
    )
    expected = ring.personalised([0])[0]
    assert single_source_scores == pytest.approx(
        {(0, n): expected[n] for n in range(10)}, abs=0.01
    )
    multi_source_scores = collect_by_pair(
        related_nodes(edge_table(ring.edges), node_table([0, *range(9, 108)]), 0.02)
    )
    assert {
        pair: score for pair, score in multi_source_scores.items() if pair[0] == 0
    } == single_source_scores


def test_walks_are_not_truncated_when_few_remain_active(spark):
    ranks = monte_carlo_pagerank(
        edge_table([(n, 0) for n in range(1, 201)]), spark.range(100_000)
    )
    assert ranks.filter("id = 0").first().rank == pytest.approx(171 / 100_170, rel=0.01)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr("linkloom.operators.profile._SKETCHES_PER_MERGE", 2)
    key_expr = "if(id < 2000, -1, if(id % 200 = 0, -2, if(id > 150000, -3, id)))"
    heavy_hitters = collect_by_key(
        find_heavy_hitters(
            spark.range(200_000).selectExpr(f"{key_expr} AS k"), "k", 0.01, 0.002
        )
    )
    assert heavy_hitters.keys() == {-1, -3}
    assert 2000 <= heavy_hitters[-1] <= 2400
    assert find_heavy_hitters(spark.range(0), "id", 0.01, 0.002).isEmpty()


@pytest.mark.parametrize(
    "node_count, edges, expected",
    [
        (2, [(0, 1, -3)], [3, 0]),
        (4, [], [0, 0, 0]),
        (
            5000,
            [(n, (n + 1) % 5000, 1.3 if n < 2 else 1) for n in range(5000)],
            [1.3, 1.3, 1],
        ),
    ],
    ids=[
        "fewer nodes than values",
        "no edges",
        "a repeated value just above a flat spectrum",
    ],
)
def test_singular_values_of_degenerate_matrices(spark, node_count, edges, expected):
    actual = collect_by_key(
        top_singular_values(edge_table(edges), spark.range(node_count), 3)
    )
    assert actual == pytest.approx(dict(enumerate(expected, 1)), abs=0.005)


@pytest.mark.parametrize("node_count, top", [(20_000, 4.5), (100_000, 4.08)])
def test_finds_top_singular_value_above_flat_spectrum(spark, node_count, top):
    weight_expr = (
        f"CASE WHEN id = 0 THEN {top}D WHEN id % 2 = 1 THEN 4D ELSE 1D END AS weight"
    )
    nodes = spark.range(node_count)
    ring = nodes.selectExpr("id AS src", f"(id + 1) % {node_count} AS dst", weight_expr)
    actual = collect_by_key(top_singular_values(ring, nodes, 3))
    assert actual == pytest.approx({1: top, 2: 4, 3: 4}, abs=0.005 * top)
