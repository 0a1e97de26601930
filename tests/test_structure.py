"""Test graph distances, connected components and peeling against brute-force results."""

import random
from itertools import combinations

import numpy as np
import pytest

from linkloom.operators import cohesion, traversal
from linkloom.operators.components import bow_tie, strong_components, weak_components
from linkloom.operators.labels import GOOD, get_ids_with_label
from linkloom.operators.traversal import nearest_source, peel_dead_ends
from linkloom.plans.loop import LinkLoop, CachedEdges
from linkloom.queries import structure
from linkloom.queries.crawl import Crawl
from tests.brute_force import SmallGraph
from tests.support import collect_by_key, edge_table, node_table, collect_sorted


def tables(graph: SmallGraph):
    return edge_table(graph.edges), node_table(graph.ids)


def path(ids) -> list:
    return list(zip(ids, ids[1:]))


@pytest.fixture
def tangle():
    """Return a graph and source ids, covering chains, cycles, shortcuts, self-loops and isolated nodes."""
    rng = random.Random(3)
    ids = rng.sample(range(-100, 100), 70)
    edges = path(ids[:25]) + path([*ids[25:33], ids[25]]) + path([*ids[33:36], ids[33]])
    edges += (
        path(ids[36:48]) + path(ids[47:35:-1]) + [(ids[48], ids[48]), (ids[3], ids[30])]
    )
    edges += [
        (ids[5], ids[12]),
        (ids[14], ids[24]),
        (ids[1], ids[36]),
        (ids[47], ids[33]),
    ]
    edges += [(rng.choice(ids[49:66]), rng.choice(ids[49:66])) for _ in range(20)]
    return SmallGraph(ids, set(edges)), [ids[0], ids[9], ids[50], ids[51]]


@pytest.fixture
def frequent_leaps(monkeypatch):
    monkeypatch.setattr(traversal, "STEPS_BETWEEN_LEAPS", 3)


@pytest.fixture
def step_count(monkeypatch):
    save_calls, original_save = [], LinkLoop.save

    def counting_save(loop, *args):
        save_calls.append(1)
        return original_save(loop, *args)

    monkeypatch.setattr(LinkLoop, "save", counting_save)
    return lambda: len(save_calls)


def test_queries_match_brute_force_on_edge_cases(spark, odd_crawl):
    crawl = Crawl(spark, odd_crawl)
    graph = SmallGraph.collect(crawl.nodes, crawl.links)
    trusted_ids = {
        row.id for row in get_ids_with_label(crawl.labels, GOOD).collect()
    } & set(graph.ids)
    assert collect_by_key(
        structure.trusted_distance(spark, odd_crawl)
    ) == graph.nearest(trusted_ids)
    assert (
        collect_by_key(structure.weak_components(spark, odd_crawl))
        == graph.weak_components()
    )
    assert (
        collect_by_key(structure.rank_traps(spark, odd_crawl))
        == graph.strong_components()
    )
    assert collect_by_key(structure.dead_end_peel(spark, odd_crawl)) == graph.peel()
    assert collect_by_key(structure.core_numbers(spark, odd_crawl)) == graph.cores()


def test_nearest_source(tangle, frequent_leaps):
    graph, sources = tangle
    assert collect_by_key(
        nearest_source(*tables(graph), node_table(sources))
    ) == graph.nearest(sources)


def test_peel_dead_ends(tangle, frequent_leaps):
    graph, _ = tangle
    assert collect_by_key(peel_dead_ends(*tables(graph))) == graph.peel()


def test_strong_components(tangle):
    graph, _ = tangle
    assert (
        collect_by_key(strong_components(*tables(graph))) == graph.strong_components()
    )


def test_core_numbers(tangle, frequent_leaps):
    graph, _ = tangle
    graph = SmallGraph(graph.ids, [*graph.edges, *combinations(graph.ids[:6], 2)])
    assert collect_by_key(cohesion.core_numbers(*tables(graph))) == graph.cores()


def test_only_nodes_with_decreased_core_number_resend_messages(monkeypatch):
    original_send = CachedEdges.send
    message_counts = []

    def recording_send(cached_edges, state):
        message_counts.append((messages := original_send(cached_edges, state)).count())
        return messages

    monkeypatch.setattr(CachedEdges, "send", recording_send)
    graph = SmallGraph(range(34), [*combinations(range(30), 2), *path(range(29, 34))])
    assert collect_by_key(cohesion.core_numbers(*tables(graph))) == graph.cores()
    assert message_counts == [2 * len(graph.edges), 30 + 2, 2, 2]


def test_triangle_counts(spark, odd_crawl):
    crawl = Crawl(spark, odd_crawl)
    neighbours = SmallGraph.collect(crawl.nodes, crawl.links).neighbours()
    is_triangle = {
        n: [a in neighbours[b] for a, b in combinations(neighbours[n], 2)]
        for n in neighbours
    }
    assert collect_by_key(structure.triangle_counts(spark, odd_crawl)) == {
        n: (len(neighbours[n]), sum(is_triangle[n]), np.mean(is_triangle[n] or 0))
        for n in neighbours
    }


@pytest.mark.parametrize("min_shared", [1, 3])
def test_co_citation_includes_hubs(min_shared, monkeypatch):
    monkeypatch.setattr(cohesion, "_TARGETS_PER_BLOCK", 4)
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 9, (30, 30)) * (
        rng.random((30, 30)) < rng.random((30, 1)) ** 3
    )
    edges = [
        (i, j, weights[i, j] * (1e200 if j == 4 else 1))
        for i, j in np.argwhere(weights)
    ]
    np.fill_diagonal(weights, 0)
    shared = np.sign(weights.T) @ np.sign(weights)
    unit_vectors = weights / np.linalg.norm(weights, axis=0)
    assert collect_sorted(cohesion.co_citation(edge_table(edges), min_shared)) == [
        (a, b, shared[a, b], pytest.approx(unit_vectors[:, a] @ unit_vectors[:, b]))
        for a, b in combinations(range(30), 2)
        if shared[a, b] >= min_shared
    ]


def test_bow_tie_regions():
    edges = [(1, 2), (2, 1), (3, 1), (2, 4), (3, 5), (6, 5), (7, 8)]
    regions = ["core", "core", "in", "out", "tendril", "tendril"] + ["disconnected"] * 3
    actual = bow_tie(edge_table(edges), node_table(range(1, 10)))
    assert collect_by_key(actual) == dict(enumerate(regions, 1))


def test_graph_without_edges():
    graph = SmallGraph([4, 2], [])
    assert collect_by_key(weak_components(*tables(graph))) == graph.weak_components()
    assert (
        collect_by_key(strong_components(*tables(graph))) == graph.strong_components()
    )
    assert collect_by_key(peel_dead_ends(*tables(graph))) == graph.peel()
    assert collect_by_key(
        nearest_source(*tables(graph), node_table([]))
    ) == graph.nearest([])
    assert collect_by_key(cohesion.core_numbers(*tables(graph))) == graph.cores()
    assert collect_by_key(bow_tie(*tables(graph))) == {2: "core", 4: "disconnected"}


class TestLongChains:
    """Algorithms must finish a 1,000-page chain in far fewer than 1,000 iterations."""

    ids = random.Random(4).sample(range(5000), 1000)

    def test_nearest_source_on_bidirectional_chain(self, step_count):
        graph = SmallGraph(self.ids, path(self.ids) + path(self.ids[::-1]))
        nearest = nearest_source(*tables(graph), node_table(self.ids[:1]))
        assert collect_by_key(nearest) == graph.nearest(self.ids[:1])
        assert step_count() < 25

    def test_peel_dead_ends(self, step_count):
        graph = SmallGraph(self.ids, path(self.ids))
        assert collect_by_key(peel_dead_ends(*tables(graph))) == graph.peel()
        assert step_count() < 25

    @pytest.mark.parametrize("shape", ["indexed chain", "ladder", "falling ladder"])
    def test_deep_non_chain_graphs(self, step_count, shape):
        if shape == "indexed chain":
            pages = self.ids
            edges = path(pages) + [
                (index, page) for index in (-1, 9999) for page in pages
            ]
        else:
            pages = sorted(self.ids, reverse=shape == "falling ladder")
            edges = path(pages) + list(zip(pages, pages[2:]))
        graph = SmallGraph([-1, 9999, *pages], edges)
        nearest = nearest_source(*tables(graph), node_table(pages[:1]))
        assert collect_by_key(nearest) == graph.nearest(pages[:1])
        assert collect_by_key(peel_dead_ends(*tables(graph))) == graph.peel()
        assert step_count() < 60

    def test_core_numbers(self, step_count):
        graph = SmallGraph(self.ids, [*path(self.ids), (self.ids[9], self.ids[0])])
        assert collect_by_key(cohesion.core_numbers(*tables(graph))) == graph.cores()
        assert step_count() < 50

    def test_weak_components(self, step_count):
        graph = SmallGraph(self.ids, path(self.ids[:900]) + path(self.ids[900:905]))
        assert (
            collect_by_key(weak_components(*tables(graph))) == graph.weak_components()
        )
        assert step_count() < 50
