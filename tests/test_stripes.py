"""Test iteration on packed stripes (used for large graphs) against brute-force and row-based results."""

import random
from itertools import combinations

import numpy as np
import pytest

from linkloom.operators import cohesion, personalised, spectral, traversal
from linkloom.operators.certified import certified_pagerank
from linkloom.operators.pagerank import RankSettings, pagerank
from linkloom.plans import stripes
from linkloom.plans.introspect import estimated_bytes
from linkloom.plans.loop import LinkLoop, CachedEdges
from tests.brute_force import SmallGraph
from tests.support import collect_by_key, collect_by_pair, edge_table, node_table, table

IDS = [-(2**63), 2**63 - 1, *random.Random(0).sample(range(-20_000, 20_000), 78)]


@pytest.fixture(autouse=True)
def packed(monkeypatch):
    monkeypatch.setattr(stripes, "MIN_EDGES", 1)


@pytest.fixture
def signed():
    """Return a graph with a hub, dangling and isolated nodes, self-loops, and negative and zero weights."""
    rng = random.Random(2)
    pairs = {(rng.choice(IDS[:40]), rng.choice(IDS[:60])) for _ in range(150)}
    pairs |= {(IDS[0], node) for node in IDS[:70]}
    return SmallGraph(IDS, [(*pair, rng.randint(-1, 6)) for pair in sorted(pairs)])


def test_core_numbers_avoid_per_edge_messages(as_if_large, monkeypatch):
    monkeypatch.setattr(CachedEdges, "send", None)
    rng = random.Random(1)
    edges = [
        *combinations(IDS[:7], 2),
        *((IDS[7], leaf) for leaf in range(30_000, 30_300)),
    ]
    edges += [(rng.choice(IDS[:30]), rng.choice(IDS[:30])) for _ in range(50)]
    graph = SmallGraph([*IDS, *range(30_000, 30_300)], set(edges))
    cores = cohesion.core_numbers(edge_table(edges), node_table(graph.ids))
    assert collect_by_key(cores) == graph.cores()


def test_core_numbers_converge_in_few_iterations_on_chain(monkeypatch):
    monkeypatch.setattr(traversal, "STEPS_BETWEEN_LEAPS", 3)
    states, original_send = [], stripes.Tiles.send
    monkeypatch.setattr(
        stripes.Tiles,
        "send",
        lambda *args: states.append(args[1]) or original_send(*args),
    )
    graph = SmallGraph(IDS, [*zip(IDS, IDS[1:30]), (IDS[4], IDS[0])])
    cores = cohesion.core_numbers(edge_table(graph.edges), node_table(IDS))
    assert collect_by_key(cores) == graph.cores() and 0 < len(states) < 8
    assert estimated_bytes(states[-1]) == estimated_bytes(states[0])


def test_personalised_pagerank_batches_messages_for_few_topics(signed, monkeypatch):
    seeds = [
        ("a", IDS[0], 1.0),
        ("a", IDS[5], 3.0),
        ("b", IDS[9], 2.0),
        ("c", IDS[79], 1.0),
    ]
    seeds = table(seeds, "group string, id bigint, weight double")
    args = edge_table(signed.edges), node_table([*IDS, IDS[0], None]), seeds, 2
    with monkeypatch.context() as patch:
        patch.setattr(personalised, "_MOST_COLUMNS", 0)
        expected = collect_by_pair(personalised.personalised_pagerank(*args))
    monkeypatch.setattr(CachedEdges, "send", None)
    assert collect_by_pair(personalised.personalised_pagerank(*args)) == pytest.approx(
        expected, rel=1e-12
    )


def test_singular_values_above_spectral_gap_need_few_matrix_products(
    signed, monkeypatch
):
    send_calls, original_send = [], stripes.Tiles.send
    monkeypatch.setattr(
        stripes.Tiles,
        "send",
        lambda *args: send_calls.append(1) or original_send(*args),
    )
    heavy_edges = [
        (IDS[70 + n], IDS[n], weight) for n, weight in enumerate([100, -90, 90])
    ]
    graph = SmallGraph(
        IDS,
        [
            (src, dst, weight * 1e60)
            for src, dst, weight in [*signed.edges, *heavy_edges]
        ],
    )
    expected = np.linalg.svd(graph.matrix(), compute_uv=False)
    actual = collect_by_key(
        spectral.top_singular_values(edge_table(graph.edges), node_table(IDS), 3)
    )
    assert actual == pytest.approx(dict(enumerate(expected[:3], 1)), rel=1e-4)
    assert 0 < len(send_calls) < 12


def test_fixed_iterations_avoid_per_edge_messages_and_validate_edges(
    signed, as_if_large, monkeypatch
):
    monkeypatch.setattr(CachedEdges, "send", None)
    nodes = node_table(IDS).selectExpr("id", "id % 3 AS site")
    settings = RankSettings.fixed(3)
    ranking = pagerank(edge_table(signed.edges), nodes, settings, together="site")
    assert collect_by_key(ranking.ranks) == pytest.approx(signed.pagerank(3), rel=1e-12)
    with pytest.raises(ValueError, match="no node"):
        pagerank(edge_table([(IDS[0], 50_000)]), nodes, settings)
    with pytest.raises(ValueError, match="finite"):
        pagerank(edge_table([(*IDS[:2], float("nan"))]), nodes, settings)


def test_pagerank_converges_at_same_iteration_as_row_based_run(signed, monkeypatch):
    args = edge_table(signed.edges), node_table(IDS), RankSettings(0.5, 9, 0.01, 2)
    with monkeypatch.context() as patch:
        patch.setattr(stripes, "MIN_EDGES", 10**9)
        expected = pagerank(*args)
    monkeypatch.setattr(CachedEdges, "send", None)
    actual = pagerank(*args)
    assert actual.converged and np.array(actual.steps) == pytest.approx(
        np.array(expected.steps)
    )
    assert collect_by_key(actual.ranks) == pytest.approx(
        collect_by_key(expected.ranks), rel=1e-12
    )


def capture_plans(monkeypatch) -> list[str]:
    """Return a list that records the optimized plan of each subsequent ``LinkLoop.save`` call."""
    plans, original_save = [], LinkLoop.save

    def recording_save(loop, state, *args):
        plans.append(state._jdf.queryExecution().optimizedPlan().toString())
        return original_save(loop, state, *args)

    monkeypatch.setattr(LinkLoop, "save", recording_save)
    return plans


def test_fixed_iterations_share_job_and_cached_tiles(signed, monkeypatch):
    plans = capture_plans(monkeypatch)
    ranking = pagerank(
        edge_table(signed.edges), node_table(IDS), RankSettings.fixed(12)
    )
    assert collect_by_key(ranking.ranks) == pytest.approx(
        signed.pagerank(12), rel=1e-12
    )
    assert [step.iteration for step in ranking.steps] == list(range(1, 13))
    assert [plan.count("InMemoryRelation") for plan in plans] == [0, 10, 2]


def test_tile_compression_is_lossless():
    rng = np.random.default_rng(0)
    ids = np.unique([-(2**63), 2**63 - 1, *rng.integers(0, 9_000, 5_000)])
    receiver = stripes.downcast_unsigned(
        np.repeat(np.arange(len(ids)), rng.integers(1, 4, len(ids)))
    )
    weights = [rng.choice([0.1, -2.0, 1e300], len(receiver))]
    tile = {
        "senders": ids[::400],
        "receivers": ids,
        "receiver": receiver,
        "weights": weights,
    }
    encoded = stripes._to_arrow_table([(0, tile)])
    np.testing.assert_equal(next(stripes._unpack_rows(encoded)), tile)
    assert encoded.nbytes < 2 * len(receiver)


def test_iterations_between_convergence_checks_share_one_job(signed, monkeypatch):
    plans = capture_plans(monkeypatch)
    ranks_by_iteration = {}

    def record_ranks(ranking):
        ranks_by_iteration[ranking.iterations] = collect_by_key(ranking.ranks)

    args = edge_table(signed.edges), node_table(IDS), RankSettings(max_steps=7)
    record_ranks(pagerank(*args, steps_done=1, on_check=record_ranks))
    assert ranks_by_iteration == {
        n: pytest.approx(signed.pagerank(n - 1), rel=1e-12) for n in (3, 6, 7)
    }
    assert len(plans) == 4


def test_certified_pagerank_matches_row_based_run(signed, monkeypatch):
    edges = edge_table([*signed.edges, (50_000, IDS[1], 1), (IDS[1], 50_001, 1)])
    initial_ranks = table([(node, 0.02) for node in IDS[:50]], "id bigint, rank double")
    args = edges, node_table(IDS), 0.01, 0.6, initial_ranks
    with monkeypatch.context() as patch:
        patch.setattr(stripes, "MIN_EDGES", 10**9)
        expected = certified_pagerank(*args)
    monkeypatch.setattr(CachedEdges, "send", None)
    actual = certified_pagerank(*args)
    assert actual.iterations == expected.iterations
    assert actual.error_bound == pytest.approx(expected.error_bound)
    assert collect_by_key(actual.ranks) == pytest.approx(
        collect_by_key(expected.ranks), rel=1e-9
    )
