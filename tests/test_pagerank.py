"""PageRank tests: known ranks on small graphs and invariants on generated graphs."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.operators.certified import certified_pagerank
from linkloom.operators.damping import pagerank_by_damping
from linkloom.operators.pagerank import RankSettings, pagerank
from linkloom.operators.personalised import personalised_pagerank
from tests.brute_force import SmallGraph, l1_distance
from tests.support import collect_by_key, collect_by_pair, edge_table, node_table, table

WEIGHTED_EDGES = [(0, 1, 1), (0, 2, 3), (1, 2, 2), (2, 0, 1), (2, 3, 1), (3, 0, 4)]
DANGLING_EDGES = [(0, 1), (0, 2), (1, 2), (2, 0), (2, 3)]

# Each value is (edges, ranks after one iteration, exact ranks, iterations with default settings).
KNOWN_GRAPHS = {
    "ring": ([(0, 1), (1, 2), (2, 3), (3, 0)], [0.25] * 4, [0.25] * 4, 3),
    "weighted": (
        WEIGHTED_EDGES,
        [0.35625, 0.090625, 0.409375, 0.14375],
        [0.3473619205, 0.1113144081, 0.3535604712, 0.1877632003],
        24,
    ),
    "dangling node": (
        DANGLING_EDGES,
        [0.196875, 0.196875, 0.409375, 0.196875],
        [0.2339937776, 0.1866710332, 0.3453414115, 0.2339937776],
        21,
    ),
    "one-way": (
        [(0, 2), (1, 3)],
        [0.14375, 0.14375, 0.35625, 0.35625],
        [0.1754385965, 0.1754385965, 0.3245614035, 0.3245614035],
        18,
    ),
    "self-loop and isolated node": (
        [(0, 1), (1, 2), (2, 4), (4, 0), (4, 4)],
        [0.149, 0.234, 0.234, 0.064, 0.319],
        [0.1920415667, 0.19937991, 0.2056175018, 0.0361445783, 0.3668164432],
        36,
    ),
    "zero weight": (
        [(0, 1, 0), (1, 0, 2)],
        [0.7125, 0.2875],
        [0.649122807, 0.350877193],
        18,
    ),
    "negative weight": (
        [(0, 0, -1), (0, 1, 3), (1, 0, 2)],
        [0.39375] * 2,
        [0.2068965517] * 2,
        30,
    ),
    "no edges": ([], [1 / 3] * 3, [1 / 3] * 3, 3),
}

weighted_graphs = st.dictionaries(
    st.tuples(st.integers(0, 5), st.integers(0, 5)),
    st.sampled_from([0, 1e-9, 0.5, 3, 1e9]),
    min_size=3,
).map(
    lambda cells: SmallGraph(
        range(7), [(*pair, weight) for pair, weight in cells.items()]
    )
)


@pytest.mark.parametrize("name", KNOWN_GRAPHS)
def test_known_graphs(spark, name):
    edges, after_one_step, exact, expected_iterations = KNOWN_GRAPHS[name]
    edges = edge_table(edges)
    nodes = spark.range(len(exact))

    first = pagerank(edges, nodes, RankSettings.fixed(1))
    assert collect_by_key(first.ranks) == pytest.approx(
        dict(enumerate(after_one_step)), abs=1e-15
    )
    final = pagerank(edges, nodes)
    assert (final.iterations, final.converged) == (expected_iterations, True)
    assert collect_by_key(final.ranks) == pytest.approx(
        dict(enumerate(exact)), abs=1e-6
    )


def test_stops_unconverged_at_max_steps_and_traces_every_step(spark):
    ranking = pagerank(
        edge_table(DANGLING_EDGES), spark.range(4), RankSettings(max_steps=4)
    )
    trace = collect_by_key(ranking.trace())
    assert not ranking.converged
    assert list(trace) == [1, 2, 3, 4]
    assert trace[1] == pytest.approx((0.31875, 0.196875, 1))


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(weighted_graphs, st.sampled_from([0.0, 0.3, 0.85, 1.0]))
def test_invariants_hold_for_non_negative_weights(graph, damping):
    rescaled = [(src, dst, weight * (src + 1)) for src, dst, weight in graph.edges]
    edges = edge_table(rescaled).repartition(3)
    ranking = pagerank(edges, node_table(graph.ids), RankSettings.fixed(4, damping))
    ranks = collect_by_key(ranking.ranks)
    residuals = [step.residual for step in ranking.steps]

    assert ranks == pytest.approx(graph.pagerank(4, damping), abs=1e-14)
    assert sum(ranks.values()) == pytest.approx(1)
    assert min(ranks.values()) >= (1 - damping) / len(ranks) - 1e-15
    assert all(
        curr <= damping * prev + 1e-15 for prev, curr in zip(residuals, residuals[1:])
    )


def test_damping_sweep_matches_reference_for_each_factor(spark):
    graph = SmallGraph(range(5), [*DANGLING_EDGES, (1, 1, -2)])
    sweep_df = pagerank_by_damping(
        edge_table(graph.edges), spark.range(5), [0, 0.6, 1], 5
    )
    for damping in (0, 0.6, 1):
        ranks = collect_by_key(
            sweep_df.filter(sweep_df.damping == damping).drop("damping")
        )
        assert ranks == pytest.approx(graph.pagerank(5, damping), abs=1e-14)


def test_handles_hot_source_with_narrower_node_id_type(as_if_large):
    graph = SmallGraph(range(30), [(0, node, node) for node in range(30)])
    nodes = table([(node,) for node in graph.ids], "id int")
    ranking = pagerank(edge_table(graph.edges), nodes, RankSettings.fixed(2))
    assert collect_by_key(ranking.ranks) == pytest.approx(graph.pagerank(2))


def test_cache_eviction_does_not_change_ranks(spark):
    ranking = pagerank(
        edge_table(WEIGHTED_EDGES),
        spark.range(4),
        RankSettings.fixed(5),
        on_check=lambda _progress: spark.catalog.clearCache(),
    )
    assert collect_by_key(ranking.ranks) == pytest.approx(
        SmallGraph(range(4), WEIGHTED_EDGES).pagerank(5)
    )


@pytest.mark.parametrize("start", [None, [(0, 50.0), (2, -7.0), (99, 1.0)]])
def test_certified_error_bound_holds_for_any_initial_ranks(spark, start):
    graph = SmallGraph(
        range(8), [*DANGLING_EDGES, (1, 1, -2), (1, 4), (4, 5), (5, 6), (6, 4)]
    )
    start = start and table(start, "id bigint, rank double")
    ranking = certified_pagerank(
        edge_table(graph.edges), spark.range(8), 1e-3, start=start
    )
    assert (
        l1_distance(collect_by_key(ranking.ranks), graph.pagerank())
        <= ranking.error_bound
        <= 1e-3
    )


@pytest.mark.parametrize(
    "parameters",
    [
        {"damping": -0.1},
        {"damping": 1.1},
        {"damping": math.nan},
        {"max_steps": 0},
        {"check_interval": 0},
        {"tolerance": -1},
    ],
)
def test_rejects_invalid_settings(parameters):
    with pytest.raises(ValueError, match=next(iter(parameters))):
        RankSettings(**parameters)


def test_rejects_non_finite_weight(spark):
    with pytest.raises(ValueError, match="finite"):
        pagerank(edge_table([(0, 1, math.inf)]), spark.range(2))


def test_rejects_graph_without_nodes():
    with pytest.raises(ValueError, match="node_count"):
        pagerank(edge_table([]), node_table([]))


@pytest.mark.parametrize("edge", [(0, 5), (5, 0), (0, None)])
def test_rejects_edge_with_unknown_endpoint(spark, edge):
    with pytest.raises(ValueError, match="no node"):
        pagerank(edge_table([(1, 0), edge]), spark.range(2))


@pytest.mark.parametrize("groups", [16, 17])
def test_personalised_ranks_are_independent_of_group_count(spark, groups):
    seeds = spark.range(groups).selectExpr("id AS group", "0L AS id", "1D AS weight")
    ranks = personalised_pagerank(
        edge_table([(0, 1, 1), (0, 2, 0)]), spark.range(3), seeds, 1
    )
    expected = {
        (group, n): rank
        for group in range(groups)
        for n, rank in enumerate([0.15, 0.85])
    }
    assert collect_by_pair(ranks) == pytest.approx(expected)
    with pytest.raises(ValueError, match="finite"):
        personalised_pagerank(edge_table([(0, 1, math.inf)]), spark.range(3), seeds, 1)
