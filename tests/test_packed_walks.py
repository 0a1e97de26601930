"""Tests that packed random walks are identical to those of the row-based implementation."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from linkloom.functions import draws
from linkloom.functions.numeric import uniform
from linkloom.operators import packed_walks, walks
from linkloom.plans import stripes
from tests.support import collect_by_key, edge_table, node_table, collect_sorted

IDS = [-(2**63), 2**63 - 1, *random.Random(0).sample(range(-20_000, 20_000), 58)]


@pytest.fixture
def edges():
    """Return the edges of a graph with a hub, self-loops, and dangling and isolated nodes."""
    rng = random.Random(1)
    pairs = {(rng.choice(IDS[:30]), rng.choice(IDS[:50])) for _ in range(120)}
    pairs |= {(IDS[0], node) for node in IDS[:55]} | {
        (node, IDS[0]) for node in IDS[:20]
    }
    return edge_table([(*pair, 0.1 + rng.random()) for pair in sorted(pairs)])


def pack(monkeypatch):
    monkeypatch.setattr(stripes, "MIN_EDGES", 1)
    monkeypatch.setattr(packed_walks, "_TURNS_PER_TALLY", 3)
    monkeypatch.setattr(walks, "_move", None)


@pytest.mark.parametrize("seed", [-3, 2**40])
def test_numpy_random_draws_match_column_expression(seed):
    expected = collect_by_key(
        node_table(IDS).select("id", uniform(seed, "id", lit([7])))
    )
    hashes = draws.with_int(draws.with_bigint(draws.seed_hash(seed), np.array(IDS)), 7)
    assert dict(zip(IDS, draws.hash_to_uniform(hashes))) == expected


def test_monte_carlo_pagerank_matches_without_per_step_join(edges, monkeypatch):
    args = edges, node_table([*IDS, IDS[3]]), 30, 0.3, 5
    expected = collect_sorted(walks.monte_carlo_pagerank(*args))
    pack(monkeypatch)
    assert collect_sorted(walks.monte_carlo_pagerank(*args)) == expected


def test_related_nodes_match_when_sources_are_batched(edges, monkeypatch):
    args = edges, node_table([*IDS[:20], IDS[40], IDS[59]]), 0.02, 50, 0.3
    expected = collect_sorted(walks.related_nodes(*args))
    pack(monkeypatch)
    monkeypatch.setattr(packed_walks, "_GROUP_WALKS", 60)
    assert collect_sorted(walks.related_nodes(*args)) == expected
