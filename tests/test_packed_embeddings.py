"""Tests that packed node embeddings match the row-based implementation."""

import random

import numpy as np
import pytest

from linkloom.operators import packed_embeddings
from linkloom.operators.spectral import embed_nodes
from linkloom.plans import sizing, stripes
from linkloom.plans.loop import CachedEdges
from tests.support import collect_by_key, edge_table, node_table


@pytest.mark.parametrize("strays, steps", [([], 7), ([(50_000, 7), (7, 60_000)], 1)])
def test_packed_embeddings_match_without_per_edge_shuffle(monkeypatch, strays, steps):
    rng = random.Random(0)
    ids = [7, -(2**63), 2**63 - 1, *rng.sample(range(10, 9_000), 60)]
    edges = [
        (*rng.choices(ids[:55], k=2), rng.choice([0.125, 1, 3, 1e6]))
        for _ in range(150)
    ]
    edges += [(node, 7) for node in ids[:40]] + [(None, 7), (ids[55], 7, None), *strays]
    args = edge_table([*edges, edges[0]]), node_table(ids), 4, steps
    expected = collect_by_key(embed_nodes(*args))
    monkeypatch.setattr(stripes, "MIN_EDGES", 1)
    monkeypatch.setattr(sizing, "MIN_PARTITION_ROWS", 70)
    if not strays:
        monkeypatch.setattr(CachedEdges, "send", None)
    actual = collect_by_key(embed_nodes(*args))
    assert actual.keys() == expected.keys()
    for node, vector in actual.items():
        assert vector == pytest.approx(expected[node], abs=1e-5)


def test_vertex_cover_contains_only_the_two_hubs():
    leaves = np.arange(1, 501)
    hub = np.zeros(500, np.int64)
    edges = {
        "low": np.r_[hub, leaves],
        "high": 2_000 + np.r_[leaves, hub],
        "weight": np.ones(1000),
    }
    sides = dict(packed_embeddings._pack_pair_sides(2**32, edges))
    assert {stripe: side["id"].tolist() for stripe, side in sides.items()} == {
        0: [0],
        1: [2_000],
    }
