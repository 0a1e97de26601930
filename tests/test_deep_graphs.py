"""Test traversals on graphs that are hundreds of hops deep and have randomly ordered node IDs."""

import random
from collections import Counter

import numpy as np
import pytest
from linkloom.operators.traversal import nearest_source, peel_dead_ends
from linkloom.plans.loop import LinkLoop
from tests.brute_force import SmallGraph
from tests.support import collect_by_key, edge_table, node_table

IDS = random.Random(0).sample(range(-5000, 5000), 1000)
LADDER_RAIL_EDGES = list(zip(IDS, IDS[2:]))
LADDER_RUNG_EDGES = list(zip(IDS[::2], IDS[1::2]))


@pytest.fixture
def checkpoints(monkeypatch):
    """Count loop checkpoints, separately for node state and for contracted edges."""
    counts, original_save = Counter(), LinkLoop.save

    def record_checkpoint(loop, state, name="state"):
        counts["nodes" if "id" in state.columns else "edges"] += 1
        return original_save(loop, state, name)

    monkeypatch.setattr(LinkLoop, "save", record_checkpoint)
    return counts


def test_nearest_source_on_bidirectional_ladder_graph(checkpoints):
    hub_edges = [(9000, node_id) for node_id in IDS]
    edges = [
        *LADDER_RAIL_EDGES,
        *LADDER_RUNG_EDGES,
        *((dst, src) for src, dst in LADDER_RAIL_EDGES + LADDER_RUNG_EDGES),
        *hub_edges,
        (9001, 9000),
    ]
    graph = SmallGraph([*IDS, 9000, 9001], edges)
    result_df = nearest_source(
        edge_table(edges), node_table(graph.ids), node_table(IDS[:1])
    )
    assert collect_by_key(result_df) == graph.nearest(IDS[:1])
    assert checkpoints["nodes"] < 50 and checkpoints["edges"] < 30


def test_dead_end_removal_order_follows_longest_path_in_ladder_graph(checkpoints):
    edges = edge_table([*LADDER_RAIL_EDGES, *zip(IDS, IDS[1:])])
    removal_rounds = collect_by_key(
        peel_dead_ends(edges, node_table(IDS)).select("id", "removed_in")
    )
    assert removal_rounds == {
        node_id: round_number for round_number, node_id in enumerate(reversed(IDS), 1)
    }
    assert checkpoints["nodes"] < 100 and checkpoints["edges"] < 30
