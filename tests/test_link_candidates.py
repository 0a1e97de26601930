"""Tests for candidate pair generation in link prediction."""

import random

from linkloom.models import links
from tests.support import collect_sorted, table


def test_candidates_are_unique_and_independent_of_hub_threshold(monkeypatch):
    rng = random.Random(0)
    pairs = {(rng.randrange(25), rng.randrange(32)) for _ in range(70)}
    pairs |= {(0, node) for node in range(20)} | {(node, 1) for node in range(10, 32)}
    edges = [(src, dst, rng.random() < 0.3) for src, dst in sorted(pairs) if src != dst]
    nodes = table(
        [(node, node % 4 or None) for node in range(30)], "id bigint, site_id bigint"
    )
    args = table(edges + edges[::5], "src bigint, dst bigint, hidden boolean"), nodes, 3
    monkeypatch.setattr(links, "_ROW_PLACES", 10, raising=False)
    candidates = collect_sorted(links._generate_candidates(*args))
    labels = {row[:2]: row[2] for row in candidates}
    hidden_pairs = {(src, dst) for src, dst, is_hidden in edges if is_hidden}
    assert len(labels) == len(candidates) and any(labels.values())
    assert not labels.keys() & (pairs - hidden_pairs)
    assert all(
        is_hidden == (pair in hidden_pairs) for pair, is_hidden in labels.items()
    )
    monkeypatch.setattr(links, "_ROW_PLACES", 0)
    assert collect_sorted(links._generate_candidates(*args)) == candidates
