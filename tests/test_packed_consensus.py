"""Tests that packed Plackett-Luce consensus fits match the row-based implementation."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from linkloom.operators.consensus import plackett_luce
from linkloom.plans import sizing, stripes
from linkloom.plans.introspect import bind_to_session
from linkloom.plans.loop import LinkLoop, CachedEdges
from tests.support import collect_by_key, node_table, table


def assert_packed_matches_row_based(monkeypatch, members, ids, **options):
    args = (
        table(members, "ranking bigint, id bigint, score double"),
        node_table(ids),
        0.05,
    )
    expected = plackett_luce(*args, **options)
    monkeypatch.setattr(stripes, "MIN_EDGES", 1)
    monkeypatch.setattr(sizing, "MIN_PARTITION_ROWS", 30)
    monkeypatch.setattr(CachedEdges, "send", None)
    actual = plackett_luce(*args, **options)
    assert actual.iterations == expected.iterations
    assert actual.error_bound == pytest.approx(expected.error_bound, rel=1e-5)
    assert actual.strengths.dtypes == expected.strengths.dtypes
    for column in ("lists", "strength"):
        baseline = collect_by_key(expected.strengths.select("id", column))
        assert collect_by_key(actual.strengths.select("id", column)) == pytest.approx(
            baseline, rel=1e-8
        )


def test_weighted_rankings_match_without_per_member_shuffle(monkeypatch):
    rng = random.Random(0)
    ids = [-(2**63), 2**63 - 1, None, *rng.sample(range(-9_000, 9_000), 30)]
    members = [
        (rng.randrange(25), rng.choice(ids[:28]), rng.randrange(4)) for _ in range(150)
    ]
    members += [(None, ids[0], 1), (1, 50_000, 1), (2, ids[1], None)]
    weights = table(
        [(n, rng.random()) for n in range(23)], "ranking bigint, weight double"
    )
    start = table([(ids[0], 2.0)], "id bigint, strength double")
    assert_packed_matches_row_based(
        monkeypatch, members, [*ids, ids[0]], weights=weights, start=start
    )


def test_rankings_and_ties_can_span_range_partitions(monkeypatch):
    rng = random.Random(1)
    ids = rng.sample(range(3_000), 70)
    members = [(0, node, rng.choice([0, *[1] * 12, 2])) for node in ids]
    members += [(1, node, rng.random()) for node in ids[:60]] + [
        (2, node, 5) for node in ids[30:]
    ]
    assert_packed_matches_row_based(monkeypatch, members, ids)


def test_iteration_does_not_rewrite_or_shuffle_previous_results(spark, monkeypatch):
    items = spark.range(3_000)
    save_and_total = LinkLoop.save_and_total
    sizes = []
    shuffles = []

    def save_and_record_metrics(loop, state, *args):
        plan = (
            bind_to_session(state, loop._session)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        saved, totals = save_and_total(loop, state, *args)
        sizes.append(saved.agg(F.sum(octet_length("arrays"))).first()[0])
        shuffles.append(
            plan.count("Exchange hashpartitioning") - plan.count("InMemoryRelation")
        )
        return saved, totals

    monkeypatch.setattr(stripes, "MIN_EDGES", 1)
    monkeypatch.setattr(LinkLoop, "save_and_total", save_and_record_metrics)
    fit = plackett_luce(
        items.selectExpr("0 AS ranking", "id", "id % 50 AS score"), items, 1e-6
    )
    assert fit.iterations > 7 and fit.error_bound <= 1e-6
    # Each iteration writes two doubles per item and shuffles only strengths and exposures.
    assert max(sizes[1:]) < 17 * 3_000
    assert shuffles[1:] == [2] * fit.iterations
