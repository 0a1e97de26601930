"""Test Plackett-Luce strengths against a dense NumPy solution of the fixed-point equation."""

import math
import random

import numpy as np
import pytest

from linkloom.jobs.consensus import refresh_consensus_ranking
from linkloom.operators.consensus import plackett_luce
from linkloom.plans.loop import LinkLoop
from linkloom.plans.ordering import RANGE_COLUMN
from linkloom.queries import comparisons
from linkloom.sources.published import PublishedTable
from tests.support import collect_by_key, node_table, run_sql, table

RANKING_SCHEMA = "ranking string, id bigint, score double"


def dense_strengths(rankings: list[dict[int, float]], item_count: int) -> np.ndarray:
    strengths = np.ones(item_count)
    choice_sets = [
        (list(r), np.less_equal.outer(*[list(r.values())] * 2) * 1.0) for r in rankings
    ]
    wins = 1 + sum(np.bincount(ids, minlength=item_count) for ids, _ in choice_sets)
    for _ in range(3000):
        exposures = np.ones(item_count)
        for ids, choice_mask in choice_sets:
            exposures[ids] += choice_mask @ (1 / (strengths[ids] @ choice_mask))
        strengths = wins / exposures
    return strengths


def assert_fit_matches_reference(
    rankings: list[dict[int, float]], item_count: int, dirty_rows=(), max_error=1e-3
):
    rows = [
        (f"r{n}", *entry)
        for n, ranking in enumerate(rankings)
        for entry in ranking.items()
    ]
    fit = plackett_luce(
        table([*rows, *dirty_rows], RANKING_SCHEMA),
        node_table(range(item_count)),
        max_error,
    )
    actual = collect_by_key(fit.strengths)
    expected = dense_strengths(rankings, item_count)
    assert all(
        actual[n][0] == sum(n in ranking for ranking in rankings)
        for n in range(item_count)
    )
    errors = [abs(actual[n][1] / expected[n] - 1) for n in range(item_count)]
    assert max(errors) <= fit.error_bound + 1e-12 and fit.error_bound <= max_error
    return fit


def test_two_items_match_closed_form_solution():
    # With w1 + w2 = 2, the winner's w1 = 2 / (1 + 1/2).
    fit = plackett_luce(
        table([("a", 1, 5), ("a", 2, 3)], RANKING_SCHEMA),
        node_table([0, 1, 2, 3]),
        1e-6,
    )
    assert collect_by_key(fit.ranked()) == {
        1: (1, pytest.approx(4 / 3), 1),
        0: (0, 1, 2),
        3: (0, 1, 3),
        2: (1, pytest.approx(2 / 3), 4),
    }


def test_long_rankings_large_ties_and_hot_item_do_not_skew_partitions(
    as_if_large, monkeypatch
):
    rng = random.Random(0)
    original_save = LinkLoop.save
    range_stats = []

    def record_range_sizes(loop, state, name="state"):
        saved_df = original_save(loop, state, name)
        if name == "choices" and not range_stats:
            sizes = collect_by_key(saved_df.groupBy(RANGE_COLUMN).count()).values()
            range_stats.append((sum(sizes), max(sizes)))
        return saved_df

    mostly_tied = {n: rng.choice([0, 0, 0, n]) for n in range(290)}
    noisy = {n: n + rng.gauss(0, 90) for n in range(0, 290, 2)}
    short_rankings = [
        {n: rng.randrange(3) for n in [7, *rng.sample(range(99), 3)]} for _ in range(40)
    ]
    rankings = [mostly_tied, noisy, *short_rankings, {5: -0.0, 6: 0.0}]
    dirty_rows = [
        ("r0", 1, -9),
        ("r0", 999, 1),
        ("r0", None, 1),
        (None, 2, 1),
        ("r1", 3, math.nan),
    ]
    monkeypatch.setattr(LinkLoop, "save", record_range_sizes)
    assert (
        assert_fit_matches_reference(
            rankings, 300, [*dirty_rows, ("r1", 5, None), ("r1", 7, math.inf)]
        ).iterations
        < 25
    )
    [(row_count, max_range_size)] = range_stats
    assert row_count == sum(map(len, rankings)) and max_range_size < row_count / 8


def test_empty_inputs_and_non_convergence():
    assert collect_by_key(
        plackett_luce(table([], RANKING_SCHEMA), node_table([4, 4])).strengths
    ) == {4: (0, 1)}
    rankings = table([("a", 1, 5), ("a", 2, 3)], RANKING_SCHEMA)
    assert plackett_luce(rankings, node_table([])).strengths.collect() == []
    with pytest.raises(RuntimeError, match="not settled"):
        plackett_luce(rankings, node_table([1, 2]), max_steps=1)


def test_weights_match_repeated_rankings_regardless_of_initial_strengths():
    rankings = {
        "a": {0: 3, 1: 2, 2: 2},
        "b": {2: 9, 1: 4, 3: 1},
        "c": {3: 2, 0: 1},
        "d": {4: 1},
    }
    rows = [
        (name, *entry)
        for name, ranking in rankings.items()
        for entry in ranking.items()
    ]
    weights = [
        ("a", 2),
        ("a", 1),
        ("a", math.nan),
        ("b", 1),
        ("b", -5),
        ("c", 0),
        (None, 1),
    ]
    initial_strengths = [
        (0, 0.01),
        (0, 0.02),
        (1, 40),
        (2, 0),
        (3, math.inf),
        (4, 7),
        (99, 2),
        (None, 2),
    ]
    fit = plackett_luce(
        table(rows, RANKING_SCHEMA),
        node_table(range(5)),
        weights=table(weights, "ranking string, weight double"),
        start=table(initial_strengths, "id bigint, strength double"),
    )
    expected = dense_strengths([rankings[name] for name in "aaab"], 5)
    assert collect_by_key(fit.strengths) == {
        n: (ranking_count, pytest.approx(expected[n], rel=1e-3))
        for n, ranking_count in enumerate([1, 2, 2, 1, 0])
    }


def test_refresh_warm_starts_from_published_strengths(spark, tmp_path):
    def refresh(rankings, item_count):
        rows = [
            (f"r{n}", *entry)
            for n, ranking in enumerate(rankings)
            for entry in ranking.items()
        ]
        result_df = refresh_consensus_ranking(
            table(rows, RANKING_SCHEMA), node_table(range(item_count)), str(tmp_path)
        )
        expected = dict(enumerate(dense_strengths(rankings, item_count)))
        assert collect_by_key(result_df.select("id", "strength")) == pytest.approx(
            expected, rel=1e-3
        )
        return PublishedTable(spark, str(tmp_path)).manifest().notes["iterations"]

    rankings = [{n: n for n in range(30)}, {n: n // 4 for n in range(0, 30, 2)}]
    cold_start_iterations = refresh(rankings, 30)
    assert refresh([*rankings, {30: 1, 31: 2}], 32) < cold_start_iterations


@pytest.mark.parametrize(
    "query, statement",
    [
        (comparisons.rank_aggregation, comparisons.CONSENSUS_STRENGTHS_SQL),
        (comparisons.link_preferences, comparisons.PREFERENCE_STRENGTHS_SQL),
    ],
    ids=["page rankings", "link weights"],
)
def test_consensus_queries_match_reference_sql(spark, odd_crawl, query, statement):
    actual = query(spark, odd_crawl).toPandas().sort_values("position")
    expected = run_sql(statement, odd_crawl).to_pandas().set_index("id")
    assert list(actual.dtypes) == ["int64", "int32", "float64", "int64"]
    assert list(actual["position"]) == list(range(1, len(expected) + 1))
    assert actual.equals(
        actual.sort_values(["strength", "id"], ascending=[False, True])
    )
    assert list(actual["lists"]) == list(expected["lists"][actual["id"]])
    assert list(actual["strength"]) == pytest.approx(
        list(expected["strength"][actual["id"]]), rel=1e-3
    )
