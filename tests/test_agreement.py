"""Test Kendall's tau against a brute-force count over all pairs."""

import math
import random

import numpy as np
import pytest

from linkloom.operators.agreement import kendall_tau, pairwise_agreement
from tests.support import collect_by_key, collect_sorted, table, vector_table

SCORE_SCHEMA = "key string, x double, y double"


def brute_force_kendall_tau(points: list[tuple]) -> tuple:
    x_signs, y_signs = (
        np.sign(np.subtract.outer(scores, scores)) for scores in zip(*points)
    )
    concordant, discordant = (
        (x_signs * y_signs == sign).sum() // 2 for sign in (1, -1)
    )
    denominator = math.sqrt(np.abs(x_signs).sum() * np.abs(y_signs).sum()) / 2
    tau = (
        pytest.approx((concordant - discordant) / denominator) if denominator else None
    )
    return len(points), concordant, discordant, tau


def test_grouped_tau_handles_ties_duplicates_and_invalid_rows(as_if_large):
    rng = random.Random(0)
    groups = {
        "three digits": [(n // 3, n + rng.gauss(0, 150)) for n in range(600)],
        "ties": [
            (rng.choice([0.0, -0.0, 1]), rng.choice([0.0, -0.0, n])) for n in range(90)
        ],
        "reversed": [(n, -n) for n in range(17)],
        "constant": [(n, 5) for n in range(4)],
        "alone": [(1, 1)],
    }
    rows = [(key, *point) for key, points in groups.items() for point in points]
    rows += [
        (None, 1, 1),
        ("ties", None, 1),
        ("ties", 1, math.nan),
        ("none", math.inf, 1),
    ]
    actual = collect_by_key(kendall_tau(table(rows, SCORE_SCHEMA), "x", "y", ["key"]))
    assert actual == {
        key: brute_force_kendall_tau(points) for key, points in groups.items()
    }
    assert actual["reversed"] == (17, 0, 136, -1)


def test_scales_with_row_count_not_pair_count(spark):
    # Moving the last 50,000 of 150,000 items to the front inverts only their pairs with the rest.
    df = spark.range(150_000).selectExpr("id AS x", "(id + 50000) % 150000 AS y")
    num_pairs = 150_000 * 149_999 // 2
    discordant = 50_000 * 100_000
    tau = pytest.approx(1 - 2 * discordant / num_pairs)
    assert collect_sorted(kendall_tau(df, "x", "y")) == [
        (150_000, num_pairs - discordant, discordant, tau)
    ]


def test_empty_input_returns_null_tau_and_single_vector_raises():
    assert collect_sorted(kendall_tau(table([], SCORE_SCHEMA), "x", "y")) == [
        (0, 0, 0, None)
    ]
    with pytest.raises(ValueError, match="two or more"):
        pairwise_agreement({"alone": vector_table({1: 1})})
