"""Gram matrix helpers: pairwise inner products of a small set of columns."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def gram_aggregates(columns: Sequence[str], weight: str = "1") -> list[Column]:
    """Return an aliased inner-product aggregate per column pair, weighted by a SQL expression."""
    return [
        expr(f"sum({a} * {b} * ({weight})) AS {a}_by_{b}")
        for a, b in combinations_with_replacement(columns, 2)
    ]


def gram_matrix(
    columns: Sequence[str], totals: Mapping[str, float | None]
) -> np.ndarray:
    """Build the symmetric Gram matrix from the results of ``gram_aggregates``."""
    gram = np.zeros((len(columns), len(columns)))
    for (i, a), (j, b) in combinations_with_replacement(enumerate(columns), 2):
        gram[i, j] = gram[j, i] = totals[f"{a}_by_{b}"] or 0.0
    return gram


def solve_mixing_weights(gram: np.ndarray, history_size: int) -> np.ndarray:
    """Solve for the minimum-norm combination of the first ``history_size`` columns.

    The returned weights sum to 1.
    """
    weights = np.eye(len(gram))[0]
    submatrix = gram[:history_size, :history_size]
    if history_size > 1 and np.trace(submatrix) > 0:
        regularised = submatrix / np.trace(submatrix) + 1e-10 * np.eye(len(submatrix))
        solution = np.linalg.solve(regularised, np.ones(len(submatrix)))
        weights[:history_size] = solution / solution.sum()
    return weights


def shift_history(latest: Column, names: Sequence[str]) -> dict[str, Column]:
    """Return column updates that prepend ``latest`` to a history and drop the oldest value."""
    return dict(zip(names, [latest, *map(col, names)]))
