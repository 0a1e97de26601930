"""Singular values and node embeddings from products of the link matrix with a block of vectors.

The vectors are stored as columns of the node state. Only their small Gram matrix is collected.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct

from linkloom.functions.gram import gram_aggregates, gram_matrix
from linkloom.functions.numeric import (
    or_zero,
    iteration_constant,
    uniform,
    weighted_sum,
)
from linkloom.operators.matrix import with_reversed_edges
from linkloom.operators.packed_embeddings import smooth_vectors_on_stripes
from linkloom.plans.loop import LinkLoop
from linkloom.plans.stripes import (
    Stripes,
    Tiles,
    can_pack,
    find_node_indices,
    apply_messages,
    sum_messages,
    sums_by_receiver,
    should_pack,
)
from linkloom.validation import require_at_least_one, require_fraction

logger = logging.getLogger(__name__)

# Extra vectors beyond the requested count, which speed up convergence on clustered values.
_OVERSAMPLING_VECTORS = 3
# Assume the random start has at least 1/30 of the typical component along each direction. The
# probability that this also fails in the oversampling vectors is about one in a million.
_START_SAFETY_FACTOR = 30
# Separating a direction from the last requested one uses up an oversampling vector, so the same
# failure probability requires a larger factor.
_START_SAFETY_FACTOR_AT_GAP = 150
# Directions whose squared norm is below this fraction of the largest are numerical noise.
_NOISE_TOLERANCE = 1e-12
# Weight of a node's own vector in each averaging step.
_LAZINESS = 0.2


@dataclass
class _ChebyshevFilter:
    """A Chebyshev polynomial in the squared singular value that damps values up to ``cutoff``."""

    cutoff: float
    degree: int = 0

    def log_gain(self, value: float) -> float:
        growth = self.degree * math.acosh(max(1.0, 2 * (value / self.cutoff) ** 2 - 1))
        return np.logaddexp(growth, -growth) - math.log(2)


def top_singular_values(
    matrix: DataFrame,
    nodes: DataFrame,
    count: int,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Return ``(position, singular_value)`` for the ``count`` largest, capped at the node count.

    Applies Chebyshev filters to random vectors to damp all values below the requested ones
    (Zhou and Saad, SIAM Journal on Matrix Analysis and Applications 29(3), 2007). Estimates are
    lower bounds, and stalled estimates are not treated as converged. A start vector has a component
    of about 1 / sqrt(N) along any direction, so filtering continues until any value exceeding the
    last estimate by ``tolerance`` times the largest would have been amplified, relative to that
    estimate, far more than needed to detect it. If there is a clear spectral gap to the next value,
    a spare vector is available and the amplification need only be relative to that next value,
    which takes far fewer iterations. All endpoints in ``matrix`` must be in ``nodes``.
    """
    require_at_least_one(count=count)
    require_fraction(tolerance=tolerance)
    node_count = nodes.count()
    names = _vector_names(count + _OVERSAMPLING_VECTORS)
    safety_factors = np.array([_START_SAFETY_FACTOR, _START_SAFETY_FACTOR_AT_GAP])
    required_gains = np.log(safety_factors * math.sqrt(max(node_count, 1)))
    values, filters = np.zeros(count + 1), []
    with LinkLoop(matrix, node_count) as loop:
        vectors_cls = (
            _StripedVectors if node_count and should_pack(loop) else _RowVectors
        )
        vectors = vectors_cls(loop, _random_vectors(nodes, names, seed), names)
        while True:
            values = np.maximum(values, vectors.estimate()[: count + 1])
            last_value, next_value, margin = *values[-2:], tolerance * values[0]
            gains = [
                sum(
                    stage.log_gain(last_value + margin) - stage.log_gain(value)
                    for stage in filters
                )
                for value in (last_value, next_value)
            ]
            progress = max(gains / required_gains)
            logger.info("singular values %s, %.0f%% filtered", values, 100 * progress)
            if progress >= 1 or not margin:
                break
            if not filters or next_value > filters[-1].cutoff + margin / 4:
                filters.append(_ChebyshevFilter(max(next_value, margin / 2)))
            filters[-1].degree += 1
            vectors.advance(filters[-1])
        loop.release_states()
    values = values[: min(count, node_count)]
    table = pa.table(
        {"position": np.arange(1, len(values) + 1), "singular_value": values}
    )
    return matrix.sparkSession.createDataFrame(
        table, "position int, singular_value double"
    )


class _RowVectors:
    """The last two terms of the Chebyshev recurrence, stored as one row per node."""

    def __init__(self, loop: LinkLoop, start: DataFrame, names: Sequence[str]):
        self._loop = loop
        self._names = names
        self._olds = [f"old_{name}" for name in names]
        self._products = [
            F.sum(col("weight") * col(name)).alias(name) for name in names
        ]
        self._inner_products = gram_aggregates(names)
        self._vectors = start.withColumns(dict.fromkeys(self._olds, lit(0.0)))

    def estimate(self) -> np.ndarray:
        """Return the singular values of the matrix restricted to the span of the vectors."""
        loop, names = self._loop, self._names
        state, totals = loop.save_and_total(self._vectors, self._inner_products)
        _, transform = _orthonormalize(gram_matrix(names, totals))
        # The recurrence is linear, so it still holds when both terms get the same transform.
        self._basis = state.select(
            "id",
            *_linear_combinations(names, transform),
            *_linear_combinations(self._olds, transform),
        )
        image = loop.forward.gather(self._basis, *self._products)
        self._image, totals = loop.save_and_total(image, self._inner_products, "image")
        return _orthonormalize(gram_matrix(names, totals))[0]

    def advance(self, current_filter: _ChebyshevFilter) -> None:
        """Compute the next term of the recurrence. Must be called after ``estimate``."""
        gram_product = self._loop.backward.gather(self._image, *self._products)
        self._vectors = _chebyshev_step(
            self._basis, gram_product, self._names, current_filter
        )


class _StripedVectors:
    """The equivalent of ``_RowVectors`` for packed stripes.

    Sums are computed in double precision but shuffled in single precision, normalized by the
    maximum absolute weight. The resulting error is about 1e-7 times the largest singular value.
    """

    def __init__(self, loop: LinkLoop, start: DataFrame, names: Sequence[str]):
        def init_stripe(stripe, _messages):
            terms = np.array([stripe[name] for name in names])
            return {"id": stripe["id"], "new": np.float32(terms)}, terms @ terms.T

        def select_ids(stripe, _messages):
            return {"id": stripe["id"]}, 0

        stripes, self._loop = Stripes(loop), loop
        self._unit = float(loop.edges.agg(F.max(F.abs("weight"))).first()[0] or 1)
        self._forward = stripes.tiles("weight")
        self._backward = stripes.tiles("weight", backward=True)
        self._state, self._gram = self._save(
            stripes.pack(start.dropna()), None, init_stripe, "state"
        )
        self._ids, _ = apply_messages(loop, self._state, None, select_ids, "ids")

    def estimate(self) -> np.ndarray:
        num_vectors = len(self._gram)

        def compute_image(stripe, messages):
            image = sum_messages(stripe, messages, num_vectors)
            return stripe | {"new": np.float32(image)}, image @ image.T

        _, transform = _orthonormalize(self._gram)
        messages = self._products(self._forward, self._state, transform)
        self._image, gram = self._save(self._ids, messages, compute_image, "image")
        # In the eigenbasis, rounding error in a large value's vector does not affect the others.
        self._axes = np.linalg.eigh(gram)[1]
        self._mixtures = transform @ self._axes
        return _orthonormalize(gram)[0] * self._unit

    def advance(self, current_filter: _ChebyshevFilter) -> None:
        transform_t = self._mixtures.T
        is_first = current_filter.degree == 1
        scale = 2 * (self._unit / current_filter.cutoff) ** 2

        def compute_next_term(stripe, messages):
            basis = transform_t @ stripe["new"]
            term = sum_messages(stripe, messages, len(transform_t)) * scale - basis
            term = term if is_first else 2 * term - transform_t @ stripe["old"]
            return (
                stripe | {"new": np.float32(term), "old": np.float32(basis)},
                term @ term.T,
            )

        messages = self._products(self._backward, self._image, self._axes)
        self._state, self._gram = self._save(
            self._state, messages, compute_next_term, "state"
        )

    def _products(
        self, tiles: Tiles, state: DataFrame, transform: np.ndarray
    ) -> DataFrame:
        max_weight = self._unit

        def multiply(stripe, tile):
            indices, is_found = find_node_indices(stripe, tile["senders"])
            vectors = transform.T @ stripe["new"].take(indices, axis=1) * is_found
            sender = tile["sender"].astype(np.intp)
            weight = tile["weights"][0] / max_weight
            return sums_by_receiver(
                tile, (x[sender] * weight for x in vectors), np.float32
            )

        return tiles.send(state, multiply)

    def _save(
        self, state: DataFrame, messages: DataFrame | None, update: Callable, name: str
    ) -> tuple[DataFrame, np.ndarray]:
        state, gram = apply_messages(self._loop, state, messages, update, name)
        return state, gram.reshape(math.isqrt(len(gram)), -1)


def _chebyshev_step(
    basis: DataFrame,
    gram_product: DataFrame,
    names: Sequence[str],
    current_filter: _ChebyshevFilter,
) -> DataFrame:
    """Compute the next Chebyshev term from the last two terms in ``basis``.

    ``gram_product`` is the latest term multiplied by the link matrix and then by its transpose.
    """
    current_coeff, previous_coeff = (1, 0) if current_filter.degree == 1 else (2, 1)
    columns = []
    for name in names:
        term = (
            or_zero(f"squared.{name}")
            * iteration_constant(2 * current_coeff / current_filter.cutoff**2)
            - col(name) * iteration_constant(current_coeff)
            - col(f"old_{name}") * iteration_constant(previous_coeff)
        )
        columns += [term.alias(name), col(name).alias(f"old_{name}")]
    gram_product = gram_product.select("id", struct(*names).alias("squared"))
    return basis.join(gram_product, "id", "left").select("id", *columns)


def embed_nodes(
    edges: DataFrame,
    nodes: DataFrame,
    dimensions: int = 16,
    steps: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return ``(id, embedding)``: unit vectors that are similar for nodes whose short walks overlap.

    Random vectors are averaged over the transitions of a lazy, undirected random walk and
    L2-normalized after every step. The result is whitened so that hubs, which all walks pass
    through, do not make all embeddings similar. Weights must be positive. See Rychalska et al.,
    "Cleora: A Simple, Strong and Scalable Graph Embedding Scheme", 2021.
    """
    require_at_least_one(dimensions=dimensions, steps=steps)
    names = _vector_names(dimensions)
    node_count = nodes.count()
    with LinkLoop(edges.select("src", "dst", "weight"), node_count) as loop:
        state = None
        if should_pack(loop) and can_pack(nodes):
            state = smooth_vectors_on_stripes(
                loop, nodes, _random_columns(names, seed), steps, _LAZINESS
            )
        if state is None:
            initial_vectors = _random_vectors(nodes, names, seed)
            state = _smooth_vectors_on_rows(
                loop.edges, initial_vectors, node_count, steps
            )
    totals = state.agg(*gram_aggregates(names)).first().asDict()
    _, whitening = _orthonormalize(gram_matrix(names, totals))
    state = _normalize_rows(
        state.select("id", *_linear_combinations(names, whitening)), names
    )
    return state.select("id", array(*names).alias("embedding"))


def _smooth_vectors_on_rows(
    edges: DataFrame, state: DataFrame, node_count: int, steps: int
) -> DataFrame:
    names = state.drop("id").columns
    neighbour_means = [
        expr(f"sum(weight * {name}) / sum(weight) AS near_{name}") for name in names
    ]
    smoothed_cols = [
        expr(
            f"{_LAZINESS} * {name} + (1 - {_LAZINESS}) * nvl(near_{name}, {name}) AS {name}"
        )
        for name in names
    ]
    with LinkLoop(with_reversed_edges(edges).drop("forward"), node_count) as loop:
        for _ in range(steps):
            with_means = state.join(
                loop.forward.gather(state, *neighbour_means), "id", "left"
            )
            state = loop.save(
                _normalize_rows(with_means.select("id", *smoothed_cols), names)
            )
    return state


def _vector_names(count: int) -> list[str]:
    return [f"x{index}" for index in range(count)]


def _random_columns(names: Sequence[str], seed: int) -> dict[str, Column]:
    return {name: uniform(seed, "id", lit(name)) - 0.5 for name in names}


def _random_vectors(nodes: DataFrame, names: Sequence[str], seed: int) -> DataFrame:
    return nodes.select("id").withColumns(_random_columns(names, seed))


def _normalize_rows(state: DataFrame, names: Sequence[str]) -> DataFrame:
    squared_norm = " + ".join(f"{name} * {name}" for name in names)
    with_scale = state.selectExpr(
        "*", f"nvl(try_divide(1, sqrt({squared_norm})), 0) AS scale"
    )
    return with_scale.selectExpr("id", *(f"{name} * scale AS {name}" for name in names))


def _orthonormalize(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending singular values and an orthonormalizing transform from a Gram matrix."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    eigvals, eigvecs = eigvals[::-1], eigvecs[:, ::-1]
    singular_values = np.sqrt(
        np.where(eigvals > _NOISE_TOLERANCE * eigvals[0], eigvals, 0.0)
    )
    return singular_values, np.divide(
        eigvecs, singular_values, out=np.zeros_like(eigvecs), where=singular_values > 0
    )


def _linear_combinations(names: Sequence[str], transform: np.ndarray) -> list[Column]:
    return [
        weighted_sum(names, coeffs).alias(name)
        for name, coeffs in zip(names, transform.T)
    ]
