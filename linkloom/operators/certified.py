"""Anderson-accelerated PageRank with a guaranteed error bound.

A PageRank step contracts L1 distances by the damping factor ``a``. So if a step changes any vector
by ``d``, its result lies within ``d * a / (1 - a)`` of the exact ranks. The bound holds for any
input vector, so each step can start from the best linear combination of the last few results. See
Walker and Ni, "Anderson Acceleration for Fixed-Point Iterations", SIAM Journal on Numerical
Analysis 49(4), 2011.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from linkloom.functions.gram import (
    solve_mixing_weights,
    gram_aggregates,
    gram_matrix,
    shift_history,
)
from linkloom.functions.numeric import (
    or_zero,
    iteration_constant,
    sum_where,
    weighted_sum,
)
from linkloom.operators.pagerank import DAMPING, count_nodes, teleport_mass
from linkloom.plans.loop import LinkLoop
from linkloom.plans.stripes import (
    Stripes,
    can_pack,
    find_node_indices,
    apply_messages,
    sum_messages,
    sums_by_receiver,
    unpack,
    should_pack,
)
from linkloom.validation import require_fraction

logger = logging.getLogger(__name__)

# The state holds the results and deltas of the last four steps, newest first.
_RESULT_COLUMNS = [f"result_{lag}" for lag in range(4)]
_DELTA_COLUMNS = [f"move_{lag}" for lag in range(4)]
# Added to every bound to cover floating-point error.
_ROUNDING_ALLOWANCE = 1e-12


@dataclass(frozen=True)
class CertifiedRanking:
    """PageRank result ``(id, rank)`` with an L1 error of at most ``error_bound``.

    Call ``release()`` to free the checkpoint backing ``ranks`` once they are copied elsewhere.
    """

    ranks: DataFrame
    error_bound: float
    iterations: int
    release: Callable[[], None]


def certified_pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    max_error: float,
    damping: float = DAMPING,
    start: DataFrame | None = None,
) -> CertifiedRanking:
    """Run PageRank until the L1 error is provably at most ``max_error``.

    Pass previous ranks ``(id, rank)`` as ``start`` for a warm start, which saves iterations if the
    graph has changed little.
    """
    require_fraction(damping=damping)
    if not max_error > 2 * _ROUNDING_ALLOWANCE:
        raise ValueError(
            f"max_error {max_error} is too small to certify in double precision"
        )
    node_count = count_nodes(nodes)
    residuals: list[float] = []
    error_bound = math.inf
    with LinkLoop(edges.select("src", "dst", "weight"), node_count) as loop:
        history_cls = (
            _StripedHistory if should_pack(loop) and can_pack(nodes) else _RowHistory
        )
        history = history_cls(loop, nodes, node_count, start)
        while error_bound > max_error:
            # Power iteration always converges, so accelerate only while within its worst-case rate.
            can_accelerate = all(
                residual <= residuals[0] * damping**step
                for step, residual in enumerate(residuals)
            )
            mixing_weights = solve_mixing_weights(
                history.gram, len(residuals) if can_accelerate else 1
            )
            teleport = (
                teleport_mass(damping, mixing_weights @ history.dangling_masses)
                / node_count
            )
            residuals.append(history.step(mixing_weights, damping, teleport))
            error_bound = residuals[-1] * damping / (1 - damping) + _ROUNDING_ALLOWANCE
            logger.info("step %d: error at most %.3e", len(residuals), error_bound)
            if not math.isfinite(error_bound):
                raise ValueError("the weights and start ranks must be finite")
    return CertifiedRanking(
        history.ranks(), error_bound, len(residuals), loop.release_states
    )


class _RowHistory:
    """Iteration history stored as one row per node.

    Tracks the recent results, their ``dangling_masses`` and the ``gram`` matrix of their deltas.
    """

    def __init__(
        self, loop: LinkLoop, nodes: DataFrame, node_count: int, start: DataFrame | None
    ):
        self._loop = loop
        self._totals = [
            F.sum(F.abs(_DELTA_COLUMNS[0])).alias("moved"),
            *(
                sum_where(or_zero("out_weight") == 0, r).alias(f"dangling_{r}")
                for r in _RESULT_COLUMNS
            ),
            # Dividing by the rank makes the least-squares fit approximate the bound's L1 norm.
            *gram_aggregates(
                _DELTA_COLUMNS, f"1 / (abs({_RESULT_COLUMNS[0]}) + 1 / {node_count})"
            ),
        ]
        self._save(_first_state(loop.forward.totals, nodes, node_count, start))

    def step(
        self, mixing_weights: np.ndarray, damping: float, teleport: float
    ) -> float:
        """Run one step from a weighted sum of the recent results and return the L1 residual."""
        return self._save(
            _extrapolated_step(
                self._loop, self._state, mixing_weights, damping, teleport
            )
        )

    def ranks(self) -> DataFrame:
        return self._state.select("id", col(_RESULT_COLUMNS[0]).alias("rank"))

    def _save(self, state: DataFrame) -> float:
        self._state, metrics = self._loop.save_and_total(state, self._totals)
        self.dangling_masses = [
            metrics[f"dangling_{result}"] for result in _RESULT_COLUMNS
        ]
        self.gram = gram_matrix(_DELTA_COLUMNS, metrics)
        return metrics["moved"]


class _StripedHistory:
    """Equivalent of ``_RowHistory`` that stores its state in packed stripes."""

    def __init__(
        self, loop: LinkLoop, nodes: DataFrame, node_count: int, start: DataFrame | None
    ):
        depth = len(_RESULT_COLUMNS)

        def init_stripe(stripe, _messages):
            rank = stripe["rank"]
            history = {
                "older": [rank] * (depth - 1),
                "moves": [np.zeros(len(rank))] * (depth - 1),
            }
            return stripe | history, rank[stripe["out"] == 0].sum()

        stripes = Stripes(loop)
        agg_by_source = loop.edges.groupBy(col("src").alias("id")).agg
        initial_state = _first_state(
            agg_by_source, nodes, node_count, start
        ).selectExpr(
            "id",
            "double(nvl(out_weight, 0)) AS out",
            f"double({_RESULT_COLUMNS[0]}) AS rank",
        )
        self._loop = loop
        self._tiles = stripes.tiles("weight")
        self._node_count = node_count
        self._state, (dangling_mass,) = apply_messages(
            loop, stripes.pack(initial_state), None, init_stripe
        )
        self.dangling_masses = [dangling_mass] * depth
        self.gram = np.zeros((depth, depth))

    def step(
        self, mixing_weights: np.ndarray, damping: float, teleport: float
    ) -> float:
        node_count = self._node_count

        def extrapolate(stripe, indices):
            results = stripe["rank"], *stripe["older"]
            return sum(
                result[indices] * weight
                for result, weight in zip(results, mixing_weights)
            )

        def compute_messages(stripe, tile):
            indices, found = find_node_indices(stripe, tile["senders"])
            sender = tile["sender"].astype(np.intp)
            out_weight = (stripe["out"][indices] * found)[sender]
            prob = np.divide(
                tile["weights"][0], out_weight, out=out_weight, where=out_weight != 0
            )
            return sums_by_receiver(tile, [prob * extrapolate(stripe, indices)[sender]])

        def update_stripe(stripe, incoming):
            rank = sum_messages(stripe, incoming, 1)[0] * damping + teleport
            deltas = np.array(
                [rank - extrapolate(stripe, slice(None)), *stripe["moves"]]
            )
            gram = deltas / (abs(rank) + 1 / node_count) @ deltas.T
            history = {
                "older": [stripe["rank"], *stripe["older"][:-1]],
                "moves": deltas[:-1],
            }
            metrics = [
                abs(deltas[0]).sum(),
                rank[stripe["out"] == 0].sum(),
                *gram.ravel(),
            ]
            return stripe | history | {"rank": rank}, metrics

        messages = self._tiles.send(self._state, compute_messages)
        self._state, (residual, dangling_mass, *gram) = apply_messages(
            self._loop, self._state, messages, update_stripe
        )
        self.dangling_masses = [dangling_mass, *self.dangling_masses[:-1]]
        self.gram = np.reshape(gram, self.gram.shape)
        return float(residual)

    def ranks(self) -> DataFrame:
        return unpack(self._state, "id bigint, rank double")


def _first_state(
    agg_by_source: Callable[..., DataFrame],
    nodes: DataFrame,
    node_count: int,
    start: DataFrame | None,
) -> DataFrame:
    ranks = nodes.select("id", lit(1 / node_count).alias("rank"))
    if start is not None:
        ranks = nodes.select("id").join(start.select("id", "rank"), "id", "left")
    out_weights = agg_by_source(F.sum(F.abs("weight")).alias("out_weight"))
    return ranks.join(out_weights, "id", "left").select(
        "id",
        "out_weight",
        *(or_zero("rank").alias(result) for result in _RESULT_COLUMNS),
        *(lit(0.0).alias(delta) for delta in _DELTA_COLUMNS),
    )


def _extrapolated_step(
    loop: LinkLoop,
    state: DataFrame,
    mixing_weights: np.ndarray,
    damping: float,
    teleport: float,
) -> DataFrame:
    """Run one PageRank step from a weighted sum of the recent results, and drop the oldest one."""
    extrapolated = state.withColumn(
        "trial", weighted_sum(_RESULT_COLUMNS, mixing_weights)
    )
    inflow = F.sum(try_divide("weight", "out_weight") * col("trial")).alias("inflow")
    result = or_zero("inflow") * damping + iteration_constant(teleport)
    return (
        extrapolated.join(loop.forward.gather(extrapolated, inflow), "id", "left")
        .withColumns(
            {
                **shift_history(result, _RESULT_COLUMNS),
                **shift_history(result - col("trial"), _DELTA_COLUMNS),
            }
        )
        .drop("trial", "inflow")
    )
