"""PageRank for multiple damping factors in a single run.

The ranks after a fixed number of steps are a linear combination of the vectors produced by
0, 1, 2, ... undamped steps from the uniform distribution, and only the coefficients depend on the
damping factor. See Boldi, Santini and Vigna, "PageRank as a Function of the Damping Factor",
WWW 2005.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    element_at,
    inline,
    lit,
    struct,
    try_divide,
)

from linkloom.functions.numeric import or_zero, sum_where, weighted_sum
from linkloom.operators.pagerank import count_nodes, teleport_mass
from linkloom.plans.loop import LinkLoop
from linkloom.validation import require_at_least_one, require_damping


def pagerank_by_damping(
    edges: DataFrame, nodes: DataFrame, dampings: Sequence[float], steps: int
) -> DataFrame:
    """Return ``(damping, id, rank)`` after ``steps`` iterations for each damping factor."""
    require_at_least_one(steps=steps, dampings=len(dampings))
    for damping in dampings:
        require_damping(damping)
    state, dangling_masses = _compute_step_vectors(edges, nodes, steps)
    step_columns = [f"clicks[{step}]" for step in range(steps + 1)]
    rank_structs = (
        struct(
            lit(float(damping)).alias("damping"),
            weighted_sum(
                step_columns, _step_vector_weights(damping, dangling_masses)
            ).alias("rank"),
        )
        for damping in dampings
    )
    return state.select("id", inline(array(*rank_structs))).select(
        "damping", "id", "rank"
    )


def _compute_step_vectors(
    edges: DataFrame, nodes: DataFrame, steps: int
) -> tuple[DataFrame, list[float]]:
    """Return ``(id, clicks)``, with one array element per step vector, and each step's dangling mass."""
    node_count = count_nodes(nodes)
    latest = element_at("clicks", -1)
    aggregates = [sum_where(or_zero("out_weight") == 0, latest).alias("stuck")]
    incoming_mass = F.sum(try_divide("weight", "out_weight") * latest).alias("arriving")
    dangling_masses = []
    with LinkLoop(edges, node_count) as loop:
        out_weights = loop.forward.totals(F.sum(F.abs("weight")).alias("out_weight"))
        next_state = nodes.select("id", array(lit(1 / node_count)).alias("clicks"))
        next_state = next_state.join(out_weights, "id", "left")
        for _ in range(steps):
            state, totals = loop.save_and_total(next_state, aggregates)
            dangling_masses.append(totals["stuck"])
            next_state = state.join(
                loop.forward.gather(state, incoming_mass), "id", "left"
            ).select(
                "id",
                concat("clicks", array(or_zero("arriving"))).alias("clicks"),
                "out_weight",
            )
        return loop.save(next_state), dangling_masses


def _step_vector_weights(
    damping: float, dangling_masses: Sequence[float]
) -> np.ndarray:
    """The weights of the click vectors, given how much of each lies on dangling nodes."""
    coefficients = np.ones(1)
    for _ in dangling_masses:
        teleport = teleport_mass(
            damping, coefficients @ dangling_masses[: len(coefficients)]
        )
        coefficients = np.concatenate([[teleport], damping * coefficients])
    return coefficients
