"""Other node scores computed by iterated sparse matrix-vector products. Weights must be positive."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from linkloom.functions.numeric import or_zero, iteration_constant
from linkloom.operators.pagerank import count_nodes
from linkloom.operators.vector import densify
from linkloom.plans.loop import LinkLoop
from linkloom.validation import require_at_least_one


def hits(edges: DataFrame, nodes: DataFrame, steps: int) -> DataFrame:
    """Compute HITS scores as ``(id, hub, authority)``.

    Each score column sums to 1, or is all 0 if the graph has no edges. Each iteration updates the
    authorities and then the hubs in a single job. See Kleinberg, "Authoritative Sources in a
    Hyperlinked Environment", Journal of the ACM 46(5), 1999.
    """
    require_at_least_one(steps=steps)
    aggregates = [F.sum("score").alias("total")]
    with LinkLoop(edges) as loop:
        # Scale weights to at most 1 so that two consecutive products cannot overflow.
        max_weight = loop.edges.agg(F.max("weight")).first()[0] or 1.0
        product = F.sum(col("weight") / max_weight * col("score")).alias("score")

        def save_and_normalize(scores: DataFrame, name: str) -> DataFrame:
            saved, metrics = loop.save_and_total(scores, aggregates, name)
            return saved.withColumn(
                "score", col("score") / iteration_constant(metrics["total"] or 1)
            )

        hubs = nodes.select("id", lit(1.0).alias("score"))
        for _ in range(steps):
            authorities = save_and_normalize(
                loop.forward.gather(hubs, product), "authorities"
            )
            hubs = loop.backward.gather(authorities, product)
        hubs = save_and_normalize(hubs, "hubs")
    hub_scores = densify(hubs.toDF("id", "value"), nodes.select("id"), "hub")
    return densify(authorities.toDF("id", "value"), hub_scores, "authority")


def eigenvector_centrality(edges: DataFrame, nodes: DataFrame, steps: int) -> DataFrame:
    """Compute ``(id, score, eigenvalue)`` by power iteration. The scores sum to 1.

    Each iteration adds a node's own score to its inflow, which shifts the spectrum by 1 so that
    the iteration also converges on periodic graphs.
    """
    require_at_least_one(steps=steps)
    total = count_nodes(nodes)
    inflow = F.sum(col("weight") * col("score")).alias("inflow")
    with LinkLoop(edges, total) as loop:
        scores = nodes.select("id", lit(1 / total).alias("score"))
        for _ in range(steps):
            unnormalized = scores.join(
                loop.forward.gather(scores, inflow), "id", "left"
            ).select("id", (col("score") + or_zero("inflow")).alias("score"))
            unnormalized, metrics = loop.save_and_total(
                unnormalized, [F.sum("score").alias("total")]
            )
            total = metrics["total"]
            scores = unnormalized.withColumn(
                "score", col("score") / iteration_constant(total)
            )
    return scores.withColumn("eigenvalue", lit(total - 1))


def katz_centrality(
    edges: DataFrame, nodes: DataFrame, attenuation: float, steps: int
) -> DataFrame:
    """Compute Katz centrality as ``(id, score)``, ignoring edge weights.

    Each walk of ``k <= steps`` edges adds ``attenuation ** k`` to the score of its final node.
    """
    require_at_least_one(steps=steps)
    inflow = F.sum("score").alias("inflow")
    score = (or_zero("inflow") * attenuation + 1).alias("score")
    with LinkLoop(edges.select("src", "dst"), nodes.count()) as loop:
        scores = nodes.select("id", lit(1.0).alias("score"))
        for _ in range(steps):
            with_inflow = scores.join(loop.forward.gather(scores, inflow), "id", "left")
            scores = loop.save(with_inflow.select("id", score))
    return scores


def forecast_traffic(
    edges: DataFrame, nodes: DataFrame, visitors: DataFrame, steps: int
) -> DataFrame:
    """Forecast the visitors at each node after each step, as ``(step, id, visitors)``.

    Only positive entries of the ``visitors`` vector are used. Visitors follow out-edges in
    proportion to their weights, and remain at nodes that have no out-edges.
    """
    require_at_least_one(steps=steps)
    visitor_count = col("visitors")
    inflow = F.sum(col("weight") / col("out_weight") * visitor_count).alias("arriving")
    retained = when(col("out_weight").isNull(), visitor_count).otherwise(0.0)
    history = []
    with LinkLoop(edges, nodes.count()) as loop:
        initial = densify(
            visitors.filter(col("value") > 0), nodes.select("id"), "visitors"
        )
        out_weights = loop.forward.totals(F.sum("weight").alias("out_weight"))
        state = loop.save(initial.join(out_weights, "id", "left"))
        for step in range(1, steps + 1):
            next_state = state.join(
                loop.forward.gather(state, inflow), "id", "left"
            ).select(
                "id", (retained + or_zero("arriving")).alias("visitors"), "out_weight"
            )
            state = loop.save(next_state, f"step_{step}")
            history.append(
                state.filter(visitor_count > 0).select(
                    lit(step).alias("step"), "id", visitor_count
                )
            )
    return reduce(DataFrame.unionByName, history)


def absorption_probabilities(
    edges: DataFrame,
    nodes: DataFrame,
    labels: DataFrame,
    classes: list[str],
    moves: int,
) -> DataFrame:
    """Compute the probability ``p_<class>`` that a walk from each node is absorbed by each class.

    ``labels`` is ``(id, label)``. A random walk stops at the first labelled node (including its
    start node), at a node without out-edges, or after ``moves`` steps.
    """
    require_at_least_one(moves=moves)
    indicators = {
        f"p_{name}": (col("label") == name).cast("double") for name in classes
    }
    weighted_sums = [
        F.sum(col("weight") * col(p)).alias(f"onward_{p}") for p in indicators
    ]
    updated_probs = [
        coalesce(indicator, col(f"onward_{p}") / col("out_weight"), lit(0.0)).alias(p)
        for p, indicator in indicators.items()
    ]
    out_weight = F.sum("weight").alias("out_weight")
    with LinkLoop(edges, nodes.count()) as loop:
        initial = nodes.select("id").join(labels, "id", "left")
        state = loop.save(
            initial.withColumns(
                {p: or_zero(indicator) for p, indicator in indicators.items()}
            )
        )
        for _ in range(moves):
            successor_sums = loop.backward.gather(state, out_weight, *weighted_sums)
            state = loop.save(
                state.join(successor_sums, "id", "left").select(
                    "id", "label", *updated_probs
                )
            )
    return state.drop("label")
