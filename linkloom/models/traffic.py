"""Page traffic models. Visit counts are given as a vector ``(id, value)``."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    log,
    log1p,
    posexplode,
    sort_array,
    struct,
    var_pop,
)

from linkloom.models.features import FEATURES, split_nodes, add_features
from linkloom.models.linear import FitResult, fit_least_squares
from linkloom.operators.damping import pagerank_by_damping

logger = logging.getLogger(__name__)


def predict_visits(
    edges: DataFrame,
    nodes: DataFrame,
    visits: DataFrame,
    held_out: Column,
    reg_param: float = 1e-3,
) -> FitResult:
    """Predict ``ln(1 + visits)`` for every node from its link features and its neighbors' traffic.

    Nodes with a missing or negative visit count are unmeasured. Targets of nodes where
    ``held_out`` is true are used only to compute ``held_out_mse`` and ``held_out_variance``. The
    predictions are ``(id, split, target, prediction)``.
    """
    targets = visits.filter(col("value") >= 0).select(
        "id", log1p("value").alias("target")
    )
    pages = split_nodes(nodes, targets, held_out, "unmeasured")
    examples = add_features(
        edges, pages, prior=pages.agg(avg("value")).first()[0] or 0.0
    )

    model = fit_least_squares(
        examples.filter("split = 'train'"), FEATURES, "target", reg_param
    )
    predictions = examples.select(
        "id", "split", "target", model.margin().alias("prediction")
    )
    metrics_df = predictions.filter("split = 'test'").agg(
        avg((col("prediction") - col("target")) ** 2).alias("held_out_mse"),
        var_pop("target").alias("held_out_variance"),
    )
    metrics = metrics_df.first().asDict()
    logger.info("visit model: %s", metrics)
    return FitResult(model, predictions, metrics)


def fit_damping(
    edges: DataFrame,
    nodes: DataFrame,
    visits: DataFrame,
    dampings: Sequence[float],
    steps: int,
) -> DataFrame:
    """Evaluate each damping factor against positive visit counts, as ``(damping, loss, best)``.

    The loss is the visit-weighted mean of ``-ln(rank)``. ``best`` marks the lowest loss, rounded to
    9 decimals, with ties broken by the smallest factor. Returns no rows if there are no visits.
    """
    ranks = pagerank_by_damping(edges, nodes, dampings, steps)
    loss = F.sum(-log("rank") * col("value")) / F.sum("value")
    visited = ranks.join(visits.filter(col("value") > 0), "id")
    losses = visited.groupBy("damping").agg(loss.alias("loss"))
    # The collected list is small: one entry per damping factor.
    sorted_by_loss = sort_array(
        collect_list(struct(F.round("loss", 9), "damping", "loss"))
    )
    return (
        losses.agg(sorted_by_loss.alias("factors"))
        .select(posexplode("factors").alias("index", "factor"))
        .select("factor.damping", "factor.loss", (col("index") == 0).alias("best"))
    )
