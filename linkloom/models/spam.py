"""A link-spam classifier."""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log

from linkloom.models.features import (
    FEATURES,
    NEIGHBOR_FEATURES,
    split_nodes,
    add_features,
)
from linkloom.models.linear import FitResult, fit_logistic
from linkloom.operators.labels import SPAM

logger = logging.getLogger(__name__)


def classify_spam(
    edges: DataFrame,
    nodes: DataFrame,
    labels: DataFrame,
    held_out: Column,
    reg_param: float = 0.01,
) -> FitResult:
    """Score every node using its link features and the spam rate among its labeled neighbors.

    Labels of nodes where ``held_out`` is true are used only to compute ``held_out_auc``.
    The predictions are ``(id, split, label, spam_score)``.
    """
    targets = labels.withColumn("target", (col("label") == SPAM).cast("double"))
    pages = split_nodes(nodes, targets, held_out, "unlabelled")
    train_count, spam_count = pages.agg(
        count("value"), count_if(col("value") == 1)
    ).first()
    log_odds = {name: log(col(name) / (1 - col(name))) for name in NEIGHBOR_FEATURES}
    examples = add_features(
        edges, pages, prior=(spam_count + 1) / (train_count + 2)
    ).withColumns(log_odds)

    model = fit_logistic(
        examples.filter("split = 'train'"), FEATURES, "target", reg_param
    )
    scored = examples.withColumn("spam_score", model.probability())
    auc = _area_under_roc(scored.filter("split = 'test'"))
    logger.info("held-out area under the ROC curve: %s", auc)
    return FitResult(
        model,
        scored.select("id", "split", "label", "spam_score"),
        {"held_out_auc": auc},
    )


def _area_under_roc(scored: DataFrame) -> float | None:
    if not scored.agg(F.min("target") < F.max("target")).first()[0]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="spam_score", labelCol="target"
    )
    return evaluator.setNumBins(0).evaluate(scored)
