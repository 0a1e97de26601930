"""Per-node features for predicting a target on a partially labeled graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, log1p, when

from linkloom.functions.numeric import or_zero, sum_where
from linkloom.operators.matrix import with_reversed_edges
from linkloom.operators.pagerank import RankSettings, pagerank
from linkloom.operators.profile import node_degrees
from linkloom.plans.scratch import Scratch, materialize
from linkloom.plans.skew import lookup_join

_COUNT_COLUMNS = (
    "out_degree",
    "in_degree",
    "out_weight",
    "in_weight",
    "mutual_links",
    "referring_sites",
)
# Log-transformed relative rank and link counts.
STRUCTURAL_FEATURES = ("log_rank", *(f"log_{name}" for name in _COUNT_COLUMNS))
# Mean training value over a node's site, its out-neighbors and its in-neighbors.
NEIGHBOR_FEATURES = ("site_mean", "target_mean", "source_mean")
FEATURES = (*STRUCTURAL_FEATURES, *NEIGHBOR_FEATURES)

_PAGERANK_ITERATIONS = 10
# Weight of the prior in additive smoothing, which shrinks small-sample means towards it.
_PRIOR_PSEUDO_COUNT = 1.25


def split_nodes(
    nodes: DataFrame, labels: DataFrame, held_out: Column, unlabeled_split: str
) -> DataFrame:
    """Left join nodes ``(id, site_id)`` to ``labels (id, target, ...)`` and assign train/test splits.

    ``split`` is ``unlabeled_split`` if there is no target, ``test`` where ``held_out`` is true, and
    ``train`` otherwise. ``value`` holds the target for training nodes only; to avoid leakage,
    features must use it instead of ``target``.
    """
    split = (
        when(col("target").isNull(), unlabeled_split)
        .when(held_out, "test")
        .otherwise("train")
    )
    columns = {"split": split, "value": when(split == "train", col("target"))}
    pages = nodes.select("id", "site_id").join(labels, "id", "left")
    return materialize(pages.withColumns(columns))


def add_features(edges: DataFrame, pages: DataFrame, prior: float) -> DataFrame:
    """Add ``FEATURES`` to the result of ``split_nodes``. Edge weights must be positive."""
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.table("edges", edges)
        features = _compute_structural_features(edges, pages).join(
            _compute_neighbor_means(edges, pages, prior), "id"
        )
        return materialize(pages.join(features, "id"))


def _compute_structural_features(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    ranks = pagerank(
        edges, nodes.select("id"), RankSettings.fixed(_PAGERANK_ITERATIONS)
    ).ranks
    degrees = node_degrees(edges, nodes)
    return degrees.join(ranks, "id").select(
        "id",
        log(col("rank") * nodes.count()).alias("log_rank"),
        *(log1p(name).alias(f"log_{name}") for name in _COUNT_COLUMNS),
    )


def _compute_neighbor_means(
    edges: DataFrame, pages: DataFrame, prior: float
) -> DataFrame:
    """Compute smoothed neighbor means, excluding each node's own value to avoid target leakage."""

    def smoothed_mean(total: Column, count: Column) -> Column:
        return (or_zero(total) + prior * _PRIOR_PSEUDO_COUNT) / (
            or_zero(count) + _PRIOR_PSEUDO_COUNT
        )

    page_values = pages.select("id", "site_id", "value")
    dst_values = page_values.select(col("id").alias("dst"), "value").dropna()
    is_outgoing = col("forward")
    link_means = (
        lookup_join(
            with_reversed_edges(edges.select("src", "dst").filter("src <> dst")),
            dst_values,
            ["dst"],
        )
        .groupBy(col("src").alias("id"))
        .agg(
            smoothed_mean(sum_where(is_outgoing, "value"), count_if(is_outgoing)).alias(
                "target_mean"
            ),
            smoothed_mean(
                sum_where(~is_outgoing, "value"), count_if(~is_outgoing)
            ).alias("source_mean"),
        )
    )
    site_totals = page_values.groupBy("site_id").agg(
        F.sum("value").alias("total"), F.count("value").alias("n")
    )
    site_mean = smoothed_mean(
        col("total") - or_zero("value"), col("n") - col("value").isNotNull().cast("int")
    )
    site_means = lookup_join(page_values, site_totals, ["site_id"], "left").select(
        "id", site_mean.alias("site_mean")
    )
    return site_means.join(link_means, "id", "left").fillna(prior)
