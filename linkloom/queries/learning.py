"""Queries that train models on the crawl's positive-weight links.

Evaluation metrics are logged and stored in the metadata of the table that each query publishes.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.models.links import share_foreseen, suggest_links
from linkloom.models.spam import classify_spam
from linkloom.models.traffic import fit_damping, predict_visits
from linkloom.operators.communities import find_communities
from linkloom.operators.spectral import embed_nodes
from linkloom.plans.scratch import materialize
from linkloom.queries import sql
from linkloom.queries.crawl import REPORT_STEPS, Crawl, output_folder
from linkloom.sources.published import publish

logger = logging.getLogger(__name__)


def spam_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a link spam classifier on the labelled pages, save it and score every page."""
    crawl = Crawl(spark, folder)
    fit_result = classify_spam(
        crawl.links, crawl.sited_nodes, crawl.labels, _is_held_out()
    )
    fit_result.save_model(f"{output_folder(spark, output)}/model")
    return fit_result.predictions


def visit_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a model on pages with visit counts, save it and predict visits for every page."""
    crawl = Crawl(spark, folder)
    fit_result = predict_visits(
        crawl.links, crawl.sited_nodes, crawl.vector("visits"), _is_held_out()
    )
    fit_result.save_model(f"{output_folder(spark, output)}/model")
    return fit_result.predictions


def damping_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cross-entropy loss on observed visits for damping factors from 5% to 95%."""
    crawl = Crawl(spark, folder)
    damping_factors = [percent / 100 for percent in range(5, 100, 5)]
    losses = fit_damping(
        crawl.links, crawl.nodes, crawl.vector("visits"), damping_factors, REPORT_STEPS
    )
    return losses.selectExpr(
        "CAST(rint(100 * damping) AS INT) AS damping_pct", "loss", "best"
    )


DAMPING_FIT_SQL = f"""WITH RECURSIVE {sql.GRAPH}, {sql.VECTORS},
swept_edges AS (SELECT *, unnest(range(5, 100, 5)) AS pct FROM links),
swept_nodes AS (SELECT id, unnest(range(5, 100, 5)) AS pct FROM graph_nodes),
{sql.build_pagerank_ctes("ranks", "swept_edges", 10, "swept_nodes", group="pct", damping="pct / 100")}
SELECT *, row_number() OVER (ORDER BY round(loss, 9), damping_pct) = 1 AS best
FROM (SELECT grp::INT AS damping_pct, sum(-ln(rank) * value) / sum(value) AS loss
      FROM ranks JOIN visits USING (id) WHERE value > 0 GROUP BY grp)"""


def link_suggestions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish ten suggested links per page and measure recall on the change feed's new links."""
    crawl = Crawl(spark, folder)
    output = output_folder(spark, output)
    links = materialize(crawl.links)
    fit_result = suggest_links(links, crawl.sited_nodes, 10)
    suggestions = publish(fit_result.predictions, f"{output}/suggestions")
    recall = share_foreseen(
        suggestions, links, crawl.nodes, crawl.table("edge_changes")
    )
    logger.info("share of new links that were suggested: %s", recall)
    fit_result.model.save(spark, f"{output}/model", share_foreseen=recall)
    return suggestions


def link_communities(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect communities using only the link structure and publish each page's assignment."""
    crawl = Crawl(spark, folder)
    path = f"{output_folder(spark, output)}/communities"
    clustering = find_communities(crawl.links, crawl.nodes)
    return publish(clustering.members, path, modularity=clustering.modularity)


def node_embeddings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish unit-norm embeddings where pages close in the graph have high cosine similarity."""
    crawl = Crawl(spark, folder)
    path = f"{output_folder(spark, output)}/embeddings"
    return publish(embed_nodes(crawl.links, crawl.nodes), path)


def _is_held_out() -> Column:
    """Flag ids divisible by 5 as the holdout set, which is scored but excluded from training."""
    return col("id") % 5 == 0
