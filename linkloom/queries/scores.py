"""Centrality scores other than PageRank, computed over the crawl's positive-weight links."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import centrality
from linkloom.operators.labels import GOOD, SPAM
from linkloom.queries import sql
from linkloom.queries.crawl import REPORT_STEPS, Crawl


def hits_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the HITS hub and authority scores for each page."""
    crawl = Crawl(spark, folder)
    return centrality.hits(crawl.links, crawl.nodes, REPORT_STEPS)


HITS_SCORES_SQL = f"""WITH RECURSIVE {sql.GRAPH},
turns AS (
    SELECT 0 AS turn, src, dst, weight FROM links UNION ALL SELECT 1, dst, src, weight FROM links),
scores(k, id, score) AS (
    SELECT 0, id, 1e0 FROM graph_nodes
    UNION ALL
    SELECT k + 1, dst, sum(weight * score) / sum(sum(weight * score)) OVER ()
    FROM scores JOIN turns ON src = id AND turn = k % 2 WHERE k < 20 GROUP BY k, dst)
SELECT id, coalesce(max(score) FILTER (k = 20), 0) AS hub,
    coalesce(max(score) FILTER (k = 19), 0) AS authority
FROM scores GROUP BY id"""


def eigenvector_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate eigenvector centrality and the leading eigenvalue.

    Runs 20 undamped power iterations on the raw edge weights.
    """
    crawl = Crawl(spark, folder)
    return centrality.eigenvector_centrality(crawl.links, crawl.nodes, 20)


EIGENVECTOR_CENTRALITY_SQL = f"""WITH RECURSIVE {sql.GRAPH},
shifted AS (SELECT src, dst, weight FROM links UNION ALL SELECT id, id, 1 FROM graph_nodes),
scores(k, id, score, total) AS (
    SELECT 0, id, 1 / count(*) OVER (), 1e0 FROM graph_nodes
    UNION ALL
    SELECT k + 1, dst, sum(weight * score) / sum(sum(weight * score)) OVER (),
        sum(sum(weight * score)) OVER ()
    FROM scores JOIN shifted ON src = id WHERE k < 20 GROUP BY k, dst)
SELECT id, score, total - 1 AS eigenvalue FROM scores WHERE k = 20"""


def katz_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Katz centrality for each page with an attenuation factor of 0.02."""
    crawl = Crawl(spark, folder)
    return centrality.katz_centrality(crawl.links, crawl.nodes, 0.02, REPORT_STEPS)


KATZ_CENTRALITY_SQL = f"""WITH RECURSIVE {sql.GRAPH},
counted AS (SELECT src, dst, 1 AS walks FROM links UNION ALL SELECT id, id, 0 FROM graph_nodes),
scores(k, id, score) AS (
    SELECT 0, id, 1e0 FROM graph_nodes
    UNION ALL
    SELECT k + 1, dst, 1 + 0.02e0 * sum(walks * score)
    FROM scores JOIN counted ON src = id WHERE k < 10 GROUP BY k, dst)
SELECT id, score FROM scores WHERE k = 10"""


def traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast visitors per page after each of the next five clicks, starting from ``visits``."""
    crawl = Crawl(spark, folder)
    return centrality.forecast_traffic(
        crawl.links, crawl.nodes, crawl.vector("visits"), 5
    )


TRAFFIC_FORECAST_SQL = f"""WITH RECURSIVE {sql.GRAPH}, {sql.VECTORS},
clicks AS (
    SELECT * FROM moves
    UNION ALL SELECT id, id, 1 FROM graph_nodes WHERE id NOT IN (SELECT src FROM moves)),
crowd(step, id, visitors) AS (
    SELECT 0, id, value FROM visits WHERE value > 0
    UNION ALL
    SELECT step + 1, dst, sum(prob * visitors)
    FROM crowd JOIN clicks ON src = id WHERE step < 5 GROUP BY step, dst)
SELECT * FROM crowd WHERE step > 0 AND visitors > 0"""


def spam_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probabilities that a random walk from each page hits spam or good pages first."""
    crawl = Crawl(spark, folder)
    return centrality.absorption_probabilities(
        crawl.links, crawl.nodes, crawl.labels, [SPAM, GOOD], REPORT_STEPS
    )


SPAM_PROXIMITY_SQL = f"""WITH RECURSIVE {sql.GRAPH}, {sql.LABELS},
absorbing AS (
    SELECT * FROM moves WHERE src NOT IN (SELECT id FROM labels)
    UNION ALL SELECT id, id, (id IN (SELECT id FROM labels))::INT FROM graph_nodes),
chances(k, id, p_spam, p_good) AS (
    SELECT 0, id, if(label = 'spam', 1e0, 0), if(label = 'good', 1e0, 0)
    FROM graph_nodes LEFT JOIN labels USING (id)
    UNION ALL
    SELECT k + 1, src, sum(prob * p_spam), sum(prob * p_good)
    FROM chances JOIN absorbing ON dst = id WHERE k < 10 GROUP BY k, src)
SELECT id, p_spam, p_good FROM chances WHERE k = 10"""
