"""Reachability, connectivity and cohesion queries over the crawl's positive-weight links."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import cohesion, components, traversal
from linkloom.operators.labels import GOOD, get_ids_with_label
from linkloom.queries import sql
from linkloom.queries.crawl import Crawl


def trusted_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's hop distance from the nearest page labelled good, and that page's ID."""
    crawl = Crawl(spark, folder)
    distances = traversal.nearest_source(
        crawl.links, crawl.nodes, get_ids_with_label(crawl.labels, GOOD)
    )
    return distances.withColumnRenamed("source", "nearest_good")


def weak_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the weakly connected components. No rank propagates between them along links."""
    crawl = Crawl(spark, folder)
    return components.weak_components(crawl.links, crawl.nodes)


def rank_traps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strongly connected components and flag those that are rank sinks."""
    crawl = Crawl(spark, folder)
    return components.strong_components(crawl.links, crawl.nodes)


def dead_end_peel(spark: SparkSession, folder: str) -> DataFrame:
    """Iteratively prune dangling pages and return the iteration in which each is removed."""
    crawl = Crawl(spark, folder)
    return traversal.peel_dead_ends(crawl.links, crawl.nodes)


def bow_tie(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each page a bow-tie region, with the core anchored at the highest in-degree page."""
    crawl = Crawl(spark, folder)
    return components.bow_tie(crawl.links, crawl.nodes)


BOW_TIE_SQL = f"""WITH RECURSIVE {sql.GRAPH},
anchor AS (
    SELECT id FROM graph_nodes LEFT JOIN links ON dst = id
    GROUP BY id ORDER BY count(dst) DESC, id LIMIT 1),
both_ways AS (SELECT src, dst FROM links UNION ALL SELECT dst, src FROM links),
reached(id) AS (FROM anchor UNION SELECT dst FROM reached JOIN links ON src = id),
reaching(id) AS (FROM anchor UNION SELECT src FROM reaching JOIN links ON dst = id),
joined(id) AS (FROM anchor UNION SELECT dst FROM joined JOIN both_ways ON src = id)
SELECT id, CASE WHEN id IN (FROM reached) AND id IN (FROM reaching) THEN 'core'
    WHEN id IN (FROM reaching) THEN 'in' WHEN id IN (FROM reached) THEN 'out'
    WHEN id IN (FROM joined) THEN 'tendril' ELSE 'disconnected' END AS region
FROM graph_nodes"""


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient, a link farm signal."""
    crawl = Crawl(spark, folder)
    return cohesion.triangle_counts(crawl.links, crawl.nodes)


TRIANGLE_COUNTS_SQL = f"""WITH {sql.GRAPH},
sides AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst),
degrees AS (SELECT id, count(*) AS k FROM (SELECT unnest([a, b]) AS id FROM sides) GROUP BY id),
corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS id
    FROM sides x JOIN sides y ON y.a = x.b SEMI JOIN sides z ON z.a = x.a AND z.b = y.b)
SELECT id, coalesce(k, 0) AS neighbours, coalesce(found, 0) AS triangles,
    if(k > 1, 2 * triangles / (k * (k - 1)), 0) AS clustering
FROM graph_nodes LEFT JOIN degrees USING (id)
LEFT JOIN (SELECT id, count(*) AS found FROM corners GROUP BY id) USING (id)"""


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's k-core number, which separates well-connected from peripheral pages."""
    crawl = Crawl(spark, folder)
    return cohesion.core_numbers(crawl.links, crawl.nodes)


def co_citation(spark: SparkSession, folder: str) -> DataFrame:
    """Return page pairs sharing at least three sources, with their in-link cosine similarity."""
    return cohesion.co_citation(Crawl(spark, folder).links, min_shared=3)


CO_CITATION_SQL = f"""WITH {sql.GRAPH},
cited AS (
    SELECT src, dst, weight / sqrt(sum(weight * weight) OVER (PARTITION BY dst)) AS share
    FROM links WHERE src <> dst)
SELECT a.dst AS id_a, b.dst AS id_b, count(*) AS shared_sources, sum(a.share * b.share) AS cosine
FROM cited a JOIN cited b ON a.src = b.src AND a.dst < b.dst GROUP BY ALL HAVING count(*) >= 3"""
