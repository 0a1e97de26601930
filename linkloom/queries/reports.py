"""Reports on the crawl's graph and its ranks."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import profile, reports
from linkloom.operators.vector import densify
from linkloom.plans.scratch import materialize
from linkloom.queries import sql
from linkloom.queries.crawl import Crawl, report_ranks

_SCORED = f"""{sql.GRAPH}, {sql.build_pagerank_ctes("ranks", "graph", 10)},
scored AS (
    SELECT id, site_id, url, rank, round({sql.NODE_COUNT} * rank, 6) AS score
    FROM ranks JOIN graph_nodes USING (id))"""

_FLOWS = f"""{sql.GRAPH}, {sql.build_pagerank_ctes("ranks", "links", 10)},
flows AS (SELECT src, dst, 0.85e0 * prob * rank AS flow FROM moves JOIN ranks ON id = src)"""


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the edge log in one row, including rejected rows, superseded rows and dangling nodes."""
    crawl = Crawl(spark, folder)
    return profile.summarize_log(crawl.log, crawl.nodes)


GRAPH_SUMMARY_SQL = f"""WITH {sql.GRAPH}
SELECT (SELECT count(*) FROM graph_edges) AS input_rows,
    (SELECT count(*) FROM graph_edges WHERE (isfinite(weight) AND {sql.VALID_ENDPOINTS_FILTER}) IS NOT TRUE)
        AS rejected_rows,
    (SELECT count(*) FROM graph_edges WHERE isfinite(weight) AND {sql.VALID_ENDPOINTS_FILTER}) - count(*)
        AS superseded_rows,
    count(*) AS edges, count(*) FILTER (src = dst) AS self_loops,
    count(*) FILTER (weight = 0) AS zero_edges, count(*) FILTER (weight < 0) AS negative_edges,
    {sql.NODE_COUNT} AS nodes,
    (SELECT count(*) FROM out_weights WHERE out_weight = 0) AS dangling_nodes,
    {sql.NODE_COUNT} - count(DISTINCT dst) AS unlinked_nodes,
    (SELECT count(*) FROM graph_nodes
     WHERE id NOT IN (SELECT src FROM graph UNION SELECT dst FROM graph)) AS isolated_nodes
FROM graph"""


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's degrees, absolute weight sums, and mutual link and referring site counts."""
    crawl = Crawl(spark, folder)
    return profile.node_degrees(materialize(crawl.graph), crawl.sited_nodes)


NODE_DEGREES_SQL = f"""WITH {sql.GRAPH}
SELECT id, (SELECT count(*) FROM graph WHERE src = n.id) AS out_degree,
    (SELECT count(*) FROM graph WHERE dst = n.id) AS in_degree, out_weight,
    (SELECT coalesce(sum(abs(weight)), 0) FROM graph WHERE dst = n.id) AS in_weight,
    (SELECT count(*) FROM graph a JOIN graph b ON b.src = a.dst AND b.dst = a.src
     WHERE a.src = n.id AND a.src <> a.dst) AS mutual_links,
    (SELECT count(DISTINCT s.site_id) FROM graph JOIN graph_nodes s ON s.id = src
     WHERE dst = n.id AND s.site_id IS DISTINCT FROM n.site_id) AS referring_sites
FROM graph_nodes n JOIN out_weights USING (id)"""


def top_ranked_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 pages by rank, with their URL and in-degree."""
    crawl = Crawl(spark, folder)
    graph = materialize(crawl.graph)
    top_pages = reports.top_nodes(
        report_ranks(graph, crawl.nodes), graph, crawl.pages, 100
    )
    return top_pages.select("position", "id", "url", "rank", "in_degree")


TOP_RANKED_NODES_SQL = f"""WITH RECURSIVE {_SCORED}
SELECT (row_number() OVER (ORDER BY score DESC, id))::INT AS position, id, url, rank,
    (SELECT count(*) FROM graph WHERE dst = id) AS in_degree
FROM scored ORDER BY position LIMIT 100"""


def site_top_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's top three pages by rank, with the site's total rank."""
    crawl = Crawl(spark, folder)
    return reports.top_nodes_per_site(report_ranks(crawl.graph, crawl.sited_nodes), 3)


SITE_TOP_NODES_SQL = f"""WITH RECURSIVE {_SCORED}
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY score DESC, id))::INT AS position,
    id, rank, sum(rank) OVER (PARTITION BY site_id) AS site_rank
FROM scored WHERE site_id IS NOT NULL QUALIFY position <= 3"""


def rank_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's position and cumulative rank, in descending rank order."""
    crawl = Crawl(spark, folder)
    return reports.with_rank_positions(report_ranks(crawl.graph, crawl.nodes))


RANK_POSITIONS_SQL = f"""WITH RECURSIVE {_SCORED}
SELECT id, rank, row_number() OVER best AS position, sum(rank) OVER best AS cumulative_rank
FROM scored WINDOW best AS (ORDER BY score DESC, id)"""


def rank_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's top three positive-weight in-links by rank contribution."""
    crawl = Crawl(spark, folder)
    links = materialize(crawl.links)
    return reports.top_contributors(report_ranks(links, crawl.nodes), links, 3)


RANK_CONTRIBUTORS_SQL = f"""WITH RECURSIVE {_FLOWS}
SELECT dst, (row_number() OVER (PARTITION BY dst ORDER BY score DESC, src))::INT AS position, src,
    flow, flow / sum(flow) OVER (PARTITION BY dst) AS share
FROM (SELECT *, round({sql.NODE_COUNT} * flow, 6) AS score FROM flows) QUALIFY position <= 3"""


def site_rank_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's internal, inbound, outbound and dangling rank flow."""
    crawl = Crawl(spark, folder)
    links = materialize(crawl.links)
    return reports.site_flows(report_ranks(links, crawl.sited_nodes), links)


SITE_RANK_FLOW_SQL = f"""WITH RECURSIVE {_FLOWS},
placed AS (
    SELECT s.site_id AS a, d.site_id AS b, flow
    FROM flows JOIN graph_nodes s ON s.id = src JOIN graph_nodes d ON d.id = dst)
SELECT site_id, sum(rank) AS site_rank,
    (SELECT coalesce(sum(flow), 0) FROM placed WHERE a = site_id AND b = a) AS internal_flow,
    (SELECT coalesce(sum(flow), 0) FROM placed WHERE b = site_id AND a IS DISTINCT FROM b)
        AS inflow,
    (SELECT coalesce(sum(flow), 0) FROM placed WHERE a = site_id AND a IS DISTINCT FROM b)
        AS outflow,
    0.85e0 * sum(if(dangling, rank, 0)) AS dangling_flow
FROM ranks JOIN graph_nodes USING (id) WHERE site_id IS NOT NULL GROUP BY site_id"""


def rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Spearman correlations between rank, in-degree and visits for pages with visit data."""
    crawl = Crawl(spark, folder)
    links = materialize(crawl.links)
    score = reports.relative_score("rank", crawl.nodes.count())
    page_metrics = (
        densify(profile.in_degrees(links), report_ranks(links, crawl.nodes), "degree")
        .withColumn("rank", score)
        .join(crawl.vector("visits").toDF("id", "visits"), "id")
    )
    column_pairs = [("rank", "visits"), ("degree", "visits"), ("rank", "degree")]
    return reports.spearman(page_metrics, column_pairs)


RANK_CORRELATION_SQL = f"""WITH RECURSIVE {_FLOWS}, {sql.VECTORS},
measures AS (
    SELECT round({sql.NODE_COUNT} * rank, 6) AS r, value AS v,
        (SELECT count(*) FROM links WHERE dst = id) AS d
    FROM ranks JOIN visits USING (id)),
places AS (
    SELECT rank() OVER (ORDER BY r) + (count(*) OVER (PARTITION BY r) - 1) / 2 AS r,
        rank() OVER (ORDER BY d) + (count(*) OVER (PARTITION BY d) - 1) / 2 AS d,
        rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2 AS v
    FROM measures)
SELECT count(*) AS node_count, nullif(corr(r, v), 'NaN') AS rank_visits,
    nullif(corr(d, v), 'NaN') AS degree_visits, nullif(corr(r, d), 'NaN') AS rank_degree
FROM places"""
