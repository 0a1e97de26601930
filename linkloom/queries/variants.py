"""PageRank variants that use derived graphs or alternative teleport and damping settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.functions.numeric import is_finite
from linkloom.jobs.ranking import backfill_months
from linkloom.operators import edges, matrix
from linkloom.operators.damping import pagerank_by_damping
from linkloom.operators.labels import GOOD, SPAM, get_ids_with_label
from linkloom.operators.personalised import (
    pagerank_within_groups,
    personalised_pagerank,
    rank_with_trust,
    rank_without_spam,
)
from linkloom.plans.scratch import materialize
from linkloom.plans.skew import lookup_join
from linkloom.queries import sql
from linkloom.queries.crawl import REPORT_STEPS, Crawl, output_folder, report_ranks

_SITE_LINKS = f"""{sql.GRAPH},
site_links AS (
    SELECT src, dst, weight, s.site_id AS src_site, d.site_id AS dst_site
    FROM links JOIN graph_nodes s ON s.id = src JOIN graph_nodes d ON d.id = dst)"""


def reverse_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank on the reversed graph, which favours pages that reach many others."""
    crawl = Crawl(spark, folder)
    return report_ranks(matrix.transpose(crawl.graph), crawl.nodes)


REVERSE_PAGERANK_SQL = f"""WITH RECURSIVE {sql.GRAPH},
reversed AS (SELECT dst AS src, src AS dst, weight FROM graph),
{sql.build_pagerank_ctes("ranks", "reversed", 10)}
SELECT id, rank FROM ranks"""


def undirected_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank with the positive-weight links treated as undirected."""
    crawl = Crawl(spark, folder)
    return report_ranks(matrix.symmetrize(crawl.links), crawl.nodes)


UNDIRECTED_PAGERANK_SQL = f"""WITH RECURSIVE {sql.GRAPH},
both_ways AS (SELECT src, dst, weight FROM links UNION ALL SELECT dst, src, weight FROM links),
{sql.build_pagerank_ctes("ranks", "both_ways", 10)}
SELECT id, rank FROM ranks"""


def site_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute site-level PageRank from the summed positive link weights between sites."""
    crawl = Crawl(spark, folder)
    links = materialize(crawl.links)
    cross_site_links = edges.aggregate_edges_by_group(
        links, crawl.sited_nodes, "site_id"
    ).filter("src <> dst")
    sites = (
        crawl.pages.select(col("site_id").alias("id")).dropna().groupBy("id").count()
    )
    if sites.isEmpty():
        return sites.selectExpr("id AS site_id", "count AS node_count", "0D AS rank")
    return report_ranks(cross_site_links, sites).toDF("site_id", "node_count", "rank")


SITE_PAGERANK_SQL = f"""WITH RECURSIVE {_SITE_LINKS},
crossing AS (SELECT src_site AS src, dst_site AS dst, weight FROM site_links
             WHERE src_site <> dst_site),
sites AS (SELECT site_id AS id, count(*) AS node_count FROM graph_nodes
          WHERE site_id IS NOT NULL GROUP BY site_id),
{sql.build_pagerank_ctes("ranks", "crossing", 10, "sites")}
SELECT id AS site_id, node_count, rank FROM ranks JOIN sites USING (id)"""


def within_site_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank within each site, using only its internal positive-weight links."""
    crawl = Crawl(spark, folder)
    links = materialize(crawl.links)
    return pagerank_within_groups(links, crawl.sited_nodes, "site_id", REPORT_STEPS)


WITHIN_SITE_PAGERANK_SQL = f"""WITH RECURSIVE {_SITE_LINKS},
inside AS (SELECT *, src_site AS site_id FROM site_links WHERE src_site = dst_site),
sited AS (SELECT * FROM graph_nodes WHERE site_id IS NOT NULL),
{sql.build_pagerank_ctes("ranks", "inside", 10, "sited", group="site_id")}
SELECT id, grp AS site_id, rank FROM ranks"""


def topic_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute personalised PageRank per topic, teleporting to the topic's editor-curated pages."""
    crawl = Crawl(spark, folder)
    teleport_targets = crawl.table("topic_targets").toDF("group", "id", "weight")
    ranks = personalised_pagerank(
        crawl.links, crawl.nodes, teleport_targets, REPORT_STEPS
    )
    return ranks.filter("rank > 0").toDF("topic", "id", "rank")


TOPIC_PAGERANK_SQL = f"""WITH RECURSIVE {sql.GRAPH},
listed AS (
    SELECT topic, node_id AS id, sum(weight) / sum(sum(weight)) OVER (PARTITION BY topic) AS share
    FROM topic_targets
    WHERE node_id IN (SELECT id FROM graph_nodes) AND isfinite(weight) AND weight > 0
    GROUP BY topic, node_id),
topics AS (SELECT list(DISTINCT topic) FROM listed),
topic_links AS (SELECT *, unnest((FROM topics)) AS topic FROM links),
topic_nodes AS (
    FROM (SELECT id, unnest((FROM topics)) AS topic FROM graph_nodes)
    LEFT JOIN listed USING (topic, id)),
{sql.build_pagerank_ctes("ranks", "topic_links", 10, "topic_nodes", group="topic", jump="coalesce(share, 0)")}
SELECT grp AS topic, id, rank FROM ranks WHERE rank > 0"""


def trust_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute standard PageRank alongside TrustRank seeded from pages labelled good."""
    crawl = Crawl(spark, folder)
    return rank_with_trust(
        crawl.links, crawl.nodes, get_ids_with_label(crawl.labels, GOOD), REPORT_STEPS
    )


TRUST_RANK_SQL = f"""WITH RECURSIVE {sql.GRAPH}, {sql.LABELS},
seeded AS (
    SELECT id, if(label = 'good', 1 / count(*) FILTER (label = 'good') OVER (), 0) AS seed
    FROM graph_nodes LEFT JOIN labels USING (id)),
{sql.build_pagerank_ctes("plain", "links", 10)}, {sql.build_pagerank_ctes("trusted", "links", 10, "seeded", jump="seed")}
SELECT id, p.rank, t.rank AS trust, t.rank / p.rank AS trust_ratio
FROM plain p JOIN trusted t USING (id)"""


def spam_removal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's rank before and after removing links from pages labelled spam."""
    crawl = Crawl(spark, folder)
    spam_ids = get_ids_with_label(crawl.labels, SPAM)
    return rank_without_spam(crawl.links, crawl.nodes, spam_ids, REPORT_STEPS)


SPAM_REMOVAL_IMPACT_SQL = f"""WITH RECURSIVE {sql.GRAPH}, {sql.LABELS},
spam AS (SELECT id FROM labels WHERE label = 'spam'),
honest AS (SELECT * FROM links WHERE src NOT IN (FROM spam)),
{sql.build_pagerank_ctes("plain", "links", 10)}, {sql.build_pagerank_ctes("clean", "honest", 10)}
SELECT id, id IN (FROM spam) AS is_spam, plain.rank, clean.rank AS clean_rank
FROM plain JOIN clean USING (id)"""


def damping_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank with four damping factors for sensitivity analysis."""
    crawl = Crawl(spark, folder)
    damping_factors = (0.5, 0.7, 0.85, 0.95)
    ranks = pagerank_by_damping(crawl.graph, crawl.nodes, damping_factors, REPORT_STEPS)
    return ranks.selectExpr(
        "CAST(rint(100 * damping) AS INT) AS damping_pct", "id", "rank"
    )


DAMPING_SWEEP_SQL = f"""WITH RECURSIVE {sql.GRAPH},
swept_edges AS (SELECT *, unnest([50, 70, 85, 95]) AS pct FROM graph),
swept_nodes AS (SELECT id, unnest([50, 70, 85, 95]) AS pct FROM graph_nodes),
{sql.build_pagerank_ctes("ranks", "swept_edges", 10, "swept_nodes", group="pct", damping="pct / 100")}
SELECT grp AS damping_pct, id, rank FROM ranks"""


def pagerank_by_month(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill the rank history table from each month-end snapshot of the graph."""
    crawl = Crawl(spark, folder)
    path = f"{output_folder(spark, output)}/history"
    return backfill_months(crawl.log, crawl.nodes, path, REPORT_STEPS)


PAGERANK_BY_MONTH_SQL = f"""WITH RECURSIVE
dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(seen_at)))::DATE AS seen_in
    FROM graph_edges WHERE seen_at IS NOT NULL),
months AS (SELECT list(DISTINCT seen_in) FROM dated),
month_edges AS (
    SELECT month_start, src, dst, arg_max(weight, seq) AS weight
    FROM (SELECT *, unnest((FROM months)) AS month_start FROM dated)
    WHERE seen_in <= month_start AND isfinite(weight) AND {sql.VALID_ENDPOINTS_FILTER} GROUP BY ALL),
month_nodes AS (SELECT id, unnest((FROM months)) AS month_start FROM graph_nodes),
{sql.build_pagerank_ctes("ranks", "month_edges", 10, "month_nodes", group="month_start")}
SELECT grp AS month_start, id, rank FROM ranks"""


def order_sequence_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank of parts, with an edge from each line item to the next in its order."""
    crawl = Crawl(spark, folder)
    parts = crawl.table("part").toDF("id")
    line_items = crawl.table("lineitem").dropna().filter(is_finite("l_quantity"))
    line_items = lookup_join(
        line_items, parts.toDF("l_partkey"), ["l_partkey"], "left_semi"
    )
    links = edges.sequence_edges(
        line_items, "l_orderkey", ["l_linenumber"], "l_partkey", "l_quantity"
    )
    return report_ranks(links, parts)


ORDER_SEQUENCE_PAGERANK_SQL = f"""WITH RECURSIVE
parts AS (SELECT p_partkey AS id FROM part),
follows AS (
    SELECT l_partkey AS src, l_quantity AS weight,
        lead(l_partkey) OVER (PARTITION BY l_orderkey ORDER BY l_linenumber, l_partkey, l_quantity)
            AS dst
    FROM lineitem
    WHERE l_linenumber IS NOT NULL AND isfinite(l_quantity) AND l_partkey IN (FROM parts)
    QUALIFY dst IS NOT NULL),
part_links AS (SELECT src, dst, sum(weight) AS weight FROM follows GROUP BY src, dst),
{sql.build_pagerank_ctes("ranks", "part_links", 10, "parts")}
SELECT id, rank FROM ranks"""
