"""Queries that compare and reconcile multiple page rankings and multiple crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linkloom.jobs.consensus import refresh_consensus_ranking
from linkloom.operators.agreement import pairwise_agreement
from linkloom.operators.consensus import as_rankings, plackett_luce
from linkloom.operators.edges import get_valid_writes
from linkloom.operators.lines import parse_lines, get_valid_lines
from linkloom.operators.node_set import NodeSet
from linkloom.operators.overlap import SetSketches, exact_overlap, union_with_set_name
from linkloom.operators.reports import relative_score
from linkloom.plans.scratch import materialize
from linkloom.plans.skew import lookup_join
from linkloom.plans.small_tasks import run_in_small_tasks
from linkloom.queries import sql
from linkloom.queries.crawl import BLOCKS, Crawl, output_folder, report_ranks

_CRAWLS = ("edges", "tiles", "lines")
_LINK = ("src", "dst")

_PAGE_RANKINGS = f"""{sql.GRAPH}, {sql.VECTORS},
{sql.build_pagerank_ctes("ranks", "links", 10)},
members AS MATERIALIZED (
    SELECT 'links' AS list, id, round({sql.NODE_COUNT} * rank, 6) AS score, 1e0 AS vote FROM ranks
    UNION ALL
    SELECT *, 1e0 FROM vectors WHERE vector_name IN ('visits', 'score_a', 'score_b')
        AND id IN (SELECT id FROM graph_nodes))"""

_STRENGTHS = """fit(step, id, lists, strength) AS (
    SELECT 0, id, 0, 1e0 FROM graph_nodes
    UNION ALL
    SELECT max(step) + 1, id, count(*)::INT, (1 + sum(vote)) / (1 + sum(exposure))
    FROM (SELECT *, sum(vote / rivals) OVER (PARTITION BY list ORDER BY score DESC) AS exposure
          FROM (SELECT *, sum(strength) OVER (PARTITION BY list ORDER BY score) AS rivals
                FROM members JOIN fit USING (id) WHERE step < 200))
    GROUP BY id)
SELECT DISTINCT ON (id) id, lists, strength FROM fit ORDER BY step DESC"""


def rank_aggregation(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a consensus ranking to PageRank, visits and two external ratings, within 0.1% error."""
    crawl = Crawl(spark, folder)
    rankings = as_rankings(_page_rankings(crawl).values())
    return plackett_luce(rankings, crawl.nodes, max_error=0.001).ranked()


# Reference Plackett-Luce strengths for ``rank_aggregation``, from 200 fixed-point iterations.
CONSENSUS_STRENGTHS_SQL = f"WITH RECURSIVE {_PAGE_RANKINGS}, {_STRENGTHS}"


def rank_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Kendall's tau between PageRank, two external ratings and visits."""
    crawl = Crawl(spark, folder)
    node_set = NodeSet(crawl.nodes)
    rankings = _page_rankings(crawl)
    return pairwise_agreement(
        {name: node_set.keep(df, ["id"]) for name, df in rankings.items()}
    )


RANK_AGREEMENT_SQL = f"""WITH RECURSIVE {_PAGE_RANKINGS},
shared AS MATERIALIZED (
    SELECT a.list AS ranking_a, b.list AS ranking_b, a.id, a.score AS x, b.score AS y
    FROM members a JOIN members b ON a.id = b.id AND a.list < b.list),
pairs AS (
    SELECT ranking_a, ranking_b, p.id = q.id AS is_self,
        sign(p.x - q.x) AS by_x, sign(p.y - q.y) AS by_y
    FROM shared p JOIN shared q USING (ranking_a, ranking_b) WHERE p.id <= q.id)
SELECT ranking_a, ranking_b, count(*) FILTER (is_self) AS items,
    count(*) FILTER (by_x * by_y > 0) AS concordant,
    count(*) FILTER (by_x * by_y < 0) AS discordant,
    (concordant - discordant) / nullif(sqrt(sum(abs(by_x)) * sum(abs(by_y))), 0) AS tau
FROM pairs GROUP BY ranking_a, ranking_b"""


def link_preferences(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rank pages by how strongly their sources prefer them to other targets, within 0.1% error.

    Each source ranks its targets by link weight. Its ranking is weighted by 1 / out-degree, so
    high-degree pages cannot dominate. A rerun with the same ``output`` warm-starts from the
    previous result.
    """
    crawl = Crawl(spark, folder)
    links = crawl.links.filter("src != dst")
    rankings = materialize(
        links.selectExpr("src AS ranking", "dst AS id", "weight AS score")
    )
    weights = rankings.groupBy("ranking").agg((1 / count("*")).alias("weight"))
    return refresh_consensus_ranking(
        rankings, crawl.nodes, output_folder(spark, output), weights, 0.001
    )


# Reference Plackett-Luce strengths for ``link_preferences``, from 200 fixed-point iterations.
PREFERENCE_STRENGTHS_SQL = f"""WITH RECURSIVE {sql.GRAPH},
members AS MATERIALIZED (
    SELECT src AS list, dst AS id, weight AS score, 1 / count(*) OVER (PARTITION BY src) AS vote
    FROM links WHERE src <> dst),
{_STRENGTHS}"""


def crawl_overlap_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-site counts of links common to all three crawls and unique to each."""
    return SetSketches.of(
        _links_with_source_site(Crawl(spark, folder)), _CRAWLS, ["site_id"], _LINK
    ).overlap()


def crawl_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact per-site counts of links common to all three crawls and unique to each."""

    def compute_overlap(session: SparkSession) -> DataFrame:
        return exact_overlap(
            _links_with_source_site(Crawl(session, folder)), _CRAWLS, ["site_id"], _LINK
        )

    crawl = Crawl(spark, folder)
    input_dfs = (
        crawl.log,
        BLOCKS.cells(crawl.table("matrix_tiles")),
        crawl.table("edge_lines"),
    )
    return run_in_small_tasks(
        spark, compute_overlap, sum(df.count() for df in input_dfs)
    )


CRAWL_OVERLAP_SQL = f"""WITH {sql.MATRIX}, {sql.CELLS}, {sql.LINES},
e AS (SELECT src, dst FROM matrix),
t AS (SELECT 64 * block_row::HUGEINT + local_row, 64 * block_col::HUGEINT + local_col FROM cells),
l AS (SELECT src, dst FROM text_edges),
parts(part, src, dst) AS (
    SELECT 'any', * FROM (FROM e UNION FROM t UNION FROM l)
    UNION ALL SELECT 'all', * FROM (FROM e INTERSECT FROM t INTERSECT FROM l)
    UNION ALL SELECT 'edges', * FROM (FROM e EXCEPT FROM t EXCEPT FROM l)
    UNION ALL SELECT 'tiles', * FROM (FROM t EXCEPT FROM e EXCEPT FROM l)
    UNION ALL SELECT 'lines', * FROM (FROM l EXCEPT FROM e EXCEPT FROM t))
SELECT site_id, count(*) FILTER (part = 'any') AS in_any, count(*) FILTER (part = 'all') AS in_all,
    count(*) FILTER (part = 'edges') AS only_edges, count(*) FILTER (part = 'tiles') AS only_tiles,
    count(*) FILTER (part = 'lines') AS only_lines
FROM parts JOIN graph_nodes ON id = src
WHERE site_id IS NOT NULL AND dst IN (SELECT id FROM graph_nodes) GROUP BY site_id"""


def _page_rankings(crawl: Crawl) -> dict[str, DataFrame]:
    """Return page scores from PageRank, two external ratings and visits, ordered by name."""
    score = relative_score("rank", crawl.nodes.count()).alias("value")
    pagerank_scores = report_ranks(crawl.links, crawl.nodes).select("id", score)
    stored_scores = {
        name: crawl.vector(name) for name in ("score_a", "score_b", "visits")
    }
    return {"links": pagerank_scores, **stored_scores}


def _links_with_source_site(crawl: Crawl) -> DataFrame:
    """Return each crawl's links between known nodes with the source's site, keeping duplicates."""
    edge_dfs = (
        get_valid_writes(crawl.log),
        BLOCKS.edges_of(BLOCKS.cells(crawl.table("matrix_tiles"))),
        get_valid_lines(parse_lines(crawl.table("edge_lines"))),
    )
    links = materialize(
        union_with_set_name(
            {name: df.select(*_LINK) for name, df in zip(_CRAWLS, edge_dfs)}
        )
    )
    sites = crawl.sited_nodes.dropna().withColumnRenamed("id", "src")
    return lookup_join(
        NodeSet(crawl.nodes).keep(links, ["dst"]), sites, ["src"], skewed_like=links
    )
