"""Queries that read edge-list text files and write rank or edge-list text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.jobs.ingest import export_renumbered, ingest_edge_files
from linkloom.jobs.ranking import rank_edge_files, rank_lines
from linkloom.operators import lines
from linkloom.operators.edges import join_endpoints
from linkloom.plans.ordering import running_totals
from linkloom.plans.scratch import materialize
from linkloom.queries import sql
from linkloom.queries.crawl import (
    COARSE_RANK_SETTINGS,
    Crawl,
    output_folder,
    report_ranks,
)
from linkloom.sources.edge_files import read_lines
from linkloom.sources.rank_files import read_rank_text, write_rank_text


def edge_list_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return every edge-list line with its file name and 1-based line number."""
    raw_lines = read_lines(spark, Crawl(spark, folder).edge_files())
    numbered_lines = running_totals(
        raw_lines, ["line_id"], {"line_number": lit(1)}, ["file_name"]
    )
    return numbered_lines.select("file_name", "line_number", "line_text")


EDGE_LIST_SCAN_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_number,
    if(starts_with(line_text, chr(65279)), ' ', '')
        || replace(coalesce(line_text, ''), chr(10), ' ') AS line_text
FROM edge_lines"""


def comment_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edge-list lines that are not ``//`` comments."""
    return lines.drop_comments(Crawl(spark, folder).table("edge_lines"))


COMMENT_FILTER_SQL = f"""WITH {sql.LINES}
SELECT line_id, file_name, line_text FROM lines WHERE status <> 'comment'"""


def edge_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid edge-list lines into typed edges, keeping duplicate ``(src, dst)`` pairs."""
    crawl = Crawl(spark, folder)
    return lines.get_valid_lines(
        lines.parse_lines(crawl.table("edge_lines"), crawl.nodes)
    )


EDGE_PARSE_SQL = f"""WITH {sql.LINES}
SELECT src, dst, weight, file_name, line_id FROM lines WHERE status = 'valid'"""


def edge_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's line counts by status, first invalid line and strict validation result."""
    crawl = Crawl(spark, folder)
    return lines.audit_files(crawl.table("edge_lines"), crawl.nodes)


EDGE_FILE_AUDIT_SQL = f"""WITH {sql.LINES}
SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (status = 'blank') AS blank_lines,
    count(*) FILTER (status = 'comment') AS comment_lines,
    count(*) FILTER (status = 'malformed') AS malformed_lines,
    count(*) FILTER (status = 'bad_weight') AS bad_weight_lines,
    count(*) FILTER (status = 'unknown_node') AS unknown_node_lines,
    count(*) FILTER (status = 'valid') AS valid_lines,
    min(place) FILTER (status IN ('malformed', 'bad_weight', 'unknown_node')) AS first_bad_line,
    first_bad_line IS NULL AS passes
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place FROM lines)
GROUP BY file_name"""


def edge_file_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the edge-list files into an edge table, quarantining invalid lines."""
    crawl = Crawl(spark, folder)
    output = output_folder(spark, output)
    return ingest_edge_files(
        spark,
        crawl.edge_files(),
        f"{output}/edges",
        f"{output}/quarantine",
        crawl.nodes,
    )


EDGE_FILE_INGEST_SQL = f"""WITH {sql.LINES}
SELECT src, dst, weight, file_name, line_count FROM text_edges"""


def pagerank_file_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run PageRank end to end, from edge-list files with comments to ``(id,rank)`` files."""
    crawl = Crawl(spark, folder)
    output = output_folder(spark, output)
    paths = crawl.edge_files(), f"{output}/ranks", f"{output}/checkpoint"
    return rank_edge_files(spark, *paths, crawl.nodes, COARSE_RANK_SETTINGS)


PAGERANK_FILE_JOB_SQL = f"""WITH RECURSIVE {sql.LINES},
{sql.build_pagerank_ctes("ranks", "text_edges", 80)}, {sql.build_convergence_ctes("ranks", 80, 1e-4, 10)}
SELECT id, rank FROM ranks_steps JOIN stop ON k = last_step"""


def pagerank_from_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run PageRank directly on the ``edge_lines`` table, assuming node ids 0 to N-1."""
    crawl = Crawl(spark, folder)
    quarantine_path = f"{output_folder(spark, output)}/quarantine"
    return rank_lines(
        crawl.table("edge_lines"), crawl.nodes.count(), quarantine_path=quarantine_path
    )


PAGERANK_FROM_LINES_SQL = f"""WITH RECURSIVE
{sql.lines(f"least(src, dst) >= 0 AND greatest(src, dst) < {sql.NODE_COUNT}")},
numbers AS (SELECT row_number() OVER () - 1 AS id FROM graph_nodes),
{sql.build_pagerank_ctes("ranks", "text_edges", 100, "numbers")}, {sql.build_convergence_ctes("ranks", 100, 1e-6, 3)}
SELECT id, rank FROM ranks_steps JOIN stop ON k = last_step"""


def rank_sink(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the graph's ranks as ``(id,rank)`` text and read them back."""
    crawl = Crawl(spark, folder)
    output = output_folder(spark, output)
    write_rank_text(report_ranks(crawl.graph, crawl.nodes), f"{output}/ranks")
    return read_rank_text(spark, f"{output}/ranks")


RANK_SINK_SQL = f"""WITH RECURSIVE {sql.GRAPH}, {sql.build_pagerank_ctes("ranks", "graph", 10)}
SELECT id, rank FROM ranks"""


def graph_renumber_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the graph with contiguous ids ordered by site, then read it back and join the old ids."""
    crawl = Crawl(spark, folder)
    output = output_folder(spark, output)
    id_mapping, text_folder = export_renumbered(
        materialize(crawl.graph),
        crawl.sited_nodes,
        f"{output}/mapping",
        f"{output}/edges",
    )
    exported_edges = lines.get_valid_lines(
        lines.parse_lines(read_lines(spark, text_folder))
    )
    old_ids = id_mapping.selectExpr("new_id AS id", "old_id AS old")
    return join_endpoints(
        exported_edges.select("src", "dst", "weight"), old_ids, "left"
    ).selectExpr("src", "dst", "weight", "src_old AS old_src", "dst_old AS old_dst")


GRAPH_RENUMBER_EXPORT_SQL = f"""WITH {sql.GRAPH},
numbered AS (
    SELECT id, row_number() OVER (ORDER BY site_id NULLS LAST, id) - 1 AS new_id FROM graph_nodes)
SELECT s.new_id AS src, d.new_id AS dst, weight, s.id AS old_src, d.id AS old_dst
FROM graph JOIN numbered s ON s.id = graph.src JOIN numbered d ON d.id = graph.dst"""
