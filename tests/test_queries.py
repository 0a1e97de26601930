"""Tests that the built-in queries match their reference SQL."""

import pytest

from linkloom.plans.skew import HotKeys
from linkloom.queries.catalog import all_queries, get_reference_sql
from linkloom.sources.tables import SCHEMAS
from tests.odd_crawl import write_edge_case_crawl
from tests.support import assert_same_rows, run_sql, temporary_settings

QUERIES = all_queries()


def assert_query_matches_sql(spark, name, crawl_dir):
    expected = run_sql(get_reference_sql(QUERIES[name]), crawl_dir)
    assert_same_rows(QUERIES[name](spark, crawl_dir).toArrow(), expected)
    return expected


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_matches_sql_on_edge_case_crawl(spark, odd_crawl, name):
    assert assert_query_matches_sql(spark, name, odd_crawl).num_rows > 0


@pytest.mark.parametrize(
    "name", ["edge_file_ingest", "graph_summary", "matvec_blocked", "top_ranked_nodes"]
)
def test_matches_sql_on_typical_crawl(spark, data_dir, name):
    assert_query_matches_sql(spark, name, f"{data_dir}/sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "co_citation",
        "edge_file_audit",
        "edge_history",
        "edge_list_scan",
        "graph_renumber_export",
        "link_versions_as_of",
        "matrix_row_divide",
        "matvec_blocked",
        "node_degrees",
        "order_sequence_pagerank",
        "site_link_cube",
        "transition_blocks",
        "vector_dot",
        "within_site_pagerank",
    ],
)
def test_matches_sql_with_salted_hot_keys(spark, odd_crawl, as_if_large, name):
    assert_query_matches_sql(spark, name, odd_crawl)


@pytest.mark.parametrize(
    "name",
    [
        "co_citation",
        "edge_file_ingest",
        "edge_history",
        "graph_summary",
        "l1_residual",
        "link_versions_as_of",
        "linked_periods",
        "matrix_blocks_upsert",
        "matrix_market_round_trip",
        "mutual_link_periods",
        "pagerank_by_month",
        "pagerank_step",
        "sightings_by_review",
        "stream_link_bursts",
        "stream_out_weights",
        "stream_page_activity",
        "stream_short_lived_links",
        "trailing_inlinks",
        "vector_zero_nodes",
    ],
)
def test_matches_sql_when_all_tables_except_nodes_are_empty(spark, tmp_path, name):
    empty_tables = {table: [] for table in SCHEMAS if table != "graph_nodes"}
    assert_query_matches_sql(
        spark, name, write_edge_case_crawl(tmp_path, **empty_tables)
    )


@pytest.mark.parametrize(
    "name", ["matrix_row_divide", "graph_renumber_export", "site_pagerank"]
)
def test_hot_key_detection_does_not_recompute_log_aggregation(
    spark, odd_crawl, as_if_large, monkeypatch, capsys, name
):
    original_find = HotKeys.find

    def explain_and_find(df, *args):
        df.explain()
        return original_find(df, *args)

    monkeypatch.setattr(HotKeys, "find", explain_and_find)
    QUERIES[name](spark, odd_crawl)
    plans = capsys.readouterr().out
    assert "Scan" in plans and "Aggregate" not in plans


def test_site_pagerank_is_empty_without_sites(spark, tmp_path):
    crawl_dir = write_edge_case_crawl(tmp_path, graph_nodes=[(3, None, None)])
    assert assert_query_matches_sql(spark, "site_pagerank", crawl_dir).num_rows == 0


def test_daily_windows_are_independent_of_session_time_zone(spark, odd_crawl):
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        assert_query_matches_sql(spark, "stream_daily_inlinks", odd_crawl)
