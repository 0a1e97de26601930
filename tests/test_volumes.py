"""Tests for shuffle volume, intermediate table sizes and rows per task."""

from itertools import combinations

import pytest
from pyspark.sql import GroupedData

from linkloom.operators import cohesion
from linkloom.operators.communities import find_communities
from linkloom.operators.paths import PathSearch
from linkloom.plans import sizing, small_tasks
from linkloom.plans.scratch import Scratch
from linkloom.queries import comparisons, timelines
from tests.support import (
    assert_same_rows,
    edge_table,
    collect_sorted,
    run_sql,
    temporary_settings,
)


def test_nodes_skipped_in_sweep_receive_no_candidate_communities(spark, monkeypatch):
    candidate_counts = []
    original_agg = GroupedData.agg

    def recording_agg(grouped, *exprs):
        result = original_agg(grouped, *exprs)
        if "own" in result.columns and not candidate_counts:
            candidate_counts.append(result.count())
        return result

    monkeypatch.setattr(GroupedData, "agg", recording_agg)
    find_communities(
        edge_table(combinations(range(60), 2)), spark.range(60), 0.5, sweeps=1
    )
    assert 0.5 < candidate_counts[0] / 60**2 < 0.85


def test_co_citation_does_not_materialize_pairs_below_min_shared(monkeypatch):
    row_counts, original_table = [], Scratch.table

    def recording_table(scratch, name, df):
        row_counts.append((stored_df := original_table(scratch, name, df)).count())
        return stored_df

    monkeypatch.setattr(Scratch, "table", recording_table)
    # Sources are lines and targets are points in a finite plane, so two targets share at most
    # one source. Only targets 0 and 17 get two additional shared sources.
    lines = [(slope, offset) for slope in range(17) for offset in range(17)]
    edges = [
        (-1 - 17 * a - b, 17 * x + (a * x + b) % 17)
        for a, b in lines
        for x in range(17)
    ]
    edges += [(source, target) for source in (1000, 1001) for target in (0, 17)]
    pairs = cohesion.co_citation(edge_table(edges), min_shared=3)
    assert collect_sorted(pairs) == [(0, 17, 3, pytest.approx(3 / 19))]
    assert max(row_counts) <= len(edges)


@pytest.fixture
def partitions_used(spark, monkeypatch):
    """Record the shuffle partition count for each scratch table, with the session default set to 1."""
    partition_counts = []
    original_table = Scratch.table
    conf_key = "spark.sql.shuffle.partitions"

    def recording_table(scratch, name, df):
        partition_counts.append(int(df.sparkSession.conf.get(conf_key)))
        return original_table(scratch, name, df)

    monkeypatch.setattr(Scratch, "table", recording_table)
    monkeypatch.setattr(sizing, "MIN_PARTITION_ROWS", 200)
    monkeypatch.setattr(small_tasks, "TASK_ROWS", 200)
    with temporary_settings(spark, {conf_key: "1"}):
        yield partition_counts
        assert spark.conf.get(conf_key) == "1"


def test_cube_partitions_scale_with_row_count(spark, odd_crawl, partitions_used):
    cells = timelines.site_link_cube(spark, odd_crawl)
    row_count = spark.read.parquet(f"{odd_crawl}/graph_edges.parquet").count()
    assert (
        min(partitions_used) >= 8 * row_count / 200 > 1 and cells.sparkSession is spark
    )
    assert_same_rows(cells.toArrow(), run_sql(timelines.SITE_LINK_CUBE_SQL, odd_crawl))


def test_exact_overlap_partitions_scale_with_row_count(
    spark, odd_crawl, partitions_used
):
    overlap = comparisons.crawl_overlap(spark, odd_crawl)
    row_count = spark.read.parquet(f"{odd_crawl}/graph_edges.parquet").count()
    assert min(partitions_used) >= row_count / 200 > 1
    assert_same_rows(
        overlap.toArrow(), run_sql(comparisons.CRAWL_OVERLAP_SQL, odd_crawl)
    )


def test_path_search_partitions_scale_with_estimated_visits(spark):
    edges = spark.range(10_000).selectExpr("id AS src", "id + 1 AS dst")
    with PathSearch(edges, 1_000_000) as search:
        assert 1_000_000 * 100 / search.partitions <= small_tasks.TASK_ROWS
