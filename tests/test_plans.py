"""Tests for the physical plan properties that jobs rely on at scale."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, zip_longest
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from linkloom.operators.cohesion import co_citation
from linkloom.operators.pagerank import RankSettings, pagerank, single_step
from linkloom.operators.vector import dot
from linkloom.operators.walks import related_nodes
from linkloom.plans.introspect import (
    broadcast_threshold,
    estimated_bytes,
    max_row_count,
)
from linkloom.plans.loop import LinkLoop
from linkloom.plans.ordering import running_totals, top_per_group, with_next
from linkloom.plans.placement import assign_colocated_ids
from linkloom.plans.scratch import Scratch, checkpoint_root
from linkloom.plans.sizing import MAX_PARTITION_ROWS, partition_count
from linkloom.plans.skew import HotKeys, lookup_join
from linkloom.queries.crawl import BLOCKS, Crawl
from linkloom.queries.vectors import vector_add, vector_dot
from tests.odd_crawl import write_edge_case_crawl
from tests.support import (
    collect_by_key,
    edge_table,
    collect_sorted,
    table,
    vector_table,
)


def get_physical_operators(df) -> list[str]:
    """Return the operator names in the executed plan, excluding the lineage of cached inputs."""

    def walk(node):
        yield node.nodeName()
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def step_plans(monkeypatch):
    plans = []
    original_checkpoint = Scratch.checkpoint

    def record_plan(scratch, name, df):
        plans.append(get_physical_operators(df))
        return original_checkpoint(scratch, name, df)

    monkeypatch.setattr(Scratch, "checkpoint", record_plan)
    return plans


def test_each_step_shuffles_once_and_plan_does_not_grow(spark, step_plans):
    pagerank(edge_table([(0, 1), (1, 2)]), spark.range(3), RankSettings.fixed(4))
    _initial_plan, first_plan, *later_plans = step_plans
    assert later_plans == [first_plan] * 3
    assert first_plan.count("Exchange") == first_plan.count("Sort") == 1
    assert not any("Broadcast" in name or "Python" in name for name in first_plan)


def test_hot_source_adds_only_a_state_shuffle(spark, as_if_large, step_plans):
    pagerank(
        edge_table([(0, n) for n in range(30)]), spark.range(30), RankSettings.fixed(2)
    )
    last_plan = step_plans[-1]
    assert (last_plan.count("Exchange"), last_plan.count("InMemoryTableScan")) == (2, 1)


def test_pagerank_cleans_up_everything_except_its_result(spark):
    root = Path(urlparse(checkpoint_root(spark)).path)
    spark.catalog.clearCache()
    conf_before = spark.conf.getAll
    files_before = set(root.iterdir())
    pagerank(edge_table([(0, 1), (1, 2)]), spark.range(3), RankSettings.fixed(4))
    assert len(set(root.iterdir()) - files_before) == 1
    assert spark.conf.getAll == conf_before
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_concurrent_runs_preserve_session_conf(spark):
    edges = edge_table([(0, 1), (1, 2)])
    conf_before = spark.conf.getAll

    def compute_rank_sum(node_count):
        return (
            pagerank(edges, spark.range(node_count), RankSettings.fixed(3))
            .steps[-1]
            .rank_sum
        )

    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(compute_rank_sum, [3, 4, 5])) == pytest.approx([1, 1, 1])
    assert spark.conf.getAll == conf_before


def test_caller_session_conf_is_unchanged_during_step(spark, monkeypatch):
    conf_before = spark.conf.getAll
    conf_snapshots = []
    original_checkpoint = Scratch.checkpoint

    def record_conf(scratch, name, df):
        conf_snapshots.append(spark.conf.getAll)
        return original_checkpoint(scratch, name, df)

    monkeypatch.setattr(Scratch, "checkpoint", record_conf)
    pagerank(edge_table([(0, 1)]), spark.range(2), RankSettings.fixed(1))
    assert conf_snapshots == [conf_before, conf_before]


def test_result_is_bound_to_input_session(spark):
    session = spark.newSession()
    ring = session.range(3).selectExpr(
        "id AS src", "(id + 1) % 3 AS dst", "1D AS weight"
    )
    ranking = pagerank(ring, session.range(3))
    assert ranking.converged
    assert ranking.ranks.sparkSession is session


def test_co_citation_keeps_only_its_result_checkpoint(spark):
    root = Path(urlparse(checkpoint_root(spark)).path)
    files_before = set(root.iterdir())
    pairs = co_citation(edge_table([(0, 2), (0, 3), (1, 2), (1, 3)]), min_shared=2)
    assert len(set(root.iterdir()) - files_before) == 1
    assert collect_sorted(pairs) == [(2, 3, 2, pytest.approx(1))]


def test_site_pages_are_colocated_unless_site_is_large(spark):
    site_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 > 1 THEN id % 200 END AS site"
    )
    nodes = spark.range(-3000, 3000).selectExpr("id", site_expr)
    assigned = nodes.join(
        assign_colocated_ids(nodes, "site", 6000, 12), "id"
    ).repartition(12, "alias")
    assigned = assigned.withColumn("part", spark_partition_id()).toPandas()
    partitions_per_site = assigned.groupby("site")["part"].nunique()
    assert sorted(assigned["alias"]) == list(range(6000)) and assigned["id"].is_unique
    assert assigned["part"].value_counts().max() < 600 and partitions_per_site[-1] >= 4
    assert (partitions_per_site - 1).sum() < 12


def test_site_colocation_does_not_change_ranks(as_if_large):
    nodes = table([(n, n % 3 or None) for n in range(-5, 20)], "id bigint, site int")
    edges = [*((n, (n * n) % 20) for n in range(-5, 15)), *((19, n) for n in range(15))]
    settings = RankSettings.fixed(3)
    start = table([(19, 1.0)], "id bigint, rank double")
    baseline = pagerank(edge_table(edges), nodes.select("id"), settings, start=start)
    colocated = pagerank(
        edge_table(edges), nodes, settings, start=start, together="site"
    )
    assert collect_by_key(colocated.ranks) == pytest.approx(
        collect_by_key(baseline.ranks)
    )
    with pytest.raises(ValueError, match="no node"):
        pagerank(edge_table([(0, 21)]), nodes, settings, together="site")


def test_single_step_validates_edges_without_caching(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    ranks = spark.range(2).selectExpr("id", "0.5D AS rank")
    result_df = single_step(edge_table([(0, 1)]), ranks, damping=0.5)
    totals = 0.375, 0.25, 0.625
    assert collect_sorted(result_df) == [
        (0, 0.5, 0.375, *totals),
        (1, 0.5, 0.625, *totals),
    ]
    with pytest.raises(ValueError, match="no node"):
        single_step(edge_table([(0, 2)]), ranks)


def test_hot_source_edges_are_spread_across_partitions(spark):
    edges = spark.range(300_000).selectExpr(
        "IF(id % 2 = 0, 11, id) AS src", "id AS dst"
    )
    with LinkLoop(edges) as loop:
        messages = loop.save(loop.forward.send(spark.range(300_000)))
    assert messages.count() == 300_000
    assert largest_partition_share(messages) < 1 / loop.partitions + 0.15


def test_walkers_downstream_of_hub_are_spread_across_partitions(
    spark, as_if_large, monkeypatch
):
    original_join, shares = HotKeys.join_in_place, []

    def join_and_record_skew(hot_keys, left_df, right_df):
        joined = original_join(hot_keys, left_df, right_df)
        if not (downstream_df := joined.where("src = 1")).isEmpty():
            shares.append(largest_partition_share(downstream_df))
        return joined

    monkeypatch.setattr(HotKeys, "join_in_place", join_and_record_skew)
    edges = edge_table([(0, 1), (1, 2), *((source, 0) for source in range(10, 1000))])
    related = related_nodes(edges, spark.range(10, 1000), 0.02)
    assert related.where("id = 2 AND abs(score - 0.193) < 0.01").count() == 990
    assert len(shares) == 1 and shares[0] < 0.35


def test_tables_with_underestimated_size_are_not_broadcast(spark, tmp_path, capsys):
    crawl_dir = write_edge_case_crawl(tmp_path)
    offsets = np.arange(0, 8_000_001, 8, dtype=np.int32)
    constant_values = pa.ListArray.from_arrays(offsets, np.ones(offsets[-1]))
    blocks = {"block_id": np.arange(10**6), "vals": constant_values}
    pq.write_table(pa.table(blocks), tmp_path / "vector_blocks.parquet")
    crawl = Crawl(spark, crawl_dir)
    assert estimated_bytes(crawl.table("vector_blocks")) < broadcast_threshold(spark)
    assert (
        max_row_count(crawl.table("vector_blocks").select("block_id").distinct())
        == 10**6
    )
    BLOCKS.with_values(crawl.vectors, crawl.table("vector_blocks"), "factor").explain()
    dot(crawl.vectors, crawl.reading_time, ["vector_name"]).explain()
    assert "Broadcast" not in capsys.readouterr().out

    in_range_df = crawl.vector("score_a").where("id BETWEEN 0 AND 1000 AND id % 64 < 8")
    products = collect_by_key(vector_dot(spark, crawl_dir).drop("dot_sparse"))
    assert products["score_a"] == in_range_df.agg(F.sum("value")).first()[0]


def test_duplicate_rows_are_spread_across_partitions(spark, as_if_large):
    duplicates = spark.range(0, 4000, numPartitions=40).select(
        (col("id") * 0).alias("id")
    )
    assert (
        largest_partition_share(lookup_join(duplicates, vector_table({0: 1}), ["id"]))
        < 0.35
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(as_if_large, how):
    keys = [7] * 40 + [None] * 30 + [8] * 20 + [1, 2, 3]
    df = table(
        [(key, index % 5) for index, key in enumerate(keys)], "id int, other int"
    )
    lookup_df = vector_table({7: 0.5, 2: 1.5, 2**40: 2.5})
    assert HotKeys.find(df, ["id"])
    assert collect_sorted(lookup_join(df, lookup_df, ["id"], how)) == collect_sorted(
        df.join(lookup_df, "id", how)
    )


def test_partition_count_uses_all_cores_and_bounds_partition_size(spark):
    assert partition_count(spark, 10) == 2
    assert partition_count(spark, 10**9) % spark.sparkContext.defaultParallelism == 0
    assert 10**12 / partition_count(spark, 10**12) <= MAX_PARTITION_ROWS


@pytest.fixture
def uneven_groups():
    rng = random.Random(1)
    return {
        "hot": sorted(rng.choices(range(12), k=200)),
        "small": [1, 4, 4],
        "single": [3],
    }


def make_shuffled_table(groups):
    rows = [(name, x) for name, values in groups.items() for x in values]
    return table(random.Random(2).sample(rows, len(rows)), "name string, x bigint")


def test_running_totals_span_range_partitions(as_if_large, uneven_groups):
    df = make_shuffled_table(uneven_groups)
    per_group = running_totals(df, ["x"], {"total": "x"}, within=["name"])
    assert collect_sorted(per_group) == sorted(
        (name, *pair)
        for name, xs in uneven_groups.items()
        for pair in zip(xs, accumulate(xs))
    )
    overall = running_totals(df, [desc("x")], {"place": lit(1)}).select("place", "x")
    assert collect_sorted(overall) == list(
        enumerate(sorted(sum(uneven_groups.values(), []))[::-1], 1)
    )


def test_with_next_spans_range_partitions(as_if_large, uneven_groups):
    lead_df = with_next(make_shuffled_table(uneven_groups), ["x"], ["name"]).select(
        "name", "x", "next.x"
    )
    assert collect_sorted(lead_df) == [
        (name, *pair)
        for name, xs in sorted(uneven_groups.items())
        for pair in zip_longest(xs, xs[1:])
    ]


def test_top_per_group_applies_limit_before_shuffle(uneven_groups, capsys):
    top_per_group(make_shuffled_table(uneven_groups), ["name"], ["x"], 3).explain()
    assert "Partial" in capsys.readouterr().out.partition("Exchange")[2]


def test_filters_are_pushed_down_to_scan(spark, odd_crawl, capsys):
    vector_add(spark, odd_crawl).explain("formatted")
    assert "EqualTo(vector_name,score_a)" in capsys.readouterr().out


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
