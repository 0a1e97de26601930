"""Test job failure recovery, checkpoint resumption and idempotency."""

from datetime import date, datetime, timezone

import pytest

from linkloom.jobs import ranking as jobs
from linkloom.jobs.merge import merge_changes, upsert_vector
from linkloom.operators.blocks import Blocking
from linkloom.operators.pagerank import PowerIteration, RankSettings, pagerank
from linkloom.sources.published import MANIFEST, PublishedTable, publish
from linkloom.sources.tables import SCHEMAS
from tests.brute_force import SmallGraph
from tests.support import (
    collect_by_key,
    edge_table,
    collect_sorted,
    table,
    vector_table,
)

GRAPH = SmallGraph(range(5), [(0, 1, 1), (0, 2, 3), (1, 2, 2), (2, 0, 1), (2, 3, 1)])


def utc_datetime(month: int, day: int = 1) -> datetime:
    return datetime(2025, month, day, tzinfo=timezone.utc)


def crash(*_arguments):
    raise RuntimeError("stopped")


@pytest.fixture
def graph(spark):
    return edge_table(GRAPH.edges), spark.range(5)


def test_run_resumes_from_latest_complete_checkpoint(graph, tmp_path):
    settings = RankSettings.fixed(8)
    assert (
        jobs.rank_with_checkpoints(
            *graph, tmp_path, settings, stop_after=7
        ).resumed_from
        == 0
    )
    (tmp_path / "v000000002" / MANIFEST).unlink()

    run = jobs.rank_with_checkpoints(*graph, tmp_path, settings)
    assert (run.resumed_from, run.step) == (3, 8)
    assert collect_by_key(run.ranks) == pytest.approx(GRAPH.pagerank(8), abs=1e-14)


def test_completed_run_is_not_recomputed_and_mismatched_parameters_raise(
    spark, graph, tmp_path, monkeypatch
):
    jobs.rank_with_checkpoints(*graph, tmp_path, RankSettings.fixed(3))
    monkeypatch.setattr(PowerIteration, "step", crash)
    assert (
        jobs.rank_with_checkpoints(*graph, tmp_path, RankSettings.fixed(3)).resumed_from
        == 3
    )
    with pytest.raises(ValueError, match="was saved with"):
        jobs.rank_with_checkpoints(*graph, tmp_path, RankSettings.fixed(6, damping=0.5))
    with pytest.raises(ValueError, match="was saved with"):
        jobs.rank_with_checkpoints(
            graph[0], spark.range(6), tmp_path, RankSettings.fixed(6)
        )


def test_refresh_is_atomic_and_idempotent(spark, graph, tmp_path, monkeypatch):
    settings = RankSettings.fixed(2)
    old_ranks = collect_sorted(jobs.rank_to_table(*graph, tmp_path, settings))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(PowerIteration, "step", crash)
        jobs.refresh_ranks(*graph, tmp_path, settings)
    assert collect_sorted(PublishedTable(spark, tmp_path).read()) == old_ranks

    refreshed_df = jobs.refresh_ranks(*graph, tmp_path, settings)
    assert collect_sorted(refreshed_df.select("id", "old_rank")) == old_ranks
    assert collect_by_key(refreshed_df.select("id", "rank")) == pytest.approx(
        GRAPH.pagerank(4)
    )
    assert collect_sorted(
        jobs.refresh_ranks(*graph, tmp_path, settings)
    ) == collect_sorted(refreshed_df)


def test_rerun_replaces_previous_snapshots(graph, tmp_path):
    def run_and_count_by_iteration(steps):
        settings = RankSettings.fixed(steps, check_interval=2)
        snapshots = jobs.rank_with_snapshots(*graph, tmp_path, settings)
        return collect_by_key(snapshots.groupBy("iteration").count())

    assert run_and_count_by_iteration(5) == {2: 5, 4: 5, 5: 5}
    assert run_and_count_by_iteration(2) == {2: 5}


def test_pagerank_runs_from_prepared_tables(graph, tmp_path):
    transitions, state = jobs.prepare_ranking(
        *graph, tmp_path / "transitions", tmp_path / "state"
    )
    assert collect_sorted(transitions) == [
        (0, 1, 0.25),
        (0, 2, 0.75),
        (1, 2, 1),
        (2, 0, 0.5),
        (2, 3, 0.5),
    ]
    ranking = pagerank(transitions, state, RankSettings.fixed(2), start=state)
    assert collect_by_key(ranking.ranks.select("id", "rank")) == pytest.approx(
        GRAPH.pagerank(2)
    )


@pytest.mark.parametrize("size", [2, 7])
def test_block_size_does_not_affect_ranks(graph, tmp_path, size):
    (edges, nodes), blocking = graph, Blocking(size)
    blocks = jobs.rank_block_matrix(
        blocking.tile(edges), nodes, blocking, tmp_path, RankSettings.fixed(2)
    )
    values = [value for _, vals in collect_sorted(blocks) for value in vals]
    assert values == pytest.approx([*GRAPH.pagerank(2).values()] + [0] * (-5 % size))


def test_backfill_overwrites_only_requested_month(spark, tmp_path):
    def run_backfill(edge_rows, months=None):
        edge_log_df = table(edge_rows, SCHEMAS["graph_edges"])
        ranks = jobs.backfill_months(
            edge_log_df, spark.range(2), tmp_path, steps=1, months=months
        )
        return collect_by_key(ranks.filter("id = 0").drop("id"))

    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    initial_ranks = run_backfill(
        [(1, 0, 1, 1.0, utc_datetime(1, 31)), (2, 1, 0, 1.0, utc_datetime(3))]
    )
    assert initial_ranks == pytest.approx({january: 0.2875, march: 0.5})
    updated_ranks = run_backfill([(1, 1, 0, 1.0, utc_datetime(1))], [march])
    assert updated_ranks == pytest.approx({january: 0.2875, march: 0.7125})


def test_merge_changes_is_idempotent(spark, tmp_path):
    publish(edge_table([(0, 1), (0, 2), (0, 3)]), tmp_path / "edges")
    changes = [
        (1, 0, 1, "delete", None, utc_datetime(7, 2), utc_datetime(7, 2)),
        (2, 0, 1, "set", 9.0, utc_datetime(7, 1), utc_datetime(7, 3)),
        (3, 0, 2, "set", 1.0, utc_datetime(7), utc_datetime(7)),
        (4, 0, 4, "set", 0.0, utc_datetime(7), utc_datetime(7)),
        (5, 0, 3, "SET", 5.0, utc_datetime(7), utc_datetime(7)),
    ]
    changes_df = table(changes, SCHEMAS["edge_changes"])
    for _ in range(2):
        merged_df = merge_changes(
            changes_df, tmp_path / "edges", tmp_path / "quarantine"
        )
        assert collect_sorted(merged_df) == [
            (0, 2, 1, "updated"),
            (0, 3, 1, "kept"),
            (0, 4, 0, "inserted"),
        ]
    quarantined_df = PublishedTable(spark, tmp_path / "quarantine").read()
    assert collect_sorted(quarantined_df.select("change_id", "reason")) == [
        (5, "unknown_op")
    ]


def test_upsert_vector_is_idempotent(tmp_path):
    publish(vector_table({1: 1, 2: 2}), tmp_path)
    for _ in range(2):
        merged_df = upsert_vector(vector_table({2: 0, 3: 3}), tmp_path)
        assert collect_sorted(merged_df) == [
            (1, 1, "kept"),
            (2, 0, "updated"),
            (3, 3, "inserted"),
        ]
