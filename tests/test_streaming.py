"""Tests for streaming jobs with late data, duplicate rows and mid-run failures."""

import random
from datetime import date, datetime, timedelta, timezone
from functools import partial
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds

from linkloom.operators.changes import build_link_history
from linkloom.queries import streams
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming import base
from linkloom.streaming.activity import DailyInlinks, LinkBursts, PageActivity
from linkloom.streaming.edge_tables import LineIngest, LinkUpserts
from linkloom.streaming.live_graph import LiveOutWeights, LiveRanks
from linkloom.streaming.short_lived import ShortLivedLinks, compute_disorder_seconds
from tests.brute_force import SmallGraph, l1_distance
from tests.odd_crawl import write_edge_case_crawl
from tests.support import (
    arrow_table,
    assert_same_rows,
    collect_by_key,
    edge_table,
    collect_sorted,
    table,
    vector_table,
)

START_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)


def make_change(change_id, src, dst, weight, second=0, delay=0):
    """Build an edge change row: a ``delete`` if the weight is None, otherwise a ``set``."""
    changed_at = START_TIME + timedelta(seconds=second)
    op = "delete" if weight is None else "set"
    return (
        change_id,
        src,
        dst,
        op,
        weight,
        changed_at,
        changed_at + timedelta(seconds=delay),
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes any given rows to the input directory and runs a job on it."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(job, rows=None, schema=SCHEMAS["edge_changes"]):
        if rows:
            pq.write_table(arrow_table(rows, schema), input_dir / f"{uuid4()}.parquet")
        job.catch_up(spark.readStream.schema(schema).parquet(str(input_dir)))
        return job

    return run


def test_late_older_line_does_not_overwrite_newer_line(spark, tmp_path, deliver):
    make_job = partial(LineIngest, spark, tmp_path / "job", spark.range(3))
    deliver(make_job(), [(2, "b", "0,1,2"), (3, "b", "0,9,1")], SCHEMAS["edge_lines"])
    job = deliver(
        make_job(), [(1, "b", "0,1,8"), (9, "a", "0,1,9")], SCHEMAS["edge_lines"]
    )
    assert collect_sorted(job.result()) == [(0, 1, 2, "b", 2)]
    assert collect_sorted(job.quarantine.read()) == [("b", 3, "0,9,1", "unknown_node")]


def test_older_set_does_not_restore_deleted_link(spark, tmp_path, deliver):
    deliver(
        LinkUpserts(spark, tmp_path / "job"), [make_change(1, 0, 1, None, second=5)]
    )
    job = deliver(
        LinkUpserts(spark, tmp_path / "job"), [make_change(2, 0, 1, 3.0, second=4)]
    )
    assert collect_sorted(job.result().drop("changed_at")) == [(0, 1, False, None, 1)]


def test_link_history_orders_versions_by_event_time():
    updates = [(1, 5.0), (2, 9.0), (2, 0.0), (3, None), (4, None), (6, 0.0)]
    feed = [
        make_change(n, 0, 1, weight, second)
        for n, (second, weight) in enumerate(updates)
    ]
    feed = table(
        [*feed[::-1], feed[1], make_change(9, 2, 2, None)], SCHEMAS["edge_changes"]
    )
    versions = build_link_history(edge_table([(0, 1, 5), (1, 0, 1)]), feed)
    seconds = (
        unix_seconds(col) - START_TIME.timestamp() for col in ("valid_from", "valid_to")
    )
    assert collect_sorted(
        versions.select("src", "dst", "version", "weight", *seconds)
    ) == [
        (0, 1, 1, 5, None, 2),
        (0, 1, 2, 0, 2, 3),
        (0, 1, 3, 0, 6, None),
        (1, 0, 1, 1, None, None),
    ]


def test_batch_retry_after_write_is_idempotent(spark, tmp_path, deliver):
    class FailsAfterWriting(DailyInlinks):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise RuntimeError("stopped")

    job_args = (spark, tmp_path / "job", 3600)
    on_time_row = make_change(2, 1, 7, None, delay=3600)
    late_row = make_change(3, 2, 7, 1.0, delay=3601)
    rows = [make_change(1, 0, 7, 2.0), on_time_row, late_row]
    with pytest.raises(StreamingQueryException):
        deliver(FailsAfterWriting(*job_args), rows)
    job = deliver(DailyInlinks(*job_args), [*rows, make_change(4, 3, 7, 0.5)])
    assert collect_sorted(job.result()) == [(date(2025, 7, 1), 7, 2, 1, 2.5)]
    assert collect_sorted(job.late.read().select("change_id")) == [(3,)]


def test_deduplicates_changes_redelivered_years_later(spark, tmp_path, deliver):
    make_job = partial(DailyInlinks, spark, tmp_path / "job", 3600)
    deliver(make_job(), [make_change(1, 0, 7, 2.0)])
    deliver(make_job(), [make_change(2, 0, 7, 1.0, second=10**8)])
    counts = deliver(
        make_job(), [make_change(1, 0, 7, 2.0), make_change(3, 0, 7, 4.0)]
    ).result()
    assert collect_sorted(counts.select("sets", "set_weight")) == [(1, 1), (2, 6)]


def test_running_totals_survive_restarts_using_only_state_store(
    spark, tmp_path, deliver
):
    def collect_totals(state):
        seconds = (
            unix_seconds(col) - START_TIME.timestamp()
            for col in ("first_at", "last_at")
        )
        return collect_by_key(
            state.select("dst", "sets", "deletes", "set_weight", *seconds)
        )

    original_conf = spark.conf.getAll
    first_batch = [make_change(1, 0, 7, 2.0, 5), make_change(2, 0, 8, None, 6)]
    deliver(PageActivity(spark, tmp_path / "job"), first_batch)
    job = deliver(
        PageActivity(spark, tmp_path / "job"),
        [*first_batch, make_change(3, 1, 7, -0.5, -9)],
    )
    assert collect_totals(job.result()) == {7: (2, 0, 1.5, -9, 5), 8: (0, 1, 0, 6, 6)}
    assert collect_totals(job.result(batch_id=0))[7] == (1, 0, 2, 5, 5)
    assert collect_sorted(job.updates(0).select("batch_id", "dst")) == [
        (0, 7),
        (0, 8),
        (1, 7),
    ]
    assert collect_totals(job.updates(1).drop("batch_id")) == {7: (2, 0, 1.5, -9, 5)}
    assert [entry.name for entry in (tmp_path / "job").iterdir()] == ["checkpoint"]
    assert list(tmp_path.glob("job/checkpoint/state/*/*/2.changelog"))
    assert spark.conf.getAll == original_conf


def test_set_matches_first_delete_regardless_of_arrival_order(spark, tmp_path, deliver):
    def run_matching(rows):
        job = deliver(ShortLivedLinks(spark, tmp_path / "job", 3600, 60), rows)
        return (
            collect_by_key(job.result().select("set_id", "delete_id")),
            job.late_count(),
        )

    late_row = make_change(9, 0, 1, None, 1, delay=61)
    future_row = make_change(10, 5, 5, 1.0, 10**8)
    deletes = [make_change(1, 0, 1, None, 3600), make_change(6, 0, 2, None, 50)]
    sets = [
        make_change(2, 0, 1, 1.0, -1e-6),
        make_change(3, 0, 1, 0.0),
        make_change(4, 0, 1, -1.0, 900),
    ]
    sets_tied_with_delete = [
        make_change(5, 0, 2, 1.0, 50),
        make_change(7, 0, 2, 1.0, 50),
    ]
    assert run_matching([*deletes, *sets[:2], late_row, future_row]) == ({3: 1}, 1)
    second_batch = [
        *sets,
        *sets_tied_with_delete,
        late_row,
        make_change(8, 0, 1, None, 20),
    ]
    assert run_matching(second_batch) == ({2: 8, 3: 8, 4: 1, 5: 6}, 1)


def test_hot_link_is_matched_with_linear_work_and_bounded_state(spark, tmp_path):
    rng = random.Random(0)
    input_dir = tmp_path / "inbox"
    schema = SCHEMAS["edge_changes"]
    input_dir.mkdir()

    def run_job(rows):
        pq.write_table(arrow_table(rows, schema), input_dir / f"{uuid4()}.parquet")
        job = ShortLivedLinks(spark, tmp_path / "job", 3600, 60, disorder_seconds=600)
        batch_sizes, process = [], job._matching.process
        job._matching.process = lambda batch, batch_id: (
            batch_sizes.append(batch.count()),
            process(batch, batch_id),
        )
        query = job.catch_up(spark.readStream.schema(schema).parquet(str(input_dir)))
        return job, sum(batch_sizes), query.lastProgress.stateOperators[0].numRowsTotal

    times = sorted(rng.choice([rng.random(), rng.randrange(9000)]) for _ in range(2000))
    feed = [
        make_change(n, 0, 1, rng.choice([1.0, None]), time)
        for n, time in enumerate(times)
    ]
    expected, next_delete_id = {}, None
    for change_id, _, _, op, *_ in reversed(feed):
        if op == "delete":
            next_delete_id = change_id
        elif next_delete_id is not None:
            expected[change_id] = next_delete_id
    next_day_rows = [
        make_change(5000, 2, 3, 1.0, 86_400),
        make_change(5001, 2, 4, None, 86_400),
    ]
    job, joined_rows, state_rows = run_job(feed + next_day_rows)
    assert collect_by_key(job.result().select("set_id", "delete_id")) == expected
    assert joined_rows == len(expected) and state_rows < 10
    with pytest.raises(RuntimeError, match="out of order"):
        run_job([make_change(6000, 0, 1, 1.0)])


def test_unmatchable_changes_are_excluded_from_join_state(spark, tmp_path, deliver):
    make_job = partial(
        ShortLivedLinks, spark, tmp_path / "job", 100, 60, disorder_seconds=600
    )
    unmatched = [
        make_change(100 + n, n, 9, 1.0 if n % 2 else None, 10 * n) for n in range(500)
    ]
    in_window = [
        make_change(1, 0, 1, 1.0),
        make_change(2, 0, 1, 2.0, 50),
        make_change(3, 0, 1, None, 100),
    ]
    out_of_window = [make_change(4, 0, 2, 1.0), make_change(5, 0, 2, None, 100.000001)]
    pending = [
        make_change(6, 0, 3, 1.0, 9301),
        make_change(7, 0, 4, None, 9500),
        make_change(8, 0, 5, 1.0, 10**4),
    ]
    deliver(
        make_job(), [*unmatched, *in_window, in_window[2], *out_of_window, *pending]
    )
    pending_matches = [
        make_change(9, 0, 3, None, 9401),
        make_change(10, 0, 4, 1.0, 9450),
    ]
    pending_matches += [make_change(11, 0, 5, None, 10_100)]
    unrelated = [make_change(12, 0, 6, 1.0, 15_000), make_change(13, 0, 7, 1.0, 20_000)]
    matches = deliver(make_job(), pending_matches + unrelated).result()
    assert collect_by_key(matches.select("set_id", "delete_id")) == {
        1: 3,
        2: 3,
        6: 9,
        8: 11,
        10: 7,
    }
    join_input_ids = pq.read_table(tmp_path / "job/timely")["change_id"].to_pylist()
    assert set(join_input_ids) == {1, 2, 3, 6, 7, 8, 9, 10, 11, 13}
    with pytest.raises(RuntimeError, match="out of order"):
        deliver(make_job(), [make_change(14, 0, 6, None, 15_001)])


def test_disorder_is_unbounded_when_log_timestamp_is_null():
    rows = [make_change(1, 0, 1, 1.0), (*make_change(2, 0, 1, 1.0, 10**6)[:-1], None)]
    assert compute_disorder_seconds(table(rows, SCHEMAS["edge_changes"]), 60) is None


def test_disorder_accounts_for_clock_skew():
    def compute_disorder(*rows):
        return compute_disorder_seconds(table(rows, SCHEMAS["edge_changes"]), 60)

    assert (
        compute_disorder(
            make_change(1, 0, 1, 1.0, delay=-500), make_change(2, 0, 1, 1.0, -2e9, 2e9)
        )
        == 562
    )
    assert (
        compute_disorder(make_change(1, 0, 1, 1.0, -2e9)) is compute_disorder() is None
    )


def test_late_row_merges_two_bursts(spark, tmp_path, deliver):
    def detect_bursts(rows):
        job = deliver(
            LinkBursts(spark, tmp_path / "job", gap_seconds=600, min_sources=2), rows
        )
        seconds = (
            unix_seconds(col) - START_TIME.timestamp()
            for col in ("started_at", "ended_at")
        )
        return collect_sorted(
            job.result().select("dst", *seconds, "changes", "sources")
        )

    burst_rows = [
        make_change(n, n % 2, 7, 1.0, second)
        for n, second in enumerate([0, 10, 1210, 1220])
    ]
    other_dst_rows = [make_change(10, 0, 8, 1.0), make_change(11, 1, 8, 1.0)]
    other_burst = (8, 0, 0, 2, 2)
    assert detect_bursts(burst_rows + other_dst_rows) == [
        (7, 0, 10, 2, 2),
        (7, 1210, 1220, 2, 2),
        other_burst,
    ]
    assert detect_bursts([burst_rows[0], make_change(20, 5, 7, 1.0, 610)]) == [
        (7, 0, 1220, 5, 3),
        other_burst,
    ]


def test_multi_day_burst_does_not_read_unrelated_partitions(spark, tmp_path, deliver):
    make_job = partial(
        LinkBursts, spark, tmp_path / "job", gap_seconds=600, min_sources=3
    )
    five_day_burst = [make_change(n, n % 2, 7, 1.0, 600 * n) for n in range(720)]
    deliver(make_job(), [*five_day_burst, make_change(1000, 0, 7, 1.0, -(10**7))])
    oldest_partition = min(tmp_path.glob("job/sources/day=*"))
    for file in oldest_partition.glob("*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    bursts = deliver(make_job(), [make_change(1001, 9, 7, 1.0, 600 * 720)]).result()
    assert collect_sorted(bursts.select("dst", "changes", "sources")) == [(7, 721, 3)]


def test_deleting_all_links_leaves_dangling_node_with_exact_zero_weight(
    spark, tmp_path, deliver
):
    edges = edge_table([(0, 1, 0.1), (0, 2, 0.2), (2, 0, 1)])
    make_job = partial(LiveOutWeights, spark, tmp_path / "job", edges, spark.range(3))
    job = deliver(
        make_job(),
        [
            make_change(1, 0, 1, None),
            make_change(2, 1, 0, -4.0),
            make_change(3, 1, 99, 1.0),
        ],
    )
    assert collect_by_key(job.result())[0] == (1, 0.2, False, False)
    assert collect_by_key(
        deliver(make_job(), [make_change(4, 0, 2, None)]).result()
    ) == {
        0: (0, 0, True, False),
        1: (1, 4, False, True),
        2: (1, 1, False, False),
    }


def test_single_row_batch_reads_one_partition_despite_hot_source(
    spark, as_if_large, tmp_path, deliver
):
    edges = edge_table(
        [*((n, 0) for n in range(100)), *((11, n) for n in range(1, 3000))]
    )
    make_job = partial(
        LiveOutWeights, spark, tmp_path / "job's", nodes=spark.range(3000)
    )
    deliver(make_job(edges), [make_change(n, n, 1, 2.0) for n in range(20)])
    sources_by_file = {
        file: set(pq.read_table(file)["src"].to_pylist())
        for file in tmp_path.glob("job's/**/source_group=*/*.parquet")
    }
    [target_partition] = {
        file.parent.name for file in sources_by_file if 5 in sources_by_file[file]
    }
    other_files = [
        file for file in sources_by_file if file.parent.name != target_partition
    ]
    assert other_files and list(sources_by_file.values()).count({11}) > 3
    for file in other_files:
        file.write_bytes(b"made unreadable for the test")
    out_weights = collect_by_key(
        deliver(make_job(edge_table([])), [make_change(99, 5, 9, 4.0)]).result()
    )
    assert (out_weights[5], out_weights[11]) == (
        (3, 7, False, False),
        (3000, 3001, False, False),
    )


def test_published_ranks_are_updated_after_each_batch(spark, tmp_path, deliver):
    edges = edge_table([(0, 1), (1, 2)])
    make_job = partial(
        LiveRanks, spark, tmp_path / "job", edges, spark.range(4), max_error=0.01
    )
    batches = [
        ([make_change(2, 1, 2, None, second=9)], [(0, 1)]),
        ([make_change(1, 1, 2, 5.0), make_change(3, 1, 0, 2.0)], [(0, 1), (1, 0)]),
    ]
    for rows, expected_edges in batches:
        ranks = collect_by_key(deliver(make_job(), rows).result())
        assert (
            l1_distance(ranks, SmallGraph(range(4), expected_edges).pagerank()) <= 0.01
        )


def test_changelog_is_plain_parquet_with_idempotent_appends(spark, tmp_path):
    changelog = base.Changelog(
        spark, tmp_path, "id bigint, value double", base.merge_latest_by("id")
    )
    assert collect_by_key(changelog.read()) == {}
    for batch_id in [0, 0, 1, 2, 2]:
        changelog.append(vector_table({batch_id % 2: batch_id}), batch_id)
    assert collect_by_key(changelog.read()) == {0: 2, 1: 1}
    assert pq.read_table(tmp_path).column_names == ["id", "value", "batch_id"]
    with pytest.raises(ValueError, match="checkpoint"):
        changelog.append(vector_table({2: 1}), 0)


@pytest.mark.parametrize(
    "query, side_tables",
    [
        (streams.stream_edge_ingest, ["quarantine"]),
        (streams.stream_edge_upserts, ["quarantine"]),
        (streams.stream_out_weights, []),
        (streams.stream_pagerank, []),
        (streams.stream_daily_inlinks, ["late"]),
        (streams.stream_link_bursts, []),
        (streams.stream_short_lived_links, ["late"]),
    ],
)
def test_resumed_query_matches_uninterrupted_run(
    spark, odd_crawl, tmp_path, monkeypatch, query, side_tables
):
    original_catch_up = base.StreamJob.catch_up
    calls = []

    def interrupt_second_call(job, stream):
        calls.append(type(job))
        if calls.count(type(job)) == 2 and type(job) is calls[0]:
            raise InterruptedError
        return original_catch_up(job, stream)

    def run_query(output_dir):
        result = query(spark, odd_crawl, str(output_dir))
        return [
            result,
            *(spark.read.parquet(str(output_dir / name)) for name in side_tables),
        ]

    monkeypatch.setattr(base.StreamJob, "catch_up", interrupt_second_call)
    with pytest.raises(InterruptedError):
        run_query(tmp_path / "stopped")
    for resumed, uninterrupted in zip(
        run_query(tmp_path / "stopped"), run_query(tmp_path / "unbroken")
    ):
        assert_same_rows(resumed.toArrow(), uninterrupted.toArrow())
    assert calls.count(calls[0]) == 2 + 2 + 3


def test_rejects_replay_of_different_input_into_same_directory(
    spark, odd_crawl, tmp_path
):
    streams.stream_edge_upserts(spark, odd_crawl, str(tmp_path / "job"))
    with pytest.raises(ValueError, match="other rows"):
        streams.stream_edge_upserts(
            spark, write_edge_case_crawl(tmp_path, 1), str(tmp_path / "job")
        )
