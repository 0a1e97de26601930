"""Test temporal joins and windows against brute-force results, using data skewed to one hot key."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import (
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from linkloom.operators import temporal
from linkloom.operators.periods import merge_periods, overlap_join
from linkloom.operators.temporal import (
    as_of_join,
    interval_join,
    nearest_join,
    trailing_counts,
)
from tests.support import collect_by_key, collect_sorted, table

POINTS = "n int, key int, at int"
INTERVALS = "key int, since int, until int, label int"


def make_points_and_intervals(seed: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)

    def random_key():
        return rng.choice([1, 1, 1, 1, None, rng.randrange(2, 30)])

    def random_time():
        return rng.choice([None, 20, 20, *rng.choices(range(60), k=9)])

    points = [(n % 190, random_key(), random_time()) for n in range(200)]
    intervals = [(random_key(), random_time(), random_time(), n) for n in range(60)]
    return points + points[:5], intervals + intervals[:5]


def sort_nulls_last(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def or_earliest(time):
    return -math.inf if time is None else time


def is_in_interval(point: tuple, interval: tuple, *, ends: bool = True) -> bool:
    (_, key, at), (interval_key, since, until, _) = point, interval
    until = math.inf if until is None or not ends else until
    return (
        None not in (key, at)
        and key == interval_key
        and or_earliest(since) <= at < until
    )


@pytest.mark.parametrize(
    "until, is_large", [(None, True), ("until", True), ("until", False)]
)
def test_as_of_join_matches_latest_row_at_event_time(request, until, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    points, intervals = make_points_and_intervals(0)
    expected = []
    for point in points:
        candidates = [
            interval
            for interval in intervals
            if is_in_interval(point, interval, ends=False)
        ]
        latest = max(
            candidates, key=lambda interval: [*map(or_earliest, interval)], default=None
        )
        is_valid = latest and is_in_interval(point, latest, ends=bool(until))
        expected.append((*point, *(latest[1:] if is_valid else [None] * 3)))
    input_dfs = table(points, POINTS), table(intervals, INTERVALS)
    joined = as_of_join(*input_dfs, ["key"], "at", "since", until)
    assert collect_sorted(joined) == sort_nulls_last(expected)
    if is_large:
        hot_key_df = joined.withColumn("part", spark_partition_id()).filter("key = 1")
        assert (
            max(collect_by_key(hot_key_df.groupBy("part").count()).values())
            < 0.6 * hot_key_df.count()
        )


def test_interval_join_matches_all_containing_intervals(as_if_large, monkeypatch):
    monkeypatch.setattr(temporal, "_POINTS_PER_BIN", 4)
    monkeypatch.setattr(temporal, "_BINS_AT_ONCE", 3)
    points, intervals = make_points_and_intervals(1)
    input_dfs = table(points, POINTS), table(intervals, INTERVALS)
    expected = [
        (*point, *i[1:])
        for point in points
        for i in intervals
        if is_in_interval(point, i)
    ]
    assert collect_sorted(
        interval_join(*input_dfs, ["key"], "at", "since", "until")
    ) == sort_nulls_last(expected)


@pytest.mark.parametrize(
    "direction, limit", [("nearest", 4), ("forward", None), ("backward", 0)]
)
def test_nearest_join_matches_closest_row_within_limit(as_if_large, direction, limit):
    points, intervals = make_points_and_intervals(3)
    tolerance = math.inf if limit is None else limit
    expected = []
    lookback, lookahead = (
        0 if direction == side else tolerance for side in ("forward", "backward")
    )
    for n, key, at in points:
        candidates = [
            (abs(since - at), since, -label)
            for interval_key, since, _, label in intervals
            if None not in (key, at, since)
            and key == interval_key
            and -lookback <= since - at <= lookahead
        ]
        expected.append(
            (
                n,
                key,
                at,
                *(
                    (min(candidates)[1], -min(candidates)[2])
                    if candidates
                    else (None, None)
                ),
            )
        )
    events = table(points, POINTS).withColumn("at", timestamp_seconds("at"))
    history = table(intervals, INTERVALS).withColumn(
        "since", timestamp_seconds("since")
    )
    joined = nearest_join(
        events, history.drop("until"), ["key"], "at", "since", direction, limit
    )
    actual = joined.withColumns({name: unix_seconds(name) for name in ("at", "since")})
    assert collect_sorted(actual) == sort_nulls_last(expected)


@pytest.mark.parametrize("direction, limit", [("sideways", 1), ("nearest", -1)])
def test_nearest_join_rejects_invalid_parameters(direction, limit):
    with pytest.raises(ValueError, match="must"):
        nearest_join(
            table([], POINTS), table([], INTERVALS), [], "at", "since", direction, limit
        )


def instants(interval: tuple) -> set[tuple]:
    """Return the (key, time) pairs in an interval. Only unbounded intervals include -1 or 60."""
    return {
        (interval[0], at)
        for at in range(-1, 61)
        if is_in_interval((0, interval[0], at), interval)
    }


def test_overlap_join_emits_each_overlapping_pair_once(as_if_large):
    left, right = (
        make_points_and_intervals(seed)[1] + [(1, None, None, -1)] for seed in (4, 5)
    )
    input_dfs = table(left, INTERVALS), table(
        right, "key int, start int, stop int, tag int"
    )
    joined = overlap_join(*input_dfs, ["key"], ("since", "until"), ("start", "stop"))
    expected = [(*a, *b[1:]) for a in left for b in right if instants(a) & instants(b)]
    assert collect_sorted(joined) == sort_nulls_last(expected)


def test_merges_overlapping_and_adjacent_periods(as_if_large):
    starts = random.Random(6).choices(range(58), k=40)
    intervals = make_points_and_intervals(6)[1] + [
        (0, at, at + 1 + at % 2, 0) for at in starts
    ]
    coverages = list(map(instants, intervals))
    expected = []
    for key in {interval[0] for interval in intervals}:
        concurrency = {
            at: sum((key, at) in coverage for coverage in coverages)
            for at in range(-1, 61)
        }
        for run in (
            list(run)
            for is_covered, run in groupby(concurrency, lambda at: concurrency[at] > 0)
            if is_covered
        ):
            bounds = (None if at in (-1, 61) else at for at in (run[0], run[-1] + 1))
            count = sum(
                any((key, at) in coverage for at in run) for coverage in coverages
            )
            expected.append((key, *bounds, count, max(map(concurrency.get, run))))
    merged = merge_periods(table(intervals, INTERVALS), ["key"], ("since", "until"))
    assert (
        collect_sorted(merged) == sort_nulls_last(expected)
        and sum(row[0] == 0 for row in expected) > 5
    )


def test_joins_handle_empty_input_and_reject_column_collisions():
    point_df = table([(0, 1, 2)], POINTS)
    empty_df = table([], INTERVALS)
    assert collect_sorted(as_of_join(point_df, empty_df, ["key"], "at", "since")) == [
        (0, 1, 2, *[None] * 3)
    ]
    assert (
        collect_sorted(
            interval_join(point_df, empty_df, ["key"], "at", "since", "until")
        )
        == []
    )
    with pytest.raises(ValueError, match="rename"):
        as_of_join(point_df, point_df, ["key"], "at", "at")


def test_trailing_counts_with_ties_at_window_boundaries(as_if_large):
    rng = random.Random(2)
    events = [
        (key, at, rng.choice([0, 0, 0, None, n % 9]), str(n % 2))
        for n, key, at in make_points_and_intervals(2)[0]
    ]
    expected = set()
    for key, at, *_ in (event for event in events if None not in event[:2]):
        in_window = [
            e for e in events if e[0] == key and at - 10 < or_earliest(e[1]) <= at
        ]
        distinct_values = (
            {event[column] for event in in_window} - {None} for column in (2, 3)
        )
        expected.add((key, at, len(in_window), *map(len, distinct_values)))
    events_df = table(events, "key int, at int, a int, b string")
    events_df = events_df.withColumn("at", timestamp_seconds("at"))
    counts = trailing_counts(events_df, ["key"], "at", 10, {"as": "a", "bs": "b"})
    assert collect_sorted(counts.withColumn("at", unix_seconds("at"))) == sorted(
        expected
    )


def test_hot_key_does_not_cause_quadratic_work(spark):
    # Comparing all pairs or recomputing each window frame would take ten billion operations here.
    count, key = 150_000, lit(7).alias("key")
    events = spark.range(count).select(key, timestamp_seconds("id").alias("at"), "id")
    counts = trailing_counts(events, ["key"], "at", 100_000)
    assert counts.filter("count = least(unix_seconds(at) + 1, 100000)").count() == count
    history = events.selectExpr("key", "at AS since", "id AS version")
    joined = as_of_join(events, history, ["key"], "at", "since")
    assert joined.filter("id = version").count() == count
