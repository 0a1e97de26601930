"""Temporal joins and windows that scale linearly on skewed keys.

Spark evaluates a join on a key and a time condition by comparing all pairs of rows for that key,
and recomputes a sliding frame's sum for every row, both in one task per key. These operators instead
forward-fill values or compute running totals along a timeline. Hot keys are range-partitioned by time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    timestamp_micros,
    try_add,
    unix_micros,
    when,
)

from linkloom.functions.numeric import MICROS_PER_SECOND
from linkloom.plans.ordering import running_totals, forward_fill, with_next
from linkloom.plans.scratch import Scratch, leaves_only_its_result, materialize
from linkloom.plans.skew import lookup_join
from linkloom.validation import require_at_least_one

_POINTS_PER_BIN = 32
# Explode an interval's bins in batches of this size, so that array sizes do not scale with the input.
_BINS_AT_ONCE = 4096
# The sides of an event to search for each direction, in tie-break order.
_SIDES = {
    "backward": ["_earlier"],
    "forward": ["_later"],
    "nearest": ["_earlier", "_later"],
}


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    until: str | None = None,
) -> DataFrame:
    """Left join each event to the latest ``history`` row for its key with ``since <= at``.

    The added columns are null if there is no such row, or if its ``until`` is not after ``at``. A
    null ``since`` or ``until`` is unbounded. Ties on ``since`` resolve to the greatest row. All
    events are preserved, and those with a null key or time never match.
    """
    added_cols = _added_columns(events, history, keys)
    history_rows = history.dropna(subset=list(keys)).select(
        *keys, col(since).alias("_time"), struct(*added_cols).alias("_known")
    )
    event_rows = events.select(
        *keys, col(at).alias("_time"), _non_key_struct(events, keys).alias("_event")
    )
    timeline = history_rows.unionByName(event_rows, allowMissingColumns=True)
    timeline = materialize(timeline.withColumn("_asks", col("_event").isNotNull()))
    filled = forward_fill(
        timeline, ["_time", "_asks", "_known"], keys, "_known"
    ).filter("_asks")
    is_valid = col("_time").isNotNull()
    if until is not None:
        is_valid &= coalesce(col("_known")[until] > col("_time"), lit(True))
    values = (when(is_valid, col("_known")[name]).alias(name) for name in added_cols)
    return filled.select(*keys, "_event.*", *values).select(
        *events.columns, *added_cols
    )


@leaves_only_its_result
def nearest_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    happened: str,
    direction: str = "nearest",
    max_seconds: int | None = None,
) -> DataFrame:
    """Left join each event to the ``history`` row for its key that is nearest in time.

    ``at`` and ``happened`` are timestamp columns. ``direction`` is ``backward``, ``forward`` or
    ``nearest``, and always includes exact matches. The added columns are null if no row is within
    ``max_seconds``. Ties on distance resolve to the earlier row, and ties on time to the greatest
    row. All events are preserved, and rows on either side with a null key or time never match.
    """
    if direction not in _SIDES:
        raise ValueError(f"direction must be one of {list(_SIDES)}, got {direction!r}")
    if max_seconds is not None and not max_seconds >= 0:
        raise ValueError(f"max_seconds must not be negative, got {max_seconds}")
    added_cols = _added_columns(events, history, keys)
    joined = events
    candidates = []
    for priority, side in enumerate(_SIDES[direction]):
        event_time = unix_micros(at)
        history_time = unix_micros(happened)
        if side == "_later":
            event_time = bitwise_not(event_time)
            history_time = bitwise_not(history_time)
        history_rows = history.select(
            *keys, history_time.alias("_then"), struct(*added_cols).alias(side)
        )
        event_rows = joined.withColumn("_now", event_time)
        history_rows = history_rows.dropna(subset="_then")
        joined = as_of_join(event_rows, history_rows, keys, "_now", "_then")
        gap = col("_now").cast("decimal(20)") - col("_then")
        joined = joined.withColumn(f"{side}_by", gap).drop("_then")
        gap = col(f"{side}_by")
        in_tolerance = (
            gap.isNotNull()
            if max_seconds is None
            else gap <= max_seconds * MICROS_PER_SECOND
        )
        match_fields = (
            gap.alias("gap"),
            lit(priority).alias("preference"),
            col(side).alias("row"),
        )
        candidates.append(when(in_tolerance, struct(*match_fields)))
    closest = array_min(array(*candidates))["row"]
    return joined.select(
        *events.columns, *(closest[name].alias(name) for name in added_cols)
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Inner join points to intervals on ``keys`` and ``start <= at < end``.

    Intervals may overlap, and a null ``start`` or ``end`` is unbounded. Rows with a null key and
    points with a null time never match.

    Each key's points are grouped into small equal-frequency bins, and each interval is joined to the
    bins it covers. The cost is proportional to the input and output size for any time distribution.
    """
    added_cols = _added_columns(points, intervals, keys)
    with Scratch(points.sparkSession) as scratch:
        spans = intervals.dropna(subset=list(keys))
        spans = scratch.table(
            "spans", spans.withColumn("_span", monotonically_increasing_id())
        )
        endpoints = (
            struct(
                is_unbounded.alias("_never"),
                col(time).alias("_time"),
                lit(time).alias("_end"),
            )
            for time, is_unbounded in ((start, lit(False)), (end, col(end).isNull()))
        )
        point_rows = points.dropna(subset=[*keys, at]).select(
            *keys,
            lit(False).alias("_never"),
            col(at).alias("_time"),
            _non_key_struct(points, keys).alias("_point"),
        )
        timeline = point_rows.unionByName(
            spans.select(*keys, "_span", inline(array(*endpoints))), True
        )
        timeline = scratch.table(
            "line", timeline.withColumn("_is_point", expr("int(_span IS NULL)"))
        )
        order_cols = ["_never", "_time", "_is_point"]
        timeline = scratch.table(
            "line", running_totals(timeline, order_cols, {"_passed": "_is_point"}, keys)
        )

        def count_points_before(time: str) -> Column:
            return F.max(when(col("_end") == time, col("_passed")))

        ranges = timeline.filter("_is_point = 0").groupBy("_span")
        ranges = ranges.agg(
            (count_points_before(start) + 1).alias("_first"),
            count_points_before(end).alias("_last"),
        )
        spans = scratch.table(
            "spans", spans.join(ranges.filter("_first <= _last"), "_span")
        )
        binned_points = timeline.filter("_is_point = 1").selectExpr(
            *keys, f"_passed div {_POINTS_PER_BIN} AS _bin", "_passed", "_point"
        )
        pairs = lookup_join(_explode_into_bins(spans), binned_points, [*keys, "_bin"])
        pairs = pairs.filter("_passed BETWEEN _first AND _last").select(
            *keys, "_point.*", *added_cols
        )
        return materialize(pairs.select(*points.columns, *added_cols))


def trailing_counts(
    events: DataFrame,
    by: Sequence[str],
    time: str,
    seconds: int,
    distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the event ``count`` over a trailing window for each group and distinct ``time``.

    The window is ``(time - seconds, time]``. ``distinct`` maps additional output names to columns
    whose distinct non-null values are counted over the same window. Events with a null in ``by`` or
    ``time`` are ignored.

    Each event adds +1 to a running total on entering the window and -1 on leaving it. For a distinct
    count, the -1 is applied early if the value recurs, since the newer event is counted instead.
    """
    require_at_least_one(seconds=seconds)
    distinct, event_time = distinct or {}, col("_micros")
    count_names = ["count", *distinct]
    expiry = try_add(event_time, lit(seconds * MICROS_PER_SECOND))

    def to_deltas(rows: DataFrame, name: str, until: Column) -> DataFrame:
        def build_delta(timestamp: Column, delta: int) -> Column:
            delta_cols = (
                lit(delta * (other == name)).alias(f"_{other}") for other in count_names
            )
            return struct(
                timestamp.alias("_micros"),
                lit(delta > 0).alias("_is_event"),
                *delta_cols,
            )

        return rows.select(
            *by, inline(array(build_delta(event_time, 1), build_delta(until, -1)))
        )

    with Scratch(events.sparkSession) as scratch:
        values = (col(column).alias(f"_{name}") for name, column in distinct.items())
        event_rows = events.select(*by, unix_micros(time).alias("_micros"), *values)
        event_rows = scratch.table("events", event_rows.dropna(subset=[*by, "_micros"]))
        deltas = to_deltas(event_rows, "count", expiry)
        for name in distinct:
            rows_with_next = with_next(
                event_rows.dropna(subset=f"_{name}"), ["_micros"], [*by, f"_{name}"]
            )
            deltas = deltas.union(
                to_deltas(rows_with_next, name, least(expiry, "next._micros"))
            )
        sums = (F.sum(f"_{name}").alias(f"_{name}") for name in count_names)
        net_deltas = deltas.dropna(subset="_micros").groupBy(*by, "_micros")
        net_deltas = materialize(
            net_deltas.agg(bool_or("_is_event").alias("_is_event"), *sums)
        )
    totals = running_totals(
        net_deltas, ["_micros"], {name: f"_{name}" for name in count_names}, by
    )
    return totals.filter("_is_event").select(
        *by, timestamp_micros(event_time).alias(time), *count_names
    )


def _added_columns(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[str]:
    added_cols = [name for name in right.columns if name not in keys]
    if duplicate_cols := sorted(set(added_cols) & set(left.columns)):
        raise ValueError(
            f"both sides have the columns {duplicate_cols}; rename them on one side"
        )
    return added_cols


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in keys))


def _explode_into_bins(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``_bin`` covering its points ``_first`` to ``_last``."""
    first_bin, last_bin = (
        f"{bound} div {_POINTS_PER_BIN}" for bound in ("_first", "_last")
    )
    batches = spans.selectExpr(
        "*", f"explode(sequence({first_bin}, {last_bin}, {_BINS_AT_ONCE})) AS _from"
    )
    bin_expr = f"explode(sequence(_from, least(_from + {_BINS_AT_ONCE - 1}, {last_bin}))) AS _bin"
    return batches.selectExpr("*", bin_expr).drop("_from")
