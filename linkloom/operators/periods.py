"""Overlap joins and merging of time periods, scaling to millions of periods per key.

A period is a half-open interval specified by two column names, ``(start, end)``: the start is
inclusive and the end is exclusive. A null start or end is unbounded. Rows with a null key and
periods with ``start >= end`` are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from linkloom.operators.temporal import interval_join
from linkloom.plans.ordering import running_totals
from linkloom.plans.scratch import leaves_only_its_result, materialize

Period = tuple[str, str]


@leaves_only_its_result
def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_period: Period,
    right_period: Period,
) -> DataFrame:
    """Join left and right rows that have equal keys and overlapping periods.

    If two periods overlap, one starts within the other. Joining each side's starts to the other
    side's periods therefore finds every pair once, at a cost proportional to input and output size.
    """
    columns = [*left.columns, *(name for name in right.columns if name not in keys)]
    left = _with_bounds(left, keys, left_period, "_left")
    right = _with_bounds(right, keys, right_period, "_right")
    left_starts = interval_join(
        left, right, keys, "_left_start", "_right_start", "_right_end"
    )
    right_starts = interval_join(
        right, left, keys, "_right_start", "_left_start", "_left_end"
    )
    return left_starts.unionByName(
        right_starts.filter("_left_start < _right_start")
    ).select(columns)


@leaves_only_its_result
def merge_periods(rows: DataFrame, keys: Sequence[str], period: Period) -> DataFrame:
    """Merge each key's periods into maximal contiguous intervals, keeping the column names.

    ``periods`` counts the input periods in each interval, including duplicates, and ``peak`` is the
    maximum number active at once. Adjacent periods are merged but do not increase the peak.
    """
    start, end = map(col, period)
    boundaries = (
        struct(
            is_open_end.alias("_never"), time.alias("_time"), lit(delta).alias("_step")
        )
        for is_open_end, time, delta in (
            (lit(False), start, 1),
            (end.isNull(), end, -1),
        )
    )
    order = ["_never", "_time"]
    events = (
        _filter_valid_periods(rows, keys, period)
        .select(*keys, inline(array(*boundaries)))
        .groupBy(*keys, *order)
        .agg(
            F.sum("_step").alias("_change"), count_if(col("_step") > 0).alias("_begun")
        )
    )
    active_counts = materialize(
        running_totals(materialize(events), order, {"_held": "_change"}, keys)
    )
    is_start = col("_held") == col("_change")
    is_end = col("_held") == 0
    numbered = running_totals(
        active_counts, order, {"_stretch": is_start.cast("int")}, keys
    )
    merged = numbered.groupBy(*keys, "_stretch").agg(
        F.max(when(is_start, col("_time"))).alias(period[0]),
        F.max(when(is_end, col("_time"))).alias(period[1]),
        F.sum("_begun").alias("periods"),
        F.max("_held").alias("peak"),
    )
    return merged.drop("_stretch")


def _filter_valid_periods(
    rows: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    start, end = map(col, period)
    return rows.dropna(subset=list(keys)).filter(coalesce(start < end, lit(True)))


def _with_bounds(
    rows: DataFrame, keys: Sequence[str], period: Period, prefix: str
) -> DataFrame:
    """Add the period bounds as structs, so that an unbounded start is non-null and sorts first."""
    start, end = (struct(col(name).alias("time")) for name in period)
    bounds = {
        f"{prefix}_start": start,
        f"{prefix}_end": when(col(period[1]).isNotNull(), end),
    }
    return materialize(_filter_valid_periods(rows, keys, period).withColumns(bounds))
