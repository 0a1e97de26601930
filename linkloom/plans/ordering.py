"""Order-dependent columns without sorting a whole table, or a hot group, in one task.

Data too large for a single window is range-partitioned by the sort order. Window functions run
within each range, and at most one row per range carries a value across range boundaries. The
number of ranges follows the number of partitions, which bounds the size of those broadcasts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from linkloom.functions.numeric import ColumnOrName, or_zero
from linkloom.plans.scratch import materialize
from linkloom.plans.skew import HotKeys

RANGE_COLUMN = "_range"


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every input partition before the shuffle, so a hot group arrives already reduced.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum of each named amount, per ``within`` group.

    The ``within`` columns and the amounts must not be null.
    """
    return _sum_ranges(
        *_split_groups_into_ranges(df, within, order_by), order_by, amounts, within
    ).drop(RANGE_COLUMN)


def totals_over_ranges(
    ranged_df: DataFrame,
    order_by: Sequence[str],
    amounts: Mapping[str, ColumnOrName],
    within: Sequence[str],
    backward: bool = False,
) -> DataFrame:
    """Compute ``running_totals`` in either direction, reusing the output of ``assign_ranges``."""
    order_by = [*map(desc, order_by)] if backward else order_by
    return _sum_ranges(ranged_df, ranged_df, order_by, amounts, within, backward)


def with_next(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Add ``next``: the ``order_by`` columns of the group's next row, or null for its last row.

    The ``within`` columns must not be null.
    """
    full_df, ranged_df = _split_groups_into_ranges(df, within, order_by)
    partition_keys = [RANGE_COLUMN, *within]
    next_row = lead(struct(*order_by)).over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    if ranged_df is not None:
        next_range_head = lead("head").over(
            Window.partitionBy(*within).orderBy(RANGE_COLUMN)
        )
        boundaries_df = (
            ranged_df.groupBy(*partition_keys)
            .agg(F.min(struct(*order_by)).alias("head"))
            .select(*partition_keys, next_range_head.alias("_after"))
            .filter(col("_after").isNotNull())
        )
        full_df = full_df.join(broadcast(boundaries_df), partition_keys, "left")
        next_row = coalesce(next_row, "_after")
    return full_df.select(*df.columns, next_row.alias("next"))


def forward_fill(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str], column: str
) -> DataFrame:
    """Replace nulls in ``column`` with the last preceding non-null value in the ``within`` group.

    Rows with a non-null value must have no nulls in the ``within`` columns.
    """
    full_df, ranged_df = _split_groups_into_ranges(df, within, order_by)
    partition_keys = [RANGE_COLUMN, *within]
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_value = last(column, ignorenulls=True).over(running_window)
    if ranged_df is not None:
        range_window = Window.partitionBy(*within).orderBy(RANGE_COLUMN)
        previous_tail = last("tail", True).over(
            range_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        boundaries_df = (
            ranged_df.groupBy(*partition_keys)
            .agg(
                max_by(column, when(col(column).isNotNull(), struct(*order_by))).alias(
                    "tail"
                )
            )
            .select(*partition_keys, previous_tail.alias("_before"))
            .filter(col("_before").isNotNull())
        )
        full_df = full_df.join(broadcast(boundaries_df), partition_keys, "left")
        last_value = coalesce(last_value, "_before")
    return full_df.withColumn(column, last_value).select(*df.columns)


def assign_ranges(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_ranges: int = 0
) -> DataFrame:
    """Range-partition by ``order_by`` and record each row's range number in ``RANGE_COLUMN``.

    By default, adaptive execution sizes the ranges. Boundaries are sampled, so materialize the
    result to ensure that every consumer sees the same ones.
    """
    # Break ties by source partition id, so that a run of equal rows can also be split.
    tagged_df = df.withColumn(RANGE_COLUMN, spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        *([num_ranges] if num_ranges else []), *order_by, RANGE_COLUMN
    )
    return partitioned_df.withColumn(RANGE_COLUMN, spark_partition_id())


def _sum_ranges(
    full_df: DataFrame,
    ranged_df: DataFrame | None,
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
    within: Sequence[str],
    backward: bool = False,
) -> DataFrame:
    columns = full_df.columns
    partition_keys = [RANGE_COLUMN, *within]
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    if ranged_df is not None:
        # Without groups, this is a single small window with one row per range. A constant key
        # suppresses Spark's warning about moving all data to a single partition.
        range_window = Window.partitionBy(*within or [col(RANGE_COLUMN) * 0])
        range_window = range_window.orderBy(
            desc(RANGE_COLUMN) if backward else RANGE_COLUMN
        )
        preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
        offsets = struct(
            *(F.sum(name).over(preceding_ranges).alias(name) for name in amounts)
        )
        offsets_df = (
            ranged_df.groupBy(*partition_keys)
            .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
            .select(
                *partition_keys,
                when(count("*").over(preceding_ranges) > 0, offsets).alias("_before"),
            )
            .filter(col("_before").isNotNull())
        )
        full_df = full_df.join(broadcast(offsets_df), partition_keys, "left")
        totals = {
            name: total + or_zero(f"_before.{name}") for name, total in totals.items()
        }
    return full_df.select(
        *columns, *(total.alias(name) for name, total in totals.items())
    )


def _split_groups_into_ranges(
    df: DataFrame, within: Sequence[str], order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame | None]:
    """Return all rows with a range number, and the range-partitioned subset (None if no split)."""
    if not within:
        ranged_df = materialize(assign_ranges(df, order_by))
        return ranged_df, ranged_df
    hot_keys = HotKeys.find(df, within)
    unsplit_df = df.withColumn(RANGE_COLUMN, lit(0))
    if not hot_keys:
        return unsplit_df, None
    is_hot = hot_keys.shards() > 1
    ranged_df = materialize(assign_ranges(df.filter(is_hot), [*within, *order_by]))
    return unsplit_df.filter(~is_hot).unionByName(ranged_df), ranged_df
