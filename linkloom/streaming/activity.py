"""Link activity per destination, from a change stream with duplicate and late-arriving rows.

Spark's state store tracks each ``change_id`` and holds the running counts. There is no
watermark, so rows are counted and duplicates are dropped no matter how late they arrive.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from linkloom.functions.numeric import MICROS_PER_SECOND, floor_div, utc_date
from linkloom.operators.changes import is_late, get_valid_changes
from linkloom.plans.scratch import Scratch
from linkloom.plans.skew import lookup_join
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.base import StreamJob, TableJob, merge_latest_by
from linkloom.validation import require_at_least_one

_ACTIVITY_SCHEMA = "sets bigint, deletes bigint, set_weight double"


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes, deduplicated by ``change_id``."""
    return get_valid_changes(changes).dropDuplicates(["change_id"])


def _build_activity_aggregates() -> list[Column]:
    is_set = col("op") == "set"
    return [
        count_if(is_set).alias("sets"),
        count_if(~is_set).alias("deletes"),
        F.sum(when(is_set, col("weight")).otherwise(0.0)).alias("set_weight"),
    ]


class PageActivity(StreamJob):
    """Maintains running totals of the changes to each page's in-links.

    The totals exist only in the state store, which ``result`` reads from the checkpoint. A batch
    only updates the affected keys, and a read scans one row per page, however long the job has run.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        time_bounds = F.min("changed_at"), F.max("changed_at")
        return (
            deduplicate_changes(stream)
            .groupBy("dst")
            .agg(*_build_activity_aggregates(), *time_bounds)
        )

    def result(self, batch_id: int | None = None) -> DataFrame:
        """Return ``(dst, sets, deletes, set_weight, first_at, last_at)`` as of a batch.

        Defaults to the latest batch. Spark retains state for the last
        ``spark.sql.streaming.minBatchesToRetain`` batches.
        """
        options = {} if batch_id is None else {"batchId": batch_id}
        return self._state(**options).select("key.dst", "value.*")

    def updates(self, start_batch_id: int) -> DataFrame:
        """Return the ``batch_id`` and new totals of each page updated from ``start_batch_id`` on.

        This reads only the state change feed, so a copy of the totals can be updated incrementally
        without scanning all pages. The start batch must have run and must still be retained.
        """
        change_feed = self._state(
            readChangeFeed=True, changeStartBatchId=start_batch_id
        )
        return change_feed.select("batch_id", "key.dst", "value.*")

    def _state(self, **options) -> DataFrame:
        operators = self.spark.read.load(self.checkpoint, "state-metadata")
        agg_operator = operators.filter("operatorName = 'stateStoreSave'").first()
        reader = self.spark.read.options(operatorId=agg_operator.operatorId, **options)
        # The state value has one field per aggregate, in declaration order.
        value_schema = StructType.fromDDL(
            f"{_ACTIVITY_SCHEMA}, first_at timestamp, last_at timestamp"
        )
        state = reader.load(self.checkpoint, "statestore")
        return state.withColumn("value", col("value").cast(value_schema))


class DailyInlinks(TableJob):
    """Counts the links set and deleted per destination and UTC day.

    Changes logged more than ``late_after_seconds`` after their event time are routed to the
    ``late`` table instead.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after_seconds: int):
        super().__init__(spark, folder)
        self._is_late = is_late(late_after_seconds)
        counts_schema = f"change_day date, dst bigint, {_ACTIVITY_SCHEMA}"
        self.counts = self.table(
            "counts", counts_schema, merge_latest_by("change_day", "dst")
        )
        self.late = self.table(
            "late", SCHEMAS["edge_changes"], merge_latest_by("change_id")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        on_time_df, late_df = (
            deduplicate_changes(stream.filter(cond))
            for cond in (~self._is_late, self._is_late)
        )
        counts = on_time_df.groupBy(
            utc_date("changed_at").alias("change_day"), "dst"
        ).agg(*_build_activity_aggregates())
        return counts.unionByName(late_df, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.late.append(batch.filter("change_id IS NOT NULL"), batch_id)
        self.counts.append(batch.filter("change_id IS NULL"), batch_id)

    def result(self) -> DataFrame:
        """Return the daily counts as ``(change_day, dst, sets, deletes, set_weight)``."""
        return self.counts.read()


class LinkBursts(TableJob):
    """Detects bursts of new links to one page from many sources, with no gap over ``gap_seconds``.

    Spark's session windows require a watermark, which would drop late rows, and sort all of a
    destination's rows in one task. This job instead pre-aggregates each source's rows into time
    slots one gap wide, so a burst boundary never falls within a slot. Each batch then recomputes
    only the bursts it updated, and reads only the day partitions that those span.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int, min_sources: int
    ):
        super().__init__(spark, folder)
        require_at_least_one(gap_seconds=gap_seconds, min_sources=min_sources)
        self._gap = gap_seconds * MICROS_PER_SECOND
        self._slots_per_day = max(1, 86_400 // gap_seconds)
        self._min_sources = min_sources
        base_schema = "dst bigint, slot bigint, day bigint, started_at timestamp, ended_at timestamp"
        source_schema = f"{base_schema}, changes bigint, src bigint, updated_in bigint"
        self._sources = self.table(
            "sources", source_schema, merge_latest_by("dst", "slot", "src"), "day"
        )
        burst_schema = f"{base_schema}, changes bigint, sources bigint, live boolean"
        self._bursts = self.table(
            "bursts", burst_schema, merge_latest_by("dst", "slot"), "day"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        links = deduplicate_changes(stream.filter("op = 'set' AND weight > 0"))
        slot = floor_div(unix_micros("changed_at"), self._gap).alias("slot")
        return links.groupBy("dst", slot, "src").agg(
            F.min("changed_at").alias("started_at"),
            F.max("changed_at").alias("ended_at"),
            count("*").alias("changes"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._sources.append(
            self._dated(batch).withColumn("updated_in", lit(batch_id)), batch_id
        )
        with Scratch(self.spark) as scratch:
            pages = scratch.table("pages", batch.select("dst").distinct())
            days, missing_days, radius = set(), self._days_around(batch), 0
            while missing_days:
                days |= {
                    day + offset
                    for day in missing_days
                    for offset in range(-radius, radius + 1)
                }
                day_filter = col("day").isin(sorted(days))
                sources = scratch.table(
                    "sources", self._sources.read(day_filter, matching=pages)
                )
                affected_slots = scratch.table(
                    "grown", self._slots_of_grown_bursts(sources, batch_id)
                )
                missing_days, radius = (
                    self._days_around(affected_slots) - days,
                    2 * radius + 1,
                )
            if days:
                bursts = scratch.table(
                    "bursts", self._count_sources(sources, affected_slots)
                )
                # A late row may merge bursts or move a burst's start, so tombstone the stale rows.
                existing_bursts = self._bursts.read(
                    day_filter, matching=affected_slots.select("dst", "slot")
                )
                stale_bursts = existing_bursts.filter("live").join(
                    bursts, ["dst", "slot"], "left_anti"
                )
                tombstones = stale_bursts.withColumn("live", lit(False))
                self._bursts.append(bursts.unionByName(tombstones), batch_id)

    def result(self) -> DataFrame:
        """Return ``(dst, started_at, ended_at, changes, sources)``, including ongoing bursts."""
        return self._bursts.read().filter("live").drop("slot", "day", "live")

    def _dated(self, slots: DataFrame) -> DataFrame:
        return slots.withColumn("day", floor_div("slot", self._slots_per_day))

    def _days_around(self, slots: DataFrame) -> set[int]:
        """Collect the days of the given and adjacent slots; the date range bounds the result size."""
        neighbors = self._dated(
            slots.selectExpr("explode(sequence(slot - 1, slot + 1)) AS slot")
        )
        return {day for (day,) in neighbors.select("day").distinct().collect()}

    def _slots_of_grown_bursts(self, sources: DataFrame, batch_id: int) -> DataFrame:
        """Return ``(dst, slot, first_slot)`` for each slot of every burst updated by the batch."""
        slot_window = Window.partitionBy("dst").orderBy("slot")
        gap_micros = unix_micros("first_at") - unix_micros(
            lag("last_at").over(slot_window)
        )
        start_slot = when(gap_micros <= self._gap, None).otherwise(col("slot"))
        last_updated_batch = F.max("updated_in").over(
            Window.partitionBy("dst", "first_slot")
        )
        slots = sources.groupBy("dst", "slot").agg(
            F.min("started_at").alias("first_at"),
            F.max("ended_at").alias("last_at"),
            F.max("updated_in").alias("updated_in"),
        )
        return (
            slots.withColumn("first_slot", F.max(start_slot).over(slot_window))
            .withColumn("grown_in", last_updated_batch)
            .filter(col("grown_in") == batch_id)
            .select("dst", "slot", "first_slot")
        )

    def _count_sources(self, sources: DataFrame, slots: DataFrame) -> DataFrame:
        """Return bursts with at least ``min_sources`` distinct sources, keyed by their first slot."""
        by_burst = lookup_join(sources, slots, ["dst", "slot"]).groupBy(
            "dst", "first_slot"
        )
        bursts = by_burst.agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("changes").alias("changes"),
            count_distinct("src").alias("sources"),
            lit(True).alias("live"),
        )
        qualifying_bursts = bursts.filter(col("sources") >= self._min_sources)
        return self._dated(qualifying_bursts.withColumnRenamed("first_slot", "slot"))
