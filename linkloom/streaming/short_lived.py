"""Detect links that are deleted soon after they are set, using a stream-stream interval join.

Joining on link key and time range alone would match every set of a frequently changing link with
every delete. To avoid this, the first query gives each delete a lookback bound: the link's previous
delete in the same batch. The second query joins on time buckets about as wide as that lookback.
Each set then matches at most one delete per batch, and a hot link is spread across buckets.

The join keeps every input row in state, which dominates its cost. If the feed's out-of-orderness is
bounded, only changes near either end of a batch's time range can match those in another batch. Of
the remaining changes, the first query emits only the sets and deletes that match within the batch.
"""

import json
import logging
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    nvl,
    sequence,
    struct,
    transform,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.numeric import MICROS_PER_SECOND, floor_div, order_key
from linkloom.operators.changes import is_late, get_valid_changes
from linkloom.plans.ordering import forward_fill, with_next
from linkloom.plans.scratch import Scratch
from linkloom.sources.files import Folder
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.activity import deduplicate_changes
from linkloom.streaming.base import TableJob, merge_latest_by
from linkloom.validation import require_at_least_one

logger = logging.getLogger(__name__)

# Number of time buckets per maximum lifetime at each granularity, from finest to coarsest.
_CELLS_PER_LIFETIME = (4096, 64, 1)
_LINK_KEY = ["src", "dst"]
_MIN_TIMESTAMP = -(2**63)
_MATCH_SCHEMA = (
    "set_id bigint, delete_id bigint, src bigint, dst bigint, weight double, "
    "set_at timestamp, deleted_at timestamp"
)


class ShortLivedLinks(TableJob):
    """Matches each ``set`` with its link's next ``delete``, if that is within ``lifetime_seconds``.

    Changes are ordered by ``changed_at`` and then ``change_id``, so a delete may arrive before its
    set. A change logged more than ``late_after_seconds`` after its event time is excluded from
    matching and written to the ``late`` table.

    By default all other changes stay in state indefinitely and may arrive in any order. Set
    ``disorder_seconds`` if no change arrives after one that is at least that much newer. A
    watermark then evicts old state, and changes that cannot match are filtered out before the join.
    If a change violates this bound, ``catch_up`` raises instead of silently losing matches.

    ``catch_up`` runs both queries. To run them continuously, call ``start`` and then
    ``start_matching``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lifetime_seconds: int,
        late_after_seconds: int,
        disorder_seconds: int | None = None,
    ):
        super().__init__(spark, folder)
        require_at_least_one(lifetime_seconds=lifetime_seconds)
        self._is_late = is_late(late_after_seconds)
        change_schema = SCHEMAS["edge_changes"]
        self.late = self.table("late", change_schema, merge_latest_by("change_id"))
        on_time_schema = f"{change_schema}, after_micros bigint, after_id bigint"
        self._timely = self.table(
            "timely", on_time_schema, merge_latest_by("change_id")
        )
        self._matching = _SetDeleteJoin(
            spark, f"{folder}/matching", lifetime_seconds, disorder_seconds
        )
        self.matches = self._matching.matches
        self._lifetime = lifetime_seconds * MICROS_PER_SECOND
        self._disorder = (
            None if disorder_seconds is None else disorder_seconds * MICROS_PER_SECOND
        )
        self._periods = Folder(spark, f"{folder}/periods")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Duplicate on-time changes cannot affect a match, so only late ones need deduplication state.
        on_time = get_valid_changes(stream).filter(~self._is_late)
        return on_time.unionByName(deduplicate_changes(stream.filter(self._is_late)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        late = batch.filter(self._is_late)
        on_time = batch.filter(~self._is_late)
        self.late.append(late, batch_id)
        logger.info("batch %d: %d late changes set aside", batch_id, late.count())
        # Bitwise NOT reverses the sort order, so the next row is the previous delete.
        descending_keys = {
            "time": expr("~unix_micros(changed_at)"),
            "tie": expr("~change_id"),
        }
        changes = on_time.withColumns(descending_keys)
        deletes = changes.filter("op = 'delete'")
        deletes = with_next(deletes, list(descending_keys), _LINK_KEY).selectExpr(
            *batch.columns, "~next.time AS after_micros", "~next.tie AS after_id"
        )
        sets = on_time.filter("op = 'set'")
        is_batch_local = self._enclosed(on_time, batch_id)
        with Scratch(self.spark) as scratch:
            if is_batch_local is not None:
                sets, deletes = self._partnered(
                    changes, deletes, is_batch_local, scratch
                )
            self._timely.append(
                deletes.unionByName(sets, allowMissingColumns=True), batch_id
            )

    def start_matching(self, **trigger) -> StreamingQuery:
        return self._matching.start(self._stream_to_match(), **trigger)

    def catch_up(self, stream: DataFrame) -> StreamingQuery:
        batches = super().catch_up(stream).recentProgress
        periods = (
            self._period(batch.batchId) for batch in batches if batch.numInputRows
        )
        query = self._matching.catch_up(self._stream_to_match())
        state_operators = (
            operator
            for batch in query.recentProgress
            for operator in batch.stateOperators
        )
        has_dropped_rows = any(
            operator.numRowsDroppedByWatermark for operator in state_operators
        )
        if has_dropped_rows or any(period["is_behind"] for period in periods):
            raise RuntimeError(
                "changes came further out of order than disorder_seconds allows"
            )
        return query

    def result(self) -> DataFrame:
        """``(set_id, delete_id, src, dst, weight, set_at, deleted_at)``"""
        return self.matches.read()

    def late_count(self) -> int:
        """Return the number of changes written to the ``late`` table so far."""
        return self.late.read().count()

    def _stream_to_match(self) -> DataFrame:
        self._matching.state_partitions = self.state_partitions
        return self._timely.stream()

    def _period(self, batch_id: int) -> dict:
        return json.loads(self._periods.read_text(f"{batch_id}.json"))

    def _enclosed(self, on_time: DataFrame, batch_id: int) -> Column | None:
        """Return a predicate for changes that can only match within this batch, or None if none do.

        Also writes the batch's metadata: the maximum event time so far (``newest``), the cutoff
        before which changes may have been pruned (``left_out``), and whether this batch has a
        change older than the previous batch's cutoff (``is_behind``).
        """
        event_time = unix_micros("changed_at")
        file_name = f"{batch_id}.json"
        if self._periods.has(f"{batch_id - 1}.json"):
            prev_period = self._period(batch_id - 1)
        elif batch_id == 0:
            prev_period = {"newest": _MIN_TIMESTAMP, "left_out": _MIN_TIMESTAMP}
        else:
            prev_changes = self._timely.read(col("batch_id") < batch_id)
            max_time = prev_changes.agg(
                nvl(F.max(event_time), lit(_MIN_TIMESTAMP))
            ).first()[0]
            prev_period = {"newest": max_time, "left_out": _MIN_TIMESTAMP}
        period = prev_period | {"is_behind": False}
        is_batch_local = None
        min_time, max_time = on_time.agg(F.min(event_time), F.max(event_time)).first()
        if min_time is not None:
            max_time = max(max_time, prev_period["newest"])
            period |= {
                "newest": max_time,
                "is_behind": min_time < prev_period["left_out"],
            }
            if self._disorder is not None:
                watermark = max_time - self._disorder
                lower_bound = prev_period["newest"] + self._lifetime
                upper_bound = watermark - self._lifetime
                if max(lower_bound, min_time) < upper_bound:
                    period["left_out"] = max(watermark, prev_period["left_out"])
                    is_batch_local = (event_time > lower_bound) & (
                        event_time < upper_bound
                    )
        if not self._periods.has(file_name):
            temp_name = f"{file_name}.{uuid.uuid4().hex}"
            self._periods.write_text(temp_name, json.dumps(period))
            self._periods.rename(temp_name, file_name)
        return is_batch_local

    def _partnered(
        self,
        changes: DataFrame,
        deletes: DataFrame,
        is_batch_local: Column,
        scratch: Scratch,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the batch's sets and ``deletes``, dropping batch-local rows that have no match."""
        delete_event = when(col("op") == "delete", struct("time", "change_id"))
        sets = forward_fill(
            changes.withColumn("ending", delete_event),
            ["time", "tie"],
            _LINK_KEY,
            "ending",
        )
        matched_delete_id = expr(
            f"if(time - {self._lifetime} <= ending.time, ending.change_id, NULL)"
        )
        sets = (
            sets.filter("op = 'set'")
            .withColumn("ending", matched_delete_id)
            .drop("time", "tie")
        )
        should_keep = ~is_batch_local | col("ending").isNotNull()
        sets = scratch.table("sets", sets.filter(should_keep))
        matched_ids = sets.select("ending").distinct()
        deletes = deletes.join(
            matched_ids, col("change_id") == col("ending"), "left"
        ).filter(should_keep)
        return sets.drop("ending"), deletes.drop("ending")


class _SetDeleteJoin(TableJob):
    """Joins sets to deletes, emitting a match immediately and again if an earlier delete arrives."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lifetime_seconds: int,
        disorder_seconds: int | None,
    ):
        super().__init__(spark, folder)
        self._lifetime = lifetime_seconds
        self._disorder = disorder_seconds
        self._widths = [
            math.ceil(lifetime_seconds * MICROS_PER_SECOND / n)
            for n in _CELLS_PER_LIFETIME
        ]
        self.matches = self.table("matches", _MATCH_SCHEMA, self._first_deletes)

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self._disorder is not None:
            stream = stream.withWatermark("changed_at", f"{self._disorder} seconds")
        join_keys = ["src", "dst", "width", "cell"]
        event_time = unix_micros("changed_at")
        lookback_start = greatest(
            "after_micros", event_time - self._lifetime * MICROS_PER_SECOND
        )
        # A set gets one bucket per width. A delete uses the smallest width that covers its lookback.
        set_buckets = concat(
            *(
                _get_time_buckets(width, event_time, event_time)
                for width in self._widths
            )
        )
        delete_buckets = coalesce(
            *(
                when(
                    event_time - lookback_start <= width,
                    _get_time_buckets(width, lookback_start, event_time),
                )
                for width in self._widths
            )
        )
        sets = stream.filter("op = 'set'").select("*", inline(set_buckets))
        sets = sets.selectExpr(
            *join_keys, "weight", "change_id AS set_id", "changed_at AS set_at"
        )
        deletes = stream.filter("op = 'delete'").select("*", inline(delete_buckets))
        deletes = deletes.selectExpr(
            *join_keys,
            "after_micros",
            "after_id",
            "change_id AS delete_id",
            "changed_at AS deleted_at",
        )
        return sets.join(deletes, join_keys).filter(
            f"""deleted_at >= set_at AND deleted_at <= set_at + INTERVAL {self._lifetime} SECONDS
            AND (set_at != deleted_at OR set_id < delete_id)
            AND (after_id IS NULL OR (unix_micros(set_at), set_id) > (after_micros, after_id))"""
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.matches.append(self._first_deletes(batch), batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()

    @staticmethod
    def _first_deletes(matches: DataFrame) -> DataFrame:
        with_sort_key = matches.withColumn(
            "place", order_key(unix_micros("deleted_at"), "delete_id")
        )
        columns = ("delete_id", "src", "dst", "weight", "set_at", "deleted_at")
        return with_sort_key.groupBy("set_id").agg(
            *(min_by(c, "place").alias(c) for c in columns)
        )


def _get_time_buckets(width: int, start: Column, end: Column) -> Column:
    """Return ``(width, cell)`` for each time bucket from ``start`` to ``end``, in microseconds."""
    width_col = lit(width).cast("bigint").alias("width")
    bucket_ids = sequence(floor_div(start, width), floor_div(end, width))
    return transform(
        bucket_ids, lambda bucket_id: struct(width_col, bucket_id.alias("cell"))
    )


def compute_disorder_seconds(feed: DataFrame, late_after_seconds: int) -> int | None:
    """Compute ``disorder_seconds`` for a stored feed that is replayed in ``logged_at`` order.

    An on-time change's event time trails ``logged_at`` by at most ``late_after_seconds`` and leads
    it by at most the feed's maximum clock skew. Returns None if any on-time change has a null
    ``logged_at`` or is not after the Unix epoch, where Spark's watermarks start.
    """
    on_time = get_valid_changes(feed).filter(~is_late(late_after_seconds))
    event_time = unix_seconds("changed_at")
    log_time = unix_seconds("logged_at")
    aggregates = (
        F.max(event_time - log_time),
        F.min(event_time),
        count_if(log_time.isNull()),
    )
    max_skew, min_time, null_count = on_time.agg(*aggregates).first()
    return (
        None
        if max_skew is None or min_time <= 0 or null_count
        else late_after_seconds + max_skew + 2
    )
