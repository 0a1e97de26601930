"""Ordering and segmentation of ``(conv_id, turn, role, text)`` rows into task-sized segments."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_type

from linkloom.functions.numeric import ColumnOrName, floor_div
from linkloom.llm.tasks import Batches, map_batches
from linkloom.llm.text import MAX_SLICE_ROWS, as_bytes
from linkloom.plans.ordering import running_totals

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def clean_turns(turns: DataFrame) -> DataFrame:
    """Cast the four turn columns, drop null ``conv_id`` rows and fill null strings with ``""``."""
    numeric_cols = (col(name).cast("bigint") for name in ("conv_id", "turn"))
    string_cols = (col(name).cast("string") for name in ("role", "text"))
    return turns.select(*numeric_cols, *string_cols).dropna(subset="conv_id").fillna("")


def in_segments(
    turns: DataFrame,
    order_by: Sequence[str],
    fields: Sequence[ColumnOrName],
    weight: Column,
    weight_limit: int,
) -> DataFrame:
    """Split conversations into segments of turns, as ``(conv_id, start, turns, is_whole)``.

    ``turns`` holds each turn's 1-based ``position`` and its ``fields``, which may reference that
    position. ``start`` is the number of turns before the segment. ``weight`` must be positive, and
    a segment's total weight excluding its last turn is less than ``weight_limit``. If ``is_whole``
    is true, the segment is guaranteed to contain the entire conversation.

    Requires one shuffle, unless a conversation is too long for one task to number its turns.
    """
    numbered = running_totals(
        turns, order_by, {"position": lit(1), "filled": weight}, ["conv_id"]
    )
    segment = floor_div(col("filled") - weight, weight_limit).alias("segment")
    grouped = numbered.groupBy("conv_id", segment).agg(
        (F.min("position") - 1).alias("start"),
        sort_array(collect_list(struct("position", *fields))).alias("turns"),
        (F.max("filled") < weight_limit).alias("is_whole"),
    )
    return grouped.drop("segment")


def concat_sha256_by_key(
    df: DataFrame, key: str, order_by: str, separator: str
) -> DataFrame:
    """Return ``(key, sha256)``, hashing each key's non-null ``text`` values concatenated in order.

    SHA-256 does not support partial aggregation, so one task reads all rows for a key. It streams
    them from Spark's external sort and never holds the concatenated text in memory.
    """
    key_type = df.schema[key].dataType
    separator_bytes = separator.encode()
    schema = pa.schema({key: to_arrow_type(key_type), "sha256": pa.string()})

    def iter_digests(batches: Batches) -> Iterator[dict]:
        rows = (
            row for b in batches for row in zip(b[key].to_pylist(), as_bytes(b["text"]))
        )
        for key_value, group in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(group)[1])
            for _, text in group:
                digest.update(separator_bytes + text)
            yield {key: key_value, "sha256": digest.hexdigest()}

    def hash_partition(batches: Batches) -> Batches:
        digests = iter_digests(batches)
        while rows := list(islice(digests, MAX_SLICE_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    sorted_df = (
        df.repartition(key).sortWithinPartitions(key, order_by).select(key, "text")
    )
    return map_batches(
        sorted_df, hash_partition, f"{key} {key_type.simpleString()}, sha256 string"
    )
