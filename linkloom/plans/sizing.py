"""Partition counts and broadcast decisions for cases that adaptive execution cannot handle."""

import math
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from linkloom.functions.numeric import or_zero
from linkloom.plans.introspect import (
    broadcast_threshold,
    estimated_bytes,
    max_row_count,
)

MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 8_000_000

_VARIABLE_WIDTH = (StringType, BinaryType, StructType, ArrayType, MapType)
_measured_bytes = WeakKeyDictionary()


def partition_count(
    spark: SparkSession, rows: int, most: int = MAX_PARTITION_ROWS
) -> int:
    """Choose a count that bounds partition size and uses all cores, but avoids tiny partitions."""
    cores = spark.sparkContext.defaultParallelism
    task_waves = math.ceil(rows / (cores * most))
    return max(2, min(task_waves * cores, math.ceil(rows / MIN_PARTITION_ROWS)))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table, unpacked, is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate starts from compressed bytes, so a table that looks small is also measured,
    unless its rows are of fixed width and known to be few.
    """
    threshold = broadcast_threshold(table.sparkSession)
    if estimated_bytes(table) > threshold:
        return False
    is_fixed_width = not any(
        isinstance(field.dataType, _VARIABLE_WIDTH) for field in table.schema
    )
    if (
        is_fixed_width
        and 8 * (1 + len(table.schema)) * max_row_count(table) <= threshold
    ):
        return True
    if table not in _measured_bytes:
        total_bytes = F.sum(_uncompressed_bytes(struct("*"), table.schema))
        _measured_bytes[table] = table.agg(total_bytes).first()[0] or 0
    return _measured_bytes[table] <= threshold


def _uncompressed_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size as one 8-byte word plus any variable-length payload."""
    match kind:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case StructType():
            payload_bytes = sum(
                _uncompressed_bytes(value[field.name], field.dataType) for field in kind
            )
        case ArrayType():
            sizes = transform(
                value, lambda element: _uncompressed_bytes(element, kind.elementType)
            )
            payload_bytes = aggregate(
                sizes, lit(0).cast("bigint"), lambda total, size: total + size
            )
        case MapType():
            payload_bytes = _uncompressed_bytes(
                map_keys(value), ArrayType(kind.keyType)
            )
            payload_bytes += _uncompressed_bytes(
                map_values(value), ArrayType(kind.valueType)
            )
        case _:
            return lit(8)
    return or_zero(payload_bytes) + 8
