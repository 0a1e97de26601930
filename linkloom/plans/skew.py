"""Skew-resistant joins, for data in which one key holds a large share of the rows.

Adaptive execution splits a skewed join only if both sides come directly from a shuffle and
nothing reuses the output partitioning. Joining edges to per-node totals meets neither
condition, so this module detects and salts the hot keys.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from linkloom.plans.introspect import broadcast_threshold, estimated_bytes
from linkloom.plans.sizing import fits_broadcast

SALT = "_salt"

# A key with fewer rows than this is never worth salting.
MIN_HOT_ROWS = 50_000
# Expected number of sampled rows for a key that is right at the hot-key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 200
# Shards hash to random partitions, so make them smaller than the threshold to balance the load.
_SHARDS_PER_THRESHOLD = 8


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, stored as key hashes grouped by shard count."""

    key_types: dict[str, DataType]
    hashes_by_shards: dict[int, list[int]]

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        num_partitions: int | None = None,
        row_count: int | None = None,
    ) -> "HotKeys":
        """Detect keys large enough to fill a partition; ``row_count`` refines the threshold.

        At most ``num_partitions`` keys can qualify, which bounds the data collected to the driver.
        Sampling affects only how rows are partitioned, never which rows a result contains.
        """
        key_types = {key: rows.schema[key].dataType for key in keys}
        if row_count is not None and row_count < MIN_HOT_ROWS:
            return cls(key_types, {})
        num_partitions = num_partitions or int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        threshold = max(MIN_HOT_ROWS, (row_count or 0) / num_partitions)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        hottest_keys = (
            rows.select(xxhash64(*keys).alias("key_hash"))
            .sample(fraction, seed=0)
            .groupBy("key_hash")
            .agg((count("*") / (fraction * threshold)).alias("load"))
            .filter("load >= 1")
            .orderBy(desc("load"))
            .take(num_partitions)
        )
        hashes_by_shards = defaultdict(list)
        for key_hash, load in hottest_keys:
            num_shards = _SHARDS_PER_THRESHOLD * 2 ** math.ceil(
                math.log2(min(load, num_partitions))
            )
            hashes_by_shards[num_shards].append(key_hash)
        return cls(key_types, dict(hashes_by_shards))

    def __bool__(self) -> bool:
        return bool(self.hashes_by_shards)

    @property
    def join_keys(self) -> list[str]:
        """The columns on which to join the outputs of ``split`` and ``replicate``."""
        return [*self.key_types, SALT] if self else list(self.key_types)

    def shards(self) -> Column:
        """Return the shard count of each row's key, which is 1 unless the key is hot."""
        # Cast first, because equal numbers of different types hash differently.
        key_hash = xxhash64(
            *(col(key).try_cast(data_type) for key, data_type in self.key_types.items())
        )
        shard_count = lit(1)
        for num_shards, hashes in self.hashes_by_shards.items():
            shard_count = when(key_hash.isin(hashes), num_shards).otherwise(shard_count)
        return shard_count

    def split(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that assigns each row to one shard of its key.

        The salt is stable across task retries. Hashing the partition id spreads exact duplicates.
        """
        if not self:
            return rows
        row_hash = xxhash64(spark_partition_id(), *rows.columns)
        return rows.withColumn(SALT, pmod(row_hash, self.shards()).cast("int"))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per shard of its key."""
        if not self:
            return table
        return table.withColumn(SALT, explode(sequence(lit(0), self.shards() - 1)))

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the salted ``rows`` to the replicated ``table``."""
        return (
            self.split(rows).join(self.replicate(table), self.join_keys, how).drop(SALT)
        )

    def join_in_place(self, rows: DataFrame, table: DataFrame) -> DataFrame:
        """Inner join to a ``table`` already partitioned by key, shuffling only its hot rows."""
        if not self:
            return rows.join(table, self.join_keys)
        is_hot = self.shards() > 1
        hot_joined_df = self.join(rows.filter(is_hot), table.filter(is_hot))
        return (
            rows.filter(~is_hot)
            .join(table, list(self.key_types))
            .unionByName(hot_joined_df)
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with one or a few rows per key.

    The table is broadcast if its measured size is within the session's broadcast threshold.
    Otherwise an extra pass detects the hot keys, which are salted. If given, ``skewed_like`` is
    scanned instead of ``rows``; it should be a cheaper DataFrame with a similar key distribution.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of a salted table"
        )
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    if not broadcast_threshold(table.sparkSession) < estimated_bytes(table) < math.inf:
        # Force a sort-merge join, or Spark would trust its estimate and broadcast the table anyway.
        table = table.hint("merge")
    hot_keys = HotKeys.find(rows if skewed_like is None else skewed_like, keys)
    return hot_keys.join(rows, table, how)
