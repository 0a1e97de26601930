"""Shared building blocks for streaming jobs: a checkpointed lifecycle and changelog tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from linkloom.plans.introspect import bind_to_session
from linkloom.plans.loop import with_settings
from linkloom.plans.scratch import Scratch
from linkloom.plans.skew import lookup_join
from linkloom.sources.files import Folder

# RocksDB keeps state on executor disks with bounded memory usage. Each batch checkpoints only its
# changes, and the state of a lost executor is restored from the checkpoint.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every partition of every operator preallocates megabytes of disk, however small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

MergeFn = Callable[[DataFrame], DataFrame]


def merge_latest_by(*keys: str) -> MergeFn:
    """Return a merge function that keeps the row with the highest ``batch_id`` for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = (name for name in df.columns if name not in (*keys, "batch_id"))
        return df.groupBy(*keys).agg(
            *(max_by(name, "batch_id").alias(name) for name in value_cols)
        )

    return merge


class Changelog:
    """An append-only Parquet table of the rows changed by each batch, tagged with ``batch_id``.

    ``merge`` reduces them to the current row per key on read, and must be insensitive to duplicates.
    This makes a batch that Spark retries after a failure idempotent, even after a partial write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFn,
        partition_by: str = "",
    ):
        self._spark = spark
        self._path = str(path)
        self._merge = merge
        self._schema = StructType.fromDDL(f"{schema}, batch_id bigint")
        self._partition_by = partition_by
        Folder(spark, self._path).create("")

    def append(self, df: DataFrame, batch_id: int) -> None:
        if batch_id == 0 and not self._rows().filter("batch_id > 0").isEmpty():
            raise ValueError(
                f"{self._path} holds later batches; was the checkpoint reset?"
            )
        df = df.withColumn("batch_id", lit(batch_id)).to(self._schema)
        if self._partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", self._partition_by)
        df.write.parquet(
            self._path, mode="append", partitionBy=self._partition_by or None
        )

    def read(
        self, where: Column | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row for each key.

        ``where`` is a predicate on key columns or the partition column, and ``matching`` holds
        distinct values of some key columns to semi-join on. Both are applied before the merge.
        """
        df = self._rows() if where is None else self._rows().filter(where)
        if matching is not None:
            df = lookup_join(df, matching, matching.columns, "left_semi")
        return self._merge(df).select(self._schema.names[:-1])

    def stream(self) -> DataFrame:
        """Return the appended rows as a stream for a downstream job."""
        return self._spark.readStream.schema(self._schema).parquet(self._path)

    def _rows(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._path)


class StreamJob(ABC):
    """A restartable streaming job that stores its checkpoint and tables under one directory.

    State is split into ``state_partitions`` partitions, one per core by default. The count is fixed
    by the first run, so set it beforehand if the job is expected to grow.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"
        self.state_partitions = spark.sparkContext.defaultParallelism

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with ``DataStreamWriter.trigger`` arguments (default ``availableNow``)."""
        settings = _STATE_STORE_CONF | {
            "spark.sql.shuffle.partitions": str(self.state_partitions)
        }
        prepared_df = bind_to_session(
            self.prepare(stream), with_settings(self.spark, settings)
        )
        return (
            self.sink(prepared_df.writeStream)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, stream: DataFrame) -> StreamingQuery:
        """Process all data that has arrived since the last run, and return the stopped query."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state is managed by Spark."""
        return stream

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink. Defaults to ``noop``, for jobs whose result is their state."""
        return writer.format("noop")

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the latest batch."""


class TableJob(StreamJob):
    """A streaming job that updates tables from each micro-batch of its prepared stream."""

    def table(
        self, name: str, schema: str, merge: MergeFn, partition_by: str = ""
    ) -> Changelog:
        return Changelog(
            self.spark, f"{self.folder}/{name}", schema, merge, partition_by
        )

    def enrich(self, batch: DataFrame) -> DataFrame:
        """Apply row-level transformations once per batch, however often ``process`` reads it."""
        return batch

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark replays the in-flight batch after a failure."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._on_batch)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch reads the source and updates the state only once, and moves the
        # work to the job's session, where adaptive query execution is available.
        with Scratch(self.spark) as scratch:
            self.process(scratch.table("batch", self.enrich(batch)), batch_id)
