"""Iterative message passing over a graph with cached, pre-partitioned edges.

The edges are partitioned, sorted and cached once. Node state is co-partitioned with them, so
a step shuffles only its pre-aggregated messages. Every step ends in a reliable checkpoint, which
truncates the lineage: losing an executor recomputes only one step and its cached partitions.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property, lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from linkloom.plans.introspect import clone_session, bind_to_session, is_file_scan
from linkloom.plans.scratch import Scratch
from linkloom.plans.sizing import MAX_PARTITION_ROWS, partition_count
from linkloom.plans.skew import HotKeys, lookup_join

# Checkpointing an AQE plan loses its partitioning, which would add two state shuffles per step.
# Size estimates drift between steps, so automatic broadcast joins are disabled. A checkpointed
# step's shuffle files are deleted immediately, rather than at a later garbage collection.
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def get_step_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a separate session for running steps, leaving the caller's session unmodified."""
    return with_settings(
        spark, _STEP_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a clone of the session with the given configuration overrides."""
    return _get_cached_session(
        spark, frozenset(spark.conf.getAll.items()), frozenset(settings.items())
    )


@lru_cache(maxsize=16)
def _get_cached_session(
    spark: SparkSession, _inherited: frozenset, settings: frozenset
) -> SparkSession:
    """Reuse one session per configuration, since executors recompile generated code per session."""
    session = clone_session(spark)
    for key, value in settings:
        session.conf.set(key, value)
    return session


class CachedEdges:
    """Cached edges partitioned by sender. Hot senders are salted across partitions."""

    def __init__(
        self, loop: "LinkLoop", edges: DataFrame, count: int, sender: str, receiver: str
    ):
        by_sender = edges.withColumnRenamed(sender, "id")
        self._hot = HotKeys.find(by_sender, ["id"], loop.partitions, count)
        cached = loop.pin(self._hot.split(by_sender), self._hot.join_keys)
        self._edges = cached.withColumn(sender, col("id"))
        self._receiver = col(receiver).alias("id")

    def totals(self, *aggregates: Column) -> DataFrame:
        """Aggregate the edges by sender, returning ``(id, *aggregates)``."""
        return self._edges.groupBy("id").agg(*aggregates)

    def send(self, state: DataFrame) -> DataFrame:
        """Inner join each edge to its sender's row in ``state``, matched on ``id``."""
        return self._edges.join(self._hot.replicate(state), self._hot.join_keys)

    def gather(self, state: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate the messages from ``send`` by receiver, returning ``(id, *aggregates)``."""
        return self.send(state).groupBy(self._receiver).agg(*aggregates)


class LinkLoop:
    """Context manager for the cached edges and checkpoints of one iterative job.

    ``state_rows`` is the estimated row count of the node state, used to choose the partition count.
    On exit the edges are released, while the latest state saved under each name remains readable.
    """

    def __init__(self, edges: DataFrame, state_rows: int = 0):
        spark = edges.sparkSession
        self._inputs = Scratch(spark)
        self._states = Scratch(spark)
        self._pinned: list[DataFrame] = []
        self.edges = (
            edges if is_file_scan(edges) else self._inputs.table("edges", edges)
        )
        self._rows = self.edge_count + state_rows
        self.limit_partitions(MAX_PARTITION_ROWS)

    def __enter__(self) -> "LinkLoop":
        return self

    def __exit__(self, *_exc_info) -> None:
        for df in self._pinned:
            df.unpersist()
        self._inputs.release_all()

    @cached_property
    def edge_count(self) -> int:
        return self.edges.count()

    @cached_property
    def forward(self) -> CachedEdges:
        """Cached edges for sending messages from ``src`` to ``dst``."""
        return CachedEdges(self, self.edges, self.edge_count, "src", "dst")

    @cached_property
    def backward(self) -> CachedEdges:
        """Cached edges for sending messages from ``dst`` to ``src``."""
        return CachedEdges(self, self.edges, self.edge_count, "dst", "src")

    def limit_partitions(self, max_rows: int) -> None:
        """Size partitions to hold at most about ``max_rows`` rows. Call before the first step."""
        spark = self.edges.sparkSession
        self.partitions = partition_count(spark, self._rows, max_rows)
        self._session = get_step_session(spark, self.partitions)

    def pin(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Partition, sort and cache ``df`` by join keys, so that no step shuffles or sorts it."""
        partitioned = bind_to_session(df, self._session).repartition(
            self.partitions, *keys
        )
        self._pinned.append(partitioned.sortWithinPartitions(*keys).persist())
        return bind_to_session(self._pinned[-1], df.sparkSession)

    def save(self, state: DataFrame, name: str = "state") -> DataFrame:
        """Run a step and checkpoint its result, replacing the previous checkpoint with that name."""
        if state.sparkSession is not self._session:
            state = bind_to_session(state, self._session)
        return bind_to_session(
            self._states.checkpoint(name, state), self.edges.sparkSession
        )

    def save_and_total(
        self, state: DataFrame, aggregates: Sequence[Column], name: str = "state"
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint the state like ``save``, and compute named aggregates in the same pass.

        They are observed in the job's final stage, where Spark counts a retried task only once.
        """
        observation = Observation()
        observed = bind_to_session(state, self._session).observe(
            observation, *aggregates
        )
        return self.save(observed, name), observation.get

    def rename_nodes(self, aliases: DataFrame) -> DataFrame:
        """Remap edge endpoints to new ids and return the materialized ``(id, alias)`` mapping.

        Call before the first step. Endpoints without an alias become null.
        """
        aliases = self._inputs.table("aliases", aliases)
        edges = self.edges
        for endpoint in ("src", "dst"):
            lookup = aliases.toDF(endpoint, "_alias")
            edges = lookup_join(
                edges, lookup, [endpoint], "left", skewed_like=self.edges
            )
            edges = edges.withColumn(endpoint, col("_alias")).drop("_alias")
        self.edges = self._inputs.table("edges", edges)
        return aliases

    def release(self, name: str) -> None:
        """Delete the latest checkpoint saved under ``name``."""
        self._states.release(name)

    def release_states(self) -> None:
        """Delete all state checkpoints. Call only after the result is materialized elsewhere."""
        self._states.release_all()
