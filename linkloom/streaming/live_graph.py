"""Per-node metrics of a stored graph, updated incrementally from a stream of link changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod, when, xxhash64

from linkloom.operators.certified import certified_pagerank
from linkloom.operators.changes import apply_link_states, latest_states, to_link_states
from linkloom.operators.node_set import NodeSet
from linkloom.operators.pagerank import DAMPING
from linkloom.plans.scratch import Scratch
from linkloom.plans.sizing import partition_count
from linkloom.plans.skew import lookup_join
from linkloom.sources.published import PublishedTable
from linkloom.streaming.base import TableJob, merge_latest_by
from linkloom.streaming.edge_tables import LINK_STATE_SCHEMA

_SOURCE_GROUP_COL = "source_group"
_MAX_GROUPS = 1024


class _LiveGraph(TableJob):
    """Writes the base graph once, on first initialization, then appends each batch's changes.

    Both are Parquet tables partitioned by a hash bucket of ``src``. The base edges are also
    range-partitioned and sorted, so a hot source gets its own files, which reads of other sources
    can skip.
    """

    def __init__(
        self, spark: SparkSession, folder: str, edges: DataFrame, nodes: DataFrame
    ):
        super().__init__(spark, folder)
        self._nodes = nodes.select("id")
        self._node_set = NodeSet(nodes)
        self._base = PublishedTable(
            spark, f"{folder}/base_edges", partition_by=[_SOURCE_GROUP_COL]
        )
        if manifest := self._base.manifest():
            self._groups = manifest.notes["groups"]
        else:
            self._store(
                edges.selectExpr("bigint(src)", "bigint(dst)", "double(weight)")
            )
        self._changes = self.table(
            "changes",
            f"{LINK_STATE_SCHEMA}, {_SOURCE_GROUP_COL} int",
            self._latest,
            _SOURCE_GROUP_COL,
        )

    def enrich(self, batch: DataFrame) -> DataFrame:
        return self._latest(self._node_set.keep(to_link_states(batch)))

    def _store(self, edges: DataFrame) -> None:
        with Scratch(self.spark) as scratch:
            edges = scratch.table("edges", edges)
            self._groups = min(partition_count(self.spark, edges.count()), _MAX_GROUPS)
            sort_cols = [_SOURCE_GROUP_COL, "src", "dst"]
            sorted_edges = (
                self._grouped(edges)
                .repartitionByRange(*sort_cols)
                .sortWithinPartitions(sort_cols)
            )
            self._base.publish(sorted_edges, groups=self._groups)

    def _grouped(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _SOURCE_GROUP_COL, pmod(xxhash64("src"), lit(self._groups)).cast("int")
        )

    def _latest(self, states: DataFrame) -> DataFrame:
        return self._grouped(latest_states(states))


class LiveOutWeights(_LiveGraph):
    """Maintains each node's out-degree, out-weight and dangling flag.

    The first batch aggregates all nodes; later batches recompute only the affected sources.
    Applying weight deltas instead would accumulate floating-point error, so a node that has lost
    all its links might not be flagged as dangling.
    """

    def __init__(
        self, spark: SparkSession, folder: str, edges: DataFrame, nodes: DataFrame
    ):
        super().__init__(spark, folder, edges, nodes)
        totals_schema = "id bigint, out_degree bigint, out_weight double"
        metrics_schema = f"{totals_schema}, dangling boolean, was_dangling boolean"
        self._figures = self.table("nodes", metrics_schema, merge_latest_by("id"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._changes.append(batch, batch_id)
        nodes = self._nodes
        base_edges = self._base.read()
        changes = batch
        if batch_id > 0:
            affected_sources = batch.select("src").distinct()
            groups, min_src, max_src = batch.agg(
                collect_set(_SOURCE_GROUP_COL), F.min("src"), F.max("src")
            ).first()
            pruning_filter = col(_SOURCE_GROUP_COL).isin(groups) & col("src").between(
                min_src, max_src
            )
            nodes = affected_sources.toDF("id")
            changes = self._changes.read(pruning_filter, matching=affected_sources)
            base_edges = lookup_join(
                base_edges.filter(pruning_filter),
                affected_sources,
                ["src"],
                "left_semi",
            )
        self._figures.append(self._sum_up(nodes, base_edges, changes), batch_id)

    def result(self) -> DataFrame:
        """Return ``(id, out_degree, out_weight, dangling, was_dangling)`` for each node."""
        return self._figures.read()

    @staticmethod
    def _sum_up(
        nodes: DataFrame, base_edges: DataFrame, changes: DataFrame
    ) -> DataFrame:
        joined = base_edges.selectExpr("src", "dst", "weight AS old").join(
            changes, ["src", "dst"], "full"
        )
        weight = when(col("change_id").isNull(), col("old")).otherwise(col("weight"))
        totals = joined.groupBy(col("src").alias("id")).agg(
            count(weight).alias("out_degree"),
            F.sum(F.abs(weight)).alias("out_weight"),
            F.sum(F.abs("old")).alias("old_weight"),
        )
        metrics = nodes.join(totals, "id", "left").fillna(0)
        flags = {
            "dangling": col("out_weight") == 0,
            "was_dangling": col("old_weight") == 0,
        }
        return metrics.withColumns(flags)


class LiveRanks(_LiveGraph):
    """Publishes all ranks after each batch, with a certified L1 error of at most ``max_error``.

    Each batch warm-starts from the last published ranks, so small changes need few iterations.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        edges: DataFrame,
        nodes: DataFrame,
        max_error: float,
        damping: float = DAMPING,
    ):
        super().__init__(spark, folder, edges, nodes)
        self._max_error = max_error
        self._damping = damping
        self.ranks = PublishedTable(spark, f"{folder}/ranks")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._changes.append(batch, batch_id)
        manifest = self.ranks.manifest()
        if manifest and manifest.notes["batch_id"] >= batch_id:
            return
        initial_ranks = self.ranks.read() if manifest else None
        edges = apply_link_states(self._base.read(), self._changes.read())
        ranking = certified_pagerank(
            edges, self._nodes, self._max_error, self._damping, initial_ranks
        )
        self.ranks.publish(
            ranking.ranks, batch_id=batch_id, error_bound=ranking.error_bound
        )
        self.ranks.discard_superseded()
        ranking.release()

    def result(self) -> DataFrame:
        """Return the latest published ``(id, rank)`` for each node."""
        return self.ranks.read()
