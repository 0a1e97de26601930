"""OLAP cubes: multidimensional aggregates and their subtotals, computed in a single pass."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, grouping_id, trunc

from linkloom.functions.numeric import utc_date
from linkloom.operators.edges import join_endpoints
from linkloom.sources.published import PublishedTable


@dataclass(frozen=True)
class Cube:
    """An aggregated cube whose ``cells`` hold a ``level``, the ``dimensions`` and the measures.

    ``level`` is the grouping id: a bitmask of the rolled-up dimensions, with the first dimension as
    the most significant bit. Rolled-up dimensions are null, so ``level`` is what distinguishes a
    subtotal from an actual null value.
    """

    cells: DataFrame
    dimensions: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        dimensions: Sequence[str],
        measures: Sequence[Column],
        groupings: Iterable[Sequence[str]] | None = None,
    ) -> "Cube":
        """Aggregate by each grouping set in ``groupings``, by default every subset of the dimensions.

        Even the grand total uses partial aggregation, and distinct counts are shuffled by the
        counted value, so no level sends all rows to one partition. Empty input produces no cells.
        """
        if groupings is None:
            grouped = df.cube(*dimensions)
        else:
            grouped = df.groupingSets(
                [list(grouping) for grouping in groupings], *dimensions
            )
        cells = grouped.agg(grouping_id().cast("int").alias("level"), *measures)
        return cls(_move_level_column_first(cells), dimensions)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Cube":
        table = PublishedTable(spark, path, partition_by=["level"])
        return cls(
            _move_level_column_first(table.read()), table.manifest().notes["dimensions"]
        )

    def store(self, path: str) -> "Cube":
        """Publish the cube partitioned by ``level``, so reading one level prunes the others."""
        spark = self.cells.sparkSession
        table = PublishedTable(spark, path, partition_by=["level"])
        table.publish(self.cells, dimensions=list(self.dimensions))
        return self.load(spark, path)

    def by(self, *group_by: str) -> DataFrame:
        """Return the measures grouped by the given dimensions."""
        if unknown := set(group_by) - set(self.dimensions):
            raise ValueError(f"the cube has no dimensions {sorted(unknown)}")
        rolled_up = [name for name in self.dimensions if name not in group_by]
        level = sum(
            1 << bit
            for bit, name in enumerate(self.dimensions[::-1])
            if name in rolled_up
        )
        return self.cells.filter(col("level") == level).drop("level", *rolled_up)


def link_cube(edges: DataFrame, nodes: DataFrame) -> Cube:
    """Build a cube of ``links``, distinct ``sources`` and ``abs_weight`` by endpoint sites and month.

    ``edges`` must include ``seen_at`` and ``nodes`` must include ``site_id``. Edges with an endpoint
    missing from ``nodes`` are dropped. The dimensions are ``src_site``, ``dst_site`` and
    ``month_start`` (UTC).
    """
    with_sites = join_endpoints(edges, nodes.select("id", col("site_id").alias("site")))
    with_month = with_sites.withColumn(
        "month_start", trunc(utc_date("seen_at"), "month")
    )
    # The distinct count groups by source first, so colocate its edges for partial aggregation.
    with_month = with_month.hint("rebalance", "src")
    measures = [
        count("*").alias("links"),
        count_distinct("src").alias("sources"),
        F.sum(F.abs("weight")).alias("abs_weight"),
    ]
    return Cube.of(with_month, ["src_site", "dst_site", "month_start"], measures)


def _move_level_column_first(cells: DataFrame) -> DataFrame:
    return cells.select("level", *cells.drop("level").columns)
