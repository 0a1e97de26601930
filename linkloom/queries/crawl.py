"""Cleaned views of a crawl folder, used as inputs to the queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.operators.blocks import Blocking
from linkloom.operators.edges import (
    filter_edges_by_nodes,
    get_latest_edges,
    filter_positive_edges,
)
from linkloom.operators.labels import get_latest_labels
from linkloom.operators.pagerank import RankSettings, pagerank
from linkloom.operators.vector import get_latest_entries
from linkloom.plans.scratch import Scratch
from linkloom.sources.edge_files import write_lines
from linkloom.sources.tables import read_table

# The block size of the stored tiles and vector blocks.
BLOCKS = Blocking(64)
# PageRank iterations for reports and comparisons; enough to stabilise the order of nearly all pages.
REPORT_STEPS = 10
# Settings for the file job and for traced or snapshotted runs.
COARSE_RANK_SETTINGS = RankSettings(
    damping=0.85, max_steps=80, tolerance=1e-4, check_interval=10
)


class Crawl:
    """Accessor for a folder containing the tables listed in ``sources.tables``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder, name)

    @cached_property
    def pages(self) -> DataFrame:
        """The node table, with columns ``(id, site_id, url)``."""
        return self.table("graph_nodes")

    @cached_property
    def nodes(self) -> DataFrame:
        return self.pages.select("id")

    @cached_property
    def sited_nodes(self) -> DataFrame:
        return self.pages.select("id", "site_id")

    @cached_property
    def log(self) -> DataFrame:
        """The raw write log of the link matrix, including invalid records."""
        return self.table("graph_edges")

    @cached_property
    def matrix(self) -> DataFrame:
        """The latest finite weight per ``(src, dst)``, including edges with unknown endpoints."""
        return get_latest_edges(self.log)

    @cached_property
    def graph(self) -> DataFrame:
        """The edges of ``matrix`` whose endpoints are both known nodes."""
        return get_latest_edges(
            filter_edges_by_nodes(self.log.drop("seen_at"), self.nodes)
        )

    @cached_property
    def links(self) -> DataFrame:
        """The edges of ``graph`` that have a positive weight."""
        return filter_positive_edges(self.graph)

    @cached_property
    def labels(self) -> DataFrame:
        return get_latest_labels(self.table("node_reviews"))

    @cached_property
    def vector_log(self) -> DataFrame:
        return self.table("vector_entries").withColumnRenamed("val", "value")

    @cached_property
    def vectors(self) -> DataFrame:
        """The latest entries of all stored vectors, as ``(vector_name, id, value)``."""
        return get_latest_entries(self.vector_log, "entry_id", by=["vector_name"])

    def vector(self, name: str) -> DataFrame:
        return get_latest_entries(
            self.vector_log.filter(col("vector_name") == name), "entry_id"
        )

    @cached_property
    def reading_time(self) -> DataFrame:
        """The stored block vector as ``(id, value)``, including padding."""
        return BLOCKS.unfold(self.table("vector_blocks"))

    def edge_files(self) -> str:
        """Rebuild the edge-list files from ``edge_lines`` in a scratch folder and return its path."""
        path = Scratch(self._spark).path("edge-files")
        write_lines(self.table("edge_lines"), path)
        return path


def report_ranks(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``nodes`` with a ``rank`` column after ``REPORT_STEPS`` PageRank iterations."""
    return pagerank(edges, nodes, RankSettings.fixed(REPORT_STEPS)).ranks


def output_folder(spark: SparkSession, output: str | None) -> str:
    return output or Scratch(spark).path("output")
