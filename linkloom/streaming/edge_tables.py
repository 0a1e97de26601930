"""Streaming jobs that maintain edge tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.operators import changes, lines
from linkloom.operators.node_set import NodeSet
from linkloom.plans.skew import lookup_join
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.base import TableJob, merge_latest_by

LINK_STATE_SCHEMA = (
    "src bigint, dst bigint, weight double, changed_at timestamp, change_id bigint"
)
_LINE_KEY_SCHEMA = "file_name string, line_id bigint"


class LineIngest(TableJob):
    """Maintains an edge table from a stream of ``(file_name, line_id, line_text)`` lines.

    Each edge records its last source line, so an earlier line that arrives late cannot overwrite it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, nodes: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self._nodes = None if nodes is None else NodeSet(nodes)
        edge_schema = f"src bigint, dst bigint, weight double, {_LINE_KEY_SCHEMA}"
        self.edges = self.table("edges", edge_schema, self._last_lines)
        quarantine_schema = f"{_LINE_KEY_SCHEMA}, line_text string, reason string"
        self.quarantine = self.table(
            "quarantine", quarantine_schema, merge_latest_by("file_name", "line_id")
        )

    def enrich(self, batch: DataFrame) -> DataFrame:
        return lines.parse_lines(batch, self._nodes)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(lines.get_rejected_lines(batch), batch_id)
        self.edges.append(lines.get_valid_lines(batch), batch_id)

    def result(self) -> DataFrame:
        """``(src, dst, weight, file_name, line_id)``"""
        return self.edges.read()

    @staticmethod
    def _last_lines(valid_df: DataFrame) -> DataFrame:
        files_df = lines.number_files(valid_df)
        latest_df = lines.deduplicate_edge_lines(
            valid_df, files_df, others=["file_number", "line_id"]
        )
        return lookup_join(latest_df, files_df, ["file_number"], "left")


class LinkUpserts(TableJob):
    """Maintains the latest state of every link in a change stream.

    Deleted links are kept as tombstones, so an older ``set`` that arrives late cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.links = self.table("links", LINK_STATE_SCHEMA, changes.latest_states)
        quarantine_schema = f"{SCHEMAS['edge_changes']}, reason string"
        self.quarantine = self.table(
            "quarantine", quarantine_schema, merge_latest_by("change_id")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(changes.get_invalid_changes(batch).distinct(), batch_id)
        self.links.append(
            changes.latest_states(changes.to_link_states(batch)), batch_id
        )

    def result(self) -> DataFrame:
        """Return the link states as ``(src, dst, live, weight, changed_at, change_id)``."""
        is_live = col("weight").isNotNull().alias("live")
        return self.links.read().select(
            "src", "dst", is_live, "weight", "changed_at", "change_id"
        )
