"""Ingest edge-list text files into edge tables, and export edge tables as text."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, max_by, when

from linkloom.operators import lines
from linkloom.operators.edges import join_endpoints
from linkloom.plans.ordering import running_totals
from linkloom.plans.scratch import Scratch
from linkloom.sources.edge_files import EdgeFiles, write_edge_text
from linkloom.sources.published import publish


class RejectedLinesError(ValueError):
    """Raised when a strict load encounters lines that are not valid edges."""


def ingest_edge_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    nodes: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the edges of text files as ``(src, dst, weight, file_name, line_count)``.

    A pair's last valid line, by file name and line order, gives its weight. Bad lines, and those
    with an id outside ``nodes``, go to the quarantine table with a reason. If ``strict``, any such
    line fails the load before edges are written.
    """
    files = EdgeFiles(spark, input_path)
    with checked_lines(files.lines(), nodes, quarantine_path, strict) as valid_lines:
        edges = valid_lines.groupBy("src", "dst").agg(
            max_by("weight", "line_id").alias("weight"),
            F.max("part").alias("part"),
            count("*").alias("line_count"),
        )
        result = files.with_names(edges).select(
            "src", "dst", "weight", "file_name", "line_count"
        )
        return publish(result, output_path)


@contextmanager
def checked_lines(
    text: DataFrame,
    nodes: DataFrame | int | None,
    quarantine_path: str | None,
    strict: bool,
) -> Iterator[DataFrame]:
    """Parse and validate lines once, yielding the valid ones for use within the ``with`` block.

    Rejected lines are published to ``quarantine_path``, if set. If ``strict``, any rejected line
    then raises ``RejectedLinesError``.
    """
    rejected_text = when(lines.is_rejected(), col("line_text"))
    parsed = lines.parse_lines(text, nodes).withColumn("line_text", rejected_text)
    with Scratch(text.sparkSession) as scratch:
        if quarantine_path or strict:
            parsed = scratch.table("parsed", parsed)
        rejected = lines.get_rejected_lines(parsed).drop("line_id")
        if quarantine_path:
            rejected = publish(rejected, quarantine_path)
        if strict and (example := rejected.first()):
            detail = (
                f"are listed in {quarantine_path}" if quarantine_path else "were found"
            )
            raise RejectedLinesError(
                f"{rejected.count()} rejected lines {detail}; one is "
                f"{example.reason} in {example.file_name}: {example.line_text!r}"
            )
        yield parsed.filter(col("status") == "valid").drop("line_text", "status")


def export_renumbered(
    edges: DataFrame, nodes: DataFrame, mapping_path: str, text_path: str
) -> tuple[DataFrame, str]:
    """Export a graph as text with ids remapped to 0 to N-1, contiguous within each ``site_id``.

    Returns the published ``(old_id, new_id)`` mapping and the directory of the text files.
    """
    order = [asc_nulls_last("site_id"), "id"]
    numbered = running_totals(nodes.select("id", "site_id"), order, {"place": lit(1)})
    mapping = publish(
        numbered.selectExpr("id AS old_id", "place - 1 AS new_id"), mapping_path
    )
    remapped_edges = join_endpoints(edges, mapping.toDF("id", "new")).selectExpr(
        "src_new AS src", "dst_new AS dst", "weight"
    )
    return mapping, write_edge_text(remapped_edges, text_path)
