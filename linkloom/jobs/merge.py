"""Merge updates into published tables.

Row-level merges add a ``status`` column (``kept``, ``updated`` or ``inserted``) relative to the
first published version of the table, which makes them idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from linkloom.jobs.ingest import checked_lines
from linkloom.operators.blocks import Blocking
from linkloom.operators.changes import (
    latest_states,
    to_link_states,
    get_invalid_changes,
)
from linkloom.operators.lines import deduplicate_edge_lines, number_files
from linkloom.sources.published import PublishedTable, publish


def merge_changes(
    change_feed: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Merge each edge's latest valid change into a published table; quarantine invalid changes."""
    publish(get_invalid_changes(change_feed), quarantine_path)
    return _merge(
        latest_states(to_link_states(change_feed)), table_path, ["src", "dst"], "weight"
    )


def upsert_vector(updates: DataFrame, table_path: str) -> DataFrame:
    """Upsert entries into a published vector by ``id``."""
    return _merge(updates, table_path, ["id"], "value")


def publish_block_matrix(
    tiles: DataFrame, block_size: int, table_path: str
) -> DataFrame:
    """Publish a block matrix as a table that ``load_lines_into_tiles`` can update."""
    return publish(Blocking(block_size).tidy(tiles), table_path, block_size=block_size)


def load_lines_into_tiles(
    lines: DataFrame,
    block_size: int,
    table_path: str,
    *,
    nodes: DataFrame | int | None = None,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert edges from ``(file_name, line_id, line_text)`` into a new or existing block table.

    The last valid line for each edge sets its matrix entry. Invalid lines and lines with an id not
    in ``nodes`` (or a negative id, if ``nodes`` is omitted) are published to ``quarantine_path``,
    if set. If ``strict``, any rejected line fails the load and leaves the table unchanged.
    """
    blocking = Blocking(block_size)
    table = PublishedTable(lines.sparkSession, table_path)
    manifest = table.manifest()
    if manifest and (stored_size := manifest.notes.get("block_size")) != block_size:
        raise ValueError(f"{table_path} has block size {stored_size}, not {block_size}")
    with checked_lines(
        lines, 2**63 if nodes is None else nodes, quarantine_path, strict
    ) as valid_lines:
        edges = deduplicate_edge_lines(valid_lines, number_files(lines))
        tiles = (
            blocking.overwrite(table.read(), edges)
            if manifest
            else blocking.tile(edges)
        )
        return table.publish(tiles, block_size=block_size)


def _merge(updates: DataFrame, path: str, keys: list[str], value_col: str) -> DataFrame:
    """Upsert one row per key; a null value deletes the row."""
    table = PublishedTable(updates.sparkSession, path)
    target = table.read()
    if "status" not in target.columns:
        target = target.withColumn("status", lit("kept"))
    source = updates.select(
        *keys, col(value_col).alias("new_value"), lit(True).alias("changed")
    )
    is_unchanged = col("changed").isNull()
    status = (
        when(is_unchanged, col("status"))
        .when(col("status").isin("kept", "updated"), "updated")
        .otherwise("inserted")
    )
    new_value = when(is_unchanged, col(value_col)).otherwise(col("new_value"))
    merged = target.join(source, keys, "full").withColumns(
        {value_col: new_value, "status": status}
    )
    return table.publish(
        merged.select(target.columns).filter(col(value_col).isNotNull())
    )
