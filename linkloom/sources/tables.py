"""Schemas and a reader for the Parquet tables in a crawl directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "graph_nodes": "id bigint, site_id bigint, url string",
    "graph_edges": "seq bigint, src bigint, dst bigint, weight double, seen_at timestamp",
    "edge_lines": "line_id bigint, file_name string, line_text string",
    "edge_changes": (
        "change_id bigint, src bigint, dst bigint, op string, weight double, "
        "changed_at timestamp, logged_at timestamp"
    ),
    "matrix_tiles": (
        "block_row bigint, block_col bigint, "
        "cells array<struct<local_row: int, local_col: int, weight: double>>"
    ),
    "vector_entries": "entry_id bigint, vector_name string, id bigint, val double",
    "vector_blocks": "block_id bigint, vals array<double>",
    "topic_targets": "topic string, node_id bigint, weight double",
    "node_reviews": "review_id bigint, node_id bigint, verdict string, reviewed_at timestamp",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_quantity double",
    "part": "p_partkey bigint",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and cast it to its schema. Fails fast on missing columns."""
    fields = StructType.fromDDL(SCHEMAS[name]).fields
    df = spark.read.parquet(f"{folder}/{name}.parquet").select(
        [field.name for field in fields]
    )
    for field, actual_field in zip(fields, df.schema.fields):
        if actual_field.dataType != field.dataType:
            df = df.withColumn(field.name, df[field.name].cast(field.dataType))
    return df
