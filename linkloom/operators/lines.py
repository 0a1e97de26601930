"""Parse, validate and audit edge-list lines with schema ``(file_name, line_id, line_text)``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
    when,
)

from linkloom.functions.edge_text import is_comment, classify_line, split_fields
from linkloom.functions.numeric import is_finite, order_key
from linkloom.operators.node_set import NodeSet
from linkloom.plans.ordering import running_totals
from linkloom.plans.scratch import materialize
from linkloom.plans.skew import lookup_join

# Statuses are listed in order of precedence; a line gets the first one that applies.
SKIPPED_STATUSES = ("blank", "comment")
REJECTED_STATUSES = ("malformed", "bad_weight", "unknown_node")
STATUSES = (*SKIPPED_STATUSES, *REJECTED_STATUSES, "valid")

# Up to this many file names are sorted on the driver, which saves several Spark jobs.
_MAX_LISTED_FILES = 10_000


def drop_comments(lines: DataFrame) -> DataFrame:
    """Drop the lines that start with ``//``, ignoring indentation."""
    return lines.filter(~is_comment("line_text"))


def parse_lines(
    lines: DataFrame, nodes: DataFrame | NodeSet | int | None = None
) -> DataFrame:
    """Add ``src``, ``dst``, ``weight`` and ``status`` columns to every line.

    Ids are validated against ``nodes`` if given; an integer N means the ids 0 to N-1. Only
    ``valid`` lines are guaranteed to have non-null ``src``, ``dst`` and ``weight``.
    """
    # The F.inline generator stops Spark from duplicating the string parsing in downstream filters.
    tokenized = struct(
        classify_line("line_text").alias("form"),
        split_fields("line_text").alias("fields"),
    )
    syntax_status = col("form")
    fields = col("fields")
    has_ids = syntax_status.isin("valid", "bad_weight")
    parsed_lines = lines.select("*", inline(array(tokenized))).select(
        *lines.columns,
        "form",
        when(has_ids, get(fields, 0).try_cast("bigint")).alias("src"),
        when(has_ids, get(fields, 1).try_cast("bigint")).alias("dst"),
        when(syntax_status == "valid", get(fields, 2).try_cast("double")).alias(
            "weight"
        ),
    )
    has_unknown_node = lit(False)
    if isinstance(nodes, int):
        has_unknown_node = (least("src", "dst") < 0) | (
            greatest("src", "dst") > nodes - 1
        )
    elif nodes is not None:
        parsed_lines = (nodes if isinstance(nodes, NodeSet) else NodeSet(nodes)).mark(
            parsed_lines
        )
        has_unknown_node = ~col("joins_nodes")
    # Syntactically valid numbers can still overflow their type.
    status = (
        when(~has_ids, syntax_status)
        .when(col("src").isNull() | col("dst").isNull(), "malformed")
        .when(col("weight").isNull() | ~is_finite("weight"), "bad_weight")
        .when(has_unknown_node, "unknown_node")
        .otherwise("valid")
    )
    return parsed_lines.select(
        *lines.columns, "src", "dst", "weight", status.alias("status")
    )


def is_rejected() -> Column:
    return col("status").isin(*REJECTED_STATUSES)


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines as ``(file_name, line_id, line_text, reason)``."""
    return parsed_lines.filter(is_rejected()).select(
        "file_name", "line_id", "line_text", col("status").alias("reason")
    )


def get_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """The good lines among parsed ones, as ``(src, dst, weight, file_name, line_id)``."""
    return parsed_lines.filter(col("status") == "valid").select(
        "src", "dst", "weight", "file_name", "line_id"
    )


def number_files(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, file_number)`` for each distinct file, numbered in name order."""
    file_names = lines.select(col("file_name").cast("binary")).distinct()
    local_names = file_names.limit(_MAX_LISTED_FILES + 1).toArrow().sort_by("file_name")
    if len(local_names) <= _MAX_LISTED_FILES:
        file_numbers = pa.array(range(len(local_names)), pa.int64())
        numbered_files = lines.sparkSession.createDataFrame(
            local_names.append_column("file_number", file_numbers)
        )
    else:
        numbered_files = materialize(
            running_totals(file_names, ["file_name"], {"file_number": lit(1)})
        )
    return numbered_files.withColumn("file_name", col("file_name").cast("string"))


def deduplicate_edge_lines(
    valid_lines: DataFrame, numbered_files: DataFrame, others: Sequence[str] = ()
) -> DataFrame:
    """Keep the last edge for each ``(src, dst)``, ordered by file number and then by line id.

    ``numbered_files`` is the output of ``number_files``. Unlike file names, file numbers are
    fixed-width, so Spark can use a hash aggregate instead of sorting the lines.
    ``others`` lists additional columns to keep, such as ``file_number``.
    """
    numbered_lines = lookup_join(
        valid_lines, numbered_files, ["file_name"], "left"
    ).fillna({"file_number": -1})
    keyed_lines = numbered_lines.withColumn(
        "order", order_key("file_number", "line_id")
    )
    latest_values = (max_by(name, "order").alias(name) for name in ("weight", *others))
    return keyed_lines.groupBy("src", "dst").agg(*latest_values)


def audit_files(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count each file's lines by status and report the first line that would fail a strict load."""
    status_counts = materialize(
        parse_lines(lines, nodes)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            *(
                count_if(col("status") == status).alias(f"{status}_lines")
                for status in STATUSES
            ),
            F.min(when(is_rejected(), col("line_id"))).alias("first_bad_id"),
        )
    )
    # Count the lines up to the first rejected one to get its line number without sorting the file.
    first_bad_ids = status_counts.select("file_name", "first_bad_id").dropna()
    first_bad_lines = (
        lookup_join(lines.select("file_name", "line_id"), first_bad_ids, ["file_name"])
        .filter(col("line_id") <= col("first_bad_id"))
        .groupBy("file_name")
        .agg(count("*").alias("first_bad_line"))
    )
    return (
        status_counts.drop("first_bad_id")
        .join(first_bad_lines, "file_name", "left")
        .withColumn("passes", col("first_bad_line").isNull())
    )
