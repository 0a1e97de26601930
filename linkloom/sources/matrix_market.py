"""Sparse matrices as Matrix Market coordinate files (Boisvert, Pozo and Remington, NIST 1996).

A file has a banner, a size line with the row, column and entry counts, and then one line per
entry, with 1-based indexes. Lines that start with ``%`` are comments. A large matrix is a directory
of such files that declare the same shape and each hold a subset of its entries.

Files are read with Spark's text source, so large files are split across tasks on any file system.
Output is partitioned into ``first_row=a/last_row=b`` directories, which enables partition pruning
when reading a range of rows.
"""

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    format_string,
    get,
    greatest,
    inline,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    split,
    struct,
    trim,
    when,
)

from linkloom.functions.numeric import is_finite, or_zero, order_key
from linkloom.plans.ordering import RANGE_COLUMN, assign_ranges
from linkloom.plans.scratch import Scratch, materialize
from linkloom.plans.sizing import partition_count
from linkloom.plans.skew import lookup_join
from linkloom.sources.published import PublishedTable, publish
from linkloom.validation import require_at_least_one

# Field types and symmetries supported by the reader. The writer uses the first of each.
FIELDS = ("real", "integer", "pattern")
SYMMETRIES = ("general", "symmetric", "skew-symmetric")
_MATRIX_TYPES = list(product(FIELDS, SYMMETRIES))
_BANNERS = [
    f"%%MatrixMarket matrix coordinate {field} {symmetry}"
    for field, symmetry in _MATRIX_TYPES
]

_ROW_RANGE = ("first_row", "last_row")
_MAX_INDEX = 2**63 - 1
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMERIC_LINE_PATTERN = (
    rf"\A{_INTEGER_PATTERN} {_INTEGER_PATTERN}(?: {_DECIMAL_PATTERN})?\z"
)


class MatrixMarketError(ValueError):
    """Raised when a file is malformed or its contents do not match its header."""


@dataclass(frozen=True)
class MatrixMarket:
    """Matrix ``cells`` as ``(row_index, col_index, weight)``, plus sizes from the headers read."""

    cells: DataFrame
    n_rows: int
    n_columns: int
    entries: int

    def edges(self) -> DataFrame:
        """The cells as ``(src, dst, weight)``, with ids from 0."""
        return self.cells.selectExpr(
            "row_index - 1 AS src", "col_index - 1 AS dst", "weight"
        )


def write_matrix_market(
    matrix: DataFrame,
    path: str,
    quarantine_path: str,
    cells_per_file: int | None = None,
) -> str:
    """Publish ``(src, dst, weight)`` as a square matrix, and return the folder of its files.

    Weights are written with enough digits to read back the very same doubles. A cell goes to the
    quarantine table, with a reason, if an id plus 1 is no positive 64-bit integer or if its weight
    is not finite. Files hold about ``cells_per_file`` cells, or by default a task's share; one
    long row may span several. A matrix without cells is one file of size 0.
    """
    spark, (src, dst, weight) = matrix.sparkSession, map(col, ("src", "dst", "weight"))
    has_valid_ids = src.between(0, _MAX_INDEX - 1) & dst.between(0, _MAX_INDEX - 1)
    reason = when(has_valid_ids & is_finite(weight), None).when(
        has_valid_ids, "bad_weight"
    )
    with Scratch(spark) as scratch:
        validated_df = matrix.select(
            src, dst, weight, reason.otherwise("bad_index").alias("reason")
        )
        validated_df = scratch.table("cells", validated_df)
        publish(validated_df.filter("reason IS NOT NULL"), quarantine_path)
        cells = validated_df.filter("reason IS NULL").selectExpr(
            "src + 1L AS row", "dst + 1L AS column", "double(weight) AS weight"
        )
        num_cells, size = cells.agg(
            count("*"), or_zero(F.max(greatest("row", "column")))
        ).first()
        num_files = partition_count(spark, num_cells)
        if cells_per_file is not None:
            require_at_least_one(cells_per_file=cells_per_file)
            num_files = max(1, math.ceil(num_cells / cells_per_file))
        cells = scratch.table(
            "cells", assign_ranges(cells, ["row", "column"], num_files)
        )

        file_stats = cells.groupBy(RANGE_COLUMN).agg(
            F.min("row"), F.max("row"), count("*")
        )
        file_stats = (
            file_stats
            if num_cells
            else spark.range(1).selectExpr("0", "id", "id", "id")
        )
        file_stats = scratch.table(
            "extents", file_stats.toDF(RANGE_COLUMN, *_ROW_RANGE, "count")
        )
        header = concat(lit(f"{_BANNERS[0]}\n{size} {size} "), "count").alias("header")
        rows = cells.unionByName(
            file_stats.select(RANGE_COLUMN, header), allowMissingColumns=True
        )
        line = coalesce("header", concat_ws(" ", "row", "column", "weight")).alias(
            "value"
        )
        lines = (
            rows.join(broadcast(file_stats), RANGE_COLUMN)
            .repartitionById(num_files, RANGE_COLUMN)
            .sortWithinPartitions(*_ROW_RANGE, asc_nulls_first("row"), "column")
            .select(*_ROW_RANGE, line)
        )
        table = PublishedTable(
            spark, path, "text", _ROW_RANGE, options={"maxRecordsPerFile": "0"}
        )
        table.publish(lines, size=size, entries=num_cells)
    return table.paths()[0]


def read_matrix_market(
    spark: SparkSession, path: str, rows: tuple[int, int] | None = None
) -> MatrixMarket:
    """Read a file, directory or glob, or the latest version published by ``write_matrix_market``.

    ``rows`` is the inclusive range of row indexes to load. Comments and blank lines after the banner
    are skipped. Pattern entries get weight 1, and entries of a symmetric matrix are mirrored.
    Duplicate cells are preserved.

    Raises ``MatrixMarketError`` unless every file read has a supported banner, a size line, and
    exactly the declared number of well-formed, in-bounds entries, and all declare the same shape.
    """
    table = PublishedTable(spark, path)
    text_df = spark.read.text(table.paths() if table.manifest() else str(path))
    num_input_files = len(text_df.inputFiles())
    is_pruned = rows is not None and set(_ROW_RANGE) <= set(text_df.columns)
    if is_pruned:
        text_df = text_df.filter(
            (col("last_row") >= rows[0]) & (col("first_row") <= rows[1])
        )
    # Materialize so the text is parsed once and every consumer sees the same line order.
    lines = materialize(_parse_lines(text_df))
    headers = materialize(_extract_headers(lines))
    entries = lookup_join(lines.filter("has_content").drop("kind"), headers, ["file"])
    entries = entries.filter("place > size_place")
    num_files, *declared_sizes = _validate_files(headers, entries)
    if not is_pruned and num_files < max(1, num_input_files):
        raise MatrixMarketError(f"{path} has an empty file, or none")
    cells = entries.select(inline(_expand_entry_to_cells()))
    filtered_cells = cells.filter(col("row_index").between(*rows)) if rows else cells
    return MatrixMarket(filtered_cells, *declared_sizes)


def _expand_entry_to_cells() -> Column:
    def build_cell(row: str, column: str, sign: Column | int) -> Column:
        weight = (coalesce("weight", lit(1.0)) * sign).alias("weight")
        return struct(
            col(row).alias("row_index"), col(column).alias("col_index"), weight
        )

    original = build_cell("row", "column", 1)
    mirrored = build_cell(
        "column",
        "row",
        when(_is_matrix_type(symmetry="skew-symmetric"), -1).otherwise(1),
    )
    skip_mirror = _is_matrix_type(symmetry="general") | (col("row") == col("column"))
    return when(skip_mirror, array(original)).otherwise(array(original, mirrored))


def _parse_lines(text_df: DataFrame) -> DataFrame:
    """Parse each line into its file, its position (``place``) and any well-formed numeric fields."""
    line = trim(regexp_replace("value", r"\s\s++|[\t\x0B\f\r]", " "))
    # Exploding a one-element array stops Spark from re-evaluating the expression for every column.
    normalized_df = text_df.select(
        col("_metadata.file_path").alias("file"),
        order_key("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        explode(array(line)).alias("line"),
    )
    line = col("line")
    is_comment = col("line").startswith("%")
    fields = when(line.rlike(_NUMERIC_LINE_PATTERN), split(line, " "))
    known_banners = array(*(lit(banner.lower()) for banner in _BANNERS))
    return normalized_df.select("*", explode(array(fields)).alias("fields")).select(
        "file",
        "place",
        when(is_comment, array_position(known_banners, lower(line))).alias("kind"),
        (~is_comment & (line != "")).alias("has_content"),
        get("fields", 0).try_cast("bigint").alias("row"),
        get("fields", 1).try_cast("bigint").alias("column"),
        get("fields", 2).try_cast("double").alias("weight"),
        when(~line.rlike("[.eE]"), get("fields", 2).try_cast("bigint")).alias(
            "integer"
        ),
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's 1-based banner index (``kind``) and its size line's position and values."""
    content_position = when(col("has_content"), col("place"))
    size_aliases = {"row": "n_rows", "column": "n_columns", "integer": "entries"}
    return lines.groupBy("file").agg(
        min_by("kind", "place").alias("kind"),
        F.min(content_position).alias("size_place"),
        *(
            min_by(name, content_position).alias(alias)
            for name, alias in size_aliases.items()
        ),
    )


def _is_matrix_type(field: str | None = None, symmetry: str | None = None) -> Column:
    type_ids = [
        i
        for i, kind in enumerate(_MATRIX_TYPES, 1)
        if field in kind or symmetry in kind
    ]
    return col("kind").isin(type_ids)


def _validate_files(
    headers: DataFrame, entries: DataFrame
) -> tuple[int, int, int, int]:
    """Raise on invalid files; otherwise return ``(num_files, n_rows, n_columns, total_entries)``."""

    def is_false_or_null(condition: Column) -> Column:
        return ~coalesce(condition, lit(False))

    row, column = col("row"), col("column")
    has_valid_value = (
        when(_is_matrix_type(field="pattern"), col("weight").isNull())
        .when(_is_matrix_type(field="integer"), col("integer").isNotNull())
        .otherwise(is_finite("weight"))
    )
    is_in_bounds = row.between(1, col("n_rows")) & column.between(1, col("n_columns"))
    is_in_bounds &= _is_matrix_type(symmetry="general") | (row >= column)
    counts = entries.groupBy("file").agg(
        count("*").alias("found"),
        count_if(
            is_false_or_null(row.isNotNull() & column.isNotNull() & has_valid_value)
        ).alias("malformed"),
        count_if(~is_in_bounds).alias("outside"),
    )
    has_valid_size = expr("n_rows >= 0 AND n_columns >= 0 AND entries >= 0")
    has_valid_size &= _is_matrix_type(symmetry="general") | expr("n_rows = n_columns")
    count_error = format_string(
        "declares %d entries but has %d", "entries", or_zero("found")
    )
    error = (
        when(is_false_or_null(col("kind") > 0), "has a bad banner")
        .when(is_false_or_null(has_valid_size), "has no valid size line")
        .when(
            col("malformed") > 0, format_string("has %d malformed entries", "malformed")
        )
        .when(
            col("outside") > 0, format_string("has %d entries out of range", "outside")
        )
        .when(or_zero("found") != col("entries"), count_error)
    )
    shape = struct("n_rows", "n_columns")
    num_files, num_invalid, sample_error, min_shape, max_shape, total_entries = (
        headers.join(counts, "file", "left")
        .agg(
            count("*"),
            count(error),
            F.min(concat("file", lit(" "), error)),
            F.min(shape),
            F.max(shape),
            or_zero(F.sum("found")),
        )
        .first()
    )
    if num_invalid:
        raise MatrixMarketError(
            f"{num_invalid} of {num_files} files are refused; {sample_error}"
        )
    if min_shape != max_shape:
        raise MatrixMarketError(
            f"files declare the shapes {tuple(min_shape)} and {tuple(max_shape)}"
        )
    return num_files, *(max_shape or (0, 0)), total_entries
