"""Sparse matrix algebra over ``(src, dst, weight)`` tables. Stored zeros stay rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, try_divide

from linkloom.functions.numeric import floor_div
from linkloom.operators.vector import zero_nodes
from linkloom.plans.skew import lookup_join
from linkloom.validation import require_at_least_one


def transpose(matrix: DataFrame) -> DataFrame:
    """Transpose the matrix by swapping ``src`` and ``dst``."""
    return matrix.select(col("dst").alias("src"), col("src").alias("dst"), "weight")


def with_reversed_edges(matrix: DataFrame) -> DataFrame:
    """Emit each edge and its reverse in a single pass; ``forward`` is true for the original."""
    src, dst = col("src"), col("dst")
    directions = array(
        struct(src, dst, lit(True).alias("forward")),
        struct(dst.alias("src"), src.alias("dst"), lit(False).alias("forward")),
    )
    return matrix.select(inline(directions), *matrix.drop("src", "dst").columns)


def symmetrize(matrix: DataFrame) -> DataFrame:
    """Add the matrix to its transpose. This doubles the weight of self-loops."""
    return (
        with_reversed_edges(matrix)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def row_l1_sums(matrix: DataFrame) -> DataFrame:
    """Return the out-weight vector: the sum of absolute weights for each source."""
    return matrix.groupBy(col("src").alias("id")).agg(
        F.sum(F.abs("weight")).alias("value")
    )


def dangling_nodes(matrix: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes that have no outgoing edges, or only zero-weight ones."""
    return zero_nodes(row_l1_sums(matrix), nodes).select("id")


def divide_rows(matrix: DataFrame, divisors: DataFrame) -> DataFrame:
    """Divide each matrix row by its entry in the ``divisors`` vector.

    Rows without a divisor are unchanged, and rows whose divisor is 0 are dropped.
    """
    divisor = coalesce("value", lit(1.0))
    return (
        _join_vector(matrix, divisors, "src", "left")
        .filter(divisor != 0)
        .select("src", "dst", (col("weight") / divisor).alias("weight"))
    )


def transitions(matrix: DataFrame) -> DataFrame:
    """Add ``out_weight`` and ``prob``, the signed ratio ``weight / out_weight``.

    Rows of dangling nodes are dropped. The matrix is read more than once, so materialize it first
    if it is expensive to compute.
    """
    out_weights = row_l1_sums(matrix).filter(col("value") > 0)
    return _join_vector(matrix, out_weights, "src").select(
        *matrix.columns,
        col("value").alias("out_weight"),
        try_divide("weight", "value").alias("prob"),
    )


def multiply(
    matrix: DataFrame, vector: DataFrame, transposed: bool = False
) -> DataFrame:
    """Multiply the matrix, or its transpose, by a vector.

    The result only contains ids with at least one matrix entry that joins to the vector.
    """
    join_key, group_key = ("src", "dst") if transposed else ("dst", "src")
    return (
        _join_vector(matrix, vector, join_key)
        .groupBy(col(group_key).alias("id"))
        .agg(F.sum(col("weight") * col("value")).alias("value"))
    )


def partial_products(
    matrix: DataFrame, vector: DataFrame, block_size: int
) -> DataFrame:
    """Return the transposed product per block of source ids, as ``(src_block, id, value)``."""
    require_at_least_one(block_size=block_size)
    return (
        _join_vector(matrix, vector, "src")
        .groupBy(
            floor_div("src", block_size).alias("src_block"), col("dst").alias("id")
        )
        .agg(F.sum(col("weight") * col("value")).alias("value"))
    )


def _join_vector(
    matrix: DataFrame, vector: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    return lookup_join(
        matrix, vector.select(col("id").alias(join_key), "value"), [join_key], how
    )
