"""Sparse vector algebra over ``(id, value)`` tables. Explicit zeros are preserved.

Where a function takes ``by``, the table holds multiple vectors, keyed by those columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by

from linkloom.functions.numeric import ColumnOrName, is_finite, or_zero
from linkloom.plans.skew import lookup_join


def get_latest_entries(
    changelog: DataFrame, order_by: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest finite value for each non-null id in a changelog."""
    valid_entries = changelog.filter(col("id").isNotNull() & is_finite("value"))
    return valid_entries.groupBy(*by, "id").agg(
        max_by("value", order_by).alias("value")
    )


def add(x: DataFrame, y: DataFrame) -> DataFrame:
    """Return ``x + y`` over the union of their ids."""
    return _outer_join_vectors(x, y).select(
        "id", (or_zero("x") + or_zero("y")).alias("value")
    )


def subtract(x: DataFrame, y: DataFrame) -> DataFrame:
    """Return ``x - y`` over the union of their ids."""
    return _outer_join_vectors(x, y).select(
        "id", (or_zero("x") - or_zero("y")).alias("value")
    )


def upsert(x: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``x``, overwriting existing ids and inserting new ones."""
    return _outer_join_vectors(x, updates).select(
        "id", coalesce("y", "x").alias("value")
    )


def scale(x: DataFrame, factor: float) -> DataFrame:
    """Multiply every entry by a scalar."""
    return x.withColumn("value", col("value") * float(factor))


def absolute(x: DataFrame) -> DataFrame:
    """Return the element-wise absolute value."""
    return x.withColumn("value", F.abs("value"))


def densify(x: DataFrame, nodes: DataFrame, name: str = "value") -> DataFrame:
    """The node table with the vector as a column, 0 where it stores nothing."""
    joined = nodes.join(x.select("id", col("value").alias(name)), "id", "left")
    return joined.withColumn(name, or_zero(name))


def to_distribution(x: DataFrame, nodes: DataFrame) -> DataFrame:
    """L1-normalise the vector over all nodes, or return a uniform distribution if its norm is 0."""
    dense = densify(x, nodes)
    node_count, norm = l1_norm(dense).first()
    return dense.withColumn(
        "value", col("value") / norm if norm else 1 / lit(node_count)
    )


def zero_nodes(x: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the indicator vector of the nodes where ``x`` is 0 or missing."""
    non_zero = x.filter(col("value") != 0)
    return nodes.join(non_zero, "id", "left_anti").select("id", lit(1.0).alias("value"))


def dot(x: DataFrame, y: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the dot product of each vector in ``x`` with the single vector ``y``, as ``(*by, dot)``."""
    if by:
        return inner_products(with_values(x, y, "dot"), ["dot"], by)
    return inner_products(
        x.join(y.select("id", col("value").alias("dot")), "id"), ["dot"]
    )


def with_values(
    df: DataFrame, y: DataFrame, name: str, *, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Look up the value of ``y`` for each row's ``id``, null if missing. Handles skewed ids."""
    values = y.select("id", col("value").alias(name))
    return lookup_join(df, values, ["id"], "left", skewed_like=skewed_like)


def inner_products(
    x: DataFrame, factor_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the inner product of ``value`` with each of ``factor_cols`` in a single pass."""
    sums = (
        or_zero(F.sum(col("value") * col(name))).alias(name) for name in factor_cols
    )
    return x.groupBy(*by).agg(*sums)


def l1_norm(x: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the number of stored entries and the L1 norm, as ``(*by, entries, l1_norm)``."""
    return x.groupBy(*by).agg(
        count("value").alias("entries"), or_zero(F.sum(F.abs("value"))).alias("l1_norm")
    )


def distance(x: DataFrame, y: DataFrame) -> DataFrame:
    """Return one row with the L1 and L-infinity distances between two vectors."""
    abs_diff = F.abs("value")
    return subtract(x, y).agg(
        or_zero(F.sum(abs_diff)).alias("residual"),
        or_zero(F.max(abs_diff)).alias("max_difference"),
    )


def _outer_join_vectors(x: DataFrame, y: DataFrame) -> DataFrame:
    value = col("value")
    return x.select("id", value.alias("x")).join(
        y.select("id", value.alias("y")), "id", "full"
    )
