"""Build clean edge tables from raw write logs and event sequences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from linkloom.functions.numeric import ColumnOrName, is_finite
from linkloom.operators.node_set import NodeSet
from linkloom.plans.ordering import with_next
from linkloom.plans.skew import lookup_join


def get_valid_writes(write_log: DataFrame) -> DataFrame:
    """Return the rows with non-null ``src`` and ``dst`` and a finite weight."""
    return write_log.filter(
        col("src").isNotNull() & col("dst").isNotNull() & is_finite("weight")
    )


def get_latest_edges(
    write_log: DataFrame, order_by: ColumnOrName = "seq", others: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid write for each ``(src, dst)``, including its ``others`` columns.

    Later weights overwrite earlier ones; they are never summed.
    """
    latest_values = (max_by(name, order_by).alias(name) for name in ("weight", *others))
    return get_valid_writes(write_log).groupBy("src", "dst").agg(*latest_values)


def endpoint_columns(endpoint: str, columns: Sequence[str]) -> list[Column]:
    """Alias node columns for an edge join: ``id`` to ``<endpoint>``, ``x`` to ``<endpoint>_x``."""
    return [
        col(name).alias(endpoint if name == "id" else f"{endpoint}_{name}")
        for name in columns
    ]


def join_endpoints(
    edges: DataFrame,
    nodes: DataFrame,
    how: str = "inner",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a node table on both endpoints, adding each column ``x`` as ``src_x`` and ``dst_x``."""
    skewed_like = edges if skewed_like is None else skewed_like
    for endpoint in ("src", "dst"):
        lookup_df = nodes.select(endpoint_columns(endpoint, nodes.columns))
        edges = lookup_join(edges, lookup_df, [endpoint], how, skewed_like=skewed_like)
    return edges


def filter_edges_by_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges whose endpoints both exist in ``nodes``."""
    return NodeSet(nodes).keep(edges)


def filter_positive_edges(edges: DataFrame) -> DataFrame:
    """Return the edges with a positive weight, which are the ones a random walk can follow."""
    return edges.filter(col("weight") > 0)


def aggregate_edges_by_group(
    edges: DataFrame, nodes: DataFrame, group_col: str
) -> DataFrame:
    """Sum edge weights between groups of nodes that share a non-null ``group_col`` value.

    Edges within a group become a self-loop on that group.
    """
    node_groups = nodes.select("id", col(group_col).alias("group")).dropna()
    return (
        join_endpoints(edges, node_groups)
        .groupBy(col("src_group").alias("src"), col("dst_group").alias("dst"))
        .agg(F.sum("weight").alias("weight"))
    )


def sequence_edges(
    events: DataFrame,
    sequence_col: str,
    order_by: Sequence[str],
    node_col: str,
    weight_col: str,
) -> DataFrame:
    """Build edges between the nodes of consecutive events in a sequence, summing weights per pair.

    Ties in ``order_by`` are broken by node and then by weight. Each transition takes the weight of
    its first event. None of the given columns may contain nulls.
    """
    events_with_next = with_next(
        events, [*order_by, node_col, weight_col], within=[sequence_col]
    )
    return (
        events_with_next.filter(col("next").isNotNull())
        .groupBy(col(node_col).alias("src"), col("next")[node_col].alias("dst"))
        .agg(F.sum(weight_col).alias("weight"))
    )
