"""Point-in-time PageRank, computed from a write log with ``seen_at`` timestamps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, trunc, when

from linkloom.functions.numeric import utc_date
from linkloom.operators.edges import filter_edges_by_nodes, get_valid_writes
from linkloom.operators.pagerank import DAMPING, RankingSpec, compute_rankings


def get_observed_months(write_log: DataFrame) -> list[date]:
    """Return the first day of each UTC month that appears in the log, in ascending order.

    The result has at most one row per calendar month, so it is safe to collect.
    """
    months = write_log.select(_observed_month()).dropna().distinct()
    return sorted(month for (month,) in months.collect())


def pagerank_at_month_ends(
    write_log: DataFrame,
    nodes: DataFrame,
    months: Sequence[date],
    steps: int,
    damping: float = DAMPING,
) -> dict[date, DataFrame]:
    """Return ``(id, rank)`` for the graph snapshot at the end of each month.

    Each edge gets one weight column per month, so all months share one scan of the log and one
    iteration loop. Pass about a dozen months per call to keep the rows narrow.
    """
    specs = [
        RankingSpec(f"rank_{i}", damping, weight=f"weight_{i}")
        for i in range(len(months))
    ]
    writes = get_valid_writes(write_log).select(
        "src", "dst", "weight", "seq", _observed_month()
    )
    writes = writes.filter(col("month") <= max(months))
    monthly_weights = (
        max_by("weight", when(col("month") <= month, col("seq"))).alias(spec.weight)
        for month, spec in zip(months, specs)
    )
    edges = (
        filter_edges_by_nodes(writes, nodes).groupBy("src", "dst").agg(*monthly_weights)
    )
    ranks = compute_rankings(edges, nodes.select("id"), specs, steps)
    return {
        month: ranks.select("id", col(spec.name).alias("rank"))
        for month, spec in zip(months, specs)
    }


def _observed_month() -> Column:
    return trunc(utc_date("seen_at"), "month").alias("month")
