"""Profiling statistics for a graph or its raw edge log, computed before ranking."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count_if,
    expr,
    lit,
    max_by,
    spark_partition_id,
    xxhash64,
)

from linkloom.functions.numeric import floor_div, or_zero, sum_where
from linkloom.operators.edges import filter_edges_by_nodes, get_valid_writes
from linkloom.operators.matrix import with_reversed_edges
from linkloom.plans.skew import lookup_join
from linkloom.validation import require_fraction

# The frequent-items sketch overcounts by at most this factor * row count / tracked items.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCHES_PER_MERGE = 512


def summarize_log(log: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row with counts of rejected and superseded rows and cleaned-graph statistics."""
    weight = col("weight")
    is_outgoing = col("forward")
    latest_edges = (
        filter_edges_by_nodes(
            get_valid_writes(log.select("src", "dst", "weight", "seq")), nodes
        )
        .groupBy("src", "dst")
        .agg(max_by("weight", "seq").alias("weight"), F.count("*").alias("writes"))
    )
    per_node = (
        with_reversed_edges(latest_edges)
        .groupBy("src")
        .agg(
            sum_where(is_outgoing, "writes").alias("writes"),
            count_if(is_outgoing).alias("edges"),
            count_if(is_outgoing & (col("src") == col("dst"))).alias("self_loops"),
            count_if(is_outgoing & (weight == 0)).alias("zero_edges"),
            count_if(is_outgoing & (weight < 0)).alias("negative_edges"),
            bool_or(is_outgoing & (weight != 0)).cast("int").alias("senders"),
            bool_or(~is_outgoing).cast("int").alias("receivers"),
            lit(1).alias("linked"),
        )
        .drop("src")
    )
    counters = per_node
    for df, name in ((log, "input_rows"), (nodes, "nodes")):
        row_count = df.agg(F.count("*").alias(name))
        counters = counters.unionByName(row_count, allowMissingColumns=True)
    totals = counters.agg(
        *(or_zero(F.sum(name)).alias(name) for name in counters.columns)
    )
    return totals.selectExpr(
        "input_rows",
        "input_rows - writes AS rejected_rows",
        "writes - edges AS superseded_rows",
        "edges",
        "self_loops",
        "zero_edges",
        "negative_edges",
        "nodes",
        "nodes - senders AS dangling_nodes",
        "nodes - receivers AS unlinked_nodes",
        "nodes - linked AS isolated_nodes",
    )


def compute_fingerprint(df: DataFrame) -> str:
    """Return a short, order-independent fingerprint of a set of distinct rows."""
    count, digest = df.agg(
        F.count("*"), or_zero(bit_xor(xxhash64(*df.columns)))
    ).first()
    return f"{count:x}-{digest % 2**64:016x}"


def in_degrees(edges: DataFrame) -> DataFrame:
    """Return the in-degrees as a vector ``(id, value)``."""
    return edges.groupBy(col("dst").alias("id")).agg(F.count("*").alias("value"))


def edge_counts(edges: DataFrame) -> DataFrame:
    """Return ``(id, out_degree, in_degree)`` for every id that appears in an edge."""
    is_outgoing = col("forward")
    return (
        with_reversed_edges(edges)
        .groupBy(col("src").alias("id"))
        .agg(
            count_if(is_outgoing).alias("out_degree"),
            count_if(~is_outgoing).alias("in_degree"),
        )
    )


def node_degrees(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute degrees, absolute weight sums, mutual links and external referring sites per node.

    ``nodes`` is ``(id, site_id)``. ``edges`` is scanned more than once, so materialize it first if
    it is expensive to compute.
    """
    is_outgoing = col("forward")
    abs_weight = F.abs("weight")
    is_mutual = (F.count("*") == 2) & (col("src") != col("dst"))
    per_neighbour = (
        with_reversed_edges(edges)
        .groupBy("src", "dst")
        .agg(
            count_if(is_outgoing).alias("out_degree"),
            count_if(~is_outgoing).alias("in_degree"),
            sum_where(is_outgoing, abs_weight).alias("out_weight"),
            sum_where(~is_outgoing, abs_weight).alias("in_weight"),
            is_mutual.cast("int").alias("mutual_links"),
        )
    )
    measures = per_neighbour.drop("src", "dst").columns
    degrees = per_neighbour.groupBy(col("src").alias("id")).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
    sites = nodes.select("id", "site_id").dropna()
    referring_sites = (
        lookup_join(
            edges.select("src", "dst"), sites.withColumnRenamed("id", "src"), ["src"]
        )
        .select(col("dst").alias("id"), "site_id", lit(False).alias("own"))
        .unionByName(sites.withColumn("own", lit(True)))
        .groupBy("id", "site_id")
        .agg(bool_or("own").alias("own"))
        .groupBy("id")
        .agg(count_if(~col("own")).alias("referring_sites"))
    )
    return (
        nodes.select("id")
        .join(degrees, "id", "left")
        .join(referring_sites, "id", "left")
        .fillna(0)
    )


def find_heavy_hitters(
    df: DataFrame, key: str, share: float, error: float
) -> DataFrame:
    """Return ``(<key>, row_count)`` for non-null keys that occur in at least ``share`` of the rows.

    Counts are overestimated by at most ``error`` times the number of rows, so keys within ``error``
    of the threshold may also be returned. Scans the input once and shuffles only fixed-size
    sketches, which are merged in two levels.
    """
    require_fraction(share=share, error=error)
    if error > share / 2:
        raise ValueError(
            f"error must be at most half the share, got {error} and {share}"
        )
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / error)
    max_candidates = math.ceil(1 / (share - error))
    sketches = (
        df.select(col(key).alias("item"), spark_partition_id().alias("part"))
        .dropna(subset="item")
        .groupBy(floor_div("part", _SKETCHES_PER_MERGE))
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
            F.count("*").alias("total"),
        )
    )
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("total").alias("total"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "total"
        )
        .filter(col("count") / col("total") >= share)
        .select(col("item").alias(key), col("count").alias("row_count"))
    )
