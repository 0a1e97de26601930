"""Reports on computed ranks ``(id, rank, ...)``, which must include every node."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    covar_pop,
    desc,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from linkloom.functions.numeric import sum_where
from linkloom.operators.edges import join_endpoints
from linkloom.operators.pagerank import DAMPING, with_out_weights
from linkloom.plans.ordering import running_totals, top_per_group
from linkloom.plans.scratch import materialize
from linkloom.plans.skew import lookup_join


def relative_score(value_col: str, node_count: int) -> Column:
    """Return a rank relative to the mean, rounded to 6 decimals so float error breaks no ties."""
    return F.round(col(value_col) * node_count, 6)


def top_nodes(
    ranks: DataFrame, edges: DataFrame, details: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` nodes with ``position``, ``in_degree`` and ``details`` columns."""
    scored = ranks.select(
        (-relative_score("rank", ranks.count())).alias("order"), "id", "rank"
    )
    # At most ``count`` rows remain from here on, which bounds the collected list and broadcasts.
    sorted_nodes = sort_array(collect_list(struct("order", "id", "rank")))
    top_ranked = (
        scored.orderBy("order", "id")
        .limit(count)
        .agg(sorted_nodes.alias("nodes"))
        .select(posexplode("nodes").alias("index", "node"))
        .select((col("index") + 1).alias("position"), "node.id", "node.rank")
    )
    in_degrees = (
        edges.select(col("dst").alias("id"))
        .join(broadcast(top_ranked), "id", "left_semi")
        .groupBy("id")
        .agg(F.count("*").alias("in_degree"))
    )
    enriched = details.join(broadcast(top_ranked), "id")
    return enriched.join(broadcast(in_degrees), "id", "left").fillna({"in_degree": 0})


def top_nodes_per_site(ranks: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` nodes per non-null ``site_id``, with the site's total rank."""
    order = [relative_score("rank", ranks.count()).desc(), "id"]
    ranks_with_site = ranks.dropna(subset="site_id")
    totals = ranks_with_site.groupBy("site_id").agg(F.sum("rank").alias("site_rank"))
    top_ranked = top_per_group(ranks_with_site, ["site_id"], order, count)
    return top_ranked.join(totals, "site_id").select(
        "site_id", "position", "id", "rank", "site_rank"
    )


def with_rank_positions(ranks: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` and a running ``cumulative_rank``, in descending rank order."""
    scored = ranks.withColumn("_score", relative_score("rank", ranks.count()))
    increments = {"position": lit(1), "cumulative_rank": "rank"}
    return running_totals(scored, [desc("_score"), "id"], increments).drop("_score")


def quantiles(
    ranks: DataFrame, permilles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate ``(permille, rank)`` to within ``N / accuracy`` positions via a mergeable sketch."""
    fractions = [permille / 1000 for permille in permilles]
    percentiles = ranks.agg(
        lit(list(permilles)).alias("permille"),
        percentile_approx("rank", fractions, accuracy).alias("rank"),
    )
    return percentiles.select(inline(arrays_zip("permille", "rank")))


def top_contributors(
    ranks: DataFrame, edges: DataFrame, count: int, damping: float = DAMPING
) -> DataFrame:
    """Return each node's top ``count`` in-links by contributed rank, with ``flow`` and ``share``."""
    senders = with_out_weights(edges, ranks).select(
        col("id").alias("src"), "rank", "out_weight"
    )
    flow = _edge_flow("rank", "out_weight", damping).alias("flow")
    flows = materialize(lookup_join(edges, senders, ["src"]).select("src", "dst", flow))
    order = [relative_score("flow", ranks.count()).desc(), "src"]
    totals = flows.groupBy("dst").agg(F.sum("flow").alias("total"))
    return (
        top_per_group(flows, ["dst"], order, count)
        .join(totals, "dst")
        .select(
            "dst", "position", "src", "flow", try_divide("flow", "total").alias("share")
        )
    )


def site_flows(
    ranks: DataFrame, edges: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Return total rank and internal, inbound, outbound and dangling flow per non-null site."""
    nodes = materialize(with_out_weights(edges, ranks.select("id", "site_id", "rank")))
    endpoints = array(
        struct(col("src_site_id").alias("site_id"), lit(True).alias("sends")),
        struct(col("dst_site_id").alias("site_id"), lit(False).alias("sends")),
    )
    is_source = col("sends")
    is_internal = col("internal")
    link_flows = (
        join_endpoints(edges, nodes.drop("dangling"))
        .select(
            inline(endpoints),
            col("src_site_id").eqNullSafe(col("dst_site_id")).alias("internal"),
            _edge_flow("src_rank", "src_out_weight", damping).alias("flow"),
        )
        .groupBy("site_id")
        .agg(
            sum_where(is_source & is_internal, "flow").alias("internal_flow"),
            sum_where(~is_source & ~is_internal, "flow").alias("inflow"),
            sum_where(is_source & ~is_internal, "flow").alias("outflow"),
        )
    )
    site_totals = nodes.groupBy("site_id").agg(
        F.sum("rank").alias("site_rank"),
        (sum_where(col("dangling"), "rank") * damping).alias("dangling_flow"),
    )
    return (
        site_totals.dropna(subset="site_id")
        .join(link_flows, "site_id", "left")
        .fillna(0.0)
        .select(
            "site_id",
            "site_rank",
            "internal_flow",
            "inflow",
            "outflow",
            "dangling_flow",
        )
    )


def spearman(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return one row with ``node_count`` and each column pair's Spearman correlation ``<a>_<b>``.

    Tied values get their average rank. The correlation is null if either column is constant.
    """
    measures = sorted({measure for pair in column_pairs for measure in pair})
    numeric_df = df.select("id", *(col(measure).cast("double") for measure in measures))
    values = materialize(numeric_df.unpivot("id", measures, "measure", "value"))
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("ties"))
    average_ranks = running_totals(
        counts, ["value"], {"last": "ties"}, within=["measure"]
    ).select("measure", "value", (col("last") - (col("ties") - 1) / 2).alias("place"))
    ranked = (
        lookup_join(values, average_ranks, ["measure", "value"])
        .groupBy("id")
        .pivot("measure", measures)
        .agg(F.max("place"))
    )

    def correlation(a: str, b: str) -> Column:
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        stddev_product = stddev_pop(a) * stddev_pop(b)
        return when(both_vary, try_divide(covar_pop(a, b), stddev_product)).alias(
            f"{a}_{b}"
        )

    return ranked.agg(
        F.count("*").alias("node_count"), *(correlation(a, b) for a, b in column_pairs)
    )


def _edge_flow(rank_col: str, out_weight_col: str, damping: float) -> Column:
    """Return the rank propagated along an edge in one iteration."""
    return try_divide("weight", out_weight_col) * col(rank_col) * damping
