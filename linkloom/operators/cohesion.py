"""Graph cohesion metrics: triangle counts, k-cores and co-citation. Self-loops are ignored."""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from linkloom.functions import core_levels
from linkloom.functions.numeric import or_zero
from linkloom.operators import traversal
from linkloom.operators.edges import join_endpoints
from linkloom.operators.matrix import with_reversed_edges
from linkloom.plans.loop import LinkLoop
from linkloom.plans.ordering import top_per_group
from linkloom.plans.scratch import intermediates, leaves_only_its_result, materialize
from linkloom.plans.sizing import partition_count
from linkloom.plans.skew import lookup_join
from linkloom.plans.stripes import Stripes, apply_messages, unpack, should_pack
from linkloom.validation import require_at_least_one

logger = logging.getLogger(__name__)

# A source with more targets than fit in one block is treated as a hub.
_TARGETS_PER_BLOCK = 500
_PAIRS_PER_TASK = 1_500_000
# A frontier of at most this many nodes, or one node per this many edges, is considered small:
# it may consist only of the ends of long chains.
_THIN_FRONT = 10_000
_TALLIES = "array<struct<core bigint, count bigint>>"


@leaves_only_its_result
def triangle_counts(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(id, neighbours, triangles, clustering)`` for every node, ignoring edge direction.

    Edges are oriented towards the higher-degree endpoint, so each triangle is found once, from its
    lowest-degree vertex. Out-degrees are then at most the square root of twice the edge count,
    which bounds the adjacency lists being intersected regardless of hub size.
    """
    undirected = materialize(_undirected_edges(edges))
    degrees = materialize(_degrees(undirected))
    oriented = join_endpoints(undirected, degrees).filter(
        "array(src_degree, src) < array(dst_degree, dst)"
    )
    adjacency = materialize(
        oriented.groupBy("src").agg(collect_list("dst").alias("above"))
    )
    exploded = adjacency.withColumn("dst", explode("above"))
    triples = lookup_join(exploded, adjacency.toDF("dst", "beyond"), ["dst"]).select(
        "src", "dst", explode(array_intersect("above", "beyond")).alias("tip")
    )
    counts = (
        triples.select(explode(array("src", "dst", "tip")).alias("id"))
        .groupBy("id")
        .count()
    )
    degree = or_zero("degree")
    triangles = or_zero("count")
    clustering = or_zero(try_divide(2 * triangles, degree * (degree - 1.0)))
    node_stats = (
        nodes.select("id").join(degrees, "id", "left").join(counts, "id", "left")
    )
    return node_stats.select("id", degree, triangles, clustering).toDF(
        "id", "neighbours", "triangles", "clustering"
    )


@leaves_only_its_result
def core_numbers(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(id, core)``, the largest k whose k-core contains the node, ignoring edge direction.

    Estimates start at the degree and decrease to the h-index of the neighbours' estimates. See
    Montresor et al., "Distributed k-Core Decomposition", IEEE TPDS 24(2), 2013. Each node keeps a
    histogram of its neighbours' estimates, capped at its own, so only nodes whose estimate just
    decreased send messages and only their neighbours recompute. The iteration count grows with the
    graph, so large graphs are packed into stripes, where iterations with few updates are cheap.
    """
    with LinkLoop(_undirected_edges(edges)) as loop:
        cores = (
            _compute_striped_core_numbers(loop)
            if should_pack(loop)
            else _compute_core_numbers(loop)
        )
    return nodes.join(cores, "id", "left").select(
        "id", or_zero("core").cast("int").alias("core")
    )


@leaves_only_its_result
def co_citation(edges: DataFrame, min_shared: int) -> DataFrame:
    """Return ``(id_a, id_b, shared_sources, cosine)`` for pairs with at least ``min_shared`` common sources.

    ``cosine`` is the cosine similarity of their in-edge weights, which must be positive. Candidates
    are generated by prefix filtering: a qualifying pair still shares a source after each node
    excludes its ``min_shared - 1`` highest-degree hubs, so only the remaining sources generate
    pairs and the largest hubs generate none. Excluded hubs are then looked up for the candidates
    that could still reach the threshold. See Bayardo et al., "Scaling Up All Pairs Similarity
    Search", WWW 2007.

    Each pair is aggregated at its less cited node, from that node's lists of co-cited targets, so
    the many pairs below the threshold are filtered out in the task that generates them.
    """
    require_at_least_one(min_shared=min_shared)
    links = materialize(edges.filter(col("src") != col("dst")))
    # Scale by each target's maximum weight so the squares can neither overflow nor all underflow.
    target_stats = links.groupBy("dst").agg(
        F.max("weight").alias("heaviest"), F.count("*").alias("n")
    )
    citations = lookup_join(links, target_stats.filter(col("n") >= min_shared), ["dst"])
    citations = materialize(
        lookup_join(
            citations, _degrees(links).toDF("src", "degree"), ["src"], skewed_like=links
        ).selectExpr("src", "dst", "weight / heaviest AS weight", "degree", "n")
    )
    is_hub = col("degree") > _TARGETS_PER_BLOCK
    hub_links = citations.filter(is_hub)
    excluded_links = top_per_group(
        hub_links, ["dst"], [desc("degree"), desc("src")], min_shared - 1
    )
    excluded_links = materialize(excluded_links)
    excluded_hubs = sort_array(collect_list(struct("degree", "src", "weight"))).alias(
        "left_out"
    )
    norms = citations.groupBy("dst").agg(expr("sqrt(sum(weight * weight)) AS norm"))
    target_attrs = norms.join(
        excluded_links.groupBy("dst").agg(excluded_hubs), "dst", "left"
    )

    retained_hub_links = hub_links.join(excluded_links, ["src", "dst"], "left_anti")
    excluded_counts = excluded_links.groupBy(col("dst").alias("src")).agg(
        F.count("*").alias("spare")
    )
    pairs = _cocitation_pairs(
        citations.filter(~is_hub), retained_hub_links, excluded_counts
    )
    pairs = materialize(
        pairs.filter(col("shared") + or_zero("spare") >= min_shared).drop("spare")
    )
    # Every uncounted shared source is in the exclusion list with the smaller first element.
    use_src_list = get("src_left_out", 0) <= get("dst_left_out", 0)
    hubs_to_probe = when(use_src_list, col("src_left_out")).otherwise(
        col("dst_left_out")
    )
    probes = join_endpoints(
        pairs, materialize(target_attrs.withColumnRenamed("dst", "id"))
    ).select(
        *pairs.columns,
        (col("src_norm") * col("dst_norm")).alias("norms"),
        when(use_src_list, col("dst")).otherwise(col("src")).alias("other"),
        inline_outer(hubs_to_probe).alias("degree", "source", "weight"),
    )
    hub_lookup = hub_links.selectExpr(
        "src AS source", "dst AS other", "weight AS other_weight"
    )
    return (
        lookup_join(materialize(probes), hub_lookup, ["source", "other"], "left")
        .groupBy(
            least("src", "dst").alias("id_a"), greatest("src", "dst").alias("id_b")
        )
        .agg(
            expr("max(shared) + count(other_weight) AS shared_sources"),
            expr(
                "(max(dot) + nvl(sum(weight * other_weight), 0)) / max(norms) AS cosine"
            ),
        )
        .filter(col("shared_sources") >= min_shared)
    )


def _undirected_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated edges in both directions, without self-loops."""
    return (
        with_reversed_edges(edges.filter(col("src") != col("dst")))
        .select("src", "dst")
        .distinct()
    )


def _degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("src").alias("id")).agg(F.count("*").alias("degree"))


def _compute_core_numbers(loop: LinkLoop) -> DataFrame:
    """Iterate the core estimates to convergence, using one state row per node."""
    core = col("core")
    decrease_count = count_if(col("backed") < core).alias("falling")
    state = loop.save(loop.forward.totals(F.count("*").alias("core"))).withColumns(
        {"told": lit(0).cast("bigint"), "heard": array().cast(_TALLIES)}
    )
    for step in count(1):
        evaluated, totals = loop.save_and_total(
            _propagate_core_updates(loop, state), [decrease_count]
        )
        state = evaluated.select(
            "id", least(core, "backed").alias("core"), "told", "heard"
        )
        if not totals["falling"]:
            return state
        if step % traversal.STEPS_BETWEEN_LEAPS == 0:
            state = loop.save(
                state.drop("core").join(_cascade_decrements(loop, evaluated), "id")
            )


def _compute_striped_core_numbers(loop: LinkLoop) -> DataFrame:
    """Compute core numbers on packed stripes, cascading decrements only while the frontier stays small."""
    stripes = Stripes(loop)
    tiles = stripes.tiles()
    frontier_threshold = max(_THIN_FRONT, loop.edge_count / _THIN_FRONT)
    state, (frontier_size,) = apply_messages(
        loop, stripes.pack(_degrees(loop.edges)), None, core_levels.start
    )
    small_frontier_steps = 0
    while frontier_size:
        if small_frontier_steps == traversal.STEPS_BETWEEN_LEAPS:
            state = _cascade_striped_decrements(loop, stripes, state)
            small_frontier_steps = 0
        messages = tiles.send(state, core_levels.tell)
        state, (frontier_size,) = apply_messages(
            loop, state, messages, core_levels.hear
        )
        logger.info("%d core estimates fell", frontier_size)
        small_frontier_steps = (
            small_frontier_steps + 1 if frontier_size <= frontier_threshold else 0
        )
    return unpack(state, "id bigint, core bigint")


def _cascade_striped_decrements(
    loop: LinkLoop, stripes: Stripes, state: DataFrame
) -> DataFrame:
    """Like ``_cascade_decrements``, restricted to core levels from which an estimate just decreased."""
    evaluated = unpack(state, "id bigint, told bigint, backers bigint")
    with intermediates():
        critical_nodes = materialize(evaluated.filter("backers <= told"))
        active_levels = (
            critical_nodes.filter("backers < told").select("told").distinct()
        )
        critical_nodes = materialize(
            critical_nodes.join(broadcast(active_levels), "told")
        )
        cascade_edges = join_endpoints(
            loop.edges, critical_nodes.select("id", "told")
        ).filter("src_told = dst_told")
        seeds = critical_nodes.selectExpr("id", "IF(backers < told, 1, NULL) AS falls")
        decrements, _ = traversal.propagate_min_labels(
            cascade_edges, seeds, [traversal.PropagationSpec("falls")]
        )
        decrements = stripes.pack(decrements.filter("falls = 1").select("id"))
        return apply_messages(loop, state, decrements, core_levels.lower)[0]


def _propagate_core_updates(loop: LinkLoop, state: DataFrame) -> DataFrame:
    """Send changed ``core`` estimates to neighbours and add each node's new h-index as ``backed``.

    ``told`` is the last estimate sent, and ``heard`` is the histogram of neighbour estimates.
    A graph with m edges has at most 2 * sqrt(m) distinct estimates, which bounds the histogram size.
    """
    changed = state.filter("core != told").drop("heard")
    deltas_sql = (
        "inline(array((told AS core, -1L AS count), (core AS core, 1L AS count)))"
    )
    total = F.sum("count").alias("count")
    histogram = collect_list(struct("core", "count"))
    messages = (
        loop.forward.send(changed)
        .selectExpr("dst AS id", deltas_sql)
        .filter("core > 0")
        .groupBy("id", "core")
        .agg(total)
    )
    updated_histograms = (
        state.join(messages.groupBy("id").agg(histogram.alias("news")), "id")
        .selectExpr("id", "core AS own", "inline(concat(heard, news))")
        .groupBy("id", least("core", "own").alias("core"))
        .agg(total)
        .filter("count > 0")
        .groupBy("id")
        .agg(histogram.alias("recount"))
    )
    return state.join(updated_histograms, "id", "left").select(
        "id",
        "core",
        col("core").alias("told"),
        coalesce("recount", "heard").alias("heard"),
        coalesce(_h_index(col("recount")), "core").alias("backed"),
    )


def _h_index(histogram: Column) -> Column:
    """Return the largest k such that a ``(core, count)`` histogram counts at least k values >= k."""

    def accumulate(acc: Column, bucket: Column) -> Column:
        cumulative_count = acc["counted"] + bucket["count"]
        best = greatest(acc["best"], least(cumulative_count, bucket["core"]))
        return struct(cumulative_count.alias("counted"), best.alias("best"))

    initial = expr("named_struct('counted', 0L, 'best', 0L)")
    return aggregate(sort_array(histogram, asc=False), initial, accumulate)["best"]


def _cascade_decrements(loop: LinkLoop, state: DataFrame) -> DataFrame:
    """Decrement a whole chain of dependent core estimates at once.

    A node's support is the number of neighbours whose estimate is at least its own. If the support
    equals the estimate, losing any supporting neighbour lowers the estimate. Decrements therefore
    propagate like reachability, which a traversal computes in few iterations.
    """
    support_sql = "aggregate(heard, 0L, (n, tally) -> n + IF(tally.core >= core, tally.count, 0L))"
    critical_nodes = materialize(
        state.filter(f"{support_sql} <= core").select("id", "core")
    )
    cascade_edges = join_endpoints(loop.edges, critical_nodes).filter(
        "src_core = dst_core"
    )
    state = state.select("id", "core", "backed")
    seeds = state.withColumn("falls", when(col("backed") < col("core"), 1))
    decrements, _ = traversal.propagate_min_labels(
        cascade_edges, seeds, [traversal.PropagationSpec("falls")]
    )
    return decrements.select(
        "id", least(col("core") - or_zero("falls"), "backed").alias("core")
    )


def _cocitation_pairs(
    links: DataFrame, hub_links: DataFrame, excluded_counts: DataFrame
) -> DataFrame:
    """Return candidate pairs of a target ``src`` and a more cited target ``dst``.

    ``shared`` counts their common sources and ``dot`` is the dot product of their weights.
    ``spare`` is the number of hubs excluded for ``src``, taken from ``excluded_counts``.
    """
    spark = links.sparkSession
    hub_links = materialize(hub_links.drop("degree"))
    hub_degrees = materialize(_degrees(hub_links).toDF("src", "degree"))
    hub_pair_count = hub_degrees.agg(F.sum(F.pow("degree", 2) / 2)).first()[0] or 0
    non_hub_pair_count = links.agg(F.sum(col("degree") / 2)).first()[0] or 0
    return (
        _cocited_target_lists(links)
        .unionByName(
            _hub_cocited_targets(
                hub_links, hub_degrees, partition_count(spark, 2 * hub_pair_count)
            )
        )
        .repartition(
            partition_count(
                spark, hub_pair_count + non_hub_pair_count, _PAIRS_PER_TASK
            ),
            "src",
        )
        .join(excluded_counts.hint("shuffle_hash"), "src", "left")
        .select("src", "spare", "weight", inline(arrays_zip("partners", "weights")))
        .filter("src != partners")
        .groupBy("src", col("partners").alias("dst"), "spare")
        .agg(F.count("*").alias("shared"), expr("sum(weight * weights) AS dot"))
    )


def _cocited_target_lists(links: DataFrame) -> DataFrame:
    """Return each link's target as ``src``, with its source's more cited targets and their weights."""
    targets = sort_array(collect_list(struct("n", "dst", "weight"))).alias("targets")
    target_lists = (
        links.groupBy("src")
        .agg(targets)
        .selectExpr("targets.dst ids", "targets.weight sizes")
    )
    return (
        target_lists.select("*", posexplode("ids").alias("place", "src"))
        .filter("place + 1 < size(ids)")
        .selectExpr(
            "src",
            "sizes[place] AS weight",
            "slice(ids, place + 2, size(ids)) AS partners",
            "slice(sizes, place + 2, size(ids)) AS weights",
        )
    )


def _hub_cocited_targets(
    links: DataFrame, hub_degrees: DataFrame, num_partitions: int
) -> DataFrame:
    """Like ``_cocited_target_lists``, with one pair per row, for hubs whose lists would be too long.

    Each source's targets are hashed into blocks, and each pair of blocks gets its own join key.
    """
    num_blocks = ceil(col("degree") / _TARGETS_PER_BLOCK)
    join_keys = ["source", "src_block", "dst_block"]

    def build_join_side(endpoint: str, other_endpoint: str) -> DataFrame:
        replicated = lookup_join(links, hub_degrees, ["src"]).select(
            col("src").alias("source"),
            col("dst").alias(endpoint),
            col("n").alias(f"{endpoint}_n"),
            col("weight").alias(f"{endpoint}_weight"),
            pmod(xxhash64("dst"), num_blocks).alias(f"{endpoint}_block"),
            explode(sequence(lit(0), num_blocks - 1)).alias(f"{other_endpoint}_block"),
        )
        return replicated.repartition(num_partitions, *join_keys).hint("merge")

    return (
        build_join_side("src", "dst")
        .join(build_join_side("dst", "src"), join_keys)
        .filter("src_n < dst_n OR (src_n = dst_n AND src < dst)")
        .selectExpr(
            "src",
            "src_weight weight",
            "array(dst) partners",
            "array(dst_weight) weights",
        )
    )
