"""Link prediction: suggest the links that each page is most likely to add.

A tenth of the links are masked, and a logistic model is trained to predict them from the rest. It
scores a pair by target popularity, site affinity and the presence of a reciprocal link.

Coefficients are clamped to be non-negative, so a page's best targets are guaranteed to be among
its in-neighbors and the top entries of two popularity rankings: per-site and global. Scanning each
ranking just deep enough to skip the page's existing links gives the exact top suggestions over all
pairs, with a candidate count that is linear in the size of the graph.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    sequence,
    sort_array,
    struct,
    when,
)

from linkloom.functions.numeric import uniform
from linkloom.models.linear import FitResult, LinearModel, fit_logistic
from linkloom.operators.edges import filter_edges_by_nodes, endpoint_columns
from linkloom.operators.profile import edge_counts
from linkloom.plans.ordering import running_totals, top_per_group
from linkloom.plans.scratch import materialize
from linkloom.plans.sizing import partition_count
from linkloom.plans.skew import lookup_join
from linkloom.validation import require_at_least_one

FEATURES = ("popularity", "site_affinity", "links_back", "activity")

_HIDDEN_SHARE = 0.1
_PENALTY = 1e-4
_PLACES_PER_CHUNK = 1024
# A page is a hub if its degree plus suggestion count reaches this, bounding non-hub array sizes.
_ROW_PLACES = 512


def suggest_links(
    edges: DataFrame,
    nodes: DataFrame,
    count: int,
    feature_resolution: float | None = 0.125,
    seed: int = 0,
) -> FitResult:
    """Suggest up to ``count`` new targets per node, as predictions ``(src, position, dst, score)``.

    ``nodes`` is ``(id, site_id)``. Training uses every example, with its log-scale features rounded
    to multiples of ``feature_resolution`` so that the examples aggregate into a few weighted rows.
    Pass None to train on unrounded values. Suggestions are always scored on unrounded values.
    """
    require_at_least_one(count=count)
    links = materialize(edges.select("src", "dst").filter(col("src") != col("dst")))
    model = _train_link_model(links, nodes, count, feature_resolution, seed)
    candidates = _generate_candidates(
        links.withColumn("hidden", lit(False)), nodes, count
    )
    scored = candidates.select("src", "dst", model.probability().alias("score"))
    suggestions = top_per_group(scored, ["src"], [desc("score"), "dst"], count)
    return FitResult(model, suggestions.select("src", "position", "dst", "score"), {})


def share_foreseen(
    suggestions: DataFrame, edges: DataFrame, nodes: DataFrame, change_feed: DataFrame
) -> float | None:
    """Return the recall of ``suggestions`` on a change feed's new links, or None if it has none."""
    join_keys = ["src", "dst"]
    upserts = change_feed.filter(
        (col("op") == "set") & (col("src") != col("dst"))
    ).select(join_keys)
    new_links = (
        filter_edges_by_nodes(upserts, nodes)
        .distinct()
        .join(edges, join_keys, "left_anti")
    )
    is_suggested = col("position").isNotNull().cast("double")
    return (
        new_links.join(suggestions, join_keys, "left").agg(avg(is_suggested)).first()[0]
    )


def _train_link_model(
    links: DataFrame, nodes: DataFrame, count: int, resolution: float | None, seed: int
) -> LinearModel:
    def quantize(feature: Column) -> Column:
        return rint(feature / resolution) * resolution if resolution else feature

    masked_links = links.withColumn(
        "hidden", uniform(seed, "src", "dst") < _HIDDEN_SHARE
    )
    quantized_features = (quantize(col(name)).alias(name) for name in FEATURES)
    examples = _generate_candidates(masked_links, nodes, count).select(
        *quantized_features, col("hidden").cast("bigint")
    )
    examples = materialize(examples.groupBy(*FEATURES, "hidden").count())
    fitted = fit_logistic(examples, FEATURES, "hidden", _PENALTY, weight="count")
    coefficients = {
        feature: max(coefficient, 0.0)
        for feature, coefficient in fitted.coefficients.items()
    }
    return LinearModel(fitted.intercept, coefficients)


def _generate_candidates(links: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """Return distinct unlinked pairs ``(src, dst, hidden, *FEATURES)``, including the top-scoring.

    Links marked ``hidden`` are treated as absent. For most pages, candidates are generated from
    short arrays within a single row, which avoids a shuffle. Only hub candidates are distributed
    across tasks.
    """
    node_count = nodes.count()
    visible_links = links.filter("NOT hidden").drop("hidden")
    degrees = materialize(edge_counts(visible_links))
    pages = _build_page_stats(degrees, nodes)
    is_hub = col("out_degree") + col("in_degree") + count >= _ROW_PLACES
    if nodes.agg(count_distinct("id")).first()[0] < node_count:
        # Duplicate node ids need the hub path, which deduplicates candidates across rows.
        is_hub = lit(True)
    hub_ids = materialize(degrees.filter(is_hub).select(col("id").alias("src")))
    global_ranking = _rank_targets_by_in_degree(pages, [])
    site_ranking = _rank_targets_by_in_degree(
        pages.dropna(subset="site_id"), ["site_id"]
    )

    def get_incident_links(join_type: str) -> list[DataFrame]:
        reversed_links = visible_links.selectExpr("dst AS src", "src AS dst")
        targets = pages.select(endpoint_columns("dst", pages.columns))
        out_links, in_links = (
            lookup_join(df, hub_ids, ["src"], join_type)
            for df in (links, reversed_links)
        )
        return [
            out_links,
            lookup_join(in_links, targets, ["dst"], skewed_like=reversed_links),
        ]

    hubs, (out_links, in_links) = pages.filter(is_hub), get_incident_links("left_semi")
    in_links = lookup_join(
        in_links,
        materialize(hubs.select(endpoint_columns("src", pages.columns))),
        ["src"],
    )
    candidate_sets = [
        in_links.withColumn("links_back", lit(1.0)),
        _top_target_candidates(hubs, global_ranking, [], lit(node_count), count),
        _top_target_candidates(
            hubs.dropna(subset="site_id"),
            site_ranking,
            ["site_id"],
            col("site_size"),
            count,
        ),
    ]
    hub_candidates = (
        reduce(DataFrame.unionByName, candidate_sets)
        .select("src", "dst", *_feature_columns(node_count))
        .unionByName(out_links, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(
            bool_and("hidden").alias("hidden"),
            *(F.max(name).alias(name) for name in FEATURES),
        )
        .filter("links_back IS NOT NULL AND hidden IS NOT FALSE")
    )
    non_hub_candidates = _low_degree_candidates(
        pages.filter(~is_hub),
        *get_incident_links("left_anti"),
        global_ranking,
        site_ranking,
        count,
    )
    non_hub_candidates = non_hub_candidates.select(
        "src", "dst", "hidden", *_feature_columns(node_count)
    )
    return non_hub_candidates.unionByName(hub_candidates).fillna({"hidden": False})


def _feature_columns(node_count: int) -> list[Column]:
    site_rarity = log(node_count / col("src_site_size"))
    same_site = col("src_site_id") == col("dst_site_id")
    return [
        log1p("dst_in_degree").alias("popularity"),
        when(same_site, site_rarity).otherwise(0.0).alias("site_affinity"),
        col("links_back"),
        log1p("src_out_degree").alias("activity"),
    ]


def _build_page_stats(degrees: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(id, site_id, site_size, out_degree, in_degree)`` for each page."""
    site_sizes = nodes.groupBy("site_id").agg(F.count("*").alias("site_size"))
    return materialize(
        lookup_join(nodes.select("id", "site_id"), site_sizes, ["site_id"], "left")
        .join(degrees, "id", "left")
        .fillna(0, ["out_degree", "in_degree"])
    )


def _rank_targets_by_in_degree(pages: DataFrame, within: list[str]) -> DataFrame:
    """Rank target pages by descending in-degree in each group, storing the rank as ``place``."""
    ranked = running_totals(pages, [desc("in_degree"), "id"], {"place": lit(1)}, within)
    return materialize(
        ranked.select(*within, "place", *endpoint_columns("dst", pages.columns))
    )


def _low_degree_candidates(
    pages: DataFrame,
    out_links: DataFrame,
    in_links: DataFrame,
    global_ranking: DataFrame,
    site_ranking: DataFrame,
    count: int,
) -> DataFrame:
    """Pair low-degree pages with their in-neighbors and the top entries of both rankings."""
    target = struct("dst", "dst_site_id", "dst_in_degree")
    neighbors = (
        out_links.unionByName(
            in_links.select("src", target.alias("source")), allowMissingColumns=True
        )
        .groupBy(col("src").alias("id"))
        .agg(
            collect_list(when(~col("hidden"), col("dst"))).alias("shown_links"),
            collect_list(when(col("hidden"), col("dst"))).alias("hidden_links"),
            collect_list("source").alias("sources"),
        )
    )
    sorted_targets = sort_array(collect_list(struct("place", target.alias("target"))))[
        "target"
    ]
    is_top_ranked = col("place") <= _ROW_PLACES
    site_top_targets = materialize(
        site_ranking.filter(is_top_ranked)
        .groupBy("site_id")
        .agg(sorted_targets.alias("site_head"))
    )
    joined = pages.join(neighbors, "id", "left")
    joined = lookup_join(
        joined, site_top_targets, ["site_id"], "left", skewed_like=pages
    )
    joined = joined.crossJoin(
        broadcast(
            global_ranking.filter(is_top_ranked).agg(
                sorted_targets.alias("overall_head")
            )
        )
    )

    depth = (col("out_degree") + count + 1).cast("int")
    candidate_arrays = [
        col("sources"),
        F.slice("site_head", 1, depth),
        F.slice("overall_head", 1, depth),
    ]
    candidates = concat(*(coalesce(array, F.array()) for array in candidate_arrays))
    return (
        joined.withColumn("offers", candidates)
        .withColumn("ids", col("offers.dst"))
        .withColumn("source_count", coalesce(array_size("sources"), lit(0)))
        .select("*", posexplode(arrays_zip("ids", "offers")).alias("number", "offer"))
        .filter("array_position(ids, offer.ids) = number + 1 AND offer.ids != id")
        .filter("array_contains(shown_links, offer.ids) IS NOT TRUE")
        .select(
            *endpoint_columns("src", pages.columns),
            "offer.offers.*",
            expr("array_contains(hidden_links, offer.ids) AS hidden"),
            expr("IF(number < source_count, 1D, 0D) AS links_back"),
        )
    )


def _top_target_candidates(
    pages: DataFrame, targets: DataFrame, within: list[str], length: Column, count: int
) -> DataFrame:
    """Pair each page with its group's top targets, over-fetching to allow for itself and its links."""
    depth = least(col("out_degree") + count + 1, length)
    # Generate ranks in chunks so that a very high-degree page is spread across tasks.
    chunk_starts = sequence(lit(1), depth, lit(_PLACES_PER_CHUNK))
    chunk_ranks = sequence("first", least(col("first") + _PLACES_PER_CHUNK - 1, depth))
    num_partitions = partition_count(
        pages.sparkSession, pages.agg(F.sum(depth)).first()[0] or 0
    )
    rank_lookups = (
        pages.withColumn("first", explode(chunk_starts))
        .repartition(num_partitions, "id", "first")
        .select(
            *within,
            explode(chunk_ranks).alias("place"),
            *endpoint_columns("src", pages.columns),
        )
        # Size estimates ignore ``explode``, so Spark might otherwise broadcast this side.
        .hint("merge")
    )
    candidates = lookup_join(rank_lookups, targets, [*within, "place"]).filter(
        col("src") != col("dst")
    )
    return candidates.drop(*within, "place").withColumn("links_back", lit(0.0))
