"""Weakly and strongly connected components, and bow-tie decomposition. Edge weights are ignored."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    desc,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from linkloom.operators.edges import join_endpoints
from linkloom.operators.matrix import with_reversed_edges
from linkloom.operators.profile import edge_counts, in_degrees
from linkloom.operators.traversal import (
    STEPS_BETWEEN_LEAPS,
    PropagationSpec,
    propagate_min_labels,
)
from linkloom.operators.vector import densify
from linkloom.plans.scratch import Scratch, leaves_only_its_result, materialize
from linkloom.plans.skew import lookup_join

_MIN_BIGINT = -(2**63)


@leaves_only_its_result
def weak_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)``, ignoring direction; ``component`` is the minimum id."""
    return assign_group_ids(_weak_component_labels(edges, nodes), "component")


@leaves_only_its_result
def strong_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size, is_trap)``; ``component`` is the minimum member id.

    A trap (rank sink) has an internal edge and no outgoing edges, so it accumulates rank.
    """
    edges = materialize(edges.select("src", "dst"))
    labels = _strong_component_labels(edges, nodes)
    trap_flags = (
        join_endpoints(edges, labels)
        .groupBy(col("src_label").alias("label"))
        .agg(bool_and(col("src_label") == col("dst_label")).alias("is_trap"))
    )
    return assign_group_ids(labels, "component", trap_flags).fillna({"is_trap": False})


def max_in_degree_node(edges: DataFrame, nodes: DataFrame) -> int | None:
    """Return the id with the highest in-degree (lowest id on ties), or None if there are no nodes."""
    top_row = (
        densify(in_degrees(edges), nodes.select("id"))
        .orderBy(desc("value"), "id")
        .first()
    )
    return None if top_row is None else top_row.id


@leaves_only_its_result
def bow_tie(edges: DataFrame, nodes: DataFrame, anchor: int | None = None) -> DataFrame:
    """Return ``(id, region)`` relative to ``anchor``, by default the node with the highest in-degree.

    A node is ``core`` if it reaches the anchor and is reachable from it, ``in`` or ``out`` if only
    one of these holds, ``tendril`` if it is only weakly connected to the anchor, and otherwise
    ``disconnected``. See Broder et al., "Graph Structure in the Web", WWW 2000.
    """
    edges = materialize(edges.select("src", "dst"))
    anchor_id = lit(
        max_in_degree_node(edges, nodes) if anchor is None else anchor
    ).cast("bigint")
    anchor_flag = when(col("id") == anchor_id, True)
    seeds = nodes.select(
        "id", anchor_flag.alias("reached"), anchor_flag.alias("reaches")
    )
    reachability, _ = propagate_min_labels(
        edges,
        seeds,
        [PropagationSpec("reached"), PropagationSpec("reaches", backward=True)],
    )

    # Contract the core, in and out regions into the anchor, leaving a small graph to search.
    contracted_id = when(col("reached") | col("reaches"), anchor_id).otherwise(
        col("id")
    )
    weak_labels = _weak_component_labels(
        _contract_edges(edges, reachability.select("id", contracted_id.alias("label"))),
        reachability.filter(contracted_id == col("id")),
    )
    anchor_label = (
        weak_labels.filter(col("id") == anchor_id).agg(F.max("label")).first()[0]
    )
    region = (
        when(col("reached") & col("reaches"), "core")
        .when(col("reaches"), "in")
        .when(col("reached"), "out")
        .when(col("label") == anchor_label, "tendril")
        .otherwise("disconnected")
    )
    return reachability.join(weak_labels, "id", "left").select(
        "id", region.alias("region")
    )


def assign_group_ids(
    labels: DataFrame, name: str, group_attrs: DataFrame | None = None
) -> DataFrame:
    """Convert ``(id, label)`` to ``(id, <name>, <name>_size)``, identifying groups by their minimum id.

    ``group_attrs`` supplies additional columns and must have at most one row per label.
    """
    size = F.count("*").alias(f"{name}_size")
    groups = labels.groupBy("label").agg(F.min("id").alias(name), size)
    if group_attrs is not None:
        groups = groups.join(group_attrs, "label", "left")
    return lookup_join(labels, groups, ["label"]).drop("label")


def _random_priority(level: int) -> Column:
    """Return a per-level pseudorandom priority for each id. Hashing one 64-bit value is collision-free."""
    return xxhash64(lit(level), "id")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints with their labels, dropping self-loops and duplicate edges."""
    labeled_edges = join_endpoints(edges.select("src", "dst"), labels)
    contracted = labeled_edges.select(
        col("src_label").alias("src"), col("dst_label").alias("dst")
    )
    return contracted.filter(col("src") != col("dst")).distinct()


def _weak_component_labels(
    edges: DataFrame, nodes: DataFrame, level: int = 0
) -> DataFrame:
    """Return ``(id, label)`` with one label per weakly connected component.

    Random labels propagate for a few iterations, which is enough for a small-world graph to
    converge. Otherwise nodes with the same label are contracted and the remaining graph is solved
    recursively, so long paths shrink severalfold per level.
    """
    seeds = nodes.select("id", _random_priority(level).alias("label"))
    undirected = with_reversed_edges(edges.select("src", "dst"))
    labels, converged = propagate_min_labels(
        undirected, seeds, [PropagationSpec("label")], STEPS_BETWEEN_LEAPS
    )
    if converged:
        return labels
    contracted = materialize(_contract_edges(edges, labels))
    coarse_labels = _weak_component_labels(
        contracted, edge_counts(contracted), level + 1
    ).toDF("label", "coarse")
    # Rehash converged labels with the next level's hash so they cannot collide with its labels.
    label = coalesce("coarse", xxhash64(lit(level + 1), "label")).alias("label")
    return materialize(
        lookup_join(labels, coarse_labels, ["label"], "left").select("id", label)
    )


def _strong_component_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(id, label)`` with one label per strongly connected component.

    Each node finds its minimum ancestor and minimum descendant under a random ordering. If they
    are the same node, it is assigned to that node's component. Members of a component share both
    values, so only edges whose endpoints match on both are kept for the next level.
    """
    specs = [PropagationSpec("ancestor"), PropagationSpec("descendant", backward=True)]
    singleton_label = struct(lit(-1).alias("level"), col("id").alias("root")).alias(
        "label"
    )
    labels = nodes.select("id", singleton_label)
    edges = edges.filter(col("src") != col("dst"))
    with Scratch(edges.sparkSession) as scratch:
        for level in count():
            # Only nodes with both incoming and outgoing edges can be on a cycle.
            candidates = edge_counts(edges).filter("out_degree > 0 AND in_degree > 0")
            candidates = scratch.table("candidates", candidates)
            pivot_expr = max_by(
                _random_priority(level), least("out_degree", "in_degree")
            )
            pivot = candidates.agg(pivot_expr).first()[0]
            if pivot is None:
                return materialize(labels)
            # Order the high-degree pivot first so a giant component is resolved in one level.
            priority = _random_priority(level).bitwiseXOR(pivot ^ _MIN_BIGINT)
            seeds = candidates.select(
                "id", *(priority.alias(spec.label) for spec in specs)
            )
            min_labels, _ = propagate_min_labels(edges, seeds, specs)
            is_resolved = col("ancestor") == col("descendant")
            component_label = struct(
                lit(level).alias("level"), col("ancestor").alias("root")
            )
            resolved = min_labels.filter(is_resolved).select(
                "id", component_label.alias("found")
            )
            labels = labels.join(resolved, "id", "left").select(
                "id", coalesce("found", "label").alias("label")
            )
            unresolved = min_labels.filter(~is_resolved).select(
                "id", struct("ancestor", "descendant").alias("firsts")
            )
            remaining_edges = join_endpoints(edges, unresolved).filter(
                "src_firsts = dst_firsts"
            )
            edges = scratch.table("edges", remaining_edges.select("src", "dst"))
