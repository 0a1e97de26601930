"""Louvain community detection: maximize modularity by parallel local moves and graph coarsening.

See Blondel et al., "Fast Unfolding of Communities in Large Networks", 2008.
"""

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, when

from linkloom.functions.numeric import sum_where, uniform
from linkloom.operators.components import assign_group_ids
from linkloom.operators.edges import aggregate_edges_by_group
from linkloom.operators.matrix import symmetrize
from linkloom.plans.loop import LinkLoop
from linkloom.plans.scratch import Scratch, materialize
from linkloom.plans.skew import HotKeys, lookup_join
from linkloom.validation import require_at_least_one, require_fraction

logger = logging.getLogger(__name__)

# If all nodes moved at once, neighbours would keep swapping communities.
_MOVE_PROBABILITY = 0.7
# Magnitude of the noise that breaks ties between equal gains, relative to the node's degree.
_TIE_BREAK_NOISE = 1e-9


@dataclass(frozen=True)
class Clustering:
    """Assignments as ``(id, community, community_size)``; a community's id is its minimum node id."""

    members: DataFrame
    modularity: float


@dataclass(frozen=True)
class _Level:
    """A coarsened, symmetric graph whose nodes are the communities found so far."""

    edges: DataFrame
    degrees: DataFrame
    node_count: int
    total_degree: float
    modularity: float

    @classmethod
    def store(cls, scratch: Scratch, edges: DataFrame) -> "_Level":
        edges = scratch.table("edges", edges)
        degrees = edges.groupBy(col("src").alias("id")).agg(
            F.sum("weight").alias("degree"),
            sum_where(col("src") == col("dst"), "weight").alias("inside"),
        )
        degrees = scratch.table("degrees", degrees)
        node_count, total_degree, internal_weight, sum_of_squares = degrees.selectExpr(
            "count(*)", "sum(degree)", "sum(inside)", "sum(degree * degree)"
        ).first()
        modularity = (
            internal_weight / total_degree - sum_of_squares / total_degree**2
            if node_count
            else 0.0
        )
        return cls(edges, degrees.drop("inside"), node_count, total_degree, modularity)


def find_communities(
    edges: DataFrame,
    nodes: DataFrame,
    min_gain: float = 1e-4,
    sweeps: int = 5,
    seed: int = 0,
) -> Clustering:
    """Cluster a graph with positive edge weights, ignoring direction and self-loops.

    Each level runs ``sweeps`` rounds of local moves and then contracts every community into one
    node. The algorithm stops when a level improves modularity by less than ``min_gain``. That last
    level is discarded if it did not improve modularity at all.
    """
    require_at_least_one(sweeps=sweeps)
    require_fraction(min_gain=min_gain)
    labels = nodes.select("id", col("id").alias("label"))
    with Scratch(edges.sparkSession) as scratch:
        level = _Level.store(
            scratch, symmetrize(edges.filter(col("src") != col("dst")))
        )
        modularity = level.modularity
        for level_index in count() if level.node_count else ():
            assignments = _move_nodes(level, sweeps, seed + level_index)
            level = _Level.store(
                scratch, aggregate_edges_by_group(level.edges, assignments, "community")
            )
            logger.info(
                "%d communities, modularity %.4f", level.node_count, level.modularity
            )
            gain = level.modularity - modularity
            if gain <= 0:
                break
            modularity = level.modularity
            joined = lookup_join(
                labels, assignments.toDF("label", "community"), ["label"], "left"
            )
            labels = materialize(
                joined.selectExpr("id", "coalesce(community, label) AS label")
            )
            if gain < min_gain:
                break
    return Clustering(assign_group_ids(labels, "community"), modularity)


def _move_nodes(level: _Level, sweeps: int, seed: int) -> DataFrame:
    """Return ``(id, community)`` after repeatedly moving nodes to the highest-gain adjacent community."""
    # A zero-weight self-loop sends each node its own community, and every edge carries its
    # destination's degree, so a sweep avoids a potentially skewed join on the destination.
    dst_degrees = level.degrees.toDF("dst", "degree")
    links = lookup_join(
        level.edges.filter(col("src") != col("dst")), dst_degrees, ["dst"]
    )
    links = links.unionByName(
        dst_degrees.withColumns({"src": col("dst"), "weight": lit(0.0)})
    )

    is_own_community = col("own")
    degree = col("degree")
    volume_without_node = col("volume") - when(is_own_community, degree).otherwise(0.0)
    tie_break = (
        when(is_own_community, 1.0).otherwise(uniform(seed, "id", "community"))
        * _TIE_BREAK_NOISE
    )
    gain = col("weight") + degree * (
        tie_break - volume_without_node / level.total_degree
    )
    with LinkLoop(links) as loop:
        state = level.degrees.select(
            "id", col("id").alias("community"), degree.alias("volume")
        )
        for sweep in range(sweeps):
            can_move = uniform(seed, "dst", lit([sweep])) < _MOVE_PROBABILITY
            members = loop.save(
                loop.forward.send(state)
                # A node that cannot move in this sweep only needs its self-loop message.
                .filter(can_move | (col("src") == col("dst")))
                .groupBy(col("dst").alias("id"), "community")
                .agg(
                    F.sum("weight").alias("weight"),
                    F.max("volume").alias("volume"),
                    F.max("degree").alias("degree"),
                    bool_or(col("src") == col("dst")).alias("own"),
                )
                .groupBy("id")
                .agg(
                    max_by("community", gain).alias("community"),
                    F.max(degree).alias("degree"),
                )
            )
            volumes = members.groupBy("community").agg(F.sum(degree).alias("volume"))
            hot_keys = HotKeys.find(
                members, ["community"], loop.partitions, level.node_count
            )
            # A salted self-join squares Spark's size estimate in every sweep; materializing resets it.
            state = hot_keys.join(
                members.drop("degree"), materialize(volumes) if hot_keys else volumes
            )
        communities = materialize(members.drop("degree"))
        loop.release_states()
    return communities
