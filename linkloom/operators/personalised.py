"""Personalised, per-group, trust and spam-filtered PageRank, with many rankings per loop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    posexplode,
    row_number,
    try_divide,
)

from linkloom.functions.numeric import is_finite, sum_where
from linkloom.operators.edges import join_endpoints
from linkloom.operators.node_set import NodeSet
from linkloom.operators.pagerank import (
    DAMPING,
    RankingSpec,
    teleport_mass,
    compute_rankings,
)
from linkloom.plans.loop import LinkLoop
from linkloom.plans.scratch import materialize
from linkloom.plans.skew import HotKeys, lookup_join
from linkloom.validation import require_at_least_one, require_damping

# Up to this many groups use one state column each, so a single message per edge covers all groups.
_MOST_COLUMNS = 16


def personalised_pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    preferences: DataFrame,
    steps: int,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(group, id, rank)``, one ranking per group in ``preferences (group, id, weight)``.

    Each group's random walk starts at, and teleports to, its listed nodes in proportion to their
    weights. Rows without a known node or a finite positive weight are ignored, and duplicates are
    summed. Nodes that were not reached, or whose rank is exactly 0, are omitted. Edges without a
    finite weight or with an endpoint missing from ``nodes`` raise an error.
    """
    valid_preferences = preferences.filter(is_finite("weight") & (col("weight") > 0))
    weights = valid_preferences.groupBy("group", "id").agg(
        F.sum("weight").alias("weight")
    )
    teleports = _teleport_distributions(
        lookup_join(weights, nodes.select("id"), ["id"], "left_semi")
    )
    group_count = teleports.select("group").distinct().count()
    if 0 < group_count <= _MOST_COLUMNS:
        ranks = _rank_groups_wide(edges, nodes, teleports, group_count, steps, damping)
    else:
        ranks = _rank_groups_long(
            edges, nodes, teleports, group_count * nodes.count(), steps, damping
        )
    return ranks.filter("rank <> 0")


def pagerank_within_groups(
    edges: DataFrame, nodes: DataFrame, group: str, steps: int, damping: float = DAMPING
) -> DataFrame:
    """Rank the subgraph induced by each non-null ``group``, returning ``(id, <group>, rank)``."""
    members = nodes.select("id", col(group).alias("group")).dropna()
    internal_edges = (
        join_endpoints(edges, members)
        .filter("src_group = dst_group")
        .select("src", "dst", "weight")
    )
    teleports = _teleport_distributions(members.withColumn("weight", lit(1.0)))
    ranks = _rank_groups_long(
        internal_edges, members, teleports, teleports.count(), steps, damping
    )
    return ranks.select("id", col("group").alias(group), "rank")


def _teleport_distributions(weights: DataFrame) -> DataFrame:
    """Normalize each group's weights into a teleport distribution ``(group, id, share)``."""
    totals = weights.groupBy("group").agg(F.sum("weight").alias("total"))
    share = (col("weight") / col("total")).alias("share")
    return materialize(
        lookup_join(weights, totals, ["group"]).select("group", "id", share)
    )


def _rank_groups_wide(
    edges: DataFrame,
    nodes: DataFrame,
    teleports: DataFrame,
    group_count: int,
    steps: int,
    damping: float,
) -> DataFrame:
    """Run power iteration with one rank column per group, for a small number of groups."""
    group_index = row_number().over(Window.orderBy("group")) - 1
    groups = materialize(
        teleports.select("group").distinct().withColumn("number", group_index)
    )
    specs = [
        RankingSpec(f"rank_{n}", damping, jump=f"jump_{n}") for n in range(group_count)
    ]
    shares = (
        sum_where(col("number") == n, "share").alias(s.jump)
        for n, s in enumerate(specs)
    )
    node_shares = teleports.join(broadcast(groups), "group")
    node_shares = node_shares.unionByName(
        nodes.select("id").dropna(), allowMissingColumns=True
    )
    ranks = compute_rankings(
        edges, materialize(node_shares.groupBy("id").agg(*shares)), specs, steps
    )
    exploded_ranks = posexplode(array(*(spec.name for spec in specs))).alias(
        "number", "rank"
    )
    ranks = ranks.select("id", exploded_ranks).join(broadcast(groups), "number")
    return ranks.select("group", "id", "rank")


def _rank_groups_long(
    edges: DataFrame,
    nodes: DataFrame,
    teleports: DataFrame,
    state_rows: int,
    steps: int,
    damping: float,
) -> DataFrame:
    """Run power iteration with one row per group and reached node.

    There may be as many groups as nodes, so per-group dangling mass is kept in a DataFrame instead
    of being collected to the driver.
    """
    require_damping(damping)
    require_at_least_one(steps=steps)
    rank = col("rank")
    with LinkLoop(edges, state_rows) as loop:
        NodeSet(nodes).require(loop.edges)
        if loop.edges.filter(~is_finite("weight")).count():
            raise ValueError("the weights must be finite")
        hot_keys = HotKeys.find(teleports, ["group"], loop.partitions)
        targets = loop.pin(hot_keys.split(teleports), hot_keys.join_keys)
        out_weights = loop.forward.totals(F.sum(F.abs("weight")).alias("out_weight"))
        out_weights = loop.pin(out_weights.filter("out_weight > 0"), ["id"])
        dangling_mass = sum_where(col("out_weight").isNull(), rank)

        ranks = teleports.withColumnRenamed("share", "rank")
        for _ in range(steps):
            state = loop.save(ranks.join(out_weights, "id", "left"))
            group_mass = state.groupBy("group").agg(
                teleport_mass(damping, dangling_mass).alias("mass")
            )
            teleport_contribs = targets.join(
                hot_keys.replicate(group_mass), hot_keys.join_keys
            ).select("group", "id", (col("share") * col("mass")).alias("rank"))
            link_contribs = loop.forward.send(state.dropna(subset="out_weight")).select(
                "group",
                col("dst").alias("id"),
                (col("weight") / col("out_weight") * rank * damping).alias("rank"),
            )
            contribs = link_contribs.unionByName(teleport_contribs)
            ranks = contribs.groupBy("group", "id").agg(F.sum(rank).alias("rank"))
        return loop.save(ranks)


def rank_with_trust(
    edges: DataFrame,
    nodes: DataFrame,
    trusted: DataFrame,
    steps: int,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute PageRank (``rank``), TrustRank (``trust``) and their ratio.

    TrustRank teleports only to trusted nodes. See Gyongyi, Garcia-Molina and Pedersen, "Combating
    Web Spam with TrustRank", VLDB 2004.
    """
    flagged = _with_membership_flag(nodes, trusted, "is_trusted")
    share = 1 / max(1, flagged.filter("is_trusted").count())
    seeded = flagged.select(
        "id", (col("is_trusted").cast("double") * share).alias("seed")
    )
    specs = [RankingSpec("rank", damping), RankingSpec("trust", damping, jump="seed")]
    return compute_rankings(edges, seeded, specs, steps).select(
        "id", "rank", "trust", try_divide("trust", "rank").alias("trust_ratio")
    )


def rank_without_spam(
    edges: DataFrame,
    nodes: DataFrame,
    spam: DataFrame,
    steps: int,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(id, is_spam, rank, clean_rank)``; ``clean_rank`` ignores links from spam nodes."""
    specs = [
        RankingSpec("rank", damping),
        RankingSpec("clean_rank", damping, muted="is_spam"),
    ]
    return compute_rankings(
        edges, _with_membership_flag(nodes, spam, "is_spam"), specs, steps
    )


def _with_membership_flag(nodes: DataFrame, members: DataFrame, name: str) -> DataFrame:
    flags = members.select("id", lit(True).alias(name))
    return nodes.select("id").join(flags, "id", "left").fillna({name: False})
