"""Reachability and distance along paths of any length. Edge weights are ignored.

Each superstep propagates labels one hop, and only from nodes that have just changed. Web graphs
also contain chains thousands of pages long (pagination, calendars), so pointer jumping runs every
few supersteps to traverse them in a logarithmic number of jobs. If the search still has not
converged, as on a ladder graph, it continues with the shortcut edges from ``plans.shortcuts``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from linkloom.functions.numeric import or_zero
from linkloom.plans.loop import LinkLoop, CachedEdges
from linkloom.plans.scratch import Scratch
from linkloom.plans.shortcuts import ShortcutLoop
from linkloom.plans.skew import lookup_join

STEPS_BETWEEN_LEAPS = 16
STEPS_BEFORE_SHORTCUTS = STEPS_BETWEEN_LEAPS + 6
# An index page links to a whole chain without being part of it, so pointers avoid hubs. The hub
# degree threshold rotates between pointer-jumping passes, since no single value suits every site.
_HUB_DEGREES = (16, 256, 4, 4096)


def _identity_label(label: Column, _edges: Column) -> Column:
    return label


@dataclass(frozen=True)
class PropagationSpec:
    """A label column whose minimum is propagated forward or backward along the edges.

    ``carry`` computes a label's value after a given number of hops.
    """

    label: str
    backward: bool = False
    carry: Callable[[Column, Column], Column] = _identity_label

    @property
    def fresh(self) -> str:
        """Name of the column that flags labels not yet propagated to neighbours."""
        return f"_{self.label}_fresh"

    def links(self, loop: LinkLoop) -> CachedEdges:
        return loop.backward if self.backward else loop.forward


def propagate_min_labels(
    edges: DataFrame,
    seeds: DataFrame,
    specs: Sequence[PropagationSpec],
    max_steps: int | None = None,
) -> tuple[DataFrame, bool]:
    """Assign each node the minimum label that reaches it, for several label columns at once.

    ``seeds`` holds every node's ``id`` and initial labels, null if unlabelled. Returns the labels
    and whether they converged, which is always true without ``max_steps``.
    """
    with ShortcutLoop(edges.select("src", "dst"), seeds.count()) as loop:
        state, converged = _propagate_labels(
            loop, seeds, specs, max_steps, STEPS_BETWEEN_LEAPS
        )
    return state.select(*seeds.columns), converged


def _propagate_labels(
    loop: ShortcutLoop,
    seeds: DataFrame,
    specs: Sequence[PropagationSpec],
    max_steps: int | None,
    steps_between_leaps: int,
) -> tuple[DataFrame, bool]:
    """Run ``propagate_min_labels`` in an existing loop, keeping the ``fresh`` columns in the state."""
    fresh_counts = [count_if(spec.fresh).alias(spec.fresh) for spec in specs]
    state = seeds.withColumns(
        {spec.fresh: col(spec.label).isNotNull() for spec in specs}
    )
    active_specs = list(specs)
    hub_degrees = cycle(_HUB_DEGREES)
    state_name = specs[0].label
    for step in count(1):
        next_state = state
        for spec in active_specs:
            min_label = F.min(spec.carry(col(spec.label), lit(1))).alias("_offer")
            updates = spec.links(loop).gather(state.filter(spec.fresh), min_label)
            next_state = _apply_label_updates(
                next_state.withColumn(spec.fresh, lit(False)), updates, spec
            )
            if shortcuts := loop.shortcuts(spec.backward):
                candidates = (
                    spec.carry(col(spec.label), col(n)) for n in ("shortest", "longest")
                )
                min_label = F.min(least(*candidates)).alias("_offer")
                next_state = _apply_label_updates(
                    next_state,
                    shortcuts.gather(state.filter(spec.fresh), min_label),
                    spec,
                )
        state, metrics = loop.save_and_total(
            next_state, [*fresh_counts, F.count("*").alias("nodes")], state_name
        )
        active_specs = [spec for spec in specs if metrics[spec.fresh]]
        if not active_specs or step == max_steps:
            return state, not active_specs
        if step == STEPS_BEFORE_SHORTCUTS:
            loop.add_shortcuts()
        # Give shortcuts enough steps to converge, then jump anyway: dense regions have no shortcuts.
        if step % steps_between_leaps == 0 and step > 4 * loop.rounds:
            hub_degree = next(hub_degrees)
            for spec in active_specs:
                with Scratch(state.sparkSession) as scratch:
                    pointers = _init_pointers(
                        loop, scratch, state, spec, hub_degree, seed=step
                    )
                    updates = _pointer_jump(
                        scratch, pointers, spec, longest=metrics["nodes"]
                    )
                    state = loop.save(
                        _apply_label_updates(state, updates, spec), state_name
                    )


def _apply_label_updates(
    state: DataFrame, updates: DataFrame, spec: PropagationSpec
) -> DataFrame:
    """Set each label to the minimum of itself and ``_offer``, and flag changed labels as fresh."""
    label = col(spec.label)
    new_label = least(label, "_offer")
    columns = {
        spec.label: new_label,
        spec.fresh: col(spec.fresh) | ~new_label.eqNullSafe(label),
    }
    return state.join(updates, "id", "left").withColumns(columns).drop("_offer")


def _init_pointers(
    loop: LinkLoop,
    scratch: Scratch,
    state: DataFrame,
    spec: PropagationSpec,
    hub_degree: int,
    seed: int,
) -> DataFrame:
    """Build three one-hop upstream pointers per node, as ``(key, pointer, length, best)``.

    Two follow the lowest and highest neighbour id, preferring non-hubs, and switch sides only to
    avoid backtracking, so they traverse a whole chain even if it is bidirectional. The third
    follows the best labels so far, which propagates an update along a whole path in one pass.
    """
    cached_edges = spec.links(loop)
    label = col(spec.label)
    upstream = col("dst" if spec.backward else "src")
    is_hub = col("_degree") > hub_degree
    sort_keys = [
        struct(is_hub, upstream),
        struct(is_hub, bitwise_not(upstream)),
        struct(label.isNull(), label, is_hub, xxhash64(lit(seed), "src", "dst")),
    ]
    choices = array(*(min_by(upstream, sort_key) for sort_key in sort_keys)).alias(
        "choices"
    )
    senders = state.select("id", label).join(
        cached_edges.totals(F.count("*").alias("_degree")), "id"
    )
    nodes = state.select("id", label.alias("label"))
    nodes = scratch.table(
        "stops", nodes.join(cached_edges.gather(senders, choices), "id", "left")
    )

    first_hops = nodes.select("id", "label", posexplode("choices").alias("side", "via"))
    side = col("side")
    backtracks = (side < 2) & (get("choices", side) == col("id"))
    next_side = when(backtracks, 1 - side).otherwise(side)
    return lookup_join(
        first_hops, nodes.toDF("via", "ahead", "choices"), ["via"]
    ).select(
        struct("id", "side").alias("key"),
        struct(col("via").alias("id"), next_side.alias("side")).alias("pointer"),
        lit(1).cast("bigint").alias("length"),
        least("label", spec.carry(col("ahead"), lit(1))).alias("best"),
    )


def _pointer_jump(
    scratch: Scratch, pointers: DataFrame, spec: PropagationSpec, longest: int
) -> DataFrame:
    """Find the minimum upstream label per node by pointer jumping, as ``(id, _offer)``.

    Stops when no label improves, or when the path length exceeds ``longest``, the bound for an
    acyclic path. Pointers follow real paths, so no label drops below its true minimum.
    """
    best = least("best", spec.carry(col("far.best"), col("length")))
    columns = {
        "best": best,
        "pointer": col("far.pointer"),
        "length": col("length") + or_zero("far.length"),
        "progress": ~best.eqNullSafe(col("best")),
    }
    pointers = scratch.table("trails", pointers)
    for _ in range(longest.bit_length()):
        targets = pointers.select(col("key").alias("pointer"), struct("*").alias("far"))
        doubled = (
            lookup_join(pointers, targets, ["pointer"], "left")
            .withColumns(columns)
            .drop("far")
        )
        pointers = scratch.table("trails", doubled)
        if pointers.filter("progress").isEmpty():
            break
    return pointers.groupBy(col("key.id").alias("id")).agg(
        F.min("best").alias("_offer")
    )


def nearest_source(edges: DataFrame, nodes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each node's nearest source and hop distance from it, as ``(id, hops, source)``.

    Ties resolve to the lowest source id. Both columns are null for unreachable nodes.
    """

    def add_hops(label: Column, edge_count: Column) -> Column:
        return label.withField("hops", label["hops"] + edge_count)

    initial_label = struct(
        lit(0).cast("bigint").alias("hops"), col("id").alias("source")
    )
    seeds = nodes.select("id").join(
        sources.select("id", initial_label.alias("nearest")), "id", "left"
    )
    labels, _ = propagate_min_labels(
        edges, seeds, [PropagationSpec("nearest", carry=add_hops)]
    )
    return labels.select(
        "id", col("nearest.hops").cast("int").alias("hops"), "nearest.source"
    )


def peel_dead_ends(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Iteratively remove nodes without out-edges, returning ``(id, removed_in, remaining_out_degree)``.

    ``removed_in`` is the 1-based removal round, or null for nodes that can reach a cycle.
    """
    # ``remaining`` counts the successors whose removal has not been propagated yet, and ``wave`` is
    # the earliest possible removal round given the messages received so far.
    removal_aggs = [F.count("*").alias("gone"), F.max("removed_in").alias("gone_in")]
    remaining = col("remaining") - or_zero("gone")
    removal_round = greatest("wave", col("gone_in") + 1)
    is_newly_removed = col("removed_in").isNull() & (remaining == 0)
    updated_cols = [
        "id",
        remaining.alias("remaining"),
        removal_round.alias("wave"),
        when(is_newly_removed, removal_round)
        .otherwise(col("removed_in"))
        .alias("removed_in"),
        is_newly_removed.alias("fresh"),
    ]
    with ShortcutLoop(edges.select("src", "dst"), nodes.count()) as loop:
        degrees = loop.edges.groupBy(col("src").alias("id")).agg(
            F.count("*").alias("remaining")
        )
        next_state = nodes.select("id").join(degrees, "id", "left").fillna(0)
        next_state = next_state.selectExpr(
            "*",
            "1L AS wave",
            "IF(remaining = 0, 1L, NULL) AS removed_in",
            "remaining = 0 AS fresh",
        )
        for step in count(1):
            state, metrics = loop.save_and_total(
                next_state, [count_if("fresh").alias("fresh")]
            )
            if not metrics["fresh"]:
                break
            if step == STEPS_BEFORE_SHORTCUTS:
                loop.add_shortcuts()
            if step == STEPS_BEFORE_SHORTCUTS or step % STEPS_BETWEEN_LEAPS == 0:
                state = _peel_deep_chains(loop, state)
            messages = loop.backward.gather(state.filter("fresh"), *removal_aggs)
            next_state = state.join(messages, "id", "left").select(updated_cols)
    return state.select(
        "id",
        col("removed_in").cast("int"),
        col("remaining").alias("remaining_out_degree"),
    )


def _peel_deep_chains(loop: ShortcutLoop, state: DataFrame) -> DataFrame:
    """Remove in one pass every node whose removal round can be determined, however late it is.

    A node's round is the length of its longest path to a dead end, so negated rounds propagate like
    distances. They never converge on a cycle, so the number of steps is capped. A round is final
    if neither the node nor any node reachable from it is still changing or unlabelled.
    """
    depth_spec = PropagationSpec(
        "depth", backward=True, carry=lambda label, edge_count: label - edge_count
    )
    seeds = state.select("id", (-col("removed_in")).alias("depth"))
    depths, _ = _propagate_labels(
        loop, seeds, [depth_spec], 7 + 2 * loop.rounds, steps_between_leaps=2
    )
    is_unconverged = when(col(depth_spec.fresh) | col("depth").isNull(), True).alias(
        "doubted"
    )
    flagged_depths, _ = _propagate_labels(
        loop,
        depths.select("id", "depth", is_unconverged),
        [PropagationSpec("doubted", backward=True)],
        max_steps=None,
        steps_between_leaps=STEPS_BETWEEN_LEAPS,
    )
    final_rounds = flagged_depths.filter("doubted IS NULL").select(
        "id", (-col("depth")).alias("proved")
    )
    columns = {
        "removed_in": coalesce("removed_in", "proved"),
        "fresh": col("fresh")
        | (col("removed_in").isNull() & col("proved").isNotNull()),
    }
    return loop.save(
        state.join(final_rounds, "id", "left").withColumns(columns).drop("proved")
    )
