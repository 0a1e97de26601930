"""PageRank estimates from random walks over edges of positive weight.

A walk continues with the damping probability and terminates at a node without out-edges. A node's
share of all visits estimates its rank. See Avrachenkov et al., "Monte Carlo Methods
in PageRank Computation", SIAM Journal on Numerical Analysis 45(2), 2007.

Walkers at the same node are aggregated into one row and routed by systematic sampling: the node's
out-edges divide [0, 1) in proportion to weight, and the walkers take evenly spaced samples from one
random offset. The interval is also bucketed into equal-width slots of a few edges each, and a row
joins only the slots it samples. A single walker therefore costs no more on a large hub than
elsewhere, and a hub's rows are spread across many tasks. The join is salted for hot slots, which
receive walkers from many sources.

Every walk runs to termination, so each source's result is independent of the other sources.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from linkloom.functions.numeric import or_zero, sum_where, uniform
from linkloom.operators.edges import join_endpoints
from linkloom.operators.matrix import with_reversed_edges
from linkloom.operators.packed_walks import PackedWalks
from linkloom.operators.pagerank import DAMPING
from linkloom.plans.loop import LinkLoop
from linkloom.plans.ordering import running_totals
from linkloom.plans.scratch import Scratch, leaves_only_its_result, materialize
from linkloom.plans.skew import HotKeys, lookup_join
from linkloom.validation import require_at_least_one, require_fraction

_SLOT = ["src", "slot"]
_OUT_EDGES_PER_SLOT = 16
_IN_EDGES_PER_SLOT = 4096
_MAX_SLOTS = 2**20
_STEPS_PER_TALLY = 16


@leaves_only_its_result
def monte_carlo_pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    walks_per_node: int = 500,
    damping: float = DAMPING,
    seed: int = 0,
) -> DataFrame:
    """Estimate PageRank from random walks, returning ``(id, rank)`` with ranks summing to 1."""
    edges = _validate_and_materialize(edges, walks_per_node, damping)
    starts = nodes.select("id")
    if packed := PackedWalks.over(edges, starts, walks_per_node, damping, seed):
        visits = packed.visits()
    else:
        visits = _count_visits(edges, starts, [], walks_per_node, damping, seed)
    total_visits = visits.agg(F.sum("visits")).first()[0]
    return visits.select("id", (col("visits") / total_visits).alias("rank"))


@leaves_only_its_result
def related_nodes(
    edges: DataFrame,
    sources: DataFrame,
    min_score: float,
    walks_per_source: int = 400,
    damping: float = DAMPING,
    seed: int = 0,
) -> DataFrame:
    """Estimate personalised PageRank for all distinct sources at once, as ``(source_id, id, score)``.

    Returns the source itself and the nodes that score at least ``min_score``. The cost per source
    depends on the number of walks, not on the size of the graph.
    """
    edges = _validate_and_materialize(edges, walks_per_source, damping)
    if packed := PackedWalks.over(edges, sources, walks_per_source, damping, seed):
        return packed.related(min_score)
    starts = sources.select(col("id").alias("source_id"), "id")
    by = ["source_id"]
    visits = _count_visits(edges, starts, by, walks_per_source, damping, seed)
    totals = visits.groupBy(by).agg(F.sum("visits").alias("total"))
    return (
        lookup_join(visits, totals, by)
        .select("source_id", "id", (col("visits") / col("total")).alias("score"))
        .filter((col("score") >= min_score) | (col("id") == col("source_id")))
    )


def _validate_and_materialize(
    edges: DataFrame, walks: int, damping: float
) -> DataFrame:
    """Validate the parameters before materializing the edges."""
    require_at_least_one(walks=walks)
    require_fraction(damping=damping)
    return materialize(edges)


def _count_visits(
    edges: DataFrame,
    starts: DataFrame,
    by: Sequence[str],
    walks: int,
    damping: float,
    seed: int,
) -> DataFrame:
    """Run ``walks`` walks from each ``(*by, id)`` row and return ``(*by, id, visits)``."""
    state_rows = starts.count() * (walks if by else 1)
    max_samples = F.sum(least("walkers", or_zero("slots"))).alias("tickets")
    with Scratch(edges.sparkSession) as scratch:
        senders = scratch.table("senders", _get_source_nodes(edges))
        with LinkLoop(_split_edges_by_slot(edges, senders), state_rows) as loop:
            edge_segments = loop.pin(loop.edges, _SLOT)
            positions = starts.join(senders, "id", "left").select(
                *by, "id", lit(walks).cast("bigint").alias("walkers"), "slots"
            )
            history = []
            for step in count():
                state_name = f"step_{step % _STEPS_PER_TALLY}"
                positions, metrics = loop.save_and_total(
                    positions, [max_samples], state_name
                )
                history.append(positions.drop("slots"))
                if not metrics["tickets"]:
                    break
                if (step + 1) % _STEPS_PER_TALLY == 0:
                    history = [loop.save(_sum_walkers(history, by), "visits")]
                samples = _sample_transitions(positions, by, step, damping, seed)
                # Without grouping by source, each slot gets at most one row, so there is no skew.
                skew_row_count = metrics["tickets"] if by else 0
                hot = HotKeys.find(samples, _SLOT, loop.partitions, skew_row_count)
                positions = _move(samples, edge_segments, hot, by)
            visits = materialize(
                _sum_walkers(history, by).withColumnRenamed("walkers", "visits")
            )
            loop.release_states()
    return visits


def _sum_walkers(history: list[DataFrame], by: Sequence[str]) -> DataFrame:
    all_steps = reduce(DataFrame.unionByName, history)
    return all_steps.groupBy(*by, "id").agg(F.sum("walkers").alias("walkers"))


def _move(
    samples: DataFrame, edge_segments: DataFrame, hot: HotKeys, by: Sequence[str]
) -> DataFrame:
    """Advance each walker along its sampled edge and return the walker counts per node."""
    return (
        hot.join_in_place(samples, edge_segments)
        .withColumn(
            "walkers", expr("ceil(going * hi - offset) - ceil(going * lo - offset)")
        )
        .filter("walkers > 0")
        .groupBy(*by, col("dst").alias("id"))
        .agg(F.sum("walkers").alias("walkers"), F.max("dst_slots").alias("slots"))
    )


def _get_source_nodes(edges: DataFrame) -> DataFrame:
    """Return ``(id, out_weight, slots)`` for the nodes with positive outgoing weight."""
    is_outgoing = col("forward")
    target_slots = (
        count_if(is_outgoing) / _OUT_EDGES_PER_SLOT
        + count_if(~is_outgoing) / _IN_EDGES_PER_SLOT
    )
    return (
        with_reversed_edges(edges)
        .groupBy(col("src").alias("id"))
        .agg(
            sum_where(is_outgoing, "weight").alias("out_weight"),
            least(ceil(target_slots), lit(_MAX_SLOTS)).alias("slots"),
        )
        .filter("out_weight > 0")
    )


def _split_edges_by_slot(edges: DataFrame, senders: DataFrame) -> DataFrame:
    """Split each edge's probability range into one ``[lo, hi)`` segment per slot it overlaps."""
    cumulative_weights = running_totals(
        edges, ["dst"], {"weight_so_far": "weight"}, within=["src"]
    )
    slots, slot = col("src_slots"), col("slot")
    lo = (col("weight_so_far") - col("weight")) / col("src_out_weight")
    hi = col("weight_so_far") / col("src_out_weight")
    overlapping_slots = sequence(
        *(least(floor(bound * slots), slots - 1) for bound in (lo, hi))
    )
    return (
        join_endpoints(cumulative_weights, senders, "left", skewed_like=edges)
        .withColumn("slot", explode(overlapping_slots))
        .select(
            "src",
            "slot",
            "dst",
            "dst_slots",
            greatest(lo, slot / slots).alias("lo"),
            least(hi, (slot + 1) / slots).alias("hi"),
        )
    )


def _sample_transitions(
    positions: DataFrame, by: Sequence[str], step: int, damping: float, seed: int
) -> DataFrame:
    """Return a row per sampled slot, with the continuing walker count (``going``) and ``offset``."""
    # Wrap the step number in an array literal so that every step generates the same code.
    num_continuing = floor(
        col("walkers") * damping + uniform(seed, *by, "id", lit([step, 0]))
    )
    num_samples = least("going", "slots")
    slot = floor((col("ticket") + col("offset")) * (col("slots") / num_samples))
    return (
        positions.withColumns(
            {
                "going": num_continuing,
                "offset": uniform(seed, *by, "id", lit([step, 1])),
            }
        )
        .filter(least("going", or_zero("slots")) > 0)
        .withColumn("ticket", explode(sequence(lit(0), num_samples - 1)))
        .select(*by, col("id").alias("src"), slot.alias("slot"), "going", "offset")
    )
