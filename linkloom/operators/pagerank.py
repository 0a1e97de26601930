"""Weighted PageRank by power iteration.

With damping ``a`` and teleport distribution ``v``, one step is::

    rank'(j) = a * sum over i of rank(i) * weight(i, j) / out_weight(i) + (a * m + 1 - a) * v(j)

``out_weight`` is a node's sum of absolute weights. A node is dangling if that is 0, and ``m`` is
the rank held by dangling nodes. Self-loops count, negative weights keep their sign and ranks are
never rescaled; without negative weights they sum to 1. See Langville and Meyer, "Deeper Inside
PageRank", Internet Mathematics 1(3), 2004.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    try_divide,
    when,
)

from linkloom.functions.numeric import or_zero, iteration_constant, sum_where
from linkloom.operators.matrix import row_l1_sums
from linkloom.operators.node_set import NodeSet
from linkloom.operators.vector import densify
from linkloom.plans.introspect import is_file_scan
from linkloom.plans.loop import LinkLoop
from linkloom.plans.placement import assign_colocated_ids
from linkloom.plans.scratch import Scratch, intermediates, materialize
from linkloom.plans.skew import lookup_join
from linkloom.plans.stripes import (
    Arrays,
    Stripes,
    find_node_indices,
    apply_messages,
    sum_messages,
    sums_by_receiver,
    unpack,
    should_pack,
)
from linkloom.validation import require_at_least_one, require_damping

logger = logging.getLogger(__name__)

DAMPING = 0.85

_ORIGINAL_ID_COLUMN = "_given_id"
_INVALID_GRAPH_MESSAGE = "an edge has an end that is no node, or a node is listed twice"
_NOT_FINITE_MESSAGE = "the weights and start ranks must be finite"


@dataclass(frozen=True)
class RankSettings:
    """Damping factor and stopping criteria for a run.

    Convergence is checked every ``check_interval`` steps. The run stops once the residual, the L1
    distance to the previous step, is below ``tolerance``, and otherwise after ``max_steps``.
    """

    damping: float = DAMPING
    max_steps: int = 100
    tolerance: float = 1e-6
    check_interval: int = 3

    def __post_init__(self):
        require_damping(self.damping)
        require_at_least_one(
            max_steps=self.max_steps, check_interval=self.check_interval
        )
        if not self.tolerance >= 0:
            raise ValueError(f"tolerance must not be negative, got {self.tolerance}")

    @classmethod
    def fixed(
        cls, steps: int, damping: float = DAMPING, check_interval: int = 3
    ) -> "RankSettings":
        """Return settings that run exactly ``steps`` steps."""
        return cls(damping, steps, 0.0, check_interval)


@dataclass(frozen=True)
class RankingSpec:
    """One ranking, held in the state column ``name``. Several can share each pass over the edges.

    Attributes:
        weight: the edge weight column for this ranking; null means that the edge is absent.
        jump: the node column with the teleport distribution, uniform by default.
        start: the node column with the initial ranks, the teleport distribution by default.
        muted: a boolean node column marking nodes whose out-edges are ignored.
    """

    name: str = "rank"
    damping: float = DAMPING
    weight: str = "weight"
    jump: str | None = None
    start: str | None = None
    muted: str | None = None

    def __post_init__(self):
        require_damping(self.damping)

    @property
    def out_weight(self) -> str:
        """The state column with a node's total absolute out-edge weight for this ranking."""
        return f"_{self.name}_out_weight"

    @property
    def inflow(self) -> str:
        """The column with the rank that reaches a node along its in-edges, before damping."""
        return f"_{self.name}_inflow"

    @property
    def previous(self) -> str:
        """The state column with the rank before the last step."""
        return f"_{self.name}_previous"


class RankTotals(NamedTuple):
    """Sums over all nodes for one ranking."""

    residual: float
    dangling_mass: float
    rank_sum: float


class StepLog(NamedTuple):
    """The residual and rank totals after one step."""

    iteration: int
    residual: float
    dangling_mass: float
    rank_sum: float


@dataclass(frozen=True)
class Ranking:
    """The node table with its ``rank`` column, and the run's convergence history."""

    ranks: DataFrame
    steps: list[StepLog]
    converged: bool

    @property
    def iterations(self) -> int:
        return self.steps[-1].iteration

    def trace(self) -> DataFrame:
        """Return the convergence history as a DataFrame with one row per step."""
        return self.ranks.sparkSession.createDataFrame(
            pa.Table.from_pylist([step._asdict() for step in self.steps]),
            "iteration int, residual double, dangling_mass double, rank_sum double",
        )


def teleport_mass(damping: float, dangling_mass: float | Column) -> float | Column:
    """The rank that jumps in one step: the undamped share, and all that dangling nodes pass on."""
    return damping * dangling_mass + (1 - damping)


def count_nodes(nodes: DataFrame) -> int:
    """Return the number of nodes, raising an error if the graph is empty."""
    node_count = nodes.count()
    require_at_least_one(node_count=node_count)
    return node_count


class PowerIteration:
    """Computes several rankings together, in one job and one shuffle per step.

    All columns of ``nodes`` are carried through each step, so keep it narrow.
    """

    def __init__(
        self,
        loop: LinkLoop,
        nodes: DataFrame,
        node_count: int,
        specs: Sequence[RankingSpec],
    ):
        self.node_count = node_count
        self._loop = loop
        self._surfers = specs
        self._promised = 0
        self._node_columns = nodes.drop(*(spec.name for spec in specs)).columns
        self._start(nodes)

    @classmethod
    @contextmanager
    def open(
        cls,
        edges: DataFrame,
        nodes: DataFrame,
        specs: Sequence[RankingSpec],
        together: str = "",
    ) -> Iterator["PowerIteration"]:
        """Initialize the rankings and cache the edges until the ``with`` block exits.

        Nodes with the same value in the ``together`` column are co-located, and the column is
        dropped. A large graph is packed into stripes instead, which co-locate nearby ids.
        """
        node_count = count_nodes(nodes)
        weight_columns = sorted({spec.weight for spec in specs})
        with LinkLoop(edges.select("src", "dst", *weight_columns), node_count) as loop:
            if (
                should_pack(loop)
                and nodes.agg(count_distinct("id")).first()[0] == node_count
            ):
                projected_nodes = nodes.drop(together) if together else nodes
                yield _StripedIteration(loop, projected_nodes, node_count, specs)
                return
            if together:
                with intermediates():
                    aliases = assign_colocated_ids(
                        nodes, together, node_count, loop.partitions
                    )
                    nodes = nodes.drop(together).join(loop.rename_nodes(aliases), "id")
                nodes = nodes.withColumnsRenamed(
                    {"id": _ORIGINAL_ID_COLUMN, "alias": "id"}
                )
            yield cls(loop, nodes, node_count, specs)

    @property
    def ranks(self) -> DataFrame:
        """The node table with one column per ranking, valid only until the next step."""
        ranks = self._state.select(
            *self._node_columns, *(spec.name for spec in self._surfers)
        )
        if _ORIGINAL_ID_COLUMN in self._node_columns:
            return ranks.drop("id").withColumnRenamed(_ORIGINAL_ID_COLUMN, "id")
        return ranks

    def totals(self, spec: RankingSpec) -> RankTotals:
        return RankTotals(*self._totals[spec.name])

    def promise(self, steps: int) -> None:
        """Declare how many steps will run before ``ranks`` is next read, so they can share a job."""
        self._promised = steps

    def step(self) -> None:
        columns = list(self._node_columns)
        for spec in self._surfers:
            teleport = teleport_mass(spec.damping, self.totals(spec).dangling_mass)
            rank = or_zero(spec.inflow) * spec.damping + self._share(spec, teleport)
            previous = col(spec.name).alias(spec.previous)
            columns += [spec.out_weight, previous, rank.alias(spec.name)]
        if self._ends_checked:
            self._save(self._with_inflows().select(columns))
            return
        # The first step also counts the joined edges, which validates endpoints at no extra cost.
        state_with_counts = self._with_inflows(count("*").alias("_followed")).select(
            *columns, "_followed"
        )
        self._save(state_with_counts, or_zero(F.sum("_followed")).alias("_followed"))
        if self._totals["_followed"] != self._loop.edge_count:
            raise ValueError(_INVALID_GRAPH_MESSAGE)
        self._ends_checked = True

    def _start(self, nodes: DataFrame) -> None:
        self._inflows = [self._inflow(spec) for spec in self._surfers]
        self._sums = [self._totals_of(spec) for spec in self._surfers]
        self._ends_checked = False
        self._save(self._first_state(nodes, self._loop.forward.totals))

    def _with_inflows(self, *extra_aggs: Column) -> DataFrame:
        inflows = self._loop.forward.gather(self._state, *self._inflows, *extra_aggs)
        return self._state.join(inflows, "id", "left")

    def _first_state(
        self, nodes: DataFrame, agg_by_source: Callable[..., DataFrame]
    ) -> DataFrame:
        sums, columns = [], {}
        for spec in self._surfers:
            sums.append(F.sum(F.abs(spec.weight)).alias(spec.out_weight))
            is_muted = col(spec.muted) if spec.muted else lit(False)
            columns[spec.out_weight] = when(is_muted, 0.0).otherwise(
                or_zero(spec.out_weight)
            )
            initial_rank = col(spec.start) if spec.start else self._share(spec, 1.0)
            columns[spec.previous] = columns[spec.name] = initial_rank
        return nodes.join(agg_by_source(*sums), "id", "left").withColumns(columns)

    def _save(self, state: DataFrame, *extra_aggs: Column) -> None:
        self._state, self._totals = self._loop.save_and_total(
            state, [*self._sums, *extra_aggs]
        )
        if not all(math.isfinite(self.totals(spec).rank_sum) for spec in self._surfers):
            raise ValueError(_NOT_FINITE_MESSAGE)

    def _share(self, spec: RankingSpec, mass: float) -> Column:
        """Return each node's share of ``mass`` under the ranking's teleport distribution."""
        if spec.jump:
            return col(spec.jump) * iteration_constant(mass)
        return iteration_constant(mass / self.node_count)

    @staticmethod
    def _inflow(spec: RankingSpec) -> Column:
        prob = try_divide(spec.weight, spec.out_weight)
        return F.sum(prob * col(spec.name)).alias(spec.inflow)

    @staticmethod
    def _totals_of(spec: RankingSpec) -> Column:
        rank = col(spec.name)
        return struct(
            F.sum(F.abs(rank - col(spec.previous))).alias("residual"),
            sum_where(col(spec.out_weight) == 0, rank).alias("dangling_mass"),
            F.sum(rank).alias("rank_sum"),
        ).alias(spec.name)


class _StripedIteration(PowerIteration):
    """Power iteration on packed stripes, shuffling one row per tile instead of one per message."""

    @property
    def ranks(self) -> DataFrame:
        names = [spec.name for spec in self._surfers]
        rank_schema = ", ".join(f"rank_{n} double" for n in range(len(names)))
        ranks = unpack(self._state, f"id bigint, {rank_schema}").toDF("id", *names)
        if self._nodes.dtypes == [("id", "bigint")]:
            return ranks
        return self._nodes.join(ranks, "id").select(*self._node_columns, *names)

    def step(self) -> None:
        if not self._taken_ahead:
            self._advance(max(1, self._promised))
        self._promised -= 1
        self._note(self._taken_ahead.pop(0))

    def _advance(self, steps: int) -> None:
        weight_indices = [self._weights.index(spec.weight) for spec in self._surfers]
        dampings = [spec.damping for spec in self._surfers]
        node_count = self.node_count
        compute_totals = self._figures()

        def compute_contributions(stripe, tile):
            sender_idx = find_node_indices(stripe, tile["senders"])[0][tile["sender"]]
            contributions = []
            for n, weight_idx in enumerate(weight_indices):
                out_weight = stripe[f"out_{n}"][sender_idx]
                prob = np.divide(
                    tile["weights"][weight_idx],
                    out_weight,
                    out=out_weight,
                    where=out_weight != 0,
                )
                contributions.append(prob * stripe[f"rank_{n}"][sender_idx])
            return sums_by_receiver(tile, contributions)

        def update_ranks(stripe, messages, totals):
            updated = dict(stripe)
            inflows = sum_messages(stripe, messages, len(dampings))
            for n, (_, dangling, _) in enumerate(totals.reshape(len(dampings), -1)):
                damping = dampings[n]
                teleport_prob = stripe.get(f"jump_{n}", 1 / node_count)
                teleport = damping * dangling + (1 - damping)
                updated[f"rank_{n}"] = inflows[n] * damping + teleport_prob * teleport
            return updated, compute_totals(stripe, updated)

        totals = np.array([self.totals(spec) for spec in self._surfers])
        advance_args = (
            self._loop,
            self._state,
            compute_contributions,
            update_ranks,
            totals,
        )
        self._state, step_totals = self._tiles.advance(*advance_args, steps)
        self._taken_ahead = list(step_totals)

    def _start(self, nodes: DataFrame) -> None:
        loop, stripes, columns = self._loop, Stripes(self._loop), {}
        with intermediates():
            NodeSet(nodes).require(loop.edges)
        for n, spec in enumerate(self._surfers):
            columns |= {f"rank_{n}": spec.name, f"out_{n}": spec.out_weight}
            columns |= {f"jump_{n}": spec.jump} if spec.jump else {}
        initial_state = self._first_state(
            nodes, loop.edges.groupBy(col("src").alias("id")).agg
        )
        value_columns = (
            or_zero(column).cast("double").alias(name)
            for name, column in columns.items()
        )
        self._nodes = nodes.select(self._node_columns)
        self._weights = sorted({spec.weight for spec in self._surfers})
        self._tiles = stripes.tiles(*self._weights)
        state = stripes.pack(initial_state.select("id", *value_columns))
        compute_totals = self._figures()
        self._state, totals = apply_messages(
            loop, state, None, lambda s, _: (s, compute_totals(s, s))
        )
        self._taken_ahead: list[np.ndarray] = []
        self._note(totals)

    def _figures(self) -> Callable[[Arrays, Arrays], list[float]]:
        """Return a function that computes partial ``RankTotals`` from a stripe's old and new state."""
        num_rankings = len(self._surfers)

        def compute_totals(stripe, updated):
            totals = []
            for n in range(num_rankings):
                rank = updated[f"rank_{n}"]
                is_dangling = stripe[f"out_{n}"] == 0
                totals += [
                    abs(rank - stripe[f"rank_{n}"]).sum(),
                    rank[is_dangling].sum(),
                    rank.sum(),
                ]
            return totals

        return compute_totals

    def _note(self, totals: np.ndarray) -> None:
        names = [spec.name for spec in self._surfers]
        self._totals = dict(zip(names, totals.reshape(len(names), -1).tolist()))
        if not np.isfinite(totals).all():
            raise ValueError(_NOT_FINITE_MESSAGE)


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    settings: RankSettings = RankSettings(),
    *,
    start: DataFrame | None = None,
    steps_done: int = 0,
    on_check: Callable[[Ranking], None] | None = None,
    together: str = "",
) -> Ranking:
    """Compute PageRank for every node, including isolated nodes.

    Args:
        edges: one row per ``(src, dst)`` pair, with both endpoints in ``nodes``. Use
            ``get_latest_edges`` and ``filter_edges_by_nodes`` in ``operators.edges`` to ensure
            this; an edge with an unknown endpoint raises an error.
        nodes: the node table; for ids 0 to N-1 pass ``spark.range(N)``.
        start: initial ranks as ``(id, rank)``, 0 where absent. By default each node has 1/N.
        steps_done: the number of steps that produced ``start``, when resuming an earlier run.
        on_check: called after each convergence check with the current ranking, whose DataFrame is
            valid only during the call.
        together: a node column, such as the site, whose groups contain many internal links. Each
            group is co-located in one partition to reduce the shuffle per step. Repartitioning
            costs about as much as a few steps. The column is dropped from the result.
    """
    require_at_least_one(steps_left=settings.max_steps - steps_done)
    spec = RankingSpec(
        damping=settings.damping, start=None if start is None else "rank"
    )
    if start is not None:
        nodes = densify(
            start.selectExpr("id", "rank AS value"), nodes.drop("rank"), "rank"
        )
    step_logs: list[StepLog] = []
    with PowerIteration.open(edges, nodes, [spec], together) as iteration:
        for step in range(steps_done + 1, settings.max_steps + 1):
            steps_ahead = settings.max_steps - step
            if on_check is not None or settings.tolerance > 0:
                steps_ahead = min(steps_ahead, -step % settings.check_interval)
            iteration.promise(1 + steps_ahead)
            iteration.step()
            step_log = StepLog(step, *iteration.totals(spec))
            logger.info("step %d: residual %.3e", step, step_log.residual)
            step_logs.append(step_log)
            is_check_step = step % settings.check_interval == 0
            converged = is_check_step and step_log.residual < settings.tolerance
            if is_check_step and on_check:
                on_check(Ranking(iteration.ranks, list(step_logs), converged))
            if converged:
                break
        return Ranking(iteration.ranks, step_logs, converged)


def compute_rankings(
    edges: DataFrame, nodes: DataFrame, specs: Sequence[RankingSpec], steps: int
) -> DataFrame:
    """Return the node table with one rank column per spec after a fixed number of steps."""
    require_at_least_one(steps=steps)
    with PowerIteration.open(edges, nodes, specs) as iteration:
        iteration.promise(steps)
        for _ in range(steps):
            iteration.step()
        return iteration.ranks


def single_step(
    edges: DataFrame, ranks: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Run one PageRank step from ``(id, rank)``, which must list every node.

    Returns ``(id, old_rank, rank)`` and the step's ``teleport`` term, ``residual`` and new
    ``dangling_mass``. Unlike a full run, this does not repartition and cache the edges, since that
    is not worth the cost for a single matrix-vector product.
    """
    require_damping(damping)
    is_dangling = col("dangling")
    input_metrics = Observation()
    output_metrics = Observation()
    with Scratch(edges.sparkSession) as scratch:
        edges = edges if is_file_scan(edges) else scratch.table("edges", edges)
        initial_state = with_out_weights(
            edges, ranks.select("id", col("rank").alias("old_rank"))
        )
        totals = count("*").alias("nodes"), sum_where(is_dangling, "old_rank").alias(
            "mass"
        )
        initial_state = scratch.table(
            "start", initial_state.observe(input_metrics, *totals)
        )
        require_at_least_one(node_count=input_metrics.get["nodes"])
        teleport = (
            teleport_mass(damping, input_metrics.get["mass"])
            / input_metrics.get["nodes"]
        )

        src_ranks = initial_state.selectExpr("id AS src", "old_rank", "out_weight")
        inflow = F.sum(try_divide("weight", "out_weight") * col("old_rank")).alias(
            "inflow"
        )
        edges_by_dst = lookup_join(edges, src_ranks, ["src"]).groupBy(
            col("dst").alias("id")
        )
        updated = initial_state.join(
            edges_by_dst.agg(inflow, count("*").alias("followed")), "id", "left"
        )
        updated = updated.withColumn(
            "rank", or_zero("inflow") * damping + teleport
        ).observe(
            output_metrics,
            F.sum(F.abs(col("rank") - col("old_rank"))).alias("residual"),
            sum_where(is_dangling, "rank").alias("dangling_mass"),
            or_zero(F.sum("followed")).alias("followed"),
        )
        updated = materialize(updated.select("id", "old_rank", "rank"))
        if output_metrics.get["followed"] != edges.count():
            raise ValueError(_INVALID_GRAPH_MESSAGE)
    if not math.isfinite(output_metrics.get["residual"]):
        raise ValueError(_NOT_FINITE_MESSAGE)
    metric_columns = {
        name: lit(output_metrics.get[name]) for name in ("residual", "dangling_mass")
    }
    return updated.withColumns({"teleport": lit(teleport), **metric_columns})


def initial_ranks(nodes: DataFrame) -> DataFrame:
    """Return the node table with a uniform ``rank`` of 1/N."""
    return nodes.withColumn("rank", lit(1 / count_nodes(nodes)))


def with_out_weights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each node's ``out_weight`` and ``dangling`` flag to the node table."""
    weighted_nodes = densify(row_l1_sums(edges), nodes, "out_weight")
    return weighted_nodes.withColumn("dangling", col("out_weight") == 0)


def dangling_mass(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return a single row with the total rank of the dangling nodes."""
    mass = sum_where(col("dangling"), "rank").alias("dangling_mass")
    return with_out_weights(edges, ranks).agg(mass)


def teleport_vector(
    edges: DataFrame, ranks: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """What each node gets from random jumps and dangling nodes in the step after ``ranks``."""
    require_damping(damping)
    teleport = teleport_mass(damping, dangling_mass(edges, ranks).first()[0])
    return ranks.select("id", lit(teleport / count_nodes(ranks)).alias("value"))
