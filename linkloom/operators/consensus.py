"""Rank aggregation of partial rankings with ties, using a Plackett-Luce model.

A ranking is modelled as a series of choices: each member is chosen, with probability proportional
to its strength ``w``, from all members that score no higher, whose strengths sum to ``S``. Tied
members are each chosen from the same set (Breslow, Biometrics 30, 1974). With a Gamma(2, 1) prior,
the maximum a posteriori strengths are the unique positive solution of::

    w(i) = (1 + k(i)) / (1 + D(i))

``k(i)`` counts the rankings that contain item i, and its exposure ``D(i)`` sums ``1 / S`` over the
choice sets that include it (Caron and Doucet, JCGS 21(1), 2012). Both sums are running totals over
the sorted rankings, so no item pairs are generated, and rankings and ties of any size are split
into balanced ranges. A weighted ranking counts ``weight`` times in both ``k`` and ``D``.

The right-hand side is increasing in every strength. So if ``(1 + k) / w - D`` lies between a and b
for all items, with a <= 1 <= b, the solution lies between ``a * w`` and ``b * w``. This error bound
holds for any trial vector, so each iteration can start from a linear combination of previous
iterates (Anderson acceleration), as in ``operators.certified``.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    log1p,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType, LongType

from linkloom.functions.gram import (
    solve_mixing_weights,
    gram_aggregates,
    gram_matrix,
    shift_history,
)
from linkloom.functions.numeric import is_finite, or_zero, weighted_sum
from linkloom.operators.node_set import NodeSet
from linkloom.operators.packed_consensus import PackedStrengths
from linkloom.plans.loop import LinkLoop
from linkloom.plans.ordering import (
    RANGE_COLUMN,
    assign_ranges,
    running_totals,
    totals_over_ranges,
)
from linkloom.plans.scratch import Scratch, materialize
from linkloom.plans.sizing import partition_count
from linkloom.plans.skew import lookup_join
from linkloom.plans.stripes import should_pack
from linkloom.validation import require_at_least_one, require_fraction

logger = logging.getLogger(__name__)

# The state holds the log strengths and deltas of the most recent iterations, newest first.
_RESULT_COLUMNS = [f"result_{lag}" for lag in range(7)]
_DELTA_COLUMNS = [f"move_{lag}" for lag in range(7)]
# Maximum difference between an item's extrapolated log strength and its latest result.
_MAX_EXTRAPOLATION = 1.0
# Ranges are assigned to partitions at random, so use several per partition to balance the load.
_RANGES_PER_PARTITION = 8
_ASCENDING_SCORE_ORDER = ["score", "id"]
# Relative changes below this are treated as rounding error.
_NOISE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Consensus:
    """Fitted ``(id, lists, strength)``, where ``lists`` counts the rankings that contain the item.

    The relative error of every strength is at most ``error_bound``.
    """

    strengths: DataFrame
    error_bound: float
    iterations: int

    def ranked(self) -> DataFrame:
        """Return the strengths with each item's 1-based ``position``, breaking ties by lower id."""
        return running_totals(
            self.strengths, [desc("strength"), "id"], {"position": lit(1)}
        )


def as_rankings(vectors: Iterable[DataFrame]) -> DataFrame:
    """Union ``(id, value)`` vectors into ``(ranking, id, score)``, numbering the rankings from 0."""
    rankings = (
        vector.select(lit(index).alias("ranking"), "id", col("value").alias("score"))
        for index, vector in enumerate(vectors)
    )
    return reduce(DataFrame.unionByName, rankings)


def plackett_luce(
    rankings: DataFrame,
    items: DataFrame,
    max_error: float = 1e-3,
    max_steps: int = 2000,
    *,
    weights: DataFrame | None = None,
    start: DataFrame | None = None,
) -> Consensus:
    """Fit a strength for each distinct ``id`` of ``items`` to ``(ranking, id, score)``.

    Higher scores are better, and only their order within a ranking matters. Any number of rankings
    is supported, however skewed their sizes. Rows with a null ranking, a non-finite score or an
    unknown id are ignored, and duplicates within a ranking keep the highest score. An unranked item
    has strength 1, which is also the mean of all strengths.

    If ``weights`` is given as ``(ranking, weight)``, each ranking is weighted by the sum of its
    positive, finite weights, and ignored if it has none. ``start`` warm-starts the fit from an
    earlier ``(id, strength)`` result. It may omit items and affects only the iteration count.

    The fit stops once its relative error is guaranteed to be within ``max_error``. Long rankings
    that agree throughout spread the strengths too widely to verify this in double precision; the
    fit then stops when the strengths no longer change, with a larger ``error_bound``. Raises
    ``RuntimeError`` if neither happens within ``max_steps``.
    """
    require_fraction(max_error=max_error)
    require_at_least_one(max_steps=max_steps)
    with Scratch(items.sparkSession) as scratch:
        items = scratch.table("items", items.select("id").dropna().distinct())
        members = _get_ranking_members(rankings, items, weights, scratch)
        with _init_strength_state(members, items, start, scratch) as state:
            error_bound, steps = _fit_strengths(state, max_error, max_steps)
            return Consensus(materialize(state.strengths()), error_bound, steps)


@contextmanager
def _init_strength_state(
    members: DataFrame, items: DataFrame, start: DataFrame | None, scratch: Scratch
) -> Iterator["PackedStrengths | _RowStrengths"]:
    """Yield the initial state, packed or row-based depending on the size and schema of the input."""
    initial_strengths = _with_initial_strengths(items, start)
    item_count = items.count()
    loop = LinkLoop(members, item_count)
    has_packable_types = isinstance(
        members.schema["score"].dataType, (IntegralType, FloatType, DoubleType)
    )
    has_packable_types = has_packable_types and _has_long_ids(members, items)
    is_packed = has_packable_types and should_pack(loop, ["ranking", "id"])
    if not is_packed:
        loop = LinkLoop(_range_partition_members(members, scratch), item_count)
    with loop:
        if is_packed:
            yield PackedStrengths(
                loop,
                initial_strengths.toDF("id", "start"),
                len(_RESULT_COLUMNS),
                _MAX_EXTRAPOLATION,
            )
        else:
            yield _RowStrengths(loop, initial_strengths)
        loop.release_states()


def _has_long_ids(*dfs: DataFrame) -> bool:
    return all(df.schema["id"].dataType == LongType() for df in dfs)


def _filter_positive(df: DataFrame, column: str) -> DataFrame:
    return df.filter(is_finite(column) & (col(column) > 0))


def _with_initial_strengths(items: DataFrame, start: DataFrame | None) -> DataFrame:
    """Add each item's initial log strength as its latest result, defaulting to 0."""
    if start is None:
        return items.withColumn(_RESULT_COLUMNS[0], lit(0.0))
    log_strengths = (
        _filter_positive(start, "strength")
        .groupBy("id")
        .agg(ln(F.max("strength")).alias("log"))
    )
    return items.join(log_strengths, "id", "left").select(
        "id", or_zero("log").alias(_RESULT_COLUMNS[0])
    )


def _get_ranking_members(
    rankings: DataFrame, items: DataFrame, weights: DataFrame | None, scratch: Scratch
) -> DataFrame:
    """Return the valid, deduplicated ranking members as ``(ranking, id, score, weight)``."""
    valid = rankings.filter(col("ranking").isNotNull() & is_finite("score"))
    deduplicated = valid.groupBy("ranking", "id").agg(F.max("score").alias("score"))
    if _has_long_ids(deduplicated, items):
        members = NodeSet(items).keep(deduplicated, ["id"])
    else:
        members = lookup_join(deduplicated, items, ["id"], skewed_like=valid)
    if weights is None:
        return scratch.table("members", members.withColumn("weight", lit(1.0)))
    total_weight = F.sum("weight").cast("double").alias("weight")
    weights = scratch.table(
        "weights",
        _filter_positive(weights, "weight").groupBy("ranking").agg(total_weight),
    )
    return scratch.table(
        "members", lookup_join(members, weights, ["ranking"], skewed_like=valid)
    )


def _range_partition_members(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Range-partition the members by ranking, score and id, renaming ``id`` to ``src``.

    The last member of each tie group represents the choices of all ``tied`` members. A forward
    running total at that row covers the whole group, and a backward total from any member includes
    that row, so running totals need no special handling for ties.
    """
    tie_groups = members.groupBy("ranking", "score")
    last_in_group = tie_groups.agg(
        F.max("id").alias("id"), count("*").alias("tied")
    ).drop("score")
    with_tie_counts = members.join(last_in_group, ["ranking", "id"], "left").fillna(
        {"tied": 0}
    )
    with_tie_counts = scratch.table("members", with_tie_counts)
    num_ranges = _RANGES_PER_PARTITION * partition_count(
        members.sparkSession, with_tie_counts.count()
    )
    partitioned = assign_ranges(
        with_tie_counts, ["ranking", *_ASCENDING_SCORE_ORDER], num_ranges
    )
    return scratch.table("members", partitioned.withColumnRenamed("id", "src"))


class _RowStrengths:
    """Row-based solver state, holding the recent iterates in one row per item."""

    def __init__(self, loop: LinkLoop, items: DataFrame):
        counts = loop.forward.totals(
            *map(expr, ["int(count(*)) lists", "sum(weight) wins"])
        )
        item_stats = items.join(counts, "id", "left").fillna({"lists": 0, "wins": 0.0})
        history = dict.fromkeys([*_RESULT_COLUMNS[1:], *_DELTA_COLUMNS], lit(0.0))
        self._loop = loop
        self._state = loop.save(item_stats.withColumns(history))

    def step(
        self, mixing_weights: np.ndarray, centre: np.ndarray
    ) -> tuple[dict[str, float], np.ndarray]:
        """Run ``_extrapolated_step`` and return its totals and the Gram matrix of the recent deltas."""
        self._state, totals = _extrapolated_step(
            self._loop, self._state, mixing_weights, centre
        )
        return totals, gram_matrix(_DELTA_COLUMNS, totals)

    def strengths(self) -> DataFrame:
        return self._state.select(
            "id", "lists", exp(_RESULT_COLUMNS[0]).alias("strength")
        )


def _fit_strengths(
    state: PackedStrengths | _RowStrengths, max_error: float, max_steps: int
) -> tuple[float, int]:
    latest, previous = np.eye(len(_RESULT_COLUMNS))[:2]
    mixing_weights = latest
    history_size = 0
    best_log_posterior = -math.inf
    for step in range(1, max_steps + 1):
        totals, gram = state.step(
            mixing_weights, centre=latest if history_size else mixing_weights
        )
        error_bound = (
            totals["slack"] / (1 - totals["slack"]) if totals["slack"] < 1 else math.inf
        )
        logger.info("step %d: relative error at most %.3e", step, error_bound)
        if error_bound <= max_error or totals["moved"] < _NOISE_TOLERANCE:
            return error_bound, step
        # A plain step never lowers the posterior. If extrapolation does, restart from the previous result.
        if history_size > 1 and totals[
            "fit"
        ] < best_log_posterior - _NOISE_TOLERANCE * abs(best_log_posterior):
            mixing_weights, history_size = previous, 0
        else:
            history_size = min(history_size + 1, len(_DELTA_COLUMNS))
            best_log_posterior = totals["fit"]
            mixing_weights = solve_mixing_weights(gram, history_size)
    raise RuntimeError(f"the strengths have not settled after {max_steps} steps")


def _extrapolated_step(
    loop: LinkLoop, state: DataFrame, mixing_weights: np.ndarray, centre: np.ndarray
) -> tuple[DataFrame, dict[str, float]]:
    """Apply the fixed-point update to a linear combination of recent results, dropping the oldest.

    The totals include the trial's log posterior (``fit``), the largest change in log strength
    (``moved``) and the largest absolute residual (``slack``).
    """
    base = weighted_sum(_RESULT_COLUMNS, centre)
    log_trial = least(
        greatest(
            weighted_sum(_RESULT_COLUMNS, mixing_weights), base - _MAX_EXTRAPOLATION
        ),
        base + _MAX_EXTRAPOLATION,
    )
    state = state.withColumn("trial", exp(log_trial))

    members = loop.forward.send(state.select("id", "trial"))
    choices = totals_over_ranges(
        members, _ASCENDING_SCORE_ORDER, {"rivals": "trial"}, ["ranking"]
    )
    choices, choice_totals = loop.save_and_total(
        choices.selectExpr(
            RANGE_COLUMN,
            "ranking",
            *_ASCENDING_SCORE_ORDER,
            "tied * weight AS made",
            "rivals",
        ),
        [expr("nvl(sum(made * ln(rivals)), 0) AS log_rivals")],
        name="choices",
    )
    hazards = {"exposure": col("made") / col("rivals")}
    exposures = totals_over_ranges(
        choices, _ASCENDING_SCORE_ORDER, hazards, ["ranking"], backward=True
    )
    exposures = exposures.groupBy("id").agg(F.sum("exposure").alias("exposure"))

    result = log1p("wins") - log1p("exposure")
    next_state = (
        state.drop("exposure")
        .join(exposures, "id", "left")
        .withColumn("exposure", or_zero("exposure"))
        .withColumns(
            shift_history(result, _RESULT_COLUMNS)
            | shift_history(result - ln("trial"), _DELTA_COLUMNS)
        )
    )
    metrics = {
        "fit": "sum((1 + wins) * ln(trial) - trial)",
        "moved": f"max(abs({_DELTA_COLUMNS[0]}))",
        "slack": "max(abs((1 + wins) / trial - exposure - 1))",
    }
    metric_columns = [expr(f"nvl({sql}, 0) AS {name}") for name, sql in metrics.items()]
    state, totals = loop.save_and_total(
        next_state, [*metric_columns, *gram_aggregates(_DELTA_COLUMNS, "1 + wins")]
    )
    return state, totals | {"fit": totals["fit"] - choice_totals["log_rivals"]}
