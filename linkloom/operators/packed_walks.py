"""The random walks of ``operators.walks`` on packed stripes, using the same random numbers.

A stripe's out-edges are shuffled once and cached as one row. In each superstep, Spark groups that
row with the walkers that have reached its nodes. The walkers are recorded as visits and forwarded
in one message per stripe. Visits are keyed by a negative group number for the final aggregation.

When walks are tracked per source, only a few source groups start in each superstep. This bounds the
number of active walkers, and thus the load on any one stripe, regardless of the number of sources.
"""

import math
import sys
from collections.abc import Callable
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import LongType

from linkloom.functions.draws import hash_to_uniform, seed_hash, with_bigint, with_int
from linkloom.functions.numeric import is_finite
from linkloom.plans.introspect import drop_size_estimate
from linkloom.plans.loop import LinkLoop
from linkloom.plans.scratch import materialize
from linkloom.plans.stripes import (
    StripeMessages,
    Arrays,
    Stripes,
    combine_messages,
    downcast_unsigned,
    pack_partitions,
    reply_to_messages,
    unpack,
    should_pack,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GROUP_WALKS = 1_000_000
_TURNS_PER_TALLY = 16

# The arrays ``(node, source, walkers)``. The source is 0 when walks are not tracked per source.
_WalkerRows = tuple[np.ndarray, np.ndarray, np.ndarray]


class _WalkConfig(NamedTuple):
    stripes: list[int]
    walks: int
    damping: float
    seed: int
    by_source: bool = False
    groups: int = 1
    groups_per_turn: int = 1


class PackedWalks:
    """Random walks from each ``id`` in ``starts``."""

    def __init__(
        self, loop: LinkLoop, stripes: Stripes, starts: DataFrame, rules: _WalkConfig
    ):
        self._loop = loop
        self._stripes = stripes
        self._starts = starts
        self._rules = rules

    @classmethod
    def over(
        cls, edges: DataFrame, starts: DataFrame, walks: int, damping: float, seed: int
    ) -> "PackedWalks | None":
        """Build walks over materialized edges, or return None for small, invalid or skewed input."""
        loop = LinkLoop(edges, starts.count())
        id_fields = edges.schema["src"], edges.schema["dst"], starts.schema["id"]
        if not should_pack(loop) or any(
            field.dataType != LongType() for field in id_fields
        ):
            return None
        valid_edges = (
            edges.dropna(subset=["src", "dst"])
            .filter("weight > 0")
            .filter(is_finite("weight"))
        )
        if (
            valid_edges.count() < loop.edge_count
            or not starts.filter("id IS NULL").isEmpty()
        ):
            return None
        stripes = Stripes(loop)
        if stripes.crowded("src"):
            return None
        return cls(
            loop, stripes, starts, _WalkConfig(stripes.numbers, walks, damping, seed)
        )

    def visits(self) -> DataFrame:
        """Return ``(id, visits)`` aggregated over all walks."""
        return self._walk(self._rules, _aggregate_visits, "id bigint, visits bigint")

    def related(self, min_score: float) -> DataFrame:
        """Return ``(source_id, id, score)``, where the score is the share of a source's visits.

        Rows below ``min_score`` are dropped, except for each source's own row.
        """
        num_groups = max(
            1, math.ceil(self._starts.count() * self._rules.walks / _GROUP_WALKS)
        )
        parallelism = self._starts.sparkSession.sparkContext.defaultParallelism
        rules = self._rules._replace(
            by_source=True, groups=num_groups, groups_per_turn=parallelism
        )
        schema = "source_id bigint, id bigint, score double"
        return self._walk(rules, partial(_score_related_nodes, min_score), schema)

    def _walk(
        self, rules: _WalkConfig, aggregate_fn: Callable, schema: str
    ) -> DataFrame:
        with self._loop as loop:
            # Encode start nodes as zero-weight edges so that they are shuffled to their stripes.
            rows = loop.edges.selectExpr("src", "dst", "double(weight) AS weight")
            rows = rows.union(
                self._starts.selectExpr("id AS src", "id AS dst", "0D AS weight")
            )
            stripe_columns = {
                "stripe": self._stripes.of("src"),
                "home": self._stripes.of("dst"),
            }
            rows = rows.withColumns(stripe_columns).repartition(
                loop.partitions, "stripe"
            )
            graph = loop.pin(
                pack_partitions(rows, partial(_pack_stripe, rules)), ["stripe"]
            )
            active_walkers = graph.sparkSession.range(0).selectExpr(
                "id AS stripe", "binary(NULL) arrays"
            )
            active_count, saved_visits, recent_visits = (
                count_if(col("stripe") >= 0).alias("rows"),
                [],
                [],
            )
            for turn in count():
                messages = reply_to_messages(
                    graph, active_walkers, partial(_run_superstep, rules, turn)
                )
                state_name = f"turn_{turn % _TURNS_PER_TALLY}"
                messages, totals = loop.save_and_total(
                    messages, [active_count], state_name
                )
                messages = drop_size_estimate(messages)
                active_walkers = messages.filter("stripe >= 0")
                recent_visits.append(messages.filter("stripe < 0"))
                if (
                    not totals["rows"]
                    and turn >= (rules.groups - 1) // rules.groups_per_turn
                ):
                    break
                if len(recent_visits) == _TURNS_PER_TALLY:
                    visit_batch = reduce(DataFrame.union, recent_visits).coalesce(
                        loop.partitions
                    )
                    saved_visits, recent_visits = [
                        *saved_visits,
                        loop.save(visit_batch, f"visits_{turn}"),
                    ], []
            aggregated = combine_messages(
                reduce(DataFrame.union, saved_visits + recent_visits), aggregate_fn
            )
            result = materialize(unpack(loop.save(aggregated, "totals"), schema))
            loop.release_states()
        return result


def _pack_stripe(rules: _WalkConfig, rows: Arrays) -> tuple[int, Arrays]:
    """Pack a stripe's out-edges by node, with cumulative transition probabilities in ``upper``."""
    is_edge = rows["weight"] > 0
    stripe = int(rows["stripe"][0])
    starts, edge_idx = rows["src"][~is_edge], np.flatnonzero(is_edge)
    edge_idx = edge_idx[_argsort_pairs(rows["src"][edge_idx], rows["dst"][edge_idx])]
    src, dst, dst_stripe, upper = (
        rows[name][edge_idx] for name in ("src", "dst", "home", "weight")
    )
    first_edge = np.flatnonzero(_is_run_start(src))
    degrees = np.diff(first_edge, append=len(src))
    for degree in np.unique(degrees):
        positions = first_edge[degrees == degree, None] + np.arange(degree)
        cumulative_weights = upper[positions].cumsum(axis=1)
        upper[positions] = cumulative_weights / cumulative_weights[:, -1:]
    dst_order = _argsort_pairs(dst_stripe, dst)
    target = np.empty_like(dst)
    is_new_dst = _is_run_start(dst[dst_order])
    target[dst_order], distinct_idx = np.cumsum(is_new_dst) - 1, dst_order[is_new_dst]
    return stripe, {
        "stripe": stripe,
        "id": src[first_edge],
        "first": downcast_unsigned(np.append(first_edge, len(src))),
        "upper": upper,
        "target": downcast_unsigned(target),
        "targets": _encode_offsets(dst[distinct_idx]),
        "cuts": np.searchsorted(dst_stripe[distinct_idx], rules.stripes[1:]),
        "starts": _encode_offsets(starts),
        "turns": downcast_unsigned(
            _source_group(rules, starts) // rules.groups_per_turn
        ),
    }


def _run_superstep(
    rules: _WalkConfig, turn: int, graph: Arrays, mail: list[Arrays]
) -> StripeMessages:
    """Emit visits for the walkers in a stripe and route those that continue to their next node."""
    starts = _decode_offsets(graph["starts"], graph["turns"] == turn)
    new_walkers = starts, starts * rules.by_source, np.full(len(starts), rules.walks)
    node, source, walkers = map(
        np.concatenate, zip(_sum_walkers_by_pair(*_read_messages(mail)), new_walkers)
    )
    group = np.zeros(1, np.int64)
    hashes = seed_hash(rules.seed)
    if rules.by_source:
        group = _source_group(rules, source)
        hashes = with_bigint(hashes, source)
        order = np.argsort(downcast_unsigned(group), kind="stable")
        group_starts = np.flatnonzero(_is_run_start(group[order]))
        visits = node[order], source[order], walkers[order]
        yield from _to_messages(
            visits, (-1 - group[order[group_starts]]).tolist(), group_starts[1:]
        )
    else:
        yield from _to_messages((node, source, walkers), [-1 - graph["stripe"]], [])
    if not len(graph["id"]):
        return

    hashes = with_int(with_bigint(hashes, node), turn - group // rules.groups_per_turn)
    continuing = np.floor(
        walkers * rules.damping + hash_to_uniform(with_int(hashes, 0))
    ).astype(np.int64)
    node_idx = np.searchsorted(graph["id"][:-1], node)
    active_rows = np.flatnonzero((graph["id"][node_idx] == node) & (continuing > 0))
    edge_start, edge_end = (
        graph["first"][node_idx[active_rows] + n].astype(np.int64) for n in (0, 1)
    )
    route_args = (
        edge_start,
        edge_end - edge_start,
        continuing[active_rows],
        hash_to_uniform(with_int(hashes[active_rows], 1)),
    )
    is_dense = continuing[active_rows] >= edge_end - edge_start
    moves = []
    for route_fn, mask in (_route_by_edge_counts, is_dense), (
        _route_by_binary_search,
        ~is_dense,
    ):
        row, edge, counts = route_fn(
            graph["upper"], *(values[mask] for values in route_args)
        )
        moves.append(
            (
                graph["target"][edge].astype(np.int64),
                source[active_rows[mask]][row],
                counts,
            )
        )
    target, source, walkers = _sum_walkers_by_pair(*map(np.concatenate, zip(*moves)))
    arrivals = _decode_offsets(graph["targets"], target), source, walkers
    yield from _to_messages(
        arrivals, rules.stripes, np.searchsorted(target, graph["cuts"])
    )


def _route_by_edge_counts(
    upper, first, degree, going, offset
) -> tuple[np.ndarray, ...]:
    """Return ``(row, edge, walkers)`` by counting the systematic samples in each edge's interval."""
    row, position = _explode_counts(degree)
    edge = first[row] + position
    cumulative_counts = np.ceil(going[row] * upper[edge] - offset[row]).astype(np.int64)
    walkers = np.where(
        position == 0, cumulative_counts, np.diff(cumulative_counts, prepend=0)
    )
    nonzero_idx = np.flatnonzero(walkers > 0)
    return row[nonzero_idx], edge[nonzero_idx], walkers[nonzero_idx]


def _route_by_binary_search(
    upper, first, degree, going, offset
) -> tuple[np.ndarray, ...]:
    """Return ``(row, edge, walkers)`` by binary search for the edge of each systematic sample."""
    row, sample_idx = _explode_counts(going)
    low = first[row]
    high = (first + degree - 1)[row]
    going = going[row]
    offset = offset[row]
    unresolved = np.flatnonzero(low < high)
    while len(unresolved):
        left, right = low[unresolved], high[unresolved]
        middle = (left + right) >> 1
        is_below = (
            going[unresolved] * upper[middle] - offset[unresolved]
            > sample_idx[unresolved]
        )
        left = np.where(is_below, left, middle + 1)
        right = np.where(is_below, middle, right)
        low[unresolved], high[unresolved] = left, right
        unresolved = unresolved[left < right]
    return row, low, np.ones_like(row)


def _aggregate_visits(mail: list[Arrays]) -> Arrays:
    node, _, visits = _sum_walkers_by_pair(*_read_messages(mail))
    return {"id": node, "visits": visits}


def _score_related_nodes(min_score: float, mail: list[Arrays]) -> Arrays:
    node, source, visits = _read_messages(mail)
    source, node, visits = _sum_walkers_by_pair(source, node, visits)
    is_new_source = _is_run_start(source)
    score = (
        visits
        / np.add.reduceat(visits, np.flatnonzero(is_new_source))[
            np.cumsum(is_new_source) - 1
        ]
    )
    keep_mask = (score >= min_score) | (node == source)
    return {
        "source_id": source[keep_mask],
        "id": node[keep_mask],
        "score": score[keep_mask],
    }


def _source_group(rules: _WalkConfig, source: np.ndarray) -> np.ndarray:
    return (with_bigint(seed_hash(0), source) % rules.groups).astype(np.int64)


def _to_messages(
    rows: _WalkerRows, stripes: list[int], cuts: np.ndarray
) -> StripeMessages:
    for stripe, start, end in zip(stripes, [0, *cuts], [*cuts, len(rows[0])]):
        if start < end:
            yield stripe, {
                "rows": [_encode_offsets(values[start:end]) for values in rows]
            }


def _read_messages(mail: list[Arrays]) -> _WalkerRows:
    empty = np.zeros(0, np.int64)
    return tuple(
        np.concatenate([empty, *(_decode_offsets(m["rows"][n]) for m in mail)])
        for n in range(3)
    )


def _sum_walkers_by_pair(
    major: np.ndarray, minor: np.ndarray, walkers: np.ndarray
) -> _WalkerRows:
    """Group by ``(major, minor)`` and sum the walkers, returning the pairs in ascending order."""
    order = _argsort_pairs(major, minor)
    major, minor = major[order], minor[order]
    group_starts = np.flatnonzero(_is_run_start(major) | _is_run_start(minor))
    return (
        major[group_starts],
        minor[group_starts],
        np.add.reduceat(walkers[order], group_starts),
    )


def _argsort_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Argsort by ``(major, minor)``, using a much faster composite key when it fits in an int64."""
    if len(major):
        major_range, minor_range = (
            int(values.max()) - int(values.min()) + 1 for values in (major, minor)
        )
        if major_range * minor_range < 2**63:
            return np.argsort(
                (major - major.min()) * minor_range + (minor - minor.min())
            )
    return np.lexsort([minor, major])


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _explode_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each row index by its count and return it with each repeat's zero-based position."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - (np.cumsum(counts) - counts)[row]


def _encode_offsets(values: np.ndarray) -> tuple[int, np.ndarray]:
    base = int(values.min()) if len(values) else 0
    return base, downcast_unsigned((values - base).view(np.uint64))


def _decode_offsets(
    encoded: tuple[int, np.ndarray], selection: np.ndarray | slice = slice(None)
) -> np.ndarray:
    base, offsets = encoded
    return base + offsets[selection].astype(np.int64)
