"""Iteration steps of ``operators.consensus`` on packed stripes, for rankings with millions of members.

Members are range-partitioned evenly, then sorted and cached once. Each step shuffles one strength
per item and range, and one exposure back. A ranking may span any number of ranges: totals that
cross a range boundary are included in the same messages. Each step's result is materialized once,
partitioned by stripe, so later steps can extrapolate from it without shuffling or rewriting it.
"""

import sys
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from linkloom.plans.loop import LinkLoop
from linkloom.plans.stripes import (
    StripeMessages,
    Arrays,
    Stripes,
    emit_messages,
    downcast_unsigned,
    pack_partitions,
    find_node_indices,
    apply_messages,
    reply_to_messages,
    collect_summaries,
    unpack,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PackedStrengths:
    """The state of an iterative strength fit, holding its last ``depth`` results.

    The ``start`` column of ``items`` is the initial log strength. The loop's edges are the ranking
    members ``(ranking, id, score, weight)``, whose ids must all exist in ``items``.
    """

    def __init__(self, loop: LinkLoop, items: DataFrame, depth: int, reach: float):
        stripes = Stripes(loop)
        self._loop = loop
        self._numbers = stripes.numbers
        self._reach = reach
        partitioned_df = loop.edges.repartitionByRange(
            len(stripes.numbers), "ranking", "score", "id"
        )
        partitioned_df = partitioned_df.withColumns(
            {"range": spark_partition_id(), "home": stripes.of("id")}
        )
        packed_df = loop.save(
            pack_partitions(partitioned_df, partial(_pack_range, self._numbers)),
            "ranges",
        )
        self._borders = _borders(collect_summaries(packed_df, "ends"))
        self._ranges = loop.pin(
            emit_messages(packed_df, lambda arrays: [arrays["members"]]), ["stripe"]
        )
        requests = emit_messages(packed_df, lambda arrays: arrays["requests"])
        items = stripes.pack(items.withColumn("home", stripes.of("id")))
        self._items = self._settle(
            apply_messages(loop, items, requests, _init_stripe)[0], "items"
        )
        self._depth = depth
        self._steps = 0
        self._history = []
        self._remember(emit_messages(self._items, _emit_initial_result))

    def step(
        self, mixture: np.ndarray, centre: np.ndarray
    ) -> tuple[dict[str, float], np.ndarray]:
        """Run one iteration from a trial point extrapolated from the stored results.

        Return the trial's ``fit``, ``moved`` and ``slack`` metrics, and the Gram matrix of the
        most recent residuals.
        """
        layout_args = self._numbers, self._borders
        trial_fn = partial(_extrapolate_log_strengths, mixture, centre, self._reach)
        history = reduce(DataFrame.unionByName, self._history)
        strengths = reply_to_messages(
            self._items, history, partial(_send_strengths, *layout_args, trial_fn)
        )
        exposures = reply_to_messages(
            self._ranges, strengths, partial(_send_exposures, *layout_args)
        )
        # A union preserves partitioning when all of its inputs are partitioned the same way.
        messages = history.unionByName(
            exposures.repartition(self._loop.partitions, "stripe")
        )
        update_fn = partial(_update_stripe, *layout_args, trial_fn, self._depth)
        result, aggregates = apply_messages(
            self._loop, self._items, messages, update_fn
        )
        self._remember(result)
        gram, stripe_metrics = np.split(aggregates, [len(mixture) ** 2])
        fit, log_denominators, max_residuals, slack, is_populated = (
            stripe_metrics.reshape(-1, 5).T
        )
        fit = fit.sum() - log_denominators[is_populated.argmax()]
        metrics = {
            "fit": float(fit),
            "moved": float(max_residuals.max()),
            "slack": float(slack.max()),
        }
        return metrics, gram.reshape(len(mixture), -1)

    def strengths(self) -> DataFrame:
        """Return the latest strengths as ``(id, lists, strength)``."""
        latest_df = self._loop.save(
            reply_to_messages(self._items, self._history[0], _emit_strengths)
        )
        unpacked_df = unpack(latest_df, "id bigint, lists bigint, strength double")
        return unpacked_df.selectExpr("id", "int(lists) AS lists", "strength")

    def _settle(self, packed_df: DataFrame, name: str) -> DataFrame:
        """Save packed rows partitioned by stripe, so that grouping by stripe needs no shuffle."""
        return self._loop.save(
            packed_df.repartition(self._loop.partitions, "stripe"), name
        )

    def _remember(self, result: DataFrame) -> None:
        """Add a result to the history, evicting the oldest once there are ``depth`` of them."""
        saved_df = self._settle(result, f"result_{self._steps % self._depth}")
        self._steps, self._history = (
            self._steps + 1,
            [saved_df, *self._history][: self._depth],
        )


def _pack_range(numbers: list[int], rows: Arrays) -> tuple[int, Arrays]:
    """Pack a range partition into ``members``, boundary keys (``ends``) and item ``requests``.

    Each request tells a stripe which of its items appear in this range. The range's first ranking
    is its head and its last is its tail; only these two can extend into other ranges. Rankings of
    equal length are stored contiguously, so their cumulative sums can be vectorized as a matrix.
    """
    range_id = int(rows["range"][0])
    order = np.lexsort([rows[n] for n in ("id", "score", "ranking")])
    ranking = rows["ranking"][order]
    score = rows["score"][order]
    is_ranking_end = np.append(ranking[1:] != ranking[:-1], True)
    tie_ends = np.flatnonzero(is_ranking_end | np.append(score[1:] != score[:-1], True))
    tie_sizes = np.zeros(len(order), np.int64)
    tie_sizes[tie_ends] = np.diff(tie_ends, prepend=-1)
    lengths = np.diff(np.flatnonzero(is_ranking_end), prepend=-1)
    by_length = np.argsort(
        downcast_unsigned(np.repeat(lengths, lengths)), kind="stable"
    )
    head_start = by_length.argmin()
    tail_end = by_length.argmax()
    order = order[by_length]
    tail = slice(tail_end + 1 - lengths[-1], tail_end + 1)
    weight = rows["weight"][order]

    ids, item_indices = np.unique(rows["id"][order], return_inverse=True)
    item_stripes = np.empty_like(ids)
    in_tail = np.zeros(len(ids), bool)
    item_stripes[item_indices], in_tail[item_indices[tail]] = rows["home"][order], True
    by_stripe = np.argsort(item_stripes, kind="stable")
    split_points = np.searchsorted(item_stripes[by_stripe], numbers[1:])
    ranking_counts = downcast_unsigned(np.bincount(item_indices))
    wins = np.bincount(item_indices, weight)
    item_stats = {"id": ids, "lists": ranking_counts, "wins": wins, "in_tail": in_tail}
    requests = [
        (
            stripe_id,
            {"range": range_id}
            | {name: values[indices] for name, values in item_stats.items()},
        )
        for stripe_id, indices in zip(numbers, np.split(by_stripe, split_points))
        if len(indices)
    ]
    members = {
        "range": range_id,
        "item": downcast_unsigned(np.argsort(by_stripe)[item_indices]),
        "cuts": split_points,
        "tied": downcast_unsigned(tie_sizes[by_length]),
        "votes": weight[is_ranking_end[by_length]],
        "shapes": np.unique(lengths, return_counts=True),
        "head": slice(head_start, head_start + lengths[0]),
        "outer_ties": (head_start + tie_ends[0], tail_end),
    }
    bounds = (
        range_id,
        (ranking[0], score[0]),
        (ranking[-1], score[-1]),
        int(tie_sizes[-1]),
    )
    stripe = numbers[range_id]
    return stripe, {"members": (stripe, members), "ends": bounds, "requests": requests}


def _borders(range_bounds: list[tuple]) -> dict[int, dict]:
    """For each range, find the range where its head starts and the ties that cross its bounds."""
    borders = {
        n: {"since": n, "tied_before": 0, "tie_goes_on": False}
        for n, *_ in range_bounds
    }
    for (range_id, first_key, last_key, tie_size), (
        next_id,
        next_first_key,
        *_,
    ) in pairwise(sorted(range_bounds)):
        border = borders[range_id]
        next_border = borders[next_id]
        if last_key[0] == next_first_key[0]:
            next_border["since"] = (
                border["since"] if first_key[0] == last_key[0] else range_id
            )
        if last_key == next_first_key:
            border["tie_goes_on"] = True
            next_border["tied_before"] = tie_size + (
                border["tied_before"] if first_key == last_key else 0
            )
    return borders


def _init_stripe(stripe: Arrays, requests: list[Arrays]) -> tuple[Arrays, int]:
    """Build a stripe's static state. ``routes`` maps each range to its item and tail indices."""
    size, routes = len(stripe["id"]), {}
    ranking_counts = np.zeros(size, np.int64)
    wins = np.zeros(size)
    for request in sorted(requests, key=lambda request: request["range"]):
        indices = downcast_unsigned(find_node_indices(stripe, request["id"])[0])
        ranking_counts[indices] += request["lists"]
        wins[indices] += request["wins"]
        routes[request["range"]] = indices, indices[request["in_tail"]]
    static_state = {
        "home": stripe["home"][0],
        "lists": downcast_unsigned(ranking_counts),
        "wins": wins,
        "routes": routes,
    }
    return stripe | static_state, 0


def _emit_initial_result(stripe: Arrays) -> StripeMessages:
    yield stripe["home"], {"step": 0, "result": stripe["start"], "move": 0.0}


def _emit_strengths(stripe: Arrays, newest: list[Arrays]) -> StripeMessages:
    yield 0, {
        "id": stripe["id"],
        "lists": stripe["lists"],
        "strength": np.exp(newest[0]["result"]),
    }


def _sort_history_descending(mail: list[Arrays]) -> list[Arrays]:
    return sorted((row for row in mail if "step" in row), key=lambda row: -row["step"])


def _extrapolate_log_strengths(
    mixture: np.ndarray, centre: np.ndarray, reach: float, mail: list[Arrays]
) -> np.ndarray:
    base, extrapolated = (
        sum(
            coef * row["result"]
            for coef, row in zip(coefs, _sort_history_descending(mail))
            if coef
        )
        for coefs in (centre, mixture)
    )
    return np.clip(extrapolated, base - reach, base + reach)


def _send_strengths(
    numbers: list[int],
    borders: dict,
    log_trial: partial,
    stripe: Arrays,
    history: list[Arrays],
) -> StripeMessages:
    """Send each range its items' strengths and its head's total strength in earlier ranges."""
    trial = np.exp(log_trial(history))
    routes = stripe["routes"]
    tail_sums = np.zeros(len(numbers))
    for range_id, (_, tail_indices) in routes.items():
        tail_sums[range_id] = trial[tail_indices].sum()
    for range_id, border in borders.items():
        strengths = trial[routes[range_id][0]] if range_id in routes else trial[:0]
        head_offset = tail_sums[border["since"] : range_id].sum()
        yield numbers[range_id], {
            "home": stripe["home"],
            "strengths": strengths,
            "weaker": head_offset,
        }


def _send_exposures(
    numbers: list[int], borders: dict, members: Arrays, offers: list[Arrays]
) -> StripeMessages:
    """Send each stripe its items' exposures within this range and the head's total exposure."""
    offers, border = (
        sorted(offers, key=lambda message: message["home"]),
        borders[members["range"]],
    )
    item_indices = members["item"].astype(np.intp)
    shapes = members["shapes"]
    head = members["head"]
    denominators = np.concatenate([message["strengths"] for message in offers])[
        item_indices
    ]
    _cumsum_per_ranking(denominators, shapes, 1)
    denominators[head] += sum(message["weaker"] for message in offers)
    choice_counts, (first_tie, last_tie) = (
        members["tied"].astype(float),
        members["outer_ties"],
    )
    choice_counts[first_tie] += border["tied_before"]
    if border["tie_goes_on"]:
        choice_counts[last_tie] = 0
    choice_counts *= np.repeat(members["votes"], np.repeat(*shapes))
    hazards = choice_counts / denominators
    _cumsum_per_ranking(hazards, shapes, -1)
    totals = {
        "head": hazards[head.start],
        "log_rivals": choice_counts @ np.log(denominators),
    }
    for stripe_id, exposures in zip(
        numbers, np.split(np.bincount(item_indices, hazards), members["cuts"])
    ):
        yield stripe_id, totals | {"range": members["range"], "exposures": exposures}


def _cumsum_per_ranking(
    values: np.ndarray, shapes: tuple[np.ndarray, np.ndarray], direction: int
) -> None:
    """Compute cumulative sums per ranking, in place.

    Taking differences of one global cumulative sum would lose floating-point precision.
    """
    start = 0
    for length, count in zip(*shapes):
        rankings = values[start : start + length * count].reshape(count, length)[
            :, ::direction
        ]
        rankings[:] = rankings.cumsum(axis=1)
        start += length * count


def _update_stripe(
    numbers: list[int],
    borders: dict,
    log_trial: partial,
    depth: int,
    stripe: Arrays,
    mail: list[Arrays],
) -> tuple[Arrays, np.ndarray]:
    """Return a stripe's next result, plus its residual Gram matrix and metrics as a flat array."""
    replies = {row["range"]: row for row in mail if "range" in row}
    exposure = np.zeros(len(stripe["id"]))
    tail_offsets = np.zeros(len(numbers))
    for range_id, border in borders.items():
        tail_offsets[border["since"] : range_id] += replies[range_id]["head"]
    for range_id, (indices, tail_indices) in stripe["routes"].items():
        exposure[indices] += replies[range_id]["exposures"]
        exposure[tail_indices] += tail_offsets[range_id]
    log_strengths = log_trial(mail)
    smoothed_wins = 1 + stripe["wins"]
    trial = np.exp(log_strengths)
    result = np.log1p(stripe["wins"]) - np.log1p(exposure)
    history = _sort_history_descending(mail)
    metrics = np.zeros((len(numbers), 5))
    next_state = {
        "step": history[0]["step"] + 1,
        "result": result,
        "move": result - log_strengths,
    }
    residuals = np.zeros((depth, len(result)))
    for residual, row in zip(residuals, [next_state, *history]):
        residual[:] = row["move"]
    metrics[numbers.index(stripe["home"])] = (
        (smoothed_wins * log_strengths - trial).sum(),
        sum(replies[range_id]["log_rivals"] for range_id in borders),
        abs(residuals[0]).max(),
        abs(smoothed_wins / trial - exposure - 1).max(),
        1,
    )
    return next_state, np.append(residuals * smoothed_wins @ residuals.T, metrics)
