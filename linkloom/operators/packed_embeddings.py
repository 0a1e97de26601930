"""The smoothing steps of ``spectral.embed_nodes`` on packed stripes, for large graphs.

The edges between two stripes are partitioned using a small vertex cover. Each node in the cover is
mirrored in the other stripe, which stores the edges that it covers. A step sends the node's vector
to its mirror and the mean of its neighbours back. This avoids shuffling a vector per edge and
spreads the edges of a high-degree node over all stripes.

Each stripe has one ``side`` per stripe pair. It holds the ``id`` of the local nodes mirrored in the
``target`` stripe, and the edges from local ``senders`` to local mirrors, indexed by ``receiver``.
Its ``weights`` are the edge weights and, per ``id``, the total edge weight stored in the target.

Sums use double precision. Vector components lie in [-1, 1] and are shuffled as 24-bit fixed-point
values, with an error of at most 6e-8.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, when

from linkloom.functions.numeric import or_zero
from linkloom.plans.introspect import drop_size_estimate
from linkloom.plans.loop import LinkLoop
from linkloom.plans.stripes import (
    StripeMessages,
    Arrays,
    Stripes,
    emit_messages,
    exchange_messages,
    downcast_unsigned,
    pack_groups,
    find_node_indices,
    unpack,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Larger stripes let more edges share each mirror.
_STRIPE_ROWS = 12_000_000
# Limit the steps per job, because a job retains the shuffle files of all its steps.
_STEPS_PER_JOB = 5
_VERTEX_COVER_ROUNDS = 12
_UNPACK_BATCH_SIZE = 50_000
_FIXED_POINT_SCALE = 2**23 - 1


def smooth_vectors_on_stripes(
    loop: LinkLoop,
    nodes: DataFrame,
    initial_columns: dict[str, Column],
    steps: int,
    laziness: float,
) -> DataFrame | None:
    """Return ``id`` and the smoothed ``initial_columns``, or None if an endpoint is unknown."""
    stripes = Stripes(loop, _STRIPE_ROWS)
    names = list(initial_columns)
    sides = loop.pin(
        pack_groups(_key_by_stripe_pair(loop.edges, stripes), "pair", _pack_pair_sides),
        ["stripe"],
    )
    ids = nodes.select("id")
    if not loop.save(
        exchange_messages(stripes.pack(ids), sides, _find_unknown_endpoints)
    ).isEmpty():
        return None
    state = emit_messages(
        stripes.pack(ids, initial_columns | {"home": col("stripe")}),
        partial(_init_stripe, names),
    )
    for steps_done in range(0, steps, _STEPS_PER_JOB):
        job_steps = min(_STEPS_PER_JOB, steps - steps_done)
        for superstep in range(job_steps + 1):
            state = exchange_messages(
                state,
                sides,
                partial(_run_superstep, laziness, superstep > 0, superstep < job_steps),
            )
        state = drop_size_estimate(loop.save(state))
    vector_schema = ", ".join(f"{name} double" for name in names)
    return unpack(
        emit_messages(state, partial(_split_into_batches, names)),
        f"id bigint, {vector_schema}",
    )


def _key_by_stripe_pair(edges: DataFrame, stripes: Stripes) -> DataFrame:
    """Key each edge by its stripe ``pair`` and order its endpoints by stripe number."""
    endpoints = (col(endpoint).cast("bigint") for endpoint in ("src", "dst"))
    edges = edges.select(
        *endpoints, or_zero("weight").cast("double").alias("weight")
    ).dropna()
    src_stripe = stripes.of("src")
    dst_stripe = stripes.of("dst")
    # Intra-stripe groups are the largest. Keying them by stripe number gives each its own partition.
    pair = least(src_stripe, dst_stripe) + src_stripe.bitwiseXOR(dst_stripe) * 2**32
    low = when(src_stripe <= dst_stripe, col("src")).otherwise(col("dst"))
    high = when(src_stripe <= dst_stripe, col("dst")).otherwise(col("src"))
    return edges.select(
        pair.alias("pair"), low.alias("low"), high.alias("high"), "weight"
    )


def _pack_pair_sides(pair: int, edges: Arrays) -> StripeMessages:
    """Yield both sides of a stripe pair, or a single side for intra-stripe edges."""
    stripe_xor, low_stripe = divmod(pair, 2**32)
    stripe_ids = (low_stripe, low_stripe ^ stripe_xor)
    weight = edges["weight"]
    ids, endpoint_idx = zip(
        *(
            np.unique(edges[endpoint], return_inverse=True)
            for endpoint in ("low", "high")
        )
    )
    in_low_stripe = (
        _is_covered_by_second(*endpoint_idx)
        if stripe_xor
        else np.ones(len(weight), bool)
    )
    for side_idx, local_mask in enumerate(
        [in_low_stripe, ~in_low_stripe] if stripe_xor else [in_low_stripe]
    ):
        mirrored_side, remote_mask = (
            (side_idx, ~local_mask) if stripe_xor else (1, local_mask)
        )
        mirrored_nodes, mirror_idx = np.unique(
            endpoint_idx[mirrored_side][remote_mask], return_inverse=True
        )
        order = np.flatnonzero(local_mask)[
            np.argsort(endpoint_idx[1 - side_idx][local_mask])
        ]
        senders, sender_idx = np.unique(
            endpoint_idx[side_idx][order], return_inverse=True
        )
        side = {
            "target": stripe_ids[1 - side_idx],
            "id": ids[mirrored_side][mirrored_nodes],
            "senders": ids[side_idx][senders],
            "sender": downcast_unsigned(sender_idx),
            "receiver": downcast_unsigned(
                np.unique(endpoint_idx[1 - side_idx][order], return_inverse=True)[1]
            ),
            "weights": [weight[order], np.bincount(mirror_idx, weight[remote_mask])],
        }
        yield stripe_ids[side_idx], side


def _is_covered_by_second(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a mask of the bipartite edges assigned to their ``second`` endpoint in a vertex cover.

    To keep the cover small, pick the neighbour of each leaf, which is always optimal (Karp and
    Sipser, FOCS 1981). Edges left after a fixed number of rounds go to their higher-degree endpoint.
    """
    covered = np.zeros(len(first), bool)
    remaining = np.arange(len(first))
    for round_idx in range(_VERTEX_COVER_ROUNDS):
        leaf, neighbour = (
            (second[remaining], first[remaining])
            if round_idx % 2
            else (first[remaining], second[remaining])
        )
        is_assigned = (
            np.bincount(neighbour, np.bincount(leaf)[leaf] == 1)[neighbour] > 0
        )
        covered[remaining[is_assigned]], remaining = (
            round_idx % 2 == 0,
            remaining[~is_assigned],
        )
    first = first[remaining]
    second = second[remaining]
    covered[remaining] = np.bincount(second)[second] >= np.bincount(first)[first]
    return covered


def _find_unknown_endpoints(
    home: int, stripes: list[Arrays], sides: list[Arrays]
) -> StripeMessages:
    """Yield a marker row if a stripe's sides reference an id missing from its nodes."""
    referenced_ids = (side[name] for side in sides for name in ("id", "senders"))
    if not all(
        stripes and find_node_indices(stripes[0], ids)[1].all()
        for ids in referenced_ids
    ):
        yield home, {}


def _init_stripe(names: Sequence[str], stripe: Arrays) -> StripeMessages:
    vectors = [_to_fixed_point(stripe[name]) for name in names]
    yield int(stripe["home"][0]), {"id": stripe["id"], "vectors": vectors}


def _run_superstep(
    laziness: float,
    receives: bool,
    sends: bool,
    home: int,
    mail: list[Arrays],
    sides: list[Arrays],
) -> StripeMessages:
    """Finish one step and start the next. The stripe's state is passed as a message to itself."""
    [stripe] = (row for row in mail if "id" in row)
    vectors = np.array(
        [_from_fixed_point(component) for component in stripe["vectors"]]
    )
    sides = sorted(sides, key=lambda side: side["target"])
    if receives:
        messages_by_origin = {
            row["origin"]: row["vectors"] for row in mail if "origin" in row
        }
        neighbour_sums = np.zeros_like(vectors)
        weight_sums = np.zeros(len(stripe["id"]))
        for side in sides:
            if side["target"] == home:
                message = _build_message(stripe, vectors, side)
            else:
                message = map(_from_fixed_point, messages_by_origin[side["target"]])
            _add(stripe, side, message, neighbour_sums, weight_sums)
        for component, total in zip(vectors, neighbour_sums):
            mean = np.divide(
                total, weight_sums, out=component.copy(), where=weight_sums > 0
            )
            component[:] = laziness * component + (1 - laziness) * mean
        norms = np.sqrt(sum(component * component for component in vectors))
        np.divide(vectors, norms, out=vectors, where=norms > 0)
    yield home, stripe | {"vectors": [*map(_to_fixed_point, vectors)]}
    for side in sides:
        if sends and side["target"] != home:
            message = _build_message(stripe, vectors, side)
            yield side["target"], {
                "origin": home,
                "vectors": [*map(_to_fixed_point, message)],
            }


def _build_message(
    stripe: Arrays, vectors: np.ndarray, side: Arrays
) -> Iterator[np.ndarray]:
    """Yield, per component, the mirrored nodes' values and each local mirror's neighbour mean."""
    mirrored_nodes = find_node_indices(stripe, side["id"])[0]
    receiver_idx = side["receiver"].astype(np.intp)
    senders = find_node_indices(stripe, side["senders"])[0][side["sender"]]
    weight = side["weights"][0]
    total_weight = np.bincount(receiver_idx, weight)[receiver_idx]
    normalized_weight = np.divide(
        weight, total_weight, out=np.zeros(len(weight)), where=total_weight > 0
    )
    for component in vectors:
        yield np.concatenate(
            [
                component[mirrored_nodes],
                np.bincount(receiver_idx, component[senders] * normalized_weight),
            ]
        )


def _add(
    stripe: Arrays,
    side: Arrays,
    message: Iterator[np.ndarray],
    neighbour_sums: np.ndarray,
    weight_sums: np.ndarray,
) -> None:
    """Accumulate the other side's message into ``neighbour_sums`` and ``weight_sums`` in place."""
    mirrored_nodes, senders = (
        find_node_indices(stripe, side[name])[0] for name in ("id", "senders")
    )
    sender_idx, receiver_idx = (
        side[name].astype(np.intp) for name in ("sender", "receiver")
    )
    weight, remote_weight = side["weights"]
    weight_sums[senders] += np.bincount(sender_idx, weight)
    weight_sums[mirrored_nodes] += remote_weight
    for total, component in zip(neighbour_sums, message):
        total[senders] += np.bincount(sender_idx, component[receiver_idx] * weight)
        total[mirrored_nodes] += (
            component[len(component) - len(mirrored_nodes) :] * remote_weight
        )


def _split_into_batches(names: Sequence[str], stripe: Arrays) -> StripeMessages:
    for offset in range(0, len(stripe["id"]), _UNPACK_BATCH_SIZE):
        batch = slice(offset, offset + _UNPACK_BATCH_SIZE)
        vectors = (
            _from_fixed_point((high[batch], low[batch]))
            for high, low in stripe["vectors"]
        )
        yield 0, {"id": stripe["id"][batch], **dict(zip(names, vectors))}


def _to_fixed_point(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize values in [-1, 1] to 24-bit fixed point, split into the high 16 and low 8 bits."""
    quantized = np.rint(values * _FIXED_POINT_SCALE).astype(np.int32)
    return (quantized >> 8).astype(np.int16), quantized.astype(np.uint8)


def _from_fixed_point(bits: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    high, low = bits
    return (high.astype(np.int32) << 8 | low) / _FIXED_POINT_SCALE
