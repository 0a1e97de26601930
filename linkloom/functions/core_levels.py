"""NumPy kernels for iterative k-core decomposition on one stripe (partition) of nodes.

``core`` is a node's current coreness estimate, and ``told`` is the estimate last sent to its
neighbours. ``backers`` is its support: the number of neighbours at that level or above. ``below``
is a flattened histogram of neighbours at lower levels, ordered by node and then by descending
level down to 1.
"""

import sys

import numpy as np
from pyspark import cloudpickle

from linkloom.plans.stripes import Arrays, downcast_unsigned, find_node_indices

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def start(stripe: Arrays, _messages: list[Arrays]) -> tuple[Arrays, int]:
    """Initialize each node's estimate to its ``degree`` and mark it as not yet sent."""
    core = downcast_unsigned(stripe["degree"])
    return {"id": stripe["id"], "core": core, "told": np.zeros_like(core)}, len(core)


def tell(stripe: Arrays, tile: Arrays) -> Arrays:
    """Emit the previous and current estimate along each edge whose sender's estimate changed."""
    changed = np.flatnonzero(stripe["core"] != stripe["told"])
    sender_indices, is_sender = find_node_indices(
        {"id": tile["senders"]}, stripe["id"][changed]
    )
    sender_to_node = np.full(len(tile["senders"]), -1, np.int32)
    sender_to_node[sender_indices[is_sender]] = changed[is_sender]
    nodes = sender_to_node[tile["sender"]]
    edges = np.flatnonzero(nodes >= 0)
    levels = {
        name: downcast_unsigned(stripe[name][nodes[edges]]) for name in ("told", "core")
    }
    return {"id": tile["receivers"][tile["receiver"][edges]], **levels}


def hear(stripe: Arrays, messages: list[Arrays]) -> tuple[Arrays, int]:
    """Apply neighbour updates and decrease the estimates of nodes with insufficient support.

    Returns the new state and the number of nodes whose estimate decreased.
    """
    core = stripe["core"].astype(np.int64)
    last_sent = stripe["told"].astype(np.int64)
    ends = np.cumsum(core - 1)
    if "below" in stripe:
        support, histogram = _rebase_level_counts(stripe, core, last_sent)
    else:
        support = np.zeros_like(core)
        histogram = np.zeros(ends[-1], np.int64)
    for message in messages:
        nodes, _ = find_node_indices(stripe, message["id"])
        for level, delta in (message["told"], -1), (message["core"], 1):
            is_supporting = level >= core[nodes]
            np.add.at(support, nodes[is_supporting], delta)
            np.add.at(
                histogram, (ends[nodes] - level)[~is_supporting & (level > 0)], delta
            )

    unstable = np.flatnonzero(support < core)
    new_core = core.copy()
    if len(unstable):
        sizes = core[unstable] - 1
        segment, offset, starts = _segment_indices(sizes)
        counts = histogram[(ends[unstable] - sizes)[segment] + offset]
        cumulative = np.cumsum(counts)
        cum_support = (
            cumulative + (support[unstable] - (cumulative - counts)[starts])[segment]
        )
        new_core[unstable] = np.maximum.reduceat(
            np.minimum(cum_support, sizes[segment] - offset), starts
        )
    counts = {"core": new_core, "told": core, "backers": support}
    state = {name: downcast_unsigned(values) for name, values in counts.items()}
    return {"id": stripe["id"], **state, **_to_sparse(histogram)}, len(unstable)


def lower(stripe: Arrays, messages: list[Arrays]) -> tuple[Arrays, int]:
    """Cap the estimate of each node in ``messages`` at one less than its last sent estimate."""
    core = stripe["core"].copy()
    for message in messages:
        nodes, _ = find_node_indices(stripe, message["id"])
        core[nodes] = np.minimum(core[nodes], stripe["told"][nodes] - 1)
    return stripe | {"core": core}, 0


def _rebase_level_counts(
    stripe: Arrays, core: np.ndarray, last_sent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the support counts and histogram relative to ``core`` instead of ``last_sent``."""
    support = stripe["backers"].astype(np.int64)
    histogram = np.zeros((last_sent - 1).sum(), np.int64)
    histogram[np.flatnonzero(np.unpackbits(stripe["filled"]).view(bool))] = stripe[
        "below"
    ]
    decreased = np.flatnonzero(core < last_sent)
    segment, offset, _ = _segment_indices((last_sent - core)[decreased])
    merged_bins = (np.cumsum(last_sent - 1) - last_sent + 1)[decreased][
        segment
    ] + offset
    np.add.at(support, decreased[segment], histogram[merged_bins])
    return support, np.delete(histogram, merged_bins)


def _to_sparse(histogram: np.ndarray) -> Arrays:
    """Encode the histogram as a ``filled`` bitmap plus non-zero counts, as most bins are empty."""
    is_nonzero = histogram > 0
    return {
        "filled": np.packbits(is_nonzero),
        "below": downcast_unsigned(histogram[np.flatnonzero(is_nonzero)]),
    }


def _segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each element's segment index, its offset in that segment, and the segment starts."""
    segment = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.cumsum(sizes) - sizes
    return segment, np.arange(len(segment)) - starts[segment], starts
