"""Bitmap propagation for ``sketches.harmonic_centrality`` on packed stripes.

A bitmap's levels fill up at different times, so a node only sends the levels that changed in the
previous hop. Most nodes share the same value at a given level (empty at first, later saturated or
converged), so each level is stored and sent as a default value plus exceptions. Both optimizations
are lossless.
"""

import sys
from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkloom.plans.loop import LinkLoop
from linkloom.plans.stripes import (
    Arrays,
    Stripes,
    emit_messages,
    downcast_unsigned,
    find_node_indices,
    apply_messages,
    unpack,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The payload per edge can be hundreds of bytes, so use smaller stripes than the default.
_STRIPE_ROWS = 1_000_000

_CompressedBitmaps = tuple[np.ndarray, np.ndarray, np.ndarray]


class PackedBitmaps:
    """Reachability bitmaps for ``nodes``, which are given as ``(id, bit)``.

    Each bitmap consists of the 64-bit words named in ``word_cols``, split evenly into ``levels``.
    ``reached`` maps a number of set bits to the estimated number of nodes reached.
    """

    def __init__(
        self,
        loop: LinkLoop,
        nodes: DataFrame,
        word_cols: Sequence[str],
        levels: int,
        reached: np.ndarray,
    ):
        stripes = Stripes(loop, _STRIPE_ROWS)
        self._loop = loop
        self._tiles = stripes.tiles()
        self._words = word_cols
        self._reached = reached
        init_fn = partial(_init_stripe, levels, len(word_cols))
        self._state, _ = apply_messages(loop, stripes.pack(nodes), None, init_fn)

    def hop(self, hops: int) -> int:
        """Run hop number ``hops`` and return the total set bits in the bitmaps that changed."""
        messages = self._tiles.send(self._state, _propagate_bitmaps)
        merge_fn = partial(_merge, self._reached, hops)
        self._state, (active_bit_count,) = apply_messages(
            self._loop, self._state, messages, merge_fn
        )
        return int(active_bit_count)

    def scores(self) -> DataFrame:
        return unpack(self._state, "id bigint, score double")

    def rows(self) -> DataFrame:
        """Return the unpacked state as ``(id, bits, changed, *word_cols, score)``."""
        bigint_schema = ", ".join(
            f"{name} bigint" for name in ("id", "bits", "changed", *self._words)
        )
        df = unpack(
            emit_messages(self._state, partial(_split_into_word_columns, self._words)),
            f"{bigint_schema}, score double",
        )
        casts = {"bits": col("bits").cast("int"), "changed": col("changed") > 0}
        return self._loop.save(df.withColumns(casts).repartition("id"), "bitmaps")


def _init_stripe(
    levels: int, word_count: int, stripe: Arrays, _messages: list
) -> tuple[Arrays, int]:
    bit_indices = stripe["bit"]
    size = len(stripe["id"])
    words_per_level = word_count // levels
    bitmaps = []
    changed_masks = {}
    for level in range(levels):
        words = np.zeros((words_per_level, size), np.uint64)
        in_level = bit_indices // (64 * words_per_level) == level
        level_bits = bit_indices[in_level]
        words[level_bits // 64 % words_per_level, np.flatnonzero(in_level)] = 1 << (
            level_bits % 64
        ).astype(np.uint64)
        bitmaps.append(_compress_bitmaps(words))
        changed_masks[level] = np.packbits(in_level)
    metrics = {"bits": np.ones(size, np.uint8), "score": np.zeros(size)}
    return {"id": stripe["id"], "levels": bitmaps, "fresh": changed_masks} | metrics, 0


def _propagate_bitmaps(stripe: Arrays, tile: Arrays) -> Arrays:
    """For each level, OR the changed senders' bitmaps per receiver and flag those receivers."""
    size = len(stripe["id"])
    if "news" not in stripe:
        # Cache the decompressed levels so that all tiles of the stripe can reuse them.
        stripe["news"] = [
            (
                level,
                _unpack_flags(changed_mask, size),
                _decompress_bitmaps(stripe["levels"][level], size),
            )
            for level, changed_mask in stripe["fresh"].items()
        ]
    indices, found = find_node_indices(stripe, tile["senders"])
    edge_senders = indices[tile["sender"]]
    is_node = found[tile["sender"]]
    level_updates = {}
    for level, is_changed, words in stripe["news"]:
        if len(active_edges := np.flatnonzero(is_changed[edge_senders] & is_node)):
            senders, receivers = (
                edge_senders[active_edges],
                tile["receiver"][active_edges],
            )
            group_starts = np.flatnonzero(
                np.append(True, receivers[1:] != receivers[:-1])
            )
            merged_words = np.array(
                [np.bitwise_or.reduceat(word[senders], group_starts) for word in words]
            )
            has_update = np.zeros(len(tile["receivers"]), bool)
            has_update[receivers[group_starts]] = True
            level_updates[level] = np.packbits(has_update), _compress_bitmaps(
                merged_words
            )
    return {"id": tile["receivers"] if level_updates else [], "levels": level_updates}


def _merge(
    reached: np.ndarray, hops: int, stripe: Arrays, messages: list
) -> tuple[Arrays, int]:
    size = len(stripe["id"])
    bitmaps = list(stripe["levels"])
    changed_masks = {}
    bit_counts = stripe["bits"].astype(np.int64)
    lookups = (find_node_indices(stripe, m["id"]) for m in messages)
    # Receivers that are not known nodes map to a sentinel slot at the end, which is discarded.
    receiver_indices = [np.where(found, indices, size) for indices, found in lookups]
    for level in {level for message in messages for level in message["levels"]}:
        incoming = np.zeros((len(bitmaps[level][0]), size + 1), np.uint64)
        for message, receivers in zip(messages, receiver_indices):
            if level in message["levels"]:
                update_mask, compressed = message["levels"][level]
                indices = receivers.compress(_unpack_flags(update_mask, len(receivers)))
                for word, update in zip(
                    incoming, _decompress_bitmaps(compressed, len(indices))
                ):
                    word[indices] |= update
        previous = _decompress_bitmaps(bitmaps[level], size)
        incoming = incoming[:, :size]
        added_bits = np.bitwise_count(incoming & ~previous).sum(axis=0, dtype=np.int64)
        if added_bits.any():
            bitmaps[level], changed_masks[level] = _compress_bitmaps(
                previous | incoming
            ), np.packbits(added_bits > 0)
            bit_counts += added_bits
    score = stripe["score"] + (reached[bit_counts] - reached[stripe["bits"]]) * (
        1 / hops
    )
    updates = {
        "levels": bitmaps,
        "fresh": changed_masks,
        "bits": downcast_unsigned(bit_counts),
        "score": score,
    }
    return stripe | updates, bit_counts[bit_counts > stripe["bits"]].sum()


def _split_into_word_columns(
    names: Sequence[str], stripe: Arrays
) -> list[tuple[int, Arrays]]:
    size = len(stripe["id"])
    words = (
        word for level in stripe["levels"] for word in _decompress_bitmaps(level, size)
    )
    changed = sum(
        (_unpack_flags(mask, size) for mask in stripe["fresh"].values()),
        np.zeros(size, int),
    )
    base_columns = {name: stripe[name] for name in ("id", "bits", "score")}
    return [(0, base_columns | {"changed": changed} | dict(zip(names, words)))]


def _compress_bitmaps(words: np.ndarray) -> _CompressedBitmaps:
    """Encode a matrix as a default column, a mask of the columns that differ, and those columns.

    The default is the most common column in a sample.
    """
    sample = words[:, :: 1 + words.shape[1] // 32].T.tolist()
    default = np.array(Counter(map(tuple, sample)).most_common(1)[0][0], np.uint64)[
        :, None
    ]
    is_exception = (words != default).any(axis=0)
    return default, np.packbits(is_exception), words.compress(is_exception, axis=1)


def _decompress_bitmaps(compressed: _CompressedBitmaps, size: int) -> np.ndarray:
    default, exception_mask, exceptions = compressed
    words = default.repeat(size, axis=1)
    indices = np.flatnonzero(_unpack_flags(exception_mask, size))
    for word, exception_values in zip(words, exceptions):
        word[indices] = exception_values
    return words


def _unpack_flags(packed: np.ndarray, size: int) -> np.ndarray:
    return np.unpackbits(packed, count=size).view(bool)
