"""Build a trie of conversation prefixes to measure savings from prefix caching or shared storage.

A prefix is identified by a 128-bit digest: the XOR of the hashes of its (position, turn) pairs.
Segments (runs of consecutive turns) are hash-partitioned into shards, so that neither a common
prefix nor a very long conversation causes task skew. Each shard stores the part of the trie that
its segments cover as flat arrays, indexed by a minimal perfect hash of its distinct digests.

A node that appears in several shards is owned by the shard with its smallest member, and only the
owner counts the node's own statistics. Each shard aggregates these bottom-up through its parent
slots, and a subtree's total is the sum over all shards. No text is shuffled.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_xor,
    bool_or,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lead,
    lit,
    lower,
    lpad,
    octet_length,
    pmod,
    raise_error,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from linkloom.functions.numeric import or_zero
from linkloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from linkloom.llm.conversations import (
    EMPTY_SHA256,
    clean_turns,
    in_segments,
    concat_sha256_by_key,
)
from linkloom.llm.perfect_hash import PerfectHash
from linkloom.llm.tasks import map_tiles
from linkloom.plans.scratch import Scratch, materialize
from linkloom.plans.skew import lookup_join
from linkloom.validation import require_at_least_one

_DIGEST = ("high", "low")
_SUBTREE_SUMS = ("n_leaves", "saved_bytes")
_COLLISION = "two different prefixes have one digest; build the trie with another seed"
_NO_PARENT = -1
_IDS_PER_PIECE_BITS = 10

_SHARD_TABLE = (
    "shard bigint, slot int, parent_slot int, high bigint, low bigint, depth bigint, "
    "witness bigint, n_bytes bigint, members bigint, first_member bigint, goes_on boolean"
)
_SHARD_TOTALS = (
    "high bigint, low bigint, conv_id bigint, depth bigint, n_convs bigint, "
    "parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_bytes bigint"
)


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row per distinct conversation prefix, including the empty prefix.

    A node's members are the conversations that start with its prefix. The columns are:

    - ``node``, the hexadecimal digest, and ``depth``, the number of turns;
    - ``conv_id``, the smallest member id, and ``parent_conv_id``, the parent's smallest member id;
    - ``n_convs``, the member count, and ``n_children``, the child count;
    - ``n_leaves``, the number of leaves in the subtree, including the node itself if it is a leaf;
    - ``saved_bytes``, the UTF-8 bytes saved by storing each node of that subtree only once.

    ``ends`` has ``(conv_id, node)``, mapping each conversation to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, hashing the sorted, comma-joined ids ending there."""
        joined_ids = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        )
        id_bucket = shiftright("conv_id", _IDS_PER_PIECE_BITS).alias("piece")
        buckets = self.ends.groupBy("node", id_bucket).agg(joined_ids.alias("text"))
        digests = concat_sha256_by_key(buckets, "node", "piece", ",").toDF(
            "node", "ends_sha256"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": EMPTY_SHA256}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = 100_000,
    segment_turns: int = 1024,
    seed: int = 0,
) -> PrefixTrie:
    """Build the prefix trie of ``(conv_id, turn, role, text)``, comparing turns by role and text.

    ``conversations`` may supply additional ``conv_id`` values; those with no turns end at the root.
    Each shard gets about ``shard_turns`` turns in segments of at most ``segment_turns``. Neither
    setting affects the result. A digest collision fails the job instead of merging two prefixes.

    Turns are ordered by ``turn``, nulls first. Ties are broken by the SHA-256 of the content, so
    the order is consistent across conversations. Duplicate rows count as separate turns. A null
    role or text is treated as empty, and texts may have any length. Rows with a null ``conv_id``
    are dropped, and other columns are ignored. With no conversations, there are no nodes, not even
    the root.
    """
    require_at_least_one(shard_turns=shard_turns, segment_turns=segment_turns)
    with Scratch(turns.sparkSession) as scratch:
        fingerprints = scratch.table("prints", _fingerprint_turns(clean_turns(turns)))
        num_shards = max(1, math.ceil(fingerprints.count() / shard_turns))
        segments = _build_segments(fingerprints, segment_turns, seed)
        if conversations is not None:
            empty_segments = scratch.table(
                "turnless", _empty_conversation_segments(conversations, fingerprints)
            )
            num_shards += empty_segments.count() // shard_turns
            segments = segments.unionByName(empty_segments, allowMissingColumns=True)
        shard = pmod(xxhash64("conv_id", "start"), lit(num_shards))
        segments = _add_prefix_digests(
            scratch.table("segments", segments.withColumn("shard", shard)), scratch
        )

        runs = segments.select(
            "shard", "conv_id", "start", "turns", "from_high", "from_low"
        )
        shard_nodes = map_tiles(runs, ["shard"], _build_shard_table, _SHARD_TABLE)
        shard_nodes = scratch.table("tables", _add_node_stats(shard_nodes))
        downstream = scratch.table(
            "below", _aggregate_downstream_stats(shard_nodes, segments, segment_turns)
        )
        shard_nodes = lookup_join(
            shard_nodes, downstream, ["shard", *_DIGEST], "left"
        ).withColumns(
            {name: col(name) + or_zero(f"below.{name}") for name in _SUBTREE_SUMS}
        )
        compute_totals = partial(_compute_shard_totals, segment_turns=segment_turns)
        totals = map_tiles(
            shard_nodes.drop("below"), ["shard"], compute_totals, _SHARD_TOTALS
        )
        ends = segments.filter("is_last").select("conv_id", _node_id())
        return PrefixTrie(materialize(_merge_shard_totals(totals)), materialize(ends))


def _fingerprint_turns(turns: DataFrame) -> DataFrame:
    content = concat(octet_length("role"), lit(":"), "role", "text")
    fingerprint = unhex(substring(sha2(content, 256), 1, 32)).alias("fingerprint")
    return turns.select(
        "conv_id", "turn", fingerprint, octet_length("text").alias("n_bytes")
    )


def _build_segments(
    fingerprints: DataFrame, segment_turns: int, seed: int
) -> DataFrame:
    """Group hashed turns into segments. ``witness`` is an extra hash for collision detection."""
    hashes = (
        xxhash64(lit(seed), lit(name), "position", "fingerprint").alias(name)
        for name in (*_DIGEST, "witness")
    )
    sort_keys = ["turn", "fingerprint"]
    return in_segments(
        fingerprints, sort_keys, [*hashes, "n_bytes"], lit(1), segment_turns
    )


def _empty_conversation_segments(
    conversations: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    conv_ids = conversations.select(col("conv_id").cast("bigint")).dropna().distinct()
    empty_convs = conv_ids.join(
        fingerprints.select("conv_id").distinct(), "conv_id", "left_anti"
    )
    return empty_convs.selectExpr("conv_id", "0L AS start", "true AS is_whole")


def _add_prefix_digests(segments: DataFrame, scratch: Scratch) -> DataFrame:
    """Add the digests before (``from_high``, ``from_low``) and after each segment, and ``is_last``.

    Only multi-segment conversations go through the window, with a few numeric columns per segment.
    """

    def segment_digest(half: str) -> Column:
        return or_zero(aggregate(f"turns.{half}", lit(0).cast("bigint"), _xor))

    conv_window = Window.partitionBy("conv_id").orderBy("start")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    split_segments = segments.filter("NOT is_whole").withColumns(
        {half: segment_digest(half) for half in _DIGEST}
    )
    start_digests = split_segments.select(
        "conv_id",
        "start",
        *(
            bit_xor(half).over(preceding_window).alias(f"from_{half}")
            for half in _DIGEST
        ),
        lead("start").over(conv_window).isNull().alias("is_last"),
    )
    return (
        lookup_join(
            segments,
            scratch.table("links", start_digests),
            ["conv_id", "start"],
            "left",
        )
        .fillna({"from_high": 0, "from_low": 0, "is_last": True})
        .withColumns(
            {half: _xor(col(f"from_{half}"), segment_digest(half)) for half in _DIGEST}
        )
    )


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)


def _build_shard_table(runs: pa.Table) -> pa.Table:
    """Return one row per distinct node in a shard, with shard-local counts.

    Each segment first visits its start node. That visit counts towards membership only at the
    root, because any other start node is already counted by the previous segment.
    """
    turn_lists = runs["turns"].combine_chunks()
    turns = turn_lists.flatten()
    lengths = turn_lists.value_lengths().fill_null(0).to_numpy()
    offsets = lengths_to_offsets(lengths + 1)
    starts = offsets[:-1]
    segment_indices = offsets_to_row_indices(offsets)

    def visit_values(field: str, start_value) -> np.ndarray:
        values = turns.field(field).to_numpy().astype(np.int64)
        return np.insert(values, lengths_to_offsets(lengths)[:-1], start_value)

    def prefix_digests(half: str) -> np.ndarray:
        running_xor = np.bitwise_xor.accumulate(visit_values(half, 0))
        return (
            running_xor
            ^ (running_xor[starts] ^ runs[f"from_{half}"].to_numpy())[segment_indices]
        )

    keys = np.column_stack([prefix_digests(half) for half in _DIGEST]).view(np.uint64)
    index = PerfectHash(keys)
    slots = index.slots(keys)
    depths = concat_ranges(runs["start"].to_numpy(), lengths + 1)
    is_turn = np.ones(len(slots), bool)
    is_turn[starts] = False

    def scatter_checked(
        values: np.ndarray, selector: np.ndarray | slice, default: int
    ) -> np.ndarray:
        by_slot = np.full(len(index), default, values.dtype)
        by_slot[slots[selector]] = values[selector]
        if (by_slot[slots[selector]] != values[selector]).any():
            raise ValueError(_COLLISION)
        return by_slot

    parents = scatter_checked(np.roll(slots, 1), is_turn, _NO_PARENT)
    is_member = is_turn | (depths == 0)
    member_counts = np.bincount(slots[is_member], minlength=len(index))
    first_member = np.full(len(index), np.iinfo(np.int64).max)
    np.minimum.at(
        first_member,
        slots[is_member],
        runs["conv_id"].to_numpy()[segment_indices[is_member]],
    )
    return pa.table(
        {
            "shard": pa.repeat(runs["shard"][0], len(index)),
            "slot": np.arange(len(index), dtype=np.int32),
            "parent_slot": parents,
            **dict(zip(_DIGEST, index.keys.view(np.int64).T)),
            "depth": scatter_checked(depths, slice(None), 0),
            "witness": pa.array(
                scatter_checked(visit_values("witness", 0), is_turn, 0),
                mask=member_counts == 0,
            ),
            "n_bytes": scatter_checked(visit_values("n_bytes", 0), is_turn, 0),
            "members": member_counts,
            "first_member": pa.array(first_member, mask=member_counts == 0),
            "goes_on": np.bincount(parents[parents != _NO_PARENT], minlength=len(index))
            > 0,
        }
    )


def _add_node_stats(shard_nodes: DataFrame) -> DataFrame:
    """Add global counts to each node row and assign the node's own statistics to its owner shard.

    Window skew is bounded: even the root has at most one row per shard.
    """
    node_window = Window.partitionBy(*_DIGEST)
    has_collision = F.min("witness").over(node_window) != F.max("witness").over(
        node_window
    )
    collision_check = when(has_collision, raise_error(lit(_COLLISION)))
    merged = shard_nodes.withColumns(
        {
            "n_convs": collision_check.otherwise(F.sum("members").over(node_window)),
            "conv_id": F.min("first_member").over(node_window),
            "goes_on": bool_or("goes_on").over(node_window),
        }
    ).withColumn("owned", col("first_member").eqNullSafe(col("conv_id")))
    return merged.selectExpr(
        *(
            "shard",
            "slot",
            "parent_slot",
            *_DIGEST,
            "conv_id",
            "depth",
            "n_convs",
            "owned",
        ),
        "bigint(owned AND NOT goes_on) AS n_leaves",
        "IF(owned, (n_convs - 1) * n_bytes, 0) AS saved_bytes",
    )


def _aggregate_downstream_stats(
    shard_nodes: DataFrame, segments: DataFrame, segment_turns: int
) -> DataFrame:
    """Sum the statistics owned by later segments into ``below`` at each segment's end node and shard.

    Later segments may be in any shard, so their statistics cannot propagate through parent slots.
    """

    def sum_exprs(window=None) -> list[Column]:
        return [
            (F.sum(n).over(window) if window else F.sum(n)).alias(n)
            for n in _SUBTREE_SUMS
        ]

    previous_start = expr(
        f"((depth - 1) div {segment_turns} - 1) * {segment_turns} AS start"
    )
    downstream_nodes = shard_nodes.filter(col("owned") & (col("depth") > segment_turns))
    reverse_window = Window.partitionBy("conv_id").orderBy(desc("start"))
    return (
        downstream_nodes.groupBy("conv_id", previous_start)
        .agg(*sum_exprs())
        .join(segments.filter("NOT is_last"), ["conv_id", "start"], "right")
        .select("shard", *_DIGEST, *sum_exprs(reverse_window))
        .groupBy("shard", *_DIGEST)
        .agg(struct(*sum_exprs()).alias("below"))
    )


def _compute_shard_totals(nodes: pa.Table, segment_turns: int) -> pa.Table:
    """Compute a shard's partial child counts and subtree sums for each of its nodes.

    Sums stop at segment boundaries, which ``_aggregate_downstream_stats`` has already handled.
    """
    nodes = nodes.sort_by("slot")
    parents = nodes["parent_slot"].to_numpy()
    depths = nodes["depth"].to_numpy()
    children = np.flatnonzero(parents != _NO_PARENT)
    segment_depths = (depths - 1) % segment_turns
    to_propagate = children[(segment_depths[children] > 0) | (depths[children] == 1)]
    to_propagate = to_propagate[np.argsort(-segment_depths[to_propagate])]
    sums = {name: nodes[name].to_numpy().copy() for name in _SUBTREE_SUMS}
    for start, end in pairwise(run_offsets(segment_depths[to_propagate])):
        level = to_propagate[start:end]
        for values in sums.values():
            np.add.at(values, parents[level], values[level])
    owned_children = children[nodes["owned"].to_numpy()[children]]
    return pa.table(
        {
            **{name: nodes[name] for name in (*_DIGEST, "conv_id", "depth", "n_convs")},
            "parent_conv_id": nodes["conv_id"].take(
                pa.array(parents, mask=parents == _NO_PARENT)
            ),
            "n_children": np.bincount(parents[owned_children], minlength=len(nodes)),
            **sums,
        }
    )


def _merge_shard_totals(totals: DataFrame) -> DataFrame:
    attribute_aggs = [
        F.max(name).alias(name)
        for name in ("conv_id", "depth", "parent_conv_id", "n_convs")
    ]
    sum_aggs = [F.sum(name).alias(name) for name in ("n_children", *_SUBTREE_SUMS)]
    return (
        totals.groupBy(*_DIGEST)
        .agg(*attribute_aggs, *sum_aggs)
        .select(_node_id(), "*")
        .drop(*_DIGEST)
    )


def _node_id() -> Column:
    return lower(concat(*(lpad(F.hex(half), 16, "0") for half in _DIGEST))).alias(
        "node"
    )
