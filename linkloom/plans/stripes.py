"""Vectorized iteration for long loops on large graphs, packing many nodes or edges into each row.

Nodes are partitioned into stripes, and the edges from one stripe to another form a tile. Each step
cogroups a stripe with its outgoing tiles, shuffles one row of messages per tile, and cogroups those
with their target stripe. Spark therefore hashes, sorts and copies a few large rows instead of one
per edge, and NumPy does the arithmetic. Larger graphs get more stripes rather than larger ones, and
the tiles of a stripe that contains a hub are salted across partitions.

Task functions are pickled by value, so this library need not be installed on the executors.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType, LongType, StructType

from linkloom.functions.numeric import or_zero
from linkloom.plans.introspect import drop_size_estimate
from linkloom.plans.loop import LinkLoop
from linkloom.plans.skew import HotKeys

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Arrays = dict[str, np.ndarray]
StripeMessages = Iterable[tuple[int, Arrays]]

# Below this many edges, starting Python tasks costs more than a step on unpacked rows.
MIN_EDGES = 3_000_000
_STRIPE_ROWS = 4_000_000
# Nearby ids are often pages of one site, so runs of 2 ** _RUN_BITS ids share a stripe and their
# messages to a page are combined before the shuffle. Results do not depend on the id numbering.
_RUN_BITS = 10
# A job retains the shuffle files of all its steps, and losing an executor can force all to rerun.
_STEPS_PER_JOB = 10
_PACKED = "stripe bigint, arrays binary"
_FIGURED = f"{_PACKED}, figures array<double>"


def should_pack(loop: LinkLoop, ends: Iterable[str] = ("src", "dst")) -> bool:
    """Check that a loop has enough edges to benefit from stripes, and the integer ids they need."""
    ends = (loop.edges.schema[end].dataType for end in ends)
    return loop.edge_count >= MIN_EDGES and all(
        isinstance(end, IntegralType) for end in ends
    )


def can_pack(nodes: DataFrame) -> bool:
    """Check that ``nodes`` is non-empty and has a unique, non-null bigint ``id``."""
    if nodes.schema["id"].dataType != LongType():
        return False
    return 0 < nodes.count() == nodes.agg(count_distinct("id")).first()[0]


class Stripes:
    """Builds the packed tables of a ``loop``, with one partition per stripe.

    A stripe's arrays include the sorted ``id`` of its nodes. A tile holds sorted ``senders`` and
    ``receivers``, each edge's index into them as ``sender`` and ``receiver``, and a list of edge
    ``weights`` arrays, with nulls replaced by 0.
    """

    def __init__(self, loop: LinkLoop, rows: int = _STRIPE_ROWS):
        loop.limit_partitions(rows)
        self._loop = loop
        # Pick one stripe id per hash partition. Consecutive ids would collide and leave some empty.
        candidate_ids = loop.edges.sparkSession.range(
            0, 32 * loop.partitions, numPartitions=1
        )
        id_per_partition = candidate_ids.groupBy(
            pmod(F.hash("id"), lit(loop.partitions))
        ).agg(F.min("id"))
        self.numbers = sorted(stripe_id for _, stripe_id in id_per_partition.collect())

    def pack(
        self, nodes: DataFrame, derived_columns: dict[str, Column] | None = None
    ) -> DataFrame:
        """Pack a table with a unique ``id`` and non-null numeric columns into stripes.

        The ``derived_columns`` are added after repartitioning, so they are not shuffled.
        """

        def pack_stripe(key, rows):
            return _to_arrow_table(
                [
                    (
                        key[0].as_py(),
                        _to_arrays(rows.drop_columns("stripe").sort_by("id")),
                    )
                ]
            )

        striped_df = nodes.withColumns(
            {"id": col("id").cast("bigint"), "stripe": self.of("id")}
        )
        if derived_columns:
            striped_df = striped_df.repartition(
                self._loop.partitions, "stripe"
            ).withColumns(derived_columns)
        return striped_df.groupBy("stripe").applyInArrow(pack_stripe, _PACKED)

    def tiles(self, *weights: str, backward: bool = False) -> "Tiles":
        """Cache the loop's edges and ``weights`` as tiles for sending messages in one direction."""

        def pack_tile(key, rows):
            target_xor, stripe = divmod(key[0].as_py(), 2**32)
            order = np.argsort(rows["receiver"].to_numpy())
            *weight_arrays, sender, receiver, _ = (
                column.to_numpy()[order] for column in rows.columns
            )
            tile = {"target": stripe ^ target_xor, "weights": weight_arrays}
            for endpoint, ids in ("sender", sender), ("receiver", receiver):
                tile[f"{endpoint}s"], indices = np.unique(ids, return_inverse=True)
                tile[endpoint] = downcast_unsigned(indices)
            return _to_arrow_table([(stripe, tile)])

        loop = self._loop
        sender_stripe = self.of("sender")
        edges = loop.edges.select(
            *(
                or_zero(name).cast("double").alias(f"weight_{i}")
                for i, name in enumerate(weights)
            ),
            col("dst" if backward else "src").cast("bigint").alias("sender"),
            col("src" if backward else "dst").cast("bigint").alias("receiver"),
        ).dropna(subset=["sender", "receiver"])
        hot_stripes = self.crowded("dst" if backward else "src")
        # Intra-stripe tiles are the largest. Their key is the stripe id, so none share a partition.
        keyed_df = edges.withColumn(
            "tile",
            sender_stripe + sender_stripe.bitwiseXOR(self.of("receiver")) * 2**32,
        )
        tiles = hot_stripes.split(
            keyed_df.groupBy("tile").applyInArrow(pack_tile, _PACKED)
        )
        return Tiles(loop.pin(tiles, hot_stripes.join_keys), hot_stripes, self.numbers)

    def crowded(self, end: str) -> HotKeys:
        """Find hot stripes: those with at least four times their share of edges, by ``end``."""
        loop = self._loop
        endpoint_stripes = loop.edges.select(self.of(end).alias("stripe"))
        return HotKeys.find(
            endpoint_stripes, ["stripe"], max(1, loop.partitions // 4), loop.edge_count
        )

    def of(self, id_column: str) -> Column:
        """Return the stripe id for the node in ``id_column``."""
        run_hash = xxhash64(shiftright(col(id_column).cast("bigint"), _RUN_BITS))
        return lit(self.numbers)[pmod(run_hash, lit(len(self.numbers)))].cast("bigint")


class Tiles:
    """Packed edges, cached and partitioned by the sender's stripe."""

    def __init__(self, tiles: DataFrame, hot: HotKeys, stripe_ids: list[int]):
        self._tiles = tiles
        self._hot = hot
        self._numbers = stripe_ids

    def send(
        self, state: DataFrame, message_fn: Callable[[Arrays, Arrays], Arrays]
    ) -> DataFrame:
        """Compute ``message_fn(stripe, tile)`` per tile. A message's ``id`` lists its receivers."""

        def build_messages(stripes, tiles):
            messages = (
                (tile["target"], message_fn(stripe, tile))
                for stripe in _unpack_rows(stripes)
                for tile in _unpack_rows(tiles)
            )
            return _to_arrow_table(
                [(target, arrays) for target, arrays in messages if len(arrays["id"])]
            )

        senders = self._hot.replicate(state).groupBy(self._hot.join_keys)
        return senders.cogroup(self._tiles.groupBy(self._hot.join_keys)).applyInArrow(
            build_messages, _PACKED
        )

    def advance(
        self,
        loop: LinkLoop,
        state: DataFrame,
        message_fn: Callable[[Arrays, Arrays], Arrays],
        update_fn: Callable[
            [Arrays, list[Arrays], np.ndarray], tuple[Arrays, list[float]]
        ],
        totals: np.ndarray,
        steps: int,
    ) -> tuple[DataFrame, np.ndarray]:
        """Run at least one and at most ``steps`` message-passing steps in a single job.

        The task that receives one step's messages also sends the next, so each step takes one stage
        and one shuffle. ``update_fn`` also receives the previous step's ``totals``, whose partial
        sums are shuffled with the messages. Returns the final state and one row of totals per step.
        """
        if self._hot or steps == 1:
            messages = self.send(state, message_fn)
            state, step_totals = apply_messages(
                loop, state, messages, lambda *args: update_fn(*args, totals)
            )
            return state, step_totals[None]
        stripe_ids, steps = self._numbers, min(steps, _STEPS_PER_JOB)

        def update_stripe(stripe, inbox):
            partial_sums = sorted(row["figures"] for row in inbox if "figures" in row)
            received = [row for row in inbox if "id" in row and "log" not in row]
            updated, metrics = update_fn(
                stripe,
                received,
                np.sum(partial_sums, axis=0) if partial_sums else totals,
            )
            return updated | {"log": [*stripe["log"], list(metrics)]}

        def run_step(number, stripe_id, inbox, tiles):
            inbox = [stripe | {"log": []} for stripe in inbox] if number == 0 else inbox
            for stripe in (row for row in inbox if "log" in row):
                # Compute intra-stripe messages on the receiving side to avoid shuffling them.
                if number > 0:
                    local_messages = [
                        message_fn(stripe, _decode(t))
                        for t in tiles
                        if t["target"] == stripe_id
                    ]
                    stripe = update_stripe(stripe, inbox + local_messages)
                    yield from (
                        (target, {"figures": stripe["log"][-1]})
                        for target in stripe_ids
                    )
                yield stripe_id, stripe
                for tile in tiles:
                    if tile["target"] != stripe_id or number == steps - 1:
                        yield tile["target"], message_fn(stripe, _decode(tile))

        def make_step_fn(number):
            def apply(key, inbox, tiles):
                args = (
                    key[0].as_py(),
                    list(_unpack_rows(inbox)),
                    list(_deserialize_rows(tiles)),
                )
                return _to_arrow_table(run_step(number, *args))

            return apply

        def finalize(rows):
            inbox = list(_unpack_rows(rows))
            final_stripes = [update_stripe(row, inbox) for row in inbox if "log" in row]
            updated = [(stripe, stripe.pop("log")) for stripe in final_stripes]
            return _to_table_with_metrics(rows["stripe"][0].as_py(), updated)

        for number in range(steps):
            cogrouped = state.groupBy("stripe").cogroup(self._tiles.groupBy("stripe"))
            state = cogrouped.applyInArrow(make_step_fn(number), _PACKED)
        state, totals_history = _save_state(
            loop, state.groupBy("stripe").applyInArrow(finalize, _FIGURED), "state"
        )
        return state, totals_history.reshape(steps, -1)


def apply_messages(
    loop: LinkLoop,
    state: DataFrame,
    messages: DataFrame | None,
    update_fn: Callable[[Arrays, list[Arrays]], tuple[Arrays, np.ndarray]],
    name: str = "state",
) -> tuple[DataFrame, np.ndarray]:
    """Apply ``update_fn(stripe, messages)`` to each stripe and save the new state and its metrics.

    Returns the new state, and the metrics summed over all stripes as a flat array.
    """

    def apply(key, stripes, inbox):
        updated = [
            update_fn(stripe, list(_unpack_rows(inbox)))
            for stripe in _unpack_rows(stripes)
        ]
        return _to_table_with_metrics(key[0].as_py(), updated)

    if messages is None:
        messages = state.sparkSession.range(0).selectExpr(
            "id AS stripe", "binary(NULL) AS arrays"
        )
    cogrouped = state.groupBy("stripe").cogroup(messages.groupBy("stripe"))
    return _save_state(loop, cogrouped.applyInArrow(apply, _FIGURED), name)


def _to_table_with_metrics(
    number: int, updated: list[tuple[Arrays, np.ndarray]]
) -> pa.Table:
    metrics = [np.ravel(stripe_metrics).astype(float) for _, stripe_metrics in updated]
    table = _to_arrow_table([(number, stripe) for stripe, _ in updated])
    return table.append_column("figures", pa.array(metrics, pa.list_(pa.float64())))


def _save_state(
    loop: LinkLoop, updated_df: DataFrame, name: str
) -> tuple[DataFrame, np.ndarray]:
    state, totals = loop.save_and_total(
        updated_df, [collect_list("figures").alias("parts")], name
    )
    # Spark would square the size estimate at every step, and soon spend minutes computing it.
    state = drop_size_estimate(state).drop("figures")
    return state, np.sum(sorted(map(list, totals["parts"])), axis=0).ravel()


def pack_partitions(
    rows: DataFrame, pack_fn: Callable[[Arrays], tuple[int, Arrays]]
) -> DataFrame:
    """Pack each non-empty partition into a row; ``pack_fn(columns)`` returns (stripe, arrays)."""

    def apply(batches):
        if batches := [batch for batch in batches if batch.num_rows]:
            yield from _to_arrow_table(
                [pack_fn(_to_arrays(pa.Table.from_batches(batches)))]
            ).to_batches()

    return rows.mapInArrow(apply, _PACKED)


def pack_groups(
    rows: DataFrame, key: str, pack_fn: Callable[[int, Arrays], StripeMessages]
) -> DataFrame:
    """Group ``rows`` by ``key`` and pack each group with ``pack_fn(key_value, columns)``."""

    def apply(key_values, group):
        return _to_arrow_table(
            pack_fn(key_values[0].as_py(), _to_arrays(group.drop_columns(key)))
        )

    return rows.groupBy(key).applyInArrow(apply, _PACKED)


def emit_messages(
    state: DataFrame, message_fn: Callable[[Arrays], StripeMessages]
) -> DataFrame:
    """Emit the (target stripe, message) pairs from ``message_fn(arrays)`` for each packed row."""

    def apply(batches):
        for batch in batches:
            for arrays in _unpack_rows(batch):
                yield from _to_arrow_table(message_fn(arrays)).to_batches()

    return state.mapInArrow(apply, _PACKED)


def reply_to_messages(
    state: DataFrame,
    messages: DataFrame,
    reply_fn: Callable[[Arrays, list[Arrays]], StripeMessages],
) -> DataFrame:
    """Like ``emit_messages``, but emit ``reply_fn(arrays, messages)``. The state is unchanged."""

    def apply(rows, inbox):
        received = list(_unpack_rows(inbox))
        return _to_arrow_table(
            [
                reply
                for arrays in _unpack_rows(rows)
                for reply in reply_fn(arrays, received)
            ]
        )

    return (
        state.groupBy("stripe")
        .cogroup(messages.groupBy("stripe"))
        .applyInArrow(apply, _PACKED)
    )


def exchange_messages(
    messages: DataFrame,
    cached_df: DataFrame,
    step_fn: Callable[[int, list[Arrays], list[Arrays]], StripeMessages],
) -> DataFrame:
    """Compute the next messages with ``step_fn(stripe_id, messages, cached_rows)`` per stripe."""

    def apply(key, inbox, rows):
        return _to_arrow_table(
            step_fn(key[0].as_py(), list(_unpack_rows(inbox)), list(_unpack_rows(rows)))
        )

    return (
        messages.groupBy("stripe")
        .cogroup(cached_df.groupBy("stripe"))
        .applyInArrow(apply, _PACKED)
    )


def combine_messages(
    messages: DataFrame, merge_fn: Callable[[list[Arrays]], Arrays]
) -> DataFrame:
    """Merge each stripe's messages into a single packed row with ``merge_fn``."""

    def apply(key, rows):
        return _to_arrow_table([(key[0].as_py(), merge_fn(list(_unpack_rows(rows))))])

    return messages.groupBy("stripe").applyInArrow(apply, _PACKED)


def collect_summaries(state: DataFrame, name: str) -> list:
    """Collect the ``name`` entry of each packed row to the driver. The entry should be small."""
    entries = emit_messages(state, lambda arrays: [(0, {name: arrays[name]})]).collect()
    return [pickle.loads(row.arrays)[name] for row in entries]


def unpack(state: DataFrame, schema: str) -> DataFrame:
    """Unpack stripes into one row per node, with the arrays named in ``schema`` as columns."""
    struct_type = StructType.fromDDL(schema)
    names, dtypes = struct_type.names, [
        field.dataType.simpleString() for field in struct_type
    ]
    dtypes = [
        {"bigint": np.int64, "double": np.float64}[type_name] for type_name in dtypes
    ]

    def unpack_batches(batches):
        for batch in batches:
            for stripe in _unpack_rows(batch):
                yield pa.record_batch(
                    [stripe[name].astype(dtype) for name, dtype in zip(names, dtypes)],
                    names,
                )

    return state.mapInArrow(unpack_batches, struct_type)


def find_node_indices(stripe: Arrays, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``ids`` among a stripe's nodes, and a mask of those that were found."""
    indices = np.searchsorted(stripe["id"][:-1], ids)
    return indices, stripe["id"][indices] == ids


def sums_by_receiver(
    tile: Arrays, edge_values: Iterable[np.ndarray], kind: type = np.float64
) -> Arrays:
    """Build a message whose ``sums`` aggregate each array in ``edge_values`` by receiver."""
    receiver_indices = tile["receiver"].astype(np.intp)
    sums = np.array(
        [np.bincount(receiver_indices, values) for values in edge_values], kind
    )
    return {"id": tile["receivers"], "sums": sums}


def sum_messages(stripe: Arrays, messages: list[Arrays], num_arrays: int) -> np.ndarray:
    """Sum ``sums_by_receiver`` messages into ``num_arrays`` totals for each node of a stripe."""
    totals = np.zeros((num_arrays, len(stripe["id"])))
    for message in messages:
        indices, found = find_node_indices(stripe, message["id"])
        indices = indices[found]
        for total, sums in zip(totals, message["sums"]):
            total[indices] += sums[found]
    return totals


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _to_arrays(rows: pa.Table) -> Arrays:
    return {name: rows[name].to_numpy() for name in rows.column_names}


def _to_arrow_table(keyed_arrays: StripeMessages) -> pa.Table:
    rows = [(key, _encode(arrays)) for key, arrays in keyed_arrays]
    payloads = pa.array([payload for _, payload in rows], pa.binary())
    return pa.table(
        {"stripe": pa.array([key for key, _ in rows], pa.int64()), "arrays": payloads}
    )


def _encode(arrays: Arrays) -> bytes:
    """Losslessly compress and pickle arrays, since every step transfers its tiles to Python."""
    encoded = {
        name: _SHORT_FORMS[name][0](arrays[name])
        for name in arrays
        if name in _SHORT_FORMS
    }
    return pickle.dumps(arrays | encoded, protocol=5)


def _unpack_rows(rows: pa.Table | pa.RecordBatch) -> Iterator[Arrays]:
    return map(_decode, _deserialize_rows(rows))


def _deserialize_rows(rows: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    return (pickle.loads(payload.as_buffer()) for payload in rows["arrays"])


def _decode(short: dict) -> Arrays:
    return short | {
        name: _SHORT_FORMS[name][1](short[name])
        for name in short
        if name in _SHORT_FORMS
    }


def _delta_encode(ids: np.ndarray) -> tuple:
    """Encode sorted ids as each delta's low byte, plus the indices and values of larger deltas."""
    deltas = np.diff(ids, prepend=0).view(np.uint64)
    overflow_indices = np.flatnonzero(deltas > 255)
    if 4 * len(overflow_indices) > len(deltas):
        return downcast_unsigned(deltas), overflow_indices[:0], deltas[:0]
    return (
        deltas.astype(np.uint8),
        downcast_unsigned(overflow_indices),
        downcast_unsigned(deltas[overflow_indices]),
    )


def _delta_decode(short: tuple) -> np.ndarray:
    deltas, overflow_indices, overflow_values = (
        part.astype(np.int64) for part in short
    )
    deltas[overflow_indices] = overflow_values
    return np.cumsum(deltas, out=deltas)


def _encode_increments(places: np.ndarray) -> tuple:
    """Bit-pack a sequence that starts at 0 and increases by 0 or 1, using one bit per value."""
    return np.packbits(np.diff(places, prepend=0) > 0), len(places), places.dtype


def _decode_increments(short: tuple) -> np.ndarray:
    increment_bits, size, dtype = short
    return np.cumsum(np.unpackbits(increment_bits, count=size), dtype=dtype)


def _dictionary_encode(columns: list[np.ndarray]) -> list[tuple]:
    """Encode each column as its distinct values and their codes, unless its cardinality is high."""
    dictionaries = (np.unique(column, return_inverse=True) for column in columns)
    return [
        (
            (values, downcast_unsigned(codes))
            if 3 * len(values) < len(column)
            else (column, slice(None))
        )
        for column, (values, codes) in zip(columns, dictionaries)
    ]


def _dictionary_decode(short: list[tuple]) -> list[np.ndarray]:
    return [values[codes] for values, codes in short]


_SHORT_FORMS = dict.fromkeys(
    ("id", "senders", "receivers"), (_delta_encode, _delta_decode)
) | {
    "receiver": (_encode_increments, _decode_increments),
    "weights": (_dictionary_encode, _dictionary_decode),
}
