"""Score documents with a log-bilinear language model trained on the corpus.

Text is split on ASCII whitespace, ASCII-lowercased, and terminated with an end token. Each frequent
token has its own unit (vocabulary entry) in the neural model; rare tokens are hashed to two shared
units each. Tokens that collide on their first unit split its probability by smoothed count, so the
model is normalised over the full vocabulary plus one out-of-vocabulary (OOV) outcome.

The neural model is bounded in size and is broadcast. Token counts grow with the corpus, so they
stay in a DataFrame: only a bounded head is broadcast, and tail counts are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    inline,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
)

from linkloom.functions.numeric import or_zero, uniform
from linkloom.llm.arrays import binary_array, lengths_to_offsets, run_offsets
from linkloom.llm.log_bilinear import LogBilinear, LogBilinearSettings
from linkloom.llm.tasks import Batches, map_batches, map_texts, map_tiles
from linkloom.llm.text import Words, as_bytes, text_slices
from linkloom.plans.scratch import Scratch, materialize
from linkloom.plans.skew import lookup_join
from linkloom.validation import require_at_least_one

# Additive smoothing constant, applied to every count including the OOV outcome.
SMOOTHING = 0.1
# Words are never empty, so this cannot collide with a real token.
END_TOKEN = ""

_SLICE_BYTES = 4 << 20
_MAX_HEAD_TOKEN_LENGTH = 64
_MAX_DISTINCT_TOKENS_PER_TASK = 500_000
_AVERAGING_BLOCK_SIZE = 1024
_BLOCKS_PER_BATCH = 64
_COPIES_PER_MERGE = 64
_ROUND_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class HeadTokens:
    """The most frequent tokens, sorted by descending count."""

    tokens: pa.Array
    counts: np.ndarray

    def places(self, tokens: Words) -> np.ndarray:
        """Return each token's index in the head, or the length of the head if it is absent."""
        indices = pc.index_in(tokens.distinct, self.tokens).fill_null(len(self.tokens))
        return indices.to_numpy().take(tokens.codes)


@dataclass(frozen=True)
class Vocabulary:
    """Token-to-unit mapping: frequent tokens by descending count, then the shared hash buckets.

    ``hashes`` holds the sorted hashes of the frequent tokens, and ``ranks`` their units. All other
    tokens are hashed into ``n_slots`` buckets. ``slots`` lists the buckets populated in training,
    each of which is one unit. The last unit also covers the OOV outcome.
    """

    hashes: np.ndarray
    ranks: np.ndarray
    n_slots: int
    slots: np.ndarray

    def units(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's first and second unit. The second is -1 for frequent tokens."""
        hashes = _hash_tokens(tokens.distinct).to_numpy()
        # Searching in sorted order improves CPU cache locality.
        hashes, inverse = np.unique(hashes, return_inverse=True)
        indices = self.hashes.searchsorted(hashes)
        is_rare = indices == self.hashes.searchsorted(hashes, "right")
        first, second = np.full((2, len(hashes)), -1, np.int32)
        first[~is_rare] = self.ranks.take(indices[~is_rare])
        for units, keys in [
            (first, hashes[is_rare]),
            (second, hashes[is_rare] // self.n_slots),
        ]:
            units[is_rare] = len(self.hashes) + self.slots[:-1].searchsorted(
                keys % self.n_slots
            )
        return first.take(inverse).take(tokens.codes), second.take(inverse).take(
            tokens.codes
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` holds ``(token, count)`` for the ``n_distinct`` known tokens."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    head: Broadcast
    vocabulary: Broadcast
    network: LogBilinear


def fit_language_model(
    documents: DataFrame,
    settings: LogBilinearSettings = LogBilinearSettings(),
    shard_bytes: int = 16 << 20,
    head_size: int = 1 << 18,
) -> LanguageModel:
    """Count the tokens in ``text`` and train the model for one epoch.

    Texts are shuffled into shards of about ``shard_bytes``, which are grouped into rounds of 1, 4,
    16, ... shards. In each round, every shard trains a model replica and the replicas are averaged
    (McDonald et al., NAACL 2010). Each replica therefore starts from the result of earlier rounds
    and trains on a full shard, regardless of how the input is partitioned.

    At most ``head_size`` counts are broadcast; this limit does not affect scores.
    Null text is treated as empty, duplicate rows are all counted, and other columns are ignored.
    With empty input, every token is OOV and has probability 1.
    """
    require_at_least_one(shard_bytes=shard_bytes, head_size=head_size)
    texts = documents.select(col("text").cast("string"))
    partial_counts = map_batches(
        texts, _count_partition_tokens, "token string, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts.agg(or_zero(F.sum("count")), count("*")).first()
    vocabulary, unigram = _build_vocabulary(counts, settings)

    network = LogBilinear(unigram, settings)
    broadcast = documents.sparkSession.sparkContext.broadcast
    head_bc = broadcast(_select_head_tokens(counts, head_size))
    vocabulary_bc = broadcast(vocabulary)
    for round_index, (round_texts, n_shards) in enumerate(
        _split_into_rounds(texts, counts, shard_bytes)
    ):
        _train_round(round_texts, n_shards, vocabulary_bc, network, round_index)
    return LanguageModel(counts, n_tokens, n_distinct, head_bc, vocabulary_bc, network)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, unigram_score, score)`` per ``(doc_id, text)`` row.

    ``score`` is the log10 probability of the full text under the model, and ``unigram_score`` uses
    only the smoothed counts. ``n_known`` is the number of tokens seen in training. Null or empty
    text is scored as just the end token. Every row is scored, including those with null or
    duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    head = model.head
    total = _smoothed_total(model.n_tokens, model.n_distinct)
    network = documents.sparkSession.sparkContext.broadcast(model.network)
    vocabulary = model.vocabulary
    summary = map_texts(
        documents,
        lambda texts: _score_slice(
            texts, head.value, vocabulary.value, network.value, total
        ),
        "n_tokens bigint, n_head bigint, floor double, gain double, "
        "tail array<struct<token string, gain_if_known float>>",
        _SLICE_BYTES,
    )
    # Materialize so that both sides of the join below see the same generated row ids.
    scored = materialize(
        documents.select("doc_id", summary.alias("summary")).select(
            "doc_id", "summary.*", monotonically_increasing_id().alias("row")
        )
    )
    tail = scored.select("row", inline("tail"))
    gain_over_oov = F.sum(log10(1 + col("count") / SMOOTHING)).alias("above_unseen")
    known_tail = lookup_join(tail, model.counts, ["token"])
    known_tail = known_tail.groupBy("row").agg(
        count("*").alias("n_tail"),
        gain_over_oov,
        F.sum("gain_if_known").alias("tail_gain"),
    )
    unigram_score = col("floor") + or_zero("above_unseen")
    return scored.join(known_tail, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_head") + or_zero("n_tail")).alias("n_known"),
        unigram_score.alias("unigram_score"),
        (unigram_score + col("gain") + or_zero("tail_gain")).alias("score"),
    )


def _smoothed_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + SMOOTHING * (n_distinct + 1)


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN], words.distinct.type)]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _hash_tokens(tokens: pa.Array) -> pa.Array:
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(tokens)), np.uint64, len(tokens)
    )
    return pa.array(hashes.view(np.int64))


def _iter_token_slices(batches: Batches) -> Iterator[Words]:
    for batch in batches:
        yield from map(_tokenize, text_slices(batch["text"], _SLICE_BYTES))


def _count_partition_tokens(batches: Batches) -> Batches:
    """Pre-aggregate a partition's token counts, flushing when there are too many distinct tokens."""
    buffered = []
    for tokens in _iter_token_slices(batches):
        counts = pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )
        by_token = pa.Table.from_batches([*buffered, counts]).group_by(
            "token", use_threads=False
        )
        summed = by_token.aggregate([("count", "sum")])
        buffered = summed.rename_columns(counts.schema.names).to_batches()
        if sum(map(len, buffered)) > _MAX_DISTINCT_TOKENS_PER_TASK:
            yield from buffered
            buffered = []
    yield from buffered


def _min_count_threshold(counts: DataFrame, max_tokens: int) -> float:
    """Return the lowest observed count that at most ``max_tokens`` tokens meet or exceed."""
    histogram = counts.groupBy("count").agg(count("*").alias("tokens"))
    histogram = histogram.orderBy(desc("count")).limit(max_tokens).toArrow()
    eligible = histogram["count"].to_numpy()[
        np.cumsum(histogram["tokens"].to_numpy()) <= max_tokens
    ]
    return int(eligible[-1]) if len(eligible) else math.inf


def _select_head_tokens(counts: DataFrame, head_size: int) -> HeadTokens:
    """Select up to ``head_size`` of the most frequent short tokens, without splitting ties."""
    short_tokens = counts.filter(octet_length("token") <= _MAX_HEAD_TOKEN_LENGTH)
    selected = short_tokens.filter(
        col("count") >= _min_count_threshold(short_tokens, head_size)
    )
    head = selected.toArrow().sort_by([("count", "descending"), ("token", "ascending")])
    return HeadTokens(head["token"].combine_chunks(), head["count"].to_numpy())


def _build_vocabulary(
    counts: DataFrame, settings: LogBilinearSettings
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary of all counted tokens and each unit's smoothed unigram probability."""
    min_count = max(
        settings.min_count, _min_count_threshold(counts, 3 * settings.max_units // 4)
    )
    is_rare = col("count") < min_count
    n_frequent, n_rare = counts.agg(count_if(~is_rare), count_if(is_rare)).first()
    n_slots = max(
        1,
        min(
            math.ceil(n_rare / settings.rare_per_unit), settings.max_units - n_frequent
        ),
    )
    tokens = counts.withColumnRenamed("token", "text")
    hashed = tokens.withColumn(
        "hash", map_texts(tokens, _hash_tokens, "bigint", _SLICE_BYTES)
    )
    key = when(is_rare, pmod("hash", lit(n_slots))).otherwise(col("hash"))
    units = hashed.groupBy(is_rare.alias("is_rare"), key.alias("key"))
    units = units.agg((F.sum("count") + SMOOTHING * count("*")).alias("mass")).toArrow()
    frequent = units.filter(pc.invert(units["is_rare"]))
    frequent = frequent.sort_by([("mass", "descending"), ("key", "ascending")])
    buckets = units.filter(units["is_rare"]).sort_by("key")
    masses = np.append(
        frequent["mass"].to_numpy(), buckets["mass"].to_numpy() if len(buckets) else 0
    )
    masses[-1] += SMOOTHING
    hashes = frequent["key"].to_numpy()
    ranks = np.argsort(hashes).astype(np.int32)
    vocabulary = Vocabulary(
        hashes.take(ranks), ranks, n_slots, buckets["key"].to_numpy()
    )
    return vocabulary, masses / masses.sum()


def _split_into_rounds(
    texts: DataFrame, counts: DataFrame, shard_bytes: int
) -> list[tuple[DataFrame, int]]:
    """Return each round's shuffled texts, with one partition per shard, and its shard count."""
    total_bytes = (
        counts.agg(F.sum(col("count") * (octet_length("token") + 1))).first()[0] or 0
    )
    shard_offset = uniform(0, "text") * (total_bytes / shard_bytes)
    round_index = floor(
        log(float(_ROUND_GROWTH_FACTOR), 1 + shard_offset * (_ROUND_GROWTH_FACTOR - 1))
    )
    # Duplicate texts land in the same round and can skew it, so measure the actual round sizes.
    sizes = (
        texts.groupBy(round_index)
        .agg(F.sum(or_zero(octet_length("text")) + 1))
        .collect()
    )
    shards_per_round = {
        n: max(1, round(size / shard_bytes)) for n, size in sorted(sizes)
    }
    return [
        (
            texts.filter(round_index == n)
            .repartition(n_shards)
            .sortWithinPartitions(F.hash("text")),
            n_shards,
        )
        for n, n_shards in shards_per_round.items()
    ]


def _train_round(
    texts: DataFrame,
    n_shards: int,
    vocabulary: Broadcast,
    network: LogBilinear,
    round_index: int,
) -> None:
    """Train one replica per task, then average each row over the replicas that updated it.

    A replica that never saw a word neither sends its vectors nor dilutes other replicas' updates.
    Updates are tree-aggregated, so each group holds one block of rows from at most a few dozen
    replicas.
    """
    snapshot_bc = texts.sparkSession.sparkContext.broadcast(
        (network.unigram, network.snapshot())
    )
    settings = network.settings

    def train_partition(batches: Batches) -> Batches:
        unigram, snapshot = snapshot_bc.value
        replica = LogBilinear(unigram, settings, np.concatenate(snapshot))
        n_tokens = 0
        shard_id = TaskContext.get().partitionId()
        rng = np.random.default_rng([settings.seed, round_index, shard_id])
        for tokens in _iter_token_slices(batches):
            units, second_units = vocabulary.value.units(tokens)
            replica.train(
                replica.contexts(units, tokens.offsets, second_units), units, rng
            )
            n_tokens += len(units)
        yield from _iter_block_deltas(replica, snapshot, shard_id, n_tokens)

    schema = "table bigint, block bigint, copy bigint, rows binary, weights binary, values binary"
    deltas = map_batches(texts, train_partition, schema)
    tables = network.tables()
    while n_shards > 1:
        deltas = deltas.withColumn("copy", expr(f"copy div {_COPIES_PER_MERGE}"))
        deltas = map_tiles(deltas, ["table", "block", "copy"], _average_block, schema)
        n_shards = math.ceil(n_shards / _COPIES_PER_MERGE)
    with Scratch(texts.sparkSession) as scratch:
        means = scratch.table("means", deltas.select("table", "rows", "values"))
        for table_index, rows, values in means.toLocalIterator():
            (table, accumulators), rows = tables[table_index], np.frombuffer(
                rows, np.int32
            )
            values = (
                np.frombuffer(values, np.float16)
                .reshape(len(rows), -1)
                .astype(np.float32)
            )
            table[rows] += values[:, :-1]
            accumulators[rows] *= np.exp(values[:, -1])
    snapshot_bc.destroy()


def _iter_block_deltas(
    network: LogBilinear, snapshot: tuple, replica_id: int, n_tokens: int
) -> Batches:
    """Yield parameter deltas and AdaGrad accumulator log ratios for the updated rows, by block.

    Each row is weighted by ``n_tokens``, the number of tokens the replica trained on. Unlike the
    parameters themselves, these values lose almost no accuracy at half precision.
    """
    for table_index, (table, accumulators) in enumerate(network.tables()):
        old_table, old_accumulators = network.tables(snapshot)[table_index]
        changed = np.flatnonzero((old_table != table).any(axis=1)).astype(np.int32)
        batch_offsets = run_offsets(
            changed // (_AVERAGING_BLOCK_SIZE * _BLOCKS_PER_BATCH)
        )
        for rows in (changed[start:end] for start, end in pairwise(batch_offsets)):
            deltas = table.take(rows, axis=0) - old_table.take(rows, axis=0)
            log_ratios = np.log(accumulators.take(rows) / old_accumulators.take(rows))
            values = np.column_stack([deltas, log_ratios]).astype(np.float16)
            offsets = run_offsets(rows // _AVERAGING_BLOCK_SIZE)
            blocks = rows.take(offsets[:-1]).astype(np.int64) // _AVERAGING_BLOCK_SIZE
            columns = {
                "table": [table_index] * len(blocks),
                "block": blocks,
                "copy": [replica_id] * len(blocks),
                "rows": binary_array(rows, offsets).cast(pa.binary()),
                "weights": binary_array(
                    np.full(len(rows), n_tokens, "f4"), offsets
                ).cast(pa.binary()),
                "values": binary_array(values.ravel(), offsets * values.shape[1]).cast(
                    pa.binary()
                ),
            }
            yield pa.record_batch(columns)


def _average_block(copies: pa.Table) -> pa.Table:
    """Average each row of a block over the replicas that updated it, weighted by token count."""
    changed = [np.frombuffer(rows.as_buffer(), np.int32) for rows in copies["rows"]]
    rows = np.unique(np.concatenate(changed))
    values = [
        np.frombuffer(data.as_buffer(), np.float16).reshape(len(replica_rows), -1)
        for replica_rows, data in zip(changed, copies["values"])
    ]
    sums = np.zeros((len(rows), values[0].shape[1]))
    weights = np.zeros((len(rows), 1))
    for replica_rows, deltas, n_tokens in zip(changed, values, copies["weights"]):
        indices = rows.searchsorted(replica_rows)
        n_tokens = np.frombuffer(n_tokens.as_buffer(), np.float32)[:, None]
        sums[indices] += deltas.astype(np.float64) * n_tokens
        weights[indices] += n_tokens
    means = (sums / weights).astype(np.float16)
    merged = {"rows": rows, "weights": weights.astype(np.float32), "values": means}
    keys = {name: copies[name][:1] for name in ("table", "block", "copy")}
    return pa.table(keys | {name: [array.tobytes()] for name, array in merged.items()})


def _score_slice(
    texts: pa.Array,
    head: HeadTokens,
    vocabulary: Vocabulary,
    network: LogBilinear,
    total: float,
) -> pa.Array:
    """Return two partial log10 scores per text, and the ``tail`` of its tokens not in the head.

    ``floor`` is the unigram score assuming every tail token is OOV, and ``gain`` is the adjustment
    for context under that assumption. A tail token later found in the counts table adds its
    ``gain_if_known`` to that adjustment.
    """
    tokens = _tokenize(texts)
    head_indices = head.places(tokens)
    starts = tokens.offsets[:-1]
    in_tail = head_indices == len(head.tokens)
    units, second_units = vocabulary.units(tokens)
    contexts = network.contexts(units, tokens.offsets, second_units)
    gains = _log_likelihood_ratios(network, contexts, units)
    oov_gains = _log_likelihood_ratios(
        network, contexts[in_tail], np.full(in_tail.sum(), len(network.unigram) - 1)
    )
    tail = {
        "token": tokens.distinct.take(tokens.codes[in_tail]),
        "gain_if_known": (gains[in_tail] - oov_gains).astype(np.float32),
    }
    gains[in_tail] = oov_gains
    base_scores = np.log10((np.append(head.counts, 0) + SMOOTHING) / total).take(
        head_indices
    )
    n_tail = np.add.reduceat(in_tail, starts, dtype=np.int64)
    tail = pa.record_batch(tail).to_struct_array()
    summary = {
        "n_tokens": np.diff(tokens.offsets),
        "n_head": np.diff(tokens.offsets) - n_tail,
        "floor": np.add.reduceat(base_scores, starts),
        "gain": np.add.reduceat(gains, starts),
        "tail": pa.ListArray.from_arrays(lengths_to_offsets(n_tail), tail),
    }
    return pa.record_batch(summary).to_struct_array()


def _log_likelihood_ratios(
    network: LogBilinear, contexts: np.ndarray, units: np.ndarray
) -> np.ndarray:
    """Return the log10 ratio of each unit's probability in context to its unigram probability."""
    log_probs = network.log_probabilities(contexts, units)
    return (log_probs - np.log(network.unigram.take(units))) / np.log(10)
