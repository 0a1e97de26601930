"""Pack tokenized documents into training sequences, splitting only those that do not fit in one."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length, xxhash64

from linkloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_slices,
)
from linkloom.llm.bin_completion import pack_items
from linkloom.llm.tasks import Batches, map_batches
from linkloom.llm.tokenizer import DocumentEncoder
from linkloom.validation import require_at_least_one

PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids binary, "
    "sequence_id bigint, offset bigint"
)

# Each document counts as at least this many tokens, which also bounds a pool's row count.
_MIN_TOKENS = 64
# Deliberately low, so that a partition sized for one pool rarely needs a second.
_BYTES_PER_TOKEN = 2
_MIN_SEARCH_STEPS = 100_000
_OUTPUT_BATCH_TOKENS = 1 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    pool_tokens: int = 8 << 20,
    search_steps_per_piece: int = 50,
    escape_special: bool = False,
) -> DataFrame:
    """Bin-pack ``(doc_id, text)`` into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, into full pieces and a remainder. The result has one row per piece:
    ``doc_id``, 0-based ``piece``, ``start`` within the document, ``length``, ``ids`` as
    little-endian unsigned 32-bit integers, ``sequence_id``, and ``offset`` within that sequence.
    A sequence's rows are contiguous and ordered, so a trainer can read the output sequentially.
    With ``escape_special``, special tokens that appear in a text are encoded as ordinary text.

    Rows are repartitioned round-robin, so each partition has the same length distribution
    regardless of input order or skew. Each task packs pools of up to about ``pool_tokens`` using
    bin completion, which is optimal unless it runs out of search steps and is never worse than best
    fit. A task retried after executor loss produces the same sequences with the same ids.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including those with a
    null or duplicate ``doc_id``, because a mix repeats documents on purpose. Other columns are
    ignored, and empty input gives no pieces.
    """
    require_at_least_one(capacity=capacity, pool_tokens=pool_tokens)
    encoder = DocumentEncoder(
        documents.sparkSession, tokenizer_path, end_id, escape_special
    )
    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    estimated_tokens = greatest(
        octet_length("text") / _BYTES_PER_TOKEN, lit(_MIN_TOKENS)
    )
    num_pools = math.ceil(
        (texts.agg(F.sum(estimated_tokens)).first()[0] or 1) / pool_tokens
    )
    num_partitions = min(
        num_pools, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def pack_partition(batches: Batches) -> Batches:
        next_sequence_id = TaskContext.get().partitionId() << 32
        pieces = (
            _split_documents(*chunk, capacity)
            for batch in batches
            for chunk in encoder.encode(batch)
        )
        for pool in _iter_pools(pieces, pool_tokens):
            lengths = pool["length"].to_pylist()
            max_steps = max(_MIN_SEARCH_STEPS, search_steps_per_piece * len(lengths))
            sequences = pack_items(lengths, capacity, max_steps)
            yield from _assign_sequence_offsets(pool, sequences, next_sequence_id)
            next_sequence_id += len(sequences)

    # Shuffle order is nondeterministic. Sorting by hash fixes it and keeps pool lengths mixed.
    sort_keys = [xxhash64("doc_id", "text"), "doc_id", "text"]
    repartitioned = texts.repartition(num_partitions).sortWithinPartitions(sort_keys)
    return map_batches(repartitioned, pack_partition, PIECES_SCHEMA)


def _split_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_offsets = np.append(
        offsets[doc_indices] + piece_indices * capacity, len(token_ids)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": binary_array(token_ids, piece_offsets).cast(pa.binary()),
        }
    )


def _iter_pools(pieces: Batches, max_tokens: int) -> Iterator[pa.RecordBatch]:
    buffer, num_tokens = [], 0
    for batch in pieces:
        buffer.append(batch)
        num_tokens += np.maximum(batch["length"].to_numpy(), _MIN_TOKENS).sum()
        if num_tokens >= max_tokens:
            yield pa.concat_batches(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _assign_sequence_offsets(
    pool: pa.RecordBatch, sequences: list[list[int]], first_sequence_id: int
) -> Batches:
    order = np.concatenate(sequences)
    sequence_bounds = lengths_to_offsets([len(pieces) for pieces in sequences])
    sequence_indices = offsets_to_row_indices(sequence_bounds)
    token_offsets = lengths_to_offsets(pool["length"].to_numpy()[order])
    relative_offsets = (
        token_offsets[:-1] - token_offsets[sequence_bounds[sequence_indices]]
    )
    for rows in row_slices(token_offsets, _OUTPUT_BATCH_TOKENS):
        batch = pool.take(order[rows])
        batch = batch.append_column(
            "sequence_id", pa.array(first_sequence_id + sequence_indices[rows])
        )
        yield batch.append_column("offset", pa.array(relative_offsets[rows]))
