"""Self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate texts with equal shingle sets into one representative with a MinHash signature.
2. Bucket the representatives by signature band. Large buckets are split into blocks, and each
   pair of blocks forms a tile of bounded size.
3. Within each tile, apply Bayesian pruning to the signatures, leaving small candidate groups.
4. Join the texts to those groups only, and verify the remaining pairs exactly.

Pairs are materialized only inside tasks, in batches of bounded size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from linkloom.llm.arrays import (
    unpack_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_slices,
    run_offsets,
)
from linkloom.llm.identity import deduplicate_by_id
from linkloom.llm.link_groups import (
    TALLY_SCHEMA,
    LinkAccumulator,
    LocalComponents,
    assign_link_groups,
    select_representatives,
)
from linkloom.llm.minhash import (
    SHINGLE_SLICE_BYTES,
    MinHashFilter,
    pairwise_intersection_sizes,
    shingle_sets,
)
from linkloom.llm.tasks import map_groups_batched, map_texts
from linkloom.operators.node_set import NodeSet
from linkloom.plans.scratch import Scratch
from linkloom.plans.skew import lookup_join
from linkloom.validation import require_at_least_one

_TILE_KEY = ["band", "bucket", "low_block", "high_block"]
_CANDIDATE_GROUP_KEY = ["band", "low_block", "high_block", "leader"]
_CANDIDATES_SCHEMA = (
    "band int, low_block int, high_block int, block int, id bigint, leader bigint"
)
_PAIRS_PER_BATCH = 1 << 15


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-6,
    block_rows: int = 1024,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Link ``(doc_id, text)`` rows whose Jaccard similarity is at least ``threshold``.

    Returns one row per document: ``doc_id``; ``n_links``, the number of other documents linked to
    it; ``class_id``, the lowest id in its connected component; and ``kept``, true for the document
    with that id. Words are split on ASCII whitespace, and A to Z are case-insensitive. There are no
    false positives. A pair exactly at the threshold is missed with a probability on the order of
    ``tolerance``, and more similar pairs are missed far less often. ``block_rows`` and
    ``block_bytes`` (of text) control the tile size and do not affect the result.

    A text with fewer than ``shingle_words`` words only matches texts with the same words. Null or
    blank texts match nothing. Long texts are not truncated. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the greatest text. Other columns are ignored, and
    empty input returns no rows.
    """
    require_at_least_one(
        shingle_words=shingle_words, block_rows=block_rows, block_bytes=block_bytes
    )
    test = MinHashFilter(threshold, tolerance)
    texts = documents.select(col("doc_id").alias("id"), col("text").cast("string"))
    texts = deduplicate_by_id(texts, "id", "text")
    with Scratch(documents.sparkSession) as scratch:
        signatures = scratch.table(
            "signed", _compute_signatures(texts, test, shingle_words)
        )
        representatives = scratch.table(
            "distinct", select_representatives(signatures, "fingerprint")
        )
        distinct_signatures = scratch.table(
            "described",
            signatures.drop("fingerprint").join(
                representatives.select("id", "copies"), "id"
            ),
        )
        tiles = _tiles(distinct_signatures, scratch, block_rows, block_bytes)
        pruned = map_groups_batched(
            tiles,
            _TILE_KEY,
            ["block", "id"],
            partial(_prune_candidates, test),
            _CANDIDATES_SCHEMA,
        )
        candidates = scratch.table("candidates", pruned)
        candidate_texts = NodeSet(candidates.select("id")).keep(texts, ["id"])
        link_counts = map_groups_batched(
            candidates.join(candidate_texts.join(distinct_signatures, "id"), "id"),
            _CANDIDATE_GROUP_KEY,
            ["block"],
            partial(_verify, test, shingle_words),
            TALLY_SCHEMA,
        )
        groups = assign_link_groups(
            signatures, representatives, "fingerprint", link_counts
        )
    return groups.selectExpr(
        "id AS doc_id", "group AS class_id", "n_links", "id = group AS kept"
    )


def _compute_signatures(
    texts: DataFrame, test: MinHashFilter, shingle_words: int
) -> DataFrame:
    """Return ``(id, bytes, fingerprint, signature)``. Texts with no shingles get a null fingerprint."""

    def hash_slice(text_slice: pa.Array) -> pa.Array:
        sets = shingle_sets(text_slice, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        offsets = np.arange(len(sets) + 1) * test.bands
        signatures = pa.ListArray.from_arrays(offsets, test.signatures(sets).ravel())
        fields = [pa.array(digests, pa.binary()), signatures]
        return pa.StructArray.from_arrays(fields, ["fingerprint", "signature"])

    schema = "fingerprint binary, signature array<bigint>"
    hashes_col = map_texts(texts, hash_slice, schema, SHINGLE_SLICE_BYTES).alias(
        "signed"
    )
    hashed = texts.select("id", octet_length("text").alias("bytes"), hashes_col)
    return hashed.select("id", "bytes", "signed.*")


def _tiles(
    signatures: DataFrame, scratch: Scratch, block_rows: int, block_bytes: int
) -> DataFrame:
    """Replicate each text's id and signature to its tiles, skipping buckets with only one text."""
    banded = signatures.select(
        "id", "bytes", posexplode("signature").alias("band", "bucket")
    )
    n_blocks = ceil(greatest(count("*") / block_rows, F.sum("bytes") / block_bytes))
    buckets = (
        banded.groupBy("band", "bucket")
        .agg(
            count("*").alias("rows"),
            least(n_blocks, count("*")).cast("int").alias("blocks"),
        )
        .filter("rows > 1")
        .drop("rows")
    )
    collisions = lookup_join(
        banded.drop("bytes"), scratch.table("buckets", buckets), ["band", "bucket"]
    )
    return (
        collisions.join(signatures.select("id", "signature"), "id")
        .withColumn("block", pmod(xxhash64("id"), col("blocks")).cast("int"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .select(*_TILE_KEY, "block", "id", "signature")
    )


def _iter_candidate_pairs(
    test: MinHashFilter, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that pass the MinHash filter, in row order.

    Within a group, each row of the low block is paired with every later row of the high block.
    """
    block, low, high = (
        rows[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    signatures = unpack_list_array(rows["signature"])[0].reshape(len(rows), test.bands)
    band = rows["band"].to_numpy()
    group_ids = offsets_to_row_indices(offsets)
    indices = np.arange(len(rows))
    ends = offsets[1:][group_ids]
    high_counts = np.add.reduceat(block == high, offsets[:-1], dtype=np.int64)[
        group_ids
    ]
    starts = np.maximum(indices + 1, ends - high_counts)
    n_pairs = np.where(block == low, ends - starts, 0)
    for chunk in row_slices(lengths_to_offsets(n_pairs), _PAIRS_PER_BATCH):
        left = np.repeat(indices[chunk], n_pairs[chunk])
        right = concat_ranges(starts[chunk], n_pairs[chunk])
        yield test.survivors(signatures, band, left, right)


def _prune_candidates(
    test: MinHashFilter, rows: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """Return the rows in any candidate pair, with their connected component's root as ``leader``."""
    components = LocalComponents(len(rows))
    for left, right in _iter_candidate_pairs(test, rows, offsets):
        components.join(left, right)
    candidates = rows.select(["band", "low_block", "high_block", "block", "id"])
    with_leader = candidates.append_column("leader", rows["id"].take(components.roots))
    return with_leader.take(components.linked_rows())


def _verify(
    test: MinHashFilter, shingle_words: int, rows: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """Regenerate candidate pairs from the signatures and count those that meet the threshold."""
    sets = shingle_sets(rows["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    group_ids = offsets_to_row_indices(offsets)
    accumulator = LinkAccumulator(rows)
    current_group = None
    for left, right in _iter_candidate_pairs(test, rows, offsets):
        overlap = np.zeros(len(left), np.int64)
        for start, end in pairwise(run_offsets(group_ids[left])):
            if group_ids[left[start]] != current_group:
                current_group = group_ids[left[start]]
                group_start = offsets[current_group]
                overlap_matrix = pairwise_intersection_sizes(
                    sets[group_start : offsets[current_group + 1]]
                )
            overlap[start:end] = overlap_matrix[
                left[start:end] - group_start, right[start:end] - group_start
            ]
        is_match = overlap / (sizes[left] + sizes[right] - overlap) >= test.threshold
        accumulator.add(left[is_match], right[is_match])
    return accumulator.rows()
