"""Exact top-k inner product search using term-at-a-time evaluation (Turtle and Flood, 1995).

Candidates are partitioned into shards and queries into blocks; each (shard, block) pair is one
tile of bounded size. Each tile builds an inverted index of its shard. For each query, the weighted
postings of its terms are accumulated into a dense score array and the top k are selected. Spark
then merges the per-shard results.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from linkloom.functions.numeric import is_finite
from linkloom.llm.arrays import unpack_list_array, offsets_to_row_indices, run_offsets
from linkloom.llm.identity import deduplicate_by_id
from linkloom.llm.tasks import map_tiles
from linkloom.plans.ordering import top_per_group
from linkloom.validation import require_at_least_one

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Convert ``(vec_id, embedding)`` to sparse integer vectors ``(vec_id, terms, weights)``.

    Component i becomes term i with weight ``floor(scale * x)``; zero weights are omitted. Vectors
    that are null or contain a null or non-finite component are dropped.
    """
    vector = col("embedding").cast("array<double>")
    all_finite = forall(vector, lambda x: coalesce(is_finite(x), lit(False)))
    entries = transform(
        vector, lambda x, i: struct(i.alias("term"), floor(x * scale).alias("weight"))
    )
    nonzero = F.filter(entries, lambda entry: entry["weight"] != 0).alias("entries")
    sparse = embeddings.filter(all_finite).select("vec_id", nonzero)
    return sparse.selectExpr(
        "vec_id", "entries.term AS terms", "entries.weight AS weights"
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``(query_id, rank, vec_id, score)``.

    Both inputs are sparse integer vectors ``(vec_id, terms, weights)``. Ranks start at 1, and ties
    are broken by ascending ``vec_id``. Candidates that share no term with a query score 0, so a
    query has fewer than ``k`` rows only if there are too few candidates. ``exclude_self`` skips the
    candidate with the query's own id. ``shard_rows`` and ``block_rows`` do not affect the result.

    Scores are exact and clamped to the int64 range. Rows are dropped if the id or any part of the
    vector is null, or if the two arrays differ in length. Rows are deduplicated by id, keeping the
    greatest vector. Other columns are ignored, and an empty input produces no rows.
    """
    require_at_least_one(k=k, shard_rows=shard_rows, block_rows=block_rows)
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def hash_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    tiled_queries = queries.select(
        "*",
        explode_buckets(num_shards).alias("shard"),
        hash_bucket(num_blocks).alias("block"),
    )
    tiled_candidates = candidates.select(
        "*",
        hash_bucket(num_shards).alias("shard"),
        explode_buckets(num_blocks).alias("block"),
    )
    tiles = tiled_queries.withColumn("is_query", lit(True)).unionByName(
        tiled_candidates.withColumn("is_query", lit(False))
    )
    hits = map_tiles(
        tiles,
        ["shard", "block"],
        partial(_search_tile, k, exclude_self),
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_hits = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    terms, weights = (col(name).cast("array<bigint>") for name in ("terms", "weights"))
    is_valid = (size(terms) == size(weights)) & ~exists(concat(terms, weights), isnull)
    valid_vectors = vectors.filter(is_valid).select("vec_id", terms, weights)
    return deduplicate_by_id(valid_vectors, "vec_id", "terms", "weights")


class _InvertedIndex:
    """Maps each term in a shard to its posting list of row indices and weights."""

    def __init__(self, shard: pa.Table):
        terms, offsets = unpack_list_array(shard["terms"])
        order = np.argsort(terms, kind="stable")
        terms, rows = terms[order], offsets_to_row_indices(offsets)[order]
        weights = unpack_list_array(shard["weights"])[0][order]
        self._size = len(shard)
        self._lists = {
            int(terms[start]): (rows[start:end], weights[start:end])
            for start, end in pairwise(run_offsets(terms))
        }
        self._heaviest_row = np.bincount(rows, np.abs(weights.astype(np.float64))).max(
            initial=0
        )

    def scores(self, terms: list[int], weights: list[int]) -> np.ndarray:
        """Compute the inner product of one query with every row."""
        may_overflow = (
            max(map(abs, weights), default=0) * self._heaviest_row > _INT64_INFO.max / 2
        )
        scores = np.zeros(self._size, object if may_overflow else np.int64)
        for term, weight in zip(terms, weights):
            if term in self._lists:
                rows, values = self._lists[term]
                np.add.at(
                    scores, rows, values.astype(scores.dtype, copy=False) * weight
                )
        return (
            scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            if may_overflow
            else scores
        )


def _search_tile(k: int, exclude_self: bool, tile: pa.Table) -> pa.Table:
    is_query = tile["is_query"].to_numpy()
    shard = tile.filter(~is_query).sort_by("vec_id")
    queries = tile.filter(is_query)
    index = _InvertedIndex(shard)
    candidate_ids = shard["vec_id"].to_numpy()
    hits = {name: [] for name in _HITS_SCHEMA.names}
    for query_id, terms, weights in zip(
        queries["vec_id"], queries["terms"], queries["weights"]
    ):
        scores = index.scores(terms.as_py(), weights.as_py())
        top_indices = _top_k_indices(scores, k + exclude_self)
        if exclude_self:
            top_indices = top_indices[candidate_ids[top_indices] != query_id.as_py()]
        hits["query_id"] += [query_id.as_py()] * len(top_indices)
        hits["vec_id"] += candidate_ids[top_indices].tolist()
        hits["score"] += scores[top_indices].tolist()
    return pa.table(hits, _HITS_SCHEMA)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the ``k`` highest scores, preferring lower indices on ties."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [above, np.flatnonzero(scores == threshold)[: k - len(above)]]
    )
