"""Near-duplicate detection for embeddings using an exact metric range join (Wang et al., KDD 2013).

On the unit sphere, a cosine threshold is equivalent to a distance threshold. Each vector is
assigned to the Voronoi cell of its nearest pivot (its home cell) and replicated to other cells that
the triangle inequality cannot rule out. Cells are then joined independently, and oversized cells
are split into tiles of bounded size.

Pruning effectiveness depends on the data. Vectors in well-separated clusters are rarely
replicated. Vectors spread uniformly over many dimensions are replicated to half of all cells,
which makes the cost quadratic, as it is for any exact method.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType

from linkloom.functions.numeric import is_finite
from linkloom.llm.arrays import unpack_list_array, lengths_to_offsets
from linkloom.llm.identity import deduplicate_by_id
from linkloom.llm.link_groups import (
    TALLY_SCHEMA,
    LinkAccumulator,
    assign_link_groups,
    select_representatives,
)
from linkloom.llm.tasks import Batches, map_batches, map_tiles
from linkloom.plans.scratch import Scratch
from linkloom.plans.skew import lookup_join
from linkloom.validation import require_at_least_one

# These two limits cap the size of the pivot broadcast.
MAX_PIVOTS = 2048
MAX_PIVOT_COMPONENTS = 1 << 23

_ROWS_PER_BATCH = 256
# Both are well above the rounding error of a cosine and of a distance derived from it.
_COSINE_TOLERANCE = 1e-10
_DISTANCE_TOLERANCE = 1e-5


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    cell_rows: int = 2048,
    block_rows: int = 4096,
) -> DataFrame:
    """Link all ``(vec_id, embedding)`` rows whose cosine similarity is at least ``threshold``.

    The result has one row per vector: ``vec_id``; ``n_links``, the number of other vectors linked
    to it; ``component_id``, the lowest id in its connected component; and ``kept``, true only for
    the vector with that id. Similarities are computed in double precision. There is one pivot per
    ``cell_rows`` vectors, and each tile compares two blocks of about ``block_rows`` vectors;
    neither setting affects the result.

    A vector that is null, empty or zero, or has a null or non-finite component, has no links.
    Vectors of different dimensions are never linked. Rows with a null id are dropped, and duplicate
    ids are deduplicated by keeping the greatest vector. Other columns are ignored, and empty input
    yields no rows.
    """
    require_at_least_one(cell_rows=cell_rows, block_rows=block_rows)
    if not -1 <= threshold <= 1:
        raise ValueError(f"threshold must be between -1 and 1, got {threshold}")
    vectors = deduplicate_by_id(embeddings, "vec_id", "embedding")
    vectors = vectors.select(
        col("vec_id").alias("id"), _valid_vector_or_null(vectors).alias("vector")
    )
    with Scratch(embeddings.sparkSession) as scratch:
        representatives = scratch.table(
            "distinct", select_representatives(vectors, "vector")
        )
        assignments = scratch.table(
            "placed", assign_cells(representatives, threshold, cell_rows)
        )
        link_stats = map_tiles(
            _tiles(assignments, scratch, block_rows),
            ["cell", "host_block", "guest_block"],
            partial(_join_tile, threshold),
            TALLY_SCHEMA,
        )
        groups = assign_link_groups(vectors, representatives, "vector", link_stats)
    return groups.selectExpr(
        "id AS vec_id", "n_links", "group AS component_id", "id = group AS kept"
    )


def assign_cells(vectors: DataFrame, threshold: float, cell_rows: int) -> DataFrame:
    """Add each ``(id, vector)`` row's ``home`` cell and the cells it is replicated to (``visits``).

    A cell's id is the index of its pivot. Vectors of a dimension that has no pivot share a fallback
    cell, whose id is the negated dimension.
    """
    n_vectors, max_dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    n_pivots = min(
        math.ceil(n_vectors / cell_rows),
        MAX_PIVOTS,
        MAX_PIVOT_COMPONENTS // (max_dim or 1),
    )
    # Pre-filter so each partition need not send its own top rows; oversample to satisfy the limit.
    fraction = min(1.0, (2 * n_pivots + 50) / max(n_vectors, 1))
    sample = vectors.filter(F.abs(xxhash64("id") / 2.0**63) <= fraction).orderBy(
        xxhash64("id")
    )
    pivots_by_dim = defaultdict(list)
    for cell_id, pivot in enumerate(
        sample.select("vector").limit(n_pivots).toArrow()["vector"]
    ):
        pivots_by_dim[len(pivot)].append((cell_id, pivot.values.to_numpy()))
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(dict(pivots_by_dim))
    radius = math.sqrt(2 - 2 * threshold) + _DISTANCE_TOLERANCE

    def assign_batches(batches: Batches) -> Batches:
        cells_by_dim = {
            dim: _VoronoiCells(pivots, radius)
            for dim, pivots in broadcast_pivots.value.items()
        }
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                dim_batch = batch.filter(dims == dim)
                cells = cells_by_dim.get(dim) or _VoronoiCells(
                    [(-dim, np.ones(dim))], radius
                )
                for start in range(0, len(dim_batch), _ROWS_PER_BATCH):
                    yield cells.place(dim_batch.slice(start, _ROWS_PER_BATCH))

    return map_batches(
        vectors,
        assign_batches,
        f"{vectors.schema.toDDL()}, home int, visits array<int>",
    )


class _VoronoiCells:
    """The Voronoi cells defined by pivots of the same dimension."""

    def __init__(self, pivots: list[tuple[int, np.ndarray]], radius: float):
        cell_ids, points = zip(*pivots)
        self._numbers = np.array(cell_ids, np.int32)
        self._pivots = _normalize_rows(_rescale_rows(np.array(points, np.float64)))
        self._gaps = _pairwise_distances(self._pivots, self._pivots)
        self._radius = radius

    def place(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        distances = _pairwise_distances(
            _normalize_rows(_to_scaled_matrix(batch)), self._pivots
        )
        home = distances.argmin(axis=1)
        min_distance = distances.min(axis=1, keepdims=True)
        # By the triangle inequality, a neighbour's pivot is at most twice the radius farther away
        # than the vector's own. Their bisecting hyperplane must also lie within the radius.
        is_candidate = distances - min_distance <= 2 * self._radius
        scaled_plane_distance = distances**2 - min_distance**2 - _DISTANCE_TOLERANCE
        is_candidate &= scaled_plane_distance <= 2 * self._radius * self._gaps[home]
        # Replicate in one direction per cell pair, so each cell receives from about half the rest.
        source = home[:, None]
        target = np.arange(len(self._numbers))
        replica_mask = (
            is_candidate
            & (source != target)
            & ((source < target) == ((source + target) % 2 == 0))
        )
        replica_cells = self._numbers[replica_mask.nonzero()[1]]
        batch = batch.append_column("home", pa.array(self._numbers[home]))
        return batch.append_column(
            "visits",
            pa.ListArray.from_arrays(
                lengths_to_offsets(replica_mask.sum(axis=1)), replica_cells
            ),
        )


def _valid_vector_or_null(df: DataFrame) -> Column:
    """Return the embedding if it is finite and non-zero, otherwise null.

    Float arrays are not widened to double, which halves the shuffle size.
    """
    data_type = df.schema["embedding"].dataType
    is_float = isinstance(data_type, ArrayType) and data_type.elementType == FloatType()
    vector = col("embedding").cast("array<float>" if is_float else "array<double>")
    all_finite = forall(vector, lambda x: coalesce(is_finite(x), lit(False)))
    return when(all_finite & exists(vector, lambda x: x != 0), vector)


def _tiles(assignments: DataFrame, scratch: Scratch, block_rows: int) -> DataFrame:
    """Build the join tiles by pairing every host block of a cell with every guest block.

    The host side holds the cell's own vectors. The guest side holds those same vectors plus the
    replicas from other cells.
    """
    memberships = assignments.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    is_home_cell = col("cell") == col("home")
    block_counts = memberships.groupBy("cell").agg(
        ceil(count_if(is_home_cell) / block_rows).alias("host_blocks"),
        ceil(count("*") / block_rows).alias("guest_blocks"),
    )
    cells = scratch.table("cells", block_counts.filter("host_blocks > 0"))

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup_join(df.drop("visits"), cells, ["cell"]).select(
            "cell",
            pmod(xxhash64("id"), col(f"{side}_blocks")).alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
            lit(side == "host").alias("is_host"),
            is_home_cell.alias("at_home"),
            "id",
            "copies",
            "vector",
        )

    host_df = replicate_to_tiles(
        assignments.withColumn("cell", col("home")), "host", "guest"
    )
    return host_df.unionByName(replicate_to_tiles(memberships, "guest", "host"))


def _join_tile(threshold: float, tile: pa.Table) -> pa.Table:
    ids, is_host, is_home_cell = (
        tile[name].to_numpy() for name in ("id", "is_host", "at_home")
    )
    points = _to_scaled_matrix(tile)
    accumulator = LinkAccumulator(tile)
    host_idx = np.flatnonzero(is_host)
    guest_idx = np.flatnonzero(~is_host)
    host_unit_vectors = _normalize_rows(points[host_idx]).T
    for start in range(0, len(guest_idx), _ROWS_PER_BATCH):
        batch_idx = guest_idx[start : start + _ROWS_PER_BATCH]
        cosines = (_normalize_rows(points[batch_idx]) @ host_unit_vectors).ravel()
        candidates = np.flatnonzero(cosines >= threshold - _COSINE_TOLERANCE)
        left = batch_idx[candidates // len(host_idx)]
        right = host_idx[candidates % len(host_idx)]
        cosines = cosines[candidates]
        # Matrix product rounding depends on the tile, so recompute borderline pairs individually.
        for pair in np.flatnonzero(cosines < threshold + _COSINE_TOLERANCE):
            cosines[pair] = _cosine_similarity(points[left[pair]], points[right[pair]])
        is_linked = (cosines >= threshold) & (
            ~is_home_cell[left] | (ids[left] < ids[right])
        )
        accumulator.add(left[is_linked], right[is_linked])
    return pa.Table.from_batches([accumulator.rows()])


def _to_scaled_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return _rescale_rows(
        unpack_list_array(batch["vector"])[0].astype(np.float64).reshape(len(batch), -1)
    )


def _rescale_rows(points: np.ndarray) -> np.ndarray:
    """Scale rows losslessly by powers of two so that squaring neither overflows nor underflows."""
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _normalize_rows(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _pairwise_distances(
    unit_vectors: np.ndarray, other_unit_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (unit_vectors @ other_unit_vectors.T), 0))


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> float:
    return math.fsum(a * b) / math.sqrt(math.fsum(a * a) * math.fsum(b * b))
