"""Block-partitioned matrices and vectors.

A block matrix is a table of tiles ``(block_row, block_col, cells)``, whose cells are structs
``(local_row, local_col, weight)``. A block vector is a table ``(block_id, vals)`` of dense arrays.
The length of every array built here is bounded by the block size or its square.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
)

from linkloom.functions.numeric import finite_or_zero, floor_div, is_finite
from linkloom.plans.scratch import materialize
from linkloom.plans.skew import lookup_join
from linkloom.validation import require_at_least_one

_BLOCK_KEYS = ("block_row", "block_col")
_CELL_KEYS = ("local_row", "local_col")


@dataclass(frozen=True)
class Blocking:
    """Block matrix and vector operations for a fixed block size.

    Id ``size * block + slot`` is stored at offset ``slot`` of ``block``.
    """

    size: int

    def __post_init__(self):
        require_at_least_one(block_size=self.size)

    def locate(self, matrix: DataFrame) -> DataFrame:
        """Map each edge to a cell ``(block_row, block_col, local_row, local_col, weight)``."""
        return matrix.select(
            floor_div("src", self.size).alias("block_row"),
            floor_div("dst", self.size).alias("block_col"),
            self._slot("src").alias("local_row"),
            self._slot("dst").alias("local_col"),
            "weight",
        )

    def tile(self, matrix: DataFrame) -> DataFrame:
        """Return the non-empty tiles of a matrix, with their cells sorted by row and column."""
        return _pack_cells(self.locate(matrix))

    def cells(self, tiles: DataFrame) -> DataFrame:
        """Explode tiles to one row per cell, dropping out-of-bounds and non-finite cells."""
        in_bounds = [col(offset).between(0, self.size - 1) for offset in _CELL_KEYS]
        return (
            tiles.select("*", inline("cells"))
            .drop("cells")
            .filter(in_bounds[0] & in_bounds[1] & is_finite("weight"))
        )

    def untile(self, tiles: DataFrame) -> DataFrame:
        """Convert a block matrix to edges, summing duplicate cells."""
        return self.edges_of(self._summed_cells(tiles))

    def edges_of(self, cells: DataFrame) -> DataFrame:
        """Convert cells to edges (the inverse of ``locate``), dropping those whose ids overflow."""
        return cells.select(
            self._id("block_row", "local_row").alias("src"),
            self._id("block_col", "local_col").alias("dst"),
            "weight",
        ).dropna(subset=["src", "dst"])

    def tidy(self, tiles: DataFrame) -> DataFrame:
        """Sum duplicate cells, and drop invalid cells and empty tiles."""
        return _pack_cells(self._summed_cells(tiles))

    def overwrite(self, tiles: DataFrame, matrix: DataFrame) -> DataFrame:
        """Upsert a matrix's edges into ``tiles``, unpacking only the affected tiles.

        The tiles must already be in the form that ``tidy`` returns.
        """
        updates = materialize(self.locate(matrix))
        affected_keys = updates.select(*_BLOCK_KEYS).distinct()
        existing_cells = self.cells(
            tiles.join(affected_keys, list(_BLOCK_KEYS), "left_semi")
        )
        unchanged_cells = existing_cells.join(
            updates, [*_BLOCK_KEYS, *_CELL_KEYS], "left_anti"
        )
        unchanged_tiles = tiles.join(affected_keys, list(_BLOCK_KEYS), "left_anti")
        return unchanged_tiles.unionByName(
            _pack_cells(unchanged_cells.unionByName(updates))
        )

    def fold(self, vector: DataFrame) -> DataFrame:
        """Pack a vector into full blocks, 0 where it stores nothing. Empty blocks are left out."""
        block_id = floor_div("id", self.size).alias("block_id")
        return self._fill(
            vector.select(block_id, self._slot("id").alias("slot"), "value")
        )

    def slots(self, blocks: DataFrame) -> DataFrame:
        """Explode blocks to ``(block_id, slot, value)``, replacing non-finite values with 0."""
        positions = posexplode(F.slice("vals", 1, self.size)).alias("slot", "value")
        return blocks.select("block_id", positions).withColumn(
            "value", finite_or_zero("value")
        )

    def unfold(self, blocks: DataFrame) -> DataFrame:
        """Unpack a block vector to ``(id, value)``. Use ``vector.densify`` to drop the padding."""
        entries = self.slots(blocks).select(
            self._id("block_id", "slot").alias("id"), "value"
        )
        return entries.dropna(subset="id")

    def with_values(
        self, df: DataFrame, blocks: DataFrame, output_col: str
    ) -> DataFrame:
        """Add a column with the block vector's value at each ``id``, or 0 if missing or non-finite.

        Rows are joined to whole blocks, so the vector is never exploded.
        """
        keyed = df.withColumn("_block", floor_div("id", self.size))
        joined = lookup_join(
            keyed, blocks.selectExpr("block_id AS _block", "vals"), ["_block"], "left"
        )
        value = finite_or_zero(get("vals", self._slot("id")))
        return joined.select(*df.columns, value.alias(output_col))

    def multiply(self, tiles: DataFrame, blocks: DataFrame) -> DataFrame:
        """Multiply a block matrix by a block vector, returning a block vector.

        Whole tiles are joined to their vector block, so individual cells are never shuffled.
        """
        vector_blocks = blocks.select(col("block_id").alias("block_col"), "vals")
        product = col("weight") * finite_or_zero(get("vals", "local_col"))
        return self._fill(
            self.cells(lookup_join(tiles, vector_blocks, ["block_col"], "left"))
            .groupBy(col("block_row").alias("block_id"), col("local_row").alias("slot"))
            .agg(F.sum(product).alias("value"))
        )

    def transposed_transitions(self, tiles: DataFrame) -> DataFrame:
        """Normalize each row by its L1 norm and transpose, dropping rows whose norm is 0.

        Passing the result to ``multiply`` advances a rank vector by one random-walk step.
        """
        cells = materialize(self._summed_cells(tiles))
        row_keys = ["block_row", "local_row"]
        row_norms = (
            cells.groupBy(row_keys)
            .agg(F.sum(F.abs("weight")).alias("total"))
            .filter("total > 0")
        )
        return _pack_cells(
            lookup_join(cells, row_norms, row_keys).select(
                col("block_col").alias("block_row"),
                col("block_row").alias("block_col"),
                col("local_col").alias("local_row"),
                col("local_row").alias("local_col"),
                (col("weight") / col("total")).alias("weight"),
            )
        )

    def _summed_cells(self, tiles: DataFrame) -> DataFrame:
        # Shuffling whole tiles moves less data than shuffling cells with their four-column key.
        cells = self.cells(tiles.repartition(*_BLOCK_KEYS))
        return cells.groupBy(*_BLOCK_KEYS, *_CELL_KEYS).agg(
            F.sum("weight").alias("weight")
        )

    def _fill(self, entries: DataFrame) -> DataFrame:
        """Build dense blocks from ``(block_id, slot, value)``, in time linear in the block size."""

        def prepend_zeros(entry: Column, index: Column) -> Column:
            previous_slot = coalesce(get("entries", index - 1)["slot"], lit(-1))
            zeros = array_repeat(lit(0.0), entry["slot"] - previous_slot - 1)
            return concat(zeros, array(entry["value"]))

        padding = array_repeat(
            lit(0.0), self.size - 1 - element_at("entries", -1)["slot"]
        )
        vals = concat(flatten(transform("entries", prepend_zeros)), padding)
        return (
            entries.groupBy("block_id")
            .agg(sort_array(collect_list(struct("slot", "value"))).alias("entries"))
            .select("block_id", vals.alias("vals"))
        )

    def _slot(self, id_col: str) -> Column:
        return pmod(id_col, lit(self.size)).cast("int")

    def _id(self, block_col: str, slot_col: str) -> Column:
        """Return the id for a block and slot, or null if it overflows the 64-bit range."""
        # Offset negative blocks from their upper boundary, which cannot overflow.
        shift = (col(block_col) < 0).cast("int")
        base_id = try_multiply(col(block_col) + shift, lit(self.size))
        return try_add(base_id, col(slot_col) - shift * self.size)


def _pack_cells(cells: DataFrame) -> DataFrame:
    sorted_cells = sort_array(collect_list(struct(*_CELL_KEYS, "weight")))
    return cells.groupBy(*_BLOCK_KEYS).agg(sorted_cells.alias("cells"))
