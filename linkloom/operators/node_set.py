"""Validate edge endpoints against the node table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, struct

from linkloom.plans.scratch import materialize
from linkloom.plans.sizing import fits_broadcast
from linkloom.plans.skew import lookup_join


class NodeSet:
    """A bitmap of node ids, packed into 64-bit words with one bit per id.

    Ids are usually dense, so the bitmap can be broadcast even when the node table is far too large
    to be, which avoids two shuffles of the edges. Larger bitmaps are joined like any other table.
    """

    def __init__(self, nodes: DataFrame):
        bitmap_words = nodes.groupBy(shiftright("id", 6).alias("_word")).agg(
            expr("bit_or(shiftleft(1L, int(id & 63))) AS _bits")
        )
        # Spark cannot estimate how much smaller the bitmap is until it is materialized.
        self._words = (
            bitmap_words if fits_broadcast(bitmap_words) else materialize(bitmap_words)
        )

    def mark(
        self, edges: DataFrame, endpoints: Sequence[str] = ("src", "dst")
    ) -> DataFrame:
        """Add a ``joins_nodes`` column that is true when all ``endpoints`` are known nodes."""
        flagged_edges = edges.withColumn("joins_nodes", lit(True))
        for endpoint in endpoints:
            word_index = shiftright(endpoint, 6).alias("_word")
            keyed_edges = flagged_edges.select("*", word_index)
            is_node = expr(f"getbit(_bits, int({endpoint} & 63)) <=> 1")
            flagged_edges = (
                lookup_join(
                    keyed_edges,
                    self._words,
                    ["_word"],
                    "left",
                    skewed_like=edges.select(word_index),
                )
                .withColumn("joins_nodes", col("joins_nodes") & is_node)
                .drop("_word", "_bits")
            )
        return flagged_edges

    def keep(
        self, edges: DataFrame, endpoints: Sequence[str] = ("src", "dst")
    ) -> DataFrame:
        """Return the rows whose ``endpoints`` are all known nodes."""
        return self.mark(edges, endpoints).filter("joins_nodes").drop("joins_nodes")

    def require(self, edges: DataFrame) -> None:
        """Raise ``ValueError`` if any edge has an endpoint that is not a known node."""
        unmatched_edges = self.mark(edges.select("src", "dst")).filter(
            "NOT joins_nodes"
        )
        count, example = unmatched_edges.agg(
            F.count("*"), F.min(struct("src", "dst"))
        ).first()
        if count:
            raise ValueError(
                f"{count} edges have an end that is no node, such as {tuple(example)}"
            )
