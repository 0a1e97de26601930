"""Shortcut edges that let messages cross long, narrow regions of a graph in a few steps.

Low-degree nodes are contracted in rounds, never two neighbours at once, and each two-hop path
through a contracted node becomes an edge annotated with its length (Geisberger et al., "Contraction
Hierarchies", WEA 2008). Each round contracts a fixed fraction of any chain, ladder or tree,
regardless of node ids. After r rounds, every path among these nodes has an equivalent of the same
length that uses at most 2 r edges.

Shortcuts represent real paths, so they affect convergence speed but never the result. Densely
connected nodes, which would produce too many shortcuts, can therefore safely be skipped.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, least, struct

from linkloom.functions.numeric import uniform
from linkloom.plans.loop import LinkLoop, CachedEdges
from linkloom.plans.skew import lookup_join

# Skip nodes above these limits on degree (hubs) and on two-hop paths (in-degree * out-degree).
_HUB_DEGREE, _MOST_WAYS = 256, 64
# Stop contracting at this many remaining edges: regular steps cross them as fast as more rounds.
_MAX_CONTRACTION_DEGREE = 8
# On cycles the longest walk can double every round, so it resets to the shortest at this length.
_MAX_WALK_LENGTH = 2**40

_TWO_HOP_PATHS_SQL = f"""flatten(transform(filter(around, a -> a.dst = node), a ->
    transform(filter(around, b -> b.src = node AND b.dst != a.src), b -> named_struct(
        'src', a.src, 'dst', b.dst, 'shortest', a.shortest + b.shortest,
        'longest', IF(a.longest + b.longest < {_MAX_WALK_LENGTH}, a.longest + b.longest,
                      a.shortest + b.shortest)))))"""


class ShortcutLoop(LinkLoop):
    """A loop that can add shortcut edges if its graph turns out to be deep.

    Each shortcut records the ``shortest`` and ``longest`` hop count of the walks it represents.
    """

    def __init__(self, edges: DataFrame, state_rows: int = 0):
        super().__init__(edges, state_rows)
        self.rounds = 0
        self._shortcuts: DataFrame | None = None
        self._shortcut_links: dict[bool, CachedEdges] = {}

    def shortcuts(self, backward: bool = False) -> CachedEdges | None:
        """Return the cached shortcuts, reversed if ``backward``, or None if not yet computed."""
        if self._shortcuts is not None and backward not in self._shortcut_links:
            endpoints = ("dst", "src") if backward else ("src", "dst")
            shortcut_count = self._shortcuts.count()
            self._shortcut_links[backward] = CachedEdges(
                self, self._shortcuts, shortcut_count, *endpoints
            )
        return self._shortcut_links.get(backward)

    def add_shortcuts(self) -> None:
        """Compute the shortcuts, unless they have already been computed."""
        if self.rounds:
            return
        edges = self.edges.filter("src != dst").selectExpr(
            "src", "dst", "1L shortest", "1L longest"
        )
        hubs = (
            _degrees(edges).filter(col("ins") + col("outs") > _HUB_DEGREE).select("id")
        )
        hubs = self._inputs.table("hubs", hubs)
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges,
                hubs.toDF(endpoint),
                [endpoint],
                "left_anti",
                skewed_like=self.edges,
            )
        edges = self._inputs.table("shortcuts", edges)
        shortcut_dfs = []
        while True:
            self.rounds += 1
            edges, totals = self.save_and_total(
                _contract_nodes(edges, seed=self.rounds),
                [count("*").alias("left")],
                str(self.rounds),
            )
            shortcut_dfs.append(edges.filter("is_new").drop("is_new"))
            if totals["left"] <= _MAX_CONTRACTION_DEGREE:
                break
        self._shortcuts = self._inputs.table(
            "shortcuts", reduce(DataFrame.union, shortcut_dfs)
        )
        for round_number in range(1, self.rounds + 1):
            self.release(str(round_number))


def _degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "inline(array((src AS id, 0 AS ins), (dst AS id, 1 AS ins)))"
    )
    return endpoints.groupBy("id").agg(
        F.sum("ins").alias("ins"), F.sum(1 - col("ins")).alias("outs")
    )


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Contract each node with fewer two-hop paths than its neighbours, breaking ties randomly.

    Nodes with no two-hop paths, or more than ``_MOST_WAYS``, are dropped along with their edges.
    """
    path_count = col("ins") * col("outs")
    rank = struct(
        path_count,
        uniform(seed, "id"),
        "id",
        (col("ins") + col("outs")).alias("degree"),
    )
    candidates = _degrees(edges).filter(path_count.between(1, _MOST_WAYS))
    for endpoint in ("src", "dst"):
        edges = edges.join(
            candidates.select(
                col("id").alias(endpoint), rank.alias(f"{endpoint}_rank")
            ),
            endpoint,
        )
    min_rank = least("src_rank", "dst_rank")
    return (
        edges.groupBy(min_rank["id"].alias("node"))
        .agg(
            collect_list(struct("src", "dst", "shortest", "longest")).alias("around"),
            (count("*") == F.max(min_rank["degree"])).alias("is_new"),
        )
        .selectExpr(f"inline(IF(is_new, {_TWO_HOP_PATHS_SQL}, around))", "is_new")
        .groupBy("src", "dst")
        .agg(
            *map(
                expr,
                [
                    "min(shortest) shortest",
                    "max(longest) longest",
                    "any(is_new) is_new",
                ],
            )
        )
    )
