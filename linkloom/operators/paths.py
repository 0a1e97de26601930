"""Batched shortest-path search that samples uniformly among paths of equal length.

Each search keeps one row per visited node. Only frontier rows also have ``paths``, the relative
number of shortest paths, and ``route``, one sampled shortest path. A node inherits the route of one
parent with probability proportional to that parent's path count, so no backtracking pass is needed.

A search between two nodes is a bidirectional BFS that always expands the frontier with fewer edges
to traverse. It therefore stops at hubs instead of expanding them, and on a web graph it visits
roughly the square root of the number of edges. See Borassi and Natale, "KADABRA", ACM Journal of
Experimental Algorithmics 24, 2019.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    min_by,
    monotonically_increasing_id,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

from linkloom.functions.numeric import uniform
from linkloom.operators.edges import join_endpoints
from linkloom.plans import small_tasks
from linkloom.plans.loop import LinkLoop
from linkloom.plans.scratch import leaves_only_its_result, materialize
from linkloom.plans.skew import lookup_join

# Path counts are normalized by their frontier's maximum, then clamped to prevent underflow.
_MIN_PATH_COUNT = 1e-150


@leaves_only_its_result
def shortest_paths(edges: DataFrame, pairs: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``(src, dst, hops, route)`` for each distinct ``(src, dst)`` in ``pairs``.

    ``route`` lists the nodes of a path with the fewest edges, including both endpoints. ``route``
    and ``hops`` are null if no path exists. A node reaches itself in 0 hops. Path length is
    unbounded, and the job runs one iteration per hop of its longest search.
    """
    queries = materialize(pairs.select("src", "dst").distinct())
    queries = materialize(queries.withColumn("search", monotonically_increasing_id()))
    with PathSearch(edges, queries.count()) as graph:
        seeded_queries = queries.withColumn("luck", xxhash64(lit(seed), "src", "dst"))
        routes = graph.between(seeded_queries)
    route = when(col("src") == col("dst"), array("src")).otherwise(col("route"))
    return queries.join(routes, "search", "left").select(
        "src", "dst", (array_size(route) - 1).alias("hops"), route.alias("route")
    )


def inner_nodes(route_col: str) -> Column:
    """Return the nodes of a route, excluding its two endpoints."""
    return F.slice(route_col, 2, greatest(size(route_col) - 2, lit(0)))


class PathSearch(LinkLoop):
    """A graph partitioned for path searches. Weights, self-loops and duplicate edges are ignored.

    ``degrees`` holds ``(id, outs, ins)`` for nodes with at least one edge. Each search needs a
    unique ID, ``search``, and a random seed, ``luck``. The partition count is based on the expected
    number of state rows, which grows with ``num_searches`` and the size of the graph.
    """

    def __init__(self, edges: DataFrame, num_searches: int = 0):
        links = materialize(edges.filter("src != dst").select("src", "dst").distinct())
        endpoints = links.selectExpr(
            "inline(array((src AS id, 1 AS sends), (dst AS id, 0 AS sends)))"
        )
        self.degrees = materialize(
            endpoints.groupBy("id").agg(
                expr("sum(sends) AS outs"), expr("sum(1 - sends) AS ins")
            )
        )
        links_with_degrees = join_endpoints(links, self.degrees).select(
            "src", "dst", "src_ins", "dst_outs"
        )
        super().__init__(links_with_degrees, num_searches * math.isqrt(links.count()))
        self.limit_partitions(small_tasks.TASK_ROWS)

    def between(self, pairs: DataFrame) -> DataFrame:
        """Return ``(search, route)`` for each connected pair ``(search, luck, src, dst)``."""
        pairs = join_endpoints(pairs.filter("src != dst"), self.degrees)
        state = _initial_frontier(pairs, "src", forward=True).union(
            _initial_frontier(pairs, "dst", forward=False)
        )
        unfinished_count = count_if(~col("met")).alias("rows")
        while True:
            state, totals = self.save_and_total(state, [unfinished_count])
            if not totals["rows"]:
                break
            directions = _frontier_stats(state).filter(
                "NOT met AND fan_ahead > 0 AND fan_behind > 0"
            )
            directions = directions.withColumn(
                "turn", col("fan_ahead") <= col("fan_behind")
            )
            state = self._advance(state, directions).unionByName(state.filter("met"))
        sampled_route = min_by("route", _weighted_sample_key("id")).alias("route")
        routes = materialize(state.groupBy("search").agg(sampled_route))
        self.release_states()
        return routes

    def passes_from(self, sources: DataFrame) -> DataFrame:
        """Return ``(id, passes)``, the number of routes on which each node is an intermediate node.

        One route is sampled from each source ``(search, luck, src)`` to every reachable node.
        """
        sources = lookup_join(
            sources, self.degrees.toDF("src", "src_outs", "src_ins"), ["src"]
        )
        state = _initial_frontier(sources, "src", forward=True)
        pass_counts = None
        for hops in count():
            state, totals = self.save_and_total(
                state, [F.count("paths").alias("frontier")]
            )
            visits = state.select(
                explode(inner_nodes("route")).alias("id"), expr("1L passes")
            )
            visits = visits.union(pass_counts) if hops else visits
            pass_counts = self.save(
                visits.groupBy("id").agg(F.sum("passes").alias("passes")), "passes"
            )
            if not totals["frontier"]:
                break
            directions = (
                _frontier_stats(state)
                .filter("fan_ahead > 0")
                .withColumn("turn", lit(True))
            )
            state = self._advance(state, directions)
        pass_counts = materialize(pass_counts)
        self.release_states()
        return pass_counts

    def _advance(self, state: DataFrame, directions: DataFrame) -> DataFrame:
        """Expand each search by one hop: forward if its ``turn`` is true, otherwise backward.

        Searches missing from ``directions`` are dropped. Rows where the two frontiers intersect are
        flagged as ``met`` and hold a complete route. The two sides can only intersect at their
        frontiers, since otherwise they would have met in an earlier iteration.
        """
        directions = directions.selectExpr(
            "search", "turn", "IF(turn, most_ahead, most_behind) AS most"
        )
        active = lookup_join(state, self._inputs.table("turns", directions), ["search"])
        is_expanding = col("forward") == col("turn")
        senders = active.filter(is_expanding & (col("fan") > 0)).withColumn(
            "paths", greatest(col("paths") / col("most"), lit(_MIN_PATH_COUNT))
        )
        message_cols = [
            "search",
            "luck",
            "forward",
            "paths",
            "route",
            _weighted_sample_key("src", "dst").alias("race"),
        ]
        forward_messages = self.forward.send(senders.filter("forward"))
        backward_messages = self.backward.send(senders.filter("NOT forward"))
        messages = forward_messages.select(
            *message_cols, expr("dst AS id"), expr("dst_outs AS fan")
        ).union(backward_messages.select(*message_cols, "src", "src_ins"))
        candidates = messages.groupBy("search", "id").agg(
            F.sum("paths").alias("offered"),
            min_by(struct("luck", "forward", "fan", "route"), "race").alias("new"),
        )
        retained_cols = (
            when(~is_expanding, col(name)).alias(name)
            for name in ("fan", "paths", "route")
        )
        visited = active.select("search", "id", "luck", "forward", *retained_cols)

        is_new = col("forward").isNull()
        has_met = col("forward") != col("new.forward")
        path_count = when(is_new, col("offered")).when(
            has_met, col("offered") * col("paths")
        )
        route = (
            when(is_new, array_append("new.route", col("id")))
            .when(has_met & col("forward"), concat("route", reverse("new.route")))
            .when(has_met, concat("new.route", reverse("route")))
        )
        return visited.join(candidates, ["search", "id"], "full").select(
            "search",
            "id",
            coalesce("luck", "new.luck").alias("luck"),
            coalesce("forward", "new.forward").alias("forward"),
            when(is_new, col("new.fan")).otherwise(col("fan")).alias("fan"),
            path_count.otherwise(col("paths")).alias("paths"),
            route.otherwise(col("route")).alias("route"),
            coalesce(has_met, lit(False)).alias("met"),
        )


def _initial_frontier(searches: DataFrame, endpoint: str, forward: bool) -> DataFrame:
    """Build the initial frontier at one endpoint. ``fan`` is the degree in the search direction."""
    return searches.selectExpr(
        "search",
        f"bigint({endpoint}) AS id",
        "luck",
        f"{forward} AS forward",
        f"{endpoint}_{'outs' if forward else 'ins'} AS fan",
        "1D AS paths",
        f"array(bigint({endpoint})) AS route",
        "false AS met",
    )


def _frontier_stats(state: DataFrame) -> DataFrame:
    """Return the frontier's total fan-out and maximum path count per search and direction."""
    return (
        state.filter("paths IS NOT NULL")
        .groupBy("search")
        .agg(
            expr("any(met) AS met"),
            expr("sum(fan) FILTER (WHERE forward) AS fan_ahead"),
            expr("sum(fan) FILTER (WHERE NOT forward) AS fan_behind"),
            expr("max(paths) FILTER (WHERE forward) AS most_ahead"),
            expr("max(paths) FILTER (WHERE NOT forward) AS most_behind"),
        )
    )


def _weighted_sample_key(*keys: str) -> Column:
    """Return an exponential random key whose minimum samples a row in proportion to ``paths``."""
    return -log1p(-uniform(0, "luck", *keys)) / col("paths")
