"""Approximate betweenness centrality by sampling shortest paths.

The sample size depends on the error tolerance rather than the size of the graph. See Riondato and
Kornaropoulos, "Fast Approximation of Betweenness Centrality through Sampling", WSDM 2014.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    xxhash64,
)

from linkloom.functions.numeric import or_zero, uniform
from linkloom.operators.paths import PathSearch, inner_nodes
from linkloom.plans.ordering import running_totals
from linkloom.plans.scratch import leaves_only_its_result, materialize
from linkloom.validation import require_fraction

# If the sample needs more pairs per source than this, a source reaches only a few dozen nodes on
# average, and a full traversal from every source is cheaper.
_MAX_PAIRS_PER_SOURCE = 32
# Safety factor applied to the estimated sample size when a sample turns out to be too small.
_SAMPLE_MARGIN = 1.25


@leaves_only_its_result
def betweenness(
    edges: DataFrame,
    nodes: DataFrame,
    absolute_error: float = 0.01,
    relative_error: float = 0.15,
    failure_chance: float = 1e-5,
    seed: int = 0,
) -> DataFrame:
    """Estimate normalized betweenness centrality as ``(id, score)``.

    A node's score is the fraction of shortest paths that pass through it, averaged over all pairs
    of other nodes. Paths are directed and unweighted, and every edge endpoint must be in ``nodes``.
    A node on no shortest path scores exactly 0. For any other node, Bernstein's inequality bounds
    by ``failure_chance`` the probability that the error exceeds ``absolute_error`` plus
    ``relative_error`` times the exact score.

    The sample also grows until its empirical variance puts the sum of all scores within
    ``relative_error``, which matters when few pairs are connected. The result depends on ``seed``,
    but not on row order or partitioning.
    """
    require_fraction(
        absolute_error=absolute_error,
        relative_error=relative_error,
        failure_chance=failure_chance,
    )
    node_count = nodes.count()
    confidence_term = math.log(2 / failure_chance)
    sample_size = confidence_term * (1 / (2 * relative_error) + 2 / 3) / absolute_error
    with PathSearch(edges, math.ceil(sample_size)) as graph:
        endpoints = _PathEndpoints(graph.degrees, seed)
        if node_count < 3 or not endpoints.passable:
            return nodes.select("id", lit(0.0).alias("score"))
        pair_count = (node_count - 1) * (node_count - 2)
        # Each sample is weighted by this ratio, so the bound scales the sample size by it too.
        sample_size = math.ceil(
            sample_size * endpoints.sources * endpoints.targets / pair_count
        )
        path_counts = _estimate_path_counts(
            graph, endpoints, sample_size, 2 * confidence_term / relative_error**2
        )
    score = or_zero("passes") / float(pair_count)
    return (
        nodes.select("id")
        .join(path_counts, "id", "left")
        .select("id", score.alias("score"))
    )


class _PathEndpoints:
    """Candidate source and target nodes for paths, indexed for random sampling."""

    def __init__(self, degrees: DataFrame, seed: int):
        is_source = col("outs") > 0
        is_target = col("ins") > 0
        indicators = {
            "src_number": is_source.cast("int"),
            "dst_number": is_target.cast("int"),
        }
        indexed = materialize(running_totals(degrees, ["id"], indicators))
        self._sources = indexed.filter(is_source).selectExpr("id AS src", "src_number")
        self._targets = indexed.filter(is_target).selectExpr("id AS dst", "dst_number")
        self._luck = xxhash64(lit(seed), "search").alias("luck")
        counts = degrees.agg(
            *map(count_if, [is_source, is_target, is_source & is_target])
        ).first()
        self.sources, self.targets, self.passable = counts

    def pairs(self, start: int, stop: int) -> DataFrame:
        """Sample a source and a target independently for each search id in ``[start, stop)``."""
        searches = self._sources.sparkSession.range(start, stop).toDF("search")
        sampled = searches.select("search", self._luck).select(
            "*",
            (floor(uniform(1, "luck") * self.sources) + 1).alias("src_number"),
            (floor(uniform(2, "luck") * self.targets) + 1).alias("dst_number"),
        )
        sampled = sampled.join(self._sources, "src_number").join(
            self._targets, "dst_number"
        )
        return materialize(sampled.select("search", "luck", "src", "dst"))

    def every_source(self, searches_per_source: int) -> DataFrame:
        """Generate ``searches_per_source`` searches from every source node."""
        first_id = col("src_number") * searches_per_source
        search_id = explode(
            sequence(first_id, first_id + searches_per_source - 1)
        ).alias("search")
        return self._sources.select("src", search_id).select(
            "search", self._luck, "src"
        )


def _estimate_path_counts(
    graph: PathSearch,
    endpoints: _PathEndpoints,
    sample_size: int,
    min_effective_size: float,
) -> DataFrame:
    """Estimate how many pairs have their shortest path through each node, as ``(id, passes)``.

    The sample grows until it estimates the total path length as precisely as
    ``min_effective_size`` paths of equal length would.
    """
    sampled_count = 0
    target_count = sample_size
    paths = None
    while (
        not sampled_count or target_count <= _MAX_PAIRS_PER_SOURCE * endpoints.sources
    ):
        new_paths = graph.between(endpoints.pairs(sampled_count, target_count)).select(
            inner_nodes("route").alias("via")
        )
        paths = paths.union(new_paths) if sampled_count else new_paths
        sampled_count = target_count
        total_length, sum_of_squares = paths.selectExpr(
            "sum(size(via))", "sum(pow(size(via), 2))"
        ).first()
        effective_size = total_length**2 / sum_of_squares if total_length else 1
        if effective_size >= min_effective_size:
            scaled_count = count("*") * (
                endpoints.sources * endpoints.targets / sampled_count
            )
            intermediate_nodes = paths.select(explode("via").alias("id"))
            return intermediate_nodes.groupBy("id").agg(scaled_count.alias("passes"))
        target_count = math.ceil(
            sampled_count * _SAMPLE_MARGIN * min_effective_size / effective_size
        )
    searches_per_source = math.ceil(sample_size / endpoints.sources)
    return graph.passes_from(endpoints.every_source(searches_per_source)).withColumn(
        "passes", col("passes") / searches_per_source
    )
