"""PageRank queries on the crawl's graph: individual stages, full runs, resumes and refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.functions.numeric import floor_div
from linkloom.jobs import ranking as jobs
from linkloom.operators import matrix, vector
from linkloom.operators import pagerank as power
from linkloom.operators.changes import apply_link_states, latest_states, to_link_states
from linkloom.operators.edges import filter_edges_by_nodes
from linkloom.operators.pagerank import RankSettings
from linkloom.plans.scratch import materialize
from linkloom.queries import sql
from linkloom.queries.crawl import (
    BLOCKS,
    COARSE_RANK_SETTINGS,
    REPORT_STEPS,
    Crawl,
    output_folder,
)
from linkloom.sources.published import publish

_COARSE_RUN_STEPS = f"""{sql.GRAPH},
{sql.build_pagerank_ctes("ranks", "graph", 80)}, {sql.build_convergence_ctes("ranks", 80, 1e-4, 10)}"""

_DANGLING_READING_SHARE = f"""{sql.GRAPH}, {sql.READING_TIME},
mass AS (
    SELECT coalesce(sum(rank) FILTER (out_weight = 0), 0) AS dangling_mass
    FROM reading_share JOIN out_weights USING (id))"""


def pagerank(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run exactly 100 PageRank iterations and publish the ranks."""
    crawl = Crawl(spark, folder)
    path = f"{output_folder(spark, output)}/ranks"
    settings = RankSettings.fixed(100)
    return jobs.rank_to_table(
        crawl.graph, crawl.sited_nodes, path, settings, together="site_id"
    )


PAGERANK_SQL = f"""WITH RECURSIVE {sql.GRAPH}, {sql.build_pagerank_ctes("ranks", "graph", 100)}
SELECT id, rank FROM ranks"""


def pagerank_converge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranks, iteration count and convergence flag under the default stopping rule."""
    crawl = Crawl(spark, folder)
    result = power.pagerank(crawl.graph, crawl.nodes)
    return result.ranks.withColumns(
        {"iterations": lit(result.iterations), "converged": lit(result.converged)}
    )


PAGERANK_CONVERGE_SQL = f"""WITH RECURSIVE {sql.GRAPH},
{sql.build_pagerank_ctes("ranks", "graph", 100)}, {sql.build_convergence_ctes("ranks", 100, 1e-6, 3)}
SELECT id, rank, k AS iterations, converged FROM ranks_steps JOIN stop ON k = last_step"""


def pagerank_trace(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the residual, dangling mass and rank sum for each iteration of a run."""
    crawl = Crawl(spark, folder)
    trace = power.pagerank(crawl.graph, crawl.nodes, COARSE_RANK_SETTINGS).trace()
    return publish(trace, f"{output_folder(spark, output)}/trace")


PAGERANK_TRACE_SQL = f"""WITH RECURSIVE {_COARSE_RUN_STEPS}
SELECT * FROM trace WHERE iteration <= (SELECT last_step FROM stop)"""


def pagerank_snapshots(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a snapshot of all ranks at every convergence check of a run."""
    crawl = Crawl(spark, folder)
    path = f"{output_folder(spark, output)}/snapshots"
    return jobs.rank_with_snapshots(
        crawl.graph, crawl.nodes, path, COARSE_RANK_SETTINGS
    )


PAGERANK_SNAPSHOTS_SQL = f"""WITH RECURSIVE {_COARSE_RUN_STEPS}
SELECT k AS iteration, id, rank FROM ranks_steps
WHERE k % 10 = 0 AND k BETWEEN 1 AND (SELECT last_step FROM stop)"""


def pagerank_resume(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stop a 12-iteration run after iteration 7, then resume it from the last checkpoint."""
    path = f"{output_folder(spark, output)}/state"
    settings = RankSettings.fixed(12)
    first_crawl = Crawl(spark, folder)
    second_crawl = Crawl(spark, folder)
    jobs.rank_with_checkpoints(
        first_crawl.graph, first_crawl.nodes, path, settings, stop_after=7
    )
    resumed_run = jobs.rank_with_checkpoints(
        second_crawl.graph, second_crawl.nodes, path, settings
    )
    return resumed_run.ranks.withColumn("resumed_from", lit(resumed_run.resumed_from))


PAGERANK_RESUME_SQL = f"""WITH RECURSIVE {sql.GRAPH}, {sql.build_pagerank_ctes("ranks", "graph", 12)}
SELECT id, rank, 6 AS resumed_from FROM ranks"""


def pagerank_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the graph's ranks, apply the change feed and warm-start a new run from those ranks."""
    crawl = Crawl(spark, folder)
    path = f"{output_folder(spark, output)}/ranks"
    graph = materialize(crawl.graph)
    settings = RankSettings.fixed(REPORT_STEPS)
    jobs.rank_to_table(graph, crawl.nodes, path, settings)
    link_states = latest_states(
        filter_edges_by_nodes(to_link_states(crawl.table("edge_changes")), crawl.nodes)
    )
    return jobs.refresh_ranks(
        apply_link_states(graph, link_states), crawl.nodes, path, settings
    )


PAGERANK_REFRESH_SQL = f"""WITH RECURSIVE {sql.CHANGED_GRAPH}, {sql.build_pagerank_ctes("old", "graph", 10)},
{sql.build_pagerank_ctes("new", "changed_graph", 10, "(SELECT id, rank FROM old)", start="rank")}
SELECT id, old.rank AS old_rank, new.rank FROM old JOIN new USING (id)"""


def pagerank_prepare(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the transition matrix and the initial state, and return the state."""
    crawl = Crawl(spark, folder)
    output = output_folder(spark, output)
    _, state = jobs.prepare_ranking(
        crawl.graph, crawl.nodes, f"{output}/transitions", f"{output}/state"
    )
    return state


PAGERANK_PREPARE_SQL = f"""WITH {sql.GRAPH}
SELECT id, out_weight, out_weight = 0 AS dangling, 1 / count(*) OVER () AS rank,
    avg((out_weight = 0)::INT) OVER () AS dangling_mass
FROM out_weights"""


def initial_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uniform initial rank vector."""
    return power.initial_ranks(Crawl(spark, folder).nodes)


INITIAL_RANKS_SQL = "SELECT id, 1 / count(*) OVER () AS rank FROM graph_nodes"


def dangling_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes with zero out-weight."""
    crawl = Crawl(spark, folder)
    return matrix.dangling_nodes(crawl.graph, crawl.nodes)


DANGLING_NODES_SQL = f"WITH {sql.GRAPH} SELECT id FROM out_weights WHERE out_weight = 0"


def dangling_mass(spark: SparkSession, folder: str) -> DataFrame:
    """The share of all reading time that is spent on dangling nodes."""
    crawl = Crawl(spark, folder)
    return power.dangling_mass(crawl.graph, _get_reading_time_distribution(crawl))


DANGLING_MASS_SQL = f"WITH {_DANGLING_READING_SHARE} SELECT dangling_mass FROM mass"


def teleport_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each node's teleport term for one iteration from the reading-time distribution."""
    crawl = Crawl(spark, folder)
    return power.teleport_vector(crawl.graph, _get_reading_time_distribution(crawl))


TELEPORT_VECTOR_SQL = f"""WITH {_DANGLING_READING_SHARE}
SELECT id, (SELECT 0.85e0 * dangling_mass + 0.15e0 FROM mass) / count(*) OVER () AS value
FROM graph_nodes"""


def pagerank_step(spark: SparkSession, folder: str) -> DataFrame:
    """Run one PageRank iteration from the reading-time distribution.

    The result includes the teleport term, residual and updated dangling mass.
    """
    crawl = Crawl(spark, folder)
    return power.single_step(crawl.graph, _get_reading_time_distribution(crawl))


PAGERANK_STEP_SQL = f"""WITH RECURSIVE {sql.GRAPH}, {sql.READING_TIME},
{sql.build_pagerank_ctes("ranks", "graph", 1, "reading_share", start="rank")}
SELECT id, old_rank, rank,
    (0.85e0 * sum(if(dangling, old_rank, 0)) OVER () + 0.15e0) / count(*) OVER () AS teleport,
    sum(abs(rank - old_rank)) OVER () AS residual,
    sum(if(dangling, rank, 0)) OVER () AS dangling_mass
FROM ranks"""


def pagerank_blocked(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run PageRank on the block matrix, write the ranks as a block vector and return them by node."""
    crawl = Crawl(spark, folder)
    path = f"{output_folder(spark, output)}/blocks"
    settings = RankSettings.fixed(REPORT_STEPS)
    blocks = jobs.rank_block_matrix(
        crawl.table("matrix_tiles"), crawl.nodes, BLOCKS, path, settings
    )
    ranks = vector.densify(BLOCKS.unfold(blocks), crawl.nodes, "rank")
    return ranks.select("id", floor_div("id", BLOCKS.size).alias("block_id"), "rank")


PAGERANK_BLOCKED_SQL = f"""WITH RECURSIVE {sql.CELLS},
tile_edges AS (
    SELECT 64 * block_row::HUGEINT + local_row AS src, 64 * block_col::HUGEINT + local_col AS dst,
        weight
    FROM cells WHERE {sql.VALID_ENDPOINTS_FILTER}),
{sql.build_pagerank_ctes("ranks", "tile_edges", 10)}
SELECT id, id >> 6 AS block_id, rank FROM ranks"""


def _get_reading_time_distribution(crawl: Crawl) -> DataFrame:
    return vector.to_distribution(crawl.reading_time, crawl.nodes).toDF("id", "rank")
