"""PageRank jobs that publish their results."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from linkloom.jobs.ingest import checked_lines, ingest_edge_files
from linkloom.operators.blocks import Blocking
from linkloom.operators.edges import filter_edges_by_nodes
from linkloom.operators.history import get_observed_months, pagerank_at_month_ends
from linkloom.operators.lines import deduplicate_edge_lines, number_files
from linkloom.operators.matrix import divide_rows
from linkloom.operators.pagerank import (
    DAMPING,
    Ranking,
    RankSettings,
    count_nodes,
    initial_ranks,
    pagerank,
    with_out_weights,
)
from linkloom.operators.profile import compute_fingerprint
from linkloom.plans.scratch import Scratch, checkpoint_root
from linkloom.sources.files import Folder
from linkloom.sources.published import PublishedTable, publish
from linkloom.sources.rank_files import read_rank_text, write_rank_text
from linkloom.validation import require_at_least_one

_MONTHS_PER_BATCH = 12


@dataclass(frozen=True)
class ResumableRunResult:
    """Final state of a resumable run and the step it resumed from (0 for a fresh start)."""

    ranks: DataFrame
    step: int
    converged: bool
    resumed_from: int


def rank_edge_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    nodes: DataFrame | int,
    settings: RankSettings = RankSettings(),
    strict: bool = False,
) -> DataFrame:
    """Run PageRank on edge-list files, publish ``(id,rank)`` text files, and read them back.

    ``nodes`` is a node table, or N for ids 0 to N-1. ``checkpoint_path`` stores the ``edges`` and
    ``quarantine`` tables and a checkpoint at each convergence check. A rerun with the same graph
    and settings resumes from the latest checkpoint; any other run starts from scratch.
    """
    if isinstance(nodes, int):
        require_at_least_one(node_count=nodes)
        nodes = spark.range(nodes)
    nodes = nodes.select("id")
    count_nodes(nodes)
    checkpoint_root(spark, fallback=f"{checkpoint_path}/spark")
    edges_path = f"{checkpoint_path}/edges"
    quarantine_path = f"{checkpoint_path}/quarantine"
    edges = ingest_edge_files(
        spark, input_path, edges_path, quarantine_path, nodes, strict
    )
    state_path = f"{checkpoint_path}/run-{_run_fingerprint(edges, nodes, settings)}"
    run = rank_with_checkpoints(edges, nodes, state_path, settings)
    write_rank_text(
        run.ranks, output_path, iterations=run.step, converged=run.converged
    )
    return read_rank_text(spark, output_path)


def rank_lines(
    lines: DataFrame,
    node_count: int,
    damping: float = DAMPING,
    *,
    max_steps: int = RankSettings.max_steps,
    tolerance: float = RankSettings.tolerance,
    check_interval: int = RankSettings.check_interval,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute ``(id, rank)`` for nodes 0 to N-1 from ``(file_name, line_id, line_text)`` rows.

    Invalid lines and lines with an out-of-range id are dropped and published to
    ``quarantine_path``, if set. If ``strict``, any rejected line raises ``RejectedLinesError``.
    """
    settings = RankSettings(damping, max_steps, tolerance, check_interval)
    require_at_least_one(node_count=node_count)
    with checked_lines(lines, node_count, quarantine_path, strict) as valid_lines:
        nodes = lines.sparkSession.range(node_count)
        return pagerank(
            deduplicate_edge_lines(valid_lines, number_files(lines)), nodes, settings
        ).ranks


def rank_to_table(
    edges: DataFrame,
    nodes: DataFrame,
    path: str,
    settings: RankSettings = RankSettings(),
    together: str = "",
) -> DataFrame:
    """Run ``pagerank`` and publish the ranks with the iteration count and convergence status."""
    ranking = pagerank(edges, nodes, settings, together=together)
    return publish(
        ranking.ranks, path, iterations=ranking.iterations, converged=ranking.converged
    )


def rank_with_snapshots(
    edges: DataFrame,
    nodes: DataFrame,
    path: str,
    settings: RankSettings = RankSettings(),
) -> DataFrame:
    """Publish an ``(iteration, id, rank)`` snapshot at each convergence check and the final step.

    Each snapshot is written to separate files, so filtering on ``iteration`` skips the others.
    """
    table = PublishedTable(edges.sparkSession, path)
    parts: list[str] = []

    def append_snapshot(current: Ranking) -> None:
        snapshot = current.ranks.select(
            lit(current.iterations).alias("iteration"), "id", "rank"
        )
        table.publish(snapshot, keep=parts)
        parts[:] = table.manifest().parts

    ranking = pagerank(edges, nodes, settings, on_check=append_snapshot)
    if ranking.iterations % settings.check_interval:
        append_snapshot(ranking)
    return table.read()


def rank_with_checkpoints(
    edges: DataFrame,
    nodes: DataFrame,
    state_path: str,
    settings: RankSettings = RankSettings(),
    stop_after: int | None = None,
) -> ResumableRunResult:
    """Run PageRank from the latest checkpoint, saving a new one at each convergence check.

    ``stop_after`` stops the run at that step, e.g. to fit a time budget, without writing an extra
    checkpoint. A checkpoint with a different damping factor or node count raises ``ValueError``.
    """
    nodes = nodes.select("id")
    table = PublishedTable(edges.sparkSession, state_path)
    parameters = {"damping": settings.damping, "node_count": count_nodes(nodes)}
    if stop_after is not None:
        settings = replace(settings, max_steps=min(stop_after, settings.max_steps))

    start, steps_done = None, 0
    if manifest := table.manifest():
        if manifest.notes["parameters"] != parameters:
            raise ValueError(
                f"{state_path} was saved with {manifest.notes['parameters']}, not {parameters}"
            )
        start = table.read()
        steps_done = manifest.notes["step"]
        if steps_done > settings.max_steps:
            raise ValueError(
                f"{state_path} is at step {steps_done}, past {settings.max_steps}"
            )
        converged = manifest.notes["residual"] < settings.tolerance
        if converged or steps_done == settings.max_steps:
            return ResumableRunResult(start, steps_done, converged, steps_done)

    def save_checkpoint(current: Ranking) -> None:
        step = current.iterations
        residual = current.steps[-1].residual
        table.publish(
            current.ranks, step=step, residual=residual, parameters=parameters
        )
        table.discard_superseded()

    ranking = pagerank(
        edges,
        nodes,
        settings,
        start=start,
        steps_done=steps_done,
        on_check=save_checkpoint,
    )
    return ResumableRunResult(
        ranking.ranks, ranking.iterations, ranking.converged, steps_done
    )


def refresh_ranks(
    edges: DataFrame,
    nodes: DataFrame,
    path: str,
    settings: RankSettings = RankSettings(),
) -> DataFrame:
    """Rerank a changed graph, warm-started from published ranks; publish ``(id, old_rank, rank)``.

    Returns the existing ranks if they were already refreshed for the same graph and settings.
    """
    nodes = nodes.select("id")
    table = PublishedTable(edges.sparkSession, path)
    old_ranks = table.read()
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.table("edges", edges.select("src", "dst", "weight"))
        run_id = _run_fingerprint(edges, nodes, settings)
        if table.manifest().notes.get("refreshed_for") == run_id:
            return old_ranks
        nodes_with_old_rank = nodes.join(
            old_ranks.select("id", col("rank").alias("old_rank")), "id", "left"
        )
        ranking = pagerank(edges, nodes_with_old_rank, settings, start=old_ranks)
    return table.publish(ranking.ranks, refreshed_for=run_id)


def prepare_ranking(
    edges: DataFrame, nodes: DataFrame, transitions_path: str, state_path: str
) -> tuple[DataFrame, DataFrame]:
    """Publish and return the transition matrix and initial state for PageRank.

    The state schema is ``(id, out_weight, dangling, rank, dangling_mass)``. The two results can be
    passed to ``pagerank`` as ``edges`` and ``start``.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.table("edges", edges)
        state = scratch.table("state", with_out_weights(edges, nodes.select("id")))
        mass = state.agg(avg(col("dangling").cast("double"))).first()[0]
        state = publish(
            initial_ranks(state).withColumn("dangling_mass", lit(mass)), state_path
        )
        out_weights = state.select("id", col("out_weight").alias("value"))
        return publish(divide_rows(edges, out_weights), transitions_path), state


def rank_block_matrix(
    tiles: DataFrame,
    nodes: DataFrame,
    blocking: Blocking,
    path: str,
    settings: RankSettings = RankSettings(),
) -> DataFrame:
    """Run PageRank on a block matrix and publish a block vector, with 0 for missing nodes."""
    ranks = pagerank(
        filter_edges_by_nodes(blocking.untile(tiles), nodes),
        nodes.select("id"),
        settings,
    ).ranks
    return publish(
        blocking.fold(ranks.toDF("id", "value")), path, block_size=blocking.size
    )


def backfill_months(
    log: DataFrame,
    nodes: DataFrame,
    path: str,
    steps: int,
    damping: float = DAMPING,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Publish month-end ranks and return the full history.

    Each month is a separate table, so rerunning a subset of ``months`` overwrites only those.
    Defaults to every month with observations in the log.
    """
    months = (
        get_observed_months(log)
        if months is None
        else sorted({day.replace(day=1) for day in months})
    )
    for offset in range(0, len(months), _MONTHS_PER_BATCH):
        month_batch = months[offset : offset + _MONTHS_PER_BATCH]
        for month, ranks in pagerank_at_month_ends(
            log, nodes, month_batch, steps, damping
        ).items():
            month_start = lit(month.isoformat()).cast("date").alias("month_start")
            publish(
                ranks.select(month_start, "id", "rank"),
                f"{path}/month-{month.isoformat()}",
            )
    return read_history(log.sparkSession, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all months published by ``backfill_months`` as ``(month_start, id, rank)``."""
    folder = Folder(spark, path)
    tables = (PublishedTable(spark, folder / name) for name in folder.names("month-*"))
    paths = [part for table in tables if table.manifest() for part in table.paths()]
    return spark.read.schema("month_start date, id bigint, rank double").parquet(*paths)


def _run_fingerprint(edges: DataFrame, nodes: DataFrame, settings: RankSettings) -> str:
    """Return a hash that identifies a run by its graph and settings."""
    fingerprints = compute_fingerprint(
        edges.select("src", "dst", "weight")
    ), compute_fingerprint(nodes)
    return hashlib.sha256(f"{fingerprints} {settings}".encode()).hexdigest()[:16]
