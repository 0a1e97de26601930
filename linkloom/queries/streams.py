"""Queries that replay the crawl's edge-list lines and change feed through the streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkloom.queries import sql
from linkloom.queries.crawl import Crawl, output_folder
from linkloom.streaming.activity import DailyInlinks, LinkBursts, PageActivity
from linkloom.streaming.edge_tables import LineIngest, LinkUpserts
from linkloom.streaming.live_graph import LiveOutWeights, LiveRanks
from linkloom.streaming.replay import replay
from linkloom.streaming.short_lived import ShortLivedLinks, compute_disorder_seconds

_HOUR, _DAY = 3600, 24 * 3600


def stream_edge_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest edge-list lines and return the resulting edge table."""
    crawl = Crawl(spark, folder)
    job_factory = partial(LineIngest, spark, output_folder(spark, output), crawl.nodes)
    return replay(crawl.table("edge_lines"), job_factory).drop("file_name")


STREAM_EDGE_INGEST_SQL = (
    f"WITH {sql.LINES} SELECT src, dst, weight, line_id FROM text_edges"
)


def stream_edge_upserts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed and return each changed link's latest state, including deletes."""
    job_factory = partial(LinkUpserts, spark, output_folder(spark, output))
    return replay(Crawl(spark, folder).table("edge_changes"), job_factory)


STREAM_EDGE_UPSERTS_SQL = f"""WITH {sql.CHANGES}
SELECT src, dst, op = 'set' AS live, if(op = 'set', weight, NULL) AS weight,
    make_timestamp(epoch_us(changed_at)) AS changed_at, change_id
FROM decided"""


def stream_out_weights(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each page's out-degree, out-weight and dangling flag after applying all changes."""
    crawl = Crawl(spark, folder)
    job_factory = partial(
        LiveOutWeights, spark, output_folder(spark, output), crawl.graph, crawl.nodes
    )
    return replay(crawl.table("edge_changes"), job_factory)


STREAM_OUT_WEIGHTS_SQL = f"""WITH {sql.CHANGED_GRAPH}
SELECT id, count(dst) AS out_degree, coalesce(sum(abs(weight)), 0) AS out_weight,
    count(*) FILTER (weight <> 0) = 0 AS dangling, bool_and(o.out_weight = 0) AS was_dangling
FROM out_weights o LEFT JOIN changed_graph ON src = id GROUP BY id"""


def stream_pagerank(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the published ranks after applying all changes, with an L1 error of at most 0.01."""
    crawl = Crawl(spark, folder)
    output = output_folder(spark, output)
    job_factory = partial(
        LiveRanks, spark, output, crawl.graph, crawl.nodes, max_error=0.01
    )
    return replay(crawl.table("edge_changes"), job_factory)


def stream_daily_inlinks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count daily in-link sets and deletes per page, dropping changes more than a day late."""
    job_factory = partial(
        DailyInlinks, spark, output_folder(spark, output), late_after_seconds=_DAY
    )
    return replay(Crawl(spark, folder).table("edge_changes"), job_factory)


STREAM_DAILY_INLINKS_SQL = f"""WITH {sql.CHANGES}
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, dst,
    count(*) FILTER (op = 'set') AS sets, count(*) FILTER (op = 'delete') AS deletes,
    coalesce(sum(weight) FILTER (op = 'set'), 0) AS set_weight
FROM usable WHERE epoch_us(logged_at) - epoch_us(changed_at) <= 86400000000 GROUP BY ALL"""


def stream_link_bursts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of new links to a page from at least ten distinct sources.

    Each burst is a session window with a ten-minute inactivity gap.
    """
    job_factory = partial(
        LinkBursts, spark, output_folder(spark, output), gap_seconds=600, min_sources=10
    )
    return replay(Crawl(spark, folder).table("edge_changes"), job_factory)


STREAM_LINK_BURSTS_SQL = f"""WITH {sql.CHANGES},
paused AS (
    SELECT src, dst, epoch_us(changed_at) AS micros,
        micros - lag(micros) OVER (PARTITION BY dst ORDER BY micros) AS pause
    FROM usable WHERE op = 'set' AND weight > 0),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY dst ORDER BY micros) AS burst
    FROM paused)
SELECT dst, make_timestamp(min(micros)) AS started_at, make_timestamp(max(micros)) AS ended_at,
    count(*) AS changes, count(DISTINCT src) AS sources
FROM numbered GROUP BY dst, burst HAVING sources >= 10"""


def stream_page_activity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return running totals of in-link changes per page, read from the stream's state store."""
    job_factory = partial(PageActivity, spark, output_folder(spark, output))
    return replay(Crawl(spark, folder).table("edge_changes"), job_factory)


STREAM_PAGE_ACTIVITY_SQL = f"""WITH {sql.CHANGES}
SELECT dst, count(*) FILTER (op = 'set') AS sets, count(*) FILTER (op = 'delete') AS deletes,
    coalesce(sum(weight) FILTER (op = 'set'), 0) AS set_weight,
    make_timestamp(min(epoch_us(changed_at))) AS first_at,
    make_timestamp(max(epoch_us(changed_at))) AS last_at
FROM usable GROUP BY dst"""


def stream_short_lived_links(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find links deleted within an hour of being set, dropping changes more than a day late."""
    change_feed = Crawl(spark, folder).table("edge_changes")
    output = output_folder(spark, output)
    out_of_order_seconds = compute_disorder_seconds(
        change_feed, late_after_seconds=_DAY
    )
    job_factory = partial(
        ShortLivedLinks, spark, output, _HOUR, _DAY, out_of_order_seconds
    )
    return replay(change_feed, job_factory, clock="logged_at")


STREAM_SHORT_LIVED_LINKS_SQL = f"""WITH {sql.CHANGES},
timely AS (
    SELECT *, epoch_us(changed_at) AS micros FROM usable
    WHERE epoch_us(logged_at) - epoch_us(changed_at) <= 86400000000)
SELECT DISTINCT ON (s.change_id) s.change_id AS set_id, d.change_id AS delete_id, src, dst,
    s.weight, make_timestamp(s.micros) AS set_at, make_timestamp(d.micros) AS deleted_at
FROM timely s JOIN timely d USING (src, dst)
WHERE s.op = 'set' AND d.op = 'delete' AND (d.micros, d.change_id) > (s.micros, s.change_id)
    AND d.micros - s.micros <= 3600000000
ORDER BY d.micros, d.change_id"""
