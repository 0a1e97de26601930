"""Temporal queries over the crawl's link history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.operators.changes import build_link_history
from linkloom.operators.cube import link_cube
from linkloom.operators.edges import get_latest_edges, get_valid_writes
from linkloom.operators.labels import GOOD, SPAM
from linkloom.operators.node_set import NodeSet
from linkloom.operators.periods import merge_periods, overlap_join
from linkloom.operators.temporal import (
    as_of_join,
    interval_join,
    nearest_join,
    trailing_counts,
)
from linkloom.plans.scratch import materialize
from linkloom.plans.skew import lookup_join
from linkloom.plans.small_tasks import run_in_small_tasks
from linkloom.queries import sql
from linkloom.queries.crawl import Crawl

_PAIR = ["src", "dst"]
_PERIOD = ("valid_from", "valid_to")

_SIGHTINGS = """sightings AS (
    SELECT DISTINCT seq, src, dst, weight, make_timestamp(epoch_us(seen_at)) AS seen_at
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND seen_at IS NOT NULL AND isfinite(weight))"""


def link_versions_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each change event to the version of its link that was valid as of ``logged_at``."""
    crawl = Crawl(spark, folder)
    change_feed = crawl.table("edge_changes")
    affected_edges = crawl.matrix.join(change_feed.select(_PAIR).distinct(), _PAIR)
    versions = build_link_history(affected_edges, change_feed).drop("version")
    changes = change_feed.select("change_id", *_PAIR, "logged_at").distinct()
    return as_of_join(changes, versions, _PAIR, "logged_at", *_PERIOD)


LINK_VERSIONS_AS_OF_SQL = f"""WITH {sql.LINK_VERSIONS},
changes AS (
    SELECT DISTINCT change_id, src, dst, make_timestamp(epoch_us(logged_at)) AS logged_at
    FROM edge_changes)
SELECT c.*, weight, valid_from, valid_to
FROM changes c LEFT JOIN link_versions v ON v.src = c.src AND v.dst = c.dst
    AND coalesce(valid_from <= logged_at, true) AND coalesce(logged_at < valid_to, true)"""


def links_at_review(spark: SparkSession, folder: str) -> DataFrame:
    """Join each review to the page's crawled out-links as of ``reviewed_at``."""
    crawl = Crawl(spark, folder)
    reviews = crawl.table("node_reviews").withColumnRenamed("node_id", "src")
    edge_writes = NodeSet(reviews.selectExpr("src AS id")).keep(crawl.log, ["src"])
    change_feed = edge_writes.selectExpr(
        "seq AS change_id", *_PAIR, "'set' AS op", "weight", "seen_at AS changed_at"
    )
    versions = build_link_history(crawl.matrix.limit(0), change_feed).drop("version")
    return interval_join(reviews, versions, ["src"], "reviewed_at", *_PERIOD)


LINKS_AT_REVIEW_SQL = f"""WITH {_SIGHTINGS},
turns AS (
    SELECT src, dst, arg_max(weight, seq) AS now, seen_at AS valid_from FROM sightings
    GROUP BY src, dst, seen_at
    QUALIFY now IS DISTINCT FROM lag(now) OVER (PARTITION BY src, dst ORDER BY seen_at)),
versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY src, dst ORDER BY valid_from) AS valid_to
    FROM turns),
reviews AS (
    SELECT review_id, node_id AS src, verdict, make_timestamp(epoch_us(reviewed_at)) AS reviewed_at
    FROM node_reviews)
SELECT reviews.*, dst, now AS weight, valid_from, valid_to FROM reviews JOIN versions USING (src)
WHERE valid_from <= reviewed_at AND coalesce(reviewed_at < valid_to, true)"""


def sightings_by_review(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each link observation to its target's nearest review in time, within 30 days."""
    crawl = Crawl(spark, folder)
    observations = get_valid_writes(crawl.log).dropna(subset="seen_at").distinct()
    reviews = crawl.table("node_reviews").withColumnRenamed("node_id", "dst")
    valid_reviews = reviews.filter(col("verdict").isin(GOOD, SPAM))
    return nearest_join(
        observations,
        valid_reviews,
        ["dst"],
        "seen_at",
        "reviewed_at",
        "nearest",
        30 * 86400,
    )


SIGHTINGS_BY_REVIEW_SQL = f"""WITH {_SIGHTINGS},
reviews AS (
    SELECT review_id, node_id, verdict, make_timestamp(epoch_us(reviewed_at)) AS reviewed_at
    FROM node_reviews WHERE verdict IN ('good', 'spam'))
SELECT DISTINCT ON (seq) sightings.*, review_id, verdict, reviewed_at
FROM sightings LEFT JOIN reviews
    ON node_id = dst AND abs(epoch_us(reviewed_at) - epoch_us(seen_at)) <= 2592000000000
ORDER BY abs(epoch_us(reviewed_at) - epoch_us(seen_at)), reviewed_at, review_id DESC"""


def mutual_link_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which two pages linked to each other, a sign of link exchanges."""
    crawl = Crawl(spark, folder)
    versions = materialize(
        build_link_history(crawl.matrix, crawl.table("edge_changes"))
    )
    forward = versions.filter("src < dst").select(*_PAIR, "weight", *_PERIOD)
    reverse = versions.filter("src > dst").select("dst", "src", "weight", *_PERIOD)
    reverse = reverse.toDF(*_PAIR, "back_weight", "back_from", "back_to")
    # Most links are never reciprocated, so filter them out before the overlap join.
    mutual_pairs = materialize(forward.select(_PAIR).intersect(reverse.select(_PAIR)))
    forward, reverse = (
        lookup_join(df, mutual_pairs, _PAIR, "left_semi") for df in (forward, reverse)
    )
    return overlap_join(
        forward, reverse, _PAIR, _PERIOD, ("back_from", "back_to")
    ).selectExpr(
        *(*_PAIR, "weight", "back_weight"),
        "greatest(valid_from, back_from) AS valid_from",
        "least(valid_to, back_to) AS valid_to",
    )


MUTUAL_LINK_PERIODS_SQL = f"""WITH {sql.LINK_VERSIONS}
SELECT a.src, a.dst, a.weight, b.weight AS back_weight,
    greatest(a.valid_from, b.valid_from) AS valid_from, least(a.valid_to, b.valid_to) AS valid_to
FROM link_versions a JOIN link_versions b ON a.src = b.dst AND a.dst = b.src AND a.src < a.dst
WHERE coalesce(a.valid_from < b.valid_to, true) AND coalesce(b.valid_from < a.valid_to, true)"""


def linked_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged periods in which each page had in-links from other pages.

    The page was an orphan during the gaps between periods.
    """
    crawl = Crawl(spark, folder)
    versions = build_link_history(crawl.matrix, crawl.table("edge_changes"))
    merged = merge_periods(versions.filter("src != dst"), ["dst"], _PERIOD)
    return merged.withColumnsRenamed({"periods": "versions", "peak": "most_inlinks"})


LINKED_PERIODS_SQL = f"""WITH {sql.LINK_VERSIONS},
spans AS (
    SELECT src, dst, coalesce(valid_from, '-infinity') AS since,
        coalesce(valid_to, 'infinity') AS until
    FROM link_versions WHERE src <> dst),
marked AS (
    SELECT *, coalesce(since > max(until) OVER (PARTITION BY dst ORDER BY since, src
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens,
        (SELECT count(*) FROM spans o
         WHERE o.dst = s.dst AND o.since <= s.since AND s.since < o.until) AS inlinks
    FROM spans s),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY dst ORDER BY since, src) AS stretch FROM marked)
SELECT dst, nullif(min(since), '-infinity') AS valid_from,
    nullif(max(until), 'infinity') AS valid_to, count(*) AS versions, max(inlinks) AS most_inlinks
FROM numbered GROUP BY dst, stretch"""


def trailing_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Count each page's in-link observations and distinct sources over a trailing 7-day window.

    Returns one row per page and timestamp at which a link to that page was crawled.
    """
    observations = get_valid_writes(Crawl(spark, folder).log).drop("weight").distinct()
    counts = trailing_counts(
        observations, ["dst"], "seen_at", 7 * 24 * 3600, {"sources": "src"}
    )
    return counts.withColumnRenamed("count", "sightings")


TRAILING_INLINKS_SQL = f"""WITH {_SIGHTINGS}
SELECT DISTINCT dst, seen_at, count(*) OVER week AS sightings,
    count(DISTINCT src) OVER week AS sources
FROM sightings WINDOW week AS (
    PARTITION BY dst ORDER BY epoch_us(seen_at)
    RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW)"""


def site_link_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate links into a cube by source site, target site and month, with all subtotals."""

    def build_cube(session: SparkSession) -> DataFrame:
        crawl = Crawl(session, folder)
        edges = materialize(get_latest_edges(crawl.log, others=["seen_at"]))
        return link_cube(edges, crawl.sited_nodes).cells

    return run_in_small_tasks(
        spark, build_cube, Crawl(spark, folder).log.count(), copies=2**3
    )


SITE_LINK_CUBE_SQL = """WITH last_writes AS (
    SELECT DISTINCT ON (src, dst) * FROM graph_edges WHERE isfinite(weight) ORDER BY seq DESC),
sited AS (
    SELECT src, weight, a.site_id AS src_site, b.site_id AS dst_site,
        date_trunc('month', make_timestamp(epoch_us(seen_at)))::DATE AS month_start
    FROM last_writes JOIN graph_nodes a ON a.id = src JOIN graph_nodes b ON b.id = dst)
SELECT grouping(src_site, dst_site, month_start)::INT AS level, src_site, dst_site, month_start,
    count(*) AS links, count(DISTINCT src) AS sources, sum(abs(weight)) AS abs_weight
FROM sited GROUP BY CUBE (src_site, dst_site, month_start) HAVING links > 0"""
