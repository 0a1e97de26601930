"""Link analysis on Spark: sparse linear algebra, PageRank and related batch jobs."""

from linkloom.jobs.ingest import RejectedLinesError, ingest_edge_files
from linkloom.jobs.merge import load_lines_into_tiles
from linkloom.jobs.ranking import rank_edge_files, rank_lines
from linkloom.operators.blocks import Blocking
from linkloom.operators.pagerank import Ranking, RankSettings, pagerank
from linkloom.session import build_session
from linkloom.sources.published import PublishedTable

__all__ = [
    "Blocking",
    "PublishedTable",
    "RankSettings",
    "Ranking",
    "RejectedLinesError",
    "build_session",
    "ingest_edge_files",
    "load_lines_into_tiles",
    "pagerank",
    "rank_edge_files",
    "rank_lines",
]
