import os

import pytest

from linkloom.plans import skew
from linkloom.session import build_session
from tests.odd_crawl import write_edge_case_crawl
from tests.support import temporary_settings

# Query planning and start-up dominate run time on tiny inputs; these settings reduce that overhead.
SMALL_DATA_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session", autouse=True)
def spark():
    return build_session("local[*]", SMALL_DATA_CONF)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_crawl(tmp_path_factory):
    return write_edge_case_crawl(tmp_path_factory.mktemp("odd-crawl"))


@pytest.fixture(params=["odd rows", "sf0.001"])
def folder(request, odd_crawl):
    """Return the path of each crawl dataset that is small enough for brute-force comparison."""
    if request.param == "odd rows":
        return odd_crawl
    return f"{request.getfixturevalue('data_dir')}/{request.param}"


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data code paths: disable auto-broadcast and set the hot-key threshold to 6 rows."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 6)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield
