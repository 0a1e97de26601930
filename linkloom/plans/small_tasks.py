"""Run a job with a bounded number of rows per task, regardless of input size.

Spark sizes tasks by compressed bytes and never creates more than ``spark.sql.shuffle.partitions``.
Rows of a few ids take ten times that space in a hash table or sorter, so a job that holds most
of its rows in one needs smaller tasks, and more of them as the input grows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans.loop import with_settings
from linkloom.plans.scratch import Scratch, intermediates
from linkloom.plans.sizing import partition_count

TASK_ROWS = 1_000_000
_STORED_ROW_BYTES = 16


def run_in_small_tasks(
    spark: SparkSession,
    job: Callable[[SparkSession], DataFrame],
    rows: int,
    copies: int = 1,
) -> DataFrame:
    """Run and materialize a ``job`` that reads about ``rows`` rows and makes ``copies`` of each.

    The job receives a copy of the session, so the caller's configuration is never modified.
    """
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        configured_partitions, partition_count(spark, rows * copies, TASK_ROWS)
    )
    task_bytes = str(TASK_ROWS * _STORED_ROW_BYTES // copies)
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.files.maxPartitionBytes": task_bytes,
    }
    result_scratch = Scratch(spark)
    with intermediates():
        return result_scratch.table("result", job(with_settings(spark, settings)))
