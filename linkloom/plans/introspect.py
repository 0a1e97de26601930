"""Helpers for Spark internals only accessible through the JVM. Recheck them when upgrading Spark."""

import math

from pyspark.sql import DataFrame, SparkSession

_MAX_FOOTERS = 16


def get_jvm_class(spark: SparkSession, name: str):
    """Resolve a JVM class in one lookup. Chained attributes would search the classpath per segment."""
    return getattr(spark._jvm, name)


def is_file_scan(df: DataFrame) -> bool:
    """Return whether recomputing ``df`` requires only a file scan, with no join or shuffle."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def estimated_bytes(df: DataFrame) -> float:
    """Return Spark's size estimate, or infinity if the plan has a generator, whose rows it ignores."""
    plan = df._jdf.queryExecution().optimizedPlan()
    tree_pattern = get_jvm_class(
        df.sparkSession, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    if plan.containsPattern(tree_pattern.GENERATE()):
        return math.inf
    return int(plan.stats().sizeInBytes())


def max_row_count(df: DataFrame) -> float:
    """Return an upper bound on the row count from Parquet footers, without running a job.

    The bound is infinite unless the plan only projects, filters or aggregates a few Parquet files.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter", "Aggregate"):
        plan = plan.child()
    is_parquet = (
        plan.nodeName() == "LogicalRelation" and str(plan.relation()) == "parquet"
    )
    if not is_parquet or len(files := df.inputFiles()) > _MAX_FOOTERS:
        return math.inf
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    uri_cls = get_jvm_class(spark, "java.net.URI")
    path_cls = get_jvm_class(spark, "org.apache.hadoop.fs.Path")
    reader_cls = get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    footers = (
        reader_cls.readFooter(hadoop_conf, path_cls(uri_cls(file))) for file in files
    )
    return max(
        1,
        sum(block.getRowCount() for footer in footers for block in footer.getBlocks()),
    )


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session that copies this session's configuration and shares its cached tables."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` so that it is planned and executed with another session's configuration."""
    dataset_cls = get_jvm_class(spark, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_cls.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def drop_size_estimate(checkpointed: DataFrame) -> DataFrame:
    """Drop the plan's size estimate from the result of ``DataFrame.checkpoint``."""
    spark = checkpointed.sparkSession
    jdf = checkpointed._jdf
    rdd = jdf.logicalPlan().rdd()
    schema = jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )


def checkpoint_folder(checkpointed: DataFrame) -> str:
    """Return the directory that stores the result of ``DataFrame.checkpoint``."""
    return checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
