"""Rank text files: one ``(id,rank)`` line per node."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, concat, lit, split

from linkloom.sources.published import PublishedTable


def write_rank_text(ranks: DataFrame, path: str, **notes) -> None:
    """Publish ranks as text, with enough precision for doubles to round-trip exactly."""
    line = concat(lit("("), "id", lit(","), "rank", lit(")")).alias("value")
    PublishedTable(ranks.sparkSession, path, "text").publish(
        ranks.select(line), **notes
    )


def read_rank_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the ranks last published by ``write_rank_text`` as ``(id, rank)``."""
    fields = split(btrim("value", lit("()")), ",")
    lines = PublishedTable(spark, path, "text").read()
    return lines.select(fields[0].cast("bigint"), fields[1].cast("double")).toDF(
        "id", "rank"
    )
