"""Null and duplicate id handling for operators that reference rows by id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct


def deduplicate_by_id(
    df: DataFrame, id_column: str, *content_columns: str
) -> DataFrame:
    """Return one row per non-null id, with the id cast to bigint and the ``content_columns``.

    Among rows with the same id, the one with the greatest content values is kept. If there are no
    duplicates, only the ids are shuffled.
    """
    df = df.select(col(id_column).cast("bigint"), *content_columns).dropna(
        subset=id_column
    )
    max_rows_per_id = df.groupBy(id_column).count().agg(F.max("count")).first()[0]
    if max_rows_per_id in (None, 1):
        return df
    # Spark keeps only the top row per id in each input partition before shuffling for this window.
    window = Window.partitionBy(id_column).orderBy(*map(desc, content_columns))
    ranked = df.select(struct("*").alias("row"), row_number().over(window).alias("n"))
    return ranked.filter("n = 1").select("row.*")
