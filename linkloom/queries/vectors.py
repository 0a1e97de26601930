"""Linear algebra queries on the stored vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.jobs.merge import upsert_vector
from linkloom.operators import vector
from linkloom.operators.pagerank import DAMPING
from linkloom.plans.scratch import materialize
from linkloom.queries import sql
from linkloom.queries.crawl import BLOCKS, Crawl, output_folder
from linkloom.sources.published import publish

_ALIGNED_SCORES = f"""{sql.VECTORS},
aligned AS (SELECT id, a.value AS a, b.value AS b FROM score_a a FULL JOIN score_b b USING (id))"""


def vector_add(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the element-wise sum ``score_a + score_b``."""
    crawl = Crawl(spark, folder)
    return vector.add(crawl.vector("score_a"), crawl.vector("score_b"))


VECTOR_ADD_SQL = f"""WITH {_ALIGNED_SCORES}
SELECT id, coalesce(a, 0) + coalesce(b, 0) AS value FROM aligned"""


def vector_subtract(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the element-wise difference ``score_a - score_b``."""
    crawl = Crawl(spark, folder)
    return vector.subtract(crawl.vector("score_a"), crawl.vector("score_b"))


VECTOR_SUBTRACT_SQL = f"""WITH {_ALIGNED_SCORES}
SELECT id, coalesce(a, 0) - coalesce(b, 0) AS value FROM aligned"""


def l1_residual(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the L1 and L-infinity distances between ``score_a`` and ``score_b``."""
    crawl = Crawl(spark, folder)
    return vector.distance(crawl.vector("score_a"), crawl.vector("score_b"))


L1_RESIDUAL_SQL = f"""WITH {_ALIGNED_SCORES}
SELECT coalesce(sum(gap), 0) AS residual, coalesce(max(gap), 0) AS max_difference
FROM (SELECT abs(coalesce(a, 0) - coalesce(b, 0)) AS gap FROM aligned)"""


def vector_set(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish ``score_a`` as a table and upsert ``score_b`` into it."""
    crawl = Crawl(spark, folder)
    path = f"{output_folder(spark, output)}/vector"
    publish(crawl.vector("score_a"), path)
    return upsert_vector(crawl.vector("score_b"), path)


VECTOR_SET_SQL = f"""WITH {_ALIGNED_SCORES}
SELECT id, coalesce(b, a) AS value,
    CASE WHEN b IS NULL THEN 'kept' WHEN a IS NULL THEN 'inserted' ELSE 'updated' END AS status
FROM aligned"""


def vector_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Multiply every stored vector by the damping factor."""
    return vector.scale(Crawl(spark, folder).vectors, DAMPING)


VECTOR_SCALE_SQL = f"""WITH {sql.VECTORS}
SELECT vector_name, id, value * 0.85e0 AS value FROM vectors"""


def vector_abs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the element-wise absolute value of every stored vector."""
    return vector.absolute(Crawl(spark, folder).vectors)


VECTOR_ABS_SQL = (
    f"WITH {sql.VECTORS} SELECT vector_name, id, abs(value) AS value FROM vectors"
)


def vector_zero_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return an indicator vector of the nodes where ``score_a`` is zero or missing."""
    crawl = Crawl(spark, folder)
    return vector.zero_nodes(crawl.vector("score_a"), crawl.nodes)


VECTOR_ZERO_NODES_SQL = f"""WITH {sql.VECTORS}
SELECT id, 1e0 AS value FROM graph_nodes
WHERE id NOT IN (SELECT id FROM score_a WHERE value <> 0)"""


def vector_dot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored vector's dot product with ``score_b`` and with the block vector."""
    crawl = Crawl(spark, folder)
    entries = materialize(crawl.vectors)
    score_b = entries.filter(col("vector_name") == "score_b")
    aligned = BLOCKS.with_values(entries, crawl.table("vector_blocks"), "dot_dense")
    aligned = vector.with_values(aligned, score_b, "dot_sparse", skewed_like=entries)
    return vector.inner_products(
        aligned, ["dot_sparse", "dot_dense"], by=["vector_name"]
    )


VECTOR_DOT_SQL = f"""WITH {sql.VECTORS}, {sql.READING_TIME}
SELECT vector_name, coalesce(sum(v.value * b.value), 0) AS dot_sparse,
    coalesce(sum(v.value * t.value), 0) AS dot_dense
FROM vectors v LEFT JOIN score_b b ON b.id = v.id LEFT JOIN reading_time t ON t.id = v.id
GROUP BY vector_name"""


def vector_l1_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entry count and L1 norm of every vector in the log, including empty vectors."""
    crawl = Crawl(spark, folder)
    placeholder_rows = crawl.vector_log.select(
        "vector_name", lit(None).cast("double").alias("value")
    )
    return vector.l1_norm(
        crawl.vectors.drop("id").unionByName(placeholder_rows), by=["vector_name"]
    )


VECTOR_L1_NORM_SQL = f"""WITH {sql.VECTORS}
SELECT vector_name, count(id) AS entries, coalesce(sum(abs(value)), 0) AS l1_norm
FROM (SELECT DISTINCT vector_name FROM vector_entries) LEFT JOIN vectors USING (vector_name)
GROUP BY vector_name"""


def vector_unfold(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the block vector into one row per node, dropping the padding."""
    crawl = Crawl(spark, folder)
    return vector.densify(crawl.reading_time, crawl.nodes)


VECTOR_UNFOLD_SQL = f"WITH {sql.READING_TIME} SELECT id, value FROM node_reading_time"


def vector_fold(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish ``visits`` as dense blocks and return one row per block slot."""
    blocks = BLOCKS.fold(Crawl(spark, folder).vector("visits"))
    return BLOCKS.slots(publish(blocks, f"{output_folder(spark, output)}/blocks"))


VECTOR_FOLD_SQL = f"""WITH {sql.VECTORS}
SELECT block_id, slot::INT AS slot, coalesce(value, 0) AS value
FROM (SELECT block_id, unnest(range(64)) AS slot
      FROM (SELECT DISTINCT id >> 6 AS block_id FROM visits))
LEFT JOIN visits ON id = 64 * block_id + slot"""
