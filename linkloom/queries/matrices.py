"""Linear algebra queries on the link matrix, in coordinate and block formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from linkloom.jobs.merge import (
    load_lines_into_tiles,
    merge_changes,
    publish_block_matrix,
)
from linkloom.operators import matrix
from linkloom.operators.changes import build_link_history
from linkloom.plans.scratch import materialize
from linkloom.queries import sql
from linkloom.queries.crawl import BLOCKS, Crawl, output_folder
from linkloom.sources.matrix_market import read_matrix_market, write_matrix_market
from linkloom.sources.published import publish

_CELL_ADDRESS = """src >> 6 AS block_row, dst >> 6 AS block_col,
    (src & 63)::INT AS local_row, (dst & 63)::INT AS local_col"""


def edge_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the edge log, keeping the latest finite weight per ``(src, dst)``."""
    return Crawl(spark, folder).matrix


EDGE_DEDUPE_SQL = f"WITH {sql.MATRIX} SELECT src, dst, weight FROM matrix"


def edge_table_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the link matrix as a table and merge the change feed into it."""
    crawl = Crawl(spark, folder)
    output = output_folder(spark, output)
    publish(crawl.matrix, f"{output}/edges")
    return merge_changes(
        crawl.table("edge_changes"), f"{output}/edges", f"{output}/quarantine"
    )


EDGE_TABLE_MERGE_SQL = f"""WITH {sql.MATRIX}, {sql.CHANGES}
SELECT src, dst, if(op IS NULL, m.weight, d.weight) AS weight,
    CASE WHEN op IS NULL THEN 'kept' WHEN m.weight IS NULL THEN 'inserted' ELSE 'updated' END
        AS status
FROM matrix m FULL JOIN decided d USING (src, dst) WHERE op IS DISTINCT FROM 'delete'"""


def edge_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the full version history of every link, for point-in-time reads of the graph."""
    crawl = Crawl(spark, folder)
    path = f"{output_folder(spark, output)}/history"
    return publish(build_link_history(crawl.matrix, crawl.table("edge_changes")), path)


EDGE_HISTORY_SQL = f"WITH {sql.LINK_VERSIONS} SELECT * FROM link_versions"


def matrix_market_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the link matrix as Matrix Market files and read its cells back."""
    output = output_folder(spark, output)
    write_matrix_market(
        Crawl(spark, folder).matrix, f"{output}/matrix", f"{output}/quarantine"
    )
    loaded = read_matrix_market(spark, f"{output}/matrix")
    header = {"matrix_size": loaded.n_rows, "entries": loaded.entries}
    return loaded.cells.withColumns(
        {k: lit(v).cast("bigint") for k, v in header.items()}
    )


MATRIX_MARKET_ROUND_TRIP_SQL = f"""WITH {sql.MATRIX}
SELECT src + 1 AS row_index, dst + 1 AS col_index, weight,
    max(greatest(src, dst) + 1) OVER () AS matrix_size, count(*) OVER () AS entries
FROM matrix WHERE least(src, dst) >= 0 AND greatest(src, dst) < {2**63 - 1}"""


def matrix_transpose(spark: SparkSession, folder: str) -> DataFrame:
    """Transpose the link matrix, reversing every edge."""
    return matrix.transpose(Crawl(spark, folder).matrix)


MATRIX_TRANSPOSE_SQL = (
    f"WITH {sql.MATRIX} SELECT dst AS src, src AS dst, weight FROM matrix"
)


def row_l1_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the absolute weights in each row of the link matrix."""
    return matrix.row_l1_sums(Crawl(spark, folder).matrix)


ROW_L1_SUMS_SQL = f"""WITH {sql.MATRIX}
SELECT src AS id, sum(abs(weight)) AS value FROM matrix GROUP BY src"""


def matrix_row_divide(spark: SparkSession, folder: str) -> DataFrame:
    """Divide each row of the link matrix by its entry in ``score_a``."""
    crawl = Crawl(spark, folder)
    return matrix.divide_rows(materialize(crawl.matrix), crawl.vector("score_a"))


MATRIX_ROW_DIVIDE_SQL = f"""WITH {sql.MATRIX}, {sql.VECTORS}
SELECT src, dst, weight / coalesce(value, 1) AS weight
FROM matrix LEFT JOIN score_a ON id = src WHERE coalesce(value, 1) <> 0"""


def transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each edge's transition probability and its source's out-weight."""
    return matrix.transitions(materialize(Crawl(spark, folder).graph)).drop("weight")


TRANSITION_MATRIX_SQL = f"""WITH {sql.GRAPH}
SELECT src, dst, out_weight, weight / out_weight AS prob
FROM graph JOIN out_weights ON id = src WHERE out_weight > 0"""


def matvec(spark: SparkSession, folder: str) -> DataFrame:
    """Multiply both the link matrix and its transpose by the ``score_a`` vector."""
    crawl = Crawl(spark, folder)
    cells = materialize(crawl.matrix)
    x = crawl.vector("score_a")
    product, transposed_product = (
        matrix.multiply(cells, x, transpose).select(
            lit(transpose).alias("transposed"), "id", "value"
        )
        for transpose in (False, True)
    )
    return product.unionByName(transposed_product)


MATVEC_SQL = f"""WITH {sql.MATRIX}, {sql.VECTORS}
SELECT false AS transposed, src AS id, sum(weight * value) AS value
FROM matrix JOIN score_a x ON x.id = dst GROUP BY src
UNION ALL
SELECT true, dst, sum(weight * value) FROM matrix JOIN score_a x ON x.id = src GROUP BY dst"""


def matvec_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Compute partial sums of the transposed matrix times ``score_a``, by source block and ``dst``."""
    crawl = Crawl(spark, folder)
    return matrix.partial_products(
        materialize(crawl.matrix), crawl.vector("score_a"), BLOCKS.size
    )


MATVEC_PARTIALS_SQL = f"""WITH {sql.MATRIX}, {sql.VECTORS}
SELECT src >> 6 AS src_block, dst AS id, sum(weight * value) AS value
FROM matrix JOIN score_a x ON x.id = src GROUP BY src >> 6, dst"""


def block_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the block indices and within-block offsets of each cell of the link matrix."""
    return BLOCKS.locate(Crawl(spark, folder).matrix)


BLOCK_COORDINATES_SQL = f"WITH {sql.MATRIX} SELECT {_CELL_ADDRESS}, weight FROM matrix"


def matrix_blocks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the edge-list lines as a block matrix and return its cells."""
    crawl = Crawl(spark, folder)
    path = f"{output_folder(spark, output)}/tiles"
    lines = crawl.table("edge_lines")
    return _cells_with_counts(
        load_lines_into_tiles(lines, BLOCKS.size, path, nodes=crawl.nodes)
    )


MATRIX_BLOCKS_SQL = f"""WITH {sql.LINES}
SELECT {_CELL_ADDRESS}, weight, (count(*) OVER (PARTITION BY src >> 6, dst >> 6))::INT AS cell_count
FROM text_edges"""


def matrix_blocks_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the block matrix, upsert the edge-list lines into it and return its cells."""
    crawl = Crawl(spark, folder)
    output = output_folder(spark, output)
    path = f"{output}/tiles"
    quarantine_path = f"{output}/quarantine"
    publish_block_matrix(crawl.table("matrix_tiles"), BLOCKS.size, path)
    lines = crawl.table("edge_lines")
    merged_tiles = load_lines_into_tiles(
        lines, BLOCKS.size, path, quarantine_path=quarantine_path
    )
    return _cells_with_counts(merged_tiles)


MATRIX_BLOCKS_UPSERT_SQL = f"""WITH {sql.CELLS}, {sql.lines("least(src, dst) >= 0")}
SELECT block_row, block_col, local_row, local_col, coalesce(loaded.weight, cells.weight) AS weight,
    (count(*) OVER (PARTITION BY block_row, block_col))::INT AS cell_count
FROM cells FULL JOIN (SELECT {_CELL_ADDRESS}, weight FROM text_edges) loaded
USING (block_row, block_col, local_row, local_col)"""


def _cells_with_counts(tiles: DataFrame) -> DataFrame:
    return BLOCKS.cells(tiles.withColumn("cell_count", size("cells"))).select(
        "block_row", "block_col", "local_row", "local_col", "weight", "cell_count"
    )


def transition_blocks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Row-normalise and transpose the block matrix, publish it and return its cells."""
    tiles = BLOCKS.transposed_transitions(Crawl(spark, folder).table("matrix_tiles"))
    published_tiles = publish(
        tiles, f"{output_folder(spark, output)}/tiles", block_size=BLOCKS.size
    )
    return BLOCKS.cells(published_tiles)


TRANSITION_BLOCKS_SQL = f"""WITH {sql.CELLS}
SELECT block_col AS block_row, block_row AS block_col, local_col AS local_row,
    local_row AS local_col, weight / total AS weight
FROM (SELECT *, sum(abs(weight)) OVER (PARTITION BY block_row, local_row) AS total FROM cells)
WHERE total > 0"""


def matvec_blocked(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the block matrix-vector product and return one row per slot of each block."""
    crawl = Crawl(spark, folder)
    product = BLOCKS.multiply(crawl.table("matrix_tiles"), crawl.table("vector_blocks"))
    published_blocks = publish(
        product, f"{output_folder(spark, output)}/blocks", block_size=BLOCKS.size
    )
    return BLOCKS.slots(published_blocks)


MATVEC_BLOCKED_SQL = f"""WITH {sql.CELLS}, {sql.READING_TIME},
sums AS (
    SELECT block_row AS block_id, local_row AS slot, sum(weight * value) AS value
    FROM cells JOIN reading_time ON id = 64 * block_col::HUGEINT + local_col GROUP BY ALL)
SELECT block_id, slot::INT AS slot, coalesce(value, 0) AS value
FROM (SELECT block_id, unnest(range(64)) AS slot
      FROM (SELECT DISTINCT block_row AS block_id FROM cells))
LEFT JOIN sums USING (block_id, slot)"""
