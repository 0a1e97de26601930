"""Co-locate the nodes of a group, such as the pages of a site, in one partition of a loop.

A loop pre-aggregates messages by partition and receiver before the shuffle. If a site's pages share
a partition, all intra-site links to a page become a single message that stays in that partition.
Loops hash-partition nodes by id, so each node gets an alias id that hashes to the right partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from linkloom.plans.ordering import RANGE_COLUMN, running_totals, totals_over_ranges


def assign_colocated_ids(
    nodes: DataFrame, group_column: str, node_count: int, num_partitions: int
) -> DataFrame:
    """Return an ``(id, alias)`` mapping whose aliases co-locate each group under hash partitioning.

    The ids 0 to N - 1, sorted by partition, are matched to the nodes, sorted by group with the
    groups in random order. Partition sizes are therefore unchanged, and a large group spans several
    partitions. A node with a null group is treated as a group of its own.
    """
    partitioned_df = (
        nodes.sparkSession.range(node_count)
        .toDF("alias")
        .repartition(num_partitions, "alias")
    )
    aliases_df = partitioned_df.withColumn(RANGE_COLUMN, spark_partition_id())
    group_hash = when(col(group_column).isNull(), xxhash64("id", lit(0))).otherwise(
        xxhash64(group_column)
    )
    row_counter = {"number": lit(1)}
    return (
        running_totals(
            nodes.select("id", group_hash.alias("place")), ["place", "id"], row_counter
        )
        .join(
            totals_over_ranges(aliases_df, ["alias"], row_counter, within=[]), "number"
        )
        .select("id", "alias")
    )
