"""Human spam judgements as node labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, when

GOOD = "good"
SPAM = "spam"


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """``(id, label)``: each judged node's last verdict among those exactly good or spam."""
    # Aggregating a boolean in place of the text keeps this a hash aggregate.
    is_spam = max_by(col("verdict") == SPAM, "review_id")
    return (
        reviews.filter(col("verdict").isin(GOOD, SPAM))
        .groupBy(col("node_id").alias("id"))
        .agg(when(is_spam, SPAM).otherwise(GOOD).alias("label"))
    )


def get_ids_with_label(labels: DataFrame, label: str) -> DataFrame:
    """The ids that have one label."""
    return labels.filter(col("label") == label).select("id")
