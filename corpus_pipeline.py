"""Preprocessing pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All but the last return the ``documents`` schema; extra
columns are dropped regardless of name. Texts of any length are processed in full, and every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, length, when

from linkloom.llm.identity import deduplicate_by_id
from linkloom.llm.jaccard_join import jaccard_join
from linkloom.llm.language_id import fit_language_classifier, identify_languages
from linkloom.llm.mixing import truncate_to_words
from linkloom.llm.quality import fit_quality_classifier, score_quality
from linkloom.llm.queries import (
    is_classifier_holdout,
    read_corpus_table,
    standard_mix,
    standard_packing,
)
from linkloom.operators.node_set import NodeSet
from linkloom.plans.scratch import Scratch

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5
MIN_QUALITY_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows with a probability of at least 0.5 of being in one of the ``lang`` languages.

    Texts that are null or contain no letters are dropped. Scoring uses only the text, so nulls in
    other columns and duplicate rows have no effect. If the classifier learns no languages, all
    remaining texts are kept.
    """
    classifier = fit_language_classifier(docs.filter(~is_classifier_holdout()))
    if not classifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    identified = identify_languages(docs, classifier)
    return identified.filter(col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def keep_high_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the corpus's ``labels`` table.

    Scoring uses only the text, treating null as empty, so nulls in other columns and duplicate rows
    have no effect. The 0.5 threshold is inclusive, so all rows are kept if no document has a label.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_classifier_holdout())
    scored = score_quality(docs, fit_quality_classifier(docs, labels))
    return scored.filter(col("quality_score") >= MIN_QUALITY_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Clusters are connected components of pairs with a Jaccard similarity of at least 0.8 on
    five-word shingles. Rows with a null id are dropped, and duplicate ids resolve to the greatest
    row. Null and blank texts never match and are kept.
    """
    docs = deduplicate_by_id(docs, *DOCUMENT_COLUMNS)
    clusters = jaccard_join(docs, threshold=0.8, shingle_words=5)
    representatives = NodeSet(clusters.filter("kept").selectExpr("doc_id AS id"))
    return representatives.keep(docs, ["doc_id"])


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, emitting each zero, one or two times.

    The last row of each source is truncated where the source reaches its target, and its
    ``n_chars`` is recomputed. Null is treated as a regular source. Rows with a null id or no words
    are dropped, and duplicate ids resolve to the greatest row.
    """
    docs = deduplicate_by_id(docs, *DOCUMENT_COLUMNS)
    samples = standard_mix(docs).schedule.groupBy("doc_id", "epoch")
    samples = samples.agg(
        F.sum("size").alias("words"), bool_or("is_end").alias("is_whole")
    )
    is_whole = col("is_whole")
    truncated_text = truncate_to_words(col("text"), col("words"))
    columns = {
        "text": when(is_whole, col("text")).otherwise(truncated_text),
        "n_chars": when(is_whole, col("n_chars")).otherwise(length(truncated_text)),
    }
    return docs.join(samples, "doc_id").withColumns(columns).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null ids, and return the chunks with their ids.

    A null or empty text yields only the end-of-text token id.
    """
    return standard_packing(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_high_quality),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table.

    Each result is materialized as Parquet in the checkpoint directory and read by the next stage,
    so losing an executor triggers recomputation of only one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.table("stage", stage(spark, docs, sf_dir))
    return docs
