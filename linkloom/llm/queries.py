"""Predefined queries over a corpus folder, with equivalent DuckDB SQL where possible.

The folder must contain whichever of these Parquet tables a query reads: ``documents`` (doc_id,
text, lang, source), ``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html).
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    length,
    lit,
    size,
    transform,
)

from linkloom.functions.numeric import or_zero
from linkloom.llm.arrays import unpack_list_array
from linkloom.llm.embedding_dedup import find_near_duplicate_vectors
from linkloom.llm.html_extraction import extract_articles
from linkloom.llm.jaccard_join import jaccard_join
from linkloom.llm.language_id import fit_language_classifier, identify_languages
from linkloom.llm.language_model import fit_language_model, score_documents
from linkloom.llm.licenses import find_notices
from linkloom.llm.mixing import MixResult, cyclic_weights, mix_sources
from linkloom.llm.packing import pack_documents
from linkloom.llm.quality import fit_quality_classifier, score_quality
from linkloom.llm.sampling import fold
from linkloom.llm.tasks import Batches, map_batches
from linkloom.llm.token_files import read_token_files, write_token_files
from linkloom.llm.tokenizer import ID_TYPE, resolve_tokenizer_path
from linkloom.llm.top_k import quantize, top_k_search
from linkloom.plans.scratch import materialize, scratch_path

# Phrases whose exact matches are counted in the license report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_classifier_holdout() -> Column:
    """Return a predicate for the third of the documents held out to evaluate classifiers."""
    return fold(3).eqNullSafe(1)


def standard_mix(documents: DataFrame) -> MixResult:
    """Mix sources with cyclic weights 3, 1, 2, a 150% word budget, and at most two epochs."""
    weights = cyclic_weights(documents, (3, 1, 2))
    return mix_sources(documents, weights, budget_share=1.5, max_epochs=2)


def standard_packing(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into sequences of up to 4,096 word-BPE ids (EOS id 1), with checksums."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizers)
    pieces = pack_documents(documents, tokenizer_path, end_id=1, capacity=4096)
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's article as plain text, with wrappers inferred from its host's pages."""
    articles = extract_articles(read_corpus_table(spark, folder, "pages")).articles
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with a calibrated probability."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = is_classifier_holdout()
    classifier = fit_language_classifier(documents.filter(~held_out))
    return identify_languages(documents, classifier).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is labelled high quality."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = is_classifier_holdout()
    train_labels = read_corpus_table(spark, folder, "labels").filter(~held_out)
    score = col("quality_score")
    return score_quality(
        documents, fit_quality_classifier(documents, train_labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity >= 0.9 and mark one per cluster to keep."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.9
    )


EMBEDDING_DEDUP_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents connected by Jaccard similarity >= 0.8 on five-word shingles."""
    documents = read_corpus_table(spark, folder, "documents")
    return jaccard_join(documents, threshold=0.8, shingle_words=5)


_LOWER_CASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_TEXTS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL} AS w FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, min(other) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of up to 4,096 tokens and return each piece's position."""
    return standard_packing(
        read_corpus_table(spark, folder, "documents"), tokenizers
    ).drop("ids")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by quantized dot product."""
    vectors = materialize(
        quantize(read_corpus_table(spark, folder, "embeddings"), scale=256)
    )
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(q.v, lambda x, i: x * c.v[i])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER best::INT AS rank, vec_id, score FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's license notices: exact base phrase matches and all matched labels.

    ``score`` is 1 minus the normalized edit distance of the best match, or 0 if there is no match.
    """

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    notices = col("notices")
    base_matches = F.filter(
        notices, lambda n: (n["edits"] == 0) & n["phrase"].isin(*BASE_PHRASES)
    )
    similarities = transform(notices, lambda n: 1 - n["edits"] / length(n["phrase"]))
    return find_notices(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        or_zero(array_max(similarities)).alias("score"),
    )


EXACT_LICENSE_PLACES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), following AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER three || ' ' AS words
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) - 1 AS place FROM texts)
    WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), phrases(phrase, label) AS (
    VALUES ('cc by', 'cc-by'), ('general public license', 'gpl'),
           ('all rights reserved', 'reserved')
), places AS (
    SELECT doc_id, place, label FROM following JOIN phrases ON starts_with(words, phrase || ' ')
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources to their target weights and report the words sampled from each document."""
    mix = standard_mix(read_corpus_table(spark, folder, "documents"))
    sampled_words = mix.schedule.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    return mix.documents.join(sampled_words, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        or_zero("taken").alias("taken"),
        "source",
    )


def token_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to ORC as byte-BPE ids, then read them back and compute checksums."""
    output = output or scratch_path(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    write_token_files(
        read_corpus_table(spark, folder, "documents"), output, tokenizer_path, end_id=2
    )
    checksum_schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(read_token_files(spark, output), _add_checksums, checksum_schema)


def _add_checksums(batches: Batches) -> Batches:
    for batch in batches:
        ids, offsets = unpack_list_array(batch["ids"])
        checksums = [
            zlib.crc32(ids[start:end].astype(ID_TYPE))
            for start, end in pairwise(offsets)
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = fold(10).eqNullSafe(0)
    model = fit_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


# DuckDB has no built-in CRC-32, so the connection must register ``crc32(VARCHAR)``.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
           unnest(list_append({_WORDS_SQL}, '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1e0) / (n + 0.1e0 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""
