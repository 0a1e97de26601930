"""Test the corpus queries and pipeline on a typical corpus and an edge-case corpus."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkloom.llm import queries
from linkloom.plans.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_junk_text,
    reference_token_ids,
    prose,
    with_clashes,
)
from tests.support import arrow_table, assert_same_rows, collect_by_key, collect_sorted

CLEAN_DOCS = {n: prose(n, 80, ["north", "south"][n % 2]) for n in range(60)}
JUNK_DOCS = {n: make_junk_text(n) for n in range(100, 130)}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[0],
    201: f"{CLEAN_DOCS[1]} CC-by cc BY",
    202: f"All rights, reserved {CLEAN_DOCS[2]}",
}
DOCS_WITHOUT_LETTERS = {300: None, 301: "", -302: "1234 ..."}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | DOCS_WITHOUT_LETTERS
    langs = {n: ["north", "south"][n % 2] for n in CLEAN_DOCS}
    rows = [
        (n, text, langs.get(n), ["a", "b", None][n % 3]) for n, text in texts.items()
    ]
    labels = [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | JUNK_DOCS] + [(300, None)]
    vectors = np.random.default_rng(0).normal(size=(60, 3)).tolist()
    vectors += [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [1, float("nan"), 0],
        vectors[0],
        vectors[0],
    ]
    tables = {
        "documents": documents(rows).toArrow(),
        "labels": arrow_table(labels, "doc_id bigint, quality int"),
        "embeddings": arrow_table(
            zip(range(-100, 10_000, 25), vectors),
            "vec_id bigint, embedding array<float>",
        ),
    }
    for name, contents in tables.items():
        pq.write_table(contents, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture
def typical_corpus(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(params=["odd_corpus", "typical_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.embedding_dedup, queries.EMBEDDING_DEDUP_SQL),
        (queries.near_duplicate_texts, queries.NEAR_DUPLICATE_TEXTS_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.license_scan, queries.EXACT_LICENSE_PLACES_SQL),
        (queries.language_model_scores, queries.UNIGRAM_SCORES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        expected = conn.sql(statement).to_arrow_table()
    assert_same_rows(
        query(spark, corpus).select(expected.column_names).toArrow(), expected
    )


def test_classifiers_are_accurate_on_held_out_documents(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    for query, label_table, is_correct_expr in [
        (queries.language_id, "documents", "lang = lang_pred"),
        (queries.quality_scores, "labels", "quality = predicted"),
    ]:
        labels_df = queries.read_corpus_table(spark, corpus_dir, label_table)
        predictions_df = query(spark, corpus_dir).join(labels_df, "doc_id")
        rows = predictions_df.selectExpr(
            "doc_id", "held_out", f"{is_correct_expr} AS is_right"
        ).collect()
        assert all(
            row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
        )
        assert np.mean([row.is_right for row in rows if row.held_out]) > 0.97


def test_checksums_cover_token_ids_and_eos_token(spark, corpus):
    texts = collect_by_key(
        queries.read_corpus_table(spark, corpus, "documents").select("doc_id", "text")
    )
    stored_checksums = collect_by_key(
        queries.token_files(spark, corpus).select("doc_id", "ids_crc32")
    )
    byte_ids = reference_token_ids("byte_bpe_50k.json", texts.values(), 2)
    assert stored_checksums == dict(zip(texts, map(checksum, byte_ids)))
    packed_df = queries.packed_sequences(spark, corpus).select(
        "doc_id", "start", "ids_crc32"
    )
    assert set(packed_df.collect()) == {
        (doc_id, start, checksum(ids[start : start + 4096]))
        for doc_id, ids in zip(
            texts, reference_token_ids("word_bpe_49k.json", texts.values(), 1)
        )
        for start in range(0, len(ids), 4096)
    }


def test_source_mix_approximates_each_source_target(spark, typical_corpus):
    mixed_pdf = queries.source_mix(spark, typical_corpus).toPandas()
    assert (
        mixed_pdf["doc_id"].is_unique
        and (mixed_pdf["taken"] <= 2 * mixed_pdf["size"]).all()
    )
    source_totals = mixed_pdf.groupby("source").agg({"target": "max", "taken": "sum"})
    assert source_totals["target"].sum() == pytest.approx(1.5 * mixed_pdf["size"].sum())
    assert (source_totals["taken"] - source_totals["target"]).abs().max() < 1


def test_each_stage_consumes_previous_stage_output(spark, odd_corpus):
    docs_df = queries.read_corpus_table(spark, odd_corpus, "documents")
    extra_docs_df = documents([(400, prose(400, 20_000)), (None, prose(401))])
    docs_df = docs_df.union(docs_df.where("doc_id = 5")).union(extra_docs_df)
    stage_id_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        docs_df = materialize(stage(spark, with_clashes(docs_df), odd_corpus))
        first_pieces_df = (
            docs_df.where("piece = 0") if "piece" in docs_df.columns else docs_df
        )
        stage_id_counts.append(
            Counter(row.doc_id for row in first_pieces_df.select("doc_id").collect())
        )
    language_filtered, quality_filtered, deduplicated, mixed, packed = stage_id_counts
    assert language_filtered == Counter(
        [*CLEAN_DOCS, *JUNK_DOCS, *DUPLICATE_DOCS, 5, 400, None]
    )
    assert quality_filtered == language_filtered - Counter(list(JUNK_DOCS))
    assert deduplicated == Counter([*CLEAN_DOCS, 400])
    assert set(mixed) <= set(deduplicated) and max(mixed.values()) == 2
    assert packed == mixed


def test_downstream_stages_handle_null_empty_tied_and_very_long_rows(spark, odd_corpus):
    long_text = prose(400, 20_000)
    rows = [
        (500, None),
        (501, ""),
        (502, long_text),
        *[(503, long_text)] * 2,
        (None, "a"),
    ]
    docs_df = with_clashes(documents(rows))
    stages = dict(corpus_pipeline.STAGES)

    def run_stage(name, *columns):
        return collect_sorted(
            stages[name](spark, docs_df, odd_corpus).select("doc_id", *columns)
        )

    # None of these documents has a label, so they all tie at a score of 0.5.
    assert run_stage("quality_classifier", "text") == rows
    assert run_stage("jaccard_join", "text") == rows[:3]
    mixed_rows = run_stage("source_mixing", "text", "n_chars")
    assert [row[1:] for row in mixed_rows] == [(long_text, len(long_text))] * 3
    assert run_stage("best_fit_packing", "length")[:2] == [(500, 1), (501, 1)]


def test_mixing_stage_truncates_text_at_source_target(spark, odd_corpus):
    mixed_df = corpus_pipeline.mix_to_target_weights(
        spark, documents([(1, "a b\nc d")]), odd_corpus
    )
    assert collect_sorted(mixed_df) == [
        (1, "a b", None, None, 3),
        (1, "a b\nc d", None, None, 7),
    ]


def test_every_stage_handles_empty_input(spark, odd_corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents([]), odd_corpus).collect() == []


def test_full_pipeline_packs_only_clean_documents(spark, odd_corpus):
    packed_rows = corpus_pipeline.run(spark, odd_corpus).collect()
    # The three sources contribute 40, 16 2/3 and 33 1/3 documents.
    assert len(packed_rows) == 40 + 17 + 34 and {
        piece.doc_id for piece in packed_rows
    } <= set(CLEAN_DOCS)
