"""Tests for the language and quality classifiers: held-out accuracy and edge cases."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from linkloom.llm import features, quality
from linkloom.llm.features import softmax
from linkloom.llm.language_id import (
    FtrlSettings,
    fit_language_classifier,
    fit_temperature,
    identify_languages,
    ngram_counts,
)
from linkloom.llm.quality import fit_quality_classifier, score_quality, subword_counts
from linkloom.llm.sampling import SampleLimits, sample_examples, text_summary
from tests.llm.corpus import SYLLABLES, documents, make_junk_text, prose, with_clashes
from tests.support import collect_by_key, collect_sorted, table

LANGUAGES = list(SYLLABLES)
LABEL_SCHEMA = "doc_id bigint, quality int"


def make_multilingual_rows(ids, num_words=30):
    return [(n, prose(n, num_words, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in ids]


@pytest.fixture(scope="module")
def language_classifier():
    dirty_rows = [
        (None, prose(0), "north"),
        (900, None, "west"),
        (901, "123", "west"),
        (902, "abc", None),
    ]
    return fit_language_classifier(
        with_clashes(documents(make_multilingual_rows(range(90)) * 2 + dirty_rows))
    )


def test_identifies_languages_of_held_out_documents(language_classifier):
    assert language_classifier.languages == ("east", "north", "south")
    result_df = identify_languages(
        documents(make_multilingual_rows(range(100, 250), 6)), language_classifier
    )
    assert (
        result_df.filter("lang = lang_pred AND lang_score BETWEEN 0.5 AND 1").count()
        == 150
    )


def test_identify_languages_handles_edge_cases(language_classifier):
    mostly_east = f"{prose(1, 200)} {prose(2, 40_000, 'east')}"
    texts = [None, "", "12 — ½ 😀", "ЩАКА", mostly_east]
    docs_df = with_clashes(documents([*enumerate(texts), (3, "ЩАКА"), (None, "ЩАКА")]))
    result_df = identify_languages(docs_df, language_classifier)
    assert result_df.columns == [*docs_df.columns, "lang_score"]
    _, languages, scores = zip(
        *collect_sorted(result_df.select("doc_id", "lang_pred", "lang_score"))
    )
    assert languages == ("und",) * 3 + ("east",) * 4
    assert scores[:3] == (0, 0, 0) and scores[3] == scores[4] == scores[6] > 0.5


def test_batch_predictions_match_single_row_predictions(language_classifier):
    texts = pa.array(["th", "", "ue ll", "я", None, "7"]).fill_null("")
    expected = [
        language_classifier.predict(texts[n : n + 1])[0].as_py()
        for n in range(len(texts))
    ]
    assert language_classifier.predict(texts).to_pylist() == expected


@pytest.mark.parametrize("count", [ngram_counts, subword_counts])
@pytest.mark.parametrize("length", [3000, 3001, 3090, 3400])
def test_windowed_counts_match_full_text_counts(monkeypatch, count, length):
    text = " ".join(
        f"{prose(n, 9, LANGUAGES[n % 3])} {make_junk_text(n)}" for n in range(20)
    )[:length]
    [expected] = count(pa.array([text]))
    monkeypatch.setattr(features, "_WINDOW", 500)
    monkeypatch.setattr(features, "_OVERLAP", 100)
    assert np.array_equal(*count(pa.array([text])), expected)


@pytest.mark.parametrize("count", [ngram_counts, subword_counts])
def test_long_text_is_windowed_when_batched_with_short_texts(monkeypatch, count):
    texts = pa.array([prose(1, 5), "", prose(2, 900), make_junk_text(0), prose(3, 5)])
    max_lengths = []
    expected_counts = list(count(texts))

    def count_spy(batch):
        max_lengths.append(max(map(len, batch.to_pylist())))
        return count.__wrapped__(batch)

    monkeypatch.setattr(features, "_WINDOW", 500)
    monkeypatch.setattr(features, "_OVERLAP", 100)
    for actual, expected in zip(
        features.in_windows(count_spy)(texts), expected_counts, strict=True
    ):
        assert np.array_equal(actual, expected)
    assert max(max_lengths) <= 600


@pytest.mark.parametrize(
    "stretch", ["x" * 1700, " " * 1700, f"{'я' * 800} {'я' * 800}"], ids="xsr"
)
def test_windowed_counts_handle_words_and_whitespace_longer_than_window(
    monkeypatch, stretch
):
    texts = pa.array([f"{prose(1, 40)} again {stretch} again {prose(2, 40)}"])
    [expected] = subword_counts(texts)
    monkeypatch.setattr(features, "_WINDOW", 500)
    monkeypatch.setattr(features, "_OVERLAP", 100)
    assert np.array_equal(*subword_counts(texts), expected)


def test_stronger_l1_penalty_gives_sparser_weights(language_classifier):
    docs_df = documents(make_multilingual_rows(range(90)))
    sparse_classifier = fit_language_classifier(docs_df, settings=FtrlSettings(l1=1))
    assert (
        0
        < len(sparse_classifier.weights.values)
        < len(language_classifier.weights.values) / 2
    )


def test_model_stays_small_with_hundreds_of_languages():
    def make_text(seed):
        rng = Random(seed)
        alphabet = [chr(0x4E00 + 5 * (seed % 300) + n) for n in range(5)]
        return " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(12))

    docs_df = documents([(n, make_text(n), f"lang{n % 300}") for n in range(3300)])
    classifier = fit_language_classifier(docs_df.filter("doc_id >= 300"))
    assert len(classifier.languages) == 300 and len(classifier.weights.values) < 100_000
    held_out_df = identify_languages(docs_df.filter("doc_id < 300"), classifier)
    assert held_out_df.filter("lang = lang_pred").count() == 300


def test_language_ties_are_broken_alphabetically():
    classifier = fit_language_classifier(
        documents([(1, "same", "b"), (2, "same", "a")])
    )
    assert classifier.predict(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "a", "lang_score": 0.5}
    ]


def reference_ngram_buckets(text: str, ngram_sizes) -> Counter:
    def hash_to_bucket(ngram: str) -> int:
        value = 1
        for character in ngram:
            value = (value ^ value >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
        return value >> 32 - features.BUCKET_BITS

    return Counter(
        hash_to_bucket(text[i : i + n])
        for n in ngram_sizes
        for i in range(len(text) - n + 1)
    )


def test_language_classifier_matches_reference_implementation():
    rows = make_multilingual_rows(range(9), 8)
    settings = FtrlSettings()
    classifier = fit_language_classifier(documents(rows))
    languages = sorted(LANGUAGES)

    def count_ngrams(text):
        return reference_ngram_buckets(
            " ".join(["", *re.findall(r"\w+", text.lower()), ""]), (1, 2, 3)
        )

    def tf_idf(text):
        idf = {b: 1 + np.log(10 / (1 + doc_freqs[b])) for b in count_ngrams(text)}
        values = {
            b: (1 + np.log(count)) * idf[b] for b, count in count_ngrams(text).items()
        }
        return np.array([values.get(b, 0) for b in doc_freqs]) / math.hypot(
            *values.values()
        )

    doc_freqs = Counter(bucket for _, text, _ in rows for bucket in count_ngrams(text))
    inputs = np.array([tf_idf(text) for _, text, _ in rows])
    targets = np.equal.outer([lang for *_, lang in rows], languages)
    weights = z = n = np.zeros((len(doc_freqs), 3))
    # These few rows fit in a single batch, and none are held out for temperature scaling.
    for _ in range(settings.epochs):
        g = inputs.T @ (softmax(inputs @ weights) - targets) * (inputs.T @ targets > 0)
        z = z + g - (np.sqrt(n + g * g) - np.sqrt(n)) / settings.alpha * weights
        n = n + g * g
        step = 1 / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)
        weights = np.where(
            abs(z) > settings.l1, (np.sign(z) * settings.l1 - z) * step, 0
        )
    for text in ["Ther, ción!", prose(50, 3, "east"), "xyz"]:
        probs, [actual] = softmax(tf_idf(text) @ weights), classifier.predict(
            pa.array([text])
        )
        expected = [languages[probs.argmax()], pytest.approx(probs.max(), abs=1e-4)]
        assert list(actual.as_py().values()) == expected


def test_windowed_counts_handle_windows_without_letters(monkeypatch):
    [expected] = ngram_counts(text := pa.array(["abc " + "😀" * 3000]))
    monkeypatch.setattr(features, "_WINDOW", 500)
    monkeypatch.setattr(features, "_OVERLAP", 100)
    assert np.array_equal(*ngram_counts(text), expected)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    classes = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(3 * logits, classes) == pytest.approx(3, rel=0.1)


def test_empty_training_set_predicts_undetermined_language():
    classifier = fit_language_classifier(documents([]))
    result_df = identify_languages(documents([(1, "text")]), classifier)
    assert collect_sorted(result_df.select("lang_pred", "lang_score")) == [("und", 0)]
    assert identify_languages(documents([]), classifier).collect() == []


def test_sample_is_bounded_balanced_deduplicated_and_independent_of_partitioning():
    rows = [(n, prose(n, 5), "north") for n in range(300)] + make_multilingual_rows(
        range(1, 31, 3), 5
    )
    rows += [(0, "copied", "north")] * 200 + [(999, "too long " * 500, "south")]

    def draw_sample(num_partitions):
        docs_df = documents(rows).repartition(num_partitions)
        labelled_df = docs_df.select(*text_summary(), col("lang").alias("label"))
        sampled_texts, labels = sample_examples(
            docs_df, labelled_df, SampleLimits(40, 3000), balanced=True
        )
        return list(zip(sampled_texts.to_pylist(), labels))

    sample = draw_sample(1)
    assert sample == draw_sample(5) and set(sample) <= {row[1:] for row in rows}
    assert len(set(sample)) == len(sample) == 39
    assert sum(lang == "south" for _, lang in sample) == 10


@pytest.mark.parametrize("short_texts, least_drawn", [(400, 150), (0, 3)])
def test_long_texts_dominate_sample_only_without_short_texts(short_texts, least_drawn):
    rows = [(n, prose(n, 5)) for n in range(short_texts)]
    docs_df = documents(rows + [(n, prose(n, 600)[:2000]) for n in range(400)])
    labelled_df = docs_df.select(*text_summary(), lit(1).alias("label"))
    sampled_texts, _ = sample_examples(
        docs_df, labelled_df, SampleLimits(800, 8000), balanced=False
    )
    lengths = [len(text) for text in sampled_texts.to_pylist()]
    assert len(lengths) >= least_drawn and sum(lengths) <= 8000 and 2000 in lengths


@pytest.fixture(scope="module")
def quality_classifier():
    texts = [(n, prose(n) if n % 4 else make_junk_text(n)) for n in range(120)]
    labels = [(n, int(n % 4 > 0)) for n in range(120)]
    texts += [texts[0], (None, "no id"), (500, None), (501, "unsure")]
    labels += [labels[0], (None, 1), (500, 0), (501, None), (501, 7), (502, 1)]
    return fit_quality_classifier(
        *map(with_clashes, (documents(texts), table(labels, LABEL_SCHEMA)))
    )


def test_separates_held_out_junk_from_prose(quality_classifier):
    docs_df = documents(
        [(n, prose(n) if n % 4 else make_junk_text(n)) for n in range(200, 400)]
    )
    scores = collect_by_key(
        score_quality(docs_df, quality_classifier).select("doc_id", "quality_score")
    )
    assert {n for n, score in scores.items() if score < 0.5} == set(range(200, 400, 4))


def test_quality_scores_match_mean_embedding_reference(quality_classifier):
    texts = [prose(500, 6), "So so so, Ñ!", "th | er", ""]
    expected = {}
    for doc_id, text in enumerate(texts):
        words, counts = text.split(), reference_ngram_buckets(f" {text} ", (2, 3, 4))
        hashes = (xxhash.xxh3_64_intdigest(word.encode()) % 2**32 for word in words)
        counts.update(value >> 32 - features.BUCKET_BITS for value in hashes)
        counts[0] = 16 * (counts[0] + sum(a == b for a, b in zip(words, words[1:])))
        mean_embedding = np.mean(
            quality_classifier.vectors[list(counts.elements())], axis=0
        )
        low_logit, high_logit = (
            quality_classifier.output @ mean_embedding + quality_classifier.bias
        )
        expected[doc_id] = 1 / (1 + math.exp(low_logit - high_logit))
    scored_df = score_quality(documents(enumerate(texts)), quality_classifier)
    assert collect_by_key(scored_df.select("doc_id", "quality_score")) == pytest.approx(
        expected, rel=1e-3
    )


def test_score_quality_handles_edge_cases(quality_classifier):
    junk_with_prose_prefix = f"{prose(1, 2000)} {make_junk_text(0) * 2000}"
    docs = [
        (0, None),
        (1, ""),
        (2, junk_with_prose_prefix),
        (3, prose(9)),
        (None, prose(9)),
    ]
    docs = with_clashes(documents(docs)).withColumn("quality_score", lit("old"))
    scored_df = score_quality(docs, quality_classifier)
    assert scored_df.columns == docs.columns
    scores = collect_by_key(scored_df.select("doc_id", "quality_score"))
    assert 0 <= scores[0] == scores[1] <= 1
    assert scores[2] < 0.5 < scores[3] == scores[None]
    assert score_quality(documents([]), quality_classifier).collect() == []


def test_long_example_is_featurized_once_across_epochs(monkeypatch):
    long_text, featurized_texts = prose(0, 12_000), []

    def subword_counts_spy(texts):
        featurized_texts.extend(texts.to_pylist())
        return subword_counts(texts)

    docs_df = documents(
        [(0, long_text), *((n, make_junk_text(n)) for n in range(1, 40))]
    )
    labels_df = table([(n, int(n == 0)) for n in range(40)], LABEL_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(quality, "subword_counts", subword_counts_spy)
        classifier = fit_quality_classifier(docs_df, labels_df)
    assert featurized_texts.count(long_text) == 1
    high_quality_df = score_quality(docs_df, classifier).filter("quality_score >= 0.5")
    assert collect_sorted(high_quality_df.select("doc_id")) == [(0,)]


@pytest.mark.parametrize("labels, low, high", [([], 0.5, 0.5), ([(1, 1)], 0.51, 1)])
def test_quality_classifier_handles_empty_or_single_label_training_set(
    labels, low, high
):
    docs_df = documents([(1, prose(1)), (2, prose(2))])
    scored_df = score_quality(
        docs_df, fit_quality_classifier(docs_df, table(labels, LABEL_SCHEMA))
    )
    assert all(low <= row.quality_score <= high for row in scored_df.collect())
