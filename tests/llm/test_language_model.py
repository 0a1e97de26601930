"""Tests for the language model: gradients, normalisation, training and scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm.language_model import _tokenize, fit_language_model, score_documents
from linkloom.llm.log_bilinear import LogBilinear, LogBilinearSettings
from tests.llm.corpus import documents, prose, with_clashes
from tests.support import collect_by_key, collect_sorted


def make_random_network(context_size=2, stddev=0.5):
    settings = LogBilinearSettings(context=context_size, dimensions=3, class_levels=0)
    network = LogBilinear(np.array([0.5, 0.3, 0.2]), settings)
    network.state[:] = np.random.default_rng(0).normal(0, stddev, len(network.state))
    return network


def test_gradient_matches_finite_differences_of_nce_loss():
    network = make_random_network()
    units = np.array([0, 2, 2, 1, 0])
    noise = np.array([[1, 1, 2, 0]])
    contexts = network.contexts(units, np.array([0, 3, 5]))
    assert contexts.tolist() == [[3, 3], [0, 3], [2, 0], [3, 3], [1, 3]]

    def loss(params):
        inputs, positions, outputs = np.split(params, [12, 30])
        predicted = inputs.reshape(4, 3)[contexts].reshape(5, 6) @ positions.reshape(
            6, 3
        )
        logits = np.column_stack([predicted, np.ones(5)]) @ outputs.reshape(
            3, 4
        ).T - np.log(4)
        target_logits = logits[np.arange(5), units]
        noise_logits = logits[:, noise[0]]
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        )

    params = network.state[:42].astype(np.float64)
    numerical_grad = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(42)
    ]
    assert network.gradient(contexts, units, noise) == pytest.approx(
        numerical_grad, abs=1e-4
    )


@pytest.mark.parametrize("context, spread", [(1, 0.5), (3, 0.5), (2, 5)])
def test_probabilities_sum_to_one_in_every_context(context, spread):
    contexts = np.random.default_rng(1).integers(0, 4, (20, context)).repeat(3, axis=0)
    log_probs = make_random_network(context, spread).log_probabilities(
        contexts, np.tile([0, 1, 2], 20)
    )
    assert np.exp(log_probs).reshape(20, 3).sum(axis=1) == pytest.approx(
        np.ones(20), abs=1e-3
    )


def make_factored_network(num_units, class_levels=2):
    unigram = 1 / np.arange(1, num_units + 1)
    settings = LogBilinearSettings(dimensions=3, class_levels=class_levels)
    network = LogBilinear(unigram / unigram.sum(), settings)
    network.state[:] = np.random.default_rng(0).normal(0, 0.5, len(network.state))
    assert len(network.tables()[-1][0]) > num_units + 1
    return network


def test_probabilities_sum_to_one_over_many_classes():
    contexts = np.array([[5000, 5000], [0, 4999], [3000, 7]]).repeat(5000, axis=0)
    log_probs = make_factored_network(5000).log_probabilities(
        contexts, np.tile(np.arange(5000), 3)
    )
    assert np.exp(log_probs).reshape(3, 5000).sum(axis=1) == pytest.approx(
        np.ones(3), abs=1e-5
    )


def test_gradient_matches_finite_differences_with_classes_and_secondary_units():
    network = make_factored_network(6, class_levels=1)
    units = np.array([0, 5, 5, 1, 3])
    noise = np.array([[1, 1, 4, 0]])
    offsets = np.array([0, 3, 5])
    class_rows = np.repeat([6, 7], 3)
    primary_contexts = network.contexts(units, offsets)
    contexts = network.contexts(units, offsets, np.where(units == 5, 4, -1))

    def loss(params):
        inputs, positions, outputs = np.split(params, [21, 39])
        vectors = (
            inputs.reshape(7, 3)[primary_contexts]
            + (primary_contexts == 5)[..., None] * inputs[12:15]
        )
        predicted = vectors.reshape(5, 6) @ positions.reshape(6, 3)
        logits = np.column_stack([predicted, np.ones(5)]) @ outputs.reshape(
            8, 4
        ).T - np.log(4)
        level_logits = np.stack([logits[:, :6], logits[:, class_rows]])
        target_logits = level_logits[:, np.arange(5), units]
        noise_logits = level_logits[:, :, noise[0]]
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        )

    params = network.state[:71].astype(np.float64)
    numerical_grad = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(71)
    ]
    assert network.gradient(contexts, units, noise) == pytest.approx(
        numerical_grad, abs=1e-4
    )


def make_cyclic_tokens(seed: int) -> list[str]:
    return [f"w{(seed + n) % 20}" for n in range(400)]


def test_learns_word_order():
    model = fit_language_model(
        documents([(n, " ".join(make_cyclic_tokens(n))) for n in range(900)])
    )
    ordered_tokens = make_cyclic_tokens(7)[:100]
    texts = [
        " ".join(ordered_tokens),
        " ".join(random.Random(0).sample(ordered_tokens, 100)),
    ]
    scored_df = score_documents(documents(enumerate(texts)), model)
    scores = collect_by_key(scored_df.select("doc_id", "unigram_score", "score"))
    assert scores[0][0] == pytest.approx(scores[1][0])
    assert scores[1][1] < scores[0][0] < 3 * scores[0][1] < 0


def test_learns_word_order_for_rare_words_in_large_vocabulary():
    words = [f"w{n}" for n in range(3000)]
    texts = [" ".join(words[n:] + words[:2500]) for n in range(200)]
    model = fit_language_model(documents(enumerate(texts)))
    texts = [
        " ".join(words[-400:]),
        " ".join(random.Random(0).sample(words[-400:], 400)),
    ]
    scores = collect_by_key(
        score_documents(documents(enumerate(texts)), model).select("doc_id", "score")
    )
    assert scores[0] > scores[1] + 1
    assert len(model.vocabulary.value.hashes) == len(words) + 1


def test_perplexity_is_stable_across_partition_and_shard_counts(monkeypatch):
    train_df = documents(
        [(n, " ".join(make_cyclic_tokens(n) + [f"once{n}"])) for n in range(3000)]
    )

    def compute_perplexity(num_partitions, shard_bytes):
        model = fit_language_model(
            train_df.repartition(num_partitions), shard_bytes=shard_bytes
        )
        row = score_documents(
            documents([(0, " ".join(make_cyclic_tokens(3)))]), model
        ).first()
        return 10 ** (-row.score / row.n_tokens)

    baseline_perplexity = compute_perplexity(1, 1 << 24)
    assert baseline_perplexity < 1.2 and compute_perplexity(
        64, 1 << 24
    ) == pytest.approx(baseline_perplexity)
    single_merge_perplexity = compute_perplexity(64, 1 << 19)
    monkeypatch.setattr("linkloom.llm.language_model._COPIES_PER_MERGE", 2)
    assert compute_perplexity(64, 1 << 19) == pytest.approx(
        single_merge_perplexity, rel=0.01
    )
    assert single_merge_perplexity < 1.15 * baseline_perplexity


def test_scores_match_reference_with_capped_vocabulary():
    settings = LogBilinearSettings(max_units=40, class_levels=0)
    train_texts = [prose(n, 400) for n in range(40)]
    model = fit_language_model(
        documents(enumerate(train_texts)), settings, head_size=50
    )
    counts = Counter(word for text in train_texts for word in [*text.split(), ""])
    (inputs, _), (positions, _), (outputs, _) = model.network.tables()
    assert len(outputs) == 40 < len(counts) / 50

    text = prose(99, 30) + " unseen th"
    unigram = model.network.unigram
    expected = 0
    vectors = [inputs[-1]] * 2
    word_units = zip(
        [*text.split(), ""], *model.vocabulary.value.units(_tokenize(pa.array([text])))
    )
    for word, unit, secondary_unit in word_units:
        predicted = np.append(np.concatenate(vectors[:-3:-1]) @ positions, 1)
        unnormalised_probs = unigram * np.exp(outputs @ predicted)
        target = unit if counts[word] else -1
        prob_within_unit = (
            (counts[word] + 0.1)
            / (counts.total() + 0.1 * (len(counts) + 1))
            / unigram[target]
        )
        expected += math.log10(
            unnormalised_probs[target] / unnormalised_probs.sum() * prob_within_unit
        )
        vectors.append(
            inputs[unit] + (inputs[secondary_unit] if secondary_unit >= 0 else 0)
        )
    row = score_documents(documents([(0, text)]), model).first()
    assert row.score == pytest.approx(expected, abs=1e-3) != row.unigram_score


def test_rare_words_use_hashed_embeddings_regardless_of_broadcast_size():
    words = [f"w{n}" for n in range(3000)]
    train_df = documents([(0, " ".join(words * 3))])
    rare_words = words[900:1000]
    docs_df = documents(
        enumerate(map(" ".join, [rare_words, rare_words[::-1], ["w1", "unseen", "w2"]]))
    )
    models = [fit_language_model(train_df, head_size=size) for size in (1, 10_000)]
    small_head_scores, full_head_scores = (
        collect_by_key(score_documents(docs_df, model).select("doc_id", "score"))
        for model in models
    )
    assert abs(full_head_scores[0] - full_head_scores[1]) > 1e-3
    assert small_head_scores == pytest.approx(full_head_scores, abs=1e-5)


@pytest.mark.parametrize("head_size", [1, 30, 10_000])
def test_counts_are_exact_regardless_of_broadcast_size(head_size, as_if_large):
    train_rows = [
        *enumerate(map(prose, range(20))),
        (None, "É é A"),
        (30, None),
        (30, None),
    ]
    rows = [
        *train_rows,
        (31, ""),
        (32, "unseen " * 50 + "a\x0bÉ"),
        (33, prose(99, 30_000)),
    ]

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    model = fit_language_model(with_clashes(documents(train_rows)), head_size=head_size)
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert len(model.head.value.tokens) <= head_size
    scored_rows = score_documents(with_clashes(documents(rows)), model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        token_counts = [counts[token] for token in tokenize(dict(rows)[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.unigram_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert row.score == pytest.approx(row.unigram_score, rel=0.1)


def test_rare_and_unseen_words_split_unit_probability_by_smoothed_count():
    settings = LogBilinearSettings(min_count=4)
    model = fit_language_model(documents([(1, "a a a a a b b b b c c c d")]), settings)
    scored_df = score_documents(documents(enumerate(["c", "d", "unseen"])), model)
    probs = np.array(
        [10**score for _, score in collect_sorted(scored_df.select("doc_id", "score"))]
    )
    assert probs / probs[-1] == pytest.approx([31, 11, 1])
    assert model.network.unigram == pytest.approx(np.array([5.1, 4.1, 5.4]) / 14.6)


def test_handles_empty_input():
    model = fit_language_model(documents([]))
    assert collect_sorted(score_documents(documents([(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0)
    ]
    assert score_documents(documents([]), model).collect() == []
