"""A quality classifier on supervised subword embeddings (Joulin et al., EACL 2017).

Words and character n-grams are hashed to buckets, each with a learned embedding. A document is
represented by its mean embedding, and a softmax layer classifies it as low or high quality.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkloom.llm.arrays import offsets_to_row_indices
from linkloom.llm.features import (
    BUCKETS,
    FEATURE_SLICE_BYTES,
    Occurrences,
    SparseRows,
    character_ngrams,
    code_points,
    in_windows,
    softmax,
)
from linkloom.llm.sampling import (
    SampleLimits,
    sample_examples,
    shuffled_batches,
    text_summary,
)
from linkloom.llm.tasks import map_texts
from linkloom.llm.text import Words, as_strings

_NGRAM_SIZES = (2, 3, 4)
_TEXTS_AT_ONCE = 16
# Weighted so that a repeated word contributes about as much as its character n-grams do.
_REPEAT_BUCKET, _REPEAT_WEIGHT = 0, 16


@dataclass(frozen=True)
class SgdSettings:
    """SGD hyperparameters. Small samples train for extra epochs to reach ``least_steps``.

    Both learning rates decay linearly to 0. The output layer's rate is much lower because every
    example updates it, whereas each example updates only a few embeddings.
    """

    dimensions: int = 16
    vector_rate: float = 0.5
    output_rate: float = 0.002
    epochs: int = 4
    least_steps: int = 4000
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """Model parameters: an embedding per bucket, and softmax weights and a bias per label."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: SgdSettings = SgdSettings(),
) -> QualityClassifier:
    """Train a classifier on ``(doc_id, text)`` documents and ``(doc_id, quality)`` labels.

    The training set is a uniform sample, within ``limits``, of the documents labelled 0 or 1. Other
    labels and null ids are ignored, and duplicate rows count once. If there are no examples, the
    classifier scores every text 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    valid_labels = valid_labels.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).distinct()
    labelled = (
        documents.select("doc_id", *text_summary())
        .distinct()
        .join(valid_labels, "doc_id")
    )
    texts, targets = sample_examples(documents, labelled, limits, balanced=False)
    return _train_sgd(texts, targets, settings)


def score_quality(documents: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, computed only from the full ``text``.

    Null text is treated as empty. Rows are scored independently without a shuffle, so duplicate
    rows get the same score. An existing ``quality_score`` column is overwritten, and all other
    columns pass through unchanged. Empty input produces empty output.
    """
    # Averaging commutes with the linear layer, so tasks need only each bucket's two logits.
    bucket_logits = classifier.output @ classifier.vectors.T
    logits_bc = documents.sparkSession.sparkContext.broadcast(bucket_logits)
    bias = classifier.bias

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            softmax(_normalized_features(texts).logits(logits_bc.value) + bias)[:, 1]
        )

    scores = map_texts(documents, score_texts, "double", FEATURE_SLICE_BYTES)
    return documents.withColumn("quality_score", scores)


def _word_counts(texts: pa.Array, *others: Occurrences) -> SparseRows:
    """Count each text's words, consecutive word repeats, and any extra features in ``others``."""
    words = Words.of(texts)
    rows = offsets_to_row_indices(words.offsets, np.uint32)
    repeats = rows[1:][(words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])]
    occurrences = [
        (rows, words.hashes().astype(np.uint32)),
        (repeats, np.zeros_like(repeats)),
    ]
    counts = SparseRows.count([*occurrences, *others], len(texts))
    counts.values[counts.buckets == _REPEAT_BUCKET] *= _REPEAT_WEIGHT
    return counts


@partial(in_windows, uncut=_word_counts)
def subword_counts(texts: pa.Array) -> SparseRows:
    """Count each text's words and character n-grams, preserving case and punctuation.

    A mean embedding cannot capture consecutive repeats of a word, so these are also counted in one
    additional feature.
    """
    return _word_counts(
        texts, *character_ngrams(*code_points(as_strings(texts)), _NGRAM_SIZES)
    )


def _normalized_features(texts: pa.Array) -> SparseRows:
    counts = subword_counts(texts)
    return counts.normalised(counts.values, norm=1)


def _shuffled_examples(
    texts: pa.Array, epochs: int, rng: np.random.Generator
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield ``(index, (buckets, weights))`` for each text, reshuffling every epoch.

    A small sample trains for hundreds of epochs, so the features of long texts are cached.
    """
    is_long = pc.binary_length(texts).to_numpy() > FEATURE_SLICE_BYTES
    cached = {
        i: row
        for i in np.flatnonzero(is_long)
        for row in _normalized_features(texts.slice(i, 1))
    }
    short_texts = pc.if_else(is_long, "", texts)
    for batch in shuffled_batches(np.arange(len(texts)), _TEXTS_AT_ONCE, epochs, rng):
        yield from (
            (i, cached.get(i, row))
            for i, row in zip(batch, _normalized_features(short_texts.take(batch)))
        )


def _train_sgd(
    texts: pa.Array, labels: list[int], settings: SgdSettings
) -> QualityClassifier:
    """Minimize the log loss with stochastic gradient descent, one example at a time.

    Embeddings are initialized to 0 so that buckets unseen in training stay neutral.
    """
    rng = np.random.default_rng(settings.seed)
    vectors = np.zeros((BUCKETS, settings.dimensions), np.float32)
    output = rng.normal(0, settings.dimensions**-0.5, (2, settings.dimensions))
    output = output.astype(np.float32)
    bias = np.zeros(2, np.float32)
    epochs = max(settings.epochs, math.ceil(settings.least_steps / max(len(texts), 1)))
    for step, (index, (buckets, weights)) in enumerate(
        _shuffled_examples(texts, epochs, rng)
    ):
        decay = 1 - step / (epochs * len(texts))
        active_vectors = vectors.take(buckets, axis=0)
        mean_vector = weights @ active_vectors
        errors = softmax(output @ mean_vector + bias)
        errors[labels[index]] -= 1
        # Divide by the squared weight norm so the mean's step size is independent of text length.
        learning_rate = settings.vector_rate * decay / (weights @ weights)
        vectors[buckets] = active_vectors - np.outer(
            weights * learning_rate, errors @ output
        )
        output -= settings.output_rate * decay * np.outer(errors, mean_vector)
        bias -= settings.output_rate * decay * errors
    return QualityClassifier(vectors, output, bias)
