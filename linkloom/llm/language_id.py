"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

The weights are fitted with FTRL-Proximal (McMahan et al., KDD 2013), whose elastic-net penalty
leaves most of them at exactly 0. Each language has weights only for the n-grams in its own
examples, so the sample size bounds the model size regardless of the number of languages. The
probabilities are calibrated by temperature scaling on held-out examples (Guo et al., ICML 2017).
"""

import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from linkloom.llm.features import (
    BUCKETS,
    FEATURE_SLICE_BYTES,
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
from linkloom.llm.tasks import Batches, map_batches, map_texts
from linkloom.llm.text import as_strings, text_slices

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3)
_FIRST_COMBINING_MARK = 0x300
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL-Proximal hyperparameters.

    The per-weight learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.1
    epochs: int = 4
    batch_size: int = 16


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model with one ``idf`` value per hash bucket and one ``weights`` row per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: SparseRows
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, breaking ties by name."""
        best_class = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            logits = _tf_idf(texts, self.idf).logits(self.weights.dense())
            probs = softmax(logits / self.temperature)
            has_letter = _has_letter(texts)
            best_class = np.where(has_letter, probs.argmax(axis=1), best_class)
            score = np.where(has_letter, probs.max(axis=1), score)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_class)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "lang_score"]
        )


def fit_language_classifier(
    documents: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: FtrlSettings = FtrlSettings(),
) -> LanguageClassifier:
    """Train a classifier on the ``(text, lang)`` rows where both columns are non-null.

    Document frequencies are computed over all of those rows. The weights and temperature are
    fitted on a deduplicated, class-balanced sample bounded by ``limits``. If no example contains a
    letter, the classifier has no languages.
    """
    labelled = documents.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    summaries = labelled.select(*text_summary(), col("lang").alias("label"))
    texts, labels = sample_examples(labelled, summaries, limits, balanced=True)
    idf = _inverse_document_frequencies(labelled)
    has_letter = _has_letter(texts)
    if not has_letter.any():
        return LanguageClassifier((), idf, fit_ftrl([], [], settings), 1.0)

    texts = texts.filter(has_letter)
    languages, classes = np.unique(
        np.array(labels, object)[has_letter], return_inverse=True
    )
    is_holdout = np.zeros(len(texts), bool)
    supports = []
    for class_index in range(len(languages)):
        examples = np.flatnonzero(classes == class_index)
        is_holdout[examples[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
        is_seen = np.zeros(BUCKETS, bool)
        for chunk in text_slices(
            texts.take(examples[~is_holdout[examples]]), FEATURE_SLICE_BYTES
        ):
            is_seen[ngram_counts(chunk).buckets] = True
        supports.append(np.flatnonzero(is_seen))
    batch_indices = shuffled_batches(
        np.flatnonzero(~is_holdout),
        settings.batch_size,
        settings.epochs,
        np.random.default_rng(0),
    )
    batches = (
        (_tf_idf(texts.take(indices), idf), classes[indices])
        for indices in batch_indices
    )
    weights = fit_ftrl(batches, supports, settings)
    holdout_slices = text_slices(texts.filter(is_holdout), FEATURE_SLICE_BYTES)
    logits = [
        row
        for chunk in holdout_slices
        for row in _tf_idf(chunk, idf).logits(weights.dense())
    ]
    temperature = (
        fit_temperature(np.array(logits), classes[is_holdout]) if logits else 1.0
    )
    return LanguageClassifier(tuple(languages), idf, weights, temperature)


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, using only the full ``text`` column.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the classifier
    has no languages. Rows are scored independently with no shuffle, so duplicate rows get identical
    results. Existing ``lang_pred`` and ``lang_score`` columns are overwritten, and all other
    columns pass through unchanged. Empty input returns no rows.
    """
    broadcast_classifier = documents.sparkSession.sparkContext.broadcast(classifier)
    prediction = map_texts(
        documents,
        lambda texts: broadcast_classifier.value.predict(texts),
        "lang_pred string, lang_score double",
        FEATURE_SLICE_BYTES,
    )
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "lang_score")}
    )


def fit_ftrl(
    batches: Iterable[tuple[SparseRows, np.ndarray]],
    supports: Sequence[np.ndarray],
    settings: FtrlSettings,
) -> SparseRows:
    """Train on ``(features, classes)`` batches and return the non-zero weights of each class.

    ``supports`` lists, for each class, the buckets that may have a non-zero weight.
    """
    weight_classes = offsets_to_row_indices(
        lengths_to_offsets(list(map(len, supports))), np.int32
    )
    buckets = np.concatenate([[], *supports]).astype(np.int32)
    bucket_order = np.argsort(buckets, kind="stable")
    bucket_offsets = lengths_to_offsets(np.bincount(buckets, minlength=BUCKETS))
    # The paper's per-weight accumulators: z sums adjusted gradients and n sums squared gradients.
    z_state = np.zeros(len(buckets), np.float32)
    n_state = np.zeros_like(z_state)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        denominator = (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
        return -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0) / denominator

    for features, classes in batches:
        active_buckets, columns = np.unique(features.buckets, return_inverse=True)
        inputs = np.zeros((len(features), len(active_buckets)), np.float32)
        inputs[offsets_to_row_indices(features.offsets), columns] = features.values
        lengths = bucket_offsets[active_buckets + 1] - bucket_offsets[active_buckets]
        weight_indices = bucket_order[
            concat_ranges(bucket_offsets[active_buckets], lengths)
        ]
        coords = (
            offsets_to_row_indices(lengths_to_offsets(lengths)),
            weight_classes[weight_indices],
        )
        z, n = z_state[weight_indices], n_state[weight_indices]
        weights = np.zeros((len(active_buckets), len(supports)), np.float32)
        weights[coords] = compute_weights(z, n)
        errors = softmax(inputs @ weights)
        errors[np.arange(len(features)), classes] -= 1
        gradient = (inputs.T @ errors)[coords]
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / settings.alpha
        z_state[weight_indices] = z + gradient - sigma * weights[coords]
        n_state[weight_indices] = n + gradient**2
    weights = compute_weights(z_state, n_state)
    nonzero = np.flatnonzero(weights)
    offsets = lengths_to_offsets(
        np.bincount(weight_classes[nonzero], minlength=len(supports))
    )
    return SparseRows(offsets, buckets[nonzero], weights[nonzero])


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """Find the softmax temperature in [1/16, 16] that minimises the log loss, by bisection.

    Labels are smoothed by one pseudo-example to avoid overconfidence when there are no errors.
    """
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[classes] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )
    low, high = 1 / 16, 16.0
    for _ in range(40):
        temperature = (low * high) ** 0.5
        if ((softmax(logits / temperature) - targets) * logits).sum() > 0:
            low = temperature
        else:
            high = temperature
    return temperature


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


@cache
def _letter_lookup_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


@in_windows
def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count character n-grams of lowercased words, treating digits and punctuation as spaces."""
    codes, text_ids = code_points([text.lower() for text in as_strings(texts)])
    in_word = _letter_lookup_table().take(codes) | (codes >= _FIRST_COMBINING_MARK)
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[
        np.searchsorted(text_ids, np.arange(len(texts), dtype=text_ids.dtype))
    ] = True
    ngrams = character_ngrams(
        (codes * in_word)[keep_mask], text_ids[keep_mask], _NGRAM_SIZES
    )
    return SparseRows.count(ngrams, len(texts))


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = ngram_counts(texts)
    return counts.normalised(
        (1 + np.log(counts.values)) * idf.take(counts.buckets), norm=2
    )


def _inverse_document_frequencies(documents: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each bucket.

    Each task emits its partial counts once. An extra bucket holds the total document count.
    """

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for texts in text_slices(batch["text"], FEATURE_SLICE_BYTES):
                np.add.at(counts, ngram_counts(texts).buckets, 1)
            counts[BUCKETS] += len(batch)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero, "texts": counts[nonzero]})

    partial_counts = map_batches(
        documents.select("text"), count_partition, "bucket bigint, texts bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.zeros(BUCKETS + 1)
    counts[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + counts[BUCKETS]) / (1 + counts[:BUCKETS]))).astype(
        np.float32
    )
