"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the preceding units (vocabulary entries) are multiplied by per-position matrices
and summed into a predicted vector. A unit's logit is its log unigram probability, plus a bias, plus
the dot product of its output embedding and the predicted vector. An untrained model is therefore
the unigram model.

The softmax is hierarchical (Goodman, 2001): a unit's probability is that of its class times its
probability within the class. Classes have embeddings and logits like units, and can be grouped into
higher-level classes. Scoring a token thus needs few logits, and training updates are sparse.

A context word can add a second unit's embedding to its first, so words that collide on one unit
still get different embeddings (Svenstrup et al., "Hash Embeddings", NeurIPS 2017).
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from linkloom.llm.arrays import offsets_to_row_indices, run_offsets
from linkloom.validation import require_at_least_one

# Number of examples that share noise samples, so the noise can be scored with a matrix product.
_NOISE_GROUP_SIZE = 64
_BATCH_SIZE = 64 * _NOISE_GROUP_SIZE
# Initial value of AdaGrad's squared-gradient accumulators. Keeps a unit's first updates small.
_ADAGRAD_INITIAL_ACCUMULATOR = 1.0
_LOGITS_PER_CHUNK = 1 << 17
_UNIT_BITS = 30
# Per-level exponent: the target class count is sum(sqrt(p)) ** power, with p from the level below.
_CLASS_POWERS = (4 / 3, 1, 0)


@dataclass(frozen=True)
class LogBilinearSettings:
    """Hyperparameters. Any corpus yields at most ``max_units`` units of about 150 bytes each.

    Up to three quarters of the units go to the most frequent tokens seen at least ``min_count``
    times. Other tokens are hashed into the rest, ``rare_per_unit`` per unit while capacity allows.
    ``class_levels`` (0 to 2) is the number of class levels above the units.
    """

    max_units: int = 1 << 17
    min_count: int = 5
    rare_per_unit: int = 16
    class_levels: int = 2
    context: int = 2
    dimensions: int = 16
    noise_samples: int = 16
    learning_rate: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if self.class_levels not in range(len(_CLASS_POWERS)):
            raise ValueError(f"class_levels must be 0, 1 or 2, got {self.class_levels}")
        require_at_least_one(
            max_units=self.max_units,
            min_count=self.min_count,
            rare_per_unit=self.rare_per_unit,
            context=self.context,
            dimensions=self.dimensions,
            noise_samples=self.noise_samples,
        )


class _Level(NamedTuple):
    """One softmax level. Embeddings start at ``first_row``; ``offsets`` are class boundaries."""

    first_row: int
    offsets: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray


class LogBilinear:
    """A log-bilinear model over units with the given ``unigram`` probabilities.

    ``state`` is a flat array of all parameters, followed by one AdaGrad accumulator per table row.
    """

    def __init__(
        self,
        unigram: np.ndarray,
        settings: LogBilinearSettings,
        state: np.ndarray | None = None,
    ):
        self.unigram, self.settings = unigram, settings
        n_units, dim = len(unigram), settings.dimensions
        self._levels = _levels(unigram, settings.class_levels)
        n_targets = sum(len(level.classes) for level in self._levels)
        # The extra input embedding is the start-of-text padding.
        self._shapes = [
            (n_units + 1, dim),
            (settings.context * dim, dim),
            (n_targets, dim + 1),
        ]
        self._sizes = [rows * columns for rows, columns in self._shapes]
        self.state = (
            self._initial_state() if state is None else np.asarray(state, np.float32)
        )

    def contexts(
        self,
        units: np.ndarray,
        offsets: np.ndarray,
        second_units: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the context window of each word: the preceding words in its text, nearest first.

        Each word is packed as its unit in the low bits and its second unit + 1 in the high bits.
        A second unit of -1 means there is none.
        """
        if second_units is not None:
            units = units + ((second_units.astype(np.int64) + 1) << _UNIT_BITS)
        position = np.arange(len(units)) - offsets[offsets_to_row_indices(offsets)]
        lags = range(1, self.settings.context + 1)
        lagged = [
            np.where(position < lag, len(self.unigram), np.roll(units, lag))
            for lag in lags
        ]
        return np.stack(lagged, axis=1)

    def train(
        self, contexts: np.ndarray, units: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one epoch of mini-batch AdaGrad over the examples, in random order."""
        order = rng.permutation(len(units))
        cdf = np.cumsum(self.unigram)[:-1]
        for start in range(0, len(order), _BATCH_SIZE):
            batch = order[start : start + _BATCH_SIZE]
            n_groups = -(-len(batch) // _NOISE_GROUP_SIZE)
            noise = cdf.searchsorted(
                rng.random((n_groups, self.settings.noise_samples))
            )
            grads = self._row_gradients(
                contexts.take(batch, axis=0), units.take(batch), noise
            )
            for (table, accumulators), (rows, grad) in zip(self.tables(), grads):
                sums = (
                    accumulators.take(rows)
                    + np.einsum("ij,ij->i", grad, grad) / grad.shape[1]
                )
                grad *= (self.settings.learning_rate / np.sqrt(sums))[:, None]
                table[rows], accumulators[rows] = table.take(rows, axis=0) - grad, sums

    def gradient(
        self, contexts: np.ndarray, units: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE loss of each unit against its group's row of ``noise``.

        Each class level adds the loss of the unit's class against the noise samples' classes.
        """
        gradient = np.zeros(sum(self._sizes), np.float32)
        grads = self._row_gradients(contexts, units, noise)
        for table, (rows, grad) in zip(self._parameters(gradient), grads):
            table[rows] = grad
        return gradient

    def log_probabilities(self, contexts: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return each unit's natural log probability in context, normalised exactly over units."""
        inputs, positions, outputs = self._parameters(self.state)
        order = np.argsort(units)
        log_probs = np.empty(len(units))
        for start in range(0, len(order), _BATCH_SIZE):
            batch = order[start : start + _BATCH_SIZE]
            embeddings, _, _ = _context_vectors(inputs, contexts.take(batch, axis=0))
            predicted = np.ones((len(batch), outputs.shape[1]), np.float32)
            predicted[:, :-1] = embeddings @ positions
            targets, batch_log_probs = units.take(batch), 0
            for level in self._levels:
                batch_log_probs += _log_softmax(
                    predicted, outputs[level.first_row :], level, targets
                )
                targets = level.classes.take(targets)
            log_probs[batch] = batch_log_probs
        return np.minimum(log_probs, 0)

    def snapshot(self) -> tuple[np.ndarray, np.ndarray]:
        """Return compact initial state for replicas: float16 parameters and AdaGrad accumulators."""
        parameters, accumulators = np.split(self.state, [sum(self._sizes)])
        return parameters.astype(np.float16), accumulators.copy()

    def tables(
        self, snapshot: tuple | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return ``(parameters, accumulators)`` views per table, from ``snapshot`` or ``state``."""
        parameters, accumulators = snapshot or np.split(self.state, [sum(self._sizes)])
        ends = np.cumsum([rows for rows, _ in self._shapes])
        return list(zip(self._parameters(parameters), np.split(accumulators, ends)))

    def _row_gradients(
        self, contexts: np.ndarray, units: np.ndarray, noise: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each table's sparse gradient as ``(distinct row indices, row gradients)``."""
        inputs, positions, outputs = self._parameters(self.state)
        batch_size, (n_groups, n_samples), width = (
            len(units),
            noise.shape,
            outputs.shape[1],
        )
        embeddings, input_rows, with_second = _context_vectors(inputs, contexts)
        # Pad the last group with zero rows, which do not contribute to any gradient.
        predicted = np.zeros((n_groups * _NOISE_GROUP_SIZE, width), np.float32)
        predicted[:batch_size, :-1], predicted[:batch_size, -1] = (
            embeddings @ positions,
            1,
        )
        grouped = predicted.reshape(n_groups, _NOISE_GROUP_SIZE, -1)
        predicted = predicted[:batch_size]

        log_odds = np.float32(np.log(n_samples))
        predicted_grad = 0
        output_rows = []
        output_grads = []
        for level in self._levels:
            pos_rows = level.first_row + units
            neg_rows = level.first_row + noise
            positives = outputs.take(pos_rows, axis=0)
            negatives = outputs.take(neg_rows, axis=0)
            pos_error = (
                _sigmoid(np.einsum("ij,ij->i", predicted, positives) - log_odds)[
                    :, None
                ]
                - 1
            )
            neg_error = _sigmoid(grouped @ negatives.transpose(0, 2, 1) - log_odds)
            predicted_grad += (neg_error @ negatives).reshape(-1, width)[
                :batch_size
            ] + pos_error * positives
            neg_grad = neg_error.transpose(0, 2, 1) @ grouped
            output_rows += [pos_rows, neg_rows.ravel()]
            output_grads += [pos_error * predicted, neg_grad.reshape(-1, width)]
            units = level.classes.take(units)
            noise = level.classes.take(noise)
        predicted_grad = predicted_grad[:, :-1]
        input_grad = (predicted_grad @ positions.T).reshape(contexts.size, -1)
        return [
            _sum_by_row(
                input_rows,
                np.concatenate([input_grad, input_grad.take(with_second, axis=0)]),
            ),
            (np.arange(len(positions)), embeddings.T @ predicted_grad),
            _sum_by_row(np.concatenate(output_rows), np.concatenate(output_grads)),
        ]

    def _parameters(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of input embeddings, position matrices, and output embeddings with biases.

        The output table holds the units first, followed by the classes.
        """
        parts = np.split(flat, np.cumsum(self._sizes))
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    def _initial_state(self) -> np.ndarray:
        lengths = [sum(self._sizes), sum(rows for rows, _ in self._shapes)]
        state = np.repeat(
            np.array([0, _ADAGRAD_INITIAL_ACCUMULATOR], np.float32), lengths
        )
        inputs, positions, _ = self._parameters(state)
        rng = np.random.default_rng(self.settings.seed)
        rng.standard_normal(dtype=np.float32, out=inputs)
        inputs *= 0.1
        positions[:] = rng.normal(0, len(positions) ** -0.5, positions.shape)
        return state


def _levels(unigram: np.ndarray, class_levels: int) -> list[_Level]:
    """Build the softmax hierarchy, from the units up to the level that forms a single class.

    Classes are contiguous ranges with equal sums of sqrt(probability), so frequent units get small
    classes. This minimises the expected number of logits per token (Zweig and Makarychev, 2013).
    """
    levels, first_row, probs = [], 0, unigram
    for power in _CLASS_POWERS[-1 - class_levels :]:
        sqrt_probs = np.sqrt(probs)
        quantiles = (np.cumsum(sqrt_probs) - sqrt_probs) / sqrt_probs.sum()
        offsets = run_offsets(
            (quantiles * int(sqrt_probs.sum() ** power)).astype(np.int32)
        )
        classes = offsets_to_row_indices(offsets, np.int32)
        class_probs = np.add.reduceat(probs, offsets[:-1])
        log_shares = np.log(probs / class_probs.take(classes)).astype(np.float32)
        levels.append(_Level(first_row, offsets, classes, log_shares))
        first_row = first_row + len(probs)
        probs = class_probs
    return levels


def _context_vectors(
    inputs: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return concatenated embeddings, the rows read, and indices of words with a second unit."""
    first = contexts.ravel() & ((1 << _UNIT_BITS) - 1)
    second = contexts.ravel() >> _UNIT_BITS
    with_second = np.flatnonzero(second)
    embeddings = inputs.take(first, axis=0)
    second = second.take(with_second) - 1
    embeddings[with_second] += inputs.take(second, axis=0)
    return (
        embeddings.reshape(len(contexts), -1),
        np.concatenate([first, second]),
        with_second,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place."""
    logits *= 0.5
    np.tanh(logits, out=logits)
    logits += 1
    logits *= 0.5
    return logits


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``rows`` and their summed ``values``, using NumPy's faster 1-D path."""
    codes, distinct = pd.factorize(rows)
    sums = np.zeros((len(distinct), values.shape[1]), np.float32)
    flat_indices = np.arange(sums.size).reshape(sums.shape).take(codes, axis=0)
    np.add.at(sums.ravel(), flat_indices.ravel(), values.ravel())
    return distinct, sums


def _log_softmax(
    predicted: np.ndarray, embeddings: np.ndarray, level: _Level, targets: np.ndarray
) -> np.ndarray:
    """Return the log probability of each target within its class. Fastest with sorted targets."""
    log_probs = np.einsum(
        "ij,ij->i", predicted, embeddings.take(targets, axis=0)
    ).astype(np.float64)
    classes = level.classes.take(targets)
    for start, end in pairwise(run_offsets(classes).tolist()):
        members = slice(
            level.offsets[classes[start]], level.offsets[classes[start] + 1]
        )
        member_weights = embeddings[members].T.copy()
        member_weights[-1] += level.log_shares[members]
        log_probs[start:end] -= _log_sum_exp(predicted[start:end], member_weights)
    return log_probs + level.log_shares.take(targets)


def _log_sum_exp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise log-sum-exp of ``left @ right`` in chunks.

    Noise-contrastive training keeps the sums near 1, so the slower, overflow-safe form is used
    only for rows whose sum is far from 1.
    """
    sums = np.empty(len(left))
    chunk_size = max(1, _LOGITS_PER_CHUNK // right.shape[1])
    right_base2 = right / np.log(np.float32(2))
    ones = np.ones(right.shape[1], np.float32)
    with np.errstate(all="ignore"):
        for start in range(0, len(left), chunk_size):
            logits = left[start : start + chunk_size] @ right_base2
            sums[start : start + chunk_size] = np.exp2(logits, out=logits) @ ones
        log_sums = np.log(sums)
    for row in np.flatnonzero(~(np.abs(log_sums) < 50)):
        log_sums[row] = np.logaddexp.reduce(left[row] @ right)
    return log_sums
