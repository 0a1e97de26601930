"""Hashed n-gram count features for texts, stored as sparse rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa

from linkloom.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_offsets
from linkloom.llm.text import as_strings, text_slices

# The bucket and the text's index within its slice are packed into one 32-bit sort key.
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# Small enough for the arrays of one slice to fit in the CPU cache.
FEATURE_SLICE_BYTES = 1 << 16

_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_WINDOW, _OVERLAP = 1 << 19, 1 << 12

Occurrences = tuple[np.ndarray, np.ndarray]
"""Parallel ``uint32`` arrays with the text index and hash of each feature occurrence."""
FeatureCounter = Callable[[pa.Array], "SparseRows"]


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row i is ``values[offsets[i]:offsets[i + 1]]``, with columns in ``buckets``."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def count(cls, occurrences: Iterable[Occurrences], n_texts: int) -> "SparseRows":
        """Count feature occurrences per text and hash bucket."""
        keys = np.concatenate(
            [
                (text_idx << BUCKET_BITS) | (hashes >> (32 - BUCKET_BITS))
                for text_idx, hashes in occurrences
            ]
        )
        keys.sort()
        run_bounds = run_offsets(keys)
        keys = keys[run_bounds[:-1]]
        offsets = np.searchsorted(
            keys, np.arange(n_texts + 1, dtype=np.uint32) << BUCKET_BITS
        )
        return cls(
            offsets,
            (keys & (BUCKETS - 1)).view(np.int32),
            np.diff(run_bounds).astype(np.float32),
        )

    @classmethod
    def stack(cls, matrices: Iterable["SparseRows"]) -> "SparseRows":
        """Stack the matrices vertically, in order."""
        fields = zip(
            *((matrix.lengths, matrix.buckets, matrix.values) for matrix in matrices)
        )
        lengths, buckets, values = map(np.concatenate, fields)
        return cls(lengths_to_offsets(lengths), buckets, values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the rows as ``(buckets, values)`` pairs."""
        return (
            (self.buckets[start:end], self.values[start:end])
            for start, end in pairwise(self.offsets)
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sum_rows(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row. ``terms`` must be aligned with ``values``."""
        sums = np.zeros(len(self), terms.dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        sums[nonempty_rows] = np.add.reduceat(terms, self.offsets[nonempty_rows])
        return sums

    def normalised(self, values: np.ndarray, norm: int) -> "SparseRows":
        """Return these rows with the given positive ``values``, scaled to unit L1 or L2 ``norm``."""
        norms = self.sum_rows(values**norm) ** (1 / norm)
        return SparseRows(
            self.offsets, self.buckets, values / np.repeat(norms, self.lengths)
        )

    def dense(self) -> Iterator[np.ndarray]:
        """Yield each row as a dense array. The buffer is reused and overwritten by the next row."""
        row = np.zeros(BUCKETS, self.values.dtype)
        for buckets, values in self:
            row[buckets] = values
            yield row
            row[buckets] = 0

    def logits(self, weights: Iterable[np.ndarray]) -> np.ndarray:
        """Return the dot product of each row with each class's vector in ``weights``."""
        buckets = self.buckets.astype(np.intp)
        class_logits = [
            self.sum_rows(class_weights.take(buckets) * self.values)
            for class_weights in weights
        ]
        return np.stack(class_logits, axis=1).astype(np.float64)


def in_windows(
    count: FeatureCounter, uncut: FeatureCounter | None = None
) -> FeatureCounter:
    """Wrap a feature counter so that it processes very long texts in overlapping windows.

    The counts of each overlap are subtracted. This cancels spurious features at window boundaries
    and recovers those that span a boundary, so the totals match those of the full text. Features
    that may be longer than the overlap, such as words, must be counted on the unsplit text:
    ``uncut`` counts that subset of the features.
    """

    def count_slice(texts: pa.Array) -> SparseRows:
        if len(texts) > 1 or texts.nbytes <= _WINDOW:
            return count(texts)
        [text], totals = as_strings(texts), np.zeros(BUCKETS)

        def accumulate(counts: SparseRows, multiplier: int) -> None:
            totals[counts.buckets] += multiplier * counts.values

        starts = range(0, len(text), _WINDOW)
        windows = [(start, _WINDOW + _OVERLAP, 1) for start in starts]
        overlaps = [(start, _OVERLAP, -1) for start in starts[1:]]
        for start, length, sign in windows + overlaps:
            chunk = pa.array([text[start : start + length]])
            accumulate(count(chunk), sign)
            if uncut:
                accumulate(uncut(chunk), -sign)
        if uncut:
            accumulate(uncut(texts), 1)
        buckets = np.flatnonzero(totals > 0).astype(np.int32)
        return SparseRows(
            lengths_to_offsets([len(buckets)]),
            buckets,
            totals[buckets].astype(np.float32),
        )

    @wraps(count)
    def wrapper(texts: pa.Array) -> SparseRows:
        if texts.nbytes <= _WINDOW:
            return count(texts)
        return SparseRows.stack(map(count_slice, text_slices(texts, _WINDOW)))

    return wrapper


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return all code points and their text indices."""
    padded = "".join(f" {text} " for text in texts)
    offsets = lengths_to_offsets([len(text) + 2 for text in texts])
    return np.frombuffer(padded.encode("utf-32-le"), "<u4"), offsets_to_row_indices(
        offsets, np.uint32
    )


def character_ngrams(
    char_codes: np.ndarray, text: np.ndarray, ngram_sizes: Sequence[int]
) -> Iterator[Occurrences]:
    """Yield hashed character n-grams of each size, excluding those that cross a text boundary."""
    hashes = np.ones(len(char_codes) + 1, np.uint32)
    for size in range(1, max(ngram_sizes) + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ char_codes[size - 1 :]
        ) * _GOLDEN_RATIO
        if size in ngram_sizes:
            start_text_idx = text[: len(hashes)]
            end_text_idx = text[size - 1 :]
            is_same_text = start_text_idx == end_text_idx
            yield start_text_idx[is_same_text], hashes[is_same_text]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
