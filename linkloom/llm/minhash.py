"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from linkloom.llm.text import Words, text_slices
from linkloom.validation import require_fraction

SHINGLE_SLICE_BYTES = 1 << 19

# Each band packs four 16-bit values into one 64-bit word. Each round compares eight bands.
VALUES_PER_BAND = 4
BANDS_PER_ROUND = 8
VALUES_PER_ROUND = VALUES_PER_BAND * BANDS_PER_ROUND

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_OVERLAP_COLUMNS = 2048


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    sets = []
    for chunk in text_slices(texts, SHINGLE_SLICE_BYTES):
        words = Words.of(pc.ascii_lower(chunk))
        lengths = np.diff(words.offsets)
        starts = lengths_to_offsets(np.maximum(lengths, size))
        padded = np.zeros(starts[-1] + size, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = words.hashes()
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(size):
            hashes = (hashes ^ padded[shift : shift + len(hashes)]) * _GOLDEN_RATIO
            hashes ^= hashes >> 32
        counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
        for start, count in zip(starts.tolist(), counts.tolist()):
            shingles = np.sort(hashes[start : start + count])
            sets.append(shingles[run_offsets(shingles)[:-1]])
    return sets


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using incidence matrix products."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))[
        order
    ]
    doc_freqs = np.diff(run_offsets(shingles[order]))
    # Shingles in only one set contribute nothing, and those in every set add a constant.
    is_informative = (doc_freqs > 1) & (doc_freqs < len(sets))
    overlaps = np.full(
        (len(sets), len(sets)), np.count_nonzero(doc_freqs == len(sets)), np.int32
    )
    set_ids = set_ids[np.repeat(is_informative, doc_freqs)]
    doc_freqs = doc_freqs[is_informative]
    offsets = lengths_to_offsets(doc_freqs)
    for start, end in pairwise(
        [*range(0, len(doc_freqs), _OVERLAP_COLUMNS), len(doc_freqs)]
    ):
        incidence = np.zeros((len(sets), end - start), np.float32)
        columns = np.repeat(np.arange(end - start), doc_freqs[start:end])
        incidence[set_ids[offsets[start] : offsets[end]], columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def similarity_tail_probability(
    threshold: float, matches: int, num_compared: int
) -> float:
    """Return the probability that the similarity is at least ``threshold``, given a uniform prior.

    The posterior is a beta distribution, whose tail equals a sum of binomial terms.
    """
    trials = num_compared + 1
    log_p = math.log(threshold)
    log_q = math.log1p(-threshold)
    return sum(
        math.exp(math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q)
        for k in range(matches + 1)
    )


@dataclass(frozen=True)
class MinHashFilter:
    """Filters out candidate pairs that are unlikely to reach a Jaccard similarity of ``threshold``.

    The band count keeps the probability that a pair at the threshold shares no band below
    ``tolerance``. A pair is pruned once its posterior probability of reaching the threshold falls
    below ``tolerance``.
    """

    threshold: float
    tolerance: float

    def __post_init__(self) -> None:
        require_fraction(threshold=self.threshold, tolerance=self.tolerance)

    @cached_property
    def bands(self) -> int:
        min_bands = math.log(self.tolerance) / math.log1p(
            -(self.threshold**VALUES_PER_BAND)
        )
        return BANDS_PER_ROUND * math.ceil(min_bands / BANDS_PER_ROUND)

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative match count a pair needs to pass each comparison round."""
        rounds = self.bands // BANDS_PER_ROUND
        return [
            self._least_of(num_compared)
            for num_compared in accumulate([VALUES_PER_ROUND] * rounds)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of ``bands`` words per set, packing the low 16 bits of each MinHash."""
        lengths = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(lengths)
        starts = lengths_to_offsets(lengths)[non_empty]
        shingles = np.concatenate(sets).astype(np.uint32)
        minima = [
            np.minimum.reduceat(shingles * factor, starts) for factor in self._factors
        ]
        values = np.zeros((len(sets), len(minima)), np.uint16)
        values[non_empty] = np.stack(minima, axis=1)
        return values.view(np.int64)

    def survivors(
        self,
        signatures: np.ndarray,
        band: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that pass pruning and share no band before their ``band``.

        The second condition deduplicates pairs: only the first bucket they collide in emits them.
        """
        matches = np.zeros(len(left), np.int32)
        for first_band, min_matches in zip(
            range(0, self.bands, BANDS_PER_ROUND), self.least_matches
        ):
            words = np.ascontiguousarray(
                signatures[:, first_band : first_band + BANDS_PER_ROUND]
            )
            earlier_mask = (
                (1 << np.clip(band - first_band, 0, BANDS_PER_ROUND)) - 1
            ).astype(np.uint8)
            differences = words.take(left, axis=0) ^ words.take(right, axis=0)
            equal_bands = np.packbits(differences == 0, bitorder="little")
            equal_values = np.packbits(differences.view(np.uint16) == 0).view(np.uint32)
            matches += np.bitwise_count(equal_values)
            passed = np.flatnonzero(
                (matches >= min_matches) & (equal_bands & earlier_mask.take(left) == 0)
            )
            left = left[passed]
            right = right[passed]
            matches = matches[passed]
        return left, right

    @cached_property
    def _factors(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the 32-bit integers."""
        return (
            np.random.SeedSequence(0).generate_state(self.bands * VALUES_PER_BAND) | 1
        )

    def _least_of(self, num_compared: int) -> int:
        def tail_probability(matches: int) -> float:
            return similarity_tail_probability(self.threshold, matches, num_compared)

        return bisect_left(range(num_compared), self.tolerance, key=tail_probability)
