"""Bin packing of one pool of items by bin completion (Korf, AAAI 2002 and IJCAI 2003).

Best fit decreasing provides the initial incumbent. The search then fills one bin at a time around
the largest remaining item, branching over undominated completions, and prunes a branch once its
waste rules out a packing with one bin fewer. Sets of sizes and sums are stored as integer bitsets.

In practice, depth-first search never backtracks to its first bins, where it has used up small items
to fill bins around large ones that best fit simply pairs. An incomplete search is therefore rerun
with different prefixes of the best-fit packing held fixed, narrowing in on the best prefix length.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

Bin = tuple[int, ...]

# Rounds after the full search. They vary the fixed prefix by 1/4, 1/8, ... of the best-fit bins.
_REFINEMENTS = 4


def pack_items(sizes: Sequence[int], capacity: int, max_steps: int) -> list[list[int]]:
    """Pack items into bins and return each bin as a list of indices into ``sizes``.

    Sizes must be between 1 and ``capacity``. The bin count is optimal unless the searches exhaust
    ``max_steps``. In that case the best packing found so far is returned, which is never worse than
    best fit decreasing.
    """
    indices_by_size = defaultdict(list)
    for index in reversed(range(len(sizes))):
        indices_by_size[sizes[index]].append(index)
    bins = _find_best_packing(sizes, capacity, max_steps // (1 + 2 * _REFINEMENTS))
    return [[indices_by_size[size].pop() for size in bin_items] for bin_items in bins]


def _find_best_packing(
    sizes: Sequence[int], capacity: int, steps_per_search: int
) -> list[Bin]:
    full_search = _BinCompletionSearch(sizes, capacity, steps_per_search)
    best_fit = full_search.best
    packings = {0: full_search.run()}
    best_prefix_len = 0
    for refinement in range(_REFINEMENTS):
        if (
            full_search.is_finished
            or len(packings[best_prefix_len]) == full_search.fewest
        ):
            break
        stride = len(best_fit) >> (2 + refinement)
        for prefix_len in (
            (best_prefix_len - stride, best_prefix_len + stride)
            if best_prefix_len
            else (stride, 2 * stride)
        ):
            if prefix_len not in packings and 0 < prefix_len < len(best_fit):
                remaining = [
                    size for bin_items in best_fit[prefix_len:] for size in bin_items
                ]
                packings[prefix_len] = (
                    best_fit[:prefix_len]
                    + _BinCompletionSearch(remaining, capacity, steps_per_search).run()
                )
        best_prefix_len = min(
            packings, key=lambda prefix_len: len(packings[prefix_len])
        )
    return packings[best_prefix_len]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit_index)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return [tuple(bin_items) for bin_items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste next to large items."""
    sorted_sizes = sorted(sizes)
    low = 0
    high = len(sorted_sizes) - 1
    waste = 0
    carry = 0
    while low <= high and 2 * sorted_sizes[high] > capacity:
        free_space = capacity - sorted_sizes[high]
        high -= 1
        while low <= high and sorted_sizes[low] <= free_space:
            carry += sorted_sizes[low]
            low += 1
        waste += max(0, free_space - carry)
        carry = max(0, carry - free_space)
    return -(-(sum(sorted_sizes) + waste) // capacity)


def _truncate_bits(bits: int, highest_bit: int) -> int:
    return bits & ((2 << highest_bit) - 1)


class _SubsetSums(NamedTuple):
    """Item sizes in ascending order, each with a bitset of subset sums of items up to that size.

    ``gaps`` is a bitset of the free space that each sum leaves in a bin. Deeper search levels only
    have fewer items, so the cached sums still prune most dead ends. They are recomputed only once
    the remaining step budget drops below ``stale_at``.
    """

    limits: list[int]
    sums: list[int]
    gaps: int
    stale_at: int


class _BinCompletionSearch:
    """Depth-first branch-and-bound search. Stack level i yields the candidates for bin i."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._total = sum(sizes)
        self._steps_left = max_steps
        self.best = best_fit_decreasing(sizes, capacity)
        self.fewest = bin_count_lower_bound(sizes, capacity)
        self._counts = Counter(sizes)
        self._available = sum(1 << size for size in self._counts)
        self._waste = 0

    @property
    def is_finished(self) -> bool:
        """Whether ``run`` has proved its result optimal."""
        return self._steps_left > 0

    def run(self) -> list[Bin]:
        partial_packing: list[Bin] = []
        stack = [self._completions(None)]
        while stack and len(self.best) > self.fewest and self._steps_left > 0:
            del partial_packing[len(stack) - 1 :]
            bin_items, subset_sums = next(stack[-1], (None, None))
            if bin_items is None:
                stack.pop()
                continue
            partial_packing.append(bin_items)
            if self._available:
                stack.append(self._completions(subset_sums))
            else:
                self.best = list(partial_packing)
        if len(self.best) == self.fewest:
            return self.best
        remaining = Counter(size for bin_items in self.best for size in bin_items)
        remaining.subtract(size for bin_items in partial_packing for size in bin_items)
        full_packing = partial_packing + best_fit_decreasing(
            list(remaining.elements()), self._capacity
        )
        return min(self.best, full_packing, key=len)

    def _waste_allowed(self) -> int:
        """Return the remaining waste budget for a packing that beats the incumbent."""
        return (len(self.best) - 1) * self._capacity - self._total - self._waste

    def _add(self, sizes: Bin, delta: int) -> None:
        for size in sizes:
            previous_count = self._counts[size]
            self._counts[size] += delta
            if not previous_count or not self._counts[size]:
                self._available ^= 1 << size

    def _completions(
        self, subset_sums: _SubsetSums | None
    ) -> Iterator[tuple[Bin, _SubsetSums]]:
        """Yield bins containing the largest item, fullest first.

        A yielded bin's items stay removed from the pool until the generator resumes.
        """
        largest = self._available.bit_length() - 1
        free_space = self._capacity - largest
        self._add((largest,), -1)
        if subset_sums is None or self._steps_left < subset_sums.stale_at:
            subset_sums = self._subset_sums()
        candidate_sums = _truncate_bits(subset_sums.sums[-1], free_space)
        while (
            candidate_sums
            and (waste := free_space - candidate_sums.bit_length() + 1)
            <= self._waste_allowed()
        ):
            for completion in self._fillings(free_space - waste, subset_sums):
                if waste > self._waste_allowed():
                    break
                self._add(completion, -1)
                if not self._is_dominated(completion, waste):
                    self._waste += waste
                    yield (largest, *completion), subset_sums
                    self._waste -= waste
                self._add(completion, 1)
            candidate_sums ^= 1 << (free_space - waste)
        self._add((largest,), 1)

    def _subset_sums(self) -> _SubsetSums:
        limits, sums, capacity = [0], [1], self._capacity
        full_mask = _truncate_bits(-1, capacity)
        size_bits = _truncate_bits(self._available, capacity)
        while size_bits:
            size = (size_bits & -size_bits).bit_length() - 1
            reachable = sums[-1]
            if not (full_mask ^ reachable) >> size:
                break
            for _ in range(min(self._counts[size], capacity // size)):
                reachable |= (reachable << size) & full_mask
            limits.append(size)
            sums.append(reachable)
            size_bits &= size_bits - 1
        self._steps_left -= len(limits)
        gaps = int(f"{sums[-1]:0{capacity + 1}b}"[::-1], 2)
        return _SubsetSums(
            limits, sums, gaps, stale_at=self._steps_left - 4 * len(limits)
        )

    def _fillings(self, target: int, subset_sums: _SubsetSums) -> Iterator[Bin]:
        """Yield every combination of items that sums to ``target``, larger items first."""
        stack = [((), target, target)]
        while stack and self._steps_left > 0:
            self._steps_left -= 1
            selected, remaining, max_size = stack.pop()
            if not remaining:
                yield selected
            elif (
                subset_sums.sums[bisect_right(subset_sums.limits, max_size) - 1]
                >> remaining
                & 1
            ):
                candidates = self._available & (
                    subset_sums.gaps >> (self._capacity - remaining)
                )
                size = _truncate_bits(candidates, max_size).bit_length() - 1
                if size < 0:
                    continue
                for copies in range(min(self._counts[size], remaining // size) + 1):
                    stack.append(
                        (
                            selected + (size,) * copies,
                            remaining - size * copies,
                            size - 1,
                        )
                    )

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an unpacked item fits in place of a subset whose total is no larger."""
        nonempty_sums, multi_item_sums = 0, 0
        for size in completion:
            multi_item_sums |= nonempty_sums << size
            nonempty_sums |= multi_item_sums | (1 << size)
        dominating_sizes = (nonempty_sums | 1) << 1 if waste else 0
        width = 1
        while width < waste:
            shift = min(width, waste - width)
            dominating_sizes |= dominating_sizes << shift
            width += shift
        self._steps_left -= len(completion)
        return bool(self._available & (multi_item_sums | dominating_sizes))
