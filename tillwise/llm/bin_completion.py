"""Bin completion (Korf, 2002): branch-and-bound bin packing for the sequence lengths in one shard.

Each search node completes the bin containing the largest remaining item. It branches on the undominated
completions in order of increasing waste. A branch is pruned once it wastes too much to improve on the incumbent.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items from largest to smallest, placing each in the bin where it leaves the least residual capacity."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(residuals, (length, 0))
        if best_fit == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_index = residuals.pop(best_fit)
        bins[bin_index].append(length)
        insort(residuals, (residual - length, bin_index))
    return [tuple(contents) for contents in bins]


def lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the number of bins (Martello and Toth, 1990).

    Residual capacity that is too small for the remaining items counts as waste.
    """
    sizes = sorted(lengths)
    prefix_sums = [0, *accumulate(sizes)]
    num_small = bisect_right(sizes, capacity // 2)
    bound = len(sizes) - num_small
    for threshold in set(sizes[:num_small]):
        start = bisect_left(sizes, threshold)
        stop = bisect_right(sizes, capacity - threshold)
        bound = max(
            bound,
            len(sizes)
            - stop
            + -(-(prefix_sums[stop] - prefix_sums[start]) // capacity),
        )
    return bound


def solve_bin_completion(
    lengths: Sequence[int], capacity: int, steps: int, known: list[Bin] | None = None
) -> list[Bin]:
    """Return the best packing found in about `steps` search steps. It is optimal if the search finishes early.

    The incumbent starts as the better of best-fit decreasing and the `known` packing, so every item is always
    packed. When the step budget is exhausted, best-fit decreasing completes the current branch as a final candidate.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    if known is not None and len(known) < len(incumbent):
        incumbent = known
    min_bins = lower_bound(lengths, capacity)
    total_length = sum(lengths)
    state = _SearchState(lengths, capacity, steps)
    state.allowed_waste = (len(incumbent) - 1) * capacity - total_length
    path: list[Bin] = []
    stack = [state.fillings()]
    while stack and len(incumbent) > min_bins:
        completion = next(stack[-1], None)
        del path[len(stack) - 1 :]
        if completion is not None:
            path.append(completion)
            if state.sizes:
                stack.append(state.fillings())
            else:
                incumbent = list(path)
                state.allowed_waste = (len(incumbent) - 1) * capacity - total_length
        elif state.steps <= 0:
            return min(
                incumbent,
                path + best_fit_decreasing(state.counts.elements(), capacity),
                key=len,
            )
        else:
            stack.pop()
    return incumbent


class _SearchState:
    """Unpacked items and accumulated waste for the current search branch."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.counts = Counter(lengths)
        self.sizes = sorted(self.counts)
        self.total = sum(lengths)
        self.waste = self.allowed_waste = 0

    def _take(self, lengths: Bin) -> None:
        self.total -= sum(lengths)
        for length in lengths:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.sizes[bisect_left(self.sizes, length)]

    def _put_back(self, lengths: Bin) -> None:
        self.total += sum(lengths)
        for length in lengths:
            if not self.counts[length]:
                insort(self.sizes, length)
            self.counts[length] += 1

    def fillings(self) -> Iterator[Bin]:
        """Yield the undominated bin completions that contain the largest unpacked item.

        The items in each completion stay marked as packed until the generator resumes.
        """
        largest = (self.sizes[-1],)
        self._take(largest)
        residual = self.capacity - largest[0]
        for waste in range(max(residual - self.total, 0), residual + 1):
            if self.waste + waste > self.allowed_waste or self.steps <= 0:
                break
            for subset in self._summing_to(residual - waste):
                if self.waste + waste <= self.allowed_waste and not self._is_dominated(
                    subset, waste
                ):
                    self._take(subset)
                    self.waste += waste
                    yield largest + subset
                    self.waste -= waste
                    self._put_back(subset)
        self._put_back(largest)

    def _summing_to(self, target: int) -> Iterator[Bin]:
        """Yield subsets of the unpacked items that sum to `target`.

        Subsets with fewer, similarly sized items come first, saving small items for the bins that are hardest to fill.
        """
        self.steps -= 1
        if target == 0:
            yield ()
        else:
            for count in range(
                -(-target // self.sizes[-1]), target // self.sizes[0] + 1
            ):
                yield from self._choices(target, count, self.capacity + 1)

    def _choices(self, target: int, count: int, size_limit: int) -> Iterator[Bin]:
        """Yield all combinations of `count` unpacked items, each smaller than `size_limit`, that sum to `target`."""
        start = bisect_left(self.sizes, -(-target // count))
        stop = bisect_right(
            self.sizes, min(size_limit - 1, target - (count - 1) * self.sizes[0])
        )
        for index in range(start, stop):
            size = self.sizes[index]
            for copies in range(min(self.counts[size], count, target // size), 0, -1):
                self.steps -= 1
                if self.steps <= 0:
                    return
                if copies == count:
                    yield (size,) * copies
                else:
                    for rest in self._choices(
                        target - copies * size, count - copies, size
                    ):
                        yield (size,) * copies + rest

    def _is_dominated(self, selected: Bin, waste: int) -> bool:
        """Return whether an excluded item could be added to the bin or replace a subset with an equal or smaller sum."""
        selected_counts = Counter(selected)
        # Subset-sum bitsets: bit s is set if any subset, or a subset of two or more items respectively, sums to s.
        subset_sums, multi_item_sums = 1, 0
        for length in selected:
            multi_item_sums |= (subset_sums - 1) << length
            subset_sums |= subset_sums << length
        while subset_sums:
            replaced_sum = subset_sums.bit_length() - 1
            subset_sums ^= 1 << replaced_sum
            min_size = (
                replaced_sum
                if multi_item_sums >> replaced_sum & 1
                else replaced_sum + 1
            )
            candidates = self.sizes[
                bisect_left(self.sizes, min_size) : bisect_right(
                    self.sizes, replaced_sum + waste
                )
            ]
            self.steps -= 1
            if any(self.counts[size] > selected_counts[size] for size in candidates):
                return True
        return False
