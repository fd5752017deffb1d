"""Bin packing using the bin completion algorithm.

Based on Korf, "An improved algorithm for optimal bin packing", 2003. Best-fit decreasing gives the
initial incumbent. The search then fills one bin at a time, starting from the largest remaining item.
It tries undominated completions from the fullest down, and prunes a branch once it has wasted more
capacity than a better packing could.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache

Bin = tuple[int, ...]


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack all ``sizes`` into bins. Each size must be between 1 and ``capacity``.

    The packing is optimal if the search finishes within ``max_steps`` steps, and never uses more
    bins than best-fit decreasing.
    """
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    total_size = sum(sizes)
    remaining = _RemainingItems(sizes, capacity)
    bins: list[Bin] = []
    branches = [remaining.fillings()]
    waste = 0
    for _ in range(max_steps):
        if len(best) == min_bins:
            break
        waste_budget = (len(best) - 1) * capacity - total_size - waste
        completion = next(branches[-1], None) if waste_budget >= 0 else None
        if completion is None or capacity - sum(completion) > waste_budget:
            if not bins:
                break
            branches.pop()
            waste -= capacity - sum(bins[-1])
            remaining.put_back(bins.pop())
            continue

        remaining.take(completion)
        if remaining.could_improve(completion):
            remaining.put_back(completion)
            continue
        bins.append(completion)
        branches.append(remaining.fillings())
        waste += capacity - sum(completion)
        if remaining.is_empty():
            best = bins.copy()
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the bin where it leaves the least residual capacity."""
    bins_by_residual: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        residual, items = capacity, []
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        items.append(size)
        bins_by_residual[residual - size].append(items)
        residual_mask |= 1 << (residual - size)
    return [tuple(items) for bins in bins_by_residual for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total size plus unavoidable waste beside large items."""
    counts = Counter(sizes)
    waste = surplus = 0
    for residual in range((capacity + 1) // 2):
        surplus += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-surplus, 0)
        surplus = max(surplus, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _RemainingItems:
    """The items not yet packed, stored as a count per size and a bitset of the available sizes."""

    def __init__(self, sizes: Sequence[int], capacity: int):
        self._capacity = capacity
        self._counts = [0] * (capacity + 1)
        self._on_hand = 0
        self.put_back(sizes)

    def is_empty(self) -> bool:
        return not self._on_hand

    def take(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self._counts[size] -= 1
            if not self._counts[size]:
                self._on_hand ^= 1 << size

    def put_back(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self._counts[size] += 1
            self._on_hand |= 1 << size

    def could_improve(self, completion: Bin) -> bool:
        """Return whether a completion that was just passed to :meth:`take` is dominated.

        It is dominated if one remaining item could replace a possibly empty subset of its items,
        excluding the largest, and leave the bin fuller, or equally full with fewer items.
        """
        subset_sums, multi_item_sums = 1, 0
        for size in completion[1:]:
            multi_item_sums |= (subset_sums - 1) << size
            subset_sums |= subset_sums << size
        slack = self._capacity - sum(completion)
        improving_sizes = (
            _extend_subset_sums(subset_sums << 1, 1, slack - 1) if slack else 0
        )
        return bool((improving_sizes | multi_item_sums) & self._on_hand)

    def fillings(self) -> Iterator[Bin]:
        """Yield the bin completions that start with the largest remaining item, fullest first.

        Ties favour fewer, more evenly sized items, which saves the small items for the last bins.
        The remaining items must be restored to the same state each time the generator is resumed.
        """
        largest = self._on_hand.bit_length() - 1
        residual = self._capacity - largest

        def count_available(size: int) -> int:
            return self._counts[size] - (size == largest)

        @cache
        def get_subset_sums() -> list[int]:
            """Return, for each size, a bitset of the sums reachable with items up to that size."""
            sums, fit_mask = [1], (2 << residual) - 1
            for size in range(1, min(residual, largest) + 1):
                count = min(count_available(size), residual // size)
                sums.append(
                    _extend_subset_sums(sums[-1], size, count) & fit_mask
                    if count
                    else sums[-1]
                )
            return sums

        def iter_subsets(total: int, max_size: int) -> Iterator[Bin]:
            if not total:
                yield ()
            for size in range(min(max_size, total), 0, -1):
                if not (get_subset_sums()[size] >> total) & 1:
                    return
                for count in range(min(count_available(size), total // size), 0, -1):
                    for rest in iter_subsets(total - count * size, size - 1):
                        yield (size,) * count + rest

        for total in range(residual, 0, -1):
            if total < residual and not (get_subset_sums()[-1] >> total) & 1:
                continue
            if count_available(total):
                yield largest, total
                if total == residual:
                    return
            for smaller in range(total // 2, max(0, total - largest - 1), -1):
                if count_available(smaller) and count_available(total - smaller) > (
                    2 * smaller == total
                ):
                    yield largest, total - smaller, smaller
            yield from (
                (largest, *items)
                for items in iter_subsets(total, largest)
                if len(items) > 2
            )
        yield (largest,)


def _extend_subset_sums(sums: int, size: int, count: int) -> int:
    """Extend a bitset of subset sums with up to ``count`` items of the given ``size``."""
    step = 1
    while count > 0:
        sums |= sums << (size * min(step, count))
        count -= step
        step *= 2
    return sums
