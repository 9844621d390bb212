"""Bin packing by local search: exchange items between underfull bins to increase the sum of squared bin loads.

Squaring rewards uneven loads, so the search moves items into the fuller bins until the others are empty.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]
Bundle = tuple[int, ...]


def pack_bins(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Return the item indexes in each bin, using best-fit decreasing followed by local search."""
    return improve_packing(best_fit_decreasing(lengths, capacity), lengths, capacity)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    bins_by_free_space = _BinsBySize()
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        if free_space := bins_by_free_space.at_least(lengths[item]):
            bin_index = bins_by_free_space.latest(free_space)
            bins_by_free_space.remove(free_space, bin_index)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(item)
        if free_space > lengths[item]:
            bins_by_free_space.add(free_space - lengths[item], bin_index)
    return bins


def improve_packing(
    bins: Sequence[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Run exchange sweeps until nothing changes or the bin count reaches its lower bound.

    Every exchange strictly improves the objective, so the loop terminates.
    """
    bins = [list(items) for items in bins]
    min_bins = -(-sum(lengths) // capacity)
    while len(bins) > min_bins and _ExchangeSweep(bins, lengths, capacity).run():
        bins = [items for items in bins if items]
    return bins


class _ExchangeSweep:
    """One pass over the underfull bins, fullest first, in which each exchanges items with the unvisited bins.

    A bin swaps a bundle of up to two of its items for a longer bundle of one or two. Since the other
    bin is no fuller, every such move or swap increases the sum of squared loads.
    """

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int):
        self._bins = bins
        self._lengths = lengths
        self._capacity = capacity
        self._fills = [sum(lengths[item] for item in items) for items in bins]
        self._offers = _BinsBySize()
        self._offered: dict[int, dict[int, Bundle]] = {}
        self._waiting: list[tuple[int, int]] = []
        for index in sorted(range(len(bins)), key=lambda index: -self._fills[index]):
            self._enter(index)

    def run(self) -> bool:
        """Update the bins in place and return whether any item moved."""
        moved = False
        while self._waiting:
            negative_fill, target = heapq.heappop(self._waiting)
            if target in self._offered and -negative_fill == self._fills[target]:
                self._withdraw(target)
                while self._exchange(target):
                    moved = True
        return moved

    def _exchange(self, target: int) -> bool:
        free_space = self._capacity - self._fills[target]
        target_bundles = {0: (), **self._bundles(target)}
        out_size = max(
            target_bundles,
            key=lambda size: self._offers.at_most(size + free_space) - size,
        )
        in_size = self._offers.at_most(out_size + free_space)
        if in_size <= out_size:
            return False
        source = self._offers.latest(in_size)
        source_bundle = self._withdraw(source)[in_size]
        for index, outgoing, incoming in (
            (target, target_bundles[out_size], source_bundle),
            (source, source_bundle, target_bundles[out_size]),
        ):
            self._bins[index] = [
                item for item in self._bins[index] if item not in outgoing
            ] + list(incoming)
        self._fills[target] += in_size - out_size
        self._fills[source] -= in_size - out_size
        self._enter(source)
        return True

    def _enter(self, index: int) -> None:
        if 0 < self._fills[index] < self._capacity:
            self._offered[index] = self._bundles(index)
            for size in self._offered[index]:
                self._offers.add(size, index)
            heapq.heappush(self._waiting, (-self._fills[index], index))

    def _withdraw(self, index: int) -> dict[int, Bundle]:
        for size in self._offered[index]:
            self._offers.remove(size, index)
        return self._offered.pop(index)

    def _bundles(self, index: int) -> dict[int, Bundle]:
        """Map each total length reachable with one or two of the bin's items to one such bundle."""
        by_length = defaultdict(list)
        for item in self._bins[index]:
            by_length[self._lengths[item]].append(item)
        candidates = [item for items in by_length.values() for item in items[:2]]
        pairs = {
            self._lengths[a] + self._lengths[b]: (a, b)
            for a, b in combinations(candidates, 2)
        }
        return pairs | {length: (items[0],) for length, items in by_length.items()}


class _BinsBySize:
    """Index of bins by positive size. Nearest-size lookups use a bitset of the sizes in use and return 0 on a miss."""

    def __init__(self) -> None:
        self._bins: dict[int, dict[int, None]] = defaultdict(dict)
        self._sizes = 0

    def add(self, size: int, index: int) -> None:
        self._bins[size][index] = None
        self._sizes |= 1 << size

    def remove(self, size: int, index: int) -> None:
        del self._bins[size][index]
        if not self._bins[size]:
            self._sizes ^= 1 << size

    def latest(self, size: int) -> int:
        return next(reversed(self._bins[size]))

    def at_most(self, size: int) -> int:
        return max((self._sizes & (2 << size) - 1).bit_length() - 1, 0)

    def at_least(self, size: int) -> int:
        upper_bits = self._sizes >> size
        return upper_bits and size + (upper_bits & -upper_bits).bit_length() - 1
