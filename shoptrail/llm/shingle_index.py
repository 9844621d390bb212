"""Inverted index that finds every candidate text span that may reach a given weighted shingle overlap with an item."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np

from shoptrail.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    run_offsets,
)

_HITS_PER_BATCH = 1 << 18
_FILTER_MASK = (1 << 22) - 1

# Tolerance for floating-point error in sums of weights, which depends on summation order.
ROUNDING_TOLERANCE = 1e-6


class ShingleIndex:
    """A lossless prefix filter (Chaudhuri et al., 2006) for windows of the same length as their item.

    An item's lowest-weight shingles are the most frequent, and are not indexed, up to half its overlap threshold.
    A window that meets the threshold must then get the remaining weight from the indexed shingles.
    """

    def __init__(
        self,
        items: Sequence[Sequence[int]],
        weight_fn: Callable[[int], float],
        thresholds: Sequence[float],
    ):
        prefixes, remainders = [], []
        for shingles, threshold in zip(items, thresholds):
            prefix, remainder = [], threshold
            for shingle, count in sorted(
                Counter(shingles).items(), key=lambda entry: weight_fn(entry[0])
            ):
                if remainder - count * weight_fn(shingle) >= threshold / 2:
                    remainder -= count * weight_fn(shingle)
                else:
                    prefix.append(shingle)
            prefixes.append(prefix)
            remainders.append(remainder - ROUNDING_TOLERANCE)
        self._remainders = np.array(remainders)
        self._lengths = np.array(list(map(len, items)), np.int64)
        self._bounds = lengths_to_offsets(np.array(list(map(len, prefixes)), np.int64))
        self._items = offsets_to_row_ids(self._bounds)
        self._shingles = np.array(
            [shingle for prefix in prefixes for shingle in prefix], np.int64
        )
        self._weights = np.array(list(map(weight_fn, self._shingles.tolist())))
        self._is_filled = np.zeros(_FILTER_MASK + 1, bool)
        self._is_filled[self._shingles & _FILTER_MASK] = True

    def stretches(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text, item, start, end)`` candidate spans that cover all windows meeting the overlap threshold."""
        shingles = shingles.view(np.int64)
        row_ids = offsets_to_row_ids(offsets)
        for entries, positions in self._hits(shingles):
            item_ids = self._items[entries]
            text_ids = row_ids[positions]
            starts = np.maximum(
                positions - self._lengths[item_ids] + 1, offsets[text_ids]
            )
            ends = np.minimum(
                positions + self._lengths[item_ids], offsets[text_ids + 1]
            )
            base = item_ids * len(shingles)
            cum_weights = np.r_[0, np.cumsum(self._weights[entries])]
            overlaps = (
                cum_weights[np.searchsorted(base + positions, base + ends)]
                - cum_weights[:-1]
            )
            candidates = np.flatnonzero(overlaps >= self._remainders[item_ids])
            if len(candidates):
                is_disjoint = (base + starts)[candidates[1:]] >= (base + ends)[
                    candidates[:-1]
                ]
                first = candidates[np.r_[True, is_disjoint]]
                last = candidates[np.r_[is_disjoint, True]]
                yield from zip(
                    text_ids[first].tolist(),
                    item_ids[first].tolist(),
                    starts[first].tolist(),
                    ends[last].tolist(),
                )

    def _hits(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching index entries and shingle positions, sorted by item and position, in batches of items."""
        candidates = np.flatnonzero(self._is_filled.take(shingles & _FILTER_MASK))
        candidates = candidates[np.argsort(shingles[candidates])]
        hit_starts, hit_ends = (
            np.searchsorted(shingles[candidates], self._shingles, side)
            for side in ("left", "right")
        )
        hit_counts = hit_ends - hit_starts
        batch_ids = lengths_to_offsets(hit_counts)[self._bounds[:-1]] // _HITS_PER_BATCH
        for start, stop in pairwise(self._bounds[run_offsets(batch_ids)]):
            entries = np.repeat(np.arange(start, stop), hit_counts[start:stop])
            positions = candidates[
                concat_ranges(hit_starts[start:stop], hit_counts[start:stop])
            ]
            order = np.argsort(self._items[entries] * len(shingles) + positions)
            yield entries[order], positions[order]
