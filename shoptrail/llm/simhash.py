"""Sliding-window SimHash fingerprints and an index for Hamming radius search."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np

from shoptrail.llm.ragged import lengths_to_offsets, concat_ranges

_WINDOWS_PER_BATCH = 8192
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16


def window_fingerprints(
    shingles: np.ndarray, sizes: Collection[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the 64-bit SimHash of every window of each size, in batches of (size, start offset, fingerprints).

    Each bit is a majority vote over the window's shingle hashes. Bit counts come from prefix sums, so the cost per
    window is independent of its size. Several counters are packed into one uint64; carries cancel on subtraction.
    """
    counter_dtype = np.min_scalar_type(max(sizes))
    for start in range(0, len(shingles), _WINDOWS_PER_BATCH):
        batch = shingles[start : start + _WINDOWS_PER_BATCH + max(sizes) - 1]
        votes = (
            np.unpackbits(batch.view(np.uint8))
            .astype(counter_dtype)
            .reshape(-1, 64)
            .view(np.uint64)
        )
        prefix_sums = np.zeros((len(batch) + 1, votes.shape[1]), np.uint64)
        np.cumsum(votes, axis=0, out=prefix_sums[1:])
        for size in sizes:
            num_windows = min(len(batch) - size + 1, _WINDOWS_PER_BATCH)
            if num_windows > 0:
                bit_counts = (
                    prefix_sums[size : size + num_windows] - prefix_sums[:num_windows]
                ).view(counter_dtype)
                yield size, start, np.packbits(bit_counts > size // 2).view(np.uint64)


def fingerprint(shingles: np.ndarray) -> np.uint64:
    """Return the SimHash of the entire shingle sequence."""
    return next(window_fingerprints(shingles, [len(shingles)]))[2][0]


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over four blocks of 16 bits.

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one block. Each block is
    indexed under every value within that distance, so four lookups are guaranteed to find all neighbours.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        ).astype(np.uint16)
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            offsets = lengths_to_offsets(
                np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            ).astype(np.int32)
            entries = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            self._tables.append((np.diff(offsets) > 0, offsets, entries))

    def neighbours(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        matches: set[tuple[int, int]] = set()
        for block, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            bucket_keys = block[hits].astype(np.intp)
            counts = offsets[bucket_keys + 1] - offsets[bucket_keys]
            query_ids = np.repeat(hits, counts)
            candidate_ids = entries[concat_ranges(offsets[bucket_keys], counts)]
            in_radius = (
                np.bitwise_count(queries[query_ids] ^ self._fingerprints[candidate_ids])
                <= self._radius
            )
            matches.update(
                zip(query_ids[in_radius].tolist(), candidate_ids[in_radius].tolist())
            )
        return matches


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
