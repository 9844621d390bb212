"""Represent texts as sets of hashed word shingles and compute exact overlaps between the sets."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.ragged import from_binary, offsets_to_row_ids, to_binary
from shoptrail.llm.words import Words


@dataclass(frozen=True)
class ShingleSets:
    """Ragged array of shingle sets: set ``i`` is ``shingles[bounds[i]:bounds[i + 1]]``, in ascending order."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        shingles, offsets = Words.between_spaces(pc.ascii_lower(texts)).shingles(
            shingle_words
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        distinct_indices = np.flatnonzero(is_first[:-1])
        return cls(
            shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
        )

    @classmethod
    def of_column(cls, column: pa.ChunkedArray) -> ShingleSets:
        return cls(*from_binary(column, np.uint64))

    def to_column(self) -> pa.Array:
        return to_binary(self.shingles, self.bounds)

    def ids(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh3_128_digest(self.shingles[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def overlaps(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes as two matrices."""
        row_bits = self._bits[rows]
        intersections = np.stack(
            [
                np.bitwise_count(row_bits & bits).sum(axis=1, dtype=int)
                for bits in self._bits[columns]
            ],
            1,
        )
        intersections = np.where(
            rows[:, None] == columns, self.sizes[columns], intersections
        )
        return (
            intersections,
            self.sizes[rows, None] + self.sizes[columns] - intersections,
        )

    def distances(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        intersections, unions = self.overlaps(rows, columns)
        return 1 - intersections / unions

    @cached_property
    def _bits(self) -> np.ndarray:
        """One bitset per set, with a bit for every shingle that occurs in more than one of these sets."""
        codes, _ = pd.factorize(self.shingles)
        is_shared_code = np.bincount(codes) > 1
        is_shared = is_shared_code[codes]
        bit_indices = (np.cumsum(is_shared_code) - 1)[codes[is_shared]]
        width = np.count_nonzero(is_shared_code) // 64 + 1
        bits = np.zeros(len(self.sizes) * width, np.uint64)
        np.add.at(
            bits,
            offsets_to_row_ids(self.bounds)[is_shared] * width + bit_indices // 64,
            1 << (bit_indices % 64).astype(np.uint64),
        )
        return bits.reshape(-1, width)
