"""Vectorized tokenization of text batches into word and line byte ranges and 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.ragged import from_binary, offsets_to_row_ids

# Odd multiplier shared by all rolling hashes: 2^64 divided by the golden ratio.
ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Ranges up to this many bytes use a vectorized hash over 8-byte chunks; longer ones are hashed individually.
_SHORT_RANGE = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def byte_class(members: bytes) -> bytes:
    """Build a lookup table for :meth:`Words.marks` that matches the given bytes."""
    return bytes(byte in members for byte in range(256))


_NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as byte offsets to avoid a Python object per word.

    ``content`` holds the UTF-8 encoded texts, each followed by a line feed.
    """

    content: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace."""
        return cls._runs(texts, _NOT_WHITE_SPACE)

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase alphanumeric words, ignoring case and punctuation."""
        lowered = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        return cls._runs(
            pc.replace_substring_regex(lowered, r"[^\x00-\x7f\pL\pN\pM]", " "),
            _LETTER_OR_DIGIT,
        )

    @classmethod
    def _runs(cls, texts: pa.Array, byte_table: bytes) -> Words:
        joined, text_offsets = from_binary(
            pc.binary_join_element_wise(texts, "", "\n"), np.uint8
        )
        content = joined.tobytes()
        is_word_byte = np.frombuffer(content.translate(byte_table), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return cls(
            content, text_offsets, boundaries[0::2].copy(), boundaries[1::2].copy()
        )

    @cached_property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.content, np.uint8)

    @cached_property
    def bounds(self) -> np.ndarray:
        """Word offsets per text: text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return offsets_to_row_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_ranges(self.starts, self.ends)

    @cached_property
    def lines(self) -> Lines:
        ends = np.flatnonzero(self.data == ord("\n"))
        starts = np.r_[0, ends + 1]
        word_offsets = np.searchsorted(self.starts, starts)
        line_offsets = np.searchsorted(starts, self.text_offsets)
        nonempty_lines = np.flatnonzero(np.diff(word_offsets))
        text_ids = offsets_to_row_ids(line_offsets)[nonempty_lines]
        return Lines(
            owners=text_ids,
            numbers=nonempty_lines - line_offsets[text_ids],
            hashes=self.hash_ranges(starts[nonempty_lines], ends[nonempty_lines]),
            word_bounds=np.r_[word_offsets[nonempty_lines], len(self.starts)],
        )

    def marks(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each word that match a :func:`byte_class`. The class must not include delimiters."""
        match_positions = np.flatnonzero(
            np.frombuffer(self.content.translate(byte_table), bool)
        )
        return np.bincount(
            np.searchsorted(self.ends, match_positions, "right"),
            minlength=len(self.starts),
        )

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range of ``content``. Identical bytes get the same hash across batches."""
        lengths = ends - starts
        uint64_view = np.ndarray(
            len(self.content) + 1, "<u8", self.content + bytes(8), strides=(1,)
        )
        hashes = mix64(
            lengths.astype(np.uint64) * ROLLING_HASH_MULTIPLIER
            ^ uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        for offset in range(8, _SHORT_RANGE, 8):
            pending_idx = np.flatnonzero(lengths > offset)
            chunks = (
                uint64_view[starts[pending_idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending_idx] - offset, 8)]
            )
            hashes[pending_idx] = mix64(hashes[pending_idx] ^ chunks)
        long_idx = np.flatnonzero(lengths > _SHORT_RANGE)
        spans = zip(starts[long_idx].tolist(), ends[long_idx].tolist())
        hashes[long_idx] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.content[a:b]) for a, b in spans), np.uint64
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles, in order, and each text's offsets into them.

        A text with fewer words produces one shingle covering all of them; a text with no words produces none.
        """
        positions = np.arange(len(self.starts))
        remaining = self.bounds[1:][self.owners] - positions
        rolling_hashes = self.hashes.copy()
        for offset in range(1, size):
            np.copyto(
                rolling_hashes[:-offset],
                rolling_hashes[:-offset] * ROLLING_HASH_MULTIPLIER
                + self.hashes[offset:],
                where=remaining[:-offset] > offset,
            )
        shingle_starts = np.flatnonzero(
            (remaining >= size) | (positions == self.bounds[self.owners])
        )
        return mix64(rolling_hashes[shingle_starts]), np.searchsorted(
            shingle_starts, self.bounds
        )


@dataclass(frozen=True)
class Lines:
    """Text index, zero-based line number, hash and word offsets for each line in a batch that contains a word."""

    owners: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray
    word_bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes each input bit into all 64 output bits."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
