"""A cache that tokenizes once per distinct word instead of once per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from shoptrail.llm.ragged import from_binary, to_binary

# Target bytes of text per lookup. Every lookup rehashes the cached words, so large batches amortize that cost.
LOOKUP_BYTES = 4 << 20
_CACHE_BYTES = 32 << 20
_WORDS_PER_BATCH = 4096

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class WordCache:
    """A least-frequently-used (LFU) cache that maps each word in a text to a list of integers.

    A word starts at a space or newline followed by a visible character. BPE tokens never cross that boundary under
    the usual pre-tokenization patterns. Splitting is lossless: concatenating the words reproduces the text.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list[list[int]]],
        special_tokens: Iterable[str],
    ):
        self._compute = compute
        self._opens_word = np.arange(256) > ord(" ")
        # Whitespace before a special token ends a text segment, so the tokenizer splits it differently.
        self._opens_word[
            _UNICODE_SPACE_LEAD_BYTES + [token.encode()[0] for token in special_tokens]
        ] = False
        self._words = pa.array([], pa.binary())
        self._lists = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened values, per-word offsets into the values, and per-text offsets into the words."""
        words, text_offsets = self._split(texts)
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        codes = encoded.indices[num_cached:]
        self._lists = pa.concat_arrays(
            [self._lists, *self._computed(encoded.dictionary[num_cached:])]
        )
        self._words = encoded.dictionary
        use_counts = np.bincount(codes.to_numpy(), minlength=len(self._words))
        use_counts[:num_cached] += self._uses
        self._uses = use_counts
        results = self._lists.take(codes)
        self._shrink()
        # The cache outlives the task. Release the freed hash table's memory so an idle worker does not retain it too.
        pa.default_memory_pool().release_unused()
        return (
            results.values.to_numpy(),
            results.offsets.to_numpy().astype(np.int64),
            text_offsets,
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = from_binary(texts, np.uint8)
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[separators] = self._opens_word[data[separators + 1]]
        is_boundary[text_offsets - 1] = (
            False  # The lookahead from a text's last byte falls in the next text
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _computed(self, words: pa.Array) -> Iterable[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = (
                words[start : start + _WORDS_PER_BATCH]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
            )
            yield pa.array(self._compute(batch.tolist()), self._lists.type)

    def _shrink(self) -> None:
        """Evict the least frequently used words. Halving the counts lets the cache adapt to a changing corpus."""
        while self._words.nbytes + self._lists.nbytes > _CACHE_BYTES:
            keep = np.argsort(-self._uses, kind="stable")[: len(self._uses) * 2 // 3]
            self._words, self._lists, self._uses = (
                self._words.take(keep),
                self._lists.take(keep),
                self._uses[keep] // 2,
            )
