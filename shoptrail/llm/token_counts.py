"""Per-prefix token counts, for truncating text and checking token budgets without re-tokenizing."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    least,
    left,
    lit,
    nullif,
    reverse,
    size,
    transform,
    when,
)

from shoptrail.llm.batches import Columns, map_texts
from shoptrail.llm.prefix_bpe import PrefixCounter, require_word_end_bpe
from shoptrail.llm.ragged import lengths_to_offsets, to_list_array
from shoptrail.llm.tokenizer_files import broadcast_tokenizer_definition
from shoptrail.llm.word_cache import LOOKUP_BYTES, WordCache


def count_prefix_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, whose k-th element is the token count of the first k characters.

    Requires a BPE tokenizer with end-of-word markers. Each count matches tokenizing that prefix alone, without
    adding special tokens. A special token in the text counts as one token. Special tokens and combining character
    sequences are never split: a prefix that ends inside one counts all of it. The result can be persisted and
    queried with the native SQL expressions below. No shuffle is required.

    Null or empty text yields 0 tokens and an empty array. Text is not truncated, duplicate rows are counted
    independently, and existing columns with either name are overwritten.
    """
    definition = broadcast_tokenizer_definition(docs.sparkSession, tokenizer_file)
    require_word_end_bpe(json.loads(definition.value))

    def count_batch(texts: pa.Array) -> Columns:
        in_word_counts, word_offsets, text_offsets = _build_prefix_count_cache(
            definition.value
        ).look_up(texts)
        word_cumsum = lengths_to_offsets(in_word_counts[word_offsets[1:] - 1])
        text_cumsum = word_cumsum[text_offsets]
        tokens_before_word = (
            word_cumsum[:-1] - np.repeat(text_cumsum[:-1], np.diff(text_offsets))
        ).astype(np.int32)
        counts = in_word_counts + np.repeat(tokens_before_word, np.diff(word_offsets))
        return {
            "n_tokens": np.diff(text_cumsum),
            "prefix_tokens": to_list_array(counts, word_offsets[text_offsets]),
        }

    return map_texts(
        docs, count_batch, "n_tokens long, prefix_tokens array<int>", LOOKUP_BYTES
    )


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, or of the whole text if it is shorter."""
    prefix_length = least(lit(num_chars), size("prefix_tokens")).cast("int")
    return coalesce(get("prefix_tokens", prefix_length - 1), lit(0))


def longest_prefix(max_tokens: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``max_tokens`` tokens.

    Completing a word can lower the count, so find the last position within the limit rather than stopping at the
    first one that exceeds it.
    """
    length = size("prefix_tokens")
    within_limit = transform(
        "prefix_tokens", lambda token_count: token_count <= lit(max_tokens)
    )
    from_end = nullif(array_position(reverse(within_limit), True), lit(0))
    return when(col("n_tokens") <= lit(max_tokens), length).otherwise(
        coalesce(length + 1 - from_end, lit(0))
    )


def truncated_text(max_tokens: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``max_tokens`` tokens."""
    return left("text", longest_prefix(max_tokens).cast("int"))


@lru_cache(maxsize=1)
def _build_prefix_count_cache(definition: str) -> WordCache:
    counter = PrefixCounter(definition)
    return WordCache(
        lambda words: [counter.counts(word) for word in words], counter.special_strings
    )
