"""Exact corpus word counts and a bounded symbol table for encoding words in a model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2

from shoptrail.llm.batches import Columns, map_partitions, slice_batches, extract_texts
from shoptrail.llm.words import Words, mix64
from shoptrail.scratch import materialize

# Additive smoothing pseudocount, applied to both seen and unseen words.
SMOOTHING = 0.5

# The counts of at most this many frequent words are broadcast. All other words are looked up by a join.
MAX_FREQUENT_WORDS = 1 << 19

# Words too rare for a dedicated symbol are bucketed by shape: a hash of their first, second and last bytes.
_NUM_WORD_SHAPES = 1024
_MAX_WORD_SYMBOLS = 15_000
_MIN_SYMBOL_COUNT = 20

_END_TOKEN = 0
_COUNTING_BATCH_BYTES = 8 << 20


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, shapes and per-text offsets. Texts are ASCII-lowercased and terminated by an end token."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    positions = (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    )
    first, second, last = (
        words.data[position].astype(np.uint32) for position in positions
    )
    shapes = (mix64(first << 16 | second << 8 | last) % _NUM_WORD_SHAPES).astype(
        np.uint16
    )
    text_ends = words.bounds[1:]
    tokens = np.insert(words.hashes.view(np.int64), text_ends, _END_TOKEN)
    return (
        tokens,
        np.insert(shapes, text_ends, 0),
        words.bounds + np.arange(len(words.bounds)),
    )


@dataclass(frozen=True)
class SymbolTable:
    """Frequent words and their counts in descending frequency order, plus the smoothed token count per symbol.

    Symbol ids are assigned to the shape buckets first, then to the most frequent words.
    """

    words: pd.Index
    counts: np.ndarray
    mass: np.ndarray

    def look_up(
        self, tokens: np.ndarray, shapes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol id and corpus count (0 if it is not a frequent word)."""
        ranks = self.words.get_indexer(tokens)
        has_word_symbol = (ranks >= 0) & (ranks < len(self.mass) - _NUM_WORD_SHAPES)
        counts = np.zeros(len(tokens), np.int64)
        counts[ranks >= 0] = self.counts[ranks[ranks >= 0]]
        return (
            np.where(has_word_symbol, _NUM_WORD_SHAPES + ranks, shapes).astype(
                np.uint16
            ),
            counts,
        )


@dataclass(frozen=True)
class Vocabulary:
    """Total token and distinct word counts, the symbol table, and (``word``, ``count``) rows for words outside it."""

    tokens: int
    distinct: int
    symbols: SymbolTable
    rare_words: DataFrame

    @classmethod
    def count(
        cls, docs: DataFrame, max_frequent_words: int = MAX_FREQUENT_WORDS
    ) -> Vocabulary:
        words = materialize(
            map_partitions(
                docs.select("text"), _count_batches, "word long, shape int, count long"
            )
            .groupBy("word", "shape")
            .agg(F.sum("count").alias("count"))
        )
        # Bucket counts on a log scale (eight per doubling) and keep the top buckets that fit in max_frequent_words.
        count_bucket = floor(8 * log2("count"))
        histogram = sorted(words.groupBy(count_bucket).count().collect(), reverse=True)
        running_totals = accumulate(count for _, count in histogram)
        rare_buckets = [
            bucket
            for (bucket, _), total in zip(histogram, running_totals)
            if total > max_frequent_words
        ]
        is_frequent = count_bucket > max(rare_buckets, default=-1)

        frequent = (
            words.where(is_frequent)
            .toArrow()
            .sort_by([("count", "descending"), ("word", "ascending")])
        )
        hashes, shapes, counts = (
            frequent[name].to_numpy() for name in ("word", "shape", "count")
        )
        shape_totals = (
            words.groupBy("shape")
            .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
            .collect()
        )
        shape_mass = np.full(_NUM_WORD_SHAPES, SMOOTHING)
        for row in shape_totals:
            shape_mass[row.shape] += row.tokens + SMOOTHING * row.words
        word_mass = counts[counts >= _MIN_SYMBOL_COUNT][:_MAX_WORD_SYMBOLS] + SMOOTHING
        shape_mass -= np.bincount(shapes[: len(word_mass)], word_mass, _NUM_WORD_SHAPES)
        return cls(
            tokens=sum(row.tokens for row in shape_totals),
            distinct=sum(row.words for row in shape_totals),
            symbols=SymbolTable(pd.Index(hashes), counts, np.r_[shape_mass, word_mass]),
            rare_words=words.where(~is_frequent).select("word", "count"),
        )


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text", _COUNTING_BATCH_BYTES):
        parts = [
            tokenize(extract_texts(part))[:2] for part in slice_batches([batch], "text")
        ]
        tokens, shapes = map(np.concatenate, zip(*parts))
        codes, words = pd.factorize(tokens)
        word_shapes = np.zeros(len(words), np.int32)
        word_shapes[codes] = shapes
        yield {"word": words, "shape": word_shapes, "count": np.bincount(codes)}
