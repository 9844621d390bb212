"""Word and prefix-stem features, and selection of the terms associated with a label."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit

from shoptrail.llm.batches import Columns, map_partitions, slice_batches, extract_texts
from shoptrail.llm.ragged import sorted_distinct
from shoptrail.llm.regression import SparseRows
from shoptrail.llm.words import Words, mix64

# Words longer than these byte lengths also emit the prefix as a stem, so inflected forms share features.
_STEM_BYTES = (5, 6, 7, 8)
_NO_TERM = 0


class Terms:
    """Hashed terms for a batch of texts. Stem hashes are odd and whole-word hashes are even.

    A stem shared by several distinct words in a text emits an additional term. This rarely happens by chance, so
    it distinguishes repeated use of a root from a single harmless word with the same prefix.
    """

    def __init__(self, texts: pa.Array):
        words = Words.folded(texts)
        self._text_count = len(texts)
        self._owners = words.owners
        self._codes, unique_hashes = pd.factorize(words.hashes)
        representatives = np.zeros(len(unique_hashes), np.intp)
        representatives[self._codes] = np.arange(len(self._codes))
        starts = words.starts[representatives]
        ends = words.ends[representatives]
        stems = [
            (
                mix64(words.hash_ranges(starts, np.minimum(starts + size, ends))) | 1,
                size,
            )
            for size in _STEM_BYTES
        ]
        stems = [np.where(starts + size < ends, stem, _NO_TERM) for stem, size in stems]
        shared_stems = [
            np.where(stem != _NO_TERM, mix64(stem) | 1, _NO_TERM) for stem in stems
        ]
        self.by_word: np.ndarray = np.column_stack(
            [unique_hashes << 1, *stems, *shared_stems]
        ).view(np.int64)

    def among(self, vocabulary: pd.Index) -> SparseRows:
        """Return a sparse binary document-term matrix over ``vocabulary``."""
        term_ids = vocabulary.get_indexer(self.by_word.ravel()).reshape(
            self.by_word.shape
        )
        matched = np.flatnonzero((term_ids >= 0).any(axis=1)[self._codes])
        text_ids, word_ids = np.divmod(
            sorted_distinct(self._owners[matched] << 32 | self._codes[matched]), 1 << 32
        )
        keys = np.where(
            term_ids[word_ids] >= 0, text_ids[:, None] << 32 | term_ids[word_ids], -1
        )
        base_keys, shared_keys = (
            np.sort(part[part >= 0]) for part in np.hsplit(keys, [1 + len(_STEM_BYTES)])
        )
        pairs = sorted_distinct(
            np.r_[base_keys, shared_keys[1:][shared_keys[1:] == shared_keys[:-1]]]
        )
        return SparseRows(self._text_count, pairs >> 32, pairs & 0xFFFFFFFF)

    def all(self) -> pd.Index:
        """Return all distinct candidate terms in the batch."""
        return pd.Index(pd.unique(self.by_word[self.by_word != _NO_TERM]))


@dataclass(frozen=True)
class TermCounts:
    """Per-term document frequency (``texts``) and the sum of those documents' targets (``positives``)."""

    terms: pd.Index
    texts: np.ndarray
    positives: np.ndarray

    @classmethod
    def of(
        cls, examples: DataFrame, min_positives: float, min_precision: float, limit: int
    ) -> TermCounts:
        """Count terms in (``text``, ``target``) rows and return the top ``limit`` qualifying terms by positives."""
        counts = (
            map_partitions(
                examples.select("text", "target"),
                _count_terms,
                "term long, texts long, positives double",
            )
            .groupBy("term")
            .agg(
                F.sum("texts").alias("texts"),
                F.round(F.sum("positives"), 6).alias("positives"),
            )
            .where(
                col("positives")
                >= greatest(lit(min_positives), min_precision * col("texts"))
            )
            .orderBy(desc("positives"), "term")
            .limit(limit)
            .toArrow()
        )
        return cls(
            pd.Index(counts["term"].to_numpy()),
            counts["texts"].to_numpy(),
            counts["positives"].to_numpy(),
        )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        terms = Terms(extract_texts(batch))
        vocabulary = terms.all()
        doc_terms = terms.among(vocabulary)
        doc_freqs = np.bincount(doc_terms.features)
        term_ids = np.flatnonzero(doc_freqs)
        yield {
            "term": vocabulary.to_numpy()[term_ids],
            "texts": doc_freqs[term_ids],
            "positives": np.bincount(
                doc_terms.features, batch["target"].to_numpy()[doc_terms.rows]
            )[term_ids],
        }
