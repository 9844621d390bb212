"""Benchmark decontamination: detect verbatim, edited or partial copies of test items anywhere in the documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.batches import (
    Columns,
    map_partitions,
    map_texts,
    slice_batches,
    extract_texts,
)
from shoptrail.llm.identity import ROW_KEY_TYPE, to_keyed_rows, row_key
from shoptrail.llm.ragged import to_list_array
from shoptrail.llm.shingle_index import ROUNDING_TOLERANCE, ShingleIndex
from shoptrail.llm.simhash import HammingIndex, fingerprint, window_fingerprints
from shoptrail.llm.words import Words
from shoptrail.operators.joins import lookup_join
from shoptrail.scratch import materialize, materialize_with_metric

_MATCH_FIELDS = ("item_id", "similarity", "first_word", "n_words")


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching benchmark items against documents.

    Items shorter than ``min_item_words`` words match only verbatim and in full. For longer items, a verbatim excerpt
    of at least that length also matches if it covers at least ``min_similarity`` of the item's weight. An excerpt of
    ``excerpt_words`` or more words only needs that fraction of the weight of ``excerpt_words`` words unique to the item.

    The benchmark is broadcast in blocks of about ``block_shingles`` shingles, with one corpus scan per block.
    The cost per window grows with the block size and steeply with ``radius``; any radius finds the same items.
    """

    shingle_words: int = 2
    radius: int = 11
    min_similarity: float = 0.6
    min_item_words: int = 6
    block_shingles: int = 250_000
    excerpt_words: int = 20


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the ``benchmark`` items (``item_id``, ``text``) found in each text.

    Case and punctuation are ignored. A SimHash is computed for every sliding window of an item's size, rounded
    down by at most 20% so that items share window sizes. Every window within the Hamming radius of the item's
    first or last window is a candidate, verified by the weighted Jaccard similarity between the item and the
    item-length passage at that position. Shingles are IDF-weighted across items, so boilerplate that opens every
    question counts for little. Edits can move a fingerprint arbitrarily far, so a shingle index finds all remaining
    passages that reach ``min_similarity``, plus the excerpts described in :class:`ContaminationConfig`.
    An excerpt's similarity is the fraction of the item's weight that it covers.

    Each match has ``similarity``, ``item_id``, and the ``first_word`` (0-based) and ``n_words`` of its best passage,
    with ties going to the earliest. Matches are sorted by descending similarity. Null or empty texts are never
    flagged, and an empty benchmark flags nothing. Duplicate rows and items do not produce duplicate matches.
    Existing ``contaminated`` and ``matches`` columns are overwritten.
    """
    match = struct("similarity", "item_id", "first_word", "n_words")
    sorted_matches = sort_array(collect_set(match), asc=False)
    matches_by_row = (
        _find_matches(docs, benchmark, config)
        .groupBy("row_key")
        .agg(sorted_matches.alias("matches"))
    )
    return lookup_join(
        to_keyed_rows(docs, row_key(), "contaminated", "matches"),
        matches_by_row,
        ["row_key"],
        "left",
    ).select(
        "row.*",
        col("matches").isNotNull().alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents that :func:`flag_contamination` would flag, preserving all columns."""
    contaminated_keys = (
        _find_matches(docs, benchmark, config).select("row_key").distinct()
    )
    return lookup_join(
        to_keyed_rows(docs, row_key()), contaminated_keys, ["row_key"], "left_anti"
    ).select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return one row per matching (document row, item) pair, scanning the corpus once per block of items."""

    def compute_shingles(texts: pa.Array) -> Columns:
        words = Words.folded(texts)
        return {
            "n_words": np.diff(words.bounds),
            "shingles": to_list_array(*words.shingles(config.shingle_words)),
            "whole": to_list_array(*words.shingles(max(config.min_item_words, 1))),
        }

    # A short item is represented by a single shingle of all its words.
    is_short = col("n_words") < config.min_item_words
    shingles = when(is_short, col("whole")).otherwise(col("shingles")).alias("shingles")
    schema_ddl = "n_words long, shingles array<long>, whole array<long>"
    items, (item_count, total_shingles) = materialize_with_metric(
        map_texts(
            benchmark.select("item_id", "text").distinct(), compute_shingles, schema_ddl
        )
        .where(col("n_words") > 0)
        .select("item_id", "n_words", shingles),
        array(count(when(~is_short, 1)), coalesce(F.sum(F.size("shingles")), lit(0))),
    )
    exploded_shingle = explode(array_distinct("shingles")).alias("shingle")
    shingle_freqs = (
        items.where(~is_short)
        .select(exploded_shingle)
        .groupBy("shingle")
        .count()
        .where(col("count") > 1)
    )
    n_blocks = max(-(-total_shingles // config.block_shingles), 1)
    block_matches = []
    for block_id in range(n_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "shingles"), lit(n_blocks)) == block_id
        )
        block_freqs = shingle_freqs.join(
            block.select(exploded_shingle), "shingle", "left_semi"
        )
        block_matches.append(
            _search_block(
                docs,
                block,
                _ItemBlock.of(
                    block.collect(), dict(block_freqs.collect()), item_count, config
                ),
            )
        )
    return reduce(DataFrame.unionByName, block_matches)


@dataclass(frozen=True)
class _ItemBlock:
    """A block of benchmark items to broadcast.

    ``items`` lists (id, shingles) pairs. ``holders`` maps each shingle that occurs in multiple items to its
    document frequency across all ``item_count`` items. Short items are stored separately in ``short_items``,
    keyed by word count and then hash, as (index, id) pairs with negative indexes.
    """

    items: list[tuple[object, list[int]]]
    short_items: dict[int, dict[int, list[tuple[int, object]]]]
    holders: dict[int, int]
    item_count: int
    search: ContaminationConfig

    @classmethod
    def of(
        cls,
        rows: Iterable[tuple],
        shingle_freqs: dict[int, int],
        item_count: int,
        config: ContaminationConfig,
    ) -> _ItemBlock:
        items, short_items = [], defaultdict(dict)
        for row_idx, (item_id, n_words, shingles) in enumerate(rows):
            if n_words < config.min_item_words:
                short_items[n_words].setdefault(shingles[0], []).append(
                    (-1 - row_idx, item_id)
                )
            else:
                items.append((item_id, shingles))
        return cls(items, short_items, shingle_freqs, item_count, config)

    def matches(self, texts: pa.Array) -> dict[tuple[int, int], tuple]:
        """Return the fields of the best match, keyed by (text index, item index)."""
        words = Words.folded(texts)
        shingles, bounds = words.shingles(self.search.shingle_words)
        best_matches = self._short_matches(words)

        def has_perfect_match(text_idx: int, item_idx: int) -> bool:
            return (text_idx, item_idx) in best_matches and best_matches[
                text_idx, item_idx
            ][1] == 1

        def verify_candidate(
            text_idx: int, item_idx: int, start: int, end: int, min_similarity: float
        ) -> None:
            item_id, item_shingles = self.items[item_idx]
            start = max(start, bounds[text_idx])
            end = min(end, bounds[text_idx + 1])
            similarity = self._similarity(
                Counter(item_shingles),
                Counter(shingles[start:end].view(np.int64).tolist()),
            )
            _, best_similarity, best_first_word, _ = best_matches.get(
                (text_idx, item_idx), (None, 0.0, 0, 0)
            )
            if similarity >= min_similarity and (
                similarity,
                bounds[text_idx] - start,
            ) > (best_similarity, -best_first_word):
                n_words = end - start + self.search.shingle_words - 1
                best_matches[text_idx, item_idx] = (
                    item_id,
                    similarity,
                    start - bounds[text_idx],
                    n_words,
                )

        for text_idx, item_idx, start in sorted(self._candidates(shingles, bounds)):
            if not has_perfect_match(text_idx, item_idx):
                verify_candidate(
                    text_idx,
                    item_idx,
                    start,
                    start + len(self.items[item_idx][1]),
                    self.search.min_similarity,
                )
        for text_idx, item_idx, span_start, span_end in self._shingle_index.stretches(
            shingles, bounds
        ):
            if not has_perfect_match(text_idx, item_idx):
                for start, end, min_similarity in self._passages(
                    item_idx, shingles[span_start:span_end].view(np.int64).tolist()
                ):
                    verify_candidate(
                        text_idx,
                        item_idx,
                        span_start + start,
                        span_start + end,
                        min_similarity,
                    )
        return best_matches

    def _short_matches(self, words: Words) -> dict[tuple[int, int], tuple]:
        matches: dict[tuple[int, int], tuple] = {}
        for n_words, items_by_hash in self.short_items.items():
            shingles, bounds = words.shingles(n_words)
            shingles = shingles.view(np.int64)
            starts = np.flatnonzero(
                np.isin(shingles, np.fromiter(items_by_hash, np.int64))
            )
            text_indexes = np.searchsorted(bounds, starts, "right") - 1
            for text_idx, first_word, shingle in zip(
                text_indexes.tolist(),
                (starts - bounds[text_indexes]).tolist(),
                shingles[starts].tolist(),
            ):
                for item_idx, item_id in items_by_hash[shingle]:
                    matches.setdefault(
                        (text_idx, item_idx), (item_id, 1.0, first_word, n_words)
                    )
        return matches

    def _passages(
        self, item_idx: int, span: list[int]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (start, end, minimum similarity) for each candidate passage in the span."""
        item_shingles = self.items[item_idx][1]
        overlap = Counter(item_shingles) & Counter(span)
        if (
            self._total_weight(overlap.elements())
            < self._needed_weights[item_idx] - ROUNDING_TOLERANCE
        ):
            return
        padding = np.zeros(len(item_shingles))
        weights = [
            self._weight(shingle) if shingle in overlap else 0 for shingle in span
        ]
        prefix_sums = np.cumsum(np.concatenate([padding, weights, padding]))
        min_weight = (
            self.search.min_similarity * self._total_weight(item_shingles)
            - ROUNDING_TOLERANCE
        )
        for end in np.flatnonzero(
            prefix_sums[len(item_shingles) :] - prefix_sums[: -len(item_shingles)]
            >= min_weight
        ).tolist():
            yield end - len(item_shingles), end, self.search.min_similarity
        for start, end in _find_common_runs(item_shingles, span):
            n_words = end - start + self.search.shingle_words - 1
            min_excerpt_weight = (
                self._needed_weights[item_idx] - ROUNDING_TOLERANCE
                if n_words >= self.search.excerpt_words
                else min_weight
            )
            if (
                n_words >= self.search.min_item_words
                and self._total_weight(span[start:end]) >= min_excerpt_weight
            ):
                yield start, end, 0.0

    def _candidates(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return SimHash candidates as (text index, item index, implied start of the item in ``shingles``)."""
        candidates = set()
        for size, first_window, fingerprints in (
            window_fingerprints(shingles, self._indexes) if self.items else ()
        ):
            index, entries = self._indexes[size]
            for window_idx, entry_idx in index.neighbours(fingerprints):
                start, (item_idx, offset) = (
                    first_window + window_idx,
                    entries[entry_idx],
                )
                text_idx = np.searchsorted(bounds, start, "right") - 1
                if start + size <= bounds[text_idx + 1]:
                    candidates.add((text_idx, item_idx, start - offset))
        return candidates

    def _similarity(self, item: Counter, passage: Counter) -> float:
        """Compute the weighted Jaccard similarity. Shingles absent from the item get the maximum IDF weight."""
        intersection, union = 0.0, 0.0
        for shingle, max_count in (item | passage).items():
            weight = math.log1p(
                self.item_count
                / (self.holders.get(shingle, 1) if shingle in item else 1)
            )
            intersection += weight * min(item[shingle], passage[shingle])
            union += weight * max_count
        return intersection / union

    def _weight(self, shingle: int) -> float:
        return math.log1p(self.item_count / self.holders.get(shingle, 1))

    def _total_weight(self, shingles: Iterable[int]) -> float:
        return sum(map(self._weight, shingles))

    @cached_property
    def _needed_weights(self) -> list[float]:
        """The minimum overlap weight required to match each item."""
        excerpt_weight = max(
            self.search.excerpt_words - self.search.shingle_words + 1, 1
        ) * math.log1p(self.item_count)
        return [
            self.search.min_similarity
            * min(self._total_weight(shingles), excerpt_weight)
            for _, shingles in self.items
        ]

    @cached_property
    def _shingle_index(self) -> ShingleIndex:
        return ShingleIndex(
            [shingles for _, shingles in self.items], self._weight, self._needed_weights
        )

    @cached_property
    def _indexes(self) -> dict[int, tuple[HammingIndex, list[tuple[int, int]]]]:
        """Per window size, a Hamming index of the items' first and last windows, and their (item index, offset) pairs."""
        windows: dict[int, dict[tuple[int, int], np.uint64]] = defaultdict(dict)
        for item_idx, (_, shingles) in enumerate(self.items):
            size = _window_size(len(shingles))
            for offset in (0, len(shingles) - size):
                windows[size][item_idx, offset] = fingerprint(
                    np.array(shingles[offset : offset + size], np.int64)
                )
        return {
            size: (
                HammingIndex(np.array(list(entries.values())), self.search.radius),
                list(entries),
            )
            for size, entries in windows.items()
        }


def _find_common_runs(
    item_shingles: list[int], span: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each maximal run of shingles in the span that also occurs in the item."""
    offsets = defaultdict(list)
    for offset, shingle in enumerate(item_shingles):
        offsets[shingle].append(offset)
    run_lengths: dict[int, int] = {}
    for position, shingle in enumerate([*span, None]):
        longest_run = max(run_lengths.values(), default=0)
        run_lengths = {
            offset: run_lengths.get(offset - 1, 0) + 1
            for offset in offsets.get(shingle, ())
        }
        if longest_run and longest_run >= max(run_lengths.values(), default=0):
            yield position - longest_run, position


def _window_size(n_shingles: int) -> int:
    """Round down to 7, 9, 11, 13, 15, 19, 23, ...: four sizes per doubling, all odd so SimHash bit votes never tie."""
    dropped_bits = max((n_shingles + 1).bit_length() - 3, 0)
    return ((n_shingles + 1) >> dropped_bits << dropped_bits) - 1


def _search_block(docs: DataFrame, items: DataFrame, block: _ItemBlock) -> DataFrame:
    broadcast_block = docs.sparkSession.sparkContext.broadcast(block)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            if best_matches := broadcast_block.value.matches(extract_texts(batch)):
                keys = batch["row_key"].take([text_idx for text_idx, _ in best_matches])
                yield {
                    "row_key": keys,
                    **dict(zip(_MATCH_FIELDS, zip(*best_matches.values()))),
                }

    id_type = items.schema["item_id"].dataType.simpleString()
    schema_ddl = f"row_key {ROW_KEY_TYPE}, item_id {id_type}, similarity double, first_word long, n_words long"
    matches = materialize(
        map_partitions(docs.select(row_key(), "text"), scan_partition, schema_ddl)
    )
    broadcast_block.unpersist()
    return matches
