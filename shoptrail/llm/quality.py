"""Quality filters based on repetition coverage: the fraction of a text in duplicate lines and word n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, size, when

from shoptrail.llm.batches import Columns, map_texts
from shoptrail.llm.ragged import lengths_to_offsets
from shoptrail.llm.words import ROLLING_HASH_MULTIPLIER, Words, byte_class, mix64

# Maximum fraction of characters in duplicate n-grams, keyed by n. For n >= 5 the thresholds come from
# Rae et al., "Scaling Language Models" (2021), table A1; shorter n-grams recur in any long prose.
NGRAM_LIMITS = {
    2: 0.75,
    3: 0.45,
    4: 0.25,
    5: 0.15,
    6: 0.14,
    7: 0.13,
    8: 0.12,
    9: 0.11,
    10: 0.10,
}

_REPEAT_WINDOW = 3
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = byte_class(b"#*$%&|<>")
_CONTINUATION_BYTES = byte_class(bytes(range(0x80, 0xC0)))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to be kept. The first two are the base rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.3
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)
    # Coverage limits only apply above this many repeated characters: a short text may start and end with the same line.
    free_repeated_chars: int = 100


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute repetition metrics and evaluate the quality rules for each text, in one pass without a shuffle.

    Words are split on ASCII whitespace and compared exactly. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words inside any three-word window that occurs at least twice;
    - ``line_coverage`` and ``ngram_coverage_<n>``: the fraction of ``word_chars`` in lines or n-grams that
      occurred earlier in the text, with overlaps counted once;
    - ``base_failed``, ``failed_rules`` (the metrics that violate their threshold) and ``kept``.

    A value exactly at its threshold passes. A null or empty text has all-zero metrics and fails the length rule.
    Duplicate rows get identical results, and input columns with these names are overwritten.
    """
    limits = {"line_coverage": rules.max_line_coverage}
    limits |= {
        _coverage_column_name(n): limit
        for n, limit in sorted(rules.max_ngram_coverage.items())
    }
    metrics_schema = ", ".join([_COUNTS_SCHEMA, *(f"{name} double" for name in limits)])
    max_ngram_size = max([_REPEAT_WINDOW, *rules.max_ngram_coverage])
    metrics_df = map_texts(
        docs, partial(measure_repetition, longest=max_ngram_size), metrics_schema
    )
    violations = {
        "n_words": col("n_words") < rules.min_words,
        "n_repeat_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * col("n_words"),
        "n_symbols": col("n_symbols") > rules.max_symbols_per_word * col("n_words"),
    }
    for name, limit in limits.items():
        violations[name] = (col(name) > limit) & (
            F.round(col(name) * col("word_chars")) > rules.free_repeated_chars
        )
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )
    return metrics_df.withColumns(
        {
            "base_failed": violations["n_words"] | violations["n_repeat_words"],
            "kept": size(failed_rules) == 0,
            "failed_rules": failed_rules,
        }
    )


def _coverage_column_name(ngram_size: int) -> str:
    return f"ngram_coverage_{ngram_size}"


def measure_repetition(texts: pa.Array, longest: int) -> Columns:
    """Compute count and coverage metrics for a batch of texts, using n-grams of up to ``longest`` words."""
    words = Words.between_spaces(texts)
    char_offsets = lengths_to_offsets(
        words.ends - words.starts - words.marks(_CONTINUATION_BYTES)
    )
    word_chars = np.diff(char_offsets[words.bounds])

    def sum_per_text(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.owners[word_indices], weights, len(texts))

    def compute_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return sum_per_text(
            starts, char_offsets[ends] - char_offsets[starts]
        ) / np.maximum(word_chars, 1)

    lines = words.lines
    _, is_duplicate = _flag_duplicates(lines.hashes + mix64(lines.owners))
    line_starts = lines.word_bounds[:-1][is_duplicate]
    line_ends = lines.word_bounds[1:][is_duplicate]
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars,
        "n_symbols": np.diff(lengths_to_offsets(words.marks(_SYMBOLS))[words.bounds]),
        "n_dup_lines": sum_per_text(line_starts),
        "line_coverage": compute_coverage(line_starts, line_ends),
    }
    for n, all_starts, dup_starts in _find_repeated_ngrams(words, longest):
        metrics[_coverage_column_name(n)] = compute_coverage(
            dup_starts, _ends_without_overlap(dup_starts, n)
        )
        if n == _REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_per_text(
                all_starts, _ends_without_overlap(all_starts, n) - all_starts
            )
    return metrics


def _find_repeated_ngrams(
    words: Words, longest: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n with the starts of n-grams repeated within a text: all occurrences, and those after the first.

    An n-gram can only repeat if its first n - 1 words do, so the rolling hash is extended only at those positions.
    """
    starts = np.arange(len(words.starts))
    text_ends = words.bounds[1:][words.owners]
    rolling_hashes = mix64(words.owners)
    for n in range(1, longest + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * ROLLING_HASH_MULTIPLIER
            + words.hashes[starts + n - 1]
        )
        is_repeated, seen_before = _flag_duplicates(rolling_hashes)
        yield n, starts[is_repeated], starts[seen_before]
        starts = starts[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]


def _flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and only the occurrences after the first."""
    codes, _ = pd.factorize(keys)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return np.bincount(codes)[codes] > 1, ~is_first


def _ends_without_overlap(starts: np.ndarray, ngram_size: int) -> np.ndarray:
    ends = starts + ngram_size
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends
