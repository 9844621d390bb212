"""Line deduplication with a log-template tree: drop lines that recur across documents, ignoring a few variable fields.

The tree has a fixed depth, as in He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree"
(2017). A line is routed by its token count, then by its leading tokens, and finally by which of its fields vary.
Drain resolves the last level by comparing a leaf's lines sequentially. Here a line follows every branch that
keeps enough tokens constant, and each path is hashed. This reduces the tree to a single aggregation, which is
independent of line order and never collects a leaf's lines in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    every,
    explode,
    first,
    flatten,
    inline,
    lit,
    sequence,
    size,
    some,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shoptrail.llm.batches import Columns, map_partitions, slice_batches, extract_texts
from shoptrail.llm.identity import to_keyed_rows, text_key
from shoptrail.llm.ragged import lengths_to_offsets, to_list_array
from shoptrail.llm.words import ROLLING_HASH_MULTIPLIER, Words, byte_class, mix64
from shoptrail.operators.joins import size_aware_join, lookup_join
from shoptrail.scratch import materialize, materialize_with_metric, releasing_shuffles

MIN_TEXTS = 5

# Lines with at least this many tokens are too long to match across texts by chance.
PASSAGE_TOKENS = 50

# A token containing one of these is a number, date, address, path or setting, so it is variable in any position.
_VARIABLE_CHARS = byte_class(b"0123456789@/\\=")

_PARSED_SCHEMA = "text_key string, doc_id long, lines array<struct<number: int, tokens: int, templates: array<long>>>"


@dataclass(frozen=True)
class TemplateTree:
    """A configurable fixed-depth tree that maps lines to templates.

    After its ``leading_tokens``, a line is split evenly into ``fields`` token spans, of which a template may wildcard
    up to ``variable_fields``. A template must keep at least the fraction ``similarity`` of the tokens constant, and at
    least ``min_constant_tokens`` if it has a wildcard field. A line with no such template falls back to its own hash.
    """

    leading_tokens: int = 2
    fields: int = 5
    variable_fields: int = 2
    similarity: float = 0.5
    min_constant_tokens: int = 4

    def parse(self, texts: pa.Array) -> pa.Array:
        """Return each text's non-blank lines with their ``number``, ``tokens`` count and hashed ``templates``."""
        words = Words.between_spaces(texts)
        lines = words.lines
        starts = lines.word_bounds[:-1]
        lengths = np.diff(lines.word_bounds)
        is_constant = words.marks(_VARIABLE_CHARS) == 0
        positions = (
            np.arange(len(is_constant)) - np.repeat(starts, lengths) + 1
        ).astype(np.uint64)
        token_hashes = (
            mix64(words.hashes + positions * ROLLING_HASH_MULTIPLIER).view(np.int64)
            * is_constant
        )

        leading = np.minimum(lengths, self.leading_tokens)
        splits = (starts + leading)[:, None] + np.outer(
            lengths - leading, np.arange(self.fields + 1)
        ) // self.fields
        offsets = np.column_stack([starts, splits])
        masks = self._kept_parts()
        hashes = (
            np.diff(lengths_to_offsets(token_hashes)[offsets]) @ masks
            + mix64(lengths).view(np.int64)[:, None]
        )
        constant_counts = np.diff(lengths_to_offsets(is_constant)[offsets]) @ masks
        min_counts = np.maximum(
            self.similarity * lengths[:, None],
            self.min_constant_tokens * ~masks.all(axis=0),
        )
        allowed = constant_counts >= min_counts
        # Lines that share a template also share its generalizations, so only the most general ones are counted.
        overlaps = masks.T @ masks
        mask_sizes = masks.sum(axis=0)
        allowed &= ~(
            allowed @ ((overlaps == mask_sizes[:, None]) & (overlaps < mask_sizes))
        )
        hashes = np.column_stack([hashes, lines.hashes.view(np.int64)])
        allowed = np.c_[allowed, ~allowed.any(axis=1)]

        parsed = pa.StructArray.from_arrays(
            [
                lines.numbers,
                lengths,
                to_list_array(hashes[allowed], lengths_to_offsets(allowed.sum(axis=1))),
            ],
            ["number", "tokens", "templates"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(lines.owners, np.arange(len(texts) + 1)), parsed
        )

    def _kept_parts(self) -> np.ndarray:
        """Return one mask column per branch, with 1 for the leading tokens and for each constant field."""
        parts = range(self.fields + 1)
        branches = [
            masked
            for count in range(self.variable_fields + 1)
            for masked in combinations(parts[1:], count)
        ]
        return np.array(
            [[part not in masked for masked in branches] for part in parts], np.int64
        )


def drop_recurring_lines(
    docs: DataFrame,
    min_texts: int = MIN_TEXTS,
    tree: TemplateTree = TemplateTree(),
    passage_tokens: int = PASSAGE_TOKENS,
) -> DataFrame:
    """Remove boilerplate and duplicate passages from ``text``; ``dropped_lines`` lists their zero-based line numbers.

    A line is boilerplate if its template occurs in at least ``min_texts`` distinct texts. A template's first
    occurrence is in the document with the lowest id. A document keeps its first-occurrence boilerplate if that makes
    up most of its tokens, so a text with many near-duplicates is not removed from the corpus entirely. Any other line
    with at least ``passage_tokens`` tokens is kept only in the first text containing its template. Exact duplicate
    texts count once and are cleaned identically, leaving them to near-duplicate removal.

    Nulls and blank lines are preserved, and a text becomes empty if all its lines are dropped. A line repeated within
    one text counts once. Null ids sort last, and ties on id are broken by text hash. Other columns pass through,
    except that an existing ``dropped_lines`` column is replaced.
    """
    recurring_lines = _find_recurring_lines(docs, min_texts, tree, passage_tokens)
    return _apply_line_drops(docs, recurring_lines.select("text_key", "dropped"))


def drop_boilerplate(
    docs: DataFrame,
    min_texts: int = MIN_TEXTS,
    tree: TemplateTree = TemplateTree(),
    passage_tokens: int = PASSAGE_TOKENS,
) -> DataFrame:
    """Like :func:`drop_recurring_lines`, but keep duplicate passages and flag all their texts as ``shares_passage``."""
    recurring_lines = _find_recurring_lines(docs, min_texts, tree, passage_tokens)
    drops = recurring_lines.select(
        "text_key", col("boilerplate").alias("dropped"), "shares_passage"
    )
    return _apply_line_drops(docs, drops, "shares_passage")


def _find_recurring_lines(
    docs: DataFrame, min_texts: int, tree: TemplateTree, passage_tokens: int
) -> DataFrame:
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            yield {
                "text_key": batch["text_key"],
                "doc_id": batch["doc_id"],
                "lines": tree.parse(extract_texts(batch)),
            }

    with releasing_shuffles(docs.sparkSession):
        texts = materialize(
            map_partitions(
                docs.select(text_key(), "doc_id", "text"), parse, _PARSED_SCHEMA
            )
            .groupBy("text_key")
            .agg(F.min("doc_id").alias("doc_id"), first("lines").alias("lines"))
            .withColumn(
                "text_tokens", aggregate("lines.tokens", lit(0), lambda acc, x: acc + x)
            )
        )
        return materialize(_find_lines_to_drop(texts, min_texts, passage_tokens))


def _apply_line_drops(docs: DataFrame, drops: DataFrame, *flags: str) -> DataFrame:
    dropped = coalesce("dropped", array().cast("array<int>"))
    cleaned = when(
        size(dropped) > 0, _remove_lines(col("row.text"), dropped)
    ).otherwise(col("row.text"))
    return (
        lookup_join(
            to_keyed_rows(docs, text_key(), "dropped_lines", *flags),
            drops,
            ["text_key"],
            "left",
        )
        .select(
            col("row").withField("text", cleaned).alias("row"),
            dropped.alias("dropped_lines"),
            *flags,
        )
        .select(
            "row.*",
            "dropped_lines",
            *(coalesce(flag, lit(False)).alias(flag) for flag in flags),
        )
    )


def _find_lines_to_drop(
    texts: DataFrame, min_texts: int, passage_tokens: int
) -> DataFrame:
    recurring, count = materialize_with_metric(
        _find_recurring_templates(texts, min_texts, passage_tokens), F.count("*")
    )
    line_columns = ["text_key", "text_tokens", "doc_id", "number", "tokens"]
    line_templates = texts.select(
        "text_key", "text_tokens", "doc_id", inline("lines")
    ).select(*line_columns, explode("templates").alias("template"))
    # Ids may be null or duplicated, so the lowest id alone does not identify a single text.
    first_occurrences = materialize(
        size_aware_join(line_templates, recurring, count, ["template"])
        .where(col("first_id").eqNullSafe(col("doc_id")))
        .groupBy("template", "is_boilerplate")
        .agg(F.min("text_key").alias("first_key"))
    )
    is_first_occurrence = col("first_key") == col("text_key")
    is_boilerplate = col("is_boilerplate")
    # Each flag is null when the line has no recurring template of that kind.
    starts_boilerplate = col("starts_boilerplate")
    starts_passage = col("starts_passage")

    def collect_lines(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("number"))))

    is_source = 2 * F.sum(when(starts_boilerplate, col("tokens"))) > col("text_tokens")
    boilerplate = when(is_source, collect_lines(~starts_boilerplate)).otherwise(
        collect_lines(starts_boilerplate.isNotNull())
    )
    return (
        size_aware_join(line_templates, first_occurrences, count, ["template"])
        .groupBy(*line_columns)
        .agg(
            every(when(is_boilerplate, is_first_occurrence)).alias(
                "starts_boilerplate"
            ),
            every(when(~is_boilerplate, is_first_occurrence)).alias("starts_passage"),
        )
        .groupBy("text_key", "text_tokens")
        .agg(
            boilerplate.alias("boilerplate"),
            sort_array(array_union(boilerplate, collect_lines(~starts_passage))).alias(
                "dropped"
            ),
            some(
                starts_passage.isNotNull() & ~starts_boilerplate.eqNullSafe(False)
            ).alias("shares_passage"),
        )
        .drop("text_tokens")
    )


def _find_recurring_templates(
    texts: DataFrame, min_texts: int, passage_tokens: int
) -> DataFrame:
    """Return templates that meet the frequency threshold for their length. Each template has a single line length."""

    def get_distinct_templates(is_passage: bool) -> Column:
        lines = F.filter(
            "lines", lambda line: (line["tokens"] >= passage_tokens) == is_passage
        )
        templates = array_distinct(flatten(lines["templates"]))
        return struct(lit(is_passage).alias("is_passage"), templates.alias("templates"))

    is_boilerplate = col("texts") >= min_texts
    return (
        texts.select(
            "doc_id",
            inline(array(get_distinct_templates(False), get_distinct_templates(True))),
        )
        .select("doc_id", "is_passage", explode("templates").alias("template"))
        .groupBy("template", "is_passage")
        .agg(F.count("*").alias("texts"), F.min("doc_id").alias("first_id"))
        .where(is_boilerplate | (col("is_passage") & (col("texts") > 1)))
        .select("template", "first_id", is_boilerplate.alias("is_boilerplate"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    # Pass the lines as a lambda argument so the text is split once, rather than once per remaining line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
