"""Word counts. Lines are split on single spaces without normalization; leading and inner empty tokens count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    is_valid_utf8,
    lit,
    pmod,
    posexplode_outer,
    size,
    spark_partition_id,
    transform,
)

from shoptrail.functions.text import is_hidden_file, split_fields, split_lines

# Per-task sketches are first merged into this many groups so that no single task receives them all.
MERGE_GROUPS = 256


def tokenize_lines(lines: DataFrame) -> DataFrame:
    return lines.select(explode(split_fields(col("line"), " ")).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    return tokenize_lines(lines).groupBy("word").agg(count("*").alias("occurrences"))


def estimate_frequent_words(lines: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Estimate counts for all words with a relative frequency of at least ``1 / one_in``.

    Tasks keep fixed-size frequent-item sketches, so the long tail of rare words is never shuffled.
    No word below half the threshold is returned, and the count error is at most a seventh of the threshold.
    """
    max_items_tracked, top_k = 20 * one_in, 2 * one_in
    total = col("total")
    sketches = (
        tokenize_lines(lines)
        .groupBy(pmod(spark_partition_id(), lit(MERGE_GROUPS)))
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would yield an unusable sketch.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum(total).alias("total"),
    )
    estimates = merged.select(
        total, inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    return estimates.where(col("count") >= 0.75 * total / one_in).select(
        col("item").alias("word"), col("count").alias("occurrences")
    )


def filter_text_files(files: DataFrame) -> DataFrame:
    """Return the ``.txt`` files that are not hidden."""
    return files.where(col("path").endswith(".txt") & ~is_hidden_file(col("path")))


def is_valid_text() -> Column:
    return is_valid_utf8(col("content").cast("string"))


def word_counts_by_file(files: DataFrame) -> DataFrame:
    """Count each word's ``occurrences`` and document frequency (``files``) across valid UTF-8 text files.

    Each file emits all its words followed by its distinct words, so both metrics are plain sums and file paths
    are never shuffled.
    """
    lines = split_lines(col("content").cast("string"))
    words = flatten(transform(lines, lambda line: split_fields(line, " ")))
    tokenized = (
        filter_text_files(files).where(is_valid_text()).select(words.alias("words"))
    )
    with_distinct_words = tokenized.select(
        size("words").alias("word_count"),
        concat("words", array_distinct("words")).alias("both"),
    )
    is_occurrence = col("place") < col("word_count")
    return (
        with_distinct_words.select(
            "word_count", posexplode_outer("both").alias("place", "word")
        )
        .groupBy("word")
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias("files"),
        )
        .where(col("files") > 0)
    )
