"""Queries on traffic logs, text lines and small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import files
from shoptrail.plans import traffic, words
from shoptrail.scratch import new_scratch_path
from shoptrail.sources.tables import read_table


def phone_traffic_totals(spark: SparkSession, data: str) -> DataFrame:
    """Return upload, download and total bytes per phone, and write them as sorted text."""
    return files.aggregate_phone_traffic(
        read_table(spark, data, "flow_log"), new_scratch_path(spark, "traffic")
    )


def parse_flow_log(spark: SparkSession, data: str) -> DataFrame:
    """Parse traffic log lines into typed records, with a reject reason for malformed lines."""
    return traffic.parse_lines(read_table(spark, data, "flow_log")).drop("line")


def phone_traffic_ranking(spark: SparkSession, data: str) -> DataFrame:
    """Rank all phones by total traffic, with a running total that shows how concentrated the traffic is."""
    return traffic.rank_phones_by_traffic(read_table(spark, data, "flow_log"))


def word_count(spark: SparkSession, data: str) -> DataFrame:
    """Count the occurrences of each word, and write the counts as sorted text."""
    return files.count_words(
        read_table(spark, data, "text_lines"), new_scratch_path(spark, "words")
    )


def approx_frequent_words(spark: SparkSession, data: str) -> DataFrame:
    """Estimate counts for words that make up at least 0.1% of the text."""
    return words.estimate_frequent_words(read_table(spark, data, "text_lines"))


def pack_small_files(spark: SparkSession, data: str) -> DataFrame:
    """Pack small files into SequenceFiles, then read the records back and return their checksums."""
    return files.pack_files(
        read_table(spark, data, "small_files"), new_scratch_path(spark, "pack")
    )


def small_text_files_word_count(spark: SparkSession, data: str) -> DataFrame:
    """Count each word's occurrences and document frequency across the small text files."""
    return files.count_words_in_files(
        read_table(spark, data, "small_files"), new_scratch_path(spark, "file-words")
    )
