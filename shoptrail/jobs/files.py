"""Batch jobs that process a directory of files. The output directory must not already exist."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from shoptrail.filesystem import HadoopPath
from shoptrail.plans import packing, traffic, words
from shoptrail.scratch import materialize
from shoptrail.sinks.packs import read_pack, write_pack
from shoptrail.sinks.text import write_sorted_tsv

log = logging.getLogger(__name__)

# The leading underscore makes readers of the output directory skip this subdirectory.
REJECTED_FOLDER = "_rejected"


def aggregate_phone_traffic(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write upload, download and total bytes per phone as sorted TSV, and quarantine malformed lines."""
    HadoopPath(lines.sparkSession, output_dir).require_absent()
    traffic_sums, rejected_lines = traffic.sum_traffic_with_rejects(lines)
    totals = traffic.compute_byte_totals(traffic_sums).drop("records")
    write_sorted_tsv(totals, output_dir)
    rejected_lines.write.json(f"{output_dir}/{REJECTED_FOLDER}")
    return totals


def count_words(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write each word and its count as sorted TSV."""
    HadoopPath(lines.sparkSession, output_dir).require_absent()
    counts = materialize(words.word_counts(lines))
    write_sorted_tsv(counts, output_dir)
    return counts


def pack_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Pack the non-hidden files, then read the pack back and return each record's checksum."""
    write_pack(packing.filter_visible_files(files), output_dir)
    return packing.compute_checksums(read_pack(files.sparkSession, output_dir))


def count_words_in_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write word counts for the text files in ``files``, and record the paths of those that are not valid UTF-8."""
    spark = files.sparkSession
    HadoopPath(spark, output_dir).require_absent()
    counts = words.word_counts_by_file(files)
    counts.write.parquet(output_dir)

    invalid_files = (
        words.filter_text_files(files).where(~words.is_valid_text()).select("path")
    )
    observation = Observation()
    invalid_files.observe(observation, count("*").alias("files")).write.json(
        f"{output_dir}/{REJECTED_FOLDER}"
    )
    if skipped_count := observation.get["files"]:
        log.warning(
            "skipped %d text files that are not valid UTF-8; see %s/%s",
            skipped_count,
            output_dir,
            REJECTED_FOLDER,
        )
    return spark.read.schema(counts.schema).parquet(output_dir)
