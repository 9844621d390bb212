"""Assign small files to packs for compaction and compute their sizes and checksums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    when,
    xxhash64,
)

from shoptrail.functions.numbers import floor_div
from shoptrail.functions.text import is_hidden_file

# Approximate number of packs per hash bucket, each handled by one task. Only the last pack may be nearly empty.
PACKS_PER_BUCKET = 4


def filter_visible_files(files: DataFrame) -> DataFrame:
    return files.where(~is_hidden_file(col("path")))


def byte_length() -> Column:
    return length("content").cast("bigint")


def compute_checksums(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each file's ``path``, ``byte_length`` and ``sha256``, plus any ``passthrough_cols``."""
    return files.select(
        "path",
        byte_length().alias("byte_length"),
        sha2("content", 256).alias("sha256"),
        *passthrough_cols,
    )


def assign_packs(files: DataFrame, limit_bytes: int) -> DataFrame:
    """Add ``byte_length`` and ``pack`` columns, keeping every multi-file pack within ``limit_bytes``.

    Files are hash-partitioned into buckets by path. This is the only shuffle, and it co-locates each pack's
    files in one task. A file larger than a quarter of the limit gets a dedicated pack. The rest are assigned
    by cumulative start offset, with a pack boundary every three quarters of the limit; the remaining quarter
    is headroom for a file that crosses a boundary. Sizes include the path length, which bounds the number of
    empty files per pack. ``files`` is scanned twice.
    """
    size = byte_length() + octet_length("path")
    max_shared_size = limit_bytes // 4
    num_buckets = (files.agg(F.sum(size)).first()[0] or 0) // (
        PACKS_PER_BUCKET * limit_bytes
    ) + 1
    bucketed = files.withColumns(
        {"byte_length": byte_length(), "lot": pmod(xxhash64("path"), lit(num_buckets))}
    )

    bucket_window = Window.partitionBy("lot").orderBy("path")
    shared_size = when(size <= max_shared_size, size)
    start_offset = (
        F.sum(shared_size).over(bucket_window.rowsBetween(Window.unboundedPreceding, 0))
        - shared_size
    )
    shared_pack = concat(
        lit("s"), floor_div(start_offset, limit_bytes - max_shared_size)
    )
    dedicated_pack = concat(lit("f"), row_number().over(bucket_window))
    return bucketed.withColumn(
        "pack", concat("lot", coalesce(shared_pack, dedicated_pack))
    ).drop("lot")
