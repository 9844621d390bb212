"""Assign contiguous, byte-balanced shards using a global prefix sum. Rows are processed only by DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.constants import array_literal
from shoptrail.scratch import materialize, materialize_with_metric
from shoptrail.session import get_shuffle_partitions

# Bytes that a stored record needs for its id, in addition to its text.
RECORD_OVERHEAD = 8

# Maximum number of key ranges, which bounds everything collected to the driver or sent to the executors.
MAX_RANGES = 65_536
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 10


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 8), ``shard`` (0-based) and ``slot`` (contiguous from 0 per shard).

    Documents are ordered by ``doc_id``, the total bytes are divided evenly, and each document is assigned to the
    shard containing its middle byte, so a shard misses its target size by at most one document. No single task sums
    all rows: each key range starts from the totals of the preceding ranges. The texts are shuffled once.

    Null ids sort first, and ties on id are broken by a hash of the text. A null text has size 8. Duplicate
    rows get adjacent slots. Shards can be empty when documents are too few or larger than the target size.
    Input columns with these three names are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows_df = docs.drop("size", "shard", "slot").select(
        struct("*").alias("row"),
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("key"),
        (coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD).alias(
            "size"
        ),
    )
    keys_df, bounds = _compute_keys_and_bounds(rows_df)
    if any(lower == upper for lower, upper in pairwise(bounds)):
        # A hot key fills whole ranges. Salt the key with a materialized row id so bounds can fall between duplicates.
        rows_df = materialize(
            rows_df.withColumn(
                "key", col("key").withField("copy", monotonically_increasing_id())
            )
        )
        keys_df, bounds = _compute_keys_and_bounds(rows_df)
    layout = _ShardLayout.measure(keys_df, bounds, num_shards)
    first_ranks = dict(
        layout.place(keys_df).groupBy("shard").agg(F.min("rank")).collect()
    )
    first_rank = array_literal(
        [first_ranks.get(shard) for shard in range(num_shards)], "long"
    )[col("shard")]
    return layout.place(rows_df).select(
        "row.*", "size", "shard", (col("rank") - first_rank).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents as Parquet under ``path/shard=<n>``, with many tasks per shard. ``path`` must not exist."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class _ShardLayout:
    """The range index expression, the cumulative rows and bytes before each range, and the target bytes per shard."""

    range_number: Column
    rows_before: list[int]
    bytes_before: list[int]
    target: int

    @classmethod
    def measure(
        cls, keys_df: DataFrame, bounds: Sequence[dict], num_shards: int
    ) -> _ShardLayout:
        range_index = _find_range_index(
            bounds, keys_df.schema["key"].dataType.simpleString()
        )
        range_totals = (
            keys_df.groupBy(range_index.alias("range"))
            .agg(F.count("*"), F.sum("size"))
            .collect()
        )
        row_counts = [0] * (len(bounds) + 1)
        byte_counts = [0] * (len(bounds) + 1)
        for index, count, size in range_totals:
            row_counts[index], byte_counts[index] = count, size
        target_bytes = max(-(-sum(byte_counts) // num_shards), 1)
        return cls(
            range_index,
            [0, *accumulate(row_counts)],
            [0, *accumulate(byte_counts)],
            target_bytes,
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add each row's global ``rank`` and its ``shard``."""
        window = (
            Window.partitionBy("range")
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        rank = array_literal(self.rows_before, "long")[
            col("range")
        ] + row_number().over(window)
        end_offset = array_literal(self.bytes_before, "long")[col("range")] + F.sum(
            "size"
        ).over(window)
        return (
            df.withColumn("range", self.range_number)
            .withColumns({"rank": rank, "start": end_offset - col("size")})
            .withColumn(
                "shard", expr(f"(start + size div 2) div {self.target}").cast("int")
            )
        )


def _compute_keys_and_bounds(df: DataFrame) -> tuple[DataFrame, list[dict]]:
    """Materialize the keys and sizes, and sample bounds for balanced ranges. The bounds never affect the result."""
    keys_df, num_rows = materialize_with_metric(df.select("key", "size"), F.count("*"))
    sample_size = (
        min(_RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_RANGES)
        * _SAMPLES_PER_RANGE
    )
    sample_df = (
        keys_df.select("key")
        .sample(min(sample_size / max(num_rows, 1), 1.0), seed=0)
        .orderBy("key")
        .limit(2 * sample_size)
    )
    return keys_df, [
        row.key.asDict()
        for row in sample_df.collect()[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    ]


def _find_range_index(bounds: Sequence[dict], key_type: str) -> Column:
    """Return the number of sorted bounds less than or equal to the row's ``key``, using binary search."""
    sorted_bounds = array_literal(bounds, key_type)
    strides = array_literal(
        [1 << power for power in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_bounds, index + stride - 1) <= col("key"), index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
