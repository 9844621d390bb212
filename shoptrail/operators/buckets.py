"""Bucketing values by sorted boundaries."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, when

from shoptrail.functions.constants import array_literal


def with_bucket(
    df: DataFrame,
    output_col: str,
    value: Column,
    bounds: Sequence[Any],
    bound_type: str,
) -> DataFrame:
    """Add the bucket index ``output_col``: the number of ascending ``bounds`` at or below ``value`` (null if null).

    Uses a binary search with one projection per step. Unlike a loop in a higher-order function, it
    supports whole-stage codegen, and unlike ``Bucketizer`` it works on strings and structs.
    """
    search_key = col("_sought")
    bucket = col(output_col)
    df = df.withColumn("_sought", value).withColumn(
        output_col, when(search_key.isNotNull(), 0)
    )
    for bit in reversed(range(max(1, len(bounds).bit_length()))):
        midpoints = array_literal(bounds[2**bit - 1 :: 2 ** (bit + 1)], bound_type)
        df = df.withColumn(
            output_col,
            bucket * 2 + when(get(midpoints, bucket) <= search_key, 1).otherwise(0),
        )
    return df.drop("_sought")
