"""Embed Python values in a query plan as literals, using a single JVM call and no Python worker."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def array_literal(values: Sequence[Any], element_type: str) -> Column:
    """Build an array literal. Pass struct elements as dictionaries."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def create_constant_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of job parameters from a DDL ``schema`` such as ``"name string, size int"``."""
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(rows, f"struct<{schema}>"))
    )
