"""The visit log partitioned by day, so date-bounded reports benefit from partition pruning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring, when

from shoptrail.functions.times import is_valid_time
from shoptrail.sources.conditions import Condition
from shoptrail.sources.schemas import build_ddl

# Partition value for rows whose timestamp is missing or malformed.
INVALID_DAY = "invalid"


def day_partition() -> Column:
    """Derive the ``folder`` partition column from ``action_time``."""
    time_col = col("action_time")
    return (
        when(is_valid_time(time_col), substring(time_col, 1, 10))
        .otherwise(INVALID_DAY)
        .alias("folder")
    )


def read_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Read all visits under ``root``, including the ``folder`` partition column."""
    return spark.read.schema(
        f"{build_ddl('user_visit_action')}, folder string"
    ).parquet(root)


def read_days(spark: SparkSession, root: str, condition: Condition) -> DataFrame:
    """Read the visits within the condition's bounds.

    The invalid partition is scanned too, because bounds are compared as strings and can match malformed timestamps.
    """
    in_range = Condition(
        condition.start and condition.start[:10], condition.end
    ).covers(col("folder"))
    return condition.restrict(
        read_all_days(spark, root).where(in_range | (col("folder") == INVALID_DAY))
    ).drop("folder")
