"""Top-N ranking, per group and overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``ranking``.

    Spark applies the limit in each task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled to one task in full.
    """
    ranking = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("ranking", ranking).where(col("ranking") <= n)


def top_n_overall(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based ``ranking``. Only those rows go through the single-partition window."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("ranking", row_number().over(Window.orderBy(*order)))
    )
