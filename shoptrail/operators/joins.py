"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, when, xxhash64

# Maximum row count for broadcasting a narrow table (a few numeric columns).
MAX_BROADCAST_ROWS = 1_000_000


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that Spark can either broadcast a small side or split a skewed key across tasks.

    Adaptive query execution splits a skewed partition only if both inputs come directly from a shuffle
    and nothing downstream relies on their partitioning. That fails in the common case where one input was
    just grouped by the join key, or the output is grouped by it. Adding a hash of the keys to the join
    condition gives the join its own partitioning. The keys must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    joined = facts.withColumn("_spread", key_hash).join(
        lookup.withColumn("_spread", key_hash), [*keys, "_spread"], how
    )
    return joined.drop("_spread")


def shuffle_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join` as a sort-merge join, for tables that both grow with the data and must not be broadcast.

    Spark estimates a side's size from its compressed files and ignores rows added by explode. Without the
    hint, it broadcasts tables whose in-memory size is hundreds of times the broadcast threshold.
    """
    return lookup_join(facts, lookup.hint("merge"), keys, how)


def conditional_lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Left join, looking up only rows that meet ``condition``. The rest often share a key, so they are salted."""
    facts = facts.withColumn(
        "_spread",
        when(condition, xxhash64(key)).otherwise(xxhash64(key, *facts.columns)),
    )
    return facts.join(
        lookup.withColumn("_spread", xxhash64(key)), [key, "_spread"], "left"
    ).drop("_spread")


def size_aware_join(
    facts: DataFrame, lookup: DataFrame, max_lookup_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Inner join with a narrow lookup table, broadcasting it if ``max_lookup_rows`` is within the broadcast limit."""
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(lookup), list(keys))
    return lookup_join(facts, lookup, keys)
