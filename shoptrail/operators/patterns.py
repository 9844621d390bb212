"""Mining of short frequent patterns in baskets and long sequences."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    col,
    collect_list,
    count,
    explode,
    lag,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from shoptrail.functions.numbers import floor_div
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordered import SLICE_COLUMN, SlicedWindow
from shoptrail.scratch import materialize, materialize_with_metric, materialize_balanced

# Number of condensed slices merged into one before it is condensed again.
SLICES_PER_MERGE = 64


def mine_frequent_subsequences(
    sequences: DataFrame, min_support: int, max_length: int
) -> DataFrame:
    """Find every ``pattern`` of up to ``max_length`` items in at least ``min_support`` sequences, allowing gaps.

    ``sequences`` has an array column ``items``; with sorted, deduplicated arrays this is frequent itemset
    mining. Identical sequences are collapsed into one weighted row. Only frequent patterns are extended,
    one item at a time, from the remaining suffix of each sequence (Pei et al., "PrefixSpan", 2001).
    """
    weighted = sequences.groupBy(col("items").alias("rest")).agg(
        count("*").alias("weight")
    )
    projected = materialize_balanced(weighted).withColumn(
        "pattern", F.slice("rest", 1, 0)
    )
    levels = []
    for _ in range(max_length):
        suffix_start = array_position("rest", col("item")).cast("int") + 1
        candidates = projected.withColumn(
            "item", explode(array_distinct("rest"))
        ).withColumn("pattern", array_append("pattern", col("item")))
        supports = candidates.groupBy("pattern").agg(F.sum("weight").alias("support"))
        frequent, pattern_count = materialize_with_metric(
            supports.where(col("support") >= min_support), count("*")
        )
        levels.append(frequent)
        if not pattern_count or len(levels) == max_length:
            break
        projected = lookup_join(candidates, frequent, ["pattern"], "left_semi").select(
            "pattern",
            "weight",
            F.slice("rest", suffix_start, size("rest")).alias("rest"),
        )
        if len(levels) + 1 < max_length:
            projected = materialize(projected)
    return reduce(DataFrame.unionByName, levels)


def collect_ordered_items(order: Sequence[str], item_col: str) -> Column:
    """Aggregate a group into an ordered ``items`` array. Use only for groups known to be small."""
    return sort_array(collect_list(struct(*order, col(item_col).alias("_item"))))[
        "_item"
    ].alias("items")


def build_condensed_sequences(
    groups: SlicedWindow, item_col: str, max_length: int
) -> DataFrame:
    """Condense each group into an ``items`` array that preserves all its subsequences up to ``max_length``.

    The array length depends on the number of distinct items, not on the group size. Slices can be condensed
    independently, so a large group is condensed per slice and then merged hierarchically.
    """
    df = _drop_redundant_rows(groups.sliced, groups, item_col, max_length)
    max_slice_id = groups.cut_count
    while max_slice_id:
        merged = df.withColumn(
            SLICE_COLUMN, floor_div(col(SLICE_COLUMN), SLICES_PER_MERGE)
        )
        df = _drop_redundant_rows(merged, groups, item_col, max_length)
        max_slice_id //= SLICES_PER_MERGE
    return (
        df.groupBy(groups.key, SLICE_COLUMN)
        .agg(collect_ordered_items(groups.order, item_col))
        .drop(SLICE_COLUMN)
    )


def _drop_redundant_rows(
    df: DataFrame, groups: SlicedWindow, item_col: str, max_length: int
) -> DataFrame:
    """Keep only rows used by the leftmost match of some pattern of up to ``max_length`` items.

    A pattern's first item matches that item's first occurrence. A later item matches a row only if the
    preceding pattern item was matched at or after the previous occurrence of that row's item.
    """
    slice_window = Window.partitionBy(groups.key, SLICE_COLUMN).orderBy(*groups.order)
    item_window = Window.partitionBy(groups.key, SLICE_COLUMN, item_col).orderBy(
        "_place"
    )
    prior = (
        Window.partitionBy(groups.key, SLICE_COLUMN)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = (
        df.withColumn("_place", row_number().over(slice_window))
        .withColumn("_previous", lag("_place").over(item_window))
        .withColumn("_used", col("_previous").isNull())
    )
    for _ in range(max_length - 1):
        last_used_position = F.max(when(col("_used"), col("_place"))).over(prior)
        flagged = flagged.withColumn(
            "_used", col("_used") | (last_used_position >= col("_previous"))
        )
    return flagged.where("_used").select(*df.columns)
