"""Co-occurrence analysis that avoids exploding large groups into all their pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.scratch import materialize, materialize_with_metric

# Baskets up to this size are exploded directly into pairs, producing a bounded number of rows per item.
MAX_NARROW_BASKET_SIZE = 128

# Cost of one pairwise comparison, in subset rows. Affects the strategy chosen per member, never the result.
MEETING_COST = 2.0


def find_frequent_pairs(
    baskets: DataFrame, narrow: int = MAX_NARROW_BASKET_SIZE
) -> DataFrame:
    """Return the item pairs ``a`` < ``b`` that occur in at least two baskets, with the count in ``baskets``.

    The input has one row per distinct basket: its sorted, distinct ``items`` and its number of
    ``copies``. It is read several times. All baskets are counted, but those with more than ``narrow``
    items are not fully exploded: their items are paired only if the pair could recur in another basket.
    """
    size = F.size("items")
    pairs = (
        baskets.where(size.between(2, narrow))
        .select("items", "copies", posexplode("items").alias("place", "a"))
        .select(
            "a", explode(F.slice("items", col("place") + 2, size)).alias("b"), "copies"
        )
    )
    wide_baskets = baskets.where(size > narrow)
    if not wide_baskets.isEmpty():
        pairs = materialize(
            pairs.groupBy("a", "b").agg(F.sum("copies").alias("copies"))
        )
        pairs = pairs.unionByName(
            _generate_wide_basket_pairs(wide_baskets, pairs.select("a", "b"), narrow)
        )
    return (
        pairs.groupBy("a", "b")
        .agg(F.sum("copies").alias("baskets"))
        .where(col("baskets") >= 2)
    )


def _generate_wide_basket_pairs(
    wide_baskets: DataFrame, narrow_pairs: DataFrame, tile_size: int
) -> DataFrame:
    tile_count = ceil(F.size("items") / tile_size)
    baskets_with_id = wide_baskets.withColumns(
        {"basket": monotonically_increasing_id(), "tiles": tile_count}
    )
    items = materialize(
        baskets_with_id.select(
            "basket", "copies", "tiles", explode("items").alias("item")
        )
    )
    recurrence_flags = items.groupBy("item").agg((F.sum("copies") > 1).alias("recurs"))
    items = materialize(lookup_join(items, recurrence_flags, ["item"]))

    # An item in only one wide basket can only repeat a pair from a narrow basket, so look up just those pairs.
    sides = narrow_pairs.select("a", "b", explode(array("a", "b")).alias("item"))
    other = when(col("item") == col("a"), col("b")).otherwise(col("a"))
    probes = lookup_join(sides, items.where(~col("recurs")), ["item"]).select(
        "a", "b", "basket", other.alias("item")
    )
    matched_pairs = (
        probes.join(items, ["basket", "item"], "left_semi").select("a", "b").distinct()
    )

    # Pair items that recur across wide baskets in bounded-size tiles to distribute the work across tasks.
    tiles = (
        items.where("recurs")
        .groupBy(
            "basket", "copies", "tiles", pmod(xxhash64("item"), "tiles").alias("tile")
        )
        .agg(collect_list("item").alias("items"))
    )
    partner_tiles = tiles.select(
        "basket", col("tile").alias("partner"), col("items").alias("partner_items")
    )
    tiled_pairs = (
        tiles.withColumn("partner", explode(sequence("tile", col("tiles") - 1)))
        .join(partner_tiles, ["basket", "partner"])
        .withColumn("x", explode("items"))
        .withColumn("y", explode("partner_items"))
        .where((col("tile") < col("partner")) | (col("x") < col("y")))
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"), "copies")
    )
    return tiled_pairs.unionByName(
        matched_pairs.withColumn("copies", lit(1).cast("bigint"))
    )


def build_spanning_edges(member_events: DataFrame, min_shared: int) -> DataFrame:
    """Build edges (``a``, ``b``) that connect members who share at least ``min_shared`` events.

    The result has the same connected components as the graph of all such pairs.

    ``member_events`` has distinct rows of ``member`` and ``event``. Members who consistently co-occur are
    first linked through each event's most active member (its anchor), at a cost of one row per input row.
    Each member still to be linked then uses the cheaper of two strategies: joining on subsets of their
    events, whose cost is independent of event size, or, if they have too many subsets, pairwise comparison
    with the other members of their events. No member is skipped, so the result is exact.
    """
    df = materialize(_filter_shared_events(member_events, "member", min_shared))
    anchors = df.groupBy("event").agg(
        F.min(struct(-col("events"), "member"))["member"].alias("anchor")
    )
    anchor_pairs = materialize(
        lookup_join(df, anchors, ["event"])
        .where(col("member") != col("anchor"))
        .groupBy("member", "anchor")
        .count()
        .where(col("count") >= min_shared)
    )
    edges = anchor_pairs.select(col("member").alias("a"), col("anchor").alias("b"))

    cluster_ids = anchor_pairs.groupBy("member").agg(F.min("anchor").alias("party"))
    clustered = lookup_join(df, cluster_ids, ["member"], "left").select(
        "member", "event", coalesce("party", "member").alias("party")
    )
    remaining, any_busy = materialize_with_metric(
        _filter_shared_events(clustered, "party", min_shared), bool_or("is_busy")
    )
    if any_busy is None:
        return edges
    edges = edges.union(
        _build_edges_by_subset(remaining.where(~col("is_busy")), min_shared)
    )
    return (
        edges.union(_links_of_busy_members(remaining, min_shared))
        if any_busy
        else edges
    )


def _filter_shared_events(df: DataFrame, side: str, min_shared: int) -> DataFrame:
    """Keep events with multiple distinct ``side`` values, for members with at least ``min_shared`` such events."""
    shared_events = (
        df.groupBy("event")
        .agg(count("*").alias("crowd"), (F.min(side) != F.max(side)).alias("mixed"))
        .where("mixed")
        .select("event", "crowd")
    )
    filtered = materialize(lookup_join(df, shared_events, ["event"]))
    subset_count = math.prod((count("*") - i) / (i + 1) for i in range(min_shared))
    member_stats = filtered.groupBy("member").agg(
        count("*").alias("events"),
        (subset_count > MEETING_COST * F.sum("crowd")).alias("is_busy"),
    )
    return lookup_join(
        filtered, member_stats.where(col("events") >= min_shared), ["member"]
    )


def _build_edges_by_subset(df: DataFrame, size: int) -> DataFrame:
    """Link all members who share a subset of ``size`` events to the smallest member among them."""
    subsets = df.groupBy("member").agg(sort_array(collect_list("event")).alias("rest"))
    event_cols = [f"event_{i}" for i in range(size)]
    for event_col in event_cols:
        subsets = subsets.select("*", posexplode("rest").alias("place", event_col))
        subsets = subsets.withColumn(
            "rest", F.slice("rest", col("place") + 2, F.size("rest"))
        ).drop("place")
    min_members = subsets.groupBy(*event_cols).agg(F.min("member").alias("b"))
    edges = lookup_join(subsets, min_members, event_cols).select(
        col("member").alias("a"), "b"
    )
    return edges.where(col("a") != col("b"))


def _links_of_busy_members(df: DataFrame, min_shared: int) -> DataFrame:
    """Build edges for high-activity members using prefix filtering.

    Two members with ``min_shared`` common events still share at least one after each member's
    ``min_shared - 1`` largest events are excluded.
    """
    largest_events = top_n_per_group(
        df, ["member"], [desc("crowd"), "event"], min_shared - 1
    )
    prefix = df.join(largest_events, ["member", "event"], "left_anti").select(
        "event", "party", "is_busy", struct("events", "member").alias("who")
    )
    others = prefix.select(
        "event", col("party").alias("other_party"), col("who").alias("other")
    )
    busy_members = prefix.where("is_busy")
    cluster_matches = lookup_join(
        busy_members, others.select("event", "other_party").distinct(), ["event"]
    )
    candidate_pairs = (
        lookup_join(
            cluster_matches.where(col("party") != col("other_party")),
            others,
            ["event", "other_party"],
        )
        .select(
            least("who", "other")["member"].alias("a"),
            greatest("who", "other")["member"].alias("b"),
        )
        .distinct()
    )
    less_active_member_events = lookup_join(
        candidate_pairs, df.select(col("member").alias("a"), "event"), ["a"]
    )
    shared = less_active_member_events.join(
        df.select(col("member").alias("b"), "event"), ["b", "event"], "left_semi"
    )
    return (
        shared.groupBy("a", "b")
        .count()
        .where(col("count") >= min_shared)
        .select("a", "b")
    )
