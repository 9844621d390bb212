"""Detect and filter out users with excessive, bursty or coordinated ad clicks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    substring_index,
    try_divide,
    when,
)

from shoptrail.functions.times import MINUTE_MS
from shoptrail.operators.graph import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.overlap import build_spanning_edges
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.temporal import compute_rolling_counts
from shoptrail.plans.ads import AREA_AD_DAY, USER_AD_DAY, count_clicks, rank_top_ads
from shoptrail.scratch import materialize

# Users who exceed this many clicks on one ad in one day are blacklisted.
DAILY_LIMIT = 50

CANDIDATE_LIMITS = (5, 10, 20, 50, 99, 200)
FEED_ORDER = ("arrived_at", "partition_id", "record_offset")


def find_users_over_limit(
    daily_counts: DataFrame, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Return the distinct users whose daily click count on any ad exceeds ``limit``."""
    return daily_counts.where(col("clicks") > limit).select("userid").distinct()


def blacklist(
    clicks: DataFrame, stored_blacklist: DataFrame, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Merge the stored blacklist with users over the limit, returning one row per user with a ``was_stored`` flag."""
    offenders = find_users_over_limit(
        count_clicks(clicks, USER_AD_DAY), limit
    ).withColumn("was_stored", lit(False))
    combined = offenders.unionByName(
        stored_blacklist.select("userid", lit(True).alias("was_stored"))
    )
    return combined.groupBy("userid").agg(bool_or("was_stored").alias("was_stored"))


def exclude_blacklisted_users(df: DataFrame, blacklist_df: DataFrame) -> DataFrame:
    return lookup_join(df, blacklist_df.select("userid"), ["userid"], "left_anti")


def get_allowed_click_lines(clicks: DataFrame, blacklist_df: DataFrame) -> DataFrame:
    """Return clicks from non-blacklisted users, each as a ``line`` containing exactly its first five fields."""
    line = substring_index("value", " ", 5).alias("line")
    allowed = exclude_blacklisted_users(
        clicks.select("partition_id", "record_offset", "userid", line), blacklist_df
    )
    return allowed.select("partition_id", "record_offset", "userid", "line")


def count_clean_clicks(
    clicks: DataFrame, stored_blacklist: DataFrame, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Count ``clicks`` from users never blacklisted and ``removed_clicks`` from the rest, per day, area and ad."""
    blacklist_df = materialize(blacklist(clicks, stored_blacklist, limit))
    is_blacklisted = col("was_stored").isNotNull()
    return (
        lookup_join(clicks, blacklist_df, ["userid"], "left")
        .groupBy(*AREA_AD_DAY)
        .agg(
            count_if(~is_blacklisted).alias("clicks"),
            count_if(is_blacklisted).alias("removed_clicks"),
        )
    )


def rank_clean_ads(counts: DataFrame) -> DataFrame:
    """Rank the top ads per day and area from the output of :func:`count_clean_clicks`."""
    return rank_top_ads(counts.where(col("clicks") > 0)).select(
        "click_date", "area", "ranking", "adid", "clicks", "removed_clicks"
    )


def find_first_limit_violations(
    clicks: DataFrame, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Return each offender's first record that exceeded the limit, with a count of their subsequent clicks."""
    earliest_clicks = top_n_per_group(
        clicks.select(*USER_AD_DAY, *FEED_ORDER), USER_AD_DAY, FEED_ORDER, limit + 1
    )
    first_violations = materialize(
        earliest_clicks.where(col("ranking") == limit + 1)
        .groupBy("userid")
        .agg(
            F.min(
                struct(struct(*FEED_ORDER).alias("place"), "click_date", "adid")
            ).alias("crossing")
        )
        .select("userid", "crossing.*")
    )
    return (
        lookup_join(
            clicks.select("userid", struct(*FEED_ORDER).alias("click_place")),
            first_violations,
            ["userid"],
        )
        .groupBy(
            "userid", "click_date", "adid", "place.partition_id", "place.record_offset"
        )
        .agg(count_if(col("click_place") > col("place")).alias("later_clicks"))
    )


def evaluate_candidate_limits(
    clicks: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """For each candidate limit, count the users it would blacklist and their clicks across all ads and days."""
    daily_counts = count_clicks(clicks, USER_AD_DAY)
    user_stats = daily_counts.groupBy("userid").agg(
        F.max("clicks").alias("peak"), F.sum("clicks").alias("all")
    )
    limit_metrics = []
    for limit in limits:
        is_over_limit = col("peak") > limit
        removed_clicks = coalesce(F.sum(when(is_over_limit, col("all"))), lit(0))
        limit_metrics.append(
            struct(
                lit(limit).alias("click_limit"),
                count_if(is_over_limit).alias("users"),
                removed_clicks.alias("clicks"),
                try_divide(removed_clicks, F.sum("all")).alias("click_share"),
            )
        )
    return user_stats.agg(array(*limit_metrics).alias("sweep")).select(inline("sweep"))


def detect_click_bursts(
    clicks: DataFrame, min_clicks: int = 10, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Find users with at least ``min_clicks`` clicks in a sliding window of ``window_ms``.

    Returns each user's peak window count, the time it was first reached and their total clicks.
    """
    return (
        compute_rolling_counts(clicks, ["userid"], "ts_ms", window_ms)
        .groupBy("userid")
        .agg(
            F.max("trailing").alias("peak_clicks"),
            F.min(struct(-col("trailing"), "ts_ms"))["ts_ms"].alias("peak_ms"),
            F.sum("events").alias("total_clicks"),
        )
        .where(col("peak_clicks") >= min_clicks)
    )


def detect_click_rings(clicks: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find connected groups of users who click the same ad in the same millisecond at least ``min_shared`` times."""
    event_keys = ["ts_ms", "adid"]
    # Very few clicks share a timestamp and ad. Finding those that do takes one shuffle of just the key columns.
    shared_events = materialize(
        clicks.groupBy(*event_keys).count().where(col("count") > 1).select(*event_keys)
    )
    co_clicks = lookup_join(clicks, shared_events, event_keys, "left_semi")
    member_events = co_clicks.select(
        col("userid").alias("member"), struct(*event_keys).alias("event")
    ).distinct()
    return connected_components(build_spanning_edges(member_events, min_shared)).toDF(
        "userid", "ring_id", "ring_size"
    )
