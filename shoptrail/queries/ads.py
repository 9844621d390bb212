"""Batch queries on the stored ad-click feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import ad_reports
from shoptrail.plans import abuse, ads
from shoptrail.plans.ad_records import CLICK_COLUMNS, parse_valid_clicks, parse_records
from shoptrail.scratch import new_scratch_path
from shoptrail.sinks.store import create_scratch_store
from shoptrail.sources.tables import read_ad_feed, read_table, read_visits


def _read_clicks(spark: SparkSession, data: str) -> DataFrame:
    return parse_valid_clicks(read_ad_feed(spark, data))


def parse_ad_clicks(spark: SparkSession, data: str) -> DataFrame:
    """Parse ad records into typed clicks, with a reject reason for invalid records."""
    records = parse_records(read_ad_feed(spark, data))
    return records.select(
        "partition_id", "record_offset", *CLICK_COLUMNS, "reject_reason"
    )


def user_ad_daily_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count clicks per user, ad and day, before blacklist filtering."""
    return ads.count_clicks(_read_clicks(spark, data), ads.USER_AD_DAY)


def area_city_ad_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count clicks per day, area, city and ad in one batch, to backfill and validate the streaming totals."""
    return ads.count_clicks(_read_clicks(spark, data), ads.CITY_AD_DAY)


def area_ad_top3(spark: SparkSession, data: str) -> DataFrame:
    """Compute the three most clicked ads per day and area in one batch, in the streaming job's JSON format."""
    return ads.format_top_ads_as_json(
        ads.rank_top_ads(ads.count_clicks(_read_clicks(spark, data), ads.AREA_AD_DAY))
    )


def click_trend(spark: SparkSession, data: str) -> DataFrame:
    """Reproduce the streaming job's one-minute sliding-window trend for the whole feed in one batch."""
    return ads.build_trend_report(
        ads.explode_minute_windows(
            ads.count_clicks_by_arrival(_read_clicks(spark, data))
        )
    )


def blacklist(spark: SparkSession, data: str) -> DataFrame:
    """Rebuild the blacklist in one batch from stored entries and users with over 50 clicks on one ad in a day."""
    return abuse.blacklist(
        _read_clicks(spark, data), read_table(spark, data, "stored_blacklist")
    )


def blacklist_filter(spark: SparkSession, data: str) -> DataFrame:
    """Publish the clicks of users who are not blacklisted as clean five-field records."""
    blacklist_df = read_table(spark, data, "stored_blacklist")
    return ad_reports.publish_allowed_clicks(
        read_ad_feed(spark, data), blacklist_df, new_scratch_path(spark, "admitted")
    )


def clean_area_ad_top3(spark: SparkSession, data: str) -> DataFrame:
    """Compute the daily top three ads per area, excluding all clicks from blacklisted users."""
    blacklist_df = read_table(spark, data, "stored_blacklist")
    return ad_reports.recompute_top_ads(
        read_ad_feed(spark, data), blacklist_df, create_scratch_store(spark)
    )


def area_city_ad_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Roll up click and distinct user counts at every level from city and day to the grand total."""
    return ads.roll_up_clicks(_read_clicks(spark, data))


def ad_click_trend_last_hour(spark: SparkSession, data: str) -> DataFrame:
    """Count the feed's last hour of clicks in gap-filled ten-second buckets, with a one-minute moving total."""
    return ads.compute_last_hour_trend(read_ad_feed(spark, data))


def ad_feed_lateness(spark: SparkSession, data: str) -> DataFrame:
    """Compute hourly click lateness statistics to show how long streaming reports must wait for late data."""
    return ads.compute_lateness_stats(_read_clicks(spark, data))


def ad_order_attribution(spark: SparkSession, data: str) -> DataFrame:
    """Count orders per ad using last-click attribution with a 24-hour lookback window."""
    return ads.attribute_orders_to_ads(
        _read_clicks(spark, data), read_visits(spark, data)
    )


def approx_ad_audience_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the pairwise audience overlap of the twenty most clicked ads."""
    return ads.estimate_audience_overlap(_read_clicks(spark, data))


def blacklist_crossings(spark: SparkSession, data: str) -> DataFrame:
    """Find each user's first record that exceeds the daily click limit, and count their subsequent clicks."""
    return abuse.find_first_limit_violations(_read_clicks(spark, data))


def blacklist_limit_sweep(spark: SparkSession, data: str) -> DataFrame:
    """Compare candidate blacklist thresholds by the number of users and clicks each would remove."""
    return abuse.evaluate_candidate_limits(_read_clicks(spark, data))


def ad_click_bursts(spark: SparkSession, data: str) -> DataFrame:
    """Detect users with ten or more ad clicks within one minute, which daily limits can miss."""
    return abuse.detect_click_bursts(_read_clicks(spark, data))


def ad_click_rings(spark: SparkSession, data: str) -> DataFrame:
    """Detect rings of accounts with coordinated clicks on the same ads, which per-user limits miss."""
    return abuse.detect_click_rings(_read_clicks(spark, data))
