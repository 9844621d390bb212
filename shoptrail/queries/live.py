"""Streaming queries. Each reads a table as a stream and runs until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.scratch import new_scratch_path
from shoptrail.sinks.store import create_scratch_store
from shoptrail.sources.tables import read_table, stream_table
from shoptrail.streaming.ad_counts import (
    AdReach,
    CityAdCounts,
    CityAdIncrements,
    TopAds,
)
from shoptrail.streaming.ad_orders import AdOrderJoin
from shoptrail.streaming.all_ad_reports import AllAdReports
from shoptrail.streaming.anomalies import TrendAnomalies
from shoptrail.streaming.archive import Archive, ClickDeduplication
from shoptrail.streaming.blacklists import (
    AllowedClickCounts,
    Blacklist,
    CounterBlacklist,
)
from shoptrail.streaming.click_runs import ClickSessionization
from shoptrail.streaming.files import FilePackingJob, PhoneTrafficJob
from shoptrail.streaming.relay import RelayJob
from shoptrail.streaming.trends import ClickTrendJob, EventTimeTrendJob
from shoptrail.streaming.visits import DailyTopCategoriesJob, PageDwellJob

SMALL_PACK_BYTES = 1024 * 1024


def _stream_feed(spark: SparkSession, data: str) -> DataFrame:
    return stream_table(spark, data, "ad_click_feed")


def _stream_visits(spark: SparkSession, data: str) -> DataFrame:
    return stream_table(spark, data, "user_visit_action")


def stream_blacklist(spark: SparkSession, data: str) -> DataFrame:
    """Maintain a blacklist of users with over 50 clicks on one ad in a day."""
    return Blacklist(
        create_scratch_store(spark), read_table(spark, data, "stored_blacklist")
    ).catch_up(_stream_feed(spark, data))


def stream_blacklist_stored_counters(spark: SparkSession, data: str) -> DataFrame:
    """Maintain a blacklist of users whose stored daily counter for one ad reaches 100."""
    blacklist_df = read_table(spark, data, "stored_blacklist")
    counters = read_table(spark, data, "counter_store")
    return CounterBlacklist(
        create_scratch_store(spark), blacklist_df, counters
    ).catch_up(_stream_feed(spark, data))


def stream_admitted_ad_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count allowed clicks per day, user and ad, with blacklisting effective from the next 5-second interval."""
    blacklist_df = read_table(spark, data, "stored_blacklist")
    return AllowedClickCounts(create_scratch_store(spark), blacklist_df).catch_up(
        _stream_feed(spark, data)
    )


def stream_area_city_ad_counts(spark: SparkSession, data: str) -> DataFrame:
    """Maintain running click totals per day, area, city and ad."""
    return CityAdCounts(create_scratch_store(spark)).catch_up(_stream_feed(spark, data))


def stream_area_city_ad_increments(spark: SparkSession, data: str) -> DataFrame:
    """Increment the stored counters per day, area, city and ad as clicks arrive."""
    return CityAdIncrements(
        create_scratch_store(spark), read_table(spark, data, "counter_store")
    ).catch_up(_stream_feed(spark, data))


def stream_area_ad_top3(spark: SparkSession, data: str) -> DataFrame:
    """Maintain the three most clicked ads per day and area, stored as JSON."""
    return TopAds(create_scratch_store(spark)).catch_up(_stream_feed(spark, data))


def stream_click_trend(spark: SparkSession, data: str) -> DataFrame:
    """Every ten seconds, count the clicks that arrived in the last minute by event-time bucket, newest first."""
    job = ClickTrendJob(
        create_scratch_store(spark),
        emit=lambda windows: windows.write.parquet(new_scratch_path(spark, "trend")),
    )
    return job.catch_up(_stream_feed(spark, data))


def stream_click_trend_event_time(spark: SparkSession, data: str) -> DataFrame:
    """Count clicks per area in one-minute sliding event-time windows, dropping clicks over a minute late."""
    return EventTimeTrendJob(create_scratch_store(spark)).catch_up(
        _stream_feed(spark, data)
    )


def stream_all_ad_reports(spark: SparkSession, data: str) -> DataFrame:
    """Compute the blacklist, city counts, top three ads and click trend from one feed, and commit them together."""
    blacklist_df = read_table(spark, data, "stored_blacklist")
    counters = read_table(spark, data, "counter_store")
    return AllAdReports(create_scratch_store(spark), blacklist_df, counters).catch_up(
        _stream_feed(spark, data)
    )


def stream_ad_archive(spark: SparkSession, data: str) -> DataFrame:
    """Archive the feed by click date, then read it back and count records per partition and directory."""
    return Archive(create_scratch_store(spark)).catch_up(_stream_feed(spark, data))


def stream_ad_topic_relay(spark: SparkSession, data: str) -> DataFrame:
    """Relay the feed's full backlog to a directory, then read each record back with its partition and offset."""
    return RelayJob(
        create_scratch_store(spark), new_scratch_path(spark, "relayed")
    ).catch_up(_stream_feed(spark, data))


def stream_ad_click_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate and store clicks, returning unique, duplicate and late click counts per day and ad."""
    return ClickDeduplication(create_scratch_store(spark)).catch_up(
        _stream_feed(spark, data)
    )


def stream_ad_click_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Sessionize each user's clicks with a five-minute inactivity gap."""
    return ClickSessionization(create_scratch_store(spark)).catch_up(
        _stream_feed(spark, data)
    )


def stream_ad_order_join(spark: SparkSession, data: str) -> DataFrame:
    """Count each ad's clicks and how many are followed by an order from the same user within 30 minutes."""
    return AdOrderJoin(create_scratch_store(spark)).catch_up(
        AdOrderJoin.both_feeds(_stream_feed(spark, data), _stream_visits(spark, data))
    )


def stream_approx_ad_reach(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each ad's cumulative reach (distinct users) by day."""
    return AdReach(create_scratch_store(spark)).catch_up(_stream_feed(spark, data))


def stream_ad_trend_anomalies(spark: SparkSession, data: str) -> DataFrame:
    """Alert on spikes and drops in hourly clicks per ad and area."""
    return TrendAnomalies(create_scratch_store(spark)).catch_up(
        _stream_feed(spark, data)
    )


def stream_campaign_alerts(spark: SparkSession, data: str) -> DataFrame:
    """Alert on spikes and outages in the regional campaign feed, whose producers may stall for hours."""
    return TrendAnomalies(create_scratch_store(spark)).catch_up(
        stream_table(spark, data, "campaign_click_feed")
    )


def stream_category_top10(spark: SparkSession, data: str) -> DataFrame:
    """Update each day's ten most popular categories as visit rows arrive."""
    return DailyTopCategoriesJob(create_scratch_store(spark)).catch_up(
        _stream_visits(spark, data)
    )


def stream_page_dwell(spark: SparkSession, data: str) -> DataFrame:
    """Update dwell time totals per page as visit rows arrive, including out-of-order rows."""
    return PageDwellJob(create_scratch_store(spark)).catch_up(
        _stream_visits(spark, data)
    )


def stream_phone_traffic_totals(spark: SparkSession, data: str) -> DataFrame:
    """Update traffic totals per phone as log lines arrive."""
    return PhoneTrafficJob(create_scratch_store(spark)).catch_up(
        stream_table(spark, data, "flow_log")
    )


def stream_small_file_packing(spark: SparkSession, data: str) -> DataFrame:
    """Pack small files as they arrive, then read them back and return each file's checksum and pack."""
    return FilePackingJob(create_scratch_store(spark), SMALL_PACK_BYTES).catch_up(
        stream_table(spark, data, "small_files")
    )
