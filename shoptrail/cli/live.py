"""Commands that run a streaming job until stopped or, with ``--catch-up``, until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.cli.commands import CommandArgs, CommandRegistry
from shoptrail.sinks.store import Store
from shoptrail.sinks.text import print_rows
from shoptrail.sources.files import watch_lines, watch_whole_files
from shoptrail.sources.tables import read_table, watch_folder
from shoptrail.sources.topics import stream_ad_feed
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
from shoptrail.streaming.job import StreamingJob
from shoptrail.streaming.relay import RelayJob
from shoptrail.streaming.trends import ClickTrendJob, EventTimeTrendJob
from shoptrail.streaming.visits import DailyTopCategoriesJob, PageDwellJob

FEED_OPTIONS = ("feed", "start", "batch-limit", "kafka")

commands = CommandRegistry("store", "interval", "catch-up")


def _run(job: StreamingJob, source: DataFrame, args: CommandArgs) -> None:
    if args.catch_up:
        job.catch_up(source)
    else:
        job.start(source, args.interval).awaitTermination()


def _run_on_feed(job: StreamingJob, args: CommandArgs) -> None:
    _run(job, _read_feed_stream(job.store.spark, args), args)


def _read_feed_stream(spark: SparkSession, args: CommandArgs) -> DataFrame:
    return stream_ad_feed(
        spark, args.feed, args.start, args.batch_limit, dict(args.kafka)
    )


def _read_visit_stream(spark: SparkSession, args: CommandArgs) -> DataFrame:
    return watch_folder(spark, args.visits, "user_visit_action")


@commands.add("live-blacklist", *FEED_OPTIONS, "data", "limit")
def blacklist(spark: SparkSession, args: CommandArgs) -> None:
    """Blacklist users who exceed the daily click limit for an ad, and drop their later clicks."""
    stored_blacklist = read_table(spark, args.data, "stored_blacklist")
    _run_on_feed(
        Blacklist(Store(spark, args.store), stored_blacklist, args.limit), args
    )


@commands.add("live-counter-blacklist", *FEED_OPTIONS, "data", "reaches")
def counter_blacklist(spark: SparkSession, args: CommandArgs) -> None:
    """Blacklist users based on stored daily counters, which include clicks that predate the feed."""
    stored_blacklist = read_table(spark, args.data, "stored_blacklist")
    counters = read_table(spark, args.data, "counter_store")
    _run_on_feed(
        CounterBlacklist(
            Store(spark, args.store), stored_blacklist, counters, args.reaches
        ),
        args,
    )


@commands.add("live-admitted-counts", *FEED_OPTIONS, "data", "limit")
def admitted_counts(spark: SparkSession, args: CommandArgs) -> None:
    """Count clicks per day, user and ad after blacklist filtering."""
    stored_blacklist = read_table(spark, args.data, "stored_blacklist")
    _run_on_feed(
        AllowedClickCounts(Store(spark, args.store), stored_blacklist, args.limit), args
    )


@commands.add("live-city-counts", *FEED_OPTIONS)
def city_counts(spark: SparkSession, args: CommandArgs) -> None:
    """Maintain running click totals per day, area, city and ad."""
    _run_on_feed(CityAdCounts(Store(spark, args.store)), args)


@commands.add("live-city-increments", *FEED_OPTIONS, "data")
def city_increments(spark: SparkSession, args: CommandArgs) -> None:
    """Increment the existing click counters per day, area, city and ad."""
    _run_on_feed(
        CityAdIncrements(
            Store(spark, args.store), read_table(spark, args.data, "counter_store")
        ),
        args,
    )


@commands.add("live-top-ads", *FEED_OPTIONS)
def top_ads(spark: SparkSession, args: CommandArgs) -> None:
    """Maintain the top 3 ads by clicks per day and area as JSON."""
    _run_on_feed(TopAds(Store(spark, args.store)), args)


@commands.add("live-click-trend", *FEED_OPTIONS)
def click_trend(spark: SparkSession, args: CommandArgs) -> None:
    """Maintain and print counts of the clicks that arrived in the last minute, in 10-second buckets."""
    _run_on_feed(ClickTrendJob(Store(spark, args.store), print_rows), args)


@commands.add("live-ad-reports", *FEED_OPTIONS, "data")
def ad_reports(spark: SparkSession, args: CommandArgs) -> None:
    """Maintain the blacklist, city counts, top 3 ads and click trend in one job so they stay consistent."""
    stored_blacklist = read_table(spark, args.data, "stored_blacklist")
    counters = read_table(spark, args.data, "counter_store")
    _run_on_feed(
        AllAdReports(Store(spark, args.store), stored_blacklist, counters), args
    )


@commands.add("live-event-time-trend", *FEED_OPTIONS)
def event_time_trend(spark: SparkSession, args: CommandArgs) -> None:
    """Maintain click counts per area over sliding one-minute event-time windows."""
    _run_on_feed(EventTimeTrendJob(Store(spark, args.store)), args)


@commands.add("live-trend-alerts", *FEED_OPTIONS)
def trend_alerts(spark: SparkSession, args: CommandArgs) -> None:
    """Raise alerts when an ad's clicks in an area surge or drop."""
    _run_on_feed(TrendAnomalies(Store(spark, args.store)), args)


@commands.add("live-ad-reach", *FEED_OPTIONS)
def ad_reach(spark: SparkSession, args: CommandArgs) -> None:
    """Estimate the number of distinct users reached by each ad."""
    _run_on_feed(AdReach(Store(spark, args.store)), args)


@commands.add("live-archive", *FEED_OPTIONS)
def archive(spark: SparkSession, args: CommandArgs) -> None:
    """Archive the feed partitioned by click date, and quarantine invalid records."""
    _run_on_feed(Archive(Store(spark, args.store)), args)


@commands.add("live-relay", *FEED_OPTIONS, "output")
def relay(spark: SparkSession, args: CommandArgs) -> None:
    """Copy the raw feed records unchanged to another topic or directory."""
    _run_on_feed(
        RelayJob(Store(spark, args.store), args.output, dict(args.kafka)), args
    )


@commands.add("live-unique-clicks", *FEED_OPTIONS)
def unique_clicks(spark: SparkSession, args: CommandArgs) -> None:
    """Deduplicate redelivered clicks and store each click once."""
    _run_on_feed(ClickDeduplication(Store(spark, args.store)), args)


@commands.add("live-click-runs", *FEED_OPTIONS)
def click_runs(spark: SparkSession, args: CommandArgs) -> None:
    """Sessionize each user's clicks with a five-minute inactivity gap."""
    _run_on_feed(ClickSessionization(Store(spark, args.store)), args)


@commands.add("live-ad-orders", *FEED_OPTIONS, "visits")
def ad_orders(spark: SparkSession, args: CommandArgs) -> None:
    """Count ad clicks followed by an order from the same user."""
    combined_stream = AdOrderJoin.both_feeds(
        _read_feed_stream(spark, args), _read_visit_stream(spark, args)
    )
    _run(AdOrderJoin(Store(spark, args.store)), combined_stream, args)


@commands.add("live-top-categories", "visits")
def top_categories(spark: SparkSession, args: CommandArgs) -> None:
    """Maintain the top 10 categories per day."""
    _run(
        DailyTopCategoriesJob(Store(spark, args.store)),
        _read_visit_stream(spark, args),
        args,
    )


@commands.add("live-page-dwell", "visits")
def page_dwell(spark: SparkSession, args: CommandArgs) -> None:
    """Maintain total dwell time per page, handling out-of-order visit rows."""
    _run(PageDwellJob(Store(spark, args.store)), _read_visit_stream(spark, args), args)


@commands.add("live-phone-traffic", "input")
def phone_traffic(spark: SparkSession, args: CommandArgs) -> None:
    """Maintain traffic totals per phone as log files arrive."""
    _run(
        PhoneTrafficJob(Store(spark, args.store)), watch_lines(spark, args.input), args
    )


@commands.add("live-file-packing", "input", "pack-bytes")
def file_packing(spark: SparkSession, args: CommandArgs) -> None:
    """Pack small files as they arrive, and maintain a file-to-pack index."""
    _run(
        FilePackingJob(Store(spark, args.store), args.pack_bytes),
        watch_whole_files(spark, args.input),
        args,
    )
