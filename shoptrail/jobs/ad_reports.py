"""Batch jobs that filter blacklisted users out of the ad feed and its rankings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoptrail.plans import abuse
from shoptrail.plans.ad_records import parse_valid_clicks
from shoptrail.scratch import materialize
from shoptrail.sinks.store import Store, Table
from shoptrail.sinks.text import publish_lines

CLEAN_TOP_ADS = Table(
    "clean_area_ad_top3",
    "click_date string, area string, ranking int, adid string, clicks bigint, removed_clicks bigint",
    keys=("click_date",),
    period="click_date",
)


def publish_allowed_clicks(
    feed: DataFrame,
    blacklist: DataFrame,
    destination: str,
    kafka_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish clicks from non-blacklisted users as five-field records, and return them."""
    allowed_clicks = abuse.get_allowed_click_lines(parse_valid_clicks(feed), blacklist)
    publish_lines(allowed_clicks, destination, kafka_options)
    return allowed_clicks


def recompute_top_ads(feed: DataFrame, blacklist: DataFrame, store: Store) -> DataFrame:
    """Rank ads per day and area, excluding all clicks from blacklisted users, and return the full stored ranking.

    Every date in the feed is overwritten, even if all its clicks are filtered out; other dates are unchanged.
    """
    counts = materialize(abuse.count_clean_clicks(parse_valid_clicks(feed), blacklist))
    store.apply(
        lambda: store.write(CLEAN_TOP_ADS, abuse.rank_clean_ads(counts), clear=counts)
    )
    return store.read(CLEAN_TOP_ADS)
