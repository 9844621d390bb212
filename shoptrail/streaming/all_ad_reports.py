"""Compute all four ad reports from a single stream."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring, when

from shoptrail.plans.ad_records import CLICK_COLUMNS, parse_valid_clicks
from shoptrail.plans.ads import AREA_AD_DAY, count_clicks
from shoptrail.sinks.store import Store
from shoptrail.streaming.ad_counts import (
    TOP_ADS_JSON,
    CityAdIncrements,
    publish_top_ads,
)
from shoptrail.streaming.blacklists import CounterBlacklist
from shoptrail.streaming.job import StatefulAdJob, union_streams, select_stream
from shoptrail.streaming.trends import ClickTrendJob


class AllAdReports(StatefulAdJob):
    """Updates the blacklist, city counters, top three ads and click trend in a single commit.

    Readers therefore always see a consistent snapshot of all four reports. As in the standalone jobs, the
    blacklist filters only its own counters, which keeps every report independent of batch boundaries.
    """

    name = "all_ad_reports"

    def __init__(
        self, store: Store, initial_blacklist: DataFrame, initial_counters: DataFrame
    ):
        super().__init__(store)
        self.blacklist = CounterBlacklist(store, initial_blacklist, initial_counters)
        self.city_counts = CityAdIncrements(store, initial_counters)
        self.trend = ClickTrendJob(store)

    def changes(self, source: DataFrame) -> DataFrame:
        clicks = parse_valid_clicks(source).select("arrived_at", *CLICK_COLUMNS)
        area_totals = count_clicks(clicks, AREA_AD_DAY)
        return union_streams(
            user_totals=self.blacklist.user_totals(clicks),
            area_totals=area_totals,
            clicks=clicks,
        )

    def publish(self, changed: DataFrame) -> None:
        clicks = select_stream(changed, "clicks").select("arrived_at", *CLICK_COLUMNS)
        self.side_by_side(
            partial(self.blacklist.publish, changed),
            partial(self.city_counts.add_clicks, clicks),
            partial(publish_top_ads, self.store, select_stream(changed, "area_totals")),
            partial(self.trend.add_clicks, clicks),
        )

    def result(self) -> DataFrame:
        """Return the union of all four reports with columns ``report``, ``key``, ``field`` and ``value``."""
        origin = when(col("was_stored"), "stored").otherwise("live")
        day = substring("hash_field", 1, 10)
        top_ads = self.store.read(TOP_ADS_JSON)
        reports = [
            _to_report_entries(
                self.blacklist.result(),
                "blacklist",
                lit("blacklist"),
                col("userid"),
                origin,
            ),
            _to_report_entries(
                self.city_counts.result(),
                "city_counts",
                day,
                col("hash_field"),
                col("amount"),
            ),
            _to_report_entries(
                top_ads, "top3", col("hash_key"), col("hash_field"), col("hash_value")
            ),
            _to_report_entries(
                self.trend.result(),
                "trend",
                col("window_end"),
                col("bucket"),
                col("clicks"),
            ),
        ]
        return reduce(DataFrame.unionByName, reports)


def _to_report_entries(
    df: DataFrame, report: str, key: Column, field: Column, value: Column
) -> DataFrame:
    return df.select(
        lit(report).alias("report"),
        key.alias("key"),
        field.alias("field"),
        value.cast("string").alias("value"),
    )
