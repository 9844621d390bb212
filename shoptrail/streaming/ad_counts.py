"""Streaming click counts per day, area, city and ad, and the daily top ads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from shoptrail.plans.ad_records import parse_valid_clicks
from shoptrail.plans.ads import (
    AREA_AD_DAY,
    CITY_AD_DAY,
    count_clicks,
    format_top_ads_as_json,
)
from shoptrail.sinks.store import Store, Table
from shoptrail.streaming.job import AdJob, StatefulAdJob, update_top_n

# Hash keys for the two counter types in the key-value store.
CITY_COUNTERS = "date:area:city:ads"
USER_COUNTERS = "date:user:ad:clickcount"

# Each HyperLogLog sketch uses at most 16 KiB and has a relative error of about 1%.
REACH_SKETCH_BITS = 14

CITY_TOTALS = Table(
    "area_city_ad_totals",
    "click_date string, area string, city string, adid string, clicks bigint",
    keys=CITY_AD_DAY,
    period="click_date",
)
TOP_ADS = Table(
    "top_ads",
    "click_date string, area string, ranking int, adid string, clicks bigint",
    ("click_date", "area"),
    period="click_date",
)
TOP_ADS_JSON = Table(
    "top_ads_json",
    "hash_key string, hash_field string, hash_value string",
    ("hash_key", "hash_field"),
)
COUNTERS = Table(
    "counters",
    "hash_key string, hash_field string, amount bigint",
    keys=("hash_key", "hash_field"),
    combine={"amount": "sum"},
)
AD_AUDIENCES = Table(
    "ad_audiences",
    "click_date string, adid string, clicks bigint, audience binary",
    keys=("click_date", "adid"),
    combine={"clicks": "sum", "audience": "hll_union_agg"},
    period="click_date",
)


def hash_field(keys: tuple[str, ...]) -> Column:
    """Build a counter's field name. Key values may contain underscores, so distinct keys can collide."""
    return concat_ws("_", *keys).alias("hash_field")


def seed_counters(store: Store, initial_counters: DataFrame) -> None:
    """Seed the store with counters that predate the feed. Only the first call has an effect."""
    store.apply(
        lambda: store.write(COUNTERS, initial_counters, fold=False),
        writer="earlier counters",
    )


def add_to_counters(
    store: Store, hash_key: str, keys: tuple[str, ...], counts: DataFrame
) -> None:
    increments = counts.select(
        lit(hash_key).alias("hash_key"), hash_field(keys), col("clicks").alias("amount")
    )
    store.write(COUNTERS, increments, fold=False)


def publish_top_ads(store: Store, changed: DataFrame) -> None:
    """Update the top three ads and their JSON output from the changed totals per day, area and ad."""
    ranked = update_top_n(store, TOP_ADS, changed, "adid", [desc("clicks"), "adid"], 3)
    store.write(TOP_ADS_JSON, format_top_ads_as_json(ranked))


class _AdTotalsBase(StatefulAdJob):
    keys: tuple[str, ...]

    def changes(self, source: DataFrame) -> DataFrame:
        return count_clicks(parse_valid_clicks(source), self.keys)


class CityAdCounts(_AdTotalsBase):
    """Maintains running click totals per day, area, city and ad. Totals start at zero and never expire."""

    name = "area_city_ad_counts"
    keys = CITY_AD_DAY

    def publish(self, changed: DataFrame) -> None:
        self.store.write(CITY_TOTALS, changed)

    def result(self) -> DataFrame:
        return self.store.read(CITY_TOTALS)


class TopAds(_AdTotalsBase):
    """Stores the three most clicked ads per day and area as JSON."""

    name = "area_ad_top3"
    keys = AREA_AD_DAY

    def publish(self, changed: DataFrame) -> None:
        publish_top_ads(self.store, changed)

    def result(self) -> DataFrame:
        return self.store.read(TOP_ADS_JSON)


class CityAdIncrements(AdJob):
    """Increments the stored counters per day, area, city and ad with each batch's click counts."""

    name = "area_city_ad_increments"

    def __init__(self, store: Store, initial_counters: DataFrame):
        super().__init__(store)
        seed_counters(store, initial_counters)

    def add_clicks(self, clicks: DataFrame) -> None:
        add_to_counters(
            self.store, CITY_COUNTERS, CITY_AD_DAY, count_clicks(clicks, CITY_AD_DAY)
        )

    def result(self) -> DataFrame:
        return (
            self.store.read(COUNTERS)
            .where(col("hash_key") == CITY_COUNTERS)
            .drop("hash_key")
        )


class AdReach(AdJob):
    """Estimates each ad's cumulative distinct users by day, using one HyperLogLog sketch per ad and day."""

    name = "ad_reach"

    def add_clicks(self, clicks: DataFrame) -> None:
        user_sketch = hll_sketch_agg(xxhash64("userid"), REACH_SKETCH_BITS).alias(
            "audience"
        )
        self.store.write(
            AD_AUDIENCES,
            clicks.groupBy(*AD_AUDIENCES.keys).agg(
                count("*").alias("clicks"), user_sketch
            ),
        )

    def result(self) -> DataFrame:
        cumulative_window = (
            Window.partitionBy("adid")
            .orderBy("click_date")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        reach = hll_sketch_estimate(hll_union_agg("audience").over(cumulative_window))
        return self.store.read(AD_AUDIENCES).select(
            "adid", "click_date", "clicks", reach.alias("reach")
        )
