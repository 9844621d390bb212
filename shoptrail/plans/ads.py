"""Batch ad reports over a stored feed. The streaming jobs maintain the same metrics incrementally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    explode,
    greatest,
    grouping_id,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_json,
    unix_millis,
    when,
    xxhash64,
)

from shoptrail.functions.actions import is_order
from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import (
    DAY_SECONDS,
    HOUR_MS,
    MINUTE_MS,
    format_hour,
    format_timestamp,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordered import SlicedWindow, running_sum
from shoptrail.operators.ranking import top_n_overall, top_n_per_group
from shoptrail.operators.temporal import asof_join
from shoptrail.plans.ad_records import parse_valid_clicks
from shoptrail.plans.visits import get_timed_actions
from shoptrail.scratch import materialize

BUCKET_SECONDS = 10
BUCKETS_PER_MINUTE = 60 // BUCKET_SECONDS

USER_AD_DAY = ("click_date", "userid", "adid")
CITY_AD_DAY = ("click_date", "area", "city", "adid")
AREA_AD_DAY = ("click_date", "area", "adid")

GRAINS = {
    "city": CITY_AD_DAY,
    "area": AREA_AD_DAY,
    "day": ("click_date", "adid"),
    "ad": ("adid",),
    "all": (),
}

# Audience counts are exact up to 2**15 users, with about 0.6% relative error above that.
AUDIENCE_SKETCH_BITS = 15


def count_clicks(clicks: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return clicks.groupBy(*keys).agg(F.count("*").alias("clicks"))


def rank_top_ads(area_counts: DataFrame, count: int = 3) -> DataFrame:
    """Return the most clicked ads per day and area, given click counts by day, area and ad."""
    return top_n_per_group(
        area_counts, ["click_date", "area"], [desc("clicks"), "adid"], count
    )


def format_top_ads_as_json(ranked_ads: DataFrame) -> DataFrame:
    """Format the ranked ads as one hash entry per day and area.

    The key is ``top3_ads_per_day:<date>``, the field is the area and the value is ``{"<adid>":<clicks>,...}``.
    """
    top_ads = sort_array(collect_list(struct("ranking", "adid", "clicks")))
    return ranked_ads.groupBy(
        concat(lit("top3_ads_per_day:"), "click_date").alias("hash_key"),
        col("area").alias("hash_field"),
    ).agg(
        to_json(map_from_arrays(top_ads["adid"], top_ads["clicks"])).alias("hash_value")
    )


def roll_up_clicks(clicks: DataFrame) -> DataFrame:
    """Roll up clicks and exact distinct users at every grain, from city and day to the grand total.

    The per-ad grains are hierarchical, so one sort per user and ad finds the user's first row in each group at
    every grain. Counting those rows makes distinct users additive, so only the city-level totals need to be
    expanded into the coarser grouping sets.
    """
    user_counts = count_clicks(clicks, (*CITY_AD_DAY, "userid"))
    ad_grains = {name: columns for name, columns in GRAINS.items() if columns}
    user_ad_window = Window.partitionBy("userid", "adid").orderBy(
        "click_date", "area", "city"
    )
    previous_keys = F.lag(struct(*CITY_AD_DAY)).over(user_ad_window)
    new_user_counts = []
    grain = lit(None)
    users = lit(None)
    for name, columns in ad_grains.items():
        previous_group = struct(
            *[col("previous")[column].alias(column) for column in columns]
        )
        is_first = col("previous").isNull() | (previous_group != struct(*columns))
        new_user_counts.append(
            F.count(when(is_first, col("userid"))).alias(f"new_to_{name}")
        )
        grouping_mask = sum(
            1 << bit
            for bit, column in enumerate(reversed(CITY_AD_DAY))
            if column not in columns
        )
        grain = when(grouping_id() == grouping_mask, name).otherwise(grain)
        users = when(grouping_id() == grouping_mask, F.sum(f"new_to_{name}")).otherwise(
            users
        )
    total_clicks = F.sum("clicks").alias("clicks")
    ad_totals = (
        user_counts.withColumn("previous", previous_keys)
        .groupBy(*CITY_AD_DAY)
        .agg(total_clicks, *new_user_counts)
        .groupingSets([list(columns) for columns in ad_grains.values()], *CITY_AD_DAY)
        .agg(grain.alias("grain"), total_clicks, users.alias("users"))
    )
    grand_total = user_counts.groupBy(lit("all").alias("grain")).agg(
        total_clicks, count_distinct("userid").alias("users")
    )
    return ad_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *CITY_AD_DAY, "clicks", "users"
    )


def bucket_start(epoch_ms: Column) -> Column:
    """Return the start of the ten-second bucket containing ``epoch_ms``, in epoch seconds."""
    return floor_div(epoch_ms, BUCKET_SECONDS * 1000) * BUCKET_SECONDS


def count_clicks_by_bucket(
    clicks: DataFrame, epoch_ms: Column, group_col: Column | str
) -> DataFrame:
    """Count clicks by ``group_col`` and the ten-second ``slot`` containing ``epoch_ms``."""
    return clicks.groupBy(bucket_start(epoch_ms).alias("slot"), group_col).agg(
        F.count("*").alias("clicks")
    )


def window_ends(slot: Column) -> Column:
    """Return the end times, in epoch seconds, of the six one-minute sliding windows containing a ten-second slot."""
    return sequence(slot + BUCKET_SECONDS, slot + 60, lit(BUCKET_SECONDS))


def explode_minute_windows(counts: DataFrame) -> DataFrame:
    """Explode each row into one row per ``window_end``. Pre-aggregating by slot keeps the 6x fan-out cheap."""
    return counts.withColumn("window_end", explode(window_ends(col("slot"))))


def count_clicks_by_arrival(clicks: DataFrame) -> DataFrame:
    """Count clicks by arrival-time ``slot`` and event-time ``bucket``."""
    return count_clicks_by_bucket(
        clicks, unix_millis("arrived_at"), bucket_start(col("ts_ms")).alias("bucket")
    )


def build_trend_report(windowed_counts: DataFrame) -> DataFrame:
    """Sum windowed :func:`count_clicks_by_arrival` output by window and bucket, ranking buckets newest first.

    Each window has at most six input rows per event-time bucket, regardless of click volume.
    """
    counts = (
        windowed_counts.repartition("window_end")
        .groupBy("window_end", "bucket")
        .agg(F.sum("clicks").alias("clicks"))
    )
    return counts.select(
        format_timestamp(col("window_end")).alias("window_end"),
        format_timestamp(col("bucket")).alias("bucket"),
        "clicks",
        row_number()
        .over(Window.partitionBy(counts.window_end).orderBy(counts.bucket.desc()))
        .alias("recency"),
    )


def compute_last_hour_trend(feed: DataFrame) -> DataFrame:
    """Compute clicks and trailing one-minute totals for the 360 buckets up to the last arrival, zero-filling gaps."""
    num_buckets = 60 * BUCKETS_PER_MINUTE
    last_bucket = feed.agg(bucket_start(unix_millis(F.max("arrived_at")))).first()[0]
    if last_bucket is None:
        last_bucket = num_buckets = 0
    first_bucket = last_bucket - (num_buckets - 1) * BUCKET_SECONDS
    time_spine = feed.sparkSession.range(
        first_bucket, last_bucket + 1, BUCKET_SECONDS, 1
    ).toDF("bucket")

    clicks = parse_valid_clicks(feed).select(bucket_start(col("ts_ms")).alias("start"))
    counts = (
        clicks.where(col("start").between(first_bucket - 60, last_bucket))
        .groupBy("start")
        .count()
    )
    exploded = counts.withColumn(
        "bucket", explode(sequence("start", col("start") + 59, lit(BUCKET_SECONDS)))
    )
    totals = exploded.groupBy("bucket").agg(
        F.sum(when(col("start") == col("bucket"), col("count"))).alias("clicks"),
        F.sum("count").alias("minute_clicks"),
    )
    return (
        time_spine.join(broadcast(totals), "bucket", "left")
        .fillna(0)
        .withColumn("bucket", format_timestamp(col("bucket")))
    )


def compute_lateness_stats(
    clicks: DataFrame, late_threshold_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute early and late click counts and the exact median, p99 and maximum lag per arrival hour."""
    arrival_ms = unix_millis("arrived_at")
    lag = col("lag")
    count = col("count")
    lag_counts = materialize(
        clicks.groupBy(
            floor_div(arrival_ms, HOUR_MS).alias("hour"),
            (arrival_ms - col("ts_ms")).alias("lag"),
        ).count()
    )
    cumulative_counts = (
        SlicedWindow.of(lag_counts, "hour", ["lag"])
        .measure(place=running_sum(count))
        .rows
    )
    hourly_totals = lag_counts.groupBy("hour").agg(F.sum(count).alias("total"))

    def percentile(percent: int) -> Column:
        return F.min(when(col("place") * 100 >= col("total") * percent, lag))

    return (
        lookup_join(cumulative_counts, hourly_totals, ["hour"])
        .groupBy(format_hour(col("hour")).alias("arrival_hour"))
        .agg(
            F.sum(count).alias("clicks"),
            F.sum(when(lag < 0, count).otherwise(0)).alias("early_clicks"),
            F.sum(when(lag > late_threshold_ms, count).otherwise(0)).alias(
                "late_clicks"
            ),
            percentile(50).alias("median_lag_ms"),
            percentile(99).alias("p99_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
        )
    )


def extract_orders(visits: DataFrame) -> DataFrame:
    """Return each order's epoch ``second`` and its ``userid``, cast to string to match the ad feed."""
    orders = get_timed_actions(visits.where(is_order()), "user_id")
    return orders.select(col("user_id").cast("string").alias("userid"), "second")


def attribute_orders_to_ads(
    clicks: DataFrame, visits: DataFrame, lookback_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Count orders and distinct buyers per ad using last-click attribution within the lookback window."""
    # Order times have second precision, so round click times up to a whole second. Ties go to the latest click.
    click_events = clicks.select(
        "userid",
        floor_div(col("ts_ms") + 999, 1000).alias("tick"),
        struct((-col("ts_ms")).alias("age_ms"), "adid").alias("mark"),
    )
    orders = extract_orders(visits).withColumnRenamed("second", "tick")
    return (
        asof_join(orders, click_events, ["userid"], lookback_seconds)
        .where(col("tick") * 1000 + col("mark.age_ms") <= lookback_seconds * 1000)
        .groupBy(col("mark.adid").alias("adid"))
        .agg(F.sum("probes").alias("orders"), count_distinct("userid").alias("buyers"))
    )


def estimate_audience_overlap(clicks: DataFrame, ad_count: int = 20) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of the most clicked ads."""
    audiences = clicks.groupBy("adid").agg(
        F.count("*").alias("clicks"),
        theta_sketch_agg(xxhash64("userid"), AUDIENCE_SKETCH_BITS).alias("audience"),
    )
    top_ads = materialize(top_n_overall(audiences, [desc("clicks"), "adid"], ad_count))
    other_ads = top_ads.where(col("ranking") > 1).select(
        col("adid").alias("other_adid"),
        col("audience").alias("other_audience"),
        explode(sequence(lit(1), col("ranking") - 1)).alias("ranking"),
    )
    union_size = theta_sketch_estimate(
        theta_union("audience", "other_audience", AUDIENCE_SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience", "other_audience")
    )
    return other_ads.join(top_ads, "ranking").select(
        least("adid", "other_adid").alias("adid_a"),
        greatest("adid", "other_adid").alias("adid_b"),
        union_size.alias("union_users"),
        least(intersection_size, union_size).alias("shared_users"),
    )
