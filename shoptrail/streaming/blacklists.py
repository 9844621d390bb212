"""Streaming jobs that blacklist users who exceed the daily click limit for an ad.

The state store holds totals per day, user and ad, and each batch sees only the totals that changed. The current
blacklist is applied to every batch to drop updates from blacklisted users. Users are never removed from it, so
the totals of all other users contain only allowed clicks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    length,
    lit,
    posexplode,
    split,
    substr,
    substring_index,
    unix_millis,
)

from shoptrail.functions.numbers import floor_div
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.abuse import (
    DAILY_LIMIT,
    find_users_over_limit,
    exclude_blacklisted_users,
)
from shoptrail.plans.ad_records import parse_valid_clicks
from shoptrail.plans.ads import USER_AD_DAY, count_clicks
from shoptrail.scratch import cached
from shoptrail.sinks.store import Store, Table
from shoptrail.streaming.ad_counts import USER_COUNTERS, add_to_counters, seed_counters
from shoptrail.streaming.job import StatefulAdJob, union_streams, select_stream

# A user is blacklisted when one of their stored counters reaches this many clicks.
COUNTER_LIMIT = 100

INTERVAL_MS = 5_000

# Sentinel ``last_interval`` value for users who are blocked from the start.
MIN_INTERVAL_SENTINEL = -(2**63)

BLACKLIST = Table("blacklist", "userid string, was_stored boolean")
USER_AD_CLICKS = Table(
    "user_ad_clicks",
    "click_date string, userid string, adid string, clicks bigint",
    USER_AD_DAY,
)
INITIAL_COUNTS = Table(
    "opening_amounts", "click_date string, userid string, adid string, opening bigint"
)
INTERVAL_CLICKS = Table(
    "interval_clicks",
    "click_date string, userid string, adid string, interval_no bigint, clicks bigint",
    keys=(*USER_AD_DAY, "interval_no"),
    combine={"clicks": "sum"},
    period="interval_no",
)
BLOCKED_USERS = Table(
    "blocked_users",
    "userid string, last_interval bigint",
    ("userid",),
    {"last_interval": "min"},
)


class Blacklist(StatefulAdJob):
    """Extends the initial blacklist with users who click one ad more than ``limit`` times in a day."""

    name = "blacklist"

    def __init__(
        self, store: Store, initial_blacklist: DataFrame, limit: int = DAILY_LIMIT
    ):
        super().__init__(store)
        self.limit = limit
        blacklisted_users = initial_blacklist.withColumn("was_stored", lit(True))
        store.apply(
            lambda: store.write(BLACKLIST, blacklisted_users),
            writer="earlier blacklist",
        )

    def changes(self, source: DataFrame) -> DataFrame:
        return count_clicks(parse_valid_clicks(source), USER_AD_DAY)

    def publish(self, changed: DataFrame) -> None:
        self._list_offenders(self.store.write(USER_AD_CLICKS, self._admitted(changed)))

    def result(self) -> DataFrame:
        return self.store.read(BLACKLIST)

    def _admitted(self, totals: DataFrame) -> DataFrame:
        return exclude_blacklisted_users(totals, self.store.read(BLACKLIST))

    def _list_offenders(self, allowed_totals: DataFrame) -> None:
        self.store.write(
            BLACKLIST,
            find_users_over_limit(allowed_totals, self.limit).withColumn(
                "was_stored", lit(False)
            ),
        )


class CounterBlacklist(Blacklist):
    """Blacklists users whose counter for an ad and day is at least ``reaches``, including clicks that predate the feed.

    Initial counts are loaded into the state store once, through a second stream. Counter names can collide when
    user IDs contain underscores. Each user is then evaluated on the shared initial count plus only their own clicks.
    """

    name = "counter_blacklist"

    def __init__(
        self,
        store: Store,
        initial_blacklist: DataFrame,
        initial_counters: DataFrame,
        reaches: int = COUNTER_LIMIT,
    ):
        super().__init__(store, initial_blacklist, reaches - 1)
        seed_counters(store, initial_counters)
        store.apply(
            lambda: store.write(
                INITIAL_COUNTS, _parse_initial_counts(initial_counters)
            ),
            writer="opening amounts",
        )

    def changes(self, source: DataFrame) -> DataFrame:
        clicks = parse_valid_clicks(source)
        return union_streams(
            user_totals=self.user_totals(clicks), clicks=clicks.select(*USER_AD_DAY)
        )

    def user_totals(self, clicks: DataFrame) -> DataFrame:
        """Return the running count (``clicks``) and initial count (``opening``) per day, user and ad."""
        records = clicks.select(*USER_AD_DAY, lit(None).cast("bigint").alias("opening"))
        if not self.store.is_empty(INITIAL_COUNTS):
            records = records.unionByName(self.store.stream(INITIAL_COUNTS))
        return records.groupBy(*USER_AD_DAY).agg(
            count_if(col("opening").isNull()).alias("clicks"),
            F.sum("opening").alias("opening"),
        )

    def publish(self, changed: DataFrame) -> None:
        """Update the counts and blacklist from a union containing the ``user_totals`` and ``clicks`` streams."""
        batch_counts = (
            select_stream(changed, "clicks")
            .groupBy(*USER_AD_DAY)
            .agg(count("*").alias("added"))
        )
        totals = select_stream(changed, "user_totals").select(
            *USER_AD_DAY, "clicks", "opening"
        )
        with cached(
            self._admitted(totals.join(batch_counts, list(USER_AD_DAY)))
        ) as allowed_totals:
            combined_totals = allowed_totals.withColumn(
                "clicks", col("clicks") + coalesce("opening", lit(0))
            )
            increments = allowed_totals.withColumn("clicks", col("added"))
            self.side_by_side(
                partial(self.store.write, USER_AD_CLICKS, allowed_totals),
                partial(
                    add_to_counters, self.store, USER_COUNTERS, USER_AD_DAY, increments
                ),
                partial(self._list_offenders, combined_totals),
            )


class AllowedClickCounts(StatefulAdJob):
    """Counts clicks per day, user and ad, blocking users after the 5-second interval in which they exceed the limit.

    Counts are stored per arrival interval, and the blacklist holds each user's last allowed interval.
    The result is therefore the same if an interval spans several batches or is processed out of order.
    """

    name = "admitted_ad_counts"

    def __init__(
        self, store: Store, initial_blacklist: DataFrame, limit: int = DAILY_LIMIT
    ):
        super().__init__(store)
        self.limit = limit
        blocked_users = initial_blacklist.withColumn(
            "last_interval", lit(MIN_INTERVAL_SENTINEL)
        )
        store.apply(
            lambda: store.write(BLOCKED_USERS, blocked_users),
            writer="earlier blocked users",
        )

    def changes(self, source: DataFrame) -> DataFrame:
        clicks = parse_valid_clicks(source).withColumn(
            "interval_no", floor_div(unix_millis("arrived_at"), INTERVAL_MS)
        )
        return union_streams(
            user_totals=count_clicks(clicks, USER_AD_DAY),
            clicks=clicks.select(*INTERVAL_CLICKS.keys),
        )

    def publish(self, changed: DataFrame) -> None:
        """Update the interval counts and record the interval in which each user crossed the limit.

        A batch can only move a crossing to its own first interval or later, so earlier intervals are not read.
        A key's count before an interval is its total minus its clicks from that interval onward.
        """
        batch_counts = self.store.write(
            INTERVAL_CLICKS,
            select_stream(changed, "clicks").withColumn("clicks", lit(1)),
        )
        over_limit = select_stream(changed, "user_totals").where(
            col("clicks") > self.limit
        )
        if over_limit.isEmpty():
            return
        is_before_batch = (
            col("interval_no") < batch_counts.agg(F.min("interval_no")).first()[0]
        )
        recent_counts = self.store.read(INTERVAL_CLICKS, skipping=is_before_batch).join(
            over_limit.select(*USER_AD_DAY, col("clicks").alias("total")),
            list(USER_AD_DAY),
        )
        reverse_cumsum = F.sum("clicks").over(
            Window.partitionBy(*USER_AD_DAY).orderBy(desc("interval_no"))
        )
        limit_crossings = recent_counts.withColumn(
            "before", col("total") - reverse_cumsum
        ).where(
            (col("before") <= self.limit) & (col("before") + col("clicks") > self.limit)
        )
        self.store.write(
            BLOCKED_USERS,
            limit_crossings.withColumnRenamed("interval_no", "last_interval"),
        )

    def result(self) -> DataFrame:
        counts = lookup_join(
            self.store.read(INTERVAL_CLICKS),
            self.store.read(BLOCKED_USERS),
            ["userid"],
            "left",
        )
        allowed_counts = counts.where(
            col("last_interval").isNull() | (col("interval_no") <= col("last_interval"))
        )
        return allowed_counts.groupBy(*USER_AD_DAY).agg(F.sum("clicks").alias("clicks"))


def _parse_initial_counts(counters: DataFrame) -> DataFrame:
    """Explode each user counter into one row per possible parse of its ``<date>_<user>_<ad>`` field name."""
    user_and_ad = substr("hash_field", lit(len("yyyy-MM-dd_") + 1))
    userid = call_function("substring_index", user_and_ad, lit("_"), col("underscores"))
    return (
        counters.where(
            (col("hash_key") == USER_COUNTERS)
            & col("hash_field").rlike(r"\A[-0-9]{10}_")
        )
        .select("*", posexplode(split(user_and_ad, "_")).alias("underscores", "part"))
        .where(col("underscores") > 0)
        .select(
            substring_index("hash_field", "_", 1).alias("click_date"),
            userid.alias("userid"),
            substr(user_and_ad, length(userid) + 2).alias("adid"),
            col("amount").alias("opening"),
        )
    )
