"""Track click-to-order conversions by joining the ad-click stream with the visit stream."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import HOUR_SECONDS
from shoptrail.plans.ad_records import parse_valid_clicks
from shoptrail.plans.ads import extract_orders
from shoptrail.sinks.store import Table
from shoptrail.streaming.job import StatefulAdJob
from shoptrail.streaming.state import folded, factorize_strings, shard, with_keyed_state

CONVERSION_SECONDS = 1800

# User state is partitioned into time slots of this length, so a batch loads only the slots it affects.
SLOT_SECONDS = 4 * HOUR_SECONDS
SHARDS_PER_SLOT = 64

AD_CONVERSIONS = Table(
    "ad_conversions",
    "adid string, clicks bigint, converted_clicks bigint",
    keys=("adid",),
    combine={"clicks": "sum", "converted_clicks": "sum"},
)


class AdOrderJoin(StatefulAdJob):
    """Counts clicks and conversions per ad. A click converts if the same user orders within the next 30 minutes.

    The source is :meth:`both_feeds`. Neither stream blocks on the other and late rows are never dropped. The
    state store holds each user's order timestamps in seconds and their unconverted clicks, counted per
    conversion window. Click-order pairs are never materialized.
    """

    name = "ad_order_join"

    @staticmethod
    def both_feeds(ad_feed: DataFrame, visits: DataFrame) -> DataFrame:
        """Union ad records and orders into one stream so that they share a checkpoint."""
        return ad_feed.unionByName(
            extract_orders(visits).withColumnRenamed("userid", "buyer"),
            allowMissingColumns=True,
        )

    def rejected(self, source: DataFrame) -> DataFrame:
        return super().rejected(source.where(col("buyer").isNull()))

    def changes(self, source: DataFrame) -> DataFrame:
        window_start = floor_div(col("ts_ms") + 999, 1000)
        window_end = floor_div(col("ts_ms"), 1000) + CONVERSION_SECONDS
        clicks = parse_valid_clicks(source).select(
            "userid", _time_slot(window_start), "adid", window_start, window_end
        )
        order_ts = col("second")
        candidate_slots = explode(
            sequence(_time_slot(order_ts - CONVERSION_SECONDS), _time_slot(order_ts))
        )
        orders = source.where(col("buyer").isNotNull()).select(
            "buyer", candidate_slots, lit(None), order_ts, order_ts
        )
        events = clicks.union(orders).toDF("userid", "slot", "adid", "first", "last")
        sharded = events.select(
            "*", shard("userid", SHARDS_PER_SLOT), lit(1).cast("bigint").alias("events")
        )
        return with_keyed_state(
            sharded,
            ["slot", "shard"],
            _count_events,
            _match_orders,
            AD_CONVERSIONS.columns,
        )

    def publish(self, changed: DataFrame) -> None:
        self.store.write(AD_CONVERSIONS, changed)

    def result(self) -> DataFrame:
        return self.store.read(AD_CONVERSIONS)


def _time_slot(epoch_seconds: Column) -> Column:
    return floor_div(epoch_seconds, SLOT_SECONDS)


def _count_events(events: pa.Table) -> pa.Table:
    return folded(events, {"events": "sum"})


def _match_orders(
    state: pa.Table | None, new_events: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Return the updated state and the click and conversion deltas per ad. Events with a null ``adid`` are orders."""
    events = new_events if state is None else pa.concat_tables([new_events, state])
    is_click = events["adid"].is_valid().to_numpy()
    is_new_click = is_click & (np.arange(len(events)) < len(new_events))
    is_converted = is_click & _has_order_in_window(events, is_click)
    counts = events["events"].to_numpy()
    deltas = pa.table(
        {
            "adid": events["adid"],
            "clicks": counts * is_new_click,
            "converted_clicks": counts * is_converted,
        }
    )
    return _count_events(events.filter(~is_converted)), folded(
        deltas.filter(is_new_click | is_converted), AD_CONVERSIONS.combine
    )


def _has_order_in_window(events: pa.Table, is_click: np.ndarray) -> np.ndarray:
    """Return a mask of events whose user has an order between ``first`` and ``last``, inclusive."""
    user_codes = factorize_strings(events["userid"])
    starts = events["first"].to_numpy()
    ends = events["last"].to_numpy()
    sorted_idx = np.lexsort((~is_click, starts, user_codes))
    is_order = ~is_click[sorted_idx]
    order_idx = sorted_idx[is_order]
    prior_order_counts = np.cumsum(is_order) - is_order
    has_next_order = prior_order_counts < len(order_idx)
    event_idx = sorted_idx[has_next_order]
    next_order_idx = order_idx[prior_order_counts[has_next_order]]
    has_match = np.zeros(len(events), bool)
    has_match[event_idx] = (user_codes[next_order_idx] == user_codes[event_idx]) & (
        starts[next_order_idx] <= ends[event_idx]
    )
    return has_match
