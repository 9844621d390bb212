"""Streaming anomaly detection on hourly click counts per area and ad."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_millis

from shoptrail.functions.times import HOUR_MS, MINUTE_MS, format_hour
from shoptrail.models.rhythm import forecast_for_alerts, hourly_counts, detect_anomalies
from shoptrail.sinks.store import Table
from shoptrail.streaming.job import AdJob

log = logging.getLogger(__name__)

# An hour is first evaluated once a click arrives this long after it ends. Also the allowed forward clock skew.
GRACE_MS = 10 * MINUTE_MS

SERIES_KEYS = ("area", "adid")

HOURLY_CLICKS = Table(
    "hourly_ad_clicks",
    "hour bigint, area string, adid string, clicks bigint",
    keys=("hour", *SERIES_KEYS),
    combine={"clicks": "sum"},
    period="hour",
)
EXPECTED_CLICKS = Table(
    "expected_ad_clicks",
    "hour bigint, area string, adid string, expected double",
    ("hour", *SERIES_KEYS),
    period="hour",
)
POSTDATED_CLICKS = Table(
    "postdated_clicks",
    "partition_id bigint, record_offset bigint, arrived_at timestamp, ts_ms bigint",
)
FEED_CLOCK = Table(
    "feed_clock",
    "feed string, first_ms bigint, last_ms bigint",
    ("feed",),
    {"first_ms": "min", "last_ms": "max"},
)
ALERTS = Table(
    "trend_alerts",
    "click_hour string, area string, adid string, kind string, clicks bigint, expected double, deviations double",
    keys=("click_hour",),
    period="click_hour",
)


class TrendAnomalies(AdJob):
    """Alerts when hourly clicks for an area and ad are far above or below the forecast from previous days.

    Most batches only increment the hourly counts. The batch that closes an hour forecasts and evaluates it,
    including ads with no clicks. Late clicks count toward their event-time hour, which is re-evaluated against
    the stored forecast, so a drop alert caused by delayed data is retracted. Future-dated clicks are quarantined.
    """

    name = "trend_anomalies"

    def add_clicks(self, clicks: DataFrame) -> None:
        arrival_ms = unix_millis("arrived_at")
        prior_bounds = (
            self.store.read(FEED_CLOCK).first()
            if not self.store.is_empty(FEED_CLOCK)
            else None
        )
        arrival_times = clicks.select(
            lit("ads").alias("feed"),
            arrival_ms.alias("first_ms"),
            arrival_ms.alias("last_ms"),
        )
        batch_bounds = self.store.write(FEED_CLOCK, arrival_times).first()
        if batch_bounds is None:
            return
        prior_bounds = prior_bounds or batch_bounds
        first_hour = min(batch_bounds.first_ms, prior_bounds.first_ms) // HOUR_MS

        is_postdated = col("ts_ms") > arrival_ms + GRACE_MS
        self.store.write(POSTDATED_CLICKS, clicks.where(is_postdated))
        batch_counts = self.store.write(
            HOURLY_CLICKS, hourly_counts(clicks.where(~is_postdated), SERIES_KEYS)
        )

        # For an out-of-order batch, recompute the forecasts from its earliest open hour onward.
        due_hours = range(
            _get_earliest_open_hour(min(batch_bounds.first_ms, prior_bounds.last_ms)),
            _get_earliest_open_hour(max(batch_bounds.last_ms, prior_bounds.last_ms)),
        )
        if due_hours:
            history = self.store.read(HOURLY_CLICKS)
            self.store.write(
                EXPECTED_CLICKS,
                forecast_for_alerts(
                    history, SERIES_KEYS, ["area"], first_hour, due_hours
                ),
            )
        late_hours = (
            batch_counts.where(col("hour").between(first_hour, due_hours.start - 1))
            .select("hour")
            .distinct()
        )
        if due_hours or not late_hours.isEmpty():
            self._judge(
                late_hours.union(
                    self.store.spark.range(due_hours.start, due_hours.stop)
                ),
                first_hour,
            )

    def result(self) -> DataFrame:
        return self.store.read(ALERTS)

    def _judge(self, hours: DataFrame, first_hour: int) -> None:
        observed, expected = (
            self.store.read(table, matching=hours)
            for table in (HOURLY_CLICKS, EXPECTED_CLICKS)
        )
        click_hour = format_hour(col("hour")).alias("click_hour")
        alerts = detect_anomalies(observed, expected, SERIES_KEYS, first_hour).select(
            "*", click_hour
        )
        if alert_count := self.store.write(
            ALERTS, alerts, clear=hours.select(click_hour)
        ).count():
            log.warning("%d click trend alerts in the hours just judged", alert_count)


def _get_earliest_open_hour(arrival_ms: int) -> int:
    """Return the earliest hour that is still open at ``arrival_ms``, allowing for the grace period."""
    return (arrival_ms - GRACE_MS) // HOUR_MS
