"""Click counts over one-minute sliding windows, by arrival time and by event time."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from shoptrail.functions.times import MINUTE_MS, format_timestamp
from shoptrail.plans.ad_records import is_late_arrival
from shoptrail.plans.ads import (
    BUCKET_SECONDS,
    count_clicks_by_arrival,
    count_clicks_by_bucket,
    explode_minute_windows,
    build_trend_report,
    window_ends,
)
from shoptrail.sinks.store import Store, Table
from shoptrail.streaming.job import AdJob

log = logging.getLogger(__name__)

ARRIVAL_COUNTS = Table(
    "arrival_counts",
    "slot bigint, bucket bigint, clicks bigint",
    ("slot", "bucket"),
    {"clicks": "sum"},
    period="slot",
)
CLICK_TREND = Table(
    "click_trend",
    "window_end string, bucket string, clicks bigint, recency int",
    ("window_end", "bucket"),
)
AREA_WINDOWS = Table(
    "area_window_clicks",
    "window_end bigint, area string, clicks bigint",
    keys=("window_end", "area"),
    combine={"clicks": "sum"},
    period="window_end",
)
LATE_CLICK_COUNTS = Table(
    "late_click_counts",
    "click_date string, late_clicks bigint",
    ("click_date",),
    {"late_clicks": "sum"},
)


class ClickTrendJob(AdJob):
    """Count clicks per ten-second event-time bucket in one-minute arrival windows that slide every ten seconds.

    ``emit`` is called with the windows updated by each batch, ordered by window and then bucket, newest first.
    """

    name = "click_trend"

    def __init__(self, store: Store, emit: Callable[[DataFrame], object] | None = None):
        super().__init__(store)
        self.emit = emit

    def add_clicks(self, clicks: DataFrame) -> None:
        had_history = not self.store.is_empty(ARRIVAL_COUNTS)
        windowed = explode_minute_windows(
            self.store.write(ARRIVAL_COUNTS, count_clicks_by_arrival(clicks))
        )
        if had_history:
            updated_windows = windowed.select("window_end").distinct()
            slots = updated_windows.select(
                explode(window_ends(col("window_end") - 60 - BUCKET_SECONDS)).alias(
                    "slot"
                )
            )
            stored_counts = self.store.read(ARRIVAL_COUNTS, matching=slots.distinct())
            windowed = explode_minute_windows(stored_counts).join(
                updated_windows, "window_end", "left_semi"
            )
        report = self.store.write(CLICK_TREND, build_trend_report(windowed))
        if self.emit:
            self.emit(report.orderBy(desc("window_end"), "recency"))

    def result(self) -> DataFrame:
        return self.store.read(CLICK_TREND)


class EventTimeTrendJob(AdJob):
    """Count clicks per area in one-minute sliding event-time windows, dropping clicks over a minute late."""

    name = "event_time_trend"

    def add_clicks(self, clicks: DataFrame) -> None:
        is_late = is_late_arrival(MINUTE_MS)
        windowed = explode_minute_windows(
            count_clicks_by_bucket(clicks.where(~is_late), col("ts_ms"), "area")
        )
        self.side_by_side(
            lambda: self.store.write(AREA_WINDOWS, windowed),
            lambda: self._count_late(clicks.where(is_late)),
        )

    def result(self) -> DataFrame:
        return self.store.read(AREA_WINDOWS).withColumn(
            "window_end", format_timestamp(col("window_end"))
        )

    def late_clicks(self) -> DataFrame:
        """Return the daily counts of clicks dropped for arriving late."""
        return self.store.read(LATE_CLICK_COUNTS)

    def _count_late(self, late_clicks: DataFrame) -> None:
        counts = self.store.write(
            LATE_CLICK_COUNTS, late_clicks.withColumn("late_clicks", lit(1))
        )
        log.info(
            "dropped %d late clicks", counts.agg(F.sum("late_clicks")).first()[0] or 0
        )
