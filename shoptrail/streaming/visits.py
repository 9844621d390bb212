"""Streaming reports on the visit log. Events may arrive out of order, and late data is never dropped."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import HOUR_SECONDS
from shoptrail.plans.categories import daily_category_counts, popularity_order
from shoptrail.plans.visits import get_timed_actions
from shoptrail.sinks.store import Table
from shoptrail.streaming.job import StatefulJob, update_top_n
from shoptrail.streaming.state import folded, factorize_strings, shard, with_keyed_state

SHARDS_PER_HOUR = 16
CROSS_HOUR_SHARDS = 1_024

# Scope value for the state that links a session across hours. Every other scope value is an hour index.
_CROSS_HOUR_SENTINEL = -(2**62)

DAILY_TOP_CATEGORIES = Table(
    "daily_top_categories",
    "action_date string, ranking int, category_id string, click_count bigint, order_count bigint, pay_count bigint",
    keys=("action_date",),
    period="action_date",
)
DWELL_HISTOGRAM = Table(
    "dwell_histogram",
    "page_id bigint, dwell_ms bigint, dwells bigint",
    keys=("page_id", "dwell_ms"),
    combine={"dwells": "sum"},
    vanishes_at_zero="dwells",
)
PAGE_DWELL_TOTALS = Table(
    "page_dwell_totals",
    "page_id bigint, dwells bigint, total_dwell_ms bigint",
    keys=("page_id",),
    combine={"dwells": "sum", "total_dwell_ms": "sum"},
)


class DailyTopCategoriesJob(StatefulJob):
    """Track the top ten categories per day. Spark keeps the running counts; each batch re-ranks the affected days."""

    name = "daily_top_categories"

    def transform(self, source: DataFrame) -> DataFrame:
        return daily_category_counts(source)

    def update(self, batch: DataFrame) -> None:
        update_top_n(
            self.store,
            DAILY_TOP_CATEGORIES,
            batch,
            "category_id",
            popularity_order(),
            10,
        )

    def result(self) -> DataFrame:
        return self.store.read(DAILY_TOP_CATEGORIES)


class PageDwellJob(StatefulJob):
    """Track the count, sum and maximum of dwell times per page.

    An out-of-order event between two existing events splits their dwell interval in two, so each batch emits deltas:
    the dwell counts after adding its events minus those before. Spark's state holds each session's events per hour
    and, separately, the first and last event of each hour. Both are sharded by session, and a batch never loads a
    long session in full. A histogram is stored alongside the totals because a maximum alone cannot handle retractions.
    """

    name = "page_dwell"

    def transform(self, source: DataFrame) -> DataFrame:
        hour = floor_div(col("second"), HOUR_SECONDS)
        cross_hour_scope = lit(_CROSS_HOUR_SENTINEL)
        hourly_key = struct(hour.alias("scope"), shard("session_id", SHARDS_PER_HOUR))
        cross_hour_key = struct(
            cross_hour_scope.alias("scope"), shard("session_id", CROSS_HOUR_SHARDS)
        )
        events = get_timed_actions(source, "session_id", "page_id").select(
            inline(array(hourly_key, cross_hour_key)),
            "session_id",
            "second",
            "page_id",
            lit(1).cast("bigint").alias("rows"),
        )
        return with_keyed_state(
            events,
            ["scope", "shard"],
            _build_session_paths,
            _update_dwell_state,
            DWELL_HISTOGRAM.columns,
        )

    def update(self, batch: DataFrame) -> None:
        totals = batch.withColumn("total_dwell_ms", col("dwells") * col("dwell_ms"))
        self.side_by_side(
            lambda: self.store.write(DWELL_HISTOGRAM, batch),
            lambda: self.store.write(PAGE_DWELL_TOTALS, totals),
        )

    def result(self) -> DataFrame:
        max_dwell = (
            self.store.read(DWELL_HISTOGRAM)
            .groupBy("page_id")
            .agg(F.max("dwell_ms").alias("max_dwell_ms"))
        )
        return self.store.read(PAGE_DWELL_TOTALS).join(max_dwell, "page_id")


def _build_session_paths(events: pa.Table) -> pa.Table:
    """Sort and deduplicate events by scope, session, second and page, summing their row counts.

    The cross-hour scope keeps only each session's first and last event per hour.
    """
    scope, second, page, row_counts = (
        events[name].to_numpy() for name in ("scope", "second", "page_id", "rows")
    )
    session = factorize_strings(events["session_id"])
    sort_idx = np.lexsort((page, second, session, scope))
    group_starts = np.flatnonzero(
        _differs_from_previous(sort_idx, scope, session, second, page)
    )
    unique_idx = sort_idx[group_starts]
    row_counts = np.add.reduceat(row_counts[sort_idx], group_starts)
    is_first_in_hour = _differs_from_previous(
        unique_idx, scope, session, second // HOUR_SECONDS
    )
    keep_mask = (
        (scope[unique_idx] != _CROSS_HOUR_SENTINEL)
        | is_first_in_hour
        | np.roll(is_first_in_hour, -1)
    )
    return (
        events.drop_columns("rows")
        .take(unique_idx[keep_mask])
        .append_column("rows", pa.array(row_counts[keep_mask]))
    )


def _differs_from_previous(sort_idx: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    differs = np.ones(len(sort_idx), bool)
    differs[1:] = np.any(
        [column[sort_idx[1:]] != column[sort_idx[:-1]] for column in columns], axis=0
    )
    return differs


def _update_dwell_state(
    previous_paths: pa.Table | None, new_events: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Merge new events into one scope's session paths. Return the paths and the nonzero dwell histogram deltas."""
    paths = _build_session_paths(
        new_events
        if previous_paths is None
        else pa.concat_tables([previous_paths, new_events])
    )
    deltas = (
        [_compute_dwell_deltas(paths, 1)]
        if previous_paths is None
        else [
            _compute_dwell_deltas(paths, 1),
            _compute_dwell_deltas(previous_paths, -1),
        ]
    )
    net_deltas = folded(pa.concat_tables(deltas), DWELL_HISTOGRAM.combine)
    return paths, net_deltas.filter(net_deltas["dwells"].to_numpy() != 0)


def _compute_dwell_deltas(paths: pa.Table, sign: int) -> pa.Table:
    """Compute the dwell times that belong to the scope of ``paths``, with their counts multiplied by ``sign``."""
    scope, second, page, row_counts = (
        paths[name].to_numpy() for name in ("scope", "second", "page_id", "rows")
    )
    is_hourly_scope = scope[0] != _CROSS_HOUR_SENTINEL
    is_same_session = np.diff(factorize_strings(paths["session_id"])) == 0
    transition_idx = np.flatnonzero(
        is_same_session & (is_hourly_scope | (np.diff(second // HOUR_SECONDS) != 0))
    )
    # Each duplicate event adds a zero-length dwell and does not affect the other dwell times.
    duplicate_idx = np.flatnonzero(is_hourly_scope & (row_counts > 1))
    return pa.table(
        {
            "page_id": np.append(page[transition_idx], page[duplicate_idx]),
            "dwell_ms": np.append(
                np.diff(second)[transition_idx] * 1000, np.zeros_like(duplicate_idx)
            ),
            "dwells": np.append(
                np.ones_like(transition_idx), row_counts[duplicate_idx] - 1
            )
            * sign,
        }
    )
