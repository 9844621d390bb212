"""Temporal joins and aggregations that avoid pairing all events of a key.

Each operator buckets by time and pre-aggregates, so the data one task processes for a key is bounded
by the number of clock ticks in a bucket rather than by the key's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import HOUR_SECONDS
from shoptrail.operators.joins import lookup_join


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Match each left row to the latest right row with the same keys in ``[tick - tolerance, tick]``.

    Both sides have the keys and ``tick``; ``right`` also has ``mark``, and the smallest one breaks ties
    within a tick. Returns the keys, ``tick``, the left row count at that tick as ``probes``, and the
    matched ``mark`` (null if there is none). For a forward as-of join, negate the ticks.
    """
    tick = col("tick")
    bucket = floor_div(tick, tolerance)
    # Replicate each right row to the first tick of the next bucket, where the replicas aggregate into one row.
    right_ticks = right.select(
        *keys,
        explode(array(tick, (bucket + 1) * tolerance)).alias("at"),
        struct((-tick).alias("age"), "mark").alias("candidate"),
    )
    left_ticks = left.select(*keys, tick.alias("at"), lit(1).alias("probe"))
    ticks = (
        right_ticks.unionByName(left_ticks, allowMissingColumns=True)
        .groupBy(*keys, col("at").alias("tick"))
        .agg(count("probe").alias("probes"), F.min("candidate").alias("candidate"))
    )
    running_window = (
        Window.partitionBy(*keys, bucket)
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = ticks.withColumn("best", F.min("candidate").over(running_window)).where(
        col("probes") > 0
    )
    within_tolerance = tick + col("best.age") <= tolerance
    return matched.select(
        *keys, "tick", "probes", when(within_tolerance, col("best.mark")).alias("mark")
    )


def build_event_spans(
    events: DataFrame, keys: Sequence[str], tick: Column, width: int
) -> DataFrame:
    """Convert each event to a span (``first_tick``, ``last_tick``), with its time bucket in ``slot``.

    :func:`flag_followed_by_event` needs only the minimum and maximum tick per key and bucket, so spans
    can be pre-aggregated to those.
    """
    return events.select(
        floor_div(tick, width).alias("slot"),
        *keys,
        tick.alias("first_tick"),
        tick.alias("last_tick"),
    )


def flag_followed_by_event(
    df: DataFrame, spans: DataFrame, keys: Sequence[str], tick: Column, width: int
) -> DataFrame:
    """Add a ``followed`` flag that is true if the key has an event in ``[tick, tick + width]``.

    That range covers the end of the row's own time bucket and the start of the next, so it is enough to
    check the last event of the current bucket and the first event of the next.
    """
    is_current_bucket = col("back") == 0
    bucket_bounds = (
        spans.withColumn("back", explode(array(lit(0), lit(1))))
        .groupBy((col("slot") - col("back")).alias("slot"), *keys)
        .agg(
            F.max(when(is_current_bucket, col("last_tick"))).alias("own_last"),
            F.min(when(~is_current_bucket, col("first_tick"))).alias("next_first"),
        )
    )
    joined = lookup_join(
        df.withColumn("slot", floor_div(tick, width)),
        bucket_bounds,
        ["slot", *keys],
        "left",
    )
    is_followed = (col("own_last") >= tick) | (col("next_first") <= tick + width)
    return joined.select(
        *df.columns, coalesce(is_followed, lit(False)).alias("followed")
    )


def compute_rolling_counts(
    events: DataFrame, keys: Sequence[str], tick_col: str, width: int
) -> DataFrame:
    """Count ``events`` per key and distinct tick, with the rolling count for ``(tick - width, tick]`` in ``trailing``."""
    bucket_width = 10 * width
    current_bucket = floor_div(col(tick_col), bucket_width)
    buckets = array_distinct(
        array(current_bucket, floor_div(col(tick_col) + width, bucket_width))
    )
    ticks = (
        events.groupBy(*keys, tick_col)
        .agg(count("*").alias("events"))
        .withColumn("bucket", explode(buckets))
    )
    # Subtract two cumulative sums: each takes one pass, whereas a sliding frame is recomputed for every row.
    window = Window.partitionBy(*keys, "bucket").orderBy(tick_col)
    running_count = F.sum("events").over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.sum("events").over(
        window.rangeBetween(Window.unboundedPreceding, -width)
    )
    rolling_counts = ticks.withColumn(
        "trailing", running_count - coalesce(expired_count, lit(0))
    )
    return rolling_counts.where(col("bucket") == current_bucket).drop("bucket")


def sessionize_spans(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Group spans (``first_tick``, ``last_tick``) at most ``max_gap`` apart into sessions, identified by ``run_start``.

    Events in the same bucket of width ``max_gap`` always share a session, so callers first aggregate them
    to one span per bucket. This bounds the spans per key by the number of time buckets.
    """
    window = Window.partitionBy(*keys).orderBy("first_tick", "last_tick")
    previous_end = F.max("last_tick").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(col("first_tick") - previous_end > max_gap, lit(True))
    flagged = spans.withColumn("run_start", when(is_session_start, col("first_tick")))
    return flagged.withColumn(
        "run_start",
        F.max("run_start").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def count_completed_steps(
    events: DataFrame, keys: Sequence[str], num_steps: int
) -> DataFrame:
    """Count how many of the funnel steps 1 to ``num_steps`` each key completes in order, at non-decreasing times.

    ``events`` has the keys, ``second`` and ``step``. Each key's events are reduced to one transition table
    per hour, mapping the steps completed at the start of the hour to those completed at its end. Applying
    the tables in chronological order gives ``completed``.
    """
    base = num_steps + 1
    encoded_event = (pmod("second", lit(HOUR_SECONDS)) * base + col("step")).cast("int")
    hourly_events = events.groupBy(
        *keys, floor_div(col("second"), HOUR_SECONDS).alias("hour")
    ).agg(sort_array(collect_set(encoded_event)).alias("codes"))

    def advance(state: Column, event: Column) -> Column:
        return when(event % base == state + 1, state + 1).otherwise(state)

    table = transform(
        sequence(lit(0), lit(num_steps)),
        lambda state: aggregate("codes", state, advance),
    )
    hourly_tables = sort_array(collect_list(struct("hour", "table")))
    completed = aggregate(
        hourly_tables, lit(0), lambda state, hour: get(hour["table"], state)
    )
    return (
        hourly_events.withColumn("table", table)
        .groupBy(*keys)
        .agg(completed.alias("completed"))
    )
