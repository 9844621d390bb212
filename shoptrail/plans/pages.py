"""Page transition, funnel and dwell time reports."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    col,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
)

from shoptrail.functions.times import format_timestamp
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordered import lead
from shoptrail.operators.patterns import (
    build_condensed_sequences,
    mine_frequent_subsequences,
    collect_ordered_items,
)
from shoptrail.operators.ranking import top_n_overall
from shoptrail.operators.temporal import count_completed_steps
from shoptrail.plans.visits import (
    dwell_ms,
    compute_dwell_times,
    number_session_steps,
    get_page_transitions,
    filter_page_views,
    build_session_paths,
    get_timed_actions,
    build_timed_paths,
)
from shoptrail.scratch import materialize, materialize_with_metric

DWELL_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Visitor counts are exact up to 2**13, with about 1% relative error above that.
VISITOR_SKETCH_BITS = 13

# Sessions with more rows than this are condensed before sequence mining.
MAX_SHORT_SESSION_LENGTH = 1_000


def flow_label(from_page: Column | str, to_page: Column | str) -> Column:
    return concat_ws("-", from_page, to_page)


def count_page_visits(visits: DataFrame, page_ids: Sequence[int]) -> DataFrame:
    """Count ``page_visits`` for the given pages, including rows with no session or timestamp."""
    return (
        visits.where(col("page_id").isin(*page_ids))
        .groupBy("page_id")
        .agg(F.count("*").alias("page_visits"))
    )


def flow_conversion(visits: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Compute each page pair's conversion rate: direct transitions divided by visits to the first page.

    Transitions are derived before filtering pages, so a path through an intermediate page does not count.
    """
    from_pages = [from_page for from_page, _ in pairs]
    label = flow_label("page_id", "next_page_id")
    is_requested_pair = col("page_id").isin(from_pages) & label.isin(
        [f"{a}-{b}" for a, b in pairs]
    )
    counts = (
        get_page_transitions(visits)
        .where(is_requested_pair)
        .groupBy("page_id", label.alias("page_flow"))
        .agg(F.count("*").alias("transitions"))
    )
    return counts.join(
        broadcast(count_page_visits(visits, from_pages)), "page_id"
    ).select(
        "page_flow",
        "transitions",
        "page_visits",
        (col("transitions") / col("page_visits")).alias("rate"),
    )


def count_transitions(visits: DataFrame) -> DataFrame:
    """Count transitions and sessions per page pair, with the pair's share of the source page's outgoing transitions."""
    counts = materialize(
        get_page_transitions(visits)
        .where(col("next_page_id").isNotNull())
        .groupBy(
            col("page_id").alias("from_page"), col("next_page_id").alias("to_page")
        )
        .agg(
            F.count("*").alias("transitions"),
            count_distinct("session_id").alias("sessions"),
        )
    )
    outgoing_totals = counts.groupBy("from_page").agg(
        F.sum("transitions").alias("leaving")
    )
    share = col("transitions") / col("leaving")
    return lookup_join(counts, outgoing_totals, ["from_page"]).select(
        *counts.columns, share.alias("share")
    )


def compute_action_dwell_times(visits: DataFrame) -> DataFrame:
    """Return each timestamped page view with its session step number, next page and dwell time."""
    return number_session_steps(visits).rows.select(
        "session_id",
        "step_no",
        "page_id",
        format_timestamp(col("second")).alias("action_time"),
        "next_page_id",
        dwell_ms().alias("dwell_ms"),
    )


def compute_dwell_totals(visits: DataFrame) -> DataFrame:
    """Aggregate timestamped ``views``, ``dwells`` and total dwell time (``total_ms``) per page.

    A session's last view has no dwell time, so it only counts towards ``views``.
    """
    steps = build_timed_paths(visits).measure(next_second=lead("second")).rows
    return steps.groupBy("page_id").agg(
        F.count("*").alias("views"),
        F.count("next_second").alias("dwells"),
        F.sum(dwell_ms()).alias("total_ms"),
    )


def compute_average_dwell(totals: DataFrame) -> DataFrame:
    """Compute mean dwell time per page from :func:`compute_dwell_totals`, truncated to whole milliseconds."""
    average = expr("total_ms div dwells").alias("avg_dwell_ms")
    return totals.where(col("dwells") > 0).select("page_id", "dwells", average)


def estimate_dwell_quantiles(visits: DataFrame) -> DataFrame:
    """Estimate median and tail dwell times per page using a mergeable quantile sketch."""
    estimates = percentile_approx(
        "dwell_ms", list(DWELL_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [estimates[i].alias(name) for i, name in enumerate(DWELL_QUANTILES)]
    return (
        compute_dwell_times(build_timed_paths(visits))
        .groupBy("page_id")
        .agg(F.count("*").alias("dwells"), *quantiles)
    )


def count_entries_and_exits(visits: DataFrame) -> DataFrame:
    """Count visits, entries, exits and bounces (single-view sessions) per page, and compute the exit rate."""
    views = filter_page_views(visits)
    sort_key = struct("action_time", "page_id")
    sessions = views.groupBy("session_id").agg(
        F.min(sort_key)["page_id"].alias("entry"),
        F.max(sort_key)["page_id"].alias("exit"),
        F.count("*").alias("length"),
    )
    entry_role = when(col("length") == 1, "bounce").otherwise("entry")
    entry_event = struct(col("entry").alias("page_id"), entry_role.alias("role"))
    exit_event = struct(col("exit").alias("page_id"), lit("exit").alias("role"))
    boundary_events = sessions.select(inline(array(entry_event, exit_event)))
    events = boundary_events.unionByName(
        views.select("page_id", lit("view").alias("role"))
    )
    role = col("role")
    return (
        events.groupBy("page_id")
        .agg(
            count_if(role == "view").alias("visits"),
            count_if(role.isin("entry", "bounce")).alias("entries"),
            count_if(role == "exit").alias("exits"),
            count_if(role == "bounce").alias("bounces"),
        )
        .withColumn("exit_rate", col("exits") / col("visits"))
    )


def rank_top_paths(visits: DataFrame, count: int = 100) -> DataFrame:
    """Return the most frequent three-page paths, collapsing consecutive actions on the same page."""
    transitions = (
        build_session_paths(filter_page_views(visits))
        .measure(page_2=lead("page_id"))
        .where(col("page_2") != col("page_id"))
        .measure(page_3=lead("page_2"))
    )
    page_cols = ["page_1", "page_2", "page_3"]
    paths = (
        transitions.rows.where(col("page_3").isNotNull())
        .withColumnRenamed("page_id", "page_1")
        .groupBy(*page_cols)
        .agg(
            F.count("*").alias("occurrences"),
            count_distinct("session_id").alias("sessions"),
        )
    )
    return top_n_overall(paths, [desc("occurrences"), *page_cols], count).select(
        "ranking", *paths.columns
    )


def compute_ordered_funnel(visits: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Count the sessions that reach each step of ``flow`` in order, allowing other pages between steps."""
    steps = range(1, len(flow) + 1)
    matches = [
        when(col("page_id") == page, step).otherwise(0)
        for step, page in zip(steps, flow)
    ]
    matching_steps = array_remove(array(*matches), 0)
    events = get_timed_actions(
        visits.where(col("page_id").isin(*flow)), "session_id"
    ).select("session_id", "second", explode(matching_steps).alias("step"))
    step_counts = [count_if(col("completed") >= step) for step in steps]
    rates = [lit(None).cast("double"), *map(try_divide, step_counts[1:], step_counts)]
    rows = [
        struct(
            lit(step).alias("step_no"),
            lit(page).cast("bigint").alias("page_id"),
            sessions.alias("sessions"),
            rate.alias("rate"),
        )
        for step, page, sessions, rate in zip(steps, flow, step_counts, rates)
    ]
    progress = count_completed_steps(events, ["session_id"], len(flow))
    return progress.agg(array(*rows).alias("funnel")).select(inline("funnel"))


def mine_frequent_sequences(
    visits: DataFrame,
    max_length: int = 4,
    support_divisor: int = 100,
    min_count: int = 10,
) -> DataFrame:
    """Mine frequent sequences of two or more pages.

    A sequence must appear in at least ``1 / support_divisor`` of sessions and at least ``min_count`` sessions.
    """
    views = filter_page_views(visits)
    session_page_counts = materialize(views.groupBy("session_id", "page_id").count())
    session_lengths, session_count = materialize_with_metric(
        session_page_counts.groupBy("session_id").agg(F.sum("count").alias("length")),
        F.count("*"),
    )
    min_sessions = max(min_count, math.ceil(session_count / support_divisor))
    frequent_pages = materialize(
        session_page_counts.groupBy("page_id")
        .count()
        .where(col("count") >= min_sessions)
    )
    long_sessions, long_session_count = materialize_with_metric(
        session_lengths.where(col("length") > MAX_SHORT_SESSION_LENGTH), F.count("*")
    )

    frequent_page_views = lookup_join(views, frequent_pages, ["page_id"], "left_semi")
    short_session_views = lookup_join(
        frequent_page_views, long_sessions, ["session_id"], "left_anti"
    )
    sequences = short_session_views.groupBy("session_id").agg(
        collect_ordered_items(["action_time", "page_id"], "page_id")
    )
    if long_session_count:
        long_paths = build_session_paths(
            lookup_join(frequent_page_views, long_sessions, ["session_id"], "left_semi")
        )
        sequences = sequences.unionByName(
            build_condensed_sequences(long_paths, "page_id", max_length)
        )
    patterns = mine_frequent_subsequences(sequences, min_sessions, max_length)
    return patterns.where(size("pattern") >= 2).select(
        array_join(col("pattern").cast("array<string>"), "-").alias("pages"),
        size("pattern").alias("page_count"),
        col("support").alias("sessions"),
    )


def estimate_daily_visitors(visits: DataFrame) -> DataFrame:
    """Compute exact visit counts and approximate distinct users per day and page."""
    visitors = theta_sketch_estimate(theta_sketch_agg("user_id", VISITOR_SKETCH_BITS))
    actions = get_timed_actions(visits, "user_id", "page_id")
    return actions.groupBy("action_date", "page_id").agg(
        F.count("*").alias("visits"), visitors.alias("visitors")
    )
