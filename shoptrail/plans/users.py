"""User-level reports: activity, retention, sessionization, category interests and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from shoptrail.functions.actions import is_click
from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import DAY_MS, DAY_SECONDS, format_date, format_timestamp
from shoptrail.operators.graph import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.temporal import sessionize_spans
from shoptrail.plans.visits import get_timed_actions
from shoptrail.scratch import materialize

VALID_AGE_RANGE = (1, 119)


def _get_active_days(visits: DataFrame) -> DataFrame:
    """Return one row per user and active day, which bounds per-user window partitions by the number of days."""
    day = floor_div(col("second"), DAY_SECONDS)
    return (
        get_timed_actions(visits, "user_id")
        .select("user_id", day.alias("day"))
        .distinct()
    )


def count_daily_active_users(visits: DataFrame) -> DataFrame:
    """Return exact daily counts of active users, new users and rolling seven-day active users.

    Each active day counts a user for up to seven days, stopping before their next active day. These ranges
    never overlap, so the seven-day metric is a plain sum and needs no distinct count.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = least(lead("day").over(user_window) - col("day"), lit(7))
    coverage_counts = (
        _get_active_days(visits)
        .select(
            "day",
            lag("day").over(user_window).isNull().alias("is_new"),
            days_covered.alias("days_covered"),
        )
        .groupBy("day", "is_new", "days_covered")
        .count()
        .withColumn("ahead", explode(sequence(lit(0), col("days_covered") - 1)))
    )
    is_active_day = col("ahead") == 0
    user_count = col("count")
    return (
        coverage_counts.groupBy(
            format_date((col("day") + col("ahead")) * DAY_MS).alias("action_date")
        )
        .agg(
            F.sum(when(is_active_day, user_count)).alias("active_users"),
            F.sum(when(is_active_day & col("is_new"), user_count).otherwise(0)).alias(
                "new_users"
            ),
            F.sum(user_count).alias("active_7d"),
        )
        .where(col("active_users").isNotNull())
    )


def compute_retention_cohorts(visits: DataFrame) -> DataFrame:
    """Compute day-N active users and retention rates, with cohorts defined by each user's first active day."""
    active_days = _get_active_days(visits).withColumn(
        "cohort", F.min("day").over(Window.partitionBy("user_id"))
    )
    cohort_counts = active_days.groupBy(
        format_date(col("cohort") * DAY_MS).alias("cohort_date"),
        (col("day") - col("cohort")).cast("int").alias("days_after"),
    ).agg(count("*").alias("users"))
    cohort_size = F.max("users").over(Window.partitionBy("cohort_date"))
    return cohort_counts.withColumn("retention", col("users") / cohort_size)


def sessionize_by_inactivity(visits: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Sessionize each user's actions, starting a new visit after more than ``gap_seconds`` of inactivity."""
    slot_stats = materialize(
        get_timed_actions(visits, "user_id")
        .groupBy(
            "user_id", floor_div(col("second"), gap_seconds).alias("slot"), "session_id"
        )
        .agg(
            F.min("second").alias("first_tick"),
            F.max("second").alias("last_tick"),
            count("*").alias("actions"),
        )
    )
    spans = slot_stats.groupBy("user_id", "slot").agg(
        F.min("first_tick").alias("first_tick"), F.max("last_tick").alias("last_tick")
    )
    visit_no = (
        dense_rank()
        .over(Window.partitionBy("user_id").orderBy("run_start"))
        .cast("bigint")
    )
    slot_visits = sessionize_spans(spans, ["user_id"], gap_seconds).select(
        "user_id", "slot", visit_no.alias("visit_no")
    )
    return (
        lookup_join(slot_stats, slot_visits, ["user_id", "slot"])
        .groupBy("user_id", "visit_no")
        .agg(
            format_timestamp(F.min("first_tick")).alias("start_time"),
            format_timestamp(F.max("last_tick")).alias("end_time"),
            F.sum("actions").alias("actions"),
            count_distinct("session_id").alias("logged_sessions"),
        )
    )


def count_user_category_clicks(visits: DataFrame) -> DataFrame:
    """Count ``clicks`` per non-null ``user_id`` and ``category_id``."""
    clicks = visits.where(is_click() & col("user_id").isNotNull())
    return clicks.groupBy("user_id", col("click_category_id").alias("category_id")).agg(
        count("*").alias("clicks")
    )


def with_age_band(users: DataFrame) -> DataFrame:
    """Add ``age_band``: the age rounded down to a multiple of ten, or null if outside ``VALID_AGE_RANGE``."""
    age = col("age")
    return users.withColumn(
        "age_band", when(age.between(*VALID_AGE_RANGE), age - age % 10)
    )


def rank_categories_by_user_group(
    visits: DataFrame, users: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` most clicked categories per profession and age band, with click and user counts."""
    group_keys = ["professional", "age_band"]
    totals = (
        lookup_join(
            count_user_category_clicks(visits), with_age_band(users), ["user_id"]
        )
        .groupBy(*group_keys, "category_id")
        .agg(F.sum("clicks").alias("clicks"), count("*").alias("users"))
    )
    ranked = top_n_per_group(totals, group_keys, [desc("clicks"), "category_id"], top_n)
    return ranked.select(*group_keys, "ranking", "category_id", "clicks", "users")


def find_linked_accounts(visits: DataFrame) -> DataFrame:
    """Group users into connected components by shared sessions, using the smallest user ID as ``group_id``."""
    user_sessions = materialize(
        visits.where(col("user_id").isNotNull())
        .select("user_id", "session_id")
        .distinct()
    )
    shared_sessions = (
        user_sessions.where(col("session_id") != "")
        .groupBy("session_id")
        .agg(F.min("user_id").alias("b"), count("*").alias("users"))
        .where(col("users") > 1)
    )
    edges = lookup_join(user_sessions, shared_sessions, ["session_id"]).select(
        col("user_id").alias("a"), "b"
    )
    components = connected_components(edges).toDF("user_id", "group_id", "group_size")
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .withColumns(
            {
                "group_id": coalesce("group_id", "user_id"),
                "group_size": coalesce("group_size", lit(1)),
            }
        )
    )
