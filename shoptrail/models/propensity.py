"""Purchase propensity scoring from the first minute of a session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    struct,
    when,
)

from shoptrail.functions.actions import is_click, is_order, is_payment
from shoptrail.functions.times import epoch_second
from shoptrail.models.scoring import with_scores
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.users import with_age_band
from shoptrail.plans.visits import get_timed_actions
from shoptrail.scratch import materialize

OPENING_SECONDS = 60

# Pseudo-count of sessions that shrinks the conversion rate of users with little history.
HISTORY_PRIOR = 4


def score_sessions(visits: DataFrame, users: DataFrame, train_cutoff: str) -> DataFrame:
    """Score sessions starting at or after ``train_cutoff``, and flag those that ``ordered`` after their first minute.

    Features come from the session's first minute, the user's profile and the outcomes of that user's other
    training sessions. Rows at or after ``train_cutoff`` are excluded from both training features and labels.
    """
    cutoff = epoch_second(lit(train_cutoff))
    sessions = materialize(_session_opening_features(visits, cutoff))
    history = (
        sessions.where(col("label").isNotNull())
        .groupBy("user_id")
        .agg(count_if("label").alias("bought"), count("*").alias("tried"))
    )
    # Leave each training session out of its user's history to avoid target leakage.
    conversions = coalesce("bought", lit(0)) - coalesce(
        col("label").cast("int"), lit(0)
    )
    session_count = coalesce("tried", lit(0)) - col("label").isNotNull().cast("int")
    has_history = col("tried").isNotNull()
    history_features = {
        "bought_share": when(
            has_history, conversions / (session_count + HISTORY_PRIOR)
        ).otherwise(0.0),
        "record_weight": when(
            has_history, session_count / (session_count + HISTORY_PRIOR)
        ).otherwise(0.0),
    }
    profiles = with_age_band(users).select("user_id", "age_band", "professional")
    enriched = lookup_join(
        lookup_join(sessions, history, ["user_id"], "left"),
        profiles,
        ["user_id"],
        "left",
    )
    scored = with_scores(
        enriched.withColumns(history_features),
        numeric=[
            "actions",
            "searches",
            "clicks",
            "orders",
            "payments",
            *history_features,
        ],
        categorical=["first_page", "last_page", "age_band", "professional"],
    )
    return scored.where(col("label").isNull()).select("session_id", "ordered", "score")


def _session_opening_features(visits: DataFrame, cutoff: Column) -> DataFrame:
    actions = get_timed_actions(visits, "session_id")
    event_time = col("second")
    session_starts = actions.groupBy("session_id").agg(F.min(event_time).alias("start"))
    is_training = col("start") < cutoff
    in_label_window = event_time > col("start") + OPENING_SECONDS
    is_usable = ~is_training | (event_time < cutoff)
    in_feature_window = ~in_label_window & is_usable
    conditions = {
        "actions": lit(True),
        "searches": col("search_keyword").isNotNull(),
        "clicks": is_click(),
        "orders": is_order(),
        "payments": is_payment(),
    }
    page_view = when(in_feature_window, struct(event_time, "page_id", "user_id"))
    is_conversion = is_order() & in_label_window & is_usable
    ordered = bool_or(is_conversion)
    return (
        lookup_join(actions, session_starts, ["session_id"])
        .where(in_feature_window | is_conversion)
        .groupBy("session_id", "start")
        .agg(
            ordered.alias("ordered"),
            when(is_training, ordered).alias("label"),
            F.min(page_view)["user_id"].alias("user_id"),
            F.min(page_view)["page_id"].alias("first_page"),
            F.max(page_view)["page_id"].alias("last_page"),
            *[
                log1p(count_if(in_feature_window & cond)).alias(name)
                for name, cond in conditions.items()
            ],
        )
    )
