"""User profiles aggregated from the visit and ad click logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    lit,
    min_by,
    struct,
    when,
)

from shoptrail.functions.actions import is_click, is_order, is_payment
from shoptrail.operators.joins import conditional_lookup_join
from shoptrail.plans.visits import has_valid_time

_ACTIONS = ("clicks", "orders", "payments")


def build_user_profiles(
    users: DataFrame,
    visits: DataFrame,
    cities: DataFrame,
    ad_clicks: DataFrame,
    blacklist: DataFrame,
) -> DataFrame:
    """Build one profile per user, including inactive users, from timestamped visits and ad clicks.

    Ties for top category and home city are broken by the lowest ID.
    """
    ad_click_counts = ad_clicks.groupBy("userid").agg(count("*").alias("ad_clicks"))
    city_lookup = cities.select(
        col("city_id").alias("home_city_id"), col("area").alias("home_area")
    )
    profiles = (
        users.join(_aggregate_user_activity(visits), "user_id", "left")
        .withColumn("userid", col("user_id").cast("string"))
        .join(ad_click_counts, "userid", "left")
        .join(blacklist.withColumn("blacklisted", lit(True)), "userid", "left")
    )
    return (
        conditional_lookup_join(
            profiles, city_lookup, "home_city_id", col("home_city_id").isNotNull()
        )
        .fillna(
            {
                **dict.fromkeys(("sessions", *_ACTIONS, "ad_clicks"), 0),
                "blacklisted": False,
            }
        )
        .select(
            *(
                "user_id",
                "age",
                "professional",
                "gender",
                "last_seen",
                "sessions",
                *_ACTIONS,
            ),
            *(
                "top_category_id",
                "home_city_id",
                "home_area",
                "ad_clicks",
                "blacklisted",
            ),
        )
    )


def _aggregate_user_activity(visits: DataFrame) -> DataFrame:
    """Aggregate activity by session, category and city in one scan using grouping sets, then roll up per user."""
    session = col("session_id")
    category = col("category_id")
    city = col("city_id")
    user = col("user_id")
    action_conditions = dict(zip(_ACTIONS, (is_click(), is_order(), is_payment())))
    grouped_activity = (
        visits.where(has_valid_time("user_id"))
        .withColumn("category_id", when(is_click(), col("click_category_id")))
        .groupingSets(
            [(user, session), (user, category), (user, city)],
            user,
            session,
            category,
            city,
        )
        .agg(
            (grouping(session) == 0).alias("by_session"),
            count("*").alias("rows"),
            F.max("action_time").alias("last_seen"),
            *[
                count_if(condition).alias(name)
                for name, condition in action_conditions.items()
            ],
        )
    )

    def most_frequent(column: Column) -> Column:
        return min_by(column, when(column.isNotNull(), struct(-col("rows"), column)))

    return grouped_activity.groupBy(user).agg(
        F.max("last_seen").alias("last_seen"),
        count(session).alias("sessions"),
        *[
            F.sum(when(col("by_session"), col(name))).alias(name)
            for name in action_conditions
        ],
        most_frequent(category).alias("top_category_id"),
        most_frequent(city).alias("home_city_id"),
    )
