"""Queries that train and apply machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import (
    fraud,
    next_page,
    propensity,
    recommendations,
    rhythm,
    segments,
    similarity,
)
from shoptrail.plans.ad_records import parse_valid_clicks
from shoptrail.sources.tables import read_ad_feed, read_table, read_visits

# Visit log models are trained on rows before this timestamp and applied to the rest.
TRAINING_CUTOFF = "2024-01-22 00:00:00"


def next_page_prediction(spark: SparkSession, data: str) -> DataFrame:
    """Return the predicted and actual next page for each action after the training period."""
    return next_page.predict_next_pages(read_visits(spark, data), TRAINING_CUTOFF)


def session_order_propensity(spark: SparkSession, data: str) -> DataFrame:
    """Score each held-out session's order propensity from its first minute, alongside the actual outcome."""
    return propensity.score_sessions(
        read_visits(spark, data), read_table(spark, data, "user_info"), TRAINING_CUTOFF
    )


def product_recommendations(spark: SparkSession, data: str) -> DataFrame:
    """Recommend ten products per user, excluding those the user has already clicked."""
    return recommendations.recommend(read_visits(spark, data), TRAINING_CUTOFF)


def similar_products(spark: SparkSession, data: str) -> DataFrame:
    """Find the five products that shoppers most often compare with each product."""
    return similarity.similar_products(
        read_visits(spark, data), read_table(spark, data, "product_info")
    )


def catalogue_alternatives(spark: SparkSession, data: str) -> DataFrame:
    """Find the five products that catalogue app users most often compare with each product."""
    clicks = read_table(spark, data, "catalogue_clicks")
    catalogue = read_table(spark, data, "product_info")
    return similarity.similar_products(clicks, catalogue)


def user_interest_segments(spark: SparkSession, data: str) -> DataFrame:
    """Cluster users into eight segments by the categories they click."""
    return segments.segment_users_by_interest(read_visits(spark, data))


def ad_fraud_scores(spark: SparkSession, data: str) -> DataFrame:
    """Compute a fraud score for every user who clicked an ad, using a model trained on labeled accounts."""
    return fraud.score_clickers(
        parse_valid_clicks(read_ad_feed(spark, data)),
        read_table(spark, data, "ad_fraud_labels"),
    )


def area_click_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Forecast hourly ad clicks per area for the feed's last day, alongside the actual counts."""
    return rhythm.area_forecast(
        read_ad_feed(spark, data), read_table(spark, data, "city_info")
    )
