"""Denormalized data marts for analysts: sales items and user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.plans.ad_records import parse_valid_clicks
from shoptrail.plans.profiles import build_user_profiles
from shoptrail.plans.sales import build_sales_items
from shoptrail.sinks.databases import create_database, replace_catalog_table

PROFILE_INPUTS = (
    "user_info",
    "user_visit_action",
    "city_info",
    "ad_click_feed",
    "stored_blacklist",
)
PROFILE_TABLE = "user_activity_profiles"


def write_sales_items(
    visits: DataFrame,
    users: DataFrame,
    products: DataFrame,
    cities: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write sales items, overwriting only the affected ``action_date`` partitions, and return the full table."""
    items = build_sales_items(visits, users, products, cities)
    writer = items.hint("rebalance", "action_date").write.partitionBy("action_date")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        output_dir
    )
    return (
        visits.sparkSession.read.schema(items.schema)
        .parquet(output_dir)
        .select(*items.columns)
    )


def store_user_profiles(
    users: DataFrame,
    visits: DataFrame,
    cities: DataFrame,
    feed: DataFrame,
    blacklist: DataFrame,
    database: str,
    location: str | None = None,
) -> DataFrame:
    """Replace and return the user profile table in a catalog database. ``location`` applies only to a new database."""
    create_database(users.sparkSession, database, location)
    return replace_catalog_table(
        build_user_profiles(users, visits, cities, parse_valid_clicks(feed), blacklist),
        database,
        PROFILE_TABLE,
    )
