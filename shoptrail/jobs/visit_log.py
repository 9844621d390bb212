"""Batch jobs that load, validate, partition and sample the visit log."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, size, when

from shoptrail.concurrency import side_by_side
from shoptrail.operators.joins import lookup_join
from shoptrail.plans import quality, sessions
from shoptrail.plans.categories import COUNT_COLUMNS, daily_category_counts
from shoptrail.plans.visits import has_valid_time
from shoptrail.scratch import materialize
from shoptrail.sinks.databases import create_database, replace_catalog_table
from shoptrail.sinks.store import Store, Table
from shoptrail.sources.daily import INVALID_DAY, day_partition, read_all_days
from shoptrail.sources.schemas import enforce_schema

SHOP_TABLES = ("user_visit_action", "user_info", "product_info", "city_info")

DAILY_CATEGORY_COUNTS = Table(
    "daily_category_counts",
    "action_date string, category_id string, click_count bigint, order_count bigint, pay_count bigint, "
    "first_load bigint, last_load bigint",
    keys=("action_date", "category_id"),
    combine={
        **dict.fromkeys(COUNT_COLUMNS, "sum"),
        "first_load": "min",
        "last_load": "max",
    },
    period="action_date",
)


def load_tables(
    inputs: Mapping[str, DataFrame], database: str, location: str | None = None
) -> DataFrame:
    """Replace the four shop tables in a catalog database, and return a null profile of the stored tables.

    All input schemas are validated before any table is modified. ``location`` applies only to a new database.
    """
    validated_inputs = {
        name: enforce_schema(inputs[name], name) for name in SHOP_TABLES
    }
    spark = validated_inputs[SHOP_TABLES[0]].sparkSession
    create_database(spark, database, location)
    load_actions = [
        partial(replace_catalog_table, df, database, name)
        for name, df in validated_inputs.items()
    ]
    stored_tables = side_by_side(spark, *load_actions)
    return reduce(
        DataFrame.unionByName,
        map(quality.null_profile, stored_tables, validated_inputs),
    )


def validate(
    visits: DataFrame,
    users: DataFrame,
    products: DataFrame,
    cities: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write ``verdict=clean`` and ``verdict=quarantined`` partitions to a new directory; count violations per rule."""
    checked_visits = quality.with_rule_violations(visits, users, products, cities)
    labeled_visits = checked_visits.withColumn(
        "verdict", when(size("broken_rules") == 0, "clean").otherwise("quarantined")
    )
    labeled_visits.write.partitionBy("verdict").parquet(output_dir)
    return quality.count_rule_violations(
        visits.sparkSession.read.schema(labeled_visits.schema).parquet(output_dir)
    )


def rewrite_by_day(visits: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate the log and write it partitioned by day, overwriting only the days present in the input.

    Returns the counts of retained rows, dropped duplicates and late-arriving rows for each partition written.
    """
    # Rebalancing splits skewed days across tasks and stops each task from writing a small file to every partition.
    deduped_visits = (
        visits.distinct().select("*", day_partition()).hint("rebalance", "folder")
    )
    deduped_visits.write.partitionBy("folder").option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").parquet(output_dir)

    is_late = (col("folder") != INVALID_DAY) & (col("date") > col("folder"))
    partition_counts = (
        read_all_days(visits.sparkSession, output_dir)
        .groupBy("folder")
        .agg(count("*").alias("kept_rows"), count_if(is_late).alias("late_rows"))
    )
    return partition_counts.join(
        visits.groupBy(day_partition()).count(), "folder"
    ).select(
        "folder",
        "kept_rows",
        (col("count") - col("kept_rows")).alias("dropped_copies"),
        "late_rows",
    )


def merge_category_counts(
    new_visits: DataFrame, load_id: str, store: Store
) -> DataFrame:
    """Merge an incremental load of visits into the stored daily category counts. Idempotent per ``load_id``.

    Only the new visits are aggregated; late-arriving rows increment earlier days. Returns all stored counts,
    with ``merge_action`` showing whether the store's latest load inserted, updated or left each row unchanged.
    """

    def upsert_counts() -> None:
        commit_number = lit(store.commit_number)
        counts = daily_category_counts(new_visits).withColumns(
            {"first_load": commit_number, "last_load": commit_number}
        )
        store.write(DAILY_CATEGORY_COUNTS, counts)

    store.apply(upsert_counts, writer=f"load {load_id}")
    latest_commit = store.commit_number
    merge_action = (
        when(col("first_load") == latest_commit, "inserted")
        .when(col("last_load") == latest_commit, "updated")
        .otherwise("unchanged")
    )
    return (
        store.read(DAILY_CATEGORY_COUNTS)
        .withColumn("merge_action", merge_action)
        .drop("first_load", "last_load")
    )


def write_session_sample(visits: DataFrame, seed: int, output_dir: str) -> DataFrame:
    """Sample and return 10% of sessions per start hour, writing their rows with valid timestamps to a new directory."""
    sampled_sessions = materialize(sessions.sample_by_start_hour(visits, seed))
    sampled_visits = lookup_join(
        visits.where(has_valid_time("session_id")),
        sampled_sessions.select("session_id"),
        ["session_id"],
        "left_semi",
    )
    sampled_visits.select(*visits.columns).write.parquet(output_dir)
    return sampled_sessions
