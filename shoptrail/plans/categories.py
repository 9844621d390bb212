"""Click, order and payment reports by product category and session."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from shoptrail.functions.actions import is_click, is_order
from shoptrail.functions.text import distinct_items, split_fields
from shoptrail.operators.patterns import mine_frequent_subsequences
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.temporal import count_completed_steps
from shoptrail.plans.visits import get_timed_actions

CLICK, ORDER, PAYMENT = 1, 2, 3
COUNT_COLUMNS = {"click_count": CLICK, "order_count": ORDER, "pay_count": PAYMENT}


def popularity_order() -> list[Column]:
    return [*map(desc, COUNT_COLUMNS), asc("category_id")]


def explode_category_actions(visits: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row with ``kind`` and a string ``category_id`` per click and per order or payment list item."""
    action_type = when(is_click(), CLICK).when(is_order(), ORDER).otherwise(PAYMENT)
    order_or_pay_ids = split_fields(
        coalesce("order_category_ids", "pay_category_ids"), ","
    )
    category_ids = when(
        is_click(), array(col("click_category_id").cast("string"))
    ).otherwise(order_or_pay_ids)
    return visits.select(
        *passthrough_cols,
        action_type.alias("kind"),
        explode(category_ids).alias("category_id"),
    )


def count_category_actions(visits: DataFrame, *group_cols: str) -> DataFrame:
    """Count clicks, orders and payments by category and any additional ``group_cols``."""
    counts = [
        count_if(col("kind") == action_type).alias(name)
        for name, action_type in COUNT_COLUMNS.items()
    ]
    return (
        explode_category_actions(visits, *group_cols)
        .groupBy(*group_cols, "category_id")
        .agg(*counts)
    )


def daily_category_counts(visits: DataFrame) -> DataFrame:
    """Count category actions by ``action_date``, which is the event date rather than the partition date."""
    return count_category_actions(get_timed_actions(visits), "action_date")


def rank_hot_categories(visits: DataFrame, count: int = 10) -> DataFrame:
    """Return the top categories ranked by clicks, then orders, then payments."""
    return count_category_actions(visits).orderBy(*popularity_order()).limit(count)


def compute_conversion_rates(visits: DataFrame) -> DataFrame:
    """Return category counts with click-to-order and order-to-payment rates (null if the denominator is 0)."""
    return count_category_actions(visits).withColumns(
        {
            "order_rate": try_divide("order_count", "click_count"),
            "pay_rate": try_divide("pay_count", "order_count"),
        }
    )


def filter_hot_category_clicks(
    visits: DataFrame, hot_categories: DataFrame
) -> DataFrame:
    """Return the ``category_id`` and ``session_id`` of clicks in ``hot_categories``.

    ``hot_categories`` is the output of :func:`rank_hot_categories`, which is small enough to broadcast.
    """
    category = col("click_category_id").cast("string").alias("category_id")
    return (
        visits.where(is_click())
        .select(category, "session_id")
        .join(broadcast(hot_categories), "category_id", "left_semi")
    )


def count_hot_clicks_by_session(
    visits: DataFrame, hot_categories: DataFrame
) -> DataFrame:
    """Compute ``click_count`` per session for each category in ``hot_categories``."""
    clicks = filter_hot_category_clicks(visits, hot_categories).where(
        col("session_id").isNotNull()
    )
    return clicks.groupBy("category_id", "session_id").agg(
        F.count("*").alias("click_count")
    )


def rank_top_sessions(
    visits: DataFrame, hot_categories: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top sessions by click count for each category in ``hot_categories``."""
    order_by = [desc("click_count"), "session_id"]
    return top_n_per_group(
        count_hot_clicks_by_session(visits, hot_categories),
        ["category_id"],
        order_by,
        count,
    ).drop("ranking")


def compute_hot_click_totals(visits: DataFrame, count: int = 10) -> DataFrame:
    """One row: all rows, the clicks, the clicks in hot categories and the sessions that make those."""
    hot_categories = rank_hot_categories(visits, count).select(
        col("category_id").alias("hot_id")
    )
    clicked_category = when(is_click(), col("click_category_id").cast("string"))
    return visits.join(
        broadcast(hot_categories), clicked_category == col("hot_id"), "left"
    ).agg(
        F.count("*").alias("all_rows"),
        count_if(is_click()).alias("click_rows"),
        F.count("hot_id").alias("hot_click_rows"),
        count_distinct(when(col("hot_id").isNotNull(), col("session_id"))).alias(
            "hot_sessions"
        ),
    )


def compute_session_funnel(visits: DataFrame) -> DataFrame:
    """Count sessions reaching each stage of the ordered click, order, payment funnel per clicked category."""
    actions = explode_category_actions(
        get_timed_actions(visits, "session_id"), "session_id", "second"
    )
    progress = count_completed_steps(
        actions.withColumnRenamed("kind", "step"),
        ["session_id", "category_id"],
        PAYMENT,
    )
    stages = {"click_sessions": CLICK, "order_sessions": ORDER, "pay_sessions": PAYMENT}
    stage_counts = [
        count_if(col("completed") >= step).alias(name) for name, step in stages.items()
    ]
    return (
        progress.where(col("completed") >= CLICK)
        .groupBy("category_id")
        .agg(*stage_counts)
    )


def mine_frequent_itemsets(
    visits: DataFrame, max_size: int = 4, support_divisor: int = 200, min_count: int = 5
) -> DataFrame:
    """Mine category sets that appear in at least ``1 / support_divisor`` of orders and ``min_count`` orders."""
    baskets = visits.where(is_order()).select(
        distinct_items(col("order_category_ids")).alias("items")
    )
    baskets = baskets.where(size("items") > 0)
    basket_count = baskets.count()
    return mine_frequent_subsequences(
        baskets, max(min_count, math.ceil(basket_count / support_divisor)), max_size
    ).select(
        array_join("pattern", ",").alias("categories"),
        size("pattern").alias("set_size"),
        col("support").alias("baskets"),
        try_divide("support", lit(basket_count)).alias("support"),
    )
