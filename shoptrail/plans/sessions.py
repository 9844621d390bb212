"""Session-level reports: summaries, search click-through, payment matching and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    substring,
    trim,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.functions.actions import is_click, is_order, is_payment
from shoptrail.functions.text import ascii_lower
from shoptrail.functions.times import format_date, format_timestamp
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordered import SlicedWindow, row_number
from shoptrail.operators.temporal import (
    flag_followed_by_event,
    asof_join,
    build_event_spans,
)
from shoptrail.plans.visits import get_timed_actions
from shoptrail.scratch import materialize


def summarize_sessions(visits: DataFrame) -> DataFrame:
    """Return each session's time range, distinct user and page counts, and action counts by type."""
    start_second = F.min("second")
    end_second = F.max("second")
    return (
        get_timed_actions(visits, "session_id")
        .groupBy("session_id")
        .agg(
            format_timestamp(start_second).alias("start_time"),
            format_timestamp(end_second).alias("end_time"),
            (end_second - start_second).alias("duration_seconds"),
            count("*").alias("actions"),
            count_distinct("user_id").alias("users"),
            count_distinct("page_id").alias("pages"),
            count_if(col("search_keyword").isNotNull()).alias("searches"),
            count_if(is_click()).alias("clicks"),
            count_if(is_order()).alias("orders"),
            count_if(is_payment()).alias("payments"),
        )
    )


def compute_keyword_click_through(
    visits: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Compute the click-through rate per search keyword.

    A search counts as clicked if the same session has a click 1 to ``within_seconds`` seconds later.
    """
    actions = get_timed_actions(visits, "session_id")
    keyword = ascii_lower(trim("search_keyword"))
    searches = actions.where(trim("search_keyword") != "").select(
        "session_id", "second", keyword.alias("keyword")
    )
    lookahead_seconds = within_seconds - 1
    click_spans = build_event_spans(
        actions.where(is_click()), ["session_id"], col("second"), lookahead_seconds
    )
    return (
        flag_followed_by_event(
            searches, click_spans, ["session_id"], col("second") + 1, lookahead_seconds
        )
        .groupBy("keyword")
        .agg(
            count("*").alias("searches"),
            count_distinct("session_id").alias("sessions"),
            count_if("followed").alias("followed"),
        )
        .withColumn("click_rate", col("followed") / col("searches"))
    )


def match_orders_to_payments(
    visits: DataFrame, within_seconds: int = 1_800
) -> DataFrame:
    """Return the daily order count, paid order count and average time to payment.

    An order counts as paid if the same session pays for the same product list within ``within_seconds``.
    """
    actions = get_timed_actions(visits, "session_id")

    def select_product_events(products_col: str) -> DataFrame:
        return actions.where(col(products_col).isNotNull()).select(
            "session_id",
            col(products_col).alias("products"),
            (-col("second")).alias("tick"),
            col("second").alias("mark"),
        )

    matched = asof_join(
        select_product_events("order_product_ids"),
        select_product_events("pay_product_ids"),
        ["session_id", "products"],
        within_seconds,
    )
    ordered_at = -col("tick")
    order_count = col("probes")
    paid_count = F.sum(when(col("mark").isNotNull(), order_count).otherwise(0))
    return matched.groupBy(format_date(ordered_at * 1000).alias("order_date")).agg(
        F.sum(order_count).alias("orders"),
        paid_count.alias("paid_orders"),
        try_divide(F.sum(order_count * (col("mark") - ordered_at)), paid_count).alias(
            "avg_wait_seconds"
        ),
    )


def sample_by_start_hour(visits: DataFrame, seed: int, one_in: int = 10) -> DataFrame:
    """Sample sessions stratified by start hour, taking exactly ``ceil(n / one_in)`` of each hour's ``n`` sessions.

    Sessions are ranked by a seeded hash of their ID, so the sample does not depend on input order.
    """
    sessions = materialize(
        get_timed_actions(visits, "session_id")
        .groupBy("session_id")
        .agg(
            substring(format_timestamp(F.min("second")), 1, 13).alias("start_hour"),
            count("*").alias("actions"),
        )
    )
    hashed = sessions.withColumn(
        "lot", xxhash64(lit(seed).cast("bigint"), "session_id")
    )
    ranked = (
        SlicedWindow.of(hashed, "start_hour", ["lot", "session_id"])
        .measure(draw=row_number())
        .rows
    )
    quotas = sessions.groupBy("start_hour").agg(
        ceil(count("*") / one_in).alias("quota")
    )
    return (
        lookup_join(ranked, quotas, ["start_hour"])
        .where(col("draw") <= col("quota"))
        .select(*sessions.columns)
    )
