"""Queries on the visit log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.jobs import marts, visit_log, visit_reports
from shoptrail.plans import categories, navigation, pages, products, sessions, users
from shoptrail.scratch import new_scratch_path
from shoptrail.sinks.store import create_scratch_store
from shoptrail.sources.conditions import Condition, read_tasks
from shoptrail.sources.tables import read_table, read_visits

FULL_LOG_CONDITION = Condition(flow="1,2,3,4,5,6,7")
FIVE_DAY_CONDITION = Condition("2024-01-05", "2024-01-10")

# Rows dated on or after this day form the incremental load for the category counts.
INCREMENTAL_LOAD_START = "2024-01-22"

SAMPLE_SEED = 20_240_101


def category_top10(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 10 categories by clicks, then orders, then payments, as stored under a new task id."""
    return visit_reports.run_category_top10(
        read_visits(spark, data), FULL_LOG_CONDITION, create_scratch_store(spark)
    )


def hot_category_top_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Return the 10 most active sessions in each of the top 10 categories, as stored under a new task id."""
    return visit_reports.run_top_sessions(
        read_visits(spark, data), FULL_LOG_CONDITION, create_scratch_store(spark)
    )


def page_flow_conversion(spark: SparkSession, data: str) -> DataFrame:
    """Compute the conversion rate between consecutive pages of the purchase flow."""
    return visit_reports.run_page_flow(read_visits(spark, data), FULL_LOG_CONDITION)


def page_avg_dwell(spark: SparkSession, data: str) -> DataFrame:
    """Compute the average dwell time per page, measured until the session's next action."""
    return visit_reports.run_page_dwell(read_visits(spark, data), FULL_LOG_CONDITION)


def all_visit_reports(spark: SparkSession, data: str) -> DataFrame:
    """Atomically write the four visit reports for the broadest stored condition and return them as one table."""
    tasks = (
        task
        for page in read_tasks(read_table(spark, data, "report_conditions"))
        for task in page.items()
    )
    task_id, condition = min(
        tasks,
        key=lambda task: (task[1].is_bounded, -len(task[1].page_pairs), task[0]),
        default=("whole_log", FULL_LOG_CONDITION),
    )
    return visit_reports.run_all_reports(
        read_visits(spark, data), condition, create_scratch_store(spark), task_id
    )


def task_category_top10(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 10 categories for each stored condition's date range."""
    conditions = read_table(spark, data, "report_conditions")
    return visit_reports.run_category_tasks(
        read_visits(spark, data), conditions, create_scratch_store(spark)
    )


def task_page_flow_conversion(spark: SparkSession, data: str) -> DataFrame:
    """Compute page-flow conversion rates for each stored condition's flow and date range."""
    return visit_reports.run_flow_tasks(
        read_visits(spark, data), read_table(spark, data, "report_conditions")
    )


def visit_date_range_scan(spark: SparkSession, data: str) -> DataFrame:
    """Filter visits to an inclusive ``action_time`` range, using string comparison."""
    return FIVE_DAY_CONDITION.restrict(read_visits(spark, data))


def load_shop_tables(spark: SparkSession, data: str) -> DataFrame:
    """Load the four shop tables into a catalog database and return their row and null counts."""
    inputs = {name: read_table(spark, data, name) for name in visit_log.SHOP_TABLES}
    return visit_log.load_tables(
        inputs, f"shop_{uuid.uuid4().hex}", new_scratch_path(spark, "database")
    )


def visit_log_validation(spark: SparkSession, data: str) -> DataFrame:
    """Split the log into valid and quarantined rows, and count the violations of each rule."""
    tables = [read_table(spark, data, name) for name in visit_log.SHOP_TABLES]
    return visit_log.validate(*tables, new_scratch_path(spark, "validated"))


def visit_log_by_day(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate the log, rewrite it partitioned by day, and return counts per partition."""
    return visit_log.rewrite_by_day(
        read_visits(spark, data), new_scratch_path(spark, "by-day")
    )


def sales_item_facts(spark: SparkSession, data: str) -> DataFrame:
    """Write and read back daily sales facts: one row per ordered or paid item, with product, customer and city."""
    tables = [read_table(spark, data, name) for name in visit_log.SHOP_TABLES]
    return marts.write_sales_items(*tables, new_scratch_path(spark, "sales"))


def user_activity_profiles(spark: SparkSession, data: str) -> DataFrame:
    """Build user profiles: visits, orders, favourite category, home location, ad clicks and blacklist status."""
    tables = [read_table(spark, data, name) for name in marts.PROFILE_INPUTS]
    return marts.store_user_profiles(
        *tables, f"shop_{uuid.uuid4().hex}", new_scratch_path(spark, "database")
    )


def category_counts_incremental(spark: SparkSession, data: str) -> DataFrame:
    """Store historical daily category counts, merge in the incremental load, and return the changes."""
    visits = read_visits(spark, data)
    store = create_scratch_store(spark)
    is_new = col("date") >= INCREMENTAL_LOAD_START
    visit_log.merge_category_counts(
        visits.where(col("date").isNull() | ~is_new), "history", store
    )
    return visit_log.merge_category_counts(
        visits.where(is_new), INCREMENTAL_LOAD_START, store
    )


def session_sample_by_hour(spark: SparkSession, data: str) -> DataFrame:
    """Take a reproducible 10% sample of sessions, stratified by start hour, and write all of their rows."""
    return visit_log.write_session_sample(
        read_visits(spark, data), SAMPLE_SEED, new_scratch_path(spark, "sample")
    )


def category_conversion_rates(spark: SparkSession, data: str) -> DataFrame:
    """Count clicks, orders and payments per category, with the conversion rates between them."""
    return categories.compute_conversion_rates(read_visits(spark, data))


def hot_category_click_totals(spark: SparkSession, data: str) -> DataFrame:
    """Measure how much of the log consists of clicks in the top 10 categories."""
    return categories.compute_hot_click_totals(read_visits(spark, data))


def hot_category_session_clicks(spark: SparkSession, data: str) -> DataFrame:
    """Count clicks per session in each of the top 10 categories."""
    visits = read_visits(spark, data)
    return categories.count_hot_clicks_by_session(
        visits, categories.rank_hot_categories(visits)
    )


def category_session_funnel(spark: SparkSession, data: str) -> DataFrame:
    """Count sessions at each step of the click, order, payment funnel per category."""
    return categories.compute_session_funnel(read_visits(spark, data))


def frequent_category_sets(spark: SparkSession, data: str) -> DataFrame:
    """Mine frequent itemsets of up to four categories ordered together."""
    return categories.mine_frequent_itemsets(read_visits(spark, data))


def page_transition_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count all page-to-page transitions, from which any flow's conversion rates can be derived."""
    return pages.count_transitions(read_visits(spark, data))


def action_dwell_times(spark: SparkSession, data: str) -> DataFrame:
    """Return each action with its position in the session, next page and dwell time."""
    return pages.compute_action_dwell_times(read_visits(spark, data))


def approx_dwell_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile dwell time per page."""
    return pages.estimate_dwell_quantiles(read_visits(spark, data))


def approx_page_daily_visitors(spark: SparkSession, data: str) -> DataFrame:
    """Estimate distinct visitors per page and day."""
    return pages.estimate_daily_visitors(read_visits(spark, data))


def page_entry_exit(spark: SparkSession, data: str) -> DataFrame:
    """Count session entries, exits and bounces per page."""
    return pages.count_entries_and_exits(read_visits(spark, data))


def page_funnel_in_order(spark: SparkSession, data: str) -> DataFrame:
    """Count sessions that reach each step of the purchase flow in order, allowing other pages in between."""
    return pages.compute_ordered_funnel(
        read_visits(spark, data), FULL_LOG_CONDITION.pages
    )


def top_page_paths(spark: SparkSession, data: str) -> DataFrame:
    """Return the 100 most frequent three-page paths."""
    return pages.rank_top_paths(read_visits(spark, data))


def frequent_page_sequences(spark: SparkSession, data: str) -> DataFrame:
    """Mine frequent sequences of two to four pages from sessions, allowing gaps."""
    return pages.mine_frequent_sequences(read_visits(spark, data))


def page_importance(spark: SparkSession, data: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return navigation.compute_pagerank(read_visits(spark, data))


def page_order_probability(spark: SparkSession, data: str) -> DataFrame:
    """Compute the probability that a visitor on each page places an order within 20 actions."""
    return navigation.compute_order_probability(read_visits(spark, data))


def page_hops_from_home(spark: SparkSession, data: str) -> DataFrame:
    """Compute each page's hop distance from the home page along observed transitions."""
    return navigation.compute_hop_distances(read_visits(spark, data))


def session_summary(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each session's time span, action count and action types."""
    return sessions.summarize_sessions(read_visits(spark, data))


def search_keyword_click_through(spark: SparkSession, data: str) -> DataFrame:
    """Count searches per keyword and how many lead to a click within a minute."""
    return sessions.compute_keyword_click_through(read_visits(spark, data))


def order_payment_matching(spark: SparkSession, data: str) -> DataFrame:
    """Return daily counts of orders paid within 30 minutes, with their time to payment."""
    return sessions.match_orders_to_payments(read_visits(spark, data))


def daily_active_users(spark: SparkSession, data: str) -> DataFrame:
    """Count active, new and trailing seven-day users per day."""
    return users.count_daily_active_users(read_visits(spark, data))


def user_retention_cohorts(spark: SparkSession, data: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active day."""
    return users.compute_retention_cohorts(read_visits(spark, data))


def user_visits_by_inactivity(spark: SparkSession, data: str) -> DataFrame:
    """Sessionize each user's actions, starting a new visit after more than 30 minutes of inactivity."""
    return users.sessionize_by_inactivity(read_visits(spark, data))


def user_group_top_categories(spark: SparkSession, data: str) -> DataFrame:
    """Return the three most clicked categories per profession and age band."""
    return users.rank_categories_by_user_group(
        read_visits(spark, data), read_table(spark, data, "user_info")
    )


def linked_user_accounts(spark: SparkSession, data: str) -> DataFrame:
    """Find connected components of accounts linked by shared sessions."""
    return users.find_linked_accounts(read_visits(spark, data))


def area_top_products(spark: SparkSession, data: str) -> DataFrame:
    """Return the three most clicked products per area, each with its top city by clicks."""
    cities = read_table(spark, data, "city_info")
    product_info = read_table(spark, data, "product_info")
    return products.rank_products_by_area(
        read_visits(spark, data), cities, product_info
    )


def product_action_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count clicks, orders and payments for every product, including unsold ones."""
    return products.count_product_actions(
        read_visits(spark, data), read_table(spark, data, "product_info")
    )


def products_ordered_together(spark: SparkSession, data: str) -> DataFrame:
    """Return product pairs that appear in at least two orders, with their lift."""
    return products.find_copurchased_pairs(read_visits(spark, data))
