"""Commands that run a batch job."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.cli.commands import CommandArgs, CommandRegistry
from shoptrail.jobs import ad_reports, files, marts, visit_log, visit_reports
from shoptrail.sinks.databases import append_task_rows
from shoptrail.sinks.packs import read_pack
from shoptrail.sinks.store import Store
from shoptrail.sources.daily import read_days
from shoptrail.sources.files import read_lines, read_whole_files
from shoptrail.sources.tables import read_ad_feed, read_table, read_visits

log = logging.getLogger(__name__)

commands = CommandRegistry()


def _read_filtered_visits(spark: SparkSession, args: CommandArgs) -> DataFrame:
    if args.by_day:
        return read_days(spark, args.data, args.condition)
    return args.condition.restrict(read_visits(spark, args.data))


def _run_and_store_report(
    job: Callable[..., DataFrame], table: str, spark: SparkSession, args: CommandArgs
) -> DataFrame:
    task_id = args.task_id or visit_reports.new_task_id()
    report = job(
        _read_filtered_visits(spark, args),
        args.condition,
        Store(spark, args.store),
        task_id,
    )
    if args.jdbc:
        append_task_rows(report, table, task_id, dict(args.jdbc))
    return report


@commands.add(
    "category-top10", "data", "store", "condition", "by-day", "task-id", "jdbc"
)
def category_top10(spark: SparkSession, args: CommandArgs) -> DataFrame:
    """Store the top 10 categories."""
    return _run_and_store_report(
        visit_reports.run_category_top10, visit_reports.CATEGORY_TOP10.name, spark, args
    )


@commands.add("top-sessions", "data", "store", "condition", "by-day", "task-id", "jdbc")
def top_sessions(spark: SparkSession, args: CommandArgs) -> DataFrame:
    """Store the 10 most active sessions for each top category."""
    return _run_and_store_report(
        visit_reports.run_top_sessions, visit_reports.TOP_SESSIONS.name, spark, args
    )


@commands.add("page-flow", "data", "condition", "by-day")
def page_flow(spark: SparkSession, args: CommandArgs) -> DataFrame:
    """Print the conversion rate between consecutive pages in the condition's page flow."""
    return visit_reports.run_page_flow(
        _read_filtered_visits(spark, args), args.condition
    ).orderBy("page_flow")


@commands.add("page-dwell", "data", "condition", "by-day")
def page_dwell(spark: SparkSession, args: CommandArgs) -> DataFrame:
    """Print the average dwell time per page."""
    return visit_reports.run_page_dwell(
        _read_filtered_visits(spark, args), args.condition
    ).orderBy("page_id")


@commands.add("visit-reports", "data", "store", "condition", "by-day", "task-id")
def all_reports(spark: SparkSession, args: CommandArgs) -> None:
    """Store all four visit reports atomically under one task id."""
    task_id = args.task_id or visit_reports.new_task_id()
    log.info("running task %s", task_id)
    visit_reports.run_all_reports(
        _read_filtered_visits(spark, args),
        args.condition,
        Store(spark, args.store),
        task_id,
    )


@commands.add("category-tasks", "data", "store")
def category_tasks(spark: SparkSession, args: CommandArgs) -> None:
    """Store the top categories for every stored condition."""
    conditions = read_table(spark, args.data, "report_conditions")
    visit_reports.run_category_tasks(
        read_visits(spark, args.data), conditions, Store(spark, args.store)
    )


@commands.add("flow-tasks", "data")
def flow_tasks(spark: SparkSession, args: CommandArgs) -> DataFrame:
    """Print the page-flow conversion rates for every stored condition."""
    conditions = read_table(spark, args.data, "report_conditions")
    return visit_reports.run_flow_tasks(
        read_visits(spark, args.data), conditions
    ).orderBy("task_id", "page_flow")


@commands.add("extract-visits", "data", "output", "condition", "by-day")
def extract_visits(spark: SparkSession, args: CommandArgs) -> None:
    """Write the visit rows within the condition's date range."""
    _read_filtered_visits(spark, args).write.parquet(args.output)


@commands.add("load-tables", "data", "database")
def load_tables(spark: SparkSession, args: CommandArgs) -> DataFrame:
    """Replace the four shop tables in the catalog."""
    inputs = {
        name: read_table(spark, args.data, name) for name in visit_log.SHOP_TABLES
    }
    return visit_log.load_tables(inputs, args.database)


@commands.add("validate-visits", "data", "output")
def validate_visits(spark: SparkSession, args: CommandArgs) -> DataFrame:
    """Split the visit log into clean and quarantined rows."""
    return visit_log.validate(
        *[read_table(spark, args.data, name) for name in visit_log.SHOP_TABLES],
        args.output,
    )


@commands.add("visits-by-day", "data", "output")
def visits_by_day(spark: SparkSession, args: CommandArgs) -> DataFrame:
    """Deduplicate the visit log and write it partitioned by day."""
    return visit_log.rewrite_by_day(read_visits(spark, args.data), args.output).orderBy(
        "folder"
    )


@commands.add("sales-items", "data", "output")
def sales_items(spark: SparkSession, args: CommandArgs) -> None:
    """Write one row per ordered or paid item, partitioned by day."""
    marts.write_sales_items(
        *[read_table(spark, args.data, name) for name in visit_log.SHOP_TABLES],
        args.output,
    )


@commands.add("user-profiles", "data", "database")
def user_profiles(spark: SparkSession, args: CommandArgs) -> None:
    """Replace the user profile table in the catalog."""
    marts.store_user_profiles(
        *[read_table(spark, args.data, name) for name in marts.PROFILE_INPUTS],
        args.database,
    )


@commands.add("merge-category-counts", "data", "store", "load-id")
def merge_category_counts(spark: SparkSession, args: CommandArgs) -> None:
    """Merge an incremental load of visits into the stored daily category counts."""
    visit_log.merge_category_counts(
        read_visits(spark, args.data), args.load_id, Store(spark, args.store)
    )


@commands.add("sample-sessions", "data", "output", "seed")
def sample_sessions(spark: SparkSession, args: CommandArgs) -> None:
    """Write a one-in-ten sample of sessions, stratified by start hour."""
    visit_log.write_session_sample(
        read_visits(spark, args.data), args.seed, args.output
    )


@commands.add("filter-clicks", "data", "output", "kafka")
def filter_clicks(spark: SparkSession, args: CommandArgs) -> None:
    """Publish clicks from non-blacklisted users to a topic or directory."""
    blacklist = read_table(spark, args.data, "stored_blacklist")
    ad_reports.publish_allowed_clicks(
        read_ad_feed(spark, args.data), blacklist, args.output, dict(args.kafka)
    )


@commands.add("clean-top-ads", "data", "store")
def clean_top_ads(spark: SparkSession, args: CommandArgs) -> None:
    """Recompute the daily top ads, excluding clicks from blacklisted users."""
    blacklist = read_table(spark, args.data, "stored_blacklist")
    ad_reports.recompute_top_ads(
        read_ad_feed(spark, args.data), blacklist, Store(spark, args.store)
    )


@commands.add("phone-traffic", "input", "output")
def phone_traffic(spark: SparkSession, args: CommandArgs) -> None:
    """Sum the bytes per phone from a directory of traffic logs."""
    files.aggregate_phone_traffic(read_lines(spark, args.input), args.output)


@commands.add("word-count", "input", "output")
def word_count(spark: SparkSession, args: CommandArgs) -> None:
    """Count the words in a directory of text files."""
    files.count_words(read_lines(spark, args.input), args.output)


@commands.add("pack-files", "input", "output")
def pack_files(spark: SparkSession, args: CommandArgs) -> None:
    """Pack a directory of small files into SequenceFiles."""
    log.info(
        "the pack holds %d files",
        files.pack_files(read_whole_files(spark, args.input), args.output).count(),
    )


@commands.add("file-word-count", "input", "output", "packed")
def file_word_count(spark: SparkSession, args: CommandArgs) -> None:
    """Compute each word's total count and document frequency across small text files."""
    small_files = (
        read_pack(spark, args.input)
        if args.packed
        else read_whole_files(spark, args.input)
    )
    files.count_words_in_files(small_files, args.output)
