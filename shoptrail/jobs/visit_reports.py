"""Jobs for the four visit reports. Results are stored per task id, and a retry overwrites only its own rows."""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail.concurrency import side_by_side
from shoptrail.plans import categories, pages, tasks
from shoptrail.scratch import materialize_with_metric
from shoptrail.sinks.store import Store, Table
from shoptrail.sources.conditions import Condition, read_tasks

log = logging.getLogger(__name__)

_COUNTS = "click_count bigint, order_count bigint, pay_count bigint"
_FLOW = "page_flow string, transitions bigint, page_visits bigint, rate double"

CATEGORY_TOP10 = Table(
    "category_top10", f"task_id string, category_id string, {_COUNTS}", ("task_id",)
)
TOP_SESSIONS = Table(
    "category_top10_session_count",
    "task_id string, category_id string, session_id string, click_count bigint",
    ("task_id",),
)
PAGE_FLOW = Table("page_flow_conversion", f"task_id string, {_FLOW}", ("task_id",))
PAGE_DWELL = Table(
    "page_avg_dwell",
    "task_id string, page_id bigint, dwells bigint, avg_dwell_ms bigint",
    ("task_id", "page_id"),
)
TASK_CATEGORY_TOP10 = Table(
    "task_category_top10",
    f"task_id string, ranking int, category_id string, {_COUNTS}",
    ("task_id",),
)

REPORT_TABLES = (CATEGORY_TOP10, TOP_SESSIONS, PAGE_FLOW, PAGE_DWELL)


def new_task_id() -> str:
    return str(uuid.uuid4())


def read_task_rows(store: Store, table: Table, task_id: str) -> DataFrame:
    return store.read(table).where(col("task_id") == task_id)


def run_category_top10(
    visits: DataFrame, condition: Condition, store: Store, task_id: str | None = None
) -> DataFrame:
    """Write the top 10 categories for the visits matching the condition, and return the stored rows."""
    return _store_report(
        store,
        CATEGORY_TOP10,
        categories.rank_hot_categories(condition.restrict(visits)),
        task_id,
    )


def run_top_sessions(
    visits: DataFrame, condition: Condition, store: Store, task_id: str | None = None
) -> DataFrame:
    """Write the 10 most active sessions for each of the top 10 categories, and return the stored rows."""
    filtered_visits = condition.restrict(visits)
    top_categories, click_count = materialize_with_metric(
        categories.rank_hot_categories(filtered_visits), F.sum("click_count")
    )
    log.info(
        "%d visit rows, of which %d are clicks in hot categories",
        filtered_visits.count(),
        click_count or 0,
    )
    return _store_report(
        store,
        TOP_SESSIONS,
        categories.rank_top_sessions(filtered_visits, top_categories),
        task_id,
    )


def run_page_flow(visits: DataFrame, condition: Condition) -> DataFrame:
    """Compute conversion rates along the condition's page flow. Visits are filtered before rows are paired."""
    return pages.flow_conversion(condition.restrict(visits), condition.page_pairs)


def run_page_dwell(visits: DataFrame, condition: Condition) -> DataFrame:
    """Compute the average dwell time per page. Visits are filtered by the condition before rows are paired."""
    filtered_visits = condition.restrict(visits)
    totals, valid_count = materialize_with_metric(
        pages.compute_dwell_totals(filtered_visits), F.sum("views")
    )
    log.info(
        "%d visit rows lack a session, a page or a valid time and are left out",
        filtered_visits.count() - (valid_count or 0),
    )
    return pages.compute_average_dwell(totals)


def run_all_reports(
    visits: DataFrame, condition: Condition, store: Store, task_id: str
) -> DataFrame:
    """Atomically write all four reports under one task id, and return their rows with a ``report`` column.

    An interrupted run commits nothing and can be retried; a completed run is skipped.
    Reusing a completed task's id with a different condition is rejected.
    """

    def write_category_reports() -> None:
        filtered_visits = condition.restrict(visits)
        top_categories = store.write(
            CATEGORY_TOP10,
            _with_task_id(categories.rank_hot_categories(filtered_visits), task_id),
        )
        store.write(
            TOP_SESSIONS,
            _with_task_id(
                categories.rank_top_sessions(filtered_visits, top_categories), task_id
            ),
        )

    def write_reports() -> None:
        side_by_side(
            store.spark,
            write_category_reports,
            lambda: store.write(
                PAGE_FLOW, _with_task_id(run_page_flow(visits, condition), task_id)
            ),
            lambda: store.write(
                PAGE_DWELL, _with_task_id(run_page_dwell(visits, condition), task_id)
            ),
        )

    if not store.apply(write_reports, writer=f"task {task_id}", origin=repr(condition)):
        log.info("task %s is already stored", task_id)
    reports = [
        read_task_rows(store, table, task_id).select(
            lit(table.name).alias("report"), "*"
        )
        for table in REPORT_TABLES
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )


def run_category_tasks(
    visits: DataFrame, conditions: DataFrame, store: Store
) -> DataFrame:
    """Write the top categories for every parsable condition, overwriting each task's existing rows."""

    def write_rankings() -> None:
        for task_batch in read_tasks(conditions):
            task_ids = conditions.where(col("task_id").isin(list(task_batch)))
            store.write(
                TASK_CATEGORY_TOP10,
                tasks.rank_categories_by_task(visits, task_batch),
                clear=task_ids,
            )

    store.apply(write_rankings)
    return store.read(TASK_CATEGORY_TOP10)


def run_flow_tasks(visits: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute page-flow conversion rates for every parsable condition."""
    reports = [
        tasks.compute_flow_conversions(visits, task_batch)
        for task_batch in read_tasks(conditions)
    ]
    return reduce(
        DataFrame.unionByName, reports or [tasks.compute_flow_conversions(visits, {})]
    )


def _with_task_id(report: DataFrame, task_id: str) -> DataFrame:
    return report.withColumn("task_id", lit(task_id))


def _store_report(
    store: Store, table: Table, report: DataFrame, task_id: str | None
) -> DataFrame:
    task_id = task_id or new_task_id()
    store.apply(lambda: store.write(table, _with_task_id(report, task_id)))
    return read_task_rows(store, table, task_id)
