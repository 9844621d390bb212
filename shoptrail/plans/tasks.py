"""Category and page-flow reports for multiple tasks in a single pass over the visit log.

The time bounds of all tasks split the timeline into segments, so each task covers a contiguous range of them.
The log is pre-aggregated by segment, and the segment counts are then summed per task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, sequence

from shoptrail.functions.constants import create_constant_df
from shoptrail.operators.buckets import with_bucket
from shoptrail.operators.ordered import lead
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.plans.categories import (
    COUNT_COLUMNS,
    count_category_actions,
    popularity_order,
)
from shoptrail.plans.pages import flow_label
from shoptrail.plans.visits import filter_page_views, build_session_paths
from shoptrail.sources.conditions import Condition

# Rows with a null timestamp get a segment that sorts first and is covered only by unbounded tasks.
_UNTIMED_SEGMENT = -1


class _TimeSegments:
    def __init__(self, tasks: Mapping[str, Condition]):
        self._tasks = tasks
        starts = {task.start for task in tasks.values() if task.start is not None}
        # Appending "\0" gives the next string in lexicographic order, making an inclusive end exclusive.
        self._cuts = sorted(
            starts
            | {task.end + "\0" for task in tasks.values() if task.end is not None}
        )

    def place(self, df: DataFrame, time_col: str, output_col: str) -> DataFrame:
        """Add the segment index of ``time_col`` as ``output_col``."""
        return with_bucket(df, output_col, col(time_col), self._cuts, "string").fillna(
            _UNTIMED_SEGMENT, [output_col]
        )

    def span(self, task: Condition) -> tuple[int, int]:
        """Return a task's first and last segment indexes; first > last if its bounds are reversed."""
        if not task.is_bounded:
            return _UNTIMED_SEGMENT, len(self._cuts)
        first = 0 if task.start is None else bisect_right(self._cuts, task.start)
        return first, (
            len(self._cuts) if task.end is None else bisect_right(self._cuts, task.end)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per task with its segment range and page pairs, skipping empty ranges."""
        rows = []
        for task_id, task in self._tasks.items():
            first, last = self.span(task)
            pairs = [
                {"page_id": page, "next_page_id": next_page}
                for page, next_page in task.page_pairs
            ]
            if first <= last:
                rows.append(
                    {"task_id": task_id, "first": first, "last": last, "pairs": pairs}
                )
        schema = "task_id string, first int, last int, pairs array<struct<page_id: bigint, next_page_id: bigint>>"
        return create_constant_df(spark, rows, schema)


def rank_categories_by_task(
    visits: DataFrame, tasks: Mapping[str, Condition], top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most popular categories within each task's time range."""
    segments = _TimeSegments(tasks)
    task_ranges = segments.table(visits.sparkSession)
    task_segments = task_ranges.select(
        "task_id", explode(sequence("first", "last")).alias("segment")
    )
    totals = (
        count_category_actions(
            segments.place(visits, "action_time", "segment"), "segment"
        )
        .join(task_segments, "segment")
        .groupBy("task_id", "category_id")
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )
    ranked = top_n_per_group(totals, ["task_id"], popularity_order(), top_n)
    return ranked.select("task_id", "ranking", "category_id", *COUNT_COLUMNS)


def compute_flow_conversions(
    visits: DataFrame, tasks: Mapping[str, Condition]
) -> DataFrame:
    """Compute conversion rates for each task's page flow within its time range.

    A time filter keeps consecutive rows of each session, so a task's transitions are the full log's transitions
    with both endpoints in range. Sessions therefore only need to be sorted once for all tasks.
    """
    segments = _TimeSegments(tasks)
    task_pairs = segments.table(visits.sparkSession).select(
        "task_id", "first", "last", inline("pairs")
    )
    is_source_page = col("page_id").isin(
        list({page for task in tasks.values() for page, _ in task.page_pairs})
    )

    paths = build_session_paths(filter_page_views(visits))
    steps = paths.measure(
        next_page_id=lead("page_id"), next_time=lead("action_time")
    ).rows.where(is_source_page)
    segmented_steps = segments.place(
        segments.place(steps, "action_time", "start"), "next_time", "end"
    )
    transition_counts = segmented_steps.groupBy(
        "page_id", "next_page_id", "start", "end"
    ).count()
    view_counts = (
        segments.place(visits.where(is_source_page), "action_time", "start")
        .groupBy("page_id", "start")
        .count()
    )

    def sum_by_task(
        counts: DataFrame, join_keys: list[str], output_col: str
    ) -> DataFrame:
        in_range = (col("start") >= col("first")) & (col("end") <= col("last"))
        grouped = (
            counts.join(task_pairs, join_keys)
            .where(in_range)
            .groupBy("task_id", "page_id", "next_page_id")
        )
        return grouped.agg(F.sum("count").alias(output_col))

    transitions = sum_by_task(
        transition_counts, ["page_id", "next_page_id"], "transitions"
    )
    page_visits = sum_by_task(
        view_counts.withColumn("end", col("start")), ["page_id"], "page_visits"
    )
    return transitions.join(page_visits, ["task_id", "page_id", "next_page_id"]).select(
        "task_id",
        flow_label("page_id", "next_page_id").alias("page_flow"),
        "transitions",
        "page_visits",
        (col("transitions") / col("page_visits")).alias("rate"),
    )
