"""Visit log transformations shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring

from shoptrail.functions.times import epoch_second, is_valid_time
from shoptrail.operators.ordered import SlicedWindow, lead, row_number


def has_valid_time(*required_cols: str) -> Column:
    """Return a predicate for rows with a valid ``action_time`` and no nulls in ``required_cols``."""
    is_valid = is_valid_time(col("action_time"))
    for name in required_cols:
        is_valid = col(name).isNotNull() & is_valid
    return is_valid


def get_timed_actions(visits: DataFrame, *required_cols: str) -> DataFrame:
    """Filter rows with :func:`has_valid_time`, adding the epoch ``second`` and ``action_date`` columns."""
    return visits.where(has_valid_time(*required_cols)).withColumns(
        {
            "second": epoch_second(col("action_time")),
            "action_date": substring("action_time", 1, 10),
        }
    )


def filter_page_views(visits: DataFrame) -> DataFrame:
    """Drop rows with a null session, page or timestamp. Malformed timestamps are kept and compared as strings."""
    return visits.dropna(subset=["session_id", "page_id", "action_time"])


def build_session_paths(page_views: DataFrame, *tie_breakers: str) -> SlicedWindow:
    """Build a per-session window ordered by the ``action_time`` string, then ``page_id`` and ``tie_breakers``."""
    sort_keys = ["action_time", "page_id", *tie_breakers]
    return SlicedWindow.of(
        page_views.select("session_id", *sort_keys), "session_id", sort_keys
    )


def get_page_transitions(visits: DataFrame) -> DataFrame:
    """Return each page view with its ``next_page_id``, which is null for the last view in a session."""
    return (
        build_session_paths(filter_page_views(visits))
        .measure(next_page_id=lead("page_id"))
        .rows
    )


def build_timed_paths(visits: DataFrame) -> SlicedWindow:
    """Build a per-session window over page views with valid timestamps, ordered by ``second``, then ``page_id``."""
    second = epoch_second(col("action_time")).alias("second")
    page_views = visits.select(
        "session_id",
        second,
        "page_id",
        has_valid_time("session_id", "page_id").alias("usable"),
    )
    return SlicedWindow.of(
        page_views, "session_id", ["second", "page_id"], only="usable"
    )


def compute_dwell_times(paths: SlicedWindow) -> DataFrame:
    """Return ``page_id`` and ``dwell_ms`` (time until the next action) for all but each session's last action."""
    steps = paths.measure(next_second=lead("second")).rows
    return steps.where(col("next_second").isNotNull()).select(
        "page_id", dwell_ms().alias("dwell_ms")
    )


def dwell_ms() -> Column:
    return (col("next_second") - col("second")) * 1000


def number_session_steps(visits: DataFrame) -> SlicedWindow:
    """Add the per-session ``step_no``, ``next_page_id`` and ``next_second`` to page views with valid timestamps."""
    return build_timed_paths(visits).measure(
        step_no=row_number(), next_page_id=lead("page_id"), next_second=lead("second")
    )
