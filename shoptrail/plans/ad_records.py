"""Parse ad-click feed records: ``<epoch milliseconds> <area> <city> <userid> <adid>``.

Fields are separated by single spaces and may be empty. Trailing empty fields do not count, and fields
after the fifth are ignored. These functions work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, split, unix_micros, when

from shoptrail.functions.times import format_date

TEXT_FIELDS = ("area", "city", "userid", "adid")
CLICK_COLUMNS = ("ts_ms", "click_date", *TEXT_FIELDS)

# Matches the text after the first field in a record with at least five fields.
_TEXT_FIELDS_PATTERN = " [^ ]*+ [^ ]*+ [^ ]*+ ++[^ ]"


def is_ad_click() -> Column:
    return col("value").isNotNull() & col("value").rlike(
        r"\A[0-9]{1,13}" + _TEXT_FIELDS_PATTERN
    )


def reject_reason() -> Column:
    """Return the reason a record fails validation, or null for a valid click."""
    value = col("value")
    reason = (
        when(value.isNull(), "null_value")
        .when(value.rlike(r"\A[^ ]*+" + _TEXT_FIELDS_PATTERN), "bad_time")
        .otherwise("too_few_fields")
    )
    return when(~is_ad_click(), reason)


def parse_records(feed: DataFrame) -> DataFrame:
    """Parse all records, adding ``reject_reason`` and the click columns, which are null for rejected records."""
    records = feed.withColumn("reject_reason", reject_reason())
    return _with_click_columns(
        records, when(col("reject_reason").isNull(), col("value"))
    )


def parse_valid_clicks(feed: DataFrame) -> DataFrame:
    """Return the valid clicks, with ``ts_ms``, its UTC ``click_date`` and the four text fields."""
    return _with_click_columns(feed.where(is_ad_click()), col("value"))


def get_rejected_records(feed: DataFrame) -> DataFrame:
    """Return the invalid records unchanged, with their ``reject_reason``."""
    return feed.where(~is_ad_click()).withColumn("reject_reason", reject_reason())


def is_late_arrival(allowed_lateness_ms: int) -> Column:
    """Return true for clicks that arrived more than ``allowed_lateness_ms`` after their event time."""
    return unix_micros("arrived_at") > (col("ts_ms") + allowed_lateness_ms) * 1000


def _with_click_columns(records: DataFrame, value: Column) -> DataFrame:
    split_records = records.withColumn("_fields", split(value, " ", 6))
    ts_ms = get("_fields", 0).try_cast("bigint")
    text_cols = {
        name: get("_fields", index) for index, name in enumerate(TEXT_FIELDS, start=1)
    }
    return split_records.withColumns(
        {"ts_ms": ts_ms, "click_date": format_date(ts_ms), **text_cols}
    ).drop("_fields")
