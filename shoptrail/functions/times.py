"""Conversions between timestamp strings and epoch values. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    substring,
    timestamp_add,
    unix_date,
)

from shoptrail.functions.numbers import floor_div

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# yyyy-MM-dd HH:mm:ss
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def is_valid_time(text: Column) -> Column:
    """Return true for a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``; never null."""
    return text.rlike(_TIMESTAMP_PATTERN) & text.try_cast("date").isNotNull()


def epoch_second(valid_time: Column) -> Column:
    """Compute epoch seconds field by field, because Spark's timestamp differences depend on the session time zone."""
    epoch_day = unix_date(valid_time.try_cast("date")).cast("bigint")
    hour, minute, second = (
        valid_time.substr(start, 2).try_cast("int") for start in (12, 15, 18)
    )
    return epoch_day * DAY_SECONDS + hour * HOUR_SECONDS + minute * 60 + second


def format_timestamp(epoch_seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return timestamp_add("SECOND", epoch_seconds, _epoch()).cast("string")


def format_hour(epoch_hours: Column) -> Column:
    """Format hours since the epoch as ``yyyy-MM-dd HH``."""
    return substring(format_timestamp(epoch_hours * HOUR_SECONDS), 1, 13)


def format_date(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd``."""
    return date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int")).cast("string")


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
