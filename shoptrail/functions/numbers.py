"""Arithmetic whose result does not depend on the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, raise_error, when


def parse_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null for anything else, including whitespace padding."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def widen_for_sum(number: Column) -> Column:
    """Cast a bigint to a decimal wide enough that partial sums cannot overflow in any aggregation order."""
    return number.cast("decimal(28,0)")


def narrow_to_long(total: Column) -> Column:
    """Cast a widened sum back to bigint, failing the job on overflow."""
    return coalesce(
        total.try_cast("bigint"), raise_error(lit("a total does not fit in 64 bits"))
    )


def floor_div(number: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity; exact for numbers below 2**53."""
    return floor(number / divisor)
