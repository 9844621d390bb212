"""Mobile traffic per phone, parsed from tab-separated log lines with a variable number of fields.

The phone number is the second field. Optional fields follow it, so upload and download bytes are indexed from
the end, as the third-last and second-last fields. Parsing and aggregation also work on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    explode,
    get,
    lit,
    sequence,
    size,
    struct,
    try_element_at,
    when,
)

from shoptrail.functions.numbers import narrow_to_long, parse_long, widen_for_sum
from shoptrail.functions.text import split_fields
from shoptrail.operators.ordered import SlicedWindow, row_number, running_sum
from shoptrail.scratch import materialize

MIN_FIELDS = 5
RECORD_COLUMNS = ("phone", "up_bytes", "down_bytes")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding ``reject_reason`` and the record columns, which are null for rejected lines."""
    fields = col("_fields")
    # The generator blocks predicate pushdown, so filters reuse these fields instead of re-splitting per predicate.
    with_fields = lines.withColumn(
        "_fields", explode(array(split_fields(col("line"), "\t")))
    )
    parsed = with_fields.withColumns(
        {
            "phone": get(fields, 1),
            "up_bytes": parse_long(try_element_at(fields, lit(-3))),
            "down_bytes": parse_long(try_element_at(fields, lit(-2))),
        }
    )
    has_invalid_number = col("up_bytes").isNull() | col("down_bytes").isNull()
    reject_reason = when(size(fields) < MIN_FIELDS, "too_few_fields").when(
        has_invalid_number, "bad_number"
    )
    is_valid = col("reject_reason").isNull()
    return (
        parsed.withColumn("reject_reason", reject_reason)
        .withColumns({name: when(is_valid, col(name)) for name in RECORD_COLUMNS})
        .drop("_fields")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, unchanged, with their ``reject_reason``."""
    return (
        parse_lines(lines).where(col("reject_reason").isNotNull()).drop(*RECORD_COLUMNS)
    )


def sum_traffic_by_phone(lines: DataFrame) -> DataFrame:
    """Return the ``records`` count and overflow-safe ``up`` and ``down`` byte sums per phone.

    Rejected lines are grouped under a null phone: dropping that row is cheaper than parsing each number twice.
    """
    return _aggregate_traffic(parse_lines(lines), "phone").where(col("records") > 0)


def sum_traffic_with_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the results of :func:`sum_traffic_by_phone` and :func:`get_rejected_lines` in a single pass.

    Each distinct rejected line forms its own group, and duplicates are restored after aggregation.
    """
    reject_key = when(
        col("reject_reason").isNotNull(), struct(*lines.columns, "reject_reason")
    ).alias("rejected")
    totals = materialize(
        _aggregate_traffic(parse_lines(lines), "phone", reject_key, copies=count("*"))
    )
    rejected = totals.where(col("records") == 0).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return totals.where(col("records") > 0), rejected.select("rejected.*")


def _aggregate_traffic(
    parsed: DataFrame, *group_keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    sums = {
        direction: F.sum(widen_for_sum(col(f"{direction}_bytes")))
        for direction in ("up", "down")
    }
    aggs = {"records": count("up_bytes"), **sums, **extra_aggs}
    return parsed.groupBy(*group_keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def compute_byte_totals(sums: DataFrame) -> DataFrame:
    """Convert the output of :func:`sum_traffic_by_phone` to upload, download and total bytes.

    The job fails if a total overflows 64 bits.
    """
    up, down = col("up"), col("down")
    totals = {
        "up_bytes": narrow_to_long(up),
        "down_bytes": narrow_to_long(down),
        "total_bytes": narrow_to_long(up + down),
    }
    return sums.withColumns(totals).select("phone", "records", *totals)


def rank_phones_by_traffic(lines: DataFrame) -> DataFrame:
    """Rank all phones by descending traffic, adding ``ranking`` and the cumulative ``running_bytes``."""
    totals = materialize(
        sum_traffic_by_phone(lines).select(
            "phone", narrow_to_long(col("up") + col("down")).alias("total_bytes")
        )
    )
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    window = SlicedWindow.of(
        totals.withColumn("reversed", bitwise_not("total_bytes")),
        None,
        ["reversed", "phone"],
    )
    ranked = window.measure(
        ranking=row_number(), running=running_sum(widen_for_sum(col("total_bytes")))
    ).rows
    return ranked.select(
        "phone",
        "ranking",
        "total_bytes",
        narrow_to_long(col("running")).alias("running_bytes"),
    )
