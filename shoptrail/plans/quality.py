"""Data quality checks for the visit log and loaded tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    size,
    when,
)

from shoptrail.functions.actions import is_click, is_product_click
from shoptrail.functions.text import is_malformed_id_list
from shoptrail.functions.times import is_valid_time
from shoptrail.operators.joins import conditional_lookup_join

ID_COLUMNS = ("user_id", "page_id", "click_category_id", "click_product_id", "city_id")
LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def _build_validation_rules() -> dict[str, Column]:
    action_flags = [
        is_click(),
        col("order_category_ids").isNotNull(),
        col("pay_category_ids").isNotNull(),
    ]
    return {
        "null_id": greatest(*[col(name).isNull() for name in ID_COLUMNS]),
        "no_session": coalesce("session_id", lit("")) == "",
        "bad_time": ~is_valid_time(col("action_time")),
        "bad_list": greatest(
            *[is_malformed_id_list(col(name)) for name in LIST_COLUMNS]
        ),
        "mixed_kinds": sum(flag.cast("int") for flag in action_flags) >= 2,
        "unknown_user": col("user_id").isNotNull() & col("known_user_id").isNull(),
        "unknown_city": col("city_id").isNotNull() & col("known_city_id").isNull(),
        "unknown_product": is_product_click() & col("known_click_product_id").isNull(),
    }


def with_rule_violations(
    visits: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Add a ``broken_rules`` column listing the validation rules that each visit row violates."""
    dimension_ids = {
        "city_id": cities.select("city_id"),
        "user_id": users.select("user_id"),
        "click_product_id": products.select("product_id"),
    }
    enriched = visits
    for join_key, ids in dimension_ids.items():
        known_ids = ids.toDF(join_key).withColumn(f"known_{join_key}", lit(True))
        needs_lookup = (
            is_product_click()
            if join_key == "click_product_id"
            else col(join_key).isNotNull()
        )
        enriched = conditional_lookup_join(enriched, known_ids, join_key, needs_lookup)
    violations = array_remove(
        array(
            *[
                when(is_violated, name).otherwise("")
                for name, is_violated in _build_validation_rules().items()
            ]
        ),
        "",
    )
    return enriched.select(*visits.columns, violations.alias("broken_rules"))


def count_rule_violations(checked_visits: DataFrame) -> DataFrame:
    """Count the rows that violate each rule, any rule (``quarantined``) and no rule (``clean``)."""
    conditions = {
        name: array_contains("broken_rules", name) for name in _build_validation_rules()
    }
    conditions |= {
        "quarantined": size("broken_rules") > 0,
        "clean": size("broken_rules") == 0,
    }
    return checked_visits.agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    ).unpivot([], list(conditions), "rule_name", "row_count")


def null_profile(rows: DataFrame, table: str) -> DataFrame:
    """Return each column's ``null_count`` along with the table's ``row_count``."""
    null_counts = [count_if(col(name).isNull()).alias(name) for name in rows.columns]
    return (
        rows.agg(count("*").alias("row_count"), *null_counts)
        .unpivot("row_count", rows.columns, "column_name", "null_count")
        .select(
            lit(table).alias("table_name"), "column_name", "row_count", "null_count"
        )
    )
