"""Predicates that classify visit log rows by action type.

A row has at most one type: a click if it has a clicked category, otherwise an order if it has
ordered categories, otherwise a payment if it has paid categories. The predicates never return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

NOT_CLICKED = -1


def is_click() -> Column:
    return col("click_category_id").isNotNull() & (
        col("click_category_id") != NOT_CLICKED
    )


def is_order() -> Column:
    return ~is_click() & col("order_category_ids").isNotNull()


def is_payment() -> Column:
    return (
        ~is_click()
        & col("order_category_ids").isNull()
        & col("pay_category_ids").isNotNull()
    )


def is_product_click() -> Column:
    return col("click_product_id").isNotNull() & (
        col("click_product_id") != NOT_CLICKED
    )
