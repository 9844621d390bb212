"""Flatten orders and payments into line items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shoptrail.operators.joins import lookup_join, conditional_lookup_join
from shoptrail.plans.visits import get_timed_actions

_PRODUCT_LIST_COLUMNS = {"order": "order_product_ids", "pay": "pay_product_ids"}
_ITEM_COLUMNS = (
    "action_date",
    "action_time",
    "session_id",
    "user_id",
    "kind",
    "item",
    "quantity",
)
_PRODUCT_COLUMNS = ("product_name", "extend_info")
_USER_COLUMNS = ("age", "professional", "gender")
_CITY_COLUMNS = ("city_name", "area")


def build_sales_items(
    visits: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Explode each timestamped order and payment into one row per distinct item, with its quantity.

    An item matches a product only if it equals the product ID as a plain decimal string. Product, user and
    city attributes are null when there is no match.
    """
    id_lists = [
        struct(lit(action_type).alias("kind"), col(ids_col).alias("ids"))
        for action_type, ids_col in _PRODUCT_LIST_COLUMNS.items()
    ]
    items = (
        get_timed_actions(
            visits.dropna("all", subset=list(_PRODUCT_LIST_COLUMNS.values()))
        )
        .select("*", inline(array(*id_lists)))
        .withColumn("items", sort_array(array_remove(split("ids", ","), "")))
        .select("*", inline(_runs(col("items"))))
        .select(*_ITEM_COLUMNS, "city_id")
    )
    product_lookup = products.select(
        col("product_id").cast("string").alias("item"), *_PRODUCT_COLUMNS
    )
    items = lookup_join(items, product_lookup, ["item"], "left")
    for join_key, dimension in (
        ("user_id", users.select("user_id", *_USER_COLUMNS)),
        ("city_id", cities),
    ):
        items = conditional_lookup_join(
            items, dimension, join_key, col(join_key).isNotNull()
        )
    return items.select(
        *_ITEM_COLUMNS, *_PRODUCT_COLUMNS, *_USER_COLUMNS, *_CITY_COLUMNS
    )


def _runs(sorted_items: Column) -> Column:
    """Run-length encode a sorted array as (``item``, ``quantity``) structs, within the row to avoid a shuffle."""
    run_starts = array_compact(
        transform(
            sorted_items,
            lambda item, index: when(
                ~item.eqNullSafe(get(sorted_items, index - 1)), index
            ),
        )
    )

    def encode_run(start: Column, end: Column) -> Column:
        quantity = (coalesce(end, size(sorted_items)) - start).cast("bigint")
        return struct(sorted_items[start].alias("item"), quantity.alias("quantity"))

    return zip_with(run_starts, F.slice(run_starts, 2, size(sorted_items)), encode_run)
