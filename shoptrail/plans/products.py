"""Product reports: action counts, rankings by area and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)

from shoptrail.functions.actions import NOT_CLICKED, is_product_click
from shoptrail.functions.text import distinct_items
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.overlap import find_frequent_pairs
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.scratch import materialize_with_metric


def extract_product_clicks(visits: DataFrame) -> DataFrame:
    """Return product click rows with a ``product_id`` and a non-null ``category``."""
    clicks = visits.where(is_product_click()).withColumnRenamed(
        "click_product_id", "product_id"
    )
    return clicks.withColumn(
        "category", coalesce("click_category_id", lit(NOT_CLICKED))
    )


def summarize_product_clicks(clicks: DataFrame) -> DataFrame:
    """Return each product's most frequent ``category`` and its click count (``audience``).

    ``clicks`` is the output of :func:`extract_product_clicks`.
    """
    top_category = F.min(
        struct(col("category") == NOT_CLICKED, -col("count"), "category")
    )["category"]
    counts = clicks.groupBy("product_id", "category").count()
    return counts.groupBy("product_id").agg(
        top_category.alias("category"), F.sum("count").alias("audience")
    )


def rank_products_by_area(
    visits: DataFrame, cities: DataFrame, products: DataFrame, count: int = 3
) -> DataFrame:
    """Return the most clicked products per area, with each product's top city and that city's share of clicks."""
    city_counts = (
        extract_product_clicks(visits).groupBy("city_id", "product_id").count()
    )
    top_city = F.min(struct(-col("count"), "city_id"))["city_id"]
    area_counts = (
        lookup_join(city_counts, cities.where(col("area").isNotNull()), ["city_id"])
        .groupBy("area", "product_id")
        .agg(
            F.sum("count").alias("clicks"),
            top_city.alias("top_city_id"),
            (F.max("count") / F.sum("count")).alias("top_city_share"),
        )
    )
    return (
        top_n_per_group(area_counts, ["area"], [desc("clicks"), "product_id"], count)
        .join(products, "product_id", "left")
        .select(
            "area",
            "ranking",
            "product_id",
            "product_name",
            "clicks",
            "top_city_id",
            "top_city_share",
        )
    )


def count_product_actions(visits: DataFrame, products: DataFrame) -> DataFrame:
    """Add click, order and payment counts to ``products``. A visit row can count towards several action types."""
    ids_by_metric = {
        "click_count": array(
            when(is_product_click(), col("click_product_id").cast("string"))
        ),
        "order_count": split("order_product_ids", ","),
        "pay_count": split("pay_product_ids", ","),
    }
    id_arrays = array(*[ids.alias(name) for name, ids in ids_by_metric.items()])
    counts = (
        visits.select(posexplode(id_arrays).alias("kind", "items"))
        .select("kind", explode("items").alias("item"))
        .where(col("item").isNotNull())
        .groupBy("item")
        .agg(
            *[
                count_if(col("kind") == index).alias(name)
                for index, name in enumerate(ids_by_metric)
            ]
        )
    )
    products_with_counts = products.join(
        counts, col("product_id").cast("string") == col("item"), "left"
    )
    return products_with_counts.drop("item").fillna(0, list(ids_by_metric))


def find_copurchased_pairs(visits: DataFrame) -> DataFrame:
    """Find product pairs that appear in at least two orders, with their lift (observed / expected co-occurrence)."""
    orders = visits.where(col("order_product_ids").isNotNull())
    baskets, basket_count = materialize_with_metric(
        orders.groupBy(distinct_items(col("order_product_ids")).alias("items"))
        .agg(F.count("*").alias("copies"))
        .where(size("items") > 0),
        F.sum("copies"),
    )
    item_support = (
        baskets.select(explode("items").alias("item"), "copies")
        .groupBy("item")
        .agg(F.sum("copies"))
    )
    pairs = find_frequent_pairs(baskets)
    for side in ("a", "b"):
        pairs = lookup_join(pairs, item_support.toDF(side, f"holding_{side}"), [side])
    lift = col("baskets") / col("holding_a") * (basket_count or 0) / col("holding_b")
    return pairs.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        "baskets",
        lift.alias("lift"),
    )
