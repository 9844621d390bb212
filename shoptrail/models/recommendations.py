"""Product recommendations from the clicks of users with similar preferences.

Users are clustered into a few groups, each with its own distribution over categories (a mixture of
multinomials). Recommendations can therefore include categories that a user never visited but their group prefers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    desc,
    explode,
    get,
    least,
    lit,
    log,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
    zip_with,
)

from shoptrail.functions.constants import array_literal
from shoptrail.functions.numbers import floor_div
from shoptrail.operators.joins import lookup_join, shuffle_join
from shoptrail.operators.ordered import SlicedWindow, row_number
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.plans.products import summarize_product_clicks, extract_product_clicks
from shoptrail.plans.visits import get_timed_actions
from shoptrail.scratch import materialize, materialize_with_metric, materialize_balanced

PREFERENCE_GROUPS = 16

# Weight of the global prior, as a pseudo-count of clicks, when smoothing each group's preferences.
GLOBAL_PREFERENCE_WEIGHT = 20

# Maximum number of ranks exploded from a single row.
RANKS_PER_BLOCK = 4_096


def recommend(visits: DataFrame, train_cutoff: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` unclicked products for each user with a product click before ``train_cutoff``.

    Each group has one ranking of all products. A user's top unclicked products rank no lower than ``count``
    plus the number of products they clicked, so the result is exact without scoring all products per user.
    """
    clicks = extract_product_clicks(get_timed_actions(visits, "user_id")).where(
        col("action_time") < train_cutoff
    )
    clicked = materialize(
        clicks.groupBy("user_id", "product_id").agg(F.max("category").alias("category"))
    )
    products = materialize_balanced(summarize_product_clicks(clicked))
    interests = materialize(
        shuffle_join(clicked.drop("category"), products, ["product_id"])
        .groupBy("user_id", "category")
        .agg(F.count("*").alias("products"))
    )
    assignments = materialize(
        _assign_likeliest_groups(
            interests,
            _estimate_group_preferences(interests, _initialize_groups(interests)),
        )
    )
    rankings = _rank_products_by_group(
        products, _estimate_group_preferences(interests, assignments)
    )

    candidates = shuffle_join(
        _explode_ranks(assignments, col("products") + count),
        rankings,
        ["group", "place"],
    )
    unclicked = shuffle_join(
        candidates, clicked, ["user_id", "product_id"], "left_anti"
    )
    return top_n_per_group(unclicked, ["user_id"], ["place"], count).select(
        "user_id", "ranking", "product_id"
    )


def _interest_weight() -> Column:
    """Scale product counts sublinearly: visitors tend to stay in a category, so raw counts overstate interest."""
    return sqrt("products")


def _initialize_groups(interests: DataFrame) -> DataFrame:
    """Seed one ``group`` per top category with the users whose favourite it is. All other users get -1."""
    sizes = interests.groupBy("category").agg(F.sum("products").alias("size"))
    top_categories = [
        row.category
        for row in sizes.orderBy(desc("size"), "category").take(PREFERENCE_GROUPS)
    ]
    favourite_category = F.min(struct(-col("products"), "category"))["category"]
    group = (
        array_position(array_literal(top_categories, "bigint"), favourite_category) - 1
    )
    return interests.groupBy("user_id").agg(group.alias("group"))


def _estimate_group_preferences(
    interests: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return each category's ``size`` and ``shares``, its smoothed share of each group's interest."""
    by_group = [
        F.sum(when(col("group") == group, _interest_weight()).otherwise(0))
        for group in range(PREFERENCE_GROUPS)
    ]
    categories, (global_size, *group_sizes) = materialize_with_metric(
        shuffle_join(interests, assignments.select("user_id", "group"), ["user_id"])
        .groupBy("category")
        .agg(F.sum("products").alias("size"), array(*by_group).alias("by_group")),
        struct(
            F.sum("size"),
            *[F.sum(get("by_group", group)) for group in range(PREFERENCE_GROUPS)],
        ),
    )
    prior = GLOBAL_PREFERENCE_WEIGHT * col("size") / (global_size or 1)
    shares = zip_with(
        "by_group",
        array_literal(group_sizes, "double"),
        lambda weight, total: (weight + prior) / (total + GLOBAL_PREFERENCE_WEIGHT),
    )
    return categories.select("category", "size", shares.alias("shares"))


def _assign_likeliest_groups(interests: DataFrame, preferences: DataFrame) -> DataFrame:
    """Return each user's maximum-likelihood ``group`` and number of clicked ``products``."""
    log_likelihoods = array(
        *[
            F.sum(_interest_weight() * log(get("shares", group)))
            for group in range(PREFERENCE_GROUPS)
        ]
    )
    group = (array_position("fits", array_max("fits")) - 1).cast("int")
    return (
        lookup_join(interests, preferences, ["category"])
        .groupBy("user_id")
        .agg(log_likelihoods.alias("fits"), F.sum("products").alias("products"))
        .select("user_id", group.alias("group"), "products")
    )


def _rank_products_by_group(products: DataFrame, preferences: DataFrame) -> DataFrame:
    """Rank products per group (``place``) by category preference times the product's share of its category."""
    exploded = lookup_join(products, preferences, ["category"]).select(
        "*", posexplode("shares").alias("group", "share")
    )
    score = col("share") * col("audience") / col("size")
    scored = exploded.select("group", "product_id", (-score).alias("negated_score"))
    return (
        SlicedWindow.of(scored, "group", ["negated_score", "product_id"])
        .measure(place=row_number())
        .rows
    )


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode to one row per ``place`` from 1 to ``max_rank``, in blocks so that large ranges spread across tasks."""
    blocks = sequence(lit(0), floor_div(max_rank - 1, RANKS_PER_BLOCK))
    start = col("block") * RANKS_PER_BLOCK
    ranks = sequence(start + 1, least(start + RANKS_PER_BLOCK, max_rank))
    return (
        df.withColumn("block", explode(blocks))
        .hint("rebalance")
        .withColumn("place", explode(ranks))
    )
