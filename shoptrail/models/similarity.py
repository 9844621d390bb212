"""Item-to-item similarity for finding substitute products, based on click co-occurrence within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.functions.times import epoch_second
from shoptrail.models.comparisons import find_top_comparisons
from shoptrail.operators.joins import lookup_join, shuffle_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.plans.products import summarize_product_clicks, extract_product_clicks
from shoptrail.plans.visits import has_valid_time
from shoptrail.scratch import materialize, materialize_with_metric
from shoptrail.session import get_shuffle_partitions

# Products are compared in single-category blocks: minimum block count and approximate maximum audience per block.
MIN_BLOCKS = 64
MAX_BLOCK_AUDIENCE = 250_000

# Cap on the overdispersion estimate, so that the popularity prior always weighs at least as much as one comparison.
MAX_AFFINITY = 0.5


def similar_products(
    visits: DataFrame, catalogue: DataFrame, count: int = 5
) -> DataFrame:
    """Return the ``count`` most similar products in the same category for each clicked catalogue product.

    A comparison is a session clicking two products in the same category within ten minutes of each other.
    ``similarity`` estimates the share of a product's comparisons that involve the other product.
    All comparisons are counted, but shares are shrunk towards the category's audience shares by an amount estimated
    from the data. Products with little data fall back to the most popular products, with 0 ``sessions``.
    """
    # A trail is one session's clicks in one category. It is only used as a key, so hash it to reduce shuffle size.
    trail = xxhash64("session_id", "category").alias("trail")
    # Clicks without a valid timestamp cannot be paired, but still count towards the product's audience.
    event_time = when(has_valid_time(), epoch_second(col("action_time"))).alias(
        "second"
    )
    session_clicks = extract_product_clicks(visits.where(col("session_id").isNotNull()))
    clicks = materialize(
        session_clicks.select(trail, event_time, "product_id", "category")
    )
    products = summarize_product_clicks(clicks.drop("second").distinct()).join(
        catalogue, "product_id", "left_semi"
    )
    products, total_audience = materialize_with_metric(products, F.sum("audience"))
    products = materialize(
        _with_audience_shares(
            products, min(MAX_BLOCK_AUDIENCE, (total_audience or 1) / MIN_BLOCKS)
        )
    )
    priors = products.select(
        col("product_id").alias("similar_product_id"),
        "category",
        col("share").alias("prior"),
    )

    num_partitions = max(
        get_shuffle_partitions(visits.sparkSession),
        (total_audience or 0) // MAX_BLOCK_AUDIENCE,
    )
    observed_pairs = materialize(
        find_top_comparisons(clicks, products, count, num_partitions)
    )
    popularity_order = [desc("prior"), "similar_product_id"]
    popular_products = top_n_per_group(
        priors, ["category"], popularity_order, count + 1
    ).drop("ranking")
    fallback_pairs = lookup_join(
        products.select("product_id", "category"), popular_products, ["category"]
    )
    fallback_pairs = fallback_pairs.where(
        col("product_id") != col("similar_product_id")
    )
    unseen_pairs = shuffle_join(
        fallback_pairs,
        observed_pairs,
        ["product_id", "similar_product_id"],
        "left_anti",
    )
    candidates = observed_pairs.unionByName(
        unseen_pairs.withColumn("sessions", lit(0)), allowMissingColumns=True
    )
    totals = _aggregate_comparisons(observed_pairs)
    overdispersion = _estimate_overdispersion(
        shuffle_join(totals, products, ["product_id"])
    )
    smoothed_count = overdispersion * col("sessions") + (1 - overdispersion) * col(
        "prior"
    )
    similarity = smoothed_count / (
        overdispersion * coalesce("comparisons", lit(0)) + 1 - overdispersion
    )
    scored = shuffle_join(candidates, totals, ["product_id"], "left").withColumn(
        "similarity", similarity
    )
    nearest = top_n_per_group(
        scored, ["product_id"], [desc("similarity"), *popularity_order], count
    )
    product_names = catalogue.select("product_id", "product_name")
    for prefix in ("product", "similar_product"):
        nearest = lookup_join(
            nearest,
            product_names.toDF(f"{prefix}_id", f"{prefix}_name"),
            [f"{prefix}_id"],
        )
    return nearest.select(
        "product_id",
        "product_name",
        "similar_product_id",
        "similar_product_name",
        "ranking",
        "sessions",
        "similarity",
    )


def _with_audience_shares(products: DataFrame, audience_per_block: float) -> DataFrame:
    """Compute each product's ``share`` of its category's audience, along with ``chance`` and ``block``.

    ``chance`` is the probability that two audience-weighted draws from the category's other products match.
    ``block`` is a hash bucket, with one bucket per ``audience_per_block`` of the category's audience.
    """
    audience = col("audience").cast("double")
    categories = products.groupBy("category").agg(
        F.sum(audience).alias("total"), F.sum(audience**2).alias("squares")
    )
    share = (audience / col("total")).alias("share")
    match_prob = try_divide(
        col("squares") - audience**2, (col("total") - audience) ** 2
    ).alias("chance")
    block = pmod(xxhash64("product_id"), ceil(col("total") / audience_per_block)).alias(
        "block"
    )
    return lookup_join(products, categories, ["category"]).select(
        "product_id", "category", share, match_prob, block
    )


def _aggregate_comparisons(observed_pairs: DataFrame) -> DataFrame:
    """Count each product's ``comparisons`` and the ordered pairs of them with the same other product (``agreeing``)."""
    comparisons = col("partners") * col("sessions")
    matching_pairs = comparisons.cast("double") * (col("sessions") - 1)
    return observed_pairs.groupBy("product_id").agg(
        F.sum(comparisons).alias("comparisons"), F.sum(matching_pairs).alias("agreeing")
    )


def _estimate_overdispersion(products: DataFrame) -> float:
    """Estimate Dirichlet-multinomial overdispersion by the method of moments, clipped to ``[0, MAX_AFFINITY]``.

    It measures how much more often than chance two comparisons of a product involve the same other product,
    and determines the weight of observed counts relative to the prior.
    """
    total = col("comparisons").cast("double")
    match_prob = col("chance")
    match_rate = when(total > 1, col("agreeing") / (total * (total - 1)))
    weight = total - 1
    estimate = products.agg(
        try_divide(
            F.sum(weight * (match_rate - match_prob)), F.sum(weight * (1 - match_prob))
        )
    )
    return min(max(estimate.first()[0] or 0.0, 0.0), MAX_AFFINITY)
