"""Clustering users by the categories that they click."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordered import SlicedWindow, row_number
from shoptrail.plans.users import count_user_category_clicks
from shoptrail.scratch import materialize, materialize_with_metric

MAX_ITERATIONS = 60
USERS_PER_PARTITION = 20_000


def segment_users_by_interest(
    visits: DataFrame, num_segments: int = 8, min_clicks: int = 5, seed: int = 7
) -> DataFrame:
    """Assign a ``segment`` to each user with at least ``min_clicks``, using k-means on per-category click shares."""
    clicks = materialize(count_user_category_clicks(visits))
    categories = materialize(clicks.select("category_id").distinct())
    category_indices, num_categories = materialize_with_metric(
        SlicedWindow.of(categories, None, ["category_id"])
        .measure(axis=row_number())
        .rows,
        count("*"),
    )
    users, num_users = materialize_with_metric(
        lookup_join(clicks, category_indices, ["category_id"])
        .groupBy("user_id")
        .agg(
            map_from_entries(collect_list(struct("axis", "clicks"))).alias("by_axis"),
            F.sum("clicks").alias("clicks"),
        )
        .where(col("clicks") >= min_clicks),
        count("*"),
    )
    if not num_users:
        return users.select("user_id", "clicks", lit(0).alias("segment"))

    shares = transform(
        sequence(lit(1).cast("bigint"), lit(num_categories).cast("bigint")),
        lambda index: coalesce(try_element_at("by_axis", index), lit(0))
        / col("clicks"),
    )
    features = users.select(
        "user_id", "clicks", array_to_vector(shares).alias("features")
    )
    # K-means initialization samples by position, so reproducible runs need deterministic partitioning and row order.
    train_df = features.repartition(
        num_users // USERS_PER_PARTITION + 1, "user_id"
    ).sortWithinPartitions("user_id")
    model = KMeans(
        k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="segment"
    ).fit(train_df)
    return model.transform(features).drop("features")
