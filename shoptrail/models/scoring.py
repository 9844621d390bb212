"""Logistic regression training and scoring on a feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    exp,
    get,
    lit,
    struct,
    unwrap_udt,
    zip_with,
)

from shoptrail.functions.constants import array_literal
from shoptrail.scratch import materialize_with_metric

HASHED_FEATURES = 4_096
MAX_ITERATIONS = 40

# Each iteration launches one task per partition, so partitions must be large enough to justify the overhead.
EXAMPLES_PER_PARTITION = 50_000

# Round weights for deterministic scores: their low-order digits depend on task completion order.
WEIGHT_DECIMALS = 4


def with_scores(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    penalty: float = 1e-3,
) -> DataFrame:
    """Train on rows with a non-null boolean ``label`` and add ``score``, the positive-class probability, to all rows.

    Features are not standardized, so regularization keeps the weights of rare categories near zero; numeric features
    should be of moderate scale. With fewer than two label classes, training is skipped and all rows score 0.5.
    """
    df, (num_examples, num_positives) = materialize_with_metric(
        df, struct(count("label"), count_if("label"))
    )
    if num_positives in (0, num_examples):
        return df.withColumn("score", lit(0.5))
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES,
        inputCols=[*numeric, *categorical],
        categoricalCols=list(categorical),
        outputCol="features",
    )
    labelled = df.where(col("label").isNotNull()).repartition(
        num_examples // EXAMPLES_PER_PARTITION + 1
    )
    train_df = hasher.transform(labelled).withColumn(
        "label", col("label").cast("double")
    )
    model = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=MAX_ITERATIONS, tol=1e-5
    ).fit(train_df)

    # Send only the weights to the executors. The model references its SparkSession, which is not always serializable.
    weights = array_literal(
        model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist(), "double"
    )
    intercept = round(model.intercept, WEIGHT_DECIMALS)
    features = unwrap_udt("features")
    terms = zip_with(
        features["indices"],
        features["values"],
        lambda index, value: get(weights, index) * value,
    )
    log_odds = aggregate(terms, lit(intercept), lambda acc, term: acc + term)
    return hasher.transform(df).select(
        *df.columns, (1 / (1 + exp(-log_odds))).alias("score")
    )
