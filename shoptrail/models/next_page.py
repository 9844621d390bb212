"""Next-page prediction for visitor sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from shoptrail.functions.times import epoch_second
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordered import lead, row_number, lag
from shoptrail.plans.visits import build_timed_paths
from shoptrail.scratch import materialize

# Weight of the first-order prior, in pseudo-observations, when smoothing second-order transition counts.
PRIOR_WEIGHT = 50


def predict_next_pages(visits: DataFrame, train_cutoff: str) -> DataFrame:
    """Return the predicted and actual next page for each non-final action at or after ``train_cutoff``.

    The model is a second-order Markov chain smoothed towards a first-order chain, so the previous page
    overrides the current page's most frequent successor only on strong evidence. For pages unseen
    in training, the prediction falls back to the previous page.
    """
    paths = build_timed_paths(visits).measure(
        step_no=row_number(),
        came_from=lag("page_id"),
        next_page_id=lead("page_id"),
        next_second=lead("second"),
    )
    transitions = materialize(paths.rows.where(col("next_page_id").isNotNull()))
    cutoff = epoch_second(lit(train_cutoff))
    train_df = transitions.where(col("next_second") < cutoff)
    trigram_counts = materialize(
        train_df.groupBy("came_from", "page_id", "next_page_id").count()
    )

    bigram_counts = trigram_counts.groupBy("page_id", "next_page_id").agg(
        F.sum("count").alias("moves")
    )
    page_stats = materialize(
        bigram_counts.groupBy("page_id").agg(
            F.min(struct(-col("moves"), "next_page_id"))["next_page_id"].alias("usual"),
            F.max("moves").alias("usual_moves"),
            F.sum("moves").alias("all_moves"),
        )
    )
    score = col("count") + PRIOR_WEIGHT * (col("moves") - col("usual_moves")) / col(
        "all_moves"
    )
    overrides = (
        lookup_join(
            trigram_counts.join(bigram_counts, ["page_id", "next_page_id"]),
            page_stats,
            ["page_id"],
        )
        .where(score > 0)
        .groupBy("came_from", "page_id")
        .agg(
            F.min(struct(-score, "next_page_id"))["next_page_id"].alias("given_origin")
        )
    )

    test_df = lookup_join(
        transitions.where(col("second") >= cutoff), page_stats, ["page_id"], "left"
    )
    predicted = coalesce("given_origin", "usual", "came_from", "page_id").alias(
        "predicted_page_id"
    )
    return lookup_join(test_df, overrides, ["came_from", "page_id"], "left").select(
        "session_id", "step_no", "page_id", "next_page_id", predicted
    )
