"""Ad click fraud scoring from behavioural features and a labelled subset of users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log, log1p, pmod, substring

from shoptrail.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from shoptrail.models.scoring import with_scores
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordered import SlicedWindow, lead, lag
from shoptrail.scratch import materialize

# Users whose id ends in one of these suffixes are held out of training for model evaluation.
HELD_OUT_SUFFIXES = ("0", "1", "2")

# Consecutive click intervals within this relative tolerance suggest automated clicking.
STEADY_TOLERANCE = 0.2

NIGHT_ENDS_MS = 6 * HOUR_MS


def score_clickers(clicks: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each clicking user's total ``clicks``, ``held_out`` flag and fraud ``score`` from 0 to 1."""
    events = materialize(
        clicks.groupBy("userid", "ts_ms", "adid").agg(count("*").alias("copies"))
    )
    features = (
        _volume_features(events)
        .join(_click_interval_features(events), "userid")
        .join(_simultaneous_click_features(events), "userid", "left")
        .fillna(0)
    )
    is_held_out = substring("userid", -1, 1).isin(*HELD_OUT_SUFFIXES)
    usable_labels = labels.where(~is_held_out & col("is_fraud").isin(0, 1))
    training_labels = usable_labels.select(
        "userid", (col("is_fraud") == 1).alias("label")
    )
    feature_cols = [
        name for name in features.columns if name not in ("userid", "clicks")
    ]
    scored = with_scores(
        features.join(training_labels, "userid", "left"), feature_cols, penalty=1e-4
    )
    return scored.select("userid", "clicks", is_held_out.alias("held_out"), "score")


def _volume_features(events: DataFrame) -> DataFrame:
    """Compute per-user features for click volume, ad concentration and the share of clicks at night."""
    is_night = pmod("ts_ms", lit(DAY_MS)) < NIGHT_ENDS_MS
    per_ad = events.groupBy("userid", "adid").agg(
        F.sum("copies").alias("clicks"), count_if(is_night).alias("at_night")
    )
    total_clicks = F.sum("clicks")
    return per_ad.groupBy("userid").agg(
        total_clicks.alias("clicks"),
        log(total_clicks).alias("volume"),
        log(count("*")).alias("ads"),
        log(F.max("clicks")).alias("favourite_ad"),
        (F.sum("at_night") / (total_clicks + 5)).alias("night_share"),
    )


def _click_interval_features(events: DataFrame) -> DataFrame:
    """Compute per-user features for the frequency of short and of regular intervals between clicks."""
    user_window = SlicedWindow.of(events, "userid", ["ts_ms", "adid"])
    windowed = user_window.measure(previous=lag("ts_ms"), next=lead("ts_ms")).rows
    next_interval = col("next") - col("ts_ms")
    prev_interval = col("ts_ms") - col("previous")
    conditions = {
        "quick": next_interval < MINUTE_MS / 6,
        "close": next_interval < 5 * MINUTE_MS,
        "steady": F.abs(next_interval - prev_interval)
        < STEADY_TOLERANCE * next_interval,
    }
    return windowed.groupBy("userid").agg(
        *[log1p(count_if(cond)).alias(name) for name, cond in conditions.items()],
        *[
            (count_if(cond) / (count("*") + 5)).alias(f"{name}_share")
            for name, cond in conditions.items()
        ],
    )


def _simultaneous_click_features(events: DataFrame) -> DataFrame:
    """Compute each user's log count of clicks that match another user's click on ad and millisecond.

    Users with no such clicks are omitted.
    """
    join_keys = ["ts_ms", "adid"]
    shared_keys = materialize(
        events.groupBy(*join_keys).count().where(col("count") > 1)
    )
    simultaneous_clicks = lookup_join(events, shared_keys, join_keys, "left_semi")
    return simultaneous_clicks.groupBy("userid").agg(
        log1p(count("*")).alias("lockstep")
    )
