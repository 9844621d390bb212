"""Hourly ad click forecasting and anomaly detection based on daily seasonality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_millis,
    when,
)

from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import HOUR_MS
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.ad_records import parse_valid_clicks
from shoptrail.scratch import materialize

HOURS_PER_DAY = 24

# Per-day exponential decay factor for weighting history.
DAILY_DECAY = 0.95

# Forecast history starts at this weighted quantile of past click times. Earlier clicks are considered outliers.
OUTLIER_SHARE = 0.005

# Weight of the pool's seasonal profile, in equivalent days of a series' own history.
POOL_WEIGHT_DAYS = 6

# An alert must meet all three thresholds: days of history, absolute z-score and ratio above or below the forecast.
MIN_HISTORY_DAYS = 2
ALERT_DEVIATIONS = 4.0
ALERT_FACTOR = 2.0

# Added to a count before taking its square root in the Anscombe transform.
ANSCOMBE_OFFSET = 0.375

# An alert can only fire if the actual or the expected count reaches this value.
ALERT_FLOOR = (ALERT_DEVIATIONS / 2 + ANSCOMBE_OFFSET**0.5) ** 2 - ANSCOMBE_OFFSET


def hourly_counts(clicks: DataFrame, series_cols: Sequence[str]) -> DataFrame:
    """Count ``clicks`` per series and event-time ``hour``, in hours since the epoch."""
    return clicks.groupBy(
        *series_cols, floor_div(col("ts_ms"), HOUR_MS).alias("hour")
    ).agg(count("*").alias("clicks"))


def forecast_clicks(
    hourly: DataFrame,
    series_cols: Sequence[str],
    pool_cols: Sequence[str],
    first_hour: int,
    hours: range,
) -> DataFrame:
    """Forecast ``expected`` clicks per series for each of the given hours, using all days before that hour's day.

    A single series is sparse per hour of day, so its mean is shrunk towards its share of the mean of its pool
    (all series with the same ``pool_cols`` values) and capped at the series' historical hourly peak.
    History is assumed to start at ``first_hour``. Hours of day in which the pool never had clicks are omitted.
    """
    history = _same_hour_history(hourly, series_cols, first_hour, hours)
    totals = history.groupBy(*series_cols, "day").agg(
        F.sum("usual").alias("total"), F.max("peak").alias("busiest")
    )
    pooled = (
        history.groupBy(*pool_cols, "day", "hour")
        .agg(F.sum("clicks").alias("pooled"))
        .withColumn(
            "pool_total", F.sum("pooled").over(Window.partitionBy(*pool_cols, "day"))
        )
        .where(col("hour").between(hours.start, hours.stop - 1))
    )
    effective_days = _total_history_weight(first_hour)
    prior = col("total") / col("pool_total") * col("pooled") / effective_days
    expected = (coalesce("usual", lit(0)) + POOL_WEIGHT_DAYS * prior) / (
        effective_days + POOL_WEIGHT_DAYS
    )
    grid = lookup_join(totals, pooled, [*pool_cols, "day"]).join(
        history, [*series_cols, "day", "hour"], "left"
    )
    return grid.select(
        *series_cols, "hour", least(expected, col("busiest")).alias("expected")
    )


def forecast_for_alerts(
    hourly: DataFrame,
    series_cols: Sequence[str],
    pool_cols: Sequence[str],
    first_hour: int,
    hours: range,
) -> DataFrame:
    """Run :func:`forecast_clicks` for series that have ever had enough volume for a drop to be detectable."""
    expected = forecast_clicks(
        _merge_low_volume_series(hourly, series_cols, pool_cols),
        series_cols,
        pool_cols,
        first_hour,
        hours,
    )
    return expected.dropna(subset=list(series_cols))


def detect_anomalies(
    observed: DataFrame,
    expected: DataFrame,
    series_cols: Sequence[str],
    first_hour: int,
) -> DataFrame:
    """Return the hours in which a series has a ``surge`` or a ``drop``, with the z-score in ``deviations``."""
    clicks = col("clicks")
    baseline = col("expected")
    effective_days = _total_history_weight(first_hour)
    return (
        observed.join(expected, [*series_cols, "hour"], "full")
        .fillna(0, ["clicks", "expected"])
        .where(_days_of_history(first_hour) >= MIN_HISTORY_DAYS)
        .withColumns(
            {
                "deviations": _z_score(clicks, baseline, effective_days),
                "kind": _alert_kind(clicks, baseline, effective_days),
            }
        )
        .where(col("kind").isNotNull())
    )


def area_forecast(feed: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each area's actual hourly clicks on the feed's latest arrival day, with a forecast from earlier days."""
    last_hour = feed.agg(F.max(floor_div(unix_millis("arrived_at"), HOUR_MS))).first()[
        0
    ]
    midnight = (last_hour or 0) // HOURS_PER_DAY * HOURS_PER_DAY
    areas = cities.where(col("area").isNotNull()).select("area").distinct()
    hourly = materialize(
        hourly_counts(parse_valid_clicks(feed), ["area"]).join(
            areas, "area", "left_semi"
        )
    )
    weight = F.round(
        1000 * col("clicks") * _weight(lit(midnight // HOURS_PER_DAY))
    ).cast("bigint")
    history = hourly.where(col("hour") < midnight)
    first_hour = history.agg(ceil(percentile("hour", OUTLIER_SHARE, weight))).first()[0]
    forecasts = forecast_clicks(
        hourly, ["area"], [], first_hour or 0, range(midnight, midnight + HOURS_PER_DAY)
    )
    return (
        areas.withColumn(
            "hour_of_day", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
        )
        .withColumn("hour", col("hour_of_day").cast("bigint") + midnight)
        .join(hourly, ["area", "hour"], "left")
        .join(forecasts, ["area", "hour"], "left")
        .select(
            "area",
            "hour_of_day",
            col("clicks").alias("actual_clicks"),
            col("expected").alias("forecast"),
        )
        .fillna(0)
    )


def _same_hour_history(
    hourly: DataFrame, series_cols: Sequence[str], first_hour: int, hours: range
) -> DataFrame:
    """For each ``hour`` of the forecast days, return the weighted ``clicks`` and ``peak`` at that hour on earlier days.

    ``usual`` is the same weighted sum, except that if the largest contributor was a surge, it is replaced with the
    mean of the other days. Otherwise, the days after a surge would look like drops.
    """
    first_day = greatest(
        floor_div(col("hour"), HOURS_PER_DAY) + 1, lit(hours.start // HOURS_PER_DAY)
    )
    last_day = lit((hours.stop - 1) // HOURS_PER_DAY)
    weighted_clicks = col("clicks") * col("weight")
    history = (
        hourly.where(first_day <= last_day)
        .withColumn("day", explode(sequence(first_day, last_day)))
        .withColumn("weight", _weight(col("day")))
        .where(col("weight") > 0)
        .groupBy(
            *series_cols,
            "day",
            (col("day") * HOURS_PER_DAY + col("hour") % HOURS_PER_DAY).alias("hour"),
        )
        .agg(
            F.sum(weighted_clicks).alias("clicks"),
            F.max("clicks").alias("peak"),
            F.max(struct(weighted_clicks.alias("share"), "clicks", "weight")).alias(
                "heaviest"
            ),
        )
    )
    effective_days = _total_history_weight(first_hour)
    other_days_weight = when(
        _days_of_history(first_hour) > 1, effective_days - col("heaviest.weight")
    )
    other_days_mean = (col("clicks") - col("heaviest.share")) / other_days_weight
    was_surge = (
        _alert_kind(col("heaviest.clicks"), other_days_mean, other_days_weight)
        == "surge"
    )
    return history.withColumn(
        "usual",
        when(was_surge, other_days_mean * effective_days).otherwise(col("clicks")),
    )


def _z_score(clicks: Column, expected: Column, effective_days: Column) -> Column:
    """Return the z-score of a count against an expected value estimated from ``effective_days`` of history.

    The square-root transform stabilizes the variance of Poisson counts (Anscombe, 1948).
    """
    residual = sqrt(clicks + ANSCOMBE_OFFSET) - sqrt(expected + ANSCOMBE_OFFSET)
    return 2 * residual / sqrt(1 + try_divide(lit(1), effective_days))


def _alert_kind(clicks: Column, expected: Column, effective_days: Column) -> Column:
    z_score = _z_score(clicks, expected, effective_days)
    is_surge = (z_score >= ALERT_DEVIATIONS) & (clicks >= expected * ALERT_FACTOR)
    is_drop = (z_score <= -ALERT_DEVIATIONS) & (clicks * ALERT_FACTOR <= expected)
    return when(is_surge, "surge").when(is_drop, "drop")


def _merge_low_volume_series(
    hourly: DataFrame, series_cols: Sequence[str], pool_cols: Sequence[str]
) -> DataFrame:
    """Merge series that never reach :data:`ALERT_FLOOR` into one null-keyed series per pool.

    This covers most series, which still contribute to their pool's seasonal profile.
    """
    high_volume = (
        hourly.where(col("clicks") >= ALERT_FLOOR)
        .select(*series_cols, lit(True).alias("is_busy"))
        .distinct()
    )
    group_keys = [
        name if name in pool_cols else when(col("is_busy"), col(name)).alias(name)
        for name in series_cols
    ]
    return (
        lookup_join(hourly, high_volume, series_cols, "left")
        .groupBy(*group_keys, "hour")
        .agg(F.sum("clicks").alias("clicks"))
    )


def _weight(forecast_day: Column) -> Column:
    """Return the decay weight of a row's ``hour``. Hours on the day before ``forecast_day`` have weight 1."""
    return F.pow(
        lit(DAILY_DECAY), forecast_day - floor_div(col("hour"), HOURS_PER_DAY) - 1
    )


def _days_of_history(first_hour: int) -> Column:
    return floor_div(col("hour") - first_hour, HOURS_PER_DAY)


def _total_history_weight(first_hour: int) -> Column:
    """Sum the decay weights over all days of history, assuming at least one day."""
    return (
        1 - F.pow(lit(DAILY_DECAY), greatest(_days_of_history(first_hour), lit(1)))
    ) / (1 - DAILY_DECAY)
